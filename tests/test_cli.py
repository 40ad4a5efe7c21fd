import pytest

from tailwake import cli
from tests.awkward import make_report
from tests.support import write_inputs


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: str, **options) -> str:
        cli.main([*args, *(f"--{name}={value}" for name, value in options.items())])
        return capsys.readouterr().out

    return run_command


def test_jobs_command_lists_jobs_with_descriptions(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("jobs").splitlines())
    assert descriptions.keys() == cli.JOBS.keys()
    assert (
        descriptions["max_drawdown"]
        == "Each portfolio's deepest fall from an earlier peak."
    )


def test_run_command_writes_result_and_rejected_rows(run, spark, awkward_dir, tmp_path):
    run("run", "prepare_positions", data=awkward_dir, output=tmp_path)
    row_counts = (
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("result", "rejected/holdings")
    )
    assert (
        sum(row_counts) == spark.read.parquet(f"{awkward_dir}/holdings.parquet").count()
    )


def test_simulate_command_prints_report_by_section(run, small_dir, tmp_path):
    lines = run(
        "simulate", data=small_dir, output=tmp_path, seed=1, steps=5
    ).splitlines()
    sections = [line for line in lines if not line.startswith(" ")]
    assert sections == [
        "size",
        "distribution",
        "risk",
        "performance",
        "extremes",
        "sharpe",
        "outcomes",
    ]
    assert lines[3].split() == ["time_steps", "5"]
    assert lines[-1].endswith("%")


def test_both_consumers_receive_published_reports(run, tmp_path):
    data_dir = write_inputs(
        tmp_path, shipment_events=[make_report(1), make_report(2, status="delivered")]
    )
    topic = tmp_path / "topic"
    assert (
        run("publish", data=data_dir, topic=topic, position=tmp_path / "p1")
        == "Sent 2 messages\n"
    )
    assert "2 messages" in run(
        "log", topic=topic, output=tmp_path / "log", position=tmp_path / "p2"
    )
    run(
        "documents",
        topic=topic,
        output=tmp_path / "docs",
        position=tmp_path / "p3",
        files=tmp_path / "ttl",
    )
    assert (
        "ship:hasStatus ship:Delivered"
        in (tmp_path / "ttl" / "shipment_a_1.ttl").read_text()
    )
    assert "Stored 1 shipments" in run(
        "load", str(tmp_path / "ttl"), output=tmp_path / "loaded"
    )
