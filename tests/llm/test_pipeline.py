"""End-to-end pipeline tests and empty-input tests for every job. Low-quality text is synthetic."""

import pytest

import corpus_pipeline
from tailwake.llm import __main__ as command
from tailwake.runtime.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, list_scratch_tables

BENCHMARK_TEXT = generate_text(999, 40)
CLEAN_DOCS = [(n, generate_text(n, 1_500), "aa", "abc"[n % 3]) for n in range(100, 160)]
LABELS = [(n, 1, 0) for n in range(100, 150)]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    bad_doc_by_stage = {
        "quality_classifier": (1, "### ".join(generate_text(1).split())),
        "exact_dedup": (2, CLEAN_DOCS[0][1].capitalize()),
        "simhash_near_dedup": (200, CLEAN_DOCS[1][1] + " kalo"),
        "benchmark_decontamination": (3, f"{generate_text(3)} {BENCHMARK_TEXT}"),
    }
    data_dir = write_corpus(tmp_path, labels=LABELS, benchmark=[(0, BENCHMARK_TEXT)])
    docs = with_conflicting_columns(
        documents(spark, [*CLEAN_DOCS, *bad_doc_by_stage.values()])
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(bad_doc_by_stage)
    for name, stage in filter_stages:
        rows_before, docs = collect_sorted_rows(docs), materialize(
            stage(spark, docs, data_dir)
        )
        assert collect_sorted_rows(docs) == [
            row for row in rows_before if row[:2] != bad_doc_by_stage[name]
        ], name

    source_counts = mix_stage(spark, docs, data_dir).groupBy("source").count()
    assert dict(source_counts.collect()) == pytest.approx(
        {"a": 37.5, "b": 15, "c": 7.5}, abs=0.5
    )


def test_pipeline_handles_edge_case_rows_and_drops_intermediate_tables(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=CLEAN_DOCS + EDGE_CASE_ROWS, labels=[*LABELS, (None,) * 3]
    )
    tables_before = list_scratch_tables(spark)
    mixed_rows = collect_sorted_rows(corpus_pipeline.run(spark, data_dir))
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert len(set(mixed_rows)) == len(mixed_rows)
    assert (
        set(CLEAN_DOCS[::3])
        <= {row[:-1] for row in mixed_rows}
        <= set(CLEAN_DOCS + EDGE_CASE_ROWS)
    )
    assert all(row[1] for row in mixed_rows)


def test_cli_writes_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    data_dir = write_corpus(tmp_path, documents=CLEAN_DOCS)
    command.main(["exact_copies", f"--data={data_dir}", f"--output={tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/result").count() == len(CLEAN_DOCS)


@pytest.mark.parametrize("job", [*command.JOBS.values(), corpus_pipeline.run])
@pytest.mark.parametrize("n_rows", [0, 1], ids=["no rows", "only nulls"])
def test_job_on_empty_tables(spark, tmp_path, job, n_rows):
    column_counts = {"documents": 4, "labels": 3, "benchmark": 2}
    tables = {
        name: [(None,) * n_columns] * n_rows
        for name, n_columns in column_counts.items()
    }
    result = job(spark, write_corpus(tmp_path, **tables))
    assert len(result.collect()) == (0 if job is corpus_pipeline.run else n_rows)
