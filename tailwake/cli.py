"""Command-line interface: ``python -m tailwake <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row

from tailwake.functions.returns import TRADING_DAYS
from tailwake.operators.risk.shocks import DEFAULT_SEED
from tailwake.plans import (
    books,
    clients,
    graphs,
    house,
    risk_runs,
    scenarios,
    shipments,
    streams,
)
from tailwake.runtime.session import build_session
from tailwake.sources.tables import stream_table, write_table
from tailwake.sources.topics import open_topic
from tailwake.streaming import consumers, publisher

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        risk_runs,
        scenarios,
        house,
        books,
        clients,
        shipments,
        graphs,
        streams,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "name": {"choices": JOBS, "metavar": "JOB", "help": "see the 'jobs' command"},
    "folder": {"metavar": "FOLDER", "help": "shared folder of .ttl files"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {"required": True, "help": "folder for what the command stores"},
    "--topic": {
        "required": True,
        "help": "kafka://host:port/name, or a folder of messages",
    },
    "--position": {
        "required": True,
        "help": "folder in which the command keeps its position",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, and poll this often ('5 seconds')",
    },
    "--files": {"help": "also write each document as a file in this shared folder"},
    "--seed": {"type": int, "default": DEFAULT_SEED, "help": "seed of all draws"},
    "--steps": {
        "type": int,
        "default": TRADING_DAYS,
        "help": "trading days per scenario",
    },
    "--pooled": {
        "action": "store_true",
        "help": "draw noise per portfolio, not per instrument",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(message)s")
    parser = argparse.ArgumentParser(
        prog="tailwake", description="Risk and shipment jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = vars(parser.parse_args(argv))
    args.pop("command")(**args)


def format_risk_report(report: Iterable[Row]) -> str:
    """Format risk report rows as text, with returns and probabilities as percentages."""
    lines = []
    for section, rows in groupby(report, key=lambda row: row.section):
        lines.append(section)
        for _, metric, value in rows:
            is_ratio = "sharpe" in section + metric
            fmt = ",.0f" if section == "size" else ".4f" if is_ratio else ".4%"
            lines.append(
                f"  {metric:<20}{'-' if value is None else format(value, fmt):>12}"
            )
    return "\n".join(lines)


def _jobs() -> None:
    """List the jobs available to 'run'."""
    for name, job in JOBS.items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _run(name: str, data: str, output: str) -> None:
    """Run a job and write its result to OUTPUT/result."""
    job = JOBS[name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        build_session(), data, **({"output_dir": output} if accepts_output_dir else {})
    )
    write_table(result, f"{output}/result")
    print(f"Stored the result in {output}/result")


def _risk(data: str, output: str) -> None:
    """Value the portfolio under the input shocks, write the results and print the report."""
    print(
        format_risk_report(
            risk_runs.portfolio_risk_report(build_session(), data, output).collect()
        )
    )


def _simulate(data: str, output: str, seed: int, steps: int, pooled: bool) -> None:
    """Value the portfolio under Monte Carlo shocks, write the results and print the report."""
    spark = build_session()
    risk_runs.run_monte_carlo(spark, data, output, seed, steps, pooled)
    print(format_risk_report(spark.read.parquet(f"{output}/report").collect()))


def _publish(data: str, topic: str, position: str, every: str | None) -> None:
    """Publish the shipment reports that have not been published yet."""
    spark = build_session()
    events = stream_table(spark, data, "shipment_events")
    n_sent = publisher.publish_shipments(
        events, open_topic(spark, topic), position, every
    )
    print(f"Sent {n_sent:,} messages")


def _log(topic: str, output: str, position: str, every: str | None) -> None:
    """Append a line for each new shipment message to the audit log."""
    _consume_topic(consumers.AuditLog(build_session(), output, position, every), topic)


def _documents(
    topic: str, output: str, position: str, every: str | None, files: str | None
) -> None:
    """Update each shipment's Turtle document from new messages."""
    _consume_topic(
        consumers.DocumentWriter(
            build_session(), output, position, every, files_dir=files
        ),
        topic,
    )


def _load(folder: str, output: str) -> None:
    """Load a folder of Turtle files into a table of shipments."""
    loaded = graphs.import_turtle(build_session(), folder, output, documents=folder)
    print(f"Stored {loaded.count():,} shipments in {output}/shipments")


def _consume_topic(consumer: consumers.ShipmentConsumer, topic: str) -> None:
    n_processed = consumer.follow(open_topic(consumer.spark, topic).stream())
    print(f"Processed {n_processed:,} messages")


_COMMANDS = {
    "risk": (_risk, ["--data", "--output"]),
    "simulate": (_simulate, ["--data", "--output", "--seed", "--steps", "--pooled"]),
    "publish": (_publish, ["--data", "--topic", "--position", "--every"]),
    "log": (_log, ["--topic", "--output", "--position", "--every"]),
    "documents": (
        _documents,
        ["--topic", "--output", "--position", "--every", "--files"],
    ),
    "load": (_load, ["folder", "--output"]),
    "run": (_run, ["name", "--data", "--output"]),
    "jobs": (_jobs, []),
}
