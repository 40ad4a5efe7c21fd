"""Streaming jobs that process all data currently available in the input tables.

Each job returns its stored output and resumes when rerun with the same ``output_dir``. For stateful
jobs, ``partitions`` sets the number of state partitions, which is fixed on the first run.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwake.functions.sql import make_unique_name
from tailwake.operators.shipments import messages
from tailwake.plans.inputs import load_house_portfolio
from tailwake.runtime.actions import run_concurrently
from tailwake.runtime.workspace import resolve_output_folder
from tailwake.sources.tables import (
    read_table_with_inferred_schema,
    stream_table,
    table_path,
)
from tailwake.sources.topics import FolderTopic
from tailwake.streaming import consumers, monitors, publisher
from tailwake.streaming.runner import StreamJob


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "holdings",
) -> DataFrame:
    """Publish every row of a table as a JSON message and read the topic back as rows.

    The first column holds the topic name: ``topic``, or ``msg_topic`` if that name is taken.
    """
    df = read_table_with_inferred_schema(spark, data_dir, table)
    topic = FolderTopic(
        spark, f"{resolve_output_folder(spark, output_dir)}/topic", name=table
    )
    publisher.publish_messages(df, topic)
    topic_col = make_unique_name("topic", df.columns, prefix="msg_")
    decoded = topic.read().select("topic", messages.decode_row(df.schema).alias("row"))
    return decoded.select(F.col("topic").alias(topic_col), F.inline(F.array("row")))


def read_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the topic from the earliest offset and archive every message unchanged."""
    archiver = consumers.Archiver(spark, resolve_output_folder(spark, output_dir))
    archiver.follow(_read_messages_stream(spark, data_dir))
    return archiver.archive.read()


def publish_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each report as a JSON message and read the topic back with the fields decoded."""
    published = _publish_events(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    ).read()
    payloads = published.selectExpr(
        "topic", "string(msg_value) AS payload", "msg_value"
    )
    return messages.decode_shipments(payloads).drop("msg_value", "error")


def shipment_log_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the topic and write an audit log with one human-readable line per message."""
    audit = consumers.AuditLog(spark, resolve_output_folder(spark, output_dir))
    audit.follow(_read_messages_stream(spark, data_dir))
    return audit.log.read()


def shipment_turtle_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Consume the topic and upsert one Turtle document per shipment from its latest message."""
    writer = consumers.DocumentWriter(
        spark, resolve_output_folder(spark, output_dir), files_dir=files_dir
    )
    writer.follow(_read_messages_stream(spark, data_dir))
    return writer.documents.read()


def shipment_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run publisher, audit log and document writer on one topic; reconcile counts per carrier."""
    output_dir = resolve_output_folder(spark, output_dir)
    topic = _publish_events(spark, data_dir, output_dir)
    audit = consumers.AuditLog(spark, f"{output_dir}/audit")
    writer = consumers.DocumentWriter(spark, f"{output_dir}/writer")
    run_concurrently(
        spark,
        lambda: audit.follow(topic.stream()),
        lambda: writer.follow(topic.stream()),
    )

    def extract_carriers(envelopes: DataFrame) -> DataFrame:
        return envelopes.selectExpr(
            "json_tuple(string(msg_value), 'carrier') AS carrier"
        )

    documents = writer.receipts.read().groupBy("carrier", "doc_name").count()
    stage_counts = [
        extract_carriers(topic.read()).selectExpr("carrier", "1 AS n_published"),
        audit.log.read().selectExpr("carrier", "1 AS n_logged"),
        documents.selectExpr("carrier", "count AS n_graphed", "1 AS n_documents"),
        extract_carriers(writer.rejected.read()).selectExpr(
            "carrier", "1 AS n_rejected"
        ),
    ]
    counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), stage_counts
    )
    count_cols = ("n_published", "n_logged", "n_graphed", "n_rejected", "n_documents")
    return counts.groupBy("carrier").agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in count_cols)
    )


def stream_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the topic and maintain a table of each shipment's current RDF triples."""
    writer = consumers.GraphWriter(spark, resolve_output_folder(spark, output_dir))
    writer.follow(_read_messages_stream(spark, data_dir))
    return writer.triples()


def dedupe_messages_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Deduplicate messages by payload to handle producer retries."""
    deduplicator = _create_stateful_job(
        consumers.Deduplicator, spark, output_dir, partitions
    )
    deduplicator.follow(_read_messages_stream(spark, data_dir))
    return deduplicator.passed.read().selectExpr(
        "sha2(msg_value, 256) AS payload_sha256",
        "bigint(length(msg_value)) AS n_bytes",
        *messages.MESSAGE_KEYS,
    )


def message_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Maintain message counts per topic partition and detect offset gaps."""
    monitor = _create_stateful_job(
        monitors.MessageCounts, spark, output_dir, partitions
    )
    monitor.follow(_read_messages_stream(spark, data_dir))
    return monitor.counts.read()


def status_board_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Maintain live shipment counts by carrier and current status."""
    monitor = _create_stateful_job(monitors.StatusBoard, spark, output_dir, partitions)
    monitor.follow(_read_events_stream(spark, data_dir))
    return monitor.boards.read_newest()


def hourly_status_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Count reports by hour and status, updating earlier windows when late data arrives."""
    monitor = _create_stateful_job(monitors.HourlyStatus, spark, output_dir, partitions)
    monitor.follow(_read_events_stream(spark, data_dir))
    return monitor.hours.read()


def pickup_delivery_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join each shipment's pickup report to its delivery message from the partner topic."""
    monitor = _create_stateful_job(
        monitors.PickupDelivery, spark, output_dir, partitions
    )
    monitor.follow(
        _read_events_stream(spark, data_dir), _read_messages_stream(spark, data_dir)
    )
    return monitor.matches.read()


def tracking_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Sessionize each shipment's reports, splitting on inactivity gaps longer than one day."""
    monitor = _create_stateful_job(
        monitors.TrackingSessions, spark, output_dir, partitions
    )
    monitor.follow(_read_events_stream(spark, data_dir))
    return monitor.sessions()


def running_risk_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Value the portfolio as shocks arrive and maintain each scenario's cumulative return."""
    monitor = _create_stateful_job(monitors.RunningRisk, spark, output_dir, partitions)
    monitor.follow(
        stream_table(spark, data_dir, "shocks"), load_house_portfolio(spark, data_dir)
    )
    return monitor.scenarios.read()


def _create_stateful_job[Job: StreamJob](
    job: type[Job], spark: SparkSession, output_dir: str | None, partitions: int | None
) -> Job:
    return job(
        spark, resolve_output_folder(spark, output_dir), state_partitions=partitions
    )


def _read_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "shipment_events")


def _read_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(spark, table_path(data_dir, "shipment_messages")).stream()


def _publish_events(spark: SparkSession, data_dir: str, output_dir: str) -> FolderTopic:
    topic = FolderTopic(spark, f"{output_dir}/topic")
    topic.create()
    publisher.publish_shipments(
        _read_events_stream(spark, data_dir), topic, f"{output_dir}/publisher"
    )
    return topic
