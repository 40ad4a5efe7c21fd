"""Batch jobs that process shipper status reports and partner messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwake.functions.status import normalized_status
from tailwake.operators.common.latest import get_latest_per_key
from tailwake.operators.common.missing import find_incomplete_rows
from tailwake.operators.shipments import (
    archive,
    journeys,
    messages,
    networks,
    prediction,
    reports,
    sketches,
)
from tailwake.operators.shipments.messages import ARRIVAL_ORDER, MESSAGE_KEYS
from tailwake.plans.inputs import load_stored_messages, valid_messages
from tailwake.runtime.workspace import cached, resolve_output_folder, scratch_scope
from tailwake.sources.stores import KeyedTable
from tailwake.sources.tables import read_table, write_table

_STATE_COLUMNS = (
    "shipment_id",
    "order_id",
    "carrier",
    "status",
    "origin",
    "destination",
    "weight_kg",
)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each report to a JSON message payload."""
    encoded = messages.encode_shipments(
        _load_events(spark, data_dir), keep=["event_id"]
    )
    return encoded.selectExpr("event_id", "string(msg_value) AS payload")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw topic messages into typed rows, flagging malformed or incomplete messages."""
    decoded = messages.decode_shipments(load_stored_messages(spark, data_dir))
    return decoded.select(
        *MESSAGE_KEYS, *decoded.drop(*MESSAGE_KEYS, "topic", "msg_value").columns
    )


def shipment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit log for a stored topic in a single batch."""
    decoded = messages.decode_required_fields(
        load_stored_messages(spark, data_dir), messages.LOG_FIELDS
    )
    return messages.build_shipment_log(messages.filter_valid_messages(decoded))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report's raw status to Booked, Shipped or Delivered."""
    return reports.normalize_status(
        _load_events(spark, data_dir).select("event_id", "shipment_id", "status")
    )


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each shipment by arrival order."""
    return reports.get_current_reports_with_counts(_load_events(spark, data_dir))


def shipment_state_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest message for each shipment into the shipment state table.

    If the table does not exist, it is initialized from the shipper's reports. Invalid messages are
    written to ``rejected/messages``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    columns = ", ".join(
        f"{name} {messages.SHIPMENT_FIELDS[name]}" for name in _STATE_COLUMNS
    )
    schema = f"shipment_key string, {columns}, action string"
    store = KeyedTable(spark, f"{output_dir}/shipments", schema, ["shipment_key"])
    if not store.exists():
        initial_state = reports.current_reports(
            _load_events(spark, data_dir), _STATE_COLUMNS
        )
        store.upsert(
            initial_state.withColumns(
                {"status": normalized_status(), "action": F.lit("kept")}
            )
        )

    with cached(
        messages.decode_required_fields(load_stored_messages(spark, data_dir))
    ) as decoded:
        write_table(messages.rejected(decoded), f"{output_dir}/rejected/messages")
        valid = messages.filter_valid_messages(decoded).select(
            *ARRIVAL_ORDER, *_STATE_COLUMNS
        )
        latest = get_latest_per_key(
            reports.with_shipment_key(valid), ["shipment_key"], ARRIVAL_ORDER
        )
        existing = store.read().selectExpr("shipment_key", "'updated' AS action")
        changes = latest.join(existing, "shipment_key", "left").fillna(
            {"action": "inserted"}
        )
        store.upsert(changes.withColumn("status", normalized_status()))
    return store.read()


def shipment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each shipment's states and their validity intervals (SCD Type 2) to ``history``.

    Reports that are incomplete or have no scan time are written to ``rejected/reports``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    events = _load_events(spark, data_dir)
    write_table(
        find_incomplete_rows(events, archive.HISTORY_INPUTS),
        f"{output_dir}/rejected/reports",
    )
    with scratch_scope():
        write_table(archive.build_state_history(events), f"{output_dir}/history")
    return spark.read.parquet(f"{output_dir}/history")


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose state was overwritten by an older, out-of-order report."""
    return reports.find_stale_overwrites(_load_events(spark, data_dir))


def lane_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment count, carrier count and total weight per origin-destination lane."""
    return reports.compute_lane_volumes(_load_events(spark, data_dir))


def overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments past their estimated delivery time that were never reported delivered."""
    return reports.find_overdue_shipments(_load_events(spark, data_dir))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current shipment statuses by order."""
    return reports.compute_order_fulfilment(_load_events(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and durations of shipment status transitions."""
    return journeys.compute_status_transitions(_load_events(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly on-time performance per carrier against the initial delivery estimate."""
    return journeys.compute_delivery_performance(_load_events(spark, data_dir))


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active shipments, orders and locations, daily and overall."""
    return sketches.approx_entity_counts(_load_events(spark, data_dir))


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently reported shipments, orders and locations (heavy hitters)."""
    return sketches.approx_frequent_values(_load_events(spark, data_dir))


def approx_message_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency from scan time to arrival in the topic, per day."""
    return sketches.approx_message_lag(valid_messages(spark, data_dir))


def order_shipment_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of orders linked by rebooked shipments."""
    return networks.find_order_components(_load_events(spark, data_dir))


def location_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each location in the shipment network."""
    return networks.compute_location_pagerank(_load_events(spark, data_dir))


def late_delivery_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from a shipment's first report whether it will miss its estimated delivery time."""
    return prediction.predict_late_delivery(_load_events(spark, data_dir))


def transit_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a shipment's transit time in hours from its first report."""
    return prediction.predict_transit_time(_load_events(spark, data_dir))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_events")
