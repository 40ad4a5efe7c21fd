"""Derive the current state of shipments from their status reports.

Shipments are keyed by ``shipment_key``, the slug of the shipment ID. The current report is the
latest by arrival order (highest ``event_id``), regardless of event time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.status import (
    DEFAULT_STATUS,
    STATUSES,
    lookup_status,
    normalized_status,
    is_status_in,
)
from tailwake.functions.text import slug
from tailwake.functions.times import hours_between, seconds_between
from tailwake.operators.common.latest import get_latest_per_key
from tailwake.operators.common.missing import all_not_null


def normalize_status(
    df: DataFrame,
    statuses: Mapping[str, Sequence[str]] = STATUSES,
    default: str = DEFAULT_STATUS,
) -> DataFrame:
    """Normalise ``status``, keep the original as ``raw_status``, and add ``is_mapped``."""
    mapped_status = lookup_status("raw_status", statuses)
    return df.withColumnRenamed("status", "raw_status").withColumns(
        {
            "status": F.coalesce(mapped_status, F.lit(default)),
            "is_mapped": mapped_status.isNotNull(),
        }
    )


def with_shipment_key(reports: DataFrame) -> DataFrame:
    """Drop reports with a null ``shipment_id`` and add ``shipment_key``."""
    return reports.filter("shipment_id IS NOT NULL").withColumn(
        "shipment_key", slug("shipment_id")
    )


def current_reports(
    events: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return ``event_id`` and the given columns from each shipment's current report."""
    keyed = with_shipment_key(events).select("shipment_key", "event_id", *columns)
    return get_latest_per_key(keyed, ["shipment_key"], ["event_id"], **aggregates)


def get_current_reports_with_counts(events: DataFrame) -> DataFrame:
    """Return each shipment's full current report and its distinct report count."""
    # Aggregate separately so the distinct count shuffles only IDs, not full rows.
    counts = (
        with_shipment_key(events)
        .groupBy("shipment_key")
        .agg(F.count_distinct("event_id").alias("n_reports"))
    )
    current = current_reports(events, events.drop("event_id").columns)
    return current.join(counts, "shipment_key", "left")


def find_stale_overwrites(events: DataFrame) -> DataFrame:
    """Find shipments whose current report is older by event time than another of their reports."""
    latest_by_event_time = F.max(F.struct("event_ts", "event_id", "status"))
    return (
        current_reports(events, ["status", "event_ts"], newest=latest_by_event_time)
        .filter("event_ts < newest.event_ts")
        .select(
            "shipment_key",
            F.col("event_id").alias("current_event_id"),
            normalized_status().alias("current_status"),
            F.col("newest.event_id").alias("newest_event_id"),
            normalized_status("newest.status").alias("newest_status"),
            seconds_between("event_ts", "newest.event_ts").alias("behind_seconds"),
        )
    )


def find_overdue_shipments(events: DataFrame) -> DataFrame:
    """Find shipments never delivered or returned that are overdue as of the latest event time."""
    columns = ["order_id", "carrier", "status", "estimated_delivery"]
    is_closed = F.count_if(is_status_in("delivered", "returned")) > 0
    return (
        current_reports(events, columns, closed=is_closed)
        .withColumn("now", events.agg(F.max("event_ts")).scalar())
        .filter("NOT closed AND estimated_delivery < now")
        .select(
            "shipment_key",
            *columns,
            hours_between("estimated_delivery", "now").alias("overdue_hours"),
        )
        .withColumnRenamed("status", "raw_status")
    )


def get_current_lanes(events: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return ``origin_key``, ``destination_key`` and ``columns`` for each shipment with a route."""
    route_cols = ["origin", "destination"]
    return (
        current_reports(events, [*route_cols, *columns])
        .filter(all_not_null(route_cols))
        .select(*(slug(name).alias(f"{name}_key") for name in route_cols), *columns)
    )


def compute_lane_volumes(events: DataFrame) -> DataFrame:
    """Compute shipment, delivery and carrier counts and total weight per lane."""
    return (
        get_current_lanes(events, ["carrier", "status", "weight_kg"])
        .groupBy("origin_key", "destination_key")
        .agg(
            F.count("*").alias("n_shipments"),
            F.count_if(is_status_in("delivered")).alias("n_delivered"),
            F.count_distinct(slug("carrier")).alias("n_carriers"),
            F.expr("sum(greatest(weight_kg, 0)) AS total_weight_kg"),
        )
    )


def compute_order_fulfilment(events: DataFrame) -> DataFrame:
    """Count each order's shipments by current status and derive the overall order status."""
    counts = (
        F.count_if(F.col("status") == name).alias(f"n_{name.lower()}")
        for name in STATUSES
    )
    order_status_sql = """CASE n_shipments
        WHEN n_delivered THEN 'Delivered' WHEN n_booked THEN 'Booked' ELSE 'Shipped' END"""
    return (
        current_reports(events, ["order_id", "status"])
        .filter("order_id IS NOT NULL")
        .withColumn("status", normalized_status())
        .groupBy(slug("order_id").alias("order_key"))
        .agg(F.count("*").alias("n_shipments"), *counts)
        .withColumn("order_status", F.expr(order_status_sql))
    )
