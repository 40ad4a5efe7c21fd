"""Shipment journeys, delivery performance and status transitions.

In this module, shipments are keyed by their exact ID string and reports are ordered by scan time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.status import normalized_status, is_status_in
from tailwake.functions.text import slug
from tailwake.functions.times import hours_between, utc_week
from tailwake.operators.common.missing import all_not_null
from tailwake.operators.common.ordering import with_previous_row
from tailwake.operators.common.quantiles import quantiles
from tailwake.runtime.workspace import materialize

SCAN_ORDER = ("event_ts", "event_id")


def scans(events: DataFrame) -> DataFrame:
    """Return reports with a non-null shipment ID and event timestamp."""
    return events.filter(all_not_null(["shipment_id", "event_ts"]))


def build_journeys(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``event_ts`` and ``columns`` of each shipment's first scan, plus ``delivered_at``."""
    return (
        scans(events)
        .groupBy("shipment_id")
        .agg(
            F.min_by(F.struct("event_ts", *columns), F.struct(*SCAN_ORDER)).alias(
                "_first"
            ),
            F.min(F.when(is_status_in("delivered"), F.col("event_ts"))).alias(
                "delivered_at"
            ),
        )
        .select("shipment_id", "_first.*", "delivered_at")
    )


def compute_delivery_performance(events: DataFrame) -> DataFrame:
    """Compute the on-time rate and transit time percentiles per carrier and delivery week.

    On-time delivery is measured against the estimate in the shipment's first report.
    """
    keys = ["carrier_key", "week_start"]
    deliveries = materialize(
        build_journeys(events, ["carrier", "estimated_delivery"])
        .filter(all_not_null(["carrier", "estimated_delivery", "delivered_at"]))
        .select(
            slug("carrier").alias("carrier_key"),
            utc_week("delivered_at").alias("week_start"),
            F.expr("delivered_at <= estimated_delivery AS on_time"),
            hours_between("event_ts", "delivered_at").alias("hours"),
        )
    )
    on_time_counts = deliveries.groupBy(*keys).agg(
        F.count_if("on_time").alias("n_on_time")
    )
    transit_quantiles = quantiles(
        deliveries, "hours", {"median": 0.5, "p95": 0.95}, keys
    )
    return transit_quantiles.join(on_time_counts, keys).selectExpr(
        *keys,
        "n_values AS n_delivered",
        "n_on_time",
        "n_on_time / n_values AS on_time_share",
        "median.value AS median_hours",
        "p95.value AS p95_hours",
    )


def compute_status_transitions(events: DataFrame) -> DataFrame:
    """Compute counts and durations for each transition between consecutive shipment statuses."""
    reports = scans(events).select(
        "shipment_id", *SCAN_ORDER, normalized_status().alias("status")
    )
    elapsed_hours = hours_between("previous.event_ts", "event_ts")
    return (
        with_previous_row(reports, ["shipment_id"], SCAN_ORDER)
        .filter("previous IS NOT NULL")
        .groupBy(
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("shipment_id").alias("n_shipments"),
            F.avg(elapsed_hours).alias("mean_hours"),
            F.max(elapsed_hours).alias("max_hours"),
        )
    )
