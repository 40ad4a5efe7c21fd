"""Approximate feed statistics from fixed-size sketches that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.sql import sql_array, sql_name, sql_string
from tailwake.functions.text import slug
from tailwake.functions.times import parse_instant, seconds_between, utc_date

ENTITY_COLUMNS = ("shipment_id", "order_id", "origin", "destination")
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# With this many top-k counters, the frequency error over n values is less than n / 2000.
_COUNTERS = 6_000
_LAG_ACCURACY = 5_000


def approx_entity_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct shipments, orders and locations per day, plus a total with a null date."""

    def build_hll_sketch(column: str):
        # HLL sketches ignore empty strings, but an empty slug is a valid value, so hash it first.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(slug(column)))
        return F.hll_sketch_agg(hashed, _REGISTER_BITS).alias(column)

    daily_sketches = (
        events.filter("event_ts IS NOT NULL")
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.count("*").alias("n_rows"), *map(build_hll_sketch, ENTITY_COLUMNS))
    )
    sketches = {
        "n_shipments": "shipment_id",
        "n_orders": "order_id",
        "n_locations": F.hll_union("origin", "destination"),
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(s)).alias(name)
        for name, s in sketches.items()
    )
    return (
        daily_sketches.withColumn(
            "event_date", F.expr("explode(array(event_date, null))")
        )
        .groupBy("event_date")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str] = ENTITY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column, with estimated counts.

    The threshold is 75% of ``min_share`` so that estimation error causes no false negatives.
    """
    threshold = 0.75 * min_share
    fields = (
        f"struct({sql_string(name)} AS field, count({sql_name(name)}) AS n_values, "
        f"approx_top_k({sql_name(name)}, {int(1 / threshold) + 2}, {_COUNTERS}) AS top)"
        for name in columns
    )
    return (
        df.agg(F.expr(f"{sql_array(fields)} AS fields"))
        .select(F.inline_outer("fields"))
        .select("field", "n_values", F.inline("top"))
        .filter(f"item IS NOT NULL AND count >= {threshold}D * n_values")
        .selectExpr("field", "item AS raw_text", "count AS approx_count")
    )


def approx_message_lag(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate scan-to-broker lag percentiles for decoded messages, in seconds, per arrival date."""
    lag_percentiles = F.percentile_approx(
        "lag", [level / 100 for level in percentiles], _LAG_ACCURACY
    )
    return (
        messages.withColumn(
            "lag", seconds_between(parse_instant(F.col("timestamp_text")), "broker_ts")
        )
        .groupBy(utc_date("broker_ts").alias("arrival_date"))
        .agg(
            F.count("lag").alias("n_messages"),
            *(
                lag_percentiles[i].alias(f"p{level}_lag")
                for i, level in enumerate(percentiles)
            ),
            F.max("lag").alias("max_lag"),
        )
        .filter("n_messages > 0")
    )
