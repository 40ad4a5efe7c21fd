"""Size-based helpers for collecting, broadcasting and repartitioning DataFrames."""

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailwake.functions.sql import sql_name
from tailwake.runtime.workspace import cached, materialize

# Maximum number of rows to collect to the driver or broadcast.
SMALL_TABLE_MAX_ROWS = 10_000
# A key with at most this many rows cannot overload a task, however small the table.
_FEW_ROWS = 100


def collect_if_small(
    df: DataFrame, limit: int = SMALL_TABLE_MAX_ROWS
) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``; otherwise return None."""
    head = df.take(limit + 1)
    return head if len(head) <= limit else None


def materialize_summary(df: DataFrame, limit: int = SMALL_TABLE_MAX_ROWS) -> DataFrame:
    """Compute a summary once, storing it as a local relation if small, else as a scratch table."""
    with cached(df):
        head = df.limit(limit + 1).toArrow()
        if head.num_rows > limit:
            return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def broadcast_if_local(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if a size check made it a local relation, else defer to the optimizer."""
    return F.broadcast(df) if df.isLocal() else df


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan so that expensive per-row work uses the whole cluster.

    A scan with at least half as many partitions as cores is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if 2 * df.rdd.getNumPartitions() >= cores else df.repartition(cores, *keys)
    )


def spread(
    df: DataFrame, rows_per_task: int, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by row count rather than byte size, for rows that expand heavily downstream.

    Triggers a count unless ``n_rows`` is provided.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_rows = df.count() if n_rows is None else n_rows
    tasks_per_core = max(1, math.ceil(n_rows / (rows_per_task * cores)))
    return df.repartition(tasks_per_core * cores, *keys)


def detect_skewed_keys(df: DataFrame, key: str) -> tuple[Column, int]:
    """Return a predicate matching rows with potentially skewed keys, and the total row count.

    Keys are counted in `SMALL_TABLE_MAX_ROWS` hash buckets. A bucket is skewed if it exceeds twice
    the mean size plus `_FEW_ROWS`. There are no false negatives, but rare keys that share a bucket
    with a hot key also match.
    """
    bucket_expr = f"pmod(xxhash64({sql_name(key)}), {SMALL_TABLE_MAX_ROWS})"
    bucket_sizes = dict(df.groupBy(F.expr(bucket_expr)).count().collect())
    n_rows = sum(bucket_sizes.values())
    threshold = _FEW_ROWS + 2 * n_rows / SMALL_TABLE_MAX_ROWS
    skewed_buckets = ", ".join(
        str(bucket) for bucket, size in bucket_sizes.items() if size > threshold
    )
    # An empty IN list is invalid SQL, so fall back to -1, which matches no bucket.
    return F.expr(f"{bucket_expr} IN ({skewed_buckets or -1})"), n_rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
