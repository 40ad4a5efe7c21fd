"""Order-dependent operations that avoid sorting a large group in a single task.

Each large group is range-partitioned into slices using sampled boundaries. Slices are sorted
independently and merged using one summary row each. Sampling affects only load balancing, never
the result.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.types import ArrayType

from tailwake.functions.sql import sql_array
from tailwake.operators.common.sizing import (
    SMALL_TABLE_MAX_ROWS,
    broadcast_if_local,
    materialize_summary,
)
from tailwake.runtime.workspace import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
)

SLICE_ROWS = 10_000
_SEARCH_STEPS = 13
_MAX_BOUNDARIES = 2**_SEARCH_STEPS - 1
# Groups with fewer sampled boundaries than this are small enough to sort in a single task.
_MIN_BOUNDARIES = 5
_NUMBERED_ROWS_PER_TASK = 1_000_000


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row for the same key (null for the first row).

    Key and order columns must be non-null. Rows that match on both must be exact duplicates, and
    are deduplicated. The input is read several times, so pass a scan or a materialized table.
    """
    value_cols = df.drop(*keys, *order).columns
    packed = df.select(
        *keys,
        F.struct(*order, *value_cols).alias("_row"),
        F.struct(*order).alias("_position"),
    )
    boundaries = _fences(packed, keys, packed.count(), slice_rows)
    boundaries = materialize_summary(
        boundaries.filter(F.size("_fences") >= _MIN_BOUNDARIES)
    )

    slices = packed.selectExpr(*keys, "_row", "0 AS _slice", "false AS _lent")
    if not boundaries.isEmpty():
        boundaries = broadcast_if_local(boundaries)
        large_groups = _assign_slices(packed.join(boundaries, list(keys))).distinct()
        slices = slices.join(boundaries, list(keys), "left_anti").unionByName(
            _add_slice_overlap(large_groups, keys)
        )

    ordered_window = Window.partitionBy(*keys, "_slice").orderBy(
        *(f"_row.{name}" for name in order)
    )
    return (
        slices.withColumn("previous", F.lag("_row").over(ordered_window))
        .filter("NOT _lent AND previous IS DISTINCT FROM _row")
        .select(*keys, "_row.*", "previous")
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the first row of each maximal run of consecutive rows with equal ``value``, per key.

    Adds ``run`` (one-based run number), ``n_rows`` (run length) and ``next`` (the ``order`` value
    at which the next run starts). Key, order and value columns must be non-null, and ``order`` must
    be unique within each key.
    """
    materialized, metrics = materialize_with_metrics(
        df.select(*keys, order, value), n_rows=F.count("*")
    )
    with_position = materialized.withColumn("_position", F.col(order))
    boundaries = _fences(with_position, keys, metrics["n_rows"], slice_rows)
    boundaries = broadcast_if_local(
        materialize_summary(boundaries.filter(F.size("_fences") >= _MIN_BOUNDARIES))
    )

    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_window = slice_window.orderBy(order)
    runs = materialize(
        _assign_slices(with_position.join(boundaries, list(keys), "left"))
        .withColumn(
            "_left",
            F.count("*").over(slice_window) - F.row_number().over(ordered_window) + 1,
        )
        .withColumn(
            "_goes_on", F.lag(value).over(ordered_window).eqNullSafe(F.col(value))
        )
        .filter("NOT _goes_on")
        .select(
            *materialized.columns,
            F.row_number().over(ordered_window).alias("run"),
            (F.col("_left") - F.lead("_left", default=0).over(ordered_window)).alias(
                "n_rows"
            ),
            F.lead(order).over(ordered_window).alias("next"),
            "_slice",
        )
    )
    drop_scratch_tables(materialized)

    # Only a slice's first and last runs can cross a boundary, so only those need merging.
    is_boundary_run = F.expr("run = 1 OR next IS NULL")
    key_window = Window.partitionBy(*keys).orderBy(order)
    is_new_run = (~F.lag(value).over(key_window).eqNullSafe(F.col(value))).cast("int")
    increment = F.when(F.col("run") == 1, is_new_run).otherwise(
        F.col("run") - F.lag("run").over(key_window)
    )
    boundary_runs = materialize_summary(
        runs.filter(is_boundary_run)
        .join(boundaries, list(keys), "left_semi")
        .withColumns(
            {
                "_step": increment,
                "next": F.coalesce("next", F.lead(order).over(key_window)),
            }
        )
        .withColumn("_run", F.sum("_step").over(key_window))
    )
    merged_runs = boundary_runs.groupBy(*keys, F.col("_run").alias("run")).agg(
        F.min(order).alias(order),
        F.min_by(value, order).alias(value),
        F.sum("n_rows").alias("n_rows"),
        F.max_by("next", order).alias("next"),
    )
    offsets = boundary_runs.filter("run = 1").selectExpr(
        *keys, "_slice", "_run - 1 AS _offset"
    )
    return (
        runs.join(offsets, [*keys, "_slice"], "left")
        .filter(F.isnull("_offset") | ~is_boundary_run)
        .withColumn("run", F.expr("run + coalesce(_offset, 0)"))
        .drop("_slice", "_offset")
        .unionByName(merged_runs)
    )


def number_rows(
    df: DataFrame, order: str, output_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add a zero-based row number ordered by ``order``, which must be unique and non-null.

    Each partition holds a contiguous range of row numbers, so adjacent rows are stored together.
    """
    materialized, metrics = materialize_with_metrics(
        df, n_rows=F.count("*"), posts=_sample_boundaries(order, slice_rows)
    )
    with_position = materialized.withColumn("_position", F.col(order))
    sample_array = F.from_json(
        F.lit(metrics["posts"]), ArrayType(with_position[["_position"]].schema)
    )
    sample_df = df.sparkSession.range(1, numPartitions=1).select(F.inline(sample_array))
    n_samples = min(metrics["n_rows"] // slice_rows, _MAX_BOUNDARIES)
    boundaries = materialize_summary(_fences(sample_df, [], n_samples, slice_rows=1))
    sliced = _assign_slices(with_position.withColumn("_fences", boundaries.scalar()))

    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (slice_sizes.get(n, 0) for n in range(max(slice_sizes, default=0))), initial=0
    )
    offset = F.expr(f"bigint({sql_array(offsets)}[_slice])")
    n_rows = max(metrics["n_rows"], 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        cores * math.ceil(n_rows / (cores * _NUMBERED_ROWS_PER_TASK)),
        len(slice_sizes) or 1,
    )
    partition_id = F.floor(offset * n_tasks / n_rows).cast("int")
    repartitioned = sliced.withColumn("_stretch", partition_id).repartitionById(
        n_tasks, "_stretch"
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy("_stretch", "_slice").orderBy(order)
    )
    return repartitioned.select(
        *df.columns, (offset + slice_row_number - 1).alias(output_col)
    )


def number_labels(
    labels: DataFrame, order: str, output_col: str, limit: int = SMALL_TABLE_MAX_ROWS
) -> DataFrame:
    """Number labels like `number_rows`, but on the driver if there are at most ``limit``."""
    head = labels.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return number_rows(labels, order, output_col)
    row_numbers = pa.array(range(head.num_rows), pa.int64())
    return labels.sparkSession.createDataFrame(
        head.sort_by(order).append_column(output_col, row_numbers)
    )


def _sample_boundaries(order: str, slice_rows: int) -> Column:
    """Build an aggregate sampling about one boundary per slice, holding at most `_MAX_BOUNDARIES`.

    It is computed during the write to avoid a separate sampling scan. The result is JSON because
    native Python types cannot represent every value that Spark can sort.
    """
    order_hash = F.xxhash64(order)
    candidate = F.when(
        order_hash % slice_rows == 0,
        F.struct(order_hash, F.col(order).alias("_position")),
    )
    return F.to_json(
        InternalFunction.collect_top_k(candidate, _MAX_BOUNDARIES, reverse=False)
    )


def _fences(
    df: DataFrame, keys: Sequence[str], n_rows: int, slice_rows: int
) -> DataFrame:
    """Sample sorted range boundaries per group: about one per slice, up to `_MAX_BOUNDARIES`."""
    rows_per_boundary = max(slice_rows, 1.1 * n_rows / _MAX_BOUNDARIES)
    sample_df = (
        df.select(*keys, "_position")
        .sample(1 / rows_per_boundary, seed=0)
        .limit(_MAX_BOUNDARIES)
    )
    return sample_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_position")).alias("_fences")
    )


def _assign_slices(df: DataFrame) -> DataFrame:
    """Assign each row a slice ID by binary search over the range boundaries."""
    df = df.withColumn("_slice", F.lit(0))
    for step in reversed(range(_SEARCH_STEPS)):
        probe = f"_slice + {2**step}"
        reaches_boundary = f"get(_fences, {probe} - 1) <= _position"
        df = df.withColumn("_slice", F.expr(f"if({reaches_boundary}, {probe}, _slice)"))
    return df.drop("_fences", "_position")


def _add_slice_overlap(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy the last row of each slice into the next slice, flagging the copy with ``_lent``."""
    next_slice = F.lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    overlap_df = (
        df.groupBy(*keys, "_slice")
        .agg(F.max("_row").alias("_row"))
        .withColumns({"_slice": next_slice, "_lent": F.lit(True)})
    )
    return df.withColumn("_lent", F.lit(False)).unionByName(overlap_df)
