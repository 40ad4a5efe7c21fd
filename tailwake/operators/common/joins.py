"""Skew-aware joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tailwake.functions.sql import sql_name
from tailwake.operators.common.sizing import (
    SMALL_TABLE_MAX_ROWS,
    broadcast_if_local,
    collect_if_small,
)
from tailwake.runtime.workspace import materialize_with_metrics

_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


def join_per_group(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, or a single row if ``keys`` is empty.

    The join is null-safe, consistent with ``groupBy``. Null-safe equality also forces Spark to
    reshuffle the aggregate, which is required for it to split a skewed partition across tasks.
    """
    if not keys:
        global_agg = agg_df.select(F.struct("*")).scalar()
        return df.withColumn("_group", global_agg).select(*df.columns, "_group.*")

    key_aliases = {key: f"_group_{key}" for key in keys}
    agg_df = broadcast_if_local(agg_df).withColumnsRenamed(key_aliases)
    join_condition = " AND ".join(
        f"{sql_name(a)} <=> {sql_name(b)}" for a, b in key_aliases.items()
    )
    return df.join(agg_df, F.expr(join_condition), how).drop(*key_aliases.values())


def cross_join_cases(
    df: DataFrame, cases: DataFrame, limit: int = SMALL_TABLE_MAX_ROWS
) -> DataFrame:
    """Cross join ``df`` with ``cases`` (for example, stress days).

    Up to ``limit`` cases are inlined without a shuffle. Larger inputs use a tiled cross join.
    """
    case_rows = collect_if_small(
        cases.select(F.to_json(F.struct("*"), _JSON_TIMESTAMP_OPTIONS)), limit
    )
    if case_rows is None:
        return _tiled_cross_join(df, cases, limit)
    # Use a single JSON literal, which the optimizer constant-folds into an array.
    cases_json = F.lit(f"[{','.join(text for (text,) in case_rows)}]")
    return df.select(
        "*",
        F.inline(
            F.from_json(cases_json, ArrayType(cases.schema), _JSON_TIMESTAMP_OPTIONS)
        ),
    )


def _tiled_cross_join(df: DataFrame, cases: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition cases into tiles and rows into stripes, then equi-join every combination."""
    cases, metrics = materialize_with_metrics(cases, n_cases=F.count("*"))
    n_tiles = math.ceil(metrics["n_cases"] / tile_size)
    n_stripes = df.sparkSession.sparkContext.defaultParallelism
    tiles = (
        cases.selectExpr("*", f"pmod(hash(*), {n_tiles}) AS _tile")
        .groupBy("_tile")
        .agg(F.collect_list(F.struct(*cases.columns)).alias("_cases"))
        .selectExpr("*", f"explode(sequence(0, {n_stripes - 1})) AS _stripe")
    )
    # Don't hash doubles: a retried task may round sums differently, changing a row's stripe.
    hash_cols = [name for name, dtype in df.dtypes if "double" not in dtype]
    stripes = df.withColumn("_stripe", F.pmod(F.hash(F.struct(*hash_cols)), n_stripes))
    return (
        stripes.selectExpr("*", f"explode(sequence(0, {n_tiles - 1})) AS _tile")
        .join(tiles.hint("shuffle_hash"), ["_tile", "_stripe"])
        .select(*df.columns, F.inline("_cases"))
    )
