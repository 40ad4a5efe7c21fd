"""Per-path metrics, where a path is any keyed series of daily returns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwake.functions.returns import (
    TRADING_DAYS,
    compound_return,
    compound_return_with_total_loss,
    volatility,
)
from tailwake.functions.sql import sql_array

_BLOCK_STEPS = 16


def deduplicate_returns(
    df: DataFrame, keys: Sequence[str], column: str = "daily_return"
) -> DataFrame:
    """Deduplicate to one row per path and ``time_step``, assuming duplicates are exact copies.

    Consecutive steps are packed into one row before the shuffle, with duplicates mapping to the
    same slot. This is far cheaper than shuffling each step, and still distributes a long path over
    many tasks. Missing steps within a block are emitted as null returns, which all metrics ignore.
    """
    slot_exprs = (
        f"max(if(_offset = {i}, {column}, null))" for i in range(_BLOCK_STEPS)
    )
    blocks = (
        df.withColumn("_offset", F.pmod("time_step", _BLOCK_STEPS))
        .groupBy(*keys, F.expr("time_step - _offset AS _start"))
        .agg(F.expr(f"{sql_array(slot_exprs)} AS _returns"))
    )
    steps = blocks.selectExpr(
        *keys, "_start", f"posexplode_outer(_returns) AS (_offset, {column})"
    )
    return steps.selectExpr(*keys, "_start + _offset AS time_step", column)


def compound_returns(
    steps: DataFrame, keys: Sequence[str], column: str = "daily_return"
) -> DataFrame:
    """Compute each path's compound return, both excluding and including total-loss days."""
    return steps.groupBy(*keys).agg(
        F.count(column).alias("n_steps"),
        F.count_if(F.col(column) <= -1).alias("n_ruin_steps"),
        compound_return(column).alias("cumulative_return"),
        compound_return_with_total_loss(column).alias("floored_return"),
    )


def compute_path_stats(
    steps: DataFrame,
    keys: Sequence[str],
    column: str = "daily_return",
    periods_per_year: int = TRADING_DAYS,
    **aggregates: Column,
) -> DataFrame:
    """Compute each path's mean, volatility, extremes, compound return and annualized metrics.

    Any extra ``aggregates`` are added as columns named after their keywords.
    """
    stats = steps.groupBy(*keys).agg(
        F.count(column).alias("n_steps"),
        F.avg(column).alias("avg_daily_return"),
        volatility(column).alias("daily_vol"),
        F.min(column).alias("worst_day"),
        F.max(column).alias("best_day"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        compound_return(column).alias("cumulative_return"),
    )
    return annualize(stats, periods_per_year)


def annualize(stats: DataFrame, periods_per_year: int = TRADING_DAYS) -> DataFrame:
    """Annualize ``avg_daily_return`` and ``daily_vol``, and add the Sharpe ratio.

    Assumes a risk-free rate of zero. The ratio is 0 unless the volatility is positive.
    """
    annualized = stats.selectExpr(
        "*",
        f"avg_daily_return * {periods_per_year} AS annualized_return",
        f"daily_vol * {math.sqrt(periods_per_year)}D AS annualized_vol",
    )
    return annualized.selectExpr(
        "*",
        "coalesce(try_divide(annualized_return, annualized_vol), 0) AS sharpe_ratio",
    )


def compute_horizon_returns(
    steps: DataFrame,
    keys: Sequence[str],
    max_horizon: int,
    column: str = "daily_return",
) -> DataFrame:
    """Compute each path's ``cumulative_return`` at every horizon of 1 to ``max_horizon`` steps."""
    log_sums = (
        f"sum(if(time_step < {days}, _log, null))" for days in range(1, max_horizon + 1)
    )
    return (
        steps.withColumn("_log", F.log1p(column))
        .groupBy(*keys)
        .agg(F.expr(f"{sql_array(log_sums)} AS _growth"))
        .selectExpr(*keys, "posexplode_outer(_growth) AS (_index, _log)")
        .selectExpr(*keys, "_index + 1 AS horizon", "expm1(_log) AS cumulative_return")
    )


def find_worst_paths(
    steps: DataFrame, group_key: str, path_key: str, top_n: int = 10
) -> DataFrame:
    """Return each group's ``top_n`` worst paths by compound return, with each path's worst day."""
    paths = (
        steps.filter("daily_return IS NOT NULL")
        .groupBy(group_key, path_key)
        .agg(
            compound_return("daily_return").alias("cumulative_return"),
            F.expr(
                "min(struct(daily_return AS worst_day, time_step AS worst_step)) AS _worst"
            ),
        )
    )
    # Spark keeps only each task's top rows per group before it shuffles for the ranking.
    rank = F.row_number().over(
        Window.partitionBy(group_key).orderBy("cumulative_return", path_key)
    )
    return (
        paths.filter("cumulative_return IS NOT NULL")
        .select(
            group_key,
            rank.alias("loss_rank"),
            path_key,
            "cumulative_return",
            "_worst.*",
        )
        .filter(F.col("loss_rank") <= top_n)
    )
