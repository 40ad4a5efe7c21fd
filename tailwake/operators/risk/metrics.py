"""Risk metrics over a table with one row per path or scenario, overall or per group.

Value at risk (VaR) is a signed return, negative for a loss. It is an observed value, and the
expected shortfall is the mean of the returns at or below it, ties included.
"""

from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.sql import sql_array
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.quantiles import (
    order_statistics,
    quantile_rank,
    quantiles,
)
from tailwake.runtime.workspace import materialize

RETURN_COLUMN = "cumulative_return"
CONFIDENCE_LEVELS = (95, 99)
# Percentiles reported for each measure.
PERCENTILES: Mapping[str, Sequence[int]] = {
    RETURN_COLUMN: (1, 5, 25, 50, 75, 95, 99),
    "sharpe_ratio": (5, 50, 95),
}
# Outcomes to report probabilities for, as SQL conditions on the return.
OUTCOME_CONDITIONS: Mapping[str, str] = {
    "loss": "< 0",
    "gain_10": "> 0.10",
    "gain_25": "> 0.25",
    "loss_10": "< -0.10",
    "loss_25": "< -0.25",
}
ANNUALIZED_METRICS = ("annualized_return", "annualized_vol", "sharpe_ratio")
EXTREME_DAY_METRICS = ("worst_day", "best_day")


def with_overall_group(df: DataFrame, key: str) -> DataFrame:
    """Duplicate each row with a null key, so that the null group aggregates to the grand total."""
    return df.withColumn(key, F.explode(F.array(key, F.lit(None))))


def describe_returns(
    results: DataFrame, by: Sequence[str] = (), column: str = RETURN_COLUMN
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of the returns."""
    return results.groupBy(*by).agg(
        F.count("*").alias("n_paths"),
        F.count(column).alias("n_returns"),
        F.avg(column).alias("mean_return"),
        F.stddev_samp(column).alias("stddev_return"),
        F.min(column).alias("min_return"),
        F.max(column).alias("max_return"),
    )


def summarize_performance(
    results: DataFrame,
    by: Sequence[str] = (),
    metrics: Sequence[str] = (*ANNUALIZED_METRICS, *EXTREME_DAY_METRICS),
) -> DataFrame:
    """Average each metric across paths."""
    means = (F.avg(metric).alias(f"mean_{metric}") for metric in metrics)
    return results.groupBy(*by).agg(F.count("*").alias("n_paths"), *means)


def compute_outcome_probabilities(
    results: DataFrame,
    by: Sequence[str] = (),
    column: str = RETURN_COLUMN,
    outcomes: Mapping[str, str] = OUTCOME_CONDITIONS,
) -> DataFrame:
    """Compute the fraction of all paths that meet each outcome condition.

    Returns are rounded to 12 decimals, so that a path that ends exactly on a threshold is not
    pushed over it by floating-point error.
    """
    aggs = (
        F.expr(share(column, cond)).alias(f"p_{name}")
        for name, cond in outcomes.items()
    )
    rounded = results.withColumn(column, F.round(column, 12))
    return rounded.groupBy(*by).agg(F.count("*").alias("n_paths"), *aggs)


def compute_quantile_profile(
    results: DataFrame,
    by: Sequence[str] = (),
    percentiles: Mapping[str, Sequence[int]] = PERCENTILES,
    exact: bool = True,
) -> DataFrame:
    """Return one row per group, ``measure`` and ``percentile``; null if a measure has no values."""
    probabilities = {
        f"p{level}": level / 100 for levels in percentiles.values() for level in levels
    }
    measures = results.unpivot(list(by), list(percentiles), "measure", "value")
    quantile_stats = quantiles(
        measures, "value", probabilities, [*by, "measure"], exact
    )
    struct_exprs = (
        f"struct('{measure}' AS measure, {level} AS percentile, "
        f"max(if(measure = '{measure}', p{level}.value, null)) AS value)"
        for measure, levels in percentiles.items()
        for level in levels
    )
    profile = quantile_stats.groupBy(*by).agg(
        F.expr(f"{sql_array(struct_exprs)} AS _profile")
    )
    return profile.select(*by, F.inline("_profile"))


def compute_tail_risk(
    results: DataFrame,
    by: Sequence[str] = (),
    column: str = RETURN_COLUMN,
    confidences: Sequence[float] = CONFIDENCE_LEVELS,
    exact: bool = True,
) -> DataFrame:
    """Return each group's ``n_paths`` and per-level columns such as ``var_95`` and ``es_97_5``."""
    tails = {str(level).replace(".", "_"): (100 - level) / 100 for level in confidences}
    return quantiles(results, column, tails, by, exact).selectExpr(
        *by,
        "n_values AS n_paths",
        *(f"`{level}`.value AS var_{level}" for level in tails),
        *(f"`{level}`.tail_mean AS es_{level}" for level in tails),
    )


def value_at_risk(
    results: DataFrame,
    by: Sequence[str] = (),
    column: str = RETURN_COLUMN,
    confidences: Sequence[float] = CONFIDENCE_LEVELS,
    exact: bool = True,
) -> DataFrame:
    """Return one row per group with its VaR at each confidence level."""
    risk = compute_tail_risk(results, by, column, confidences, exact)
    return risk.select(*by, "n_paths", risk.colRegex(r"`var_[\d_]+`"))


def expected_shortfall(
    results: DataFrame,
    by: Sequence[str] = (),
    column: str = RETURN_COLUMN,
    confidences: Sequence[float] = CONFIDENCE_LEVELS,
    exact: bool = True,
) -> DataFrame:
    """Return one row per group and confidence level with its VaR and expected shortfall."""
    tails = {level: (100 - level) / 100 for level in confidences}
    return _compute_tail_risk_by_level(results, by, column, "confidence", tails, exact)


def estimate_extreme_tail_risk(
    results: DataFrame,
    by: Sequence[str] = (),
    column: str = RETURN_COLUMN,
    per_mille: Sequence[int] = (1, 10, 25, 50),
) -> DataFrame:
    """Compute approximate VaR and the exact shortfall beyond it, for tail sizes in thousandths."""
    tails = {size: size / 1000 for size in per_mille}
    estimates = _compute_tail_risk_by_level(
        results, by, column, "tail_per_mille", tails, exact=False
    )
    return estimates.drop("n_tail")


def bootstrap_var_interval(
    results: DataFrame,
    by: Sequence[str] = (),
    confidence: int = 95,
    n_resamples: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Compute VaR with a 95% percentile bootstrap confidence interval.

    The k-th smallest of n draws with replacement is the sample's value at rank ``ceil(n * U)``,
    where U, the k-th smallest of n uniform draws, follows Beta(k, n - k + 1). So each resample
    takes one draw, not n, and the result has exactly the distribution of the full bootstrap.
    """
    var_rank = quantile_rank((100 - confidence) / 100)
    n_per_tail = max(1, n_resamples // 40)

    @F.pandas_udf("low bigint, high bigint")
    def interval_ranks(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        @cache
        def compute_rank_bounds(n: int, k: int) -> tuple[int, int]:
            draws = np.random.default_rng([seed, n]).beta(k, n - k + 1, n_resamples)
            sampled = np.sort(np.ceil(n * draws)).clip(1, n)
            return min(int(sampled[n_per_tail - 1]), k), max(
                int(sampled[-n_per_tail - 1]), k
            )

        return pd.DataFrame(
            map(compute_rank_bounds, sizes, ranks), columns=["low", "high"]
        )

    ranks = {
        f"var_{confidence}": var_rank,
        "var_low": lambda n: interval_ranks(n, var_rank(n))["low"],
        "var_high": lambda n: interval_ranks(n, var_rank(n))["high"],
    }
    return order_statistics(results, RETURN_COLUMN, ranks, by).selectExpr(
        *by, "n_values AS n_paths", *(f"{name}.value AS {name}" for name in ranks)
    )


def compare_groups(results: DataFrame, key: str) -> DataFrame:
    """Compute mean metrics, 95% tail risk and probability of loss per scenario group."""
    results = materialize(
        results.select(key, RETURN_COLUMN, "sharpe_ratio", "total_tail_pnl")
    )
    means = results.groupBy(key).agg(
        F.count("*").alias("n_scenarios"),
        F.avg(RETURN_COLUMN).alias("mean_return"),
        F.avg("sharpe_ratio").alias("mean_sharpe_ratio"),
        F.avg("total_tail_pnl").alias("mean_tail_pnl"),
        F.expr(share(RETURN_COLUMN, OUTCOME_CONDITIONS["loss"])).alias("p_loss"),
    )
    joined = join_per_group(
        means, compute_tail_risk(results, [key], confidences=[95]), [key], "left"
    )
    return joined.select(*means.drop("p_loss").columns, "var_95", "es_95", "p_loss")


def share(column: str, condition: str) -> str:
    """Build a SQL aggregate for the fraction of all rows (nulls included) meeting ``condition``."""
    return f"try_divide(count_if({column} {condition}), count(*))"


def _compute_tail_risk_by_level(
    results: DataFrame,
    by: Sequence[str],
    column: str,
    label: str,
    tails: Mapping[float, float],
    exact: bool,
) -> DataFrame:
    probabilities = {
        f"tail_{i}": probability for i, probability in enumerate(tails.values())
    }
    stats = quantiles(results, column, probabilities, by, exact)
    return stats.select(
        "*", F.posexplode(F.array(*probabilities)).alias("_i", "_tail")
    ).select(
        *by,
        F.lit(list(tails))[F.col("_i")].alias(label),
        F.col("n_values").alias("n_paths"),
        F.col("_tail.value").alias("value_at_risk"),
        "_tail.n_tail",
        F.col("_tail.tail_mean").alias("expected_shortfall"),
    )
