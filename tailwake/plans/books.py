"""Risk metrics for trading books, computed from a pricing system's return paths."""

from pyspark.sql import DataFrame, SparkSession

from tailwake.operators.risk import metrics, paths
from tailwake.sources.tables import read_table

_PATH_KEYS = ("book", "path_id")
_BOOK_KEYS = ("book",)


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each path's daily returns, both excluding and including total-loss days."""
    return paths.compound_returns(_steps(spark, data_dir), _PATH_KEYS)


def path_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-path mean, volatility, best and worst days, annual metrics and Sharpe ratio."""
    return _load_path_stats(spark, data_dir).drop("cumulative_return")


def worst_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's ten worst paths and the worst day of each path."""
    return paths.find_worst_paths(_steps(spark, data_dir), *_PATH_KEYS)


def describe_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of cumulative returns, per book and overall."""
    return metrics.describe_returns(
        _load_path_stats_with_overall(spark, data_dir), _BOOK_KEYS
    )


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the path performance metrics, per book and overall.

    Covers annualised return and volatility, Sharpe ratio, and best and worst daily returns.
    """
    return metrics.summarize_performance(
        _load_path_stats_with_overall(spark, data_dir), _BOOK_KEYS
    )


def outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a loss and of large gains and losses, per book and overall."""
    return metrics.compute_outcome_probabilities(
        _load_path_stats_with_overall(spark, data_dir), _BOOK_KEYS
    )


def quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each book's cumulative returns and Sharpe ratios."""
    return metrics.compute_quantile_profile(
        _load_path_stats(spark, data_dir), _BOOK_KEYS
    )


def value_at_risk(
    spark: SparkSession, data_dir: str, max_horizon: int = 10
) -> DataFrame:
    """Compute each book's exact 95% and 99% VaR for horizons of 1 to ``max_horizon`` days."""
    steps_in_horizon = read_table(spark, data_dir, "return_paths").filter(
        f"time_step < {max_horizon}"
    )
    returns = paths.compute_horizon_returns(
        paths.deduplicate_returns(steps_in_horizon, _PATH_KEYS), _PATH_KEYS, max_horizon
    )
    return metrics.value_at_risk(returns, ["book", "horizon"])


def expected_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact VaR and expected shortfall (mean tail loss), per book and overall."""
    return metrics.expected_shortfall(
        _load_path_stats_with_overall(spark, data_dir), _BOOK_KEYS
    )


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate VaR and expected shortfall at extreme quantiles, per book and overall."""
    return metrics.estimate_extreme_tail_risk(
        _load_path_stats_with_overall(spark, data_dir), _BOOK_KEYS
    )


def bootstrap_var_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each book's 95% VaR to show if it has enough paths."""
    return metrics.bootstrap_var_interval(_load_path_stats(spark, data_dir), _BOOK_KEYS)


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.deduplicate_returns(
        read_table(spark, data_dir, "return_paths"), _PATH_KEYS
    )


def _load_path_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.compute_path_stats(_steps(spark, data_dir), _PATH_KEYS)


def _load_path_stats_with_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_overall_group(_load_path_stats(spark, data_dir), "book")
