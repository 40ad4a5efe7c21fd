"""Jobs that analyze the house portfolio under the input scenarios."""

from pyspark.sql import DataFrame, SparkSession

from tailwake.operators.risk import (
    attribution,
    clustering,
    metrics,
    min_shortfall,
    report,
    reverse_stress,
)
from tailwake.operators.risk.portfolio import NoiseConfig
from tailwake.plans.inputs import load_delivered_steps, load_house_portfolio
from tailwake.runtime.workspace import materialize
from tailwake.sources.tables import read_table

NOISE_SEED = 141


def portfolio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio return and cross-sectional volatility for each scenario day."""
    return load_house_portfolio(spark, data_dir).daily(
        load_delivered_steps(spark, data_dir)
    )


def portfolio_daily_noisy(
    spark: SparkSession, data_dir: str, seed: int = NOISE_SEED
) -> DataFrame:
    """Compute daily portfolio returns under the full model, with seeded idiosyncratic noise."""
    return load_house_portfolio(spark, data_dir).daily(
        load_delivered_steps(spark, data_dir), NoiseConfig(seed)
    )


def tail_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P&L on days with extreme market moves, by scenario and asset class."""
    shocks = read_table(spark, data_dir, "shocks")
    return attribution.tail_pnl(load_house_portfolio(spark, data_dir), shocks)


def return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each scenario's return to drift, market, sector, credit and momentum."""
    steps = load_delivered_steps(spark, data_dir)
    return attribution.return_attribution(load_house_portfolio(spark, data_dir), steps)


def shortfall_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the one-day 99% expected shortfall to the instruments."""
    steps = load_delivered_steps(spark, data_dir)
    return attribution.shortfall_contributions(
        load_house_portfolio(spark, data_dir), steps
    )


def sector_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in VaR and expected shortfall from selling each sector individually."""
    steps = load_delivered_steps(spark, data_dir)
    return attribution.sector_what_if(load_house_portfolio(spark, data_dir), steps)


def min_shortfall_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sector weights that minimize the one-day 95% expected shortfall."""
    steps = load_delivered_steps(spark, data_dir)
    return min_shortfall.min_shortfall_weights(
        load_house_portfolio(spark, data_dir), steps
    )


def reverse_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shock multiplier at which the portfolio loses 25% in each scenario."""
    step_returns = load_house_portfolio(spark, data_dir).step_returns(
        load_delivered_steps(spark, data_dir)
    )
    return reverse_stress.reverse_stress_test(step_returns)


def risk_by_scenario_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the portfolio's risk across scenario sets."""
    return metrics.compare_groups(
        _compute_results_with_scenario_set(spark, data_dir), "scenario_set"
    )


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full risk report for each scenario set."""
    return report.build_risk_report(
        materialize(_compute_results_with_scenario_set(spark, data_dir)),
        ["scenario_set"],
    )


def scenario_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the scenarios by outcome and select one representative per cluster."""
    return clustering.reduce_scenarios(_compute_scenario_results(spark, data_dir))


def _compute_scenario_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_house_portfolio(spark, data_dir).scenario_results(
        load_delivered_steps(spark, data_dir)
    )


def _compute_results_with_scenario_set(spark: SparkSession, data_dir: str) -> DataFrame:
    scenarios = read_table(spark, data_dir, "scenarios")
    return _compute_scenario_results(spark, data_dir).join(
        scenarios, "scenario_id", "left"
    )
