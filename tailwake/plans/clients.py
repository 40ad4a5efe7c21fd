"""Position, risk and performance jobs for client portfolios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwake.operators.common.missing import all_not_null
from tailwake.operators.risk import (
    bookings,
    exposures,
    factors,
    model,
    paths,
    positions,
    risk_parity,
    volatility,
)
from tailwake.runtime.workspace import resolve_output_folder
from tailwake.sources.tables import read_table, write_table

_LOT_KEYS = ("holding_id", "portfolio_id")
_STRESS_STEP_KEYS = ("stress_name", "time_step")


def prepare_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform raw lots and instrument data to the positions schema.

    Lots with a null or unknown instrument are written to ``rejected/holdings``.
    """
    holdings = read_table(spark, data_dir, "holdings")
    instruments = read_table(spark, data_dir, "instruments")
    unmatched = positions.find_unmatched_lots(holdings, instruments)
    write_table(
        unmatched, f"{resolve_output_folder(spark, output_dir)}/rejected/holdings"
    )
    return positions.build_lot_positions(holdings, instruments)


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each portfolio's lots and normalize its weights to sum to 1."""
    netted = positions.net_lots(read_table(spark, data_dir, "holdings"))
    return positions.normalize_weights(netted, "raw_weight", ["portfolio_id"])


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each lot's sector index, which is used to match sector shocks."""
    sectors = positions.index_categories(read_table(spark, data_dir, "instruments"))
    lots = read_table(spark, data_dir, "holdings").join(
        sectors, "instrument_id", "left"
    )
    return lots.select("holding_id", "instrument_id", "sector", "sector_idx")


def factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each lot at each stress step and break its return down by factor."""
    lots = positions.normalize_weights(_load_lots(spark, data_dir), by=["portfolio_id"])
    revalued = model.revalue(
        lots.filter("weight IS NOT NULL"), _load_stress_steps(spark, data_dir)
    )
    return model.with_factor_returns(revalued).select(
        *_STRESS_STEP_KEYS,
        *_LOT_KEYS,
        *model.COMPONENTS,
        "daily_return",
        "weighted_return",
    )


def revalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's return on each historical market day, using current holdings."""
    returns = exposures.compute_exposure_returns(
        _load_exposures(spark, data_dir), _load_market_days(spark, data_dir)
    )
    return returns.select("portfolio_id", "trade_date", "daily_return")


def stress_test_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each portfolio under each named stress scenario."""
    return exposures.run_stress_test(
        _load_exposures(spark, data_dir), _load_stress_steps(spark, data_dir)
    )


def historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's one-day VaR and expected shortfall by historical simulation."""
    return exposures.compute_historical_var(
        _load_exposures(spark, data_dir), _load_market_days(spark, data_dir)
    )


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each portfolio's weights and factor exposures by sector and in total."""
    return exposures.roll_up_exposures(_load_lots(spark, data_dir))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each portfolio so that its instruments have equal risk contributions."""
    instruments = model.usable_instruments(read_table(spark, data_dir, "instruments"))
    holdings = read_table(spark, data_dir, "holdings")
    return risk_parity.compute_risk_parity_weights(
        holdings, instruments, _load_market_days(spark, data_dir)
    )


def annualize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's booked return, volatility and Sharpe ratio per calendar year."""
    returns = _load_booked_returns(spark, data_dir).withColumn(
        "trade_year", F.year("trade_date")
    )
    return paths.compute_path_stats(returns, ["portfolio_id", "trade_year"]).selectExpr(
        "portfolio_id",
        "trade_year",
        "n_steps AS n_days",
        "cumulative_return",
        "annualized_return",
        "annualized_vol",
        "sharpe_ratio",
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's deepest fall from an earlier peak."""
    return bookings.max_drawdown(_load_booked_returns(spark, data_dir))


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often booked losses breached the rolling one-day 99% VaR."""
    return bookings.var_backtest(_load_booked_returns(spark, data_dir))


def pnl_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile modeled and booked returns to measure how much the risk model explains."""
    return exposures.explain_returns(
        _load_booked_returns(spark, data_dir),
        _load_exposures(spark, data_dir),
        _load_market_days(spark, data_dir),
    )


def factor_loadings_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each portfolio's market factor loadings from its booked returns."""
    market = read_table(spark, data_dir, "market_history").filter(
        all_not_null(factors.FITTED_LOADINGS)
    )
    return factors.fit_factor_loadings(
        _load_booked_returns(spark, data_dir).join(market, "trade_date")
    )


def volatility_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility clustering model per portfolio and forecast next-period volatility."""
    return volatility.fit_volatility_model(_load_booked_returns(spark, data_dir))


def _load_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    holdings = read_table(spark, data_dir, "holdings")
    return exposures.get_valid_lots(
        holdings, read_table(spark, data_dir, "instruments")
    )


def _load_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposures.aggregate_exposures(_load_lots(spark, data_dir), "portfolio_id")


def _load_stress_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.filter_valid_steps(
        read_table(spark, data_dir, "stress_shocks"), _STRESS_STEP_KEYS
    )


def _load_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.filter_valid_steps(
        read_table(spark, data_dir, "market_history"), ["trade_date"]
    )


def _load_booked_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.get_latest_booked_returns(
        read_table(spark, data_dir, "booked_returns")
    )
