"""Historical performance metrics computed from each portfolio's booked daily returns.

Once restatements are resolved, a portfolio has at most one row per calendar day. That bounds the
size of the windows and arrays below, regardless of the number of bookings.
"""

import math

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailwake.functions.returns import TRADING_DAYS

# Drawdowns that differ by less than this are treated as equal.
_DRAWDOWN_TOLERANCE = 1e-12
_DAYS_PER_CHUNK = 1_000


def get_latest_booked_returns(bookings: DataFrame) -> DataFrame:
    """Return the latest booked return per portfolio and day, dropping days where it is null."""
    return (
        bookings.groupBy("portfolio_id", "trade_date")
        .agg(F.max_by("daily_return", "booking_id").alias("daily_return"))
        .where("daily_return IS NOT NULL")
    )


def build_return_series(daily_returns: DataFrame, min_days: int) -> DataFrame:
    """Collect date-ordered ``dates`` and ``returns`` per portfolio with at least ``min_days``."""
    return (
        daily_returns.groupBy("portfolio_id")
        .agg(F.expr("collect_list((trade_date, daily_return)) AS _days"))
        .where(F.size("_days") >= min_days)
        .withColumn("_days", F.sort_array("_days"))
        .selectExpr(
            "portfolio_id", "_days.trade_date AS dates", "_days.daily_return AS returns"
        )
    )


def max_drawdown(daily_returns: DataFrame) -> DataFrame:
    """Compute each portfolio's maximum drawdown, excluding days of total loss."""
    portfolio_window = Window.partitionBy("portfolio_id")
    running_window = portfolio_window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    peak = F.greatest(F.max("_log_wealth").over(running_window), F.lit(0.0))
    is_trough = f"_deepest < -{_DRAWDOWN_TOLERANCE} AND _drawdown <= _deepest + {_DRAWDOWN_TOLERANCE}"
    return (
        daily_returns.where("daily_return > -1")
        .withColumn("_log_wealth", F.sum(F.log1p("daily_return")).over(running_window))
        .withColumn("_drawdown", F.expm1(F.col("_log_wealth") - peak))
        .withColumn("_deepest", F.min("_drawdown").over(portfolio_window))
        .groupBy("portfolio_id")
        .agg(
            F.count("*").alias("n_days"),
            F.min("_drawdown").alias("max_drawdown"),
            F.expr(f"min(trade_date) FILTER (WHERE {is_trough}) AS trough_date"),
            F.max_by("_drawdown", "trade_date").alias("final_drawdown"),
        )
    )


def var_backtest(
    daily_returns: DataFrame, window: int = TRADING_DAYS, confidence: int = 99
) -> DataFrame:
    """Count each portfolio's breaches of its historical VaR over the preceding ``window`` days."""
    rank = math.ceil(window * (100 - confidence) / 100)

    def backtest_portfolio(returns: np.ndarray) -> tuple[int, int, float, int]:
        lookbacks = sliding_window_view(returns[:-1], window)
        var_estimates = np.empty(len(lookbacks))
        for start in range(0, len(lookbacks), _DAYS_PER_CHUNK):
            chunk = slice(start, start + _DAYS_PER_CHUNK)
            var_estimates[chunk] = np.partition(lookbacks[chunk], rank - 1)[:, rank - 1]
        breaches = np.flatnonzero(returns[window:] < var_estimates) + window
        return (
            len(var_estimates),
            len(breaches),
            var_estimates.mean(),
            breaches.max(initial=-1),
        )

    @F.pandas_udf(
        "n_tested bigint, n_breaches bigint, mean_var double, last_breach int"
    )
    def backtest_udf(series: pd.Series) -> pd.DataFrame:
        columns = ["n_tested", "n_breaches", "mean_var", "last_breach"]
        return pd.DataFrame(map(backtest_portfolio, series), columns=columns)

    results = build_return_series(daily_returns, window + 1).withColumn(
        "test", backtest_udf("returns")
    )
    return results.selectExpr(
        "portfolio_id",
        "test.n_tested",
        "test.n_breaches",
        "test.n_breaches / test.n_tested AS breach_rate",
        "test.mean_var",
        "get(dates, test.last_breach) AS last_breach_date",
    )
