"""Multi-portfolio risk, aggregating each portfolio to one exposure row before joining to steps."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailwake.functions.returns import (
    TRADING_DAYS,
    compound_return_with_total_loss,
    volatility,
)
from tailwake.operators.common.joins import cross_join_cases
from tailwake.operators.common.quantiles import quantile_rank
from tailwake.operators.risk import model
from tailwake.operators.risk.metrics import CONFIDENCE_LEVELS
from tailwake.operators.risk.model import COMMON_LOADINGS
from tailwake.operators.risk.positions import is_normalizable

# Residuals within this tolerance are treated as equal.
_GAP_TOLERANCE = 1e-12


def get_valid_lots(holdings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return lots with a non-null weight and a valid instrument, joined to its loadings."""
    return holdings.filter("weight IS NOT NULL").join(
        model.usable_instruments(instruments), "instrument_id"
    )


def aggregate_exposures(
    positions: DataFrame, by: str, normalize: bool = True
) -> DataFrame:
    """Sum weighted loadings per group, with ``sectors`` and ``sector_betas`` as parallel arrays.

    With ``normalize``, each group's weights are scaled to sum to 1, and groups whose weights sum
    to zero are dropped.
    """
    sums = (
        F.expr(f"sum(weight * {name}) AS {name}")
        for name in (*COMMON_LOADINGS, "sector_beta")
    )
    sector_totals = positions.groupBy(by, "sector_idx").agg(
        F.sum("weight").alias("weight"), *sums
    )
    group_totals = sector_totals.groupBy(by).agg(
        (F.sum("weight") if normalize else F.lit(1.0)).alias("_total"),
        *(F.sum(name).alias(name) for name in COMMON_LOADINGS),
        F.expr(
            "collect_list((sector_idx, sector_beta)) FILTER (WHERE sector_idx >= 0) AS _entries"
        ),
    )
    return group_totals.filter(is_normalizable("_total")).selectExpr(
        by,
        *(f"{name} / _total AS {name}" for name in COMMON_LOADINGS),
        "_entries.sector_idx AS sectors",
        "transform(_entries.sector_beta, loading -> loading / _total) AS sector_betas",
    )


def compute_exposure_returns(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute the return for each exposure row and step. Pass the unbounded side as ``df``."""
    return _with_returns(cross_join_cases(df, cases))


def explain_returns(
    booked_returns: DataFrame, exposures: DataFrame, days: DataFrame
) -> DataFrame:
    """Measure how well each portfolio's exposures explain its booked daily returns on ``days``.

    ``gap`` is the residual (booked minus modelled). Window partitions are bounded by the calendar.
    """
    joined = (
        booked_returns.selectExpr(
            "portfolio_id", "trade_date", "daily_return AS booked"
        )
        .join(days, "trade_date", "left")
        .join(exposures, "portfolio_id", "left")
    )
    unexplained_share = F.try_divide(volatility("gap"), volatility("booked")) ** 2
    max_abs_gap = F.max(F.abs("gap")).over(Window.partitionBy("portfolio_id"))
    return (
        _with_returns(joined)
        .selectExpr(
            "portfolio_id", "trade_date", "booked", "booked - daily_return AS gap"
        )
        .withColumns(
            {"booked": F.expr("if(gap IS NULL, null, booked)"), "widest": max_abs_gap}
        )
        .groupBy("portfolio_id")
        .agg(
            F.count("*").alias("n_booked"),
            F.count("gap").alias("n_matched"),
            F.avg("gap").alias("mean_gap"),
            (volatility("gap") * math.sqrt(TRADING_DAYS)).alias("tracking_error"),
            (1 - unexplained_share).alias("explained_share"),
            F.max("widest").alias("max_abs_gap"),
            F.expr(
                f"min(if(abs(gap) >= widest - {_GAP_TOLERANCE}, trade_date, null)) AS max_gap_date"
            ),
        )
    )


def run_stress_test(exposures: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute each portfolio's worst daily return and compound return per named stress path."""
    return (
        compute_exposure_returns(exposures, steps)
        .groupBy("portfolio_id", "stress_name")
        .agg(
            F.count("*").alias("n_steps"),
            F.min("daily_return").alias("worst_day"),
            compound_return_with_total_loss("daily_return").alias("cumulative_return"),
        )
    )


def compute_historical_var(
    exposures: DataFrame,
    days: DataFrame,
    confidences: Sequence[int] = CONFIDENCE_LEVELS,
) -> DataFrame:
    """Compute each portfolio's one-day VaR and expected shortfall by historical simulation.

    A portfolio's returns (at most one per calendar day) are computed and sorted in its partition.
    """
    metric_columns = [
        f"{metric}_{level}" for level in confidences for metric in ("var", "es")
    ]
    ranked = (
        compute_exposure_returns(exposures, days)
        .groupBy("portfolio_id")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("sort_array(collect_list(daily_return)) AS _sorted"),
        )
    )
    for level in confidences:
        rank = quantile_rank((100 - level) / 100)(F.col("n_days")).cast("int")
        ranked = (
            ranked.withColumn(f"var_{level}", F.element_at("_sorted", rank))
            .withColumn("_tail", F.expr(f"filter(_sorted, r -> r <= var_{level})"))
            .withColumn(
                f"es_{level}",
                F.expr("aggregate(_tail, 0D, (a, r) -> a + r) / size(_tail)"),
            )
        )
    return ranked.select("portfolio_id", "n_days", *metric_columns)


def roll_up_exposures(lots: DataFrame) -> DataFrame:
    """Aggregate each portfolio's weights and factor exposures by sector, with a total row."""
    metric_exprs = {
        "net_weight": "weight",
        "gross_weight": "abs(weight)",
        "expected_return": "weight * annual_return",
        "market_exposure": "weight * beta",
        "credit_exposure": "weight * credit_beta",
        "vol_exposure": "weight * sector_beta",
    }
    grouping_sets = [["portfolio_id", "sector"], ["portfolio_id"]]
    sums = lots.groupingSets(grouping_sets, "portfolio_id", "sector").agg(
        F.expr("grouping(sector) = 1 AS is_total"),
        F.count("*").alias("n_lots"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()),
    )
    # Each window partition has one row per sector, regardless of the number of lots.
    total = F.expr("max(if(is_total, net_weight, null))").over(
        Window.partitionBy("portfolio_id")
    )
    divisors = dict.fromkeys(metric_exprs, "_total") | {"gross_weight": "abs(_total)"}
    return (
        sums.withColumn("_total", total)
        .filter(is_normalizable("_total"))
        .selectExpr(
            "portfolio_id",
            "is_total",
            "sector",
            "n_lots",
            *(f"{name} / {divisor} AS {name}" for name, divisor in divisors.items()),
        )
    )


def _with_returns(df: DataFrame) -> DataFrame:
    """Add the return components and ``daily_return`` to exposures joined with step factors."""
    shocked_index = "int(array_position(sectors, sector_shock_idx)) - 1"
    hit_beta = F.expr(f"coalesce(get(sector_betas, {shocked_index}), 0)")
    return model.with_components(df.withColumn("hit_beta", hit_beta))
