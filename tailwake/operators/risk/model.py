"""Factor model evaluated per cell, where a cell is one (position, step) row.

A position's return on a step (a trading day) is the sum of five components, plus optional
idiosyncratic noise::

    drift               annual_return / 252
    systematic          beta * market_shock
    sector_hit          vol_shock * |annual_volatility|, if the step shocks the position's sector
    credit_component    credit_spread_shock * credit_rating_score / 10
    momentum_component  momentum_factor * beta / 2

Each component is a position's loading times a step's factor move. A portfolio is therefore
equivalent to one position with the weighted sum of the loadings, which lets `portfolio` and
`exposures` value it without a position-level cross join. Use this module for cell-level results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.draws import seeded_row_hash, normal
from tailwake.functions.returns import TRADING_DAYS, is_tail_event
from tailwake.operators.common.joins import cross_join_cases
from tailwake.operators.common.missing import all_not_null
from tailwake.operators.risk.positions import index_categories

STEP_KEYS = ("scenario_id", "time_step")
# Required inputs: instruments and steps with a null in any of these cannot be valued.
INSTRUMENT_INPUTS = (
    "annual_return",
    "annual_volatility",
    "beta",
    "credit_rating_score",
)
STEP_INPUTS = ("market_shock", "vol_shock", "credit_spread_shock", "momentum_factor")
STEP_COLUMNS = (*STEP_INPUTS, "sector_shock_idx")

# Loadings that apply on every step, unlike ``sector_beta``.
COMMON_LOADINGS = ("drift", "beta", "credit_beta")
# The factor move that multiplies each loading. ``hit_beta`` is the loading on the shocked sector.
FACTOR_MOVE_EXPRS = {
    "drift": "1D",
    "beta": "(market_shock + momentum_factor / 2)",
    "credit_beta": "credit_spread_shock",
    "hit_beta": "vol_shock",
}
COMPONENTS = {
    "drift": "drift",
    "systematic": "beta * market_shock",
    "sector_hit": "hit_beta * vol_shock",
    "credit_component": "credit_beta * credit_spread_shock",
    "momentum_component": "beta * momentum_factor / 2",
}


def with_loadings(
    positions: DataFrame, periods_per_year: int = TRADING_DAYS
) -> DataFrame:
    """Add each position's factor loadings and idiosyncratic volatility, ``noise_vol``."""
    return positions.selectExpr(
        "*",
        f"annual_return / {periods_per_year} AS drift",
        "credit_rating_score / 10 AS credit_beta",
        "abs(annual_volatility) AS sector_beta",
        f"abs(annual_volatility) / {math.sqrt(periods_per_year)}D AS noise_vol",
    )


def usable_instruments(
    instruments: DataFrame, periods_per_year: int = TRADING_DAYS
) -> DataFrame:
    """Keep instruments with all required inputs, add loadings and sector indices, and drop weights.

    Sectors are indexed before filtering, so dropping an instrument does not change any index.
    """
    valid_instruments = index_categories(instruments).filter(
        all_not_null(INSTRUMENT_INPUTS)
    )
    return with_loadings(valid_instruments, periods_per_year).drop("weight")


def filter_valid_steps(shocks: DataFrame, keys: Sequence[str] = STEP_KEYS) -> DataFrame:
    """Keep steps with all required inputs and select their keys and model factor columns."""
    return shocks.filter(all_not_null(STEP_INPUTS)).select(*keys, *STEP_COLUMNS)


def with_components(cells: DataFrame) -> DataFrame:
    """Add the five components and their sum, ``daily_return``, to rows of loadings and factors."""
    components = cells.withColumns(
        {name: F.expr(formula) for name, formula in COMPONENTS.items()}
    )
    return components.withColumn("daily_return", F.expr(" + ".join(COMPONENTS)))


def revalue(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Cross join positions with steps and add ``hit_beta``. Pass the unbounded side as ``df``."""
    hit_beta = F.expr("if(sector_idx = sector_shock_idx, sector_beta, 0)")
    return cross_join_cases(df, cases).withColumn("hit_beta", hit_beta)


def with_factor_returns(
    cells: DataFrame,
    noise_seed: int | None = None,
    cell_keys: Sequence[str] = (*STEP_KEYS, "instrument_id"),
) -> DataFrame:
    """Add each cell's components, ``idio_noise``, ``daily_return`` and ``weighted_return``.

    The noise is deterministic given the seed and the cell's keys. Without a seed it is 0.
    """
    noise = F.lit(0.0)
    if noise_seed is not None:
        noise = normal(seeded_row_hash(noise_seed, cell_keys), "idio_noise") * F.col(
            "noise_vol"
        )
    return (
        with_components(cells)
        .withColumn("idio_noise", noise)
        .withColumn("daily_return", F.expr("daily_return + idio_noise"))
        .withColumn("weighted_return", F.expr("weight * daily_return"))
    )


def zero_unless_tail_event(column: str) -> Column:
    """Return the column's value on steps with an extreme market move, and 0 otherwise."""
    return F.when(is_tail_event(), F.col(column)).otherwise(0.0)


def roll_up_cells(cells: DataFrame, keys: Sequence[str] = STEP_KEYS) -> DataFrame:
    """Compute each step's portfolio return and unweighted cross-sectional mean and volatility."""
    return cells.groupBy(*keys).agg(
        F.sum("weighted_return").alias("portfolio_daily_return"),
        F.avg("daily_return").alias("avg_instrument_return"),
        F.stddev_samp("daily_return").alias("cross_section_vol"),
        F.sum(zero_unless_tail_event("weighted_return")).alias("tail_event_pnl"),
        F.count("*").alias("n_instruments"),
    )
