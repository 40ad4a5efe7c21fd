"""Portfolio return and risk attribution by factor, asset class, instrument and sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.returns import compound_return, is_tail_event
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.sizing import create_empty_df, materialize_summary
from tailwake.operators.risk import model
from tailwake.operators.risk.exposures import (
    aggregate_exposures,
    compute_exposure_returns,
)
from tailwake.operators.risk.metrics import compute_tail_risk
from tailwake.operators.risk.model import COMMON_LOADINGS, COMPONENTS, FACTOR_MOVE_EXPRS
from tailwake.operators.risk.portfolio import Portfolio
from tailwake.operators.risk.positions import ZERO_TOTAL_TOLERANCE
from tailwake.runtime.workspace import materialize

_CONTRIBUTIONS_SCHEMA = (
    "instrument_id bigint, weight double, contribution double, share double"
)


def return_attribution(portfolio: Portfolio, steps: DataFrame) -> DataFrame:
    """Decompose each scenario's summed daily returns into the model's five components."""
    return (
        portfolio.step_returns(steps)
        .groupBy("scenario_id")
        .agg(
            F.count("*").alias("n_steps"),
            *(F.sum(name).alias(name) for name in COMPONENTS),
        )
        .withColumn("total_return", F.expr(" + ".join(COMPONENTS)))
    )


def tail_pnl(
    portfolio: Portfolio, shocks: DataFrame, by: str = "asset_class"
) -> DataFrame:
    """Compute P&L per scenario and instrument group on all tail days and on downside tail days.

    Accepts raw shocks, including duplicates.
    """
    # Collapse each scenario's non-tail steps into one placeholder row to minimize the shuffle.
    steps = (
        model.filter_valid_steps(shocks)
        .withColumn(
            "time_step", F.when(is_tail_event(), F.col("time_step")).otherwise(-1)
        )
        .dropDuplicates(list(model.STEP_KEYS))
    )
    exposures = aggregate_exposures(portfolio.positions, by, normalize=False)
    return (
        compute_exposure_returns(steps, exposures)
        .groupBy("scenario_id", by)
        .agg(
            F.expr("count_if(time_step >= 0) AS n_tail_steps"),
            F.expr("sum(if(time_step >= 0, daily_return, 0)) AS tail_pnl"),
            F.expr(
                "sum(if(time_step >= 0 AND market_shock < 0, daily_return, 0)) AS down_pnl"
            ),
        )
    )


def shortfall_contributions(
    portfolio: Portfolio, steps: DataFrame, confidence: int = 99
) -> DataFrame:
    """Compute each instrument's contribution to one-day expected shortfall, pooling all steps.

    An instrument's mean tail return equals its return under the tail's mean factor moves, so the
    tail is pre-aggregated to one row per sector before it is joined to the instruments.
    """
    move_exprs = (f"{move} AS {name}_move" for name, move in FACTOR_MOVE_EXPRS.items())
    step_returns = materialize(
        portfolio.step_returns(steps).selectExpr(
            "daily_return", "sector_shock_idx", *move_exprs
        )
    )
    risk = compute_tail_risk(
        step_returns, column="daily_return", confidences=[confidence]
    ).first()
    if risk is None:
        return create_empty_df(steps.sparkSession, _CONTRIBUTIONS_SCHEMA)
    tail = step_returns.filter(F.col("daily_return") <= risk[f"var_{confidence}"])

    sums = [F.sum(f"{name}_move").alias(f"{name}_move") for name in FACTOR_MOVE_EXPRS]
    by_sector = materialize_summary(
        tail.groupBy(F.col("sector_shock_idx").alias("sector_idx")).agg(*sums)
    )
    totals = materialize_summary(by_sector.agg(*sums).drop("hit_beta_move"))
    common_return = " + ".join(f"{name} * {name}_move" for name in COMMON_LOADINGS)
    # drift_move is 1 on every step, so its sum is the number of tail steps.
    contribution = f"weight * ({common_return} + sector_beta * coalesce(hit_beta_move, 0)) / drift_move"
    return (
        join_per_group(portfolio.positions, totals, [])
        .join(by_sector.select("sector_idx", "hit_beta_move"), "sector_idx", "left")
        .selectExpr("instrument_id", "weight", f"{contribution} AS contribution")
        .withColumn(
            "share", F.try_divide("contribution", F.lit(risk[f"es_{confidence}"]))
        )
    )


def sector_what_if(
    portfolio: Portfolio, steps: DataFrame, confidence: int = 95
) -> DataFrame:
    """Compute tail risk across scenarios with each sector in turn sold and reinvested pro rata.

    Each sector is valued as one position. Its return is subtracted from the portfolio's, and the
    result is divided by the remaining weight.
    """
    sectors = portfolio.with_totals(portfolio.sectors).selectExpr(
        "sector",
        "sector_idx",
        "bigint(total.n_instruments) - n_instruments AS n_instruments",
        "1 - net_weight / total.net_weight AS _kept",
        f"abs(total.net_weight - net_weight) > {ZERO_TOTAL_TOLERANCE} * total.gross_weight AS _scalable",
        *(
            f"weighted_{name} / total.net_weight AS {name}"
            for name in (*COMMON_LOADINGS, "sector_beta")
        ),
    )
    # The sentinel sector_idx -1 excludes nothing and provides the full-portfolio baseline.
    baseline = sectors.limit(1).selectExpr("-1 AS sector_idx", "1D AS _kept")
    exclusions = (
        sectors.filter("_scalable")
        .drop("sector", "n_instruments", "_scalable")
        .unionByName(baseline, allowMissingColumns=True)
        .fillna(0)
    )

    portfolio_returns = portfolio.step_returns(steps).selectExpr(
        *steps.columns, "daily_return AS _whole"
    )
    returns = (
        model.with_components(model.revalue(portfolio_returns, exclusions))
        .withColumn("_rest", F.expr("(_whole - daily_return) / _kept"))
        .groupBy("scenario_id", "sector_idx")
        .agg(compound_return("_rest").alias("cumulative_return"))
    )
    var_col = f"var_{confidence}"
    es_col = f"es_{confidence}"
    risk = materialize_summary(
        compute_tail_risk(returns, ["sector_idx"], confidences=[confidence])
    )
    baseline_risk = risk.filter("sector_idx = -1").selectExpr(
        f"{var_col} AS _var", f"{es_col} AS _es"
    )
    return join_per_group(
        sectors.join(risk, "sector_idx", "left"), baseline_risk, []
    ).selectExpr(
        "sector",
        "n_instruments",
        var_col,
        es_col,
        f"{var_col} - _var AS var_change",
        f"{es_col} - _es AS es_change",
    )
