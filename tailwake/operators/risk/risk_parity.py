"""Risk parity (equal risk contribution) portfolio weights.

Instrument returns are linear in two common factors and the move of the sector shocked that day.
Their covariance matrix is therefore the sum of a diagonal matrix, one outer product per sector and
a rank-five term. Sector moments are joined to the instruments, so neither Spark nor the solver ever
materializes pairs of instruments or sectors.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tailwake.operators.common.sizing import create_empty_df
from tailwake.operators.risk.model import FACTOR_MOVE_EXPRS

# Per-instrument terms of the three covariance components. The last five form the low-rank one.
_COVARIANCE_TERMS = {
    "own": "pow(noise_vol, 2)",
    "in_sector": "sector_beta * sqrt(hit_square)",
    "beta": "beta",
    "credit_beta": "credit_beta",
    "with_market": "sector_beta * hit_with_market",
    "with_credit": "sector_beta * hit_with_credit",
    "mean_hit": "sector_beta * hit_mean",
}
_SCHEMA = "portfolio_id bigint, instrument_id bigint, weight double, daily_vol double"
_MAX_NEWTON_STEPS = 500


@dataclass(frozen=True)
class Covariance:
    """A covariance matrix in factored form.

    Represents ``diag(own) + shared @ core @ shared.T`` plus the outer product of ``in_sector`` with
    itself within each sector. Instruments must be sorted by ``sectors``, which holds contiguous
    zero-based indices.
    """

    own: np.ndarray
    sectors: np.ndarray
    in_sector: np.ndarray
    shared: np.ndarray
    core: np.ndarray

    def diagonal(self) -> np.ndarray:
        return (
            self.own
            + self.in_sector**2
            + np.vecdot(self.shared @ self.core, self.shared)
        )

    def times(self, x: np.ndarray) -> np.ndarray:
        sector_term = (
            self.in_sector * np.bincount(self.sectors, self.in_sector * x)[self.sectors]
        )
        return (
            self.own * x + sector_term + self.shared @ (self.core @ (x @ self.shared))
        )

    def solve(self, ridge: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Solve ``(C + diag(ridge)) @ x = y`` with the Sherman-Morrison and Woodbury identities."""
        diagonal = (self.own + ridge)[:, None]
        in_sector = self.in_sector[:, None]
        scaled = np.column_stack([in_sector, y, self.shared]) / diagonal
        sector_offsets = np.searchsorted(self.sectors, np.arange(self.sectors[-1] + 1))
        sums = np.add.reduceat(in_sector * scaled, sector_offsets)
        block_solution = (
            scaled[:, 1:]
            - scaled[:, :1] * (sums[:, 1:] / (1 + sums[:, :1]))[self.sectors]
        )
        projected = self.core @ (self.shared.T @ block_solution)
        correction = np.linalg.solve(
            np.eye(len(projected)) + projected[:, 1:], projected[:, 0]
        )
        return block_solution[:, 0] - block_solution[:, 1:] @ correction


def compute_risk_parity_weights(
    holdings: DataFrame, instruments: DataFrame, daily_shocks: DataFrame
) -> DataFrame:
    """Compute each held instrument's risk parity ``weight`` and its portfolio's ``daily_vol``.

    Expects valid instruments and shocks. Returns no rows if there are fewer than two days. Lots are
    deduplicated by instrument first, so the instrument master bounds each portfolio's array size.
    """
    factor_moves = daily_shocks.selectExpr(
        "sector_shock_idx AS sector_idx",
        f"{FACTOR_MOVE_EXPRS['beta']} AS market",
        f"{FACTOR_MOVE_EXPRS['credit_beta']} AS credit",
        f"{FACTOR_MOVE_EXPRS['hit_beta']} AS hit",
    )
    factor_stats = factor_moves.selectExpr(
        "count(*) AS n_days",
        "avg(market) AS market",
        "avg(credit) AS credit",
        "array(var_samp(market), covar_samp(market, credit), var_samp(credit)) AS covariances",
    ).first()
    if factor_stats.n_days < 2:
        return create_empty_df(daily_shocks.sparkSession, _SCHEMA)
    core = _build_core_matrix(factor_stats)

    def solve_portfolio(
        sector_idx, noise_variance, in_sector, *shared
    ) -> tuple[np.ndarray, float]:
        _, sectors = np.unique(sector_idx, return_inverse=True)
        return solve_equal_risk_weights(
            Covariance(noise_variance, sectors, in_sector, np.array(shared).T, core)
        )

    @F.pandas_udf("weights array<double>, daily_vol double")
    def solve_batch(portfolios: pd.DataFrame) -> pd.DataFrame:
        solutions = [
            solve_portfolio(*map(np.asarray, row))
            for row in portfolios.itertuples(index=False)
        ]
        return pd.DataFrame(solutions, columns=["weights", "daily_vol"])

    covariance_terms = (
        instruments.where("noise_vol > 0")
        .join(_compute_sector_moments(factor_moves, factor_stats), "sector_idx", "left")
        .selectExpr(
            "coalesce(sector_idx, -1) AS sector_idx",
            "instrument_id",
            *(
                f"coalesce({expr}, 0) AS {name}"
                for name, expr in _COVARIANCE_TERMS.items()
            ),
        )
    )
    inputs = F.struct(*(f"held.{name}" for name in ("sector_idx", *_COVARIANCE_TERMS)))
    return (
        holdings.select("portfolio_id", "instrument_id")
        .distinct()
        .join(covariance_terms, "instrument_id")
        .groupBy("portfolio_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*covariance_terms.columns))).alias(
                "held"
            )
        )
        .withColumn("solution", solve_batch(inputs))
        .selectExpr(
            "portfolio_id",
            "inline(arrays_zip(held.instrument_id, solution.weights)) AS (instrument_id, weight)",
            "solution.daily_vol",
        )
    )


def solve_equal_risk_weights(covariance: Covariance) -> tuple[np.ndarray, float]:
    """Return the equal risk contribution weights and the resulting portfolio volatility.

    The weights are proportional to the minimizer of the convex objective ``x'Cx / 2 - sum(log x)``,
    found with the damped Newton method (Spinu, 2013).
    """
    x = 1 / np.sqrt(covariance.diagonal())
    x *= np.sqrt(len(x) / (x @ covariance.times(x)))
    for _ in range(_MAX_NEWTON_STEPS):
        step = covariance.solve(x**-2, covariance.times(x) - 1 / x)
        relative_change = np.abs(step / x).max()
        x -= step / (1 + relative_change)
        if relative_change < 1e-8:
            weights = x / x.sum()
            return weights, np.sqrt(weights @ covariance.times(weights))
    raise ArithmeticError("the risk parity weights did not converge")


def _compute_sector_moments(factor_moves: DataFrame, factor_stats: Row) -> DataFrame:
    """Compute the moments of each sector's move, which is zero when another sector is shocked."""
    dof = factor_stats.n_days - 1
    return factor_moves.groupBy("sector_idx").agg(
        F.expr(f"sum(hit) / {factor_stats.n_days} AS hit_mean"),
        F.expr(f"sum(hit * hit) / {dof} AS hit_square"),
        F.expr(
            f"sum(hit * (market - {factor_stats.market}D)) / {dof} AS hit_with_market"
        ),
        F.expr(
            f"sum(hit * (credit - {factor_stats.credit}D)) / {dof} AS hit_with_credit"
        ),
    )


def _build_core_matrix(factor_stats: Row) -> np.ndarray:
    market_variance, covariance, credit_variance = factor_stats.covariances
    return np.array(
        [
            [market_variance, covariance, 1, 0, 0],
            [covariance, credit_variance, 0, 1, 0],
            [1, 0, 0, 0, 0],
            [0, 1, 0, 0, 0],
            [0, 0, 0, 0, -factor_stats.n_days / (factor_stats.n_days - 1)],
        ]
    )
