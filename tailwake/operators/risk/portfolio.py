"""Portfolio valuation with a constant cost per scenario step.

The model is linear in the factor loadings, so their weighted sums give the exact portfolio return,
and their means and covariances give the exact cross-sectional mean and variance of instrument
returns. These statistics are aggregated once, which avoids a cross join of steps and instruments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.draws import seeded_row_hash, normal
from tailwake.functions.returns import TRADING_DAYS
from tailwake.functions.sql import alias_expressions
from tailwake.operators.common.missing import all_not_null
from tailwake.operators.common.ordering import number_labels
from tailwake.operators.common.sizing import SMALL_TABLE_MAX_ROWS, materialize_summary
from tailwake.operators.risk import model
from tailwake.operators.risk.model import COMMON_LOADINGS, FACTOR_MOVE_EXPRS, STEP_KEYS
from tailwake.operators.risk.noise import TILE_INSTRUMENTS, with_noise
from tailwake.operators.risk.paths import compute_path_stats
from tailwake.operators.risk.positions import ZERO_TOTAL_TOLERANCE

POSITION_INPUTS = ("weight", *model.INSTRUMENT_INPUTS)

_LOADINGS = (*COMMON_LOADINGS, "sector_beta")
# Aggregates computed per sector and for the whole portfolio.
_SUMMARY_AGGREGATES = {
    "n_instruments": "count(weight)",
    "net_weight": "sum(weight)",
    "gross_weight": "sum(abs(weight))",
    **{f"weighted_{name}": f"sum(weight * {name})" for name in _LOADINGS},
    **{f"mean_{name}": f"avg({name})" for name in _LOADINGS},
    **{
        f"cov_{a}_{b}": f"covar_pop({a}, {b})"
        for a, b in combinations_with_replacement(_LOADINGS, 2)
    },
}

# Moments of the loadings that apply to every step, derived from the portfolio totals.
_COMMON_MOMENTS = {
    **{
        name: f"try_divide(total.weighted_{name}, total.net_weight)"
        for name in COMMON_LOADINGS
    },
    **{f"mean_{name}": f"total.mean_{name}" for name in COMMON_LOADINGS},
    **{
        f"cov_{a}_{b}": f"total.cov_{a}_{b}"
        for a, b in combinations_with_replacement(COMMON_LOADINGS, 2)
    },
}
# ``hit_beta`` is ``sector_beta`` in the shocked sector and 0 elsewhere, so its moments can be
# derived from that sector's moments and its share of the instrument count.
_HIT_MOMENTS = {
    "hit_beta": "weighted_sector_beta / total.net_weight",
    "mean_hit_beta": "share * mean_sector_beta",
    "cov_hit_beta_hit_beta": (
        "share * (cov_sector_beta_sector_beta + (1 - share) * pow(mean_sector_beta, 2))"
    ),
    **{
        f"cov_{name}_hit_beta": (
            f"share * (cov_{name}_sector_beta"
            f" + mean_sector_beta * (mean_{name} - total.mean_{name}))"
        )
        for name in COMMON_LOADINGS
    },
}

# Cross-sectional statistics per step: the mean and variance of instrument returns before noise,
# the noise variance, and the covariance between the noise and those returns.
_MEAN_RETURN = " + ".join(
    f"{move} * mean_{name}" for name, move in FACTOR_MOVE_EXPRS.items()
)
_RETURN_VARIANCE = " + ".join(
    f"{1 if a == b else 2} * {FACTOR_MOVE_EXPRS[a]} * {FACTOR_MOVE_EXPRS[b]} * cov_{a}_{b}"
    for a, b in combinations_with_replacement(FACTOR_MOVE_EXPRS, 2)
)
_NOISE_VARIANCE = "noise.mean_square - noise.mean * noise.mean"
_NOISE_COVARIANCE = " + ".join(
    f"{move} * (noise.times_{name} - mean_{name} * noise.mean)"
    for name, move in FACTOR_MOVE_EXPRS.items()
)


@dataclass(frozen=True)
class NoiseConfig:
    """Idiosyncratic noise settings. By default, noise is sampled per instrument and step.

    Attributes:
        seed: Random seed, combined with the step keys and instrument ID to determine each sample.
        pooled: Sample only the aggregate portfolio noise, once per step. The portfolio return has
            exactly the same distribution, and the cost is independent of the instrument count.
            The cross-sectional mean and variance are set to their expected values.
        tile_size: Approximate number of instruments a task holds at once. Does not affect results.
    """

    seed: int
    pooled: bool = False
    tile_size: int = TILE_INSTRUMENTS


@dataclass(frozen=True)
class Portfolio:
    """A portfolio with factor loadings aggregated per sector and overall.

    Attributes:
        positions: Valid instruments with their loadings, sector indices and weights normalized
            to sum to 1. Empty if the raw weights sum to zero.
        sectors: One row per indexed sector, with sums over the raw weights, means and covariances.
        totals: The same aggregates across all instruments.
        periods_per_year: Steps per year, used to derive daily loadings and to annualize metrics.
    """

    positions: DataFrame
    sectors: DataFrame
    totals: dict[str, float]
    periods_per_year: int

    @classmethod
    def from_instruments(
        cls, instruments: DataFrame, periods_per_year: int = TRADING_DAYS
    ) -> Portfolio:
        """Build a portfolio from one weighted row per instrument, aggregating in a single pass."""
        loadings = model.with_loadings(instruments, periods_per_year)
        is_valid = all_not_null(POSITION_INPUTS)
        # Null out invalid instruments instead of dropping them so their sectors still get an index.
        masked = loadings.select(
            "sector", F.when(is_valid, F.struct("weight", *_LOADINGS)).alias("p")
        )
        agg_exprs = (
            F.expr(f"coalesce({sql}, 0) AS {name}")
            for name, sql in _SUMMARY_AGGREGATES.items()
        )
        summary = materialize_summary(
            masked.select("sector", "p.*")
            .rollup("sector")
            .agg(F.expr("grouping(sector) = 1 AS is_total"), *agg_exprs)
        )
        sectors = number_labels(
            summary.filter("sector IS NOT NULL"), "sector", "sector_idx"
        )

        total = summary.filter("is_total").select(*_SUMMARY_AGGREGATES).first()
        if (
            total is None
            or abs(total.net_weight) <= ZERO_TOTAL_TOLERANCE * total.gross_weight
        ):
            is_valid = F.lit(False)
            sectors = sectors.limit(0)
            totals = dict.fromkeys(_SUMMARY_AGGREGATES, 0)
        else:
            totals = total.asDict()
        positions = (
            loadings.filter(is_valid)
            .join(
                sectors.select("sector", F.col("sector_idx").cast("int")),
                "sector",
                "left",
            )
            .withColumn("weight", F.try_divide("weight", F.lit(totals["net_weight"])))
        )
        return cls(
            positions, sectors.filter("n_instruments > 0"), totals, periods_per_year
        )

    @property
    def n_instruments(self) -> int:
        return self.totals["n_instruments"]

    def with_totals(self, df: DataFrame) -> DataFrame:
        """Add the portfolio totals as a constant struct column named ``total``."""
        fields = ", ".join(
            f"double('{value}') AS {name}" for name, value in self.totals.items()
        )
        return df.selectExpr("*", f"struct({fields}) AS total")

    def step_returns(self, steps: DataFrame) -> DataFrame:
        """Add the portfolio return components and ``daily_return`` to batch or streaming steps."""
        returns = model.with_components(self._with_moments(steps))
        return returns.select(*steps.columns, *model.COMPONENTS, "daily_return")

    def daily(
        self,
        steps: DataFrame,
        noise: NoiseConfig | None = None,
        keys: Sequence[str] = STEP_KEYS,
    ) -> DataFrame:
        """Compute the portfolio return and the cross-sectional mean and volatility per step."""
        returns = model.with_components(self._with_moments(steps)).selectExpr(
            "*", f"{_MEAN_RETURN} AS mean_return", f"{_RETURN_VARIANCE} AS variance"
        )
        if noise and self.n_instruments:
            returns = self._with_noise(returns, noise, keys).selectExpr(
                *keys,
                "market_shock",
                "daily_return + noise.weighted AS daily_return",
                "mean_return + noise.mean AS mean_return",
                f"variance + 2 * ({_NOISE_COVARIANCE}) + {_NOISE_VARIANCE} AS variance",
            )
        n = self.n_instruments
        return returns.select(
            *keys,
            F.expr("daily_return AS portfolio_daily_return"),
            F.expr("mean_return AS avg_instrument_return"),
            F.expr(
                f"sqrt(try_divide(greatest(variance, 0) * {n}, {n - 1})) AS cross_section_vol"
            ),
            model.zero_unless_tail_event("daily_return").alias("tail_event_pnl"),
            F.expr(f"{n}L AS n_instruments"),
        )

    def scenario_results(
        self, steps: DataFrame, noise: NoiseConfig | None = None
    ) -> DataFrame:
        """Compute return and risk metrics, one row per scenario."""
        return compute_path_stats(
            self.daily(steps, noise),
            ["scenario_id"],
            "portfolio_daily_return",
            self.periods_per_year,
            total_tail_pnl=F.sum("tail_event_pnl"),
            avg_cross_section_vol=F.avg("cross_section_vol"),
        )

    def _with_noise(
        self, steps: DataFrame, noise: NoiseConfig, keys: Sequence[str]
    ) -> DataFrame:
        row_hash = seeded_row_hash(noise.seed, keys)
        if not noise.pooled:
            return with_noise(
                steps, row_hash, self.positions, self.n_instruments, noise.tile_size
            )
        portfolio_vol, noise_variance = self.positions.selectExpr(
            "sqrt(sum(pow(weight * noise_vol, 2)))",
            "avg(pow(noise_vol, 2)) * (1 - 1 / count(*))",
        ).first()
        pooled_noise = F.struct(
            (normal(row_hash, "pooled_noise") * portfolio_vol).alias("weighted"),
            F.lit(noise_variance).alias("mean_square"),
            F.lit(0.0).alias("mean"),
            *(F.lit(0.0).alias(f"times_{name}") for name in FACTOR_MOVE_EXPRS),
        )
        return steps.withColumn("noise", pooled_noise)

    def _with_moments(self, steps: DataFrame) -> DataFrame:
        """Add the weighted sum, mean and covariances of each loading in `FACTOR_MOVE_EXPRS`."""
        sector_moments = (
            self.with_totals(self.sectors)
            .selectExpr("*", "n_instruments / total.n_instruments AS share")
            .selectExpr(
                "int(sector_idx) AS sector_shock_idx", *alias_expressions(_HIT_MOMENTS)
            )
        )
        if self.n_instruments <= SMALL_TABLE_MAX_ROWS:
            sector_moments = F.broadcast(sector_moments)
        joined = steps.filter(F.lit(self.n_instruments > 0)).join(
            sector_moments, "sector_shock_idx", "left"
        )
        return self.with_totals(joined).selectExpr(
            *steps.columns,
            *alias_expressions(_COMMON_MOMENTS),
            *(f"coalesce({name}, 0) AS {name}" for name in _HIT_MOMENTS),
        )
