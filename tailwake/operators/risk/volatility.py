"""Per-portfolio GARCH(1, 1) model of volatility clustering, with variance targeting."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.returns import TRADING_DAYS
from tailwake.operators.risk.bookings import build_return_series

_FIT_COLUMNS = [
    "long_run_variance",
    "reaction",
    "persistence",
    "log_likelihood",
    "next_vol",
]
# The grid search works in thousandths. The first grid covers the whole region a + b < 1 because
# the likelihood can have several local maxima. Later grids refine around the best pair so far.
_GRID_SCALE = 1000
_GRID_STEPS = (50, 12, 3)
_DAYS_PER_BATCH = 1_000


def fit_volatility_model(
    daily_returns: DataFrame, min_days: int = TRADING_DAYS
) -> DataFrame:
    """Fit GARCH(1, 1) by maximum likelihood and forecast next-day volatility.

    The model is ``h' = (1 - a - b) * V + a * e^2 + b * h``, with a reported as ``reaction`` and b
    as ``persistence``. Portfolios with constant returns are excluded.
    """

    @F.pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit_batch(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_fit_garch, series), columns=_FIT_COLUMNS)

    non_constant = build_return_series(daily_returns, min_days).where(
        "array_min(returns) < array_max(returns)"
    )
    return non_constant.withColumn("fit", fit_batch("returns")).selectExpr(
        "portfolio_id", "bigint(size(returns)) AS n_days", "fit.*"
    )


def _fit_garch(returns: np.ndarray) -> tuple[float, ...]:
    sq_residuals = (returns - returns.mean()) ** 2
    variance = sq_residuals.mean()
    sq_residuals /= variance

    best, radius = (0, 0), _GRID_SCALE
    for step in _GRID_STEPS:
        offsets = np.arange(-(radius // step), radius // step + 1) * step
        a, b = np.meshgrid(best[0] + offsets, best[1] + offsets)
        is_feasible = (a >= 0) & (b >= 0) & (a + b < _GRID_SCALE)
        a, b = a[is_feasible], b[is_feasible]
        deviances, forecasts = _evaluate_garch_params(
            sq_residuals, a / _GRID_SCALE, b / _GRID_SCALE
        )
        best_idx = deviances.argmin()
        best = (a[best_idx], b[best_idx])
        radius = step * 3 // 4

    log_likelihood = (
        -(len(returns) * np.log(2 * np.pi * variance) + deviances[best_idx]) / 2
    )
    next_vol = np.sqrt(variance * forecasts[best_idx])
    return (
        variance,
        best[0] / _GRID_SCALE,
        best[1] / _GRID_SCALE,
        log_likelihood,
        next_vol,
    )


def _evaluate_garch_params(
    sq_residuals: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deviance ``sum(log(h) + e^2 / h)`` and variance forecast for each (a, b) pair.

    Variances are in units of V, so h is 1 plus a times the sum of past innovations ``e^2 - 1``,
    decayed by b per day. The sums use a recursive-doubling scan with log2(days) vectorized steps.
    """
    decays, decay_idx = np.unique(b, return_inverse=True)
    deviances = np.zeros(len(a))
    carry = np.zeros(len(decays))
    for batch in np.split(
        sq_residuals, range(_DAYS_PER_BATCH, len(sq_residuals), _DAYS_PER_BATCH)
    ):
        decayed_sums = np.column_stack([carry, np.tile(batch - 1, (len(decays), 1))])
        for stride in (2**power for power in range(len(batch).bit_length())):
            decayed_sums[:, stride:] += (
                decays[:, None] ** stride * decayed_sums[:, :-stride]
            )
        h = 1 + a[:, None] * decayed_sums[decay_idx, :-1]
        deviances += (np.log(h) + batch / h).sum(axis=1)
        carry = decayed_sums[:, -1]
    return deviances, 1 + a * carry[decay_idx]
