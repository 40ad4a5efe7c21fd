"""Minimum expected shortfall sector allocation, using Kelley's cutting-plane method.

The signed shortfall is concave in the weights. Each pass over the steps evaluates it for one
allocation, along with each sector's mean return over that allocation's tail. Those means define a
cutting plane that bounds the shortfall of any allocation from above. The allocation that maximizes
the minimum over the planes is the next iterate, and its value is an upper bound that gives the
optimality gap of the best allocation so far. Planes and weight vectors are linear in the number of
sectors; no sector-by-sector matrix is built.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.operators.common.quantiles import order_statistics
from tailwake.operators.common.sizing import create_empty_df
from tailwake.operators.risk.model import COMMON_LOADINGS, FACTOR_MOVE_EXPRS
from tailwake.operators.risk.portfolio import Portfolio
from tailwake.runtime.workspace import materialize_with_metrics, scratch_scope

_EPSILON = 1e-11
_SCHEMA = (
    "sector string, weight double, shortfall double, equal_weight_shortfall double"
)


@scratch_scope()
def min_shortfall_weights(
    portfolio: Portfolio,
    steps: DataFrame,
    confidence: int = 95,
    max_overweight: float = 2.0,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Return sector weights whose shortfall is within a relative ``tolerance`` of the optimum.

    A sector's return is the unweighted mean of its instruments' returns. Its weight is bounded
    between 0 and ``max_overweight`` times the equal weight.
    """
    spark = steps.sparkSession
    mean_columns = [f"mean_{name}" for name in (*COMMON_LOADINGS, "sector_beta")]
    sectors = portfolio.sectors.select("sector", "sector_idx", *mean_columns).toArrow()
    sectors = sectors.sort_by("sector_idx")
    factor_moves, metrics = materialize_with_metrics(
        steps.selectExpr(
            "sector_shock_idx",
            *(f"{expr} {name}" for name, expr in FACTOR_MOVE_EXPRS.items()),
        ),
        n_steps=F.count("*"),
    )
    n_steps = metrics["n_steps"]
    if not len(sectors) or not n_steps:
        return create_empty_df(spark, _SCHEMA)
    n_tail = -(-n_steps * (100 - confidence) // 100)

    weights = np.full(len(sectors), 1 / len(sectors))
    planes, iterates = [], []
    while True:
        planes.append(_tail_means(factor_moves, n_steps, n_tail, sectors, weights))
        iterates.append((planes[-1] @ weights, weights))
        shortfall, best_weights = max(iterates, key=lambda iterate: iterate[0])
        max_gap = tolerance * abs(shortfall) + 100 * _EPSILON * np.abs(planes).max()
        weights, upper_bound = solve_maximin_weights(
            np.array(planes), max_overweight / len(sectors), max_gap / 10
        )
        if upper_bound - shortfall <= max_gap:
            columns = {
                "sector": sectors["sector"],
                "weight": best_weights,
                "shortfall": np.full(len(best_weights), shortfall),
                "equal_weight_shortfall": np.full(len(best_weights), iterates[0][0]),
            }
            return spark.createDataFrame(pa.table(columns))


def _tail_means(
    factor_moves: DataFrame,
    n_steps: int,
    n_tail: int,
    sectors: pa.Table,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute each sector's mean return over the ``n_tail`` worst steps under ``weights``."""
    loadings = np.column_stack([sectors[f"mean_{name}"] for name in COMMON_LOADINGS])
    sector_betas = sectors["mean_sector_beta"].to_numpy()
    sector_lookup = {
        "sector_shock_idx": sectors["sector_idx"].cast(pa.int32()),
        "place": np.arange(len(weights)),
        "loading": weights * sector_betas,
    }
    terms = [
        f"{loading}D * {name}"
        for name, loading in zip(COMMON_LOADINGS, weights @ loadings)
    ]
    returns = factor_moves.join(
        factor_moves.sparkSession.createDataFrame(pa.table(sector_lookup)),
        "sector_shock_idx",
        "left",
    ).withColumn(
        "mix_return", F.expr(" + ".join([*terms, "coalesce(loading, 0) * hit_beta"]))
    )

    stats = order_statistics(
        returns, "mix_return", {"cut": lambda _: F.lit(n_tail)}, n_rows=n_steps
    )
    cutoff = stats.first().cut.value
    groups = (
        returns.where(F.col("mix_return") <= cutoff)
        .groupBy(
            F.expr("coalesce(place, -1) AS place"),
            (F.col("mix_return") == cutoff).alias("tied"),
        )
        .agg(
            F.count("*").alias("n_steps"),
            *(F.sum(name).alias(name) for name in FACTOR_MOVE_EXPRS),
        )
        .toArrow()
        .to_pandas()
    )

    # Prorate steps tied at the cutoff so that the total tail weight equals n_tail.
    n_remaining = n_tail - groups.n_steps[~groups.tied].sum()
    fractions = np.where(
        groups.tied, n_remaining / groups.n_steps[groups.tied].sum(), 1.0
    )
    sector_shocks = np.bincount(
        groups.place + 1, fractions * groups.hit_beta, len(weights) + 1
    )[1:]
    return (
        loadings @ (fractions @ groups[list(COMMON_LOADINGS)].to_numpy())
        + sector_betas * sector_shocks
    ) / n_tail


def solve_maximin_weights(
    planes: np.ndarray, cap: float, max_gap: float = 0.0
) -> tuple[np.ndarray, float]:
    """Find weights in ``[0, cap]`` that sum to 1 and maximize ``min(planes @ weights)``.

    Returns the weights and an upper bound on the maximum, with an optimality gap of at most
    ``max_gap``. Uses column generation: the weights are a convex combination of vertices of the
    feasible set, added one per iteration.
    """
    vertices = [_allocate_greedily(planes[-1], cap)]
    while True:
        vertex_weights, dual_weights = _solve_zero_sum_game(vertices @ planes.T)
        weights = vertex_weights @ vertices
        vertex = _allocate_greedily(dual_weights @ planes, cap)
        upper_bound = dual_weights @ planes @ vertex
        if (
            upper_bound - (planes @ weights).min() <= max_gap
            or (vertices == vertex).all(axis=1).any()
        ):
            return weights.clip(0, cap), upper_bound
        vertices.append(vertex)


def _allocate_greedily(gains: np.ndarray, cap: float) -> np.ndarray:
    """Allocate up to ``cap`` per sector in descending order of gain until the weights sum to 1."""
    weights = np.empty(len(gains))
    weights[np.argsort(-gains, kind="stable")] = (1 - cap * np.arange(len(gains))).clip(
        0, cap
    )
    return weights


def _solve_zero_sum_game(payoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximin row and minimax column strategies, using simplex with Bland's rule."""
    n_rows, n_columns = payoffs.shape
    tableau = np.ones((n_rows + 1, n_columns + 1))
    tableau[:-1, :-1] += (payoffs - payoffs.min()) / (np.ptp(payoffs) or 1.0)
    tableau[-1] = np.r_[np.full(n_columns, -1.0), 0.0]
    basic, nonbasic = np.split(np.arange(n_rows + n_columns), [n_rows])

    while (entering_candidates := np.flatnonzero(tableau[-1, :-1] < -_EPSILON)).size:
        column = min(entering_candidates, key=nonbasic.__getitem__)
        rows = np.flatnonzero(tableau[:-1, column] > _EPSILON)
        ratios = tableau[rows, -1] / tableau[rows, column]
        row = min(rows[ratios <= ratios.min() + _EPSILON], key=basic.__getitem__)
        pivot = tableau[row, column]
        multipliers = tableau[:, column].copy()
        tableau[:, column] = np.arange(n_rows + 1) == row
        pivot_row = tableau[row] / pivot
        tableau -= np.outer(multipliers, pivot_row)
        tableau[row] = pivot_row
        basic[row], nonbasic[column] = nonbasic[column], basic[row]

    solution = np.zeros(n_rows + n_columns)
    solution[nonbasic] = np.where(nonbasic < n_rows, tableau[-1, :-1], 0)
    solution[basic] = np.where(basic < n_rows, 0, tableau[:-1, -1])
    row_weights, column_weights = np.split(solution.clip(min=0), [n_rows])
    return row_weights / row_weights.sum(), column_weights / column_weights.sum()
