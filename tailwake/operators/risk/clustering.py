"""Scenario reduction by k-means.

Initial centres are sampled from all scenarios by k-means++. Random draws are hashed from scenario
IDs, so they do not depend on input partitioning. Sampling a centre, like each iteration of Lloyd's
algorithm, takes one aggregation over the materialized scenarios.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.draws import seeded_row_hash, uniform
from tailwake.functions.returns import volatility
from tailwake.functions.sql import sql_array
from tailwake.operators.common.missing import all_not_null
from tailwake.operators.common.sizing import create_empty_df
from tailwake.runtime.workspace import materialize_with_metrics

OUTCOME_FEATURES = ("cumulative_return", "annualized_vol", "worst_day")
# K-means has converged once at most this fraction of scenarios would be reassigned.
_CONVERGENCE_THRESHOLD = 0.005
_DISTANCE_TOLERANCE = 1e-9
_SCHEMA = "scenario_id bigint, cluster int, distance double, is_representative boolean"


def reduce_scenarios(
    results: DataFrame,
    n_clusters: int = 6,
    features: Sequence[str] = OUTCOME_FEATURES,
    seed: int = 0,
) -> DataFrame:
    """Cluster scenarios on standardised features and flag the one nearest to each cluster mean.

    Returns fewer than ``n_clusters`` only if there are fewer distinct points. No cluster is empty.
    """
    # Clamp features: a very long path can compound to infinity, leaving the variance undefined.
    clamped = (f"greatest(least({name}, 1e100), -1e100) AS {name}" for name in features)
    scenarios, metrics = materialize_with_metrics(
        results.filter(all_not_null(features)).selectExpr("scenario_id", *clamped),
        n_points=F.count("*"),
        means=F.array(*map(F.avg, features)),
        scales=F.array(*map(volatility, features)),
    )
    if not metrics["n_points"]:
        return create_empty_df(results.sparkSession, _SCHEMA)
    points = scenarios.withColumns(
        {
            name: (F.col(name) - mean) / scale if scale else F.lit(0.0)
            for name, mean, scale in zip(features, metrics["means"], metrics["scales"])
        }
    )

    centres = _add_centres(points, features, [], n_clusters, seed)
    centres, means = fit_kmeans(points, features, np.array(sorted(centres)), seed)

    assignments = _with_nearest_centre(points, features, centres).select(
        "scenario_id",
        "cluster",
        F.sqrt(_squared_distances(features, means)[F.col("cluster")]).alias("distance"),
    )
    min_distance = _lookup_cluster_aggregate(assignments, F.min("distance"))
    candidates = assignments.filter(
        F.col("distance") <= min_distance + _DISTANCE_TOLERANCE
    )
    representative_id = _lookup_cluster_aggregate(candidates, F.min("scenario_id"))
    return assignments.withColumn(
        "is_representative", F.col("scenario_id") == representative_id
    )


def fit_kmeans(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the assignment centres and the resulting cluster means.

    An empty cluster is reseeded from a point far from the other means. Both reseeding and each
    iteration reduce the sum of squared distances, so the loop terminates.
    """
    n_clusters, previous_centres = len(centres), None
    while True:
        is_reassigned = F.lit(False)
        if previous_centres is not None:
            assigned_sq_distance = _squared_distances(features, centres)[
                F.col("before")
            ]
            is_reassigned = (
                F.sqrt(assigned_sq_distance) > F.sqrt("_nearest") + _DISTANCE_TOLERANCE
            )
        input_points = (
            points
            if previous_centres is None
            else _with_nearest_centre(points, features, previous_centres, "before")
        )
        cluster_stats = sorted(
            _with_nearest_centre(input_points, features, centres)
            .groupBy("cluster")
            .agg(F.count("*"), F.count_if(is_reassigned), *map(F.avg, features))
            .collect()
        )
        _, n_points, n_reassigned = np.sum(cluster_stats, axis=0)[:3]
        if (
            previous_centres is not None
            and n_reassigned <= _CONVERGENCE_THRESHOLD * n_points
        ):
            return previous_centres, centres
        means = [row[3:] for row in cluster_stats]
        previous_centres = centres if len(means) == len(centres) else None
        centres = np.array(_add_centres(points, features, means, n_clusters, seed))


def _add_centres(
    points: DataFrame,
    features: Sequence[str],
    centres: list[tuple],
    n_clusters: int,
    seed: int,
) -> list[tuple]:
    """Sample new centres up to ``n_clusters``, weighted by squared distance to the nearest one."""
    while len(centres) < n_clusters:
        weight = (
            F.array_min(_squared_distances(features, centres))
            if centres
            else F.lit(1.0)
        )
        # Weighted sampling: a point minimizes Exp(1) / weight with probability proportional to weight.
        exp_draw = -F.log(
            uniform(seeded_row_hash(seed, ["scenario_id"]), f"centre {len(centres)}")
        )
        (new_centre,) = points.agg(
            F.min_by(F.struct(*features), F.try_divide(exp_draw, weight))
        ).first()
        if new_centre is None:
            break
        centres = [*centres, tuple(new_centre)]
    return centres


def _squared_distances(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    distance_exprs = (
        " + ".join(f"pow({name} - {x}D, 2)" for name, x in zip(features, centre))
        for centre in centres
    )
    return F.expr(sql_array(distance_exprs))


def _with_nearest_centre(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    output_col: str = "cluster",
) -> DataFrame:
    """Add the nearest centre's index as ``output_col`` and its squared distance as ``_nearest``."""
    return (
        points.withColumn("_distances", _squared_distances(features, centres))
        .withColumn("_nearest", F.array_min("_distances"))
        .withColumn(output_col, F.expr("int(array_position(_distances, _nearest)) - 1"))
        .drop("_distances")
    )


def _lookup_cluster_aggregate(assignments: DataFrame, aggregate: Column) -> Column:
    """Collect a per-cluster aggregate and look up each row's value in a literal array."""
    values = [
        value
        for _, value in sorted(assignments.groupBy("cluster").agg(aggregate).collect())
    ]
    return F.lit(values)[F.col("cluster")]
