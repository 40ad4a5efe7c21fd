"""How much stronger a scenario's shocks must be for the portfolio to suffer a given loss.

Scaling the shocks by k turns a day's return into ``drift + k * move``. The scenario's log growth is
then concave in k, so from a start above the loss it crosses that level at most once, and the
crossing can be found by narrowing an interval.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.operators.common.sizing import materialize_summary
from tailwake.runtime.workspace import materialize_with_metrics

# Scenarios with no step beyond this are solved within one row.
SHORT_PATH_STEPS = 2_048
_BISECTION_ITERATIONS = 45
_PROBES_PER_PASS = 32


def reverse_stress_test(
    valued_steps: DataFrame,
    loss: float = 0.25,
    max_multiplier: float = 4.0,
    short_path_steps: int = SHORT_PATH_STEPS,
) -> DataFrame:
    """Each scenario's smallest ``multiplier`` that brings the loss; null if the greatest does not.

    Takes distinct steps with the portfolio's ``drift`` and ``daily_return``.
    """
    floor = math.log1p(-loss)
    steps, measured = materialize_with_metrics(
        valued_steps.selectExpr(
            "scenario_id", "time_step", "drift", "daily_return - drift AS move"
        ),
        n_late=F.count_if(F.col("time_step") >= short_path_steps),
    )
    if not measured["n_late"]:
        return _solve_in_batches(steps, floor, max_multiplier)

    late = steps.where(F.col("time_step") >= short_path_steps)
    long_paths = materialize_summary(late.select("scenario_id").distinct())
    short = _solve_in_batches(
        steps.join(long_paths, "scenario_id", "left_anti"), floor, max_multiplier
    )
    return short.unionByName(
        _solve_distributed(steps, long_paths, floor, max_multiplier)
    )


def _solve_in_batches(
    steps: DataFrame, floor: float, max_multiplier: float
) -> DataFrame:
    """Bisect all the scenarios of an Arrow batch side by side."""

    @F.pandas_udf("double")
    def multipliers(drifts: pd.Series, paths: pd.Series) -> pd.Series:
        lengths = paths.map(len).to_numpy()
        starts = lengths.cumsum() - lengths
        base = np.repeat(1 + drifts.to_numpy(), lengths)
        moves = np.concatenate(paths.to_list())

        def loses(multiplier: np.ndarray) -> np.ndarray:
            growth = (base + np.repeat(multiplier, lengths) * moves).clip(min=0)
            with np.errstate(divide="ignore"):
                return np.add.reduceat(np.log(growth), starts) <= floor

        low = np.zeros(len(paths))
        high = np.full(len(paths), max_multiplier)
        at_once, in_range = loses(low), loses(high)
        for _ in range(_BISECTION_ITERATIONS):
            middle = (low + high) / 2
            lost = loses(middle)
            low = np.where(lost, low, middle)
            high = np.where(lost, middle, high)
        return pd.Series(np.select([at_once, in_range], [0.0, high], np.nan))

    return steps.groupBy("scenario_id").agg(
        F.count("*").alias("n_steps"),
        multipliers(F.max("drift"), F.collect_list("move")).alias("multiplier"),
    )


def _solve_distributed(
    steps: DataFrame, scenarios: DataFrame, floor: float, max_multiplier: float
) -> DataFrame:
    """Probe each scenario's interval at many points per pass, with distributed sums."""

    def loses(probe: int) -> str:
        day = f"drift + (_low + _width * {probe} / {_PROBES_PER_PASS}) * move"
        return f"min({day}) <= -1 OR sum(log1p({day})) <= {floor}D"

    verdicts = F.expr(
        f"array({', '.join(map(loses, range(_PROBES_PER_PASS + 1)))}) AS _loses"
    )
    # If no probe loses, the crossing is either out of range or, by rounding, at the interval's end.
    first = f"coalesce(nullif(array_position(_loses, true), 0) - 1, {_PROBES_PER_PASS})"
    intervals = scenarios.selectExpr(
        "scenario_id", "0D AS _low", f"{max_multiplier}D AS _width", "false AS _found"
    )
    for _ in range(math.ceil(_BISECTION_ITERATIONS / math.log2(_PROBES_PER_PASS))):
        probed = (
            steps.join(intervals.drop("n_steps"), "scenario_id")
            .groupBy("scenario_id", "_low", "_width", "_found")
            .agg(F.count("*").alias("n_steps"), verdicts)
        )
        intervals = materialize_summary(
            probed.selectExpr(
                "scenario_id",
                "n_steps",
                f"_low + _width * greatest({first} - 1, 0) / {_PROBES_PER_PASS} AS _low",
                f"if({first} = 0, 0, _width / {_PROBES_PER_PASS}) AS _width",
                "_found OR array_contains(_loses, true) AS _found",
            )
        )
    return intervals.selectExpr(
        "scenario_id", "n_steps", "if(_found, _low + _width, null) AS multiplier"
    )
