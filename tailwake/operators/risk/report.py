"""Risk reporting on stored scenario results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.quantiles import SKETCH_ACCURACY
from tailwake.operators.common.sizing import materialize_summary
from tailwake.operators.risk import metrics
from tailwake.operators.risk.metrics import CONFIDENCE_LEVELS, RETURN_COLUMN


def build_risk_report(
    results: DataFrame, by: Sequence[str] = (), sizes: Mapping[str, int] | None = None
) -> DataFrame:
    """Build a long-format report with one ``value`` per group, ``section`` and ``metric``.

    The first pass computes all aggregates and percentile sketches. The second computes expected
    shortfall using the reported VaR values as thresholds. ``sizes`` adds counts that cannot be
    derived from the results.
    """
    sections = _build_section_aggregates(sizes or {})
    agg_exprs = (
        F.expr(f"double({aggregate}) AS `{section}/{metric}`")
        for section, aggregates in sections.items()
        for metric, aggregate in aggregates.items()
    )
    summary = materialize_summary(results.groupBy(*by).agg(*agg_exprs))
    shortfalls = _compute_shortfalls(results, summary, by)

    metric_cols = [*summary.drop(*by).columns, *shortfalls.drop(*by).columns]
    ordered_cols = [
        name
        for section in sections
        for name in metric_cols
        if name.startswith(f"{section}/")
    ]
    return (
        join_per_group(shortfalls, summary, by)
        .unpivot(list(by), ordered_cols, "name", "value")
        .withColumn("name", F.split("name", "/"))
        .selectExpr(*by, "name[0] AS section", "name[1] AS metric", "value")
    )


def _build_section_aggregates(sizes: Mapping[str, int]) -> dict[str, dict]:
    """Build the first-pass SQL aggregate expressions, keyed by section and metric."""
    percentiles = _build_percentile_exprs(RETURN_COLUMN)
    return {
        "size": {"scenarios": "count(*)", **sizes},
        "distribution": {
            "mean": f"avg({RETURN_COLUMN})",
            "stddev": f"stddev_samp({RETURN_COLUMN})",
            "min": f"min({RETURN_COLUMN})",
            **percentiles,
            "max": f"max({RETURN_COLUMN})",
        },
        "risk": {
            f"var_{level}": percentiles[f"p{100 - level:02d}"]
            for level in CONFIDENCE_LEVELS
        },
        "performance": {name: f"avg({name})" for name in metrics.ANNUALIZED_METRICS},
        "extremes": {
            name: f"avg({name})"
            for name in (*metrics.EXTREME_DAY_METRICS, "total_tail_pnl")
        },
        "sharpe": _build_percentile_exprs("sharpe_ratio"),
        "outcomes": {
            name: metrics.share(RETURN_COLUMN, condition)
            for name, condition in metrics.OUTCOME_CONDITIONS.items()
        },
    }


def _build_percentile_exprs(column: str) -> dict[str, str]:
    """Build SQL expressions for a column's reported percentiles, all sharing one sketch."""
    levels = metrics.PERCENTILES[column]
    fractions = ", ".join(str(level / 100) for level in levels)
    sketch = f"percentile_approx({column}, array({fractions}), {SKETCH_ACCURACY})"
    return {f"p{level:02d}": f"{sketch}[{i}]" for i, level in enumerate(levels)}


def _compute_shortfalls(
    results: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    var_thresholds = {level: F.col(f"risk/var_{level}") for level in CONFIDENCE_LEVELS}
    cvar_exprs = (
        F.avg(F.when(F.col(RETURN_COLUMN) <= threshold, F.col(RETURN_COLUMN))).alias(
            f"risk/cvar_{level}"
        )
        for level, threshold in var_thresholds.items()
    )
    joined = join_per_group(results.select(*by, RETURN_COLUMN), summary, by)
    return joined.groupBy(*by).agg(*cvar_exprs)
