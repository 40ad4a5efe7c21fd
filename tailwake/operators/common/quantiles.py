"""Exact order statistics and tail means for groups of any size.

A histogram is built for each group, and only the bin containing a target rank is refined with a
finer histogram. Each pass narrows the search range by a factor of thousands and shuffles only
counts, so the number of values that any task sorts for a group is bounded.
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.sizing import materialize_summary
from tailwake.runtime.workspace import materialize, materialize_with_metrics

# Maps the number of values in a group to a one-based target rank.
Rank = Callable[[Column], Column]

SORT_LIMIT = 50_000
# An approximate quantile of n values has a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 25_000

# Initial bins are logarithmic and 2% wide, so they work at any scale and are robust to outliers.
_BIN_BY_MAGNITUDE = "coalesce(signum(_value) * floor((ln(abs(_value)) + 800) * 50), 0)"
# Later passes use equal-width bins. Operands are clamped and halved so subtraction cannot overflow.
_BIN_WITHIN_RANGE = "floor(try_divide({0} - {1}, {2} - {1}) * 4096)".format(
    *(
        f"greatest(least({name}, {sys.float_info.max}), {-sys.float_info.max}) / 2"
        for name in ("_value", "_low", "_high")
    )
)
# Search state other than the range: the target rank, group size, and count and sum below the range.
_SEARCH_STATE = ("_target", "_rank", "n_values", "_n_below", "_sum_below")


def quantile_rank(probability: float) -> Rank:
    """Return a function that computes the rank ``ceil(p * n)``.

    Integer arithmetic avoids rounding errors, so 7% of 100 values gives rank 7 rather than 8.
    """
    numerator, denominator = (
        Fraction(probability).limit_denominator(10**6).as_integer_ratio()
    )

    def compute_rank(n: Column) -> Column:
        ceiling = F.call_function(
            "div", n * numerator + (denominator - 1), F.lit(denominator)
        )
        return F.greatest(ceiling, F.lit(1))

    return compute_rank


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Compute `order_statistics` at the ranks ``ceil(p * n)``, without interpolation.

    With ``exact=False``, each quantile is approximated with a sketch. The result is an observed
    value whose rank may be slightly off, but the tail statistics are exact for that value.
    """
    if not exact:
        return _approx_quantiles(df, column, probabilities, by)
    ranks = {
        name: quantile_rank(probability) for name, probability in probabilities.items()
    }
    return order_statistics(df, column, ranks, by)


def order_statistics(
    df: DataFrame,
    column: str,
    ranks: Mapping[str, Rank],
    by: Sequence[str] = (),
    sort_limit: int = SORT_LIMIT,
    n_rows: int | None = None,
) -> DataFrame:
    """Return each group's values at the given ranks, with inclusive lower-tail statistics.

    The result has one row per group with non-null values. Its columns are ``by``, ``n_values`` and
    one struct of ``value``, ``n_tail`` and ``tail_mean`` per named rank. Tied values get separate
    ranks, but are all included in the tail.

    By default, the values are materialized to a scratch table first. If the input is cheap to
    rescan, pass its row count as ``n_rows`` to skip materialization.
    """
    keys = list(by) or ["_all"]
    values = df.withColumns(
        {"_all": F.lit(True), "_value": F.col(column).cast("double")}
    )
    values = values.select(*keys, "_value")
    if n_rows is None:
        values, metrics = materialize_with_metrics(values, n_values=F.count("_value"))
        n_rows = metrics["n_values"]
    values = values.filter("_value IS NOT NULL")

    is_exact = n_rows <= sort_limit
    histogram = _build_histogram(
        values, keys, "_value" if is_exact else _BIN_BY_MAGNITUDE
    )
    searches = _init_rank_searches(histogram, keys, list(ranks.values()))
    while not is_exact:
        searches = materialize_summary(searches)
        is_exact = searches.filter(f"_size > {sort_limit} AND _low < _high").isEmpty()
        searches = _refine_rank_searches(values, keys, searches, sort_limit)

    rank_stats = F.expr("""named_struct(
        'value', _high,
        'n_tail', _n_below + _size,
        'tail_mean', least((_sum_below + _sum) / (_n_below + _size), _high))""")
    rank_aggs = (
        F.expr(f"any_value(if(_target = {target}, _found, null), true)").alias(name)
        for target, name in enumerate(ranks)
    )
    return (
        searches.withColumn("_found", rank_stats)
        .groupBy(*keys, "n_values")
        .agg(*rank_aggs)
        .drop("_all")
    )


def _approx_quantiles(
    df: DataFrame, column: str, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    value = F.col(column)
    values = materialize(df.select(*by, column)).filter(value.isNotNull())
    sketch = F.percentile_approx(value, list(probabilities.values()), SKETCH_ACCURACY)
    cutoffs = materialize_summary(values.groupBy(*by).agg(sketch.alias("_cuts")))

    def compute_tail_stats(cutoff: Column) -> Column:
        return F.struct(
            F.max(cutoff).alias("value"),
            F.count_if(value <= cutoff).alias("n_tail"),
            F.least(F.avg(F.when(value <= cutoff, value)), F.max(cutoff)).alias(
                "tail_mean"
            ),
        )

    tail_aggs = (
        compute_tail_stats(F.col("_cuts")[i]).alias(name)
        for i, name in enumerate(probabilities)
    )
    return (
        join_per_group(values, cutoffs, by)
        .groupBy(*by)
        .agg(F.count("*").alias("n_values"), *tail_aggs)
        .filter("n_values > 0")
    )


def _init_rank_searches(
    histogram: DataFrame, keys: list[str], ranks: list[Rank]
) -> DataFrame:
    """Initialize one search per group and rank, restricted to the bin containing that rank."""
    histogram = histogram.withColumns(
        {
            "n_values": F.sum("_size").over(Window.partitionBy(*keys)),
            "_n_below": F.lit(0),
            "_sum_below": F.lit(0.0),
        }
    )
    target_ranks = F.array(*(rank(F.col("n_values")) for rank in ranks))
    bins = _with_running_totals(histogram, keys)
    return _select_rank_bins(
        bins.select("*", F.posexplode(target_ranks).alias("_target", "_rank"))
    )


def _refine_rank_searches(
    values: DataFrame, keys: list[str], searches: DataFrame, sort_limit: int
) -> DataFrame:
    values_in_range = join_per_group(values, searches, keys).filter(
        "_value BETWEEN _low AND _high"
    )
    bin_expr = f"coalesce(if(_size > {sort_limit}, {_BIN_WITHIN_RANGE}, null), _value)"
    histogram = _build_histogram(values_in_range, [*keys, *_SEARCH_STATE], bin_expr)
    return _select_rank_bins(_with_running_totals(histogram, [*keys, "_target"]))


def _build_histogram(
    values: DataFrame, group_cols: list[str], bin_expr: str
) -> DataFrame:
    return values.groupBy(*group_cols, F.expr(f"{bin_expr} AS _slot")).agg(
        F.expr("count(*) AS _size"),
        F.expr("sum(_value) AS _sum"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    )


def _with_running_totals(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    preceding_bins = (
        Window.partitionBy(*group_cols)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return histogram.withColumns(
        {
            total_col: F.col(total_col)
            + F.coalesce(F.sum(value_col).over(preceding_bins), F.lit(0))
            for total_col, value_col in (("_n_below", "_size"), ("_sum_below", "_sum"))
        }
    )


def _select_rank_bins(bins: DataFrame) -> DataFrame:
    return bins.filter("_rank - _n_below BETWEEN 1 AND _size").drop("_slot")
