"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) using count table joins.

N-grams are character strings. Each order has its own hash-partitioned table, which is joined to the
next lower order on the n-gram's suffix. Rows that share a suffix or a history differ in only one
character, so group size is bounded by the alphabet size, regardless of n-gram frequency.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwake.runtime.workspace import materialize, drop_scratch_tables

# Unigrams are interpolated with the uniform distribution over all code points.
BASE_PROBABILITY = 1 / (sys.maxunicode + 1)
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the numbers of n-grams seen 1 to 4 times.

    Returns `FALLBACK_DISCOUNTS` if there is no valid estimate.
    """
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def compute_smoothed_probabilities(
    counts: DataFrame, order: int, models: Sequence[str]
) -> DataFrame:
    """Compute the smoothed probability of each ``gram``'s last character given its history.

    ``counts`` is a materialized table of distinct strings of ``order`` characters, with a training
    count column for each of ``models``. N-grams that only need scoring have a count of zero.
    Returns a materialized table with the same columns, with probabilities in the model columns.
    """
    lower_counts = materialize(_continuation_counts(counts, order, models))
    discounts = _estimate_model_discounts(
        counts.select("gram", *models).union(lower_counts), models
    )

    lower_probs = None
    for n in range(1, order + 1):
        ngrams = counts if n == order else lower_counts.filter(F.length("gram") == n)
        if lower_probs is None:
            joined = ngrams.withColumns(
                {f"lower_{m}": F.lit(BASE_PROBABILITY) for m in models}
            )
        else:
            joined = ngrams.withColumn("suffix", _suffix()).join(lower_probs, "suffix")
        smoothed = {
            model: _interpolate(model, n, discounts[model, n]) for model in models
        }
        ngrams = joined.withColumns(smoothed).select(*ngrams.columns)
        lower_probs = ngrams.selectExpr(
            "gram AS suffix", *(f"{m} AS lower_{m}" for m in models)
        )

    probabilities = materialize(ngrams)
    drop_scratch_tables(lower_counts)
    return probabilities


def _suffix() -> Column:
    return F.expr("substring(gram, 2)")


def _continuation_counts(
    counts: DataFrame, order: int, models: Sequence[str]
) -> DataFrame:
    """Count the distinct characters that precede each lower-order suffix, per model."""
    counts_by_order = [counts.select("gram", *models).limit(0)]
    for _ in range(order - 1):
        agg_exprs = (F.count_if(F.col(model) > 0).alias(model) for model in models)
        counts = counts.groupBy(_suffix().alias("gram")).agg(*agg_exprs)
        counts_by_order.append(counts)
    return reduce(DataFrame.union, counts_by_order)


def _estimate_model_discounts(
    counts: DataFrame, models: Sequence[str]
) -> dict[tuple[str, int], tuple]:
    rare = counts.unpivot("gram", list(models), "model", "times").filter(
        "times BETWEEN 1 AND 4"
    )
    counts_of_counts = rare.groupBy("model", F.length("gram"), "times").count()
    histograms = defaultdict(Counter)
    for model, n, count, ngram_count in counts_of_counts.collect():
        histograms[model, n][count] = ngram_count
    estimates = {
        key: estimate_discounts(histogram) for key, histogram in histograms.items()
    }
    return defaultdict(lambda: FALLBACK_DISCOUNTS, estimates)


def _interpolate(model: str, n: int, discounts: Sequence[float]) -> Column:
    """Interpolate the discounted relative frequency with the lower-order probability.

    The lower order is weighted by the total probability mass discounted from the n-gram's history.
    """
    count = F.col(model)
    lower_prob = F.col(f"lower_{model}")
    discount = F.lit([0.0, *discounts])[F.least(count, F.lit(3)).cast("int")]
    history_window = Window.partitionBy(F.substring("gram", 1, n - 1))
    mass = count - discount + F.sum(discount).over(history_window) * lower_prob
    return F.coalesce(F.try_divide(mass, F.sum(count).over(history_window)), lower_prob)
