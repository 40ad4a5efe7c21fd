"""Tests for perplexity-based quality filtering. The low-quality samples are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx
from xxhash import xxh64_intdigest

from tailwake.llm import queries
from tailwake.llm.kneser_ney import (
    BASE_PROBABILITY,
    FALLBACK_DISCOUNTS,
    estimate_discounts,
)
from tailwake.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_perplexities,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, query, collect_sorted_rows, to_pandas


def extract_char_ngrams(text: str, order: int) -> list[str]:
    padded = "^" * (order - 1) + text + "$"
    return [padded[n : n + order] for n in range(len(text) + 1)]


class ReferenceKneserNey:
    def __init__(self, texts: list[str], order: int):
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_char_ngrams(text, order)
        )
        for n in range(order, 0, -1):
            self.discounts[n] = (0, *estimate_discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: str) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else BASE_PROBABILITY
        )
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())


def ids(spark, values):
    return create_df(spark, "doc_id bigint", [(value,) for value in values])


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 30, 4: 15}) == approx((0.5, 1.1, 2.0))
    assert estimate_discounts({1: 100, 2: 50, 4: 15}) == FALLBACK_DISCOUNTS
    assert estimate_discounts({1: 100, 2: 1, 3: 30, 4: 15}) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize(
    ("order", "n_frequent"), [(1, 10_000), (3, 0), (5, 200), (5, 10_000)]
)
def test_perplexities_match_reference_kneser_ney(spark, order, n_frequent):
    texts = [
        generate_text(n, 25, "bb" if n % 3 else "cc").replace(" ", "_")
        for n in range(24)
    ] + ["🚚?"]
    folds = [xxh64_intdigest(text.encode(), 42) % 2 for text in texts]
    models = [
        ReferenceKneserNey(
            [text for text, fold in zip(texts[:16], folds) if fold != held_out_fold],
            order,
        )
        for held_out_fold in (0, 1)
    ]
    alphabet = set("".join(texts) + "$")
    context = texts[1][: order - 1]
    unseen_mass = models[0].probability(context + "#") * (
        1 / BASE_PROBABILITY - len(alphabet)
    )
    assert sum(
        models[0].probability(context + c) for c in alphabet
    ) + unseen_mass == approx(1)

    expected = [
        math.exp(
            -np.mean(
                [
                    math.log(models[fold].probability(g))
                    for g in extract_char_ngrams(text, order)
                ]
            )
        )
        for text, fold in zip(texts, folds)
    ]
    docs = documents(spark, list(enumerate(texts)))
    result = compute_perplexities(docs, ids(spark, range(16)), order, n_frequent)
    assert [row.perplexity for row in sorted(result.collect())] == approx(
        expected, rel=1e-6
    )


def test_quantile_threshold_is_computed_per_language(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    docs = documents(spark, [*rows, (60, generate_text(60, 60, "cc"), "cc")])
    result = to_pandas(
        evaluate_quality(docs, ids(spark, range(40)), quantile=0.75, margin=0)
    )
    for _, group in result[:60].groupby("lang"):
        threshold = sorted(group.perplexity[:20])[14]
        assert set(group.threshold) == {threshold}
        assert (group.kept == (group.perplexity <= threshold)).all()
    assert math.isnan(result.threshold[60]) and result.kept[60]


def test_drops_low_quality_and_empty_texts_but_keeps_edge_case_prose(spark):
    words = generate_text(7).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "".join(f"{w} " * 20 for w in words[:9]),
    ]
    clean_rows = [(n, generate_text(n, 400), "aa", "web") for n in range(100, 160)]
    docs = with_conflicting_columns(
        documents(
            spark, [*clean_rows, *EDGE_CASE_ROWS, *enumerate(low_quality_texts, 200)]
        )
    )
    filtered_docs = drop_low_quality(
        docs, with_conflicting_columns(ids(spark, [*range(100, 150), 100, 1, 2, None]))
    )
    assert set(collect_sorted_rows(filtered_docs)) <= set(collect_sorted_rows(docs))
    dropped_ids = Counter(row[0] for row in collect_sorted_rows(docs)) - Counter(
        row[0] for row in collect_sorted_rows(filtered_docs)
    )
    # Document 5 is dropped because its only word is capitalised and no trusted text has uppercase.
    assert dropped_ids == Counter([None, 1, 2, 3, 4, 5, 9, 200, 201, 202])


def test_quality_predictions_match_labels(spark, medium_dir):
    labels = query(medium_dir, "FROM labels").to_pandas()
    predictions = to_pandas(queries.quality_verdicts(spark, medium_dir))
    retention_rates = predictions.merge(labels).groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1
