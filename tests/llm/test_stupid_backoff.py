import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tailwake.llm import packing, queries, queries_sql
from tailwake.llm.stupid_backoff import backoff_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_results_equal, query, collect_sorted_rows


def count_ngrams(text: str | None, order: int) -> Counter:
    words = tokenize_words(text)
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def score(text: str | None, counts: Counter, order: int) -> tuple:
    words = tokenize_words(text)
    n_oov = 0
    n_full_matches = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        n_full_matches += counts[ngram] > 0
        while ngram and not counts[ngram]:
            ngram = ngram[1:]
            log_score = log_score + math.log(0.4)
        n_oov += not ngram
        log_score += math.log(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(counts[()], 1)
        )
    return (
        len(words),
        n_oov,
        n_full_matches,
        log_score,
        math.exp(-log_score / len(words)) if words else None,
    )


def test_score_matches_hand_computed_example(spark):
    docs = documents(spark, [(1, "a b c"), (2, "A, b, d!"), (3, "b c")])
    # In the other documents, "a" is 1 of 5 words, "b" always follows "a", and "c" follows "b"
    # half the time.
    log_score = math.log(1 / 5 * 1 * 0.4 / 2)
    assert collect_sorted_rows(backoff_scores(docs))[0] == approx(
        (1, 3, 0, 2, log_score, 25 ** (1 / 3))
    )


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 2**22), (3, 2**22), (4, 2**16)])
def test_scores_match_leave_one_out_reference(spark, order, block_bytes):
    distinct_docs = {(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS}
    counts = sum((count_ngrams(text, order) for _, text in distinct_docs), Counter())
    expected = []
    for doc_id, text in distinct_docs:
        counts.subtract(count_ngrams(text, order))
        expected.append((doc_id, *score(text, counts, order)))
        counts.update(count_ngrams(text, order))
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scores = backoff_scores(docs, order=order, block_bytes=block_bytes)
    assert collect_sorted_rows(scores) == [approx(row) for row in in_order(expected)]


@pytest.mark.parametrize("n_known", [0, 30])
def test_scores_documents_against_reference_corpus(spark, n_known):
    corpus_rows = [(n, generate_text(n)) for n in range(n_known)]
    rows = [
        (0, generate_text(0)),
        (1, generate_text(99)),
        (2, generate_text(99)),
        (3, generate_text(1, lang="cc")),
        (4, None),
    ]
    counts = sum((count_ngrams(text, 3) for _, text in corpus_rows), Counter())
    scores = backoff_scores(
        documents(spark, rows), corpus=documents(spark, corpus_rows)
    )
    assert collect_sorted_rows(scores) == [
        approx((n, *score(text, counts, 3))) for n, text in rows
    ]


def test_scores_match_reference_sql(spark, small_dir):
    expected = query(small_dir, queries_sql.BACKOFF_SCORES_SQL)
    assert_results_equal(queries.language_model_scores(spark, small_dir), expected)


def test_integer_packing_round_trips():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**39 + 5, 3])
    offsets = np.array([0, 0, 3, 7, 8])
    packed_counts = packing.pack_counts(values, offsets)
    packed_fixed = packing.pack_fixed(values, offsets, 5)
    assert [len(blob) for blob in packed_counts.to_pylist()] == [0, 3, 13, 1]
    assert list(packing.unpack_counts(pa.chunked_array([packed_counts]))) == list(
        values
    )
    assert list(packing.unpack_fixed(pa.chunked_array([packed_fixed]), 5)) == list(
        values
    )
