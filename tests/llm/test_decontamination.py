import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailwake.llm import queries
from tailwake.llm.decontamination import drop_contaminated, find_contamination
from tailwake.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import create_df, query, collect_sorted_rows

BENCHMARK_WORDS = [f"word{n}" for n in range(40)]


def reference_greedy_tiling(item: list, text: list, min_match: int) -> list[tuple]:
    item = [*item, None]
    text = [*text, None]
    tiles = []
    while True:
        best = (0, 0, 0)
        for i, t in product(range(len(item)), range(len(text))):
            n = 0
            while item[i + n] is not None and item[i + n] == text[t + n]:
                n += 1
            best = max(best, (i, t, n), key=lambda tile: tile[2])
        i, t, n = best
        if n < min_match:
            return sorted(tiles)
        item[i : i + n] = text[t : t + n] = [None] * n
        tiles.append(best)


def items(spark, texts):
    return create_df(spark, SCHEMAS["benchmark"], list(enumerate(texts)))


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=70)] * 2, st.integers(1, 5))
def test_tiling_matches_brute_force_reference(item, text, min_match):
    assert sorted(
        greedy_string_tiling(item, text, min_match)
    ) == reference_greedy_tiling(item, text, min_match)


def test_detects_reordered_and_interrupted_passages(spark):
    passages = [
        BENCHMARK_WORDS,
        [
            *BENCHMARK_WORDS[25:],
            "and",
            *BENCHMARK_WORDS[10:25],
            generate_text(1),
            *BENCHMARK_WORDS[:10],
        ],
        [
            f"{word.upper()}," if n % 5 else "other"
            for n, word in enumerate(BENCHMARK_WORDS)
        ],
        BENCHMARK_WORDS[:12] * 4,
        BENCHMARK_WORDS[::-1],
    ]
    rows = [
        (n, " ".join(["one two", *words, generate_text(n)]))
        for n, words in enumerate(passages)
    ]
    benchmark = items(spark, [" ".join(BENCHMARK_WORDS)])
    result = sorted(find_contamination(documents(spark, rows), benchmark).collect())
    assert [row.coverage for row in result] == [1.0, 1.0, 0.8, 0.0, 0.0]
    assert [row.contaminated for row in result] == [True, True, True, False, False]
    assert result[1].tiles == [(0, 153, 10), (10, 18, 15), (25, 2, 15)]


@pytest.mark.parametrize(("min_match", "min_coverage"), [(2, 0.8), (4, 0.5)])
def test_seed_filter_has_no_false_negatives_with_boilerplate(
    spark, min_match, min_coverage
):
    rng = random.Random(1)
    boilerplate = "which of the following is".split()
    benchmark_items = [
        boilerplate + rng.choices("abcdefgh", k=rng.randint(3, 14)) for _ in range(30)
    ]
    texts = [boilerplate * (n % 2) + rng.choices("abcdefgh", k=25) for n in range(40)]
    expected = []
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(n for *_, n in reference_greedy_tiling(item, text, min_match))
            / len(item)
            for item in benchmark_items
        ]
        leak_coverages = [
            coverage for coverage in coverages if coverage >= min_coverage
        ]
        best = (
            (max(leak_coverages), coverages.index(max(leak_coverages)))
            if leak_coverages
            else (0, None)
        )
        expected.append((doc_id, bool(leak_coverages), len(leak_coverages), *best))

    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    result = find_contamination(
        docs, items(spark, map(" ".join, benchmark_items)), min_match, min_coverage
    )
    assert collect_sorted_rows(result.drop("tiles", "row_key")) == expected
    assert len({row[1] for row in expected}) == 2


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    benchmark_rows = [
        (1, None),
        (2, ""),
        (3, "kalo"),
        (None, suffix),
        (5, generate_text(10)),
        (4, generate_text(10) + "!"),
    ]
    benchmark = with_conflicting_columns(
        create_df(spark, "id bigint, text string", benchmark_rows)
    )
    benchmark = benchmark.drop("item_id").withColumnRenamed("id", "item_id")
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result = find_contamination(docs, benchmark).select("doc_id", "n_items", "item_id")
    assert result.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(result.filter("n_items > 0")) == [
        (None, 1, 4),
        (8, 1, None),
        *[(10, 1, 4)] * 2,
    ]

    clean_rows = [
        row
        for row in collect_sorted_rows(docs)
        if row[1] not in (LONG_TEXT, generate_text(10))
    ]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == clean_rows
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(EDGE_CASE_ROWS)


def test_flags_only_documents_containing_a_benchmark_item(spark, medium_dir):
    def load_normalized_texts(table: str, key: str) -> dict:
        rows = query(medium_dir, f"FROM {table}").to_pylist()
        return {row[key]: f" {' '.join(tokenize_words(row['text']))} " for row in rows}

    benchmark_items = load_normalized_texts("benchmark", "item_id").values()
    docs = load_normalized_texts("documents", "doc_id")
    expected_ids = {
        doc_id
        for doc_id, text in docs.items()
        if any(item in text for item in benchmark_items)
    }
    leaks = queries.benchmark_leaks(spark, medium_dir).filter("contaminated")
    assert {row.doc_id for row in leaks.collect()} == expected_ids != set()
