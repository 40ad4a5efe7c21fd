import re

import pytest
from pyspark.sql import functions as F

from tailwake.llm import exact_dedup, queries, queries_sql
from tailwake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_results_equal,
    executed_plan,
    query,
    collect_sorted_rows,
)


def test_exact_duplicates_match_sql_reference(spark, medium_dir, tmp_path):
    for data_dir in (medium_dir, write_corpus(tmp_path, documents=EDGE_CASE_ROWS)):
        expected = query(data_dir, queries_sql.EXACT_COPIES_SQL)
        assert_results_equal(queries.exact_copies(spark, data_dir), expected)


@pytest.mark.parametrize("prefix_chars", [1, 256])
def test_matching_ignores_only_ascii_case(spark, prefix_chars):
    texts = [
        "Äb",
        "äb",
        "ÄB",
        "äb ",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT.upper() + "A",
    ]
    result = find_exact_duplicates(
        documents(spark, list(enumerate(texts))), prefix_chars=prefix_chars
    )
    assert [row[1:] for row in collect_sorted_rows(result)] == [
        (2, 2, False),
        (1, 1, True),
        (2, 2, True),
        (3, 1, True),
        (6, 2, False),
        (5, 1, True),
        (6, 2, True),
    ]


def test_only_texts_that_share_length_and_prefix_are_hashed_in_full(spark, monkeypatch):
    digest = exact_dedup.text_digest()
    guarded_digest = F.when(F.col("text").startswith("same"), digest).otherwise(
        F.raise_error("hashed")
    )
    monkeypatch.setattr(exact_dedup, "text_digest", lambda: guarded_digest)
    texts = ["a length of its own", "other 1", "same 12", "same 34", "same 34"]
    result = find_exact_duplicates(
        documents(spark, list(enumerate(texts))), prefix_chars=4
    )
    assert [row[3] for row in collect_sorted_rows(result)] == [
        True,
        True,
        True,
        False,
        True,
    ]


def test_keeps_one_unmodified_row_per_text(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [
        None,
        -(2**63),
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
        10,
    ]
    assert set(collect_sorted_rows(deduplicated)) <= set(collect_sorted_rows(docs))


def test_plans_avoid_python_udfs_windows_and_cartesian_products(spark, monkeypatch):
    plans, materialize = [], exact_dedup.materialize

    def materialize_spy(df):
        plans.append(executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    plans.append(
        executed_plan(drop_exact_duplicates(documents(spark, [(1, "a"), (2, "A")])))
    )
    assert len(plans) == 3
    assert not re.search("Python|Pandas|InArrow|Window|Cartesian", "".join(plans))
