"""Tests for the common operators, with thresholds lowered to exercise the large-data code paths."""

import math
import random
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwake.operators.common.joins import join_per_group, cross_join_cases
from tailwake.operators.common.latest import get_latest_per_key
from tailwake.operators.common.missing import find_incomplete_rows
from tailwake.operators.common.ordering import (
    number_labels,
    number_rows,
    with_previous_row,
)
from tailwake.operators.common.quantiles import (
    order_statistics,
    quantile_rank,
    quantiles,
)
from tailwake.operators.common.sizing import collect_if_small, materialize_summary
from tests.awkward import START_TIME
from tests.support import executed_plan, create_df, collect_sorted_rows, settings

_rng = np.random.default_rng(1)
SAMPLES = {
    None: list(_rng.normal(size=3000)),
    "ties": list(_rng.integers(-2, 3, 900).astype(float)),
    "narrow": list(1 + _rng.integers(0, 500, 700) * 2.0**-52),
    "outliers": [*_rng.normal(size=300), 1e300, -1e300, math.inf, 5e-324, -5e-324, 0.0],
    "single": [0.5],
}


@pytest.mark.parametrize("sort_limit", [3, 100_000])
def test_order_statistics_match_sorting(spark, sort_limit):
    rows = [
        (key, value) for key, values in SAMPLES.items() for value in [*values, None]
    ]
    percentiles = (0, 1, 7, 50, 99, 100)
    ranks = {
        f"p{percentile}": quantile_rank(percentile / 100) for percentile in percentiles
    }
    df = create_df(spark, "key string, x double", [*rows, ("blank", None)])
    actual = order_statistics(df, "x", ranks, ["key"], sort_limit).collect()

    assert {row.key: row.n_values for row in actual} == {
        k: len(v) for k, v in SAMPLES.items()
    }
    for row, percentile in product(actual, percentiles):
        sorted_values = np.sort(SAMPLES[row.key])
        value = sorted_values[max(1, -(-len(sorted_values) * percentile // 100)) - 1]
        tail = sorted_values[sorted_values <= value]
        assert row[f"p{percentile}"][:2] == (value, len(tail))
        if row.key != "outliers":
            assert row[f"p{percentile}"].tail_mean == pytest.approx(tail.mean())


@pytest.mark.parametrize("exact", [True, False])
def test_fifth_percentile_of_1_to_100_is_5(spark, exact):
    row = quantiles(spark.range(1, 101), "id", {"tail": 0.05}, exact=exact).first()
    assert (row.n_values, *row.tail) == (100, 5, 5, 3)


@pytest.mark.parametrize("slice_rows", [20, 100_000])
def test_with_previous_row_lags_across_slice_boundaries(spark, slice_rows):
    rng = random.Random(2)
    distinct_rows = [
        (rng.choice(["hot", "warm", f"k{n % 90}"]), n // 50, n, n % 3 or None)
        for n in range(900)
    ]
    rows = distinct_rows + distinct_rows[:1] * 400 + rng.sample(distinct_rows, 100)
    rng.shuffle(rows)
    df = create_df(spark, "key string, time int, id int, value int", rows)
    lagged = with_previous_row(df, ["key"], ["time", "id"], slice_rows)

    expected = [
        (*row, previous and previous[1:])
        for _, group in groupby(sorted(distinct_rows), key=lambda row: row[0])
        for previous, row in pairwise([None, *group])
    ]
    assert collect_sorted_rows(lagged) == expected


@pytest.mark.parametrize(
    "number",
    [
        lambda df: number_rows(df, "name", "position", slice_rows=10),
        lambda df: number_labels(df, "name", "position"),
        lambda df: number_labels(df, "name", "position", limit=5),
    ],
    ids=["sliced", "local", "too many labels"],
)
def test_row_numbers_follow_code_point_order(spark, number):
    names = [
        "",
        "a",
        "B",
        "É",
        "ﬁ",
        "𝔘",
        *(f"node{n * 7919 % 500}" for n in range(500)),
    ]
    numbered = number(create_df(spark, "name string", [(name,) for name in names]))
    assert collect_sorted_rows(numbered) == [
        (name, i) for i, name in enumerate(sorted(names))
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 30_000])
def test_row_numbers_are_contiguous_with_zero_or_too_many_range_boundaries(
    spark, n_rows
):
    df = spark.range(0, n_rows, 1, 3).selectExpr("-3 * id AS turn")
    numbered = number_rows(df, "turn", "position", slice_rows=2)
    assert collect_sorted_rows(numbered) == [
        (3 * (n + 1 - n_rows), n) for n in range(n_rows)
    ]
    partition_sizes = (
        numbered.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert all(size < 10_000 for _, size in partition_sizes.collect())


@pytest.mark.parametrize("limit", [2, 100])
def test_cross_join_cases_returns_each_pair_once(spark, limit):
    cases = [
        (0.1 + 0.2 * n, 'a"\\', START_TIME.replace(microsecond=n)) for n in range(6)
    ]
    cases += [(None, None, None)] * 2
    cases_df = create_df(spark, "x double, text string, at timestamp", cases)
    pairs = cross_join_cases(spark.range(30), cases_df, limit).toArrow().to_pylist()
    expected = [(n, *case) for n in range(30) for case in cases]
    assert sorted(
        (tuple(pair.values()) for pair in pairs), key=lambda p: str(p[:2])
    ) == sorted(expected, key=lambda p: str(p[:2]))


def test_join_per_group_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 > 0, -1, id) AS key", "hash(id) AS x"
    )
    group_counts = df.groupBy("key").agg(F.count("*").alias("n"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(join_per_group(df, group_counts, ["key"]))


def test_join_per_group_is_null_safe(spark):
    left = create_df(spark, "key string, a int", [(None, 1), ("x", 2), ("y", 3)])
    right = create_df(spark, "key string, b int", [(None, 10), ("x", 20)])
    joined = join_per_group(left, right, ["key"], "left")
    assert collect_sorted_rows(joined) == [(None, 1, 10), ("x", 2, 20), ("y", 3, None)]


def test_results_over_row_limit_are_not_collected_to_driver(spark):
    df = spark.range(10)
    assert len(collect_if_small(df, 10)) == 10
    assert collect_if_small(df, 9) is None
    assert materialize_summary(df, 10).isLocal()
    assert materialize_summary(df, 9).inputFiles()
    assert collect_sorted_rows(materialize_summary(df, 9)) == collect_sorted_rows(df)


def test_get_latest_per_key_preserves_nulls(spark):
    df = create_df(
        spark,
        "key string, version int, x int",
        [("a", 1, 5), ("a", 2, None), ("b", 1, 7)],
    )
    latest = get_latest_per_key(df, ["key"], ["version"], n=F.count("*"))
    assert collect_sorted_rows(latest) == [("a", 2, None, 2), ("b", 1, 7, 1)]


def test_find_incomplete_rows_reports_null_columns(spark):
    df = create_df(spark, "a int, b int", [(1, 1), (1, None), (None, None)])
    expected = [(None, None, "missing a, b"), (1, None, "missing b")]
    assert collect_sorted_rows(find_incomplete_rows(df, ["a", "b"])) == expected
