from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tailwake.llm import queries
from tailwake.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    pivotal_sample,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    with_conflicting_columns,
)
from tests.support import (
    assert_results_equal,
    executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
    to_pandas,
)


def weighted(spark, **weights):
    return create_df(spark, "source string, weight double", list(weights.items()))


def assert_near_targets(plan):
    for _, group in to_pandas(plan).groupby("source", dropna=False):
        assert (group.source_size == group["size"].sum()).all()
        assert (
            abs(group.taken.sum() - group.target.iloc[0])
            <= group["size"].max() / 2 + 1e-6
        )
        assert group.copies.between(0, 3).all()


def test_pivotal_sampling_preserves_total_and_expected_values():
    rng = np.random.default_rng(1)
    sizes = np.array([1.0, 2, 3, 50, 7, 7, 4])
    masses = sizes * [0.1, 0.9, 0.5, 0.3, 0, 1, 0.25]
    samples = np.array([pivotal_sample(masses, sizes, rng) for _ in range(10_000)])
    assert samples.sum(axis=1) == approx(masses.sum())
    assert ((samples > 0) & (samples < sizes)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) / sizes == approx(masses / sizes, abs=0.02)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "é", "\uff5a", "🚚", None]
    docs = documents(
        spark, [(n, "", "aa", source) for n, source in enumerate(sources * 2)]
    )
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sources, (5, 2, 1) * 3)
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 10, "b": 150, "c": 800, "d": 40}
    docs = documents(
        spark, [(n, "w " * n, "aa", source) for source, n in sizes.items()]
    )
    plan = plan_mix(docs, weighted(spark, a=5, b=2, c=1, d=0))
    assert dict(plan.select("source", "target").collect()) == {
        "a": 30,
        "b": 450,
        "c": 520,
        "d": 0,
    }


@pytest.mark.parametrize("fan_in", [5, 512])
def test_source_totals_are_within_half_a_document_of_target(spark, fan_in):
    rows = [(n, "w " * (1 + n % 17), "aa", "abc"[n % 7 % 3]) for n in range(600)]
    docs = documents(spark, rows)
    weights = weighted(spark, a=1, b=4, c=2)
    plan = plan_mix(docs, weights, share=0.9, fan_in=fan_in)
    assert_near_targets(plan)
    assert plan.where("abs(copies - target / source_size) >= 1").isEmpty()
    assert_results_equal(
        plan_mix(docs.repartition(7), weights, share=0.9, fan_in=fan_in), plan
    )
    assert collect_sorted_rows(
        plan_mix(docs, weights, share=0.9, fan_in=fan_in, seed=1)
    ) != collect_sorted_rows(plan)


def test_source_targets_sum_to_corpus_size(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir)
    assert_near_targets(plan)
    plan_pdf = to_pandas(plan)
    assert plan_pdf.groupby("source").target.first().sum() == approx(
        plan_pdf["size"].sum()
    )


def test_mix_matches_plan_for_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    weights = assign_round_robin_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights)
    mixed = mix_sources(docs, weights)
    sizes = [(n, len((text or "").encode().split())) for n, text, *_ in EDGE_CASE_ROWS]
    assert collect_sorted_rows(plan.select("doc_id", "size")) == in_order(sizes)
    assert_near_targets(plan)

    mixed_rows = collect_sorted_rows(mixed)
    assert mixed.columns == [*docs.columns, "copy"]
    assert len(set(mixed_rows)) == len(mixed_rows)
    assert {row[:-1] for row in mixed_rows} <= set(collect_sorted_rows(docs))
    planned_counts = Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert Counter(row[0] for row in mixed_rows) == planned_counts


def test_document_text_is_shuffled_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            mix_sources(docs, assign_round_robin_weights(docs, (1, 2)))
        )
    # One exchange shuffles the text; the other shuffles the copy counts.
    assert plan.count("Exchange hashpartitioning") == 2
