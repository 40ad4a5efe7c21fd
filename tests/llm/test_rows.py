import pytest
from pyspark.sql import functions as F

from tailwake.llm.rows import (
    join_labels,
    materialize_lookup,
    repeat_rows,
    flag_possible_matches,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMAS, documents
from tests.support import (
    assert_results_equal,
    executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    flagged = flag_possible_matches(
        spark.range(200_000), spark.range(0, 200_000, 2), ["id"]
    )
    match_counts = dict(
        flagged.filter("may_match").groupBy(flagged.id % 2).count().collect()
    )
    assert match_counts[0] == 100_000 and match_counts[1] < 300


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_labels_matches_plain_join_above_broadcast_limit(spark, how):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = create_df(
        spark, SCHEMAS["labels"], [(n, 1, 0) for n in (1, 4, 10, 99, None)]
    )
    assert_results_equal(
        join_labels(docs, labels, how, limit=3), docs.join(labels, "doc_id", how)
    )


def test_lookup_table_is_broadcast_only_within_row_limit(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joins = (
            spark.range(9).join(materialize_lookup(spark.range(5), n), "id")
            for n in (4, 5)
        )
        assert ["Broadcast" in executed_plan(joined) for joined in joins] == [
            False,
            True,
        ]


def test_repeat_rows_handles_zero_and_large_counts(spark):
    repeated = repeat_rows(
        create_df(spark, "times bigint", [(0,), (2,), (150_000,)]), "times", "n"
    )
    stats = repeated.distinct().groupBy("times").agg(F.max("n"), F.count("*"))
    assert collect_sorted_rows(stats) == [(2, 1, 2), (150_000, 149_999, 150_000)]
