"""Tests for the toxicity classifier. All insults are synthetic test data."""

import zlib

import pytest
from pytest import approx

from tailwake.llm import queries
from tailwake.llm.toxicity import ToxicityModel, get_labelled_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_results_equal,
    create_df,
    query,
    collect_sorted_rows,
    to_pandas,
)


def make_document_text(seed: int, toxic: bool) -> str:
    return f"{generate_text(seed, 40)} {'you gruntwhistle ' * toxic}{generate_text(-seed, 40)}"


DOCS = [(n, make_document_text(n, n % 4 == 0), "aa", "web") for n in range(100, 300)]
LABELS = [(n, 1, int(n % 4 == 0)) for n in range(100, 300)]


def test_flags_spelling_variants_but_not_edge_case_rows(spark):
    edge_case_labels = [
        (1, 1, 1),
        (8, None, 0),
        (9, 1, None),
        (10, 1, 0),
        (10, 1, 0),
        (None, 1, 1),
    ]
    labels = with_conflicting_columns(
        create_df(spark, SCHEMAS["labels"], LABELS + edge_case_labels)
    )
    docs = with_conflicting_columns(documents(spark, DOCS + EDGE_CASE_ROWS))
    model = ToxicityModel.fit(get_labelled_texts(docs, labels))

    texts = [
        f"{generate_text(1, 30)} GRUNTWHISTLES!",
        f"{generate_text(2, 30)} you gruntwh1stle",
        "gruntwhistling",
    ]
    assert (
        to_pandas(model.score(documents(spark, list(enumerate(texts))))).score.min()
        > 0.5
    )
    scores = model.score(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    assert scores.where("score BETWEEN 0 AND 0.2").count() == len(EDGE_CASE_ROWS)
    assert scores.where("doc_id IN (1, 2)").select("score").distinct().count() == 1


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([0, 0], 1 / 5), ([1, 1, 0], 1 / 2)]
)
def test_score_equals_class_prior_without_informative_features(spark, labels, score):
    model = ToxicityModel.fit(
        create_df(spark, "text string, label int", [("a", label) for label in labels])
    )
    scores = model.score(documents(spark, [(1, "a"), (2, None)]))
    assert collect_sorted_rows(scores) == [(1, approx(score)), (2, approx(score))]


def test_held_out_documents_are_classified(spark, large_dir):
    labels = query(large_dir, "FROM labels").to_pandas()
    scored = to_pandas(queries.toxicity_scores(spark, large_dir))
    assert (scored.predicted == (scored.score >= 0.5)).all()
    positive_rates = (
        scored[scored.held_out].merge(labels).groupby("toxic").predicted.mean()
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    flipped_labels = [
        (n, quality, toxic ^ (zlib.crc32(b"%d" % n) % 5 == 0))
        for n, quality, toxic in LABELS
    ]
    data_dirs = (
        write_corpus(tmp_path_factory.mktemp("toxic"), documents=DOCS, labels=labels)
        for labels in (LABELS, flipped_labels)
    )
    assert flipped_labels != LABELS
    assert_results_equal(
        *(queries.toxicity_scores(spark, data_dir) for data_dir in data_dirs)
    )
