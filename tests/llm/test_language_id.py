import zlib

import numpy as np
import pytest
from pytest import approx

from tailwake.llm import queries
from tailwake.llm.language_id import LanguageModel, fit_mixture
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import query, collect_sorted_rows, to_pandas

LABELLED_DOCS = [
    (n, generate_text(n, 300, lang), lang, "web")
    for n, lang in enumerate([*SYLLABLES] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, LABELLED_DOCS))


def test_expectation_maximisation_recovers_mixture_weights():
    distributions = np.array([[0.7, 0.2, 0.05, 0.05], [0.05, 0.05, 0.3, 0.6]])
    observed = np.array([0.25, 0.75]) @ distributions
    weights, log_likelihood = fit_mixture(distributions, observed)
    assert weights == approx([0.25, 0.75], abs=0.01)
    assert log_likelihood == approx(observed @ np.log(observed), abs=1e-4)


def test_identifies_language_proportions_and_ignores_loanwords(spark, model):
    doc_segments = [
        {"bb": generate_text(50, 200, "bb")},
        {"cc": generate_text(51, 300, "cc"), "aa": generate_text(52, 100)},
        {
            "bb": generate_text(53, 200, "bb"),
            "aa": generate_text(54, 200),
            "cc": generate_text(55, 100, "cc"),
        },
    ]
    texts = [" ".join(segments.values()) for segments in doc_segments] + [
        f"{generate_text(56, 2_000)} дани"
    ]
    *mixed_rows, loanword_row = sorted(
        model.identify(documents(spark, list(enumerate(texts)))).collect()
    )
    for segments, text, row in zip(doc_segments, texts, mixed_rows):
        expected = [
            (lang, approx(len(segment) / len(text), abs=0.02))
            for lang, segment in segments.items()
        ]
        assert row.languages == expected
        assert (row.lang_pred, row.score) == expected[0]
    assert loanword_row.languages == [("aa", 1.0)]


def test_fit_and_identify_handle_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    fitted_model = LanguageModel.fit(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + LABELLED_DOCS))
    )
    predictions = fitted_model.identify(docs)
    assert fitted_model.languages == ("aa", "bb", "cc")
    assert predictions.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(predictions.where("lang_pred = 'und'")) == [
        (doc_id, "und", 0, []) for doc_id in (None, 1, 2, 3, 4)
    ]
    assert predictions.where("doc_id = 8").first().lang_pred == "aa"


def test_ties_break_by_name_and_untrained_model_predicts_undetermined(spark):
    tied_docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    assert {
        row[1:3] for row in LanguageModel.fit(tied_docs).identify(tied_docs).collect()
    } == {("yy", 0.5)}
    untrained_predictions = LanguageModel.fit(tied_docs.limit(0)).identify(tied_docs)
    assert {row.lang_pred for row in untrained_predictions.collect()} == {"und"}


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    predictions = to_pandas(queries.predicted_languages(spark, medium_dir))
    labels = query(medium_dir, "SELECT lang FROM documents ORDER BY doc_id").to_pandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == labels.lang)[predictions.held_out].mean() >= 0.98


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, text, "hidden" if zlib.crc32(b"%d" % n) % 3 == 1 else lang, source)
        for n, text, lang, source in LABELLED_DOCS
    ]
    predictions = to_pandas(
        queries.predicted_languages(spark, write_corpus(tmp_path, documents=rows))
    )
    assert list(predictions.lang_pred) == [lang for _, _, lang, _ in LABELLED_DOCS]
