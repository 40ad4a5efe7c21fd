"""A toxicity classifier: logistic regression on naive Bayes features (Wang and Manning, 2012).

Each feature is the log-scaled rate of a hashed character n-gram in the lowercased text, multiplied
by its log-count ratio between toxic and non-toxic documents. Character n-grams are robust to
inflection and misspelling, and the scaling weakens regularization for discriminative n-grams.
Rates are length-normalized so that long texts do not score higher just for having more n-grams.
Small or statistically insignificant ratios are treated as zero to keep the feature vectors sparse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailwake.llm.grams import hash_char_ngrams, count_features, split_batches
from tailwake.llm.rows import join_labels, text_or_empty
from tailwake.operators.common.sizing import repartition_small_scan
from tailwake.runtime.workspace import materialize_with_metrics, drop_scratch_tables

ORDERS = (3, 4, 5)
HASH_BITS = 20
MIN_LOG_RATIO = 1.0
# Critical value of the G-test at p = 0.001.
MIN_EVIDENCE = 10.83

# Rates are per page. Text lengths are padded to avoid extreme rates for very short texts.
_PAGE_CHARS = 2_000
_PADDING_CHARS = 500
_BATCH_BYTES = 2**17
_SPARSE_VECTOR_TYPE = 0


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, column: str = "toxic"
) -> DataFrame:
    """Return the ``text`` and ``label`` of each labelled document, using its maximum label."""
    labels_by_doc = labels.filter(F.col(column).isNotNull()).groupBy("doc_id")
    label = F.max(F.col(column).cast("int")).alias("label")
    return join_labels(
        repartition_small_scan(docs.select("doc_id", "text")),
        labels_by_doc.agg(label),
        "inner",
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with an intercept and one weight per selected n-gram bucket."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, labelled_df: DataFrame, penalty: float = 0.3) -> ToxicityModel:
        """Train on the ``text`` of every row whose ``label`` is 0 or 1, with an L2 ``penalty``.

        If either class is missing or no n-gram passes feature selection, the model scores every
        text as the smoothed fraction of toxic rows, which is one third for empty input.
        """
        train_df = labelled_df.select(
            F.col("label").cast("int"), text_or_empty()
        ).filter("label IN (0, 1)")
        buckets, ratios = _log_count_ratios(train_df)
        schema = StructType().add("label", "integer").add("features", VectorUDT())
        examples, metrics = materialize_with_metrics(
            train_df.mapInArrow(partial(_example_batches, buckets, ratios), schema),
            n_toxic=F.count_if(F.col("label") == 1),
            n_other=F.count_if(F.col("label") == 0),
        )
        n_toxic = metrics["n_toxic"]
        n_other = metrics["n_other"]
        weights = np.zeros(len(buckets))
        intercept = math.log((n_toxic + 1) / (n_other + 2))
        if len(buckets):
            lr_model = LogisticRegression(
                regParam=penalty / (n_toxic + n_other),
                standardization=False,
                maxIter=40,
                tol=1e-4,
            ).fit(examples)
            weights = lr_model.coefficients.toArray() * ratios
            intercept = lr_model.intercept
        drop_scratch_tables(examples)
        return cls(buckets, weights, intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

        Null and empty texts are scored too. Scores depend only on the text, so identical texts get
        identical scores.
        """
        texts = repartition_small_scan(docs.select("doc_id", text_or_empty()))
        score_fn = partial(_score_batches, self.buckets, self.weights, self.intercept)
        return texts.mapInArrow(
            score_fn, texts.selectExpr("doc_id", "0D AS score").schema
        )


def _log_count_ratios(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that pass feature selection and their log-count ratios."""
    bucket_counts = (
        df.mapInArrow(_count_batches, "bucket int, other bigint, toxic bigint")
        .groupBy("bucket")
        .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
        .toArrow()
        .sort_by("bucket")
    )
    counts = np.stack(
        [bucket_counts["other"].to_numpy(), bucket_counts["toxic"].to_numpy()]
    )
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.empty(0, np.int32), np.empty(0)
    smoothed_probs = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratios = np.log(smoothed_probs[1] / smoothed_probs[0])
    expected = counts.sum(axis=0) * (totals / totals.sum())
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    is_selected = (np.abs(ratios) >= MIN_LOG_RATIO) & (g_statistic >= MIN_EVIDENCE)
    return bucket_counts["bucket"].to_numpy()[is_selected], ratios[is_selected]


def _hash_ngrams(
    batch: pa.RecordBatch, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, ...]]:
    return hash_char_ngrams(
        [f" {text.lower()} " for text in batch["text"].tolist()], orders, HASH_BITS
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies by bucket and label, summed over n-gram orders."""
    counts = np.zeros(2 << HASH_BITS, np.int64)
    for batch in split_batches(batches, _BATCH_BYTES):
        for order in ORDERS:
            offsets, buckets, _ = count_features(
                _hash_ngrams(batch, (order,)), len(batch)
            )
            labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
            np.add.at(counts, 2 * buckets + labels, 1)
    other, toxic = counts.reshape(-1, 2).T
    seen = np.flatnonzero(other + toxic).astype(np.int32)
    yield pa.record_batch({"bucket": seen, "other": other[seen], "toxic": toxic[seen]})


def _feature_rates(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch with its CSR features: row offsets, indices into ``buckets`` and rates."""
    is_feature = np.zeros(2**HASH_BITS, bool)
    is_feature[buckets] = True

    def select_features(
        row_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.flatnonzero(is_feature[hashes])
        return row_indices[matches], np.searchsorted(buckets, hashes[matches])

    for batch in split_batches(batches, _BATCH_BYTES):
        chunks = (select_features(*chunk) for chunk in _hash_ngrams(batch, ORDERS))
        offsets, features, counts = count_features(chunks, len(batch))
        pages = (
            pc.utf8_length(batch["text"]).to_numpy() + _PADDING_CHARS
        ) / _PAGE_CHARS
        yield batch, offsets, features, np.log1p(
            counts / np.repeat(pages, np.diff(offsets))
        )


def _score_batches(
    buckets: np.ndarray,
    weights: np.ndarray,
    intercept: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, offsets, features, rates in _feature_rates(buckets, batches):
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        log_odds = intercept + np.bincount(
            row_indices, rates * weights[features], len(batch)
        )
        scores = np.exp(-np.logaddexp(0, -log_odds))
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})


def _example_batches(
    buckets: np.ndarray, ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield labels and scaled features, using MLlib's struct layout for sparse vectors."""
    for batch, offsets, features, rates in _feature_rates(buckets, batches):
        vectors = {
            "type": np.full(len(batch), _SPARSE_VECTOR_TYPE, np.int8),
            "size": np.full(len(batch), len(buckets), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, rates * ratios[features]),
        }
        yield pa.record_batch(
            {
                "label": batch["label"],
                "features": pa.record_batch(vectors).to_struct_array(),
            }
        )
