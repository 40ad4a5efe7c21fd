"""Language identification with support for multilingual documents.

Following Lui, Lau and Baldwin (2014), a document's character n-grams are modelled as a mixture of
per-language distributions. Expectation-maximisation (EM) estimates the proportions, and a language
is selected only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.llm.grams import hash_char_ngrams, count_features, split_batches
from tailwake.llm.rows import text_or_empty
from tailwake.operators.common.sizing import repartition_small_scan

UNDETERMINED = "und"
ORDER = 4
# Log-likelihood gain required to add a language, in nats per n-gram, on top of its BIC penalty.
PENALTY_PER_NGRAM = 0.02

# Maximum n-gram hash width. Fewer bits are used if the model would exceed _MAX_CELLS.
_MAX_BITS = 18
_MAX_CELLS = 2**24
_BACKGROUND_SHARE = 0.02
_TOLERANCE = 1e-3
_BATCH_BYTES = 2**17
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    c if c > 127 or chr(c).isalpha() else ord(" ") for c in range(256)
)
_MIXTURE_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with probabilities by n-gram bucket (rows) and language (columns)."""

    languages: tuple[str, ...]
    order: int
    probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, order: int = ORDER) -> LanguageModel:
        """Fit on the n-gram counts of all rows with a ``lang`` and a letter in their ``text``."""
        train_docs = labelled.select("lang", "text").filter(
            F.isnotnull("lang") & _has_letter()
        )
        languages = tuple(
            sorted(lang for (lang,) in train_docs.select("lang").distinct().collect())
        )
        bits = min(_MAX_BITS, (_MAX_CELLS // max(len(languages), 1)).bit_length() - 1)
        sparse_counts = (
            repartition_small_scan(train_docs)
            .mapInArrow(
                partial(_count_batches, languages, order, bits), "cell int, n bigint"
            )
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), 2**bits))
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()

        # Smooth with a shared background distribution so that unseen n-grams favour no language.
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        background = (frequencies.sum(axis=0) + 2.0**-bits) / (len(languages) + 1)
        smoothed = (
            1 - _BACKGROUND_SHARE
        ) * frequencies + _BACKGROUND_SHARE * background
        return cls(languages, order, np.ascontiguousarray(smoothed.T, np.float32))

    def identify(
        self, docs: DataFrame, penalty_per_ngram: float = PENALTY_PER_NGRAM
    ) -> DataFrame:
        """Predict the languages of each row from its text alone.

        Returns ``doc_id``, ``lang_pred``, ``score`` and ``languages``. ``languages`` lists the
        selected languages by descending ``share``, with ties broken by name, and ``lang_pred`` is
        the first. ``score`` is its share times the probability that no unselected language fits
        the text better. Null texts and texts without letters are `UNDETERMINED`, with a score of
        zero and no languages, as are all texts if the model had no training data.
        """
        texts = repartition_small_scan(
            docs.select("doc_id", text_or_empty(), _has_letter().alias("has_letter"))
        )
        schema = texts.selectExpr(
            "doc_id",
            "'' AS lang_pred",
            "0D AS score",
            "cast(null AS array<struct<lang string, share double>>) AS languages",
        ).schema
        return texts.mapInArrow(
            partial(self._identify_batches, penalty_per_ngram), schema
        )

    def _identify_batches(
        self, penalty_per_ngram: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bits = len(self.probabilities).bit_length() - 1
        for batch in split_batches(batches, _BATCH_BYTES):
            hashed_ngrams = hash_char_ngrams(
                _normalize_texts(batch["text"]), [self.order], bits
            )
            offsets, buckets, counts = count_features(hashed_ngrams, len(batch))
            predictions = [
                (
                    self._identify(
                        buckets[start:end], counts[start:end], penalty_per_ngram
                    )
                    if has_letter and self.languages
                    else (UNDETERMINED, 0.0, [])
                )
                for (start, end), has_letter in zip(
                    pairwise(offsets), batch["has_letter"].tolist()
                )
            ]
            columns = map(
                pa.array, zip(*predictions), (pa.string(), pa.float64(), _MIXTURE_TYPE)
            )
            names = ["doc_id", "lang_pred", "score", "languages"]
            yield pa.record_batch([batch["doc_id"], *columns], names)

    def _identify(
        self, buckets: np.ndarray, counts: np.ndarray, penalty_per_ngram: float
    ) -> tuple[str, float, list[tuple[str, float]]]:
        likelihoods = self.probabilities.take(buckets, axis=0).T.astype(
            np.float64, order="C"
        )
        ngram_count = counts.sum()
        weights = counts / ngram_count
        # Each character appears in `order` overlapping n-grams, reducing the effective sample size.
        n_observations = ngram_count / self.order
        penalty = penalty_per_ngram + math.log(ngram_count) / n_observations

        monolingual_logliks = np.log(likelihoods) @ weights
        selected, shares = _select_languages(
            likelihoods, weights, monolingual_logliks, penalty
        )
        ranked = sorted(zip(selected, shares), key=lambda pair: (-pair[1], pair[0]))
        top_idx, top_share = ranked[0]
        log_ratios = (
            np.delete(monolingual_logliks, selected) - monolingual_logliks[top_idx]
        ) * n_observations
        confidence = math.exp(-np.logaddexp.reduce(log_ratios, initial=0.0))
        mixture = [(self.languages[lang_idx], share) for lang_idx, share in ranked]
        return self.languages[top_idx], min(top_share * confidence, 1.0), mixture


def fit_mixture(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate mixture proportions with EM and return them with the mean log-likelihood.

    Rows of ``likelihoods`` are components, and columns are observations weighted by ``weights``.
    """
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    while True:
        previous = shares
        shares = shares * (likelihoods @ (weights / (shares @ likelihoods)))
        if np.abs(shares - previous).max() < _TOLERANCE:
            return shares, np.log(shares @ likelihoods) @ weights


def _select_languages(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    monolingual_logliks: np.ndarray,
    penalty: float,
) -> tuple[list[int], np.ndarray]:
    """Run greedy forward selection, starting from the best single language.

    Candidates are tried in descending order of their share in the full mixture.
    """
    all_shares, max_loglik = fit_mixture(likelihoods, weights)
    selected = [int(monolingual_logliks.argmax())]
    shares = np.ones(1)
    loglik = monolingual_logliks.max()
    for lang_idx in np.argsort(-all_shares, kind="stable").tolist():
        if max_loglik - loglik <= penalty:
            break
        if lang_idx not in selected:
            new_shares, new_loglik = fit_mixture(
                likelihoods[[*selected, lang_idx]], weights
            )
            if new_loglik - loglik > penalty:
                selected = [*selected, lang_idx]
                shares = new_shares
                loglik = new_loglik
    return selected, shares


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalize_texts(texts: pa.Array) -> list[str]:
    """Lowercase texts, split on ASCII non-letters and surround each word with single spaces."""
    cleaned = (
        text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE)
        for text in texts.to_pylist()
    )
    return [f" {b' '.join(text.split()).decode()} " for text in cleaned]


def _count_batches(
    languages: tuple[str, ...], order: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lang_offsets = {lang: lang_idx << bits for lang_idx, lang in enumerate(languages)}
    counts = np.zeros(len(languages) << bits, np.int64)
    for batch in split_batches(batches, _BATCH_BYTES):
        offsets = np.array([lang_offsets[lang] for lang in batch["lang"].to_pylist()])
        for text_indices, buckets in hash_char_ngrams(
            _normalize_texts(batch["text"]), [order], bits
        ):
            np.add.at(counts, offsets[text_indices] + buckets, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells.astype(np.int32), "n": counts[cells]})
