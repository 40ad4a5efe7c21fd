"""Quality filtering by perplexity under a Kneser-Ney character model trained on trusted text.

Texts are split into two folds by hash, and each fold is scored by a model trained on the other
fold's trusted documents. No text is scored by a model that was trained on it, so the perplexities
of trusted documents are a baseline for unseen high-quality text in the same language.

The probability of every distinct n-gram in the corpus comes from partitioned count tables. The most
frequent n-grams would be hot keys in a join, so they are looked up map-side. All other occurrences
are joined to the table, so the result is exact regardless of the frequency cutoff.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.llm.grams import (
    NgramCounter,
    iter_char_ngrams,
    ngrams_to_strings,
    hash_rows,
    lengths_to_offsets,
    split_batches,
)
from tailwake.llm.kneser_ney import compute_smoothed_probabilities
from tailwake.llm.rows import (
    BROADCAST_ROWS,
    drop_rows,
    join_labels,
    row_key,
    text_or_empty,
)
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.quantiles import quantiles
from tailwake.operators.common.sizing import repartition_small_scan, materialize_summary
from tailwake.runtime.workspace import materialize, drop_scratch_tables

ORDER = 5
QUANTILE = 0.99
MARGIN = 8.0

_MODELS = ("first_half", "second_half")
_COUNT_COLUMNS = (*_MODELS, "untrusted")
# Costs (negative log-probabilities) are integer millionths of a nat, so sums are order-independent.
_COSTS_PER_NAT = 1_000_000
_BATCH_BYTES = 2**20
_NGRAMS_PER_TASK = 2**19
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
# Character n-grams are too short to capture word repetition, so each repeat is replaced with a
# private-use character encoding its count. The model then learns the run lengths in trusted text.
_REPEATED_WORD = re.compile(rb" (\S++)(?: \1(?!\S))++")
_REPEAT_MARKS = "".join(map(chr, range(0xE000, 0xE010)))


def compute_perplexities(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = ORDER,
    n_frequent: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return ``row_key``, ``trusted``, ``n_grams`` and per-character ``perplexity`` for each row.

    ``trusted`` lists the ``doc_id`` of high-quality documents; duplicate documents count once per
    occurrence. The end of a text counts as one character, as does each consecutive repeat of a
    word. Digits are normalized to zero. Null and empty texts have a null perplexity. At most
    ``n_frequent`` n-grams are sent to every task.
    """
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    texts = repartition_small_scan(
        docs.select("doc_id", row_key("lang"), text_or_empty())
    )
    texts = join_labels(texts, trusted_ids, "left").selectExpr(
        "row_key",
        "trusted IS NOT NULL AS trusted",
        "pmod(xxhash64(text), 2) AS half",
        "binary(text) AS text",
    )
    costs = _compute_ngram_costs(texts, order)

    schema = (
        texts.drop("text")
        .selectExpr("*", "0L n_grams", "0L cost", "array('') rare")
        .schema
    )
    score_fn = partial(
        _score_batches, order, *_collect_frequent_costs(costs, order, n_frequent)
    )
    scored = materialize(
        texts.mapInArrow(score_fn, schema).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    rare_costs = (
        scored.selectExpr("place", "half", "explode(rare) AS gram")
        .join(costs, "gram")
        .groupBy("place")
        .agg(F.expr("sum(if(half = 0, second_half, first_half)) AS rare_cost"))
    )
    mean_cost = f"(cost + coalesce(rare_cost, 0)) / n_grams / {_COSTS_PER_NAT}"
    result = materialize(
        scored.join(rare_costs, "place", "left").selectExpr(
            "row_key",
            "trusted",
            "n_grams",
            f"if(n_grams > 1, exp({mean_cost}), null) perplexity",
        )
    )
    drop_scratch_tables(costs, scored)
    return result


def evaluate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = ORDER,
    quantile: float = QUANTILE,
    margin: float = MARGIN,
) -> DataFrame:
    """Check each row's perplexity against a threshold based on its language and length.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``threshold``, ``kept`` and ``row_key``.

    A language's cutoff is the exact ``quantile`` of `compute_perplexities` over all its trusted
    documents. The standard error of the mean cost of n characters scales with ``1 / sqrt(n)``, so
    a document's threshold is ``margin / sqrt(n)`` nats above the cutoff. Documents at or below the
    threshold are kept. Null is treated as its own language. Languages without trusted text have no
    threshold, and their documents are kept. Null and empty texts are never kept.
    """
    scored = compute_perplexities(docs, trusted, order).select(
        "*", "row_key.doc_id", "row_key.lang"
    )
    cutoffs = quantiles(
        scored.where("trusted"), "perplexity", {"cut": quantile}, ["lang"]
    )
    joined = join_per_group(
        scored,
        materialize_summary(cutoffs.select("lang", "cut.value")),
        ["lang"],
        "left",
    )
    threshold = F.col("value") * F.exp(margin / F.sqrt("n_grams"))
    return joined.withColumn("threshold", threshold).selectExpr(
        "doc_id",
        "lang",
        "perplexity",
        "threshold",
        "coalesce(perplexity <= threshold, perplexity IS NOT NULL) AS kept",
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = ORDER,
    quantile: float = QUANTILE,
    margin: float = MARGIN,
) -> DataFrame:
    """Drop the rows that fail `evaluate_quality`, preserving all input columns."""
    evaluated = evaluate_quality(docs, trusted, order, quantile, margin)
    return drop_rows(docs, row_key("lang"), evaluated.where("NOT kept"))


def _compute_ngram_costs(texts: DataFrame, order: int) -> DataFrame:
    """Return each distinct ``gram`` with its cost under both models and its frequency ``band``."""
    schema = ", ".join(["gram string", *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    counts = materialize(
        texts.selectExpr("if(trusted, half, 2) AS tally", "text")
        .mapInArrow(partial(_count_batches, order), schema)
        .groupBy("gram")
        .agg(
            *(F.sum(model).alias(model) for model in _MODELS),
            F.expr(f"int(8 * log2(sum({' + '.join(_COUNT_COLUMNS)}))) AS band"),
        )
    )
    probabilities = compute_smoothed_probabilities(counts, order, _MODELS)
    cost_exprs = {
        model: F.rint(-F.log(model) * _COSTS_PER_NAT).cast("int") for model in _MODELS
    }
    costs = materialize(probabilities.withColumns(cost_exprs))
    drop_scratch_tables(counts, probabilities)
    return costs


def _collect_frequent_costs(
    costs: DataFrame, order: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect hashes and per-fold costs of up to ``limit`` n-grams in the top frequency bands."""
    bands = sorted(costs.groupBy("band").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in bands)
    top_bands = [
        band for (band, _), total in zip(bands, running_totals) if total <= limit
    ]
    frequent = costs.where(F.col("band").isin(top_bands)).drop("band").toArrow()
    code_points = np.frombuffer(
        "".join(frequent["gram"].to_numpy()).encode("utf-32-le"), "<u4"
    )
    costs_by_fold = np.column_stack(
        [frequent[model].to_numpy() for model in reversed(_MODELS)]
    )
    return hash_rows(code_points.reshape(-1, order)), costs_by_fold


def _normalize_texts(batch: pa.RecordBatch) -> list[str]:
    texts = (
        _REPEATED_WORD.sub(_mark_repeats, text) for text in batch["text"].to_pylist()
    )
    return [text.translate(_DIGITS_AS_ZERO).decode(errors="replace") for text in texts]


def _mark_repeats(run: re.Match) -> bytes:
    n_repeats = run[0].count(b" ") - 1
    return (
        b" "
        + run[1]
        + _REPEAT_MARKS[:n_repeats].ljust(n_repeats, _REPEAT_MARKS[-1]).encode()
    )


def _count_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts by ``tally``, flushing when the counter is full."""
    counter = NgramCounter(order, _COUNT_COLUMNS)
    for batch in split_batches(batches, _BATCH_BYTES):
        column_indices = batch["tally"].to_numpy()
        for ngrams, rows, text_indices in iter_char_ngrams(
            _normalize_texts(batch), order
        ):
            counter.add(ngrams, rows, column_indices[text_indices])
            if len(counter) > _NGRAMS_PER_TASK:
                yield from counter.to_batches()
                counter = NgramCounter(order, _COUNT_COLUMNS)
    yield from counter.to_batches()


def _score_batches(
    order: int, hashes: np.ndarray, costs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each text's ``cost`` over the frequent n-grams, and list its ``rare`` n-grams."""
    frequent_index = pd.Index(hashes)
    costs = np.append(costs, np.zeros(2, costs.dtype))
    for batch in split_batches(batches, _BATCH_BYTES):
        texts, folds = _normalize_texts(batch), batch["half"].to_numpy()
        total = np.zeros(len(texts))
        n_rare = np.zeros(len(texts), np.int64)
        rare_ngrams = []
        for ngrams, rows, text_indices in iter_char_ngrams(texts, order):
            indices = frequent_index.get_indexer(hash_rows(ngrams)[rows])
            total += np.bincount(
                text_indices, costs[2 * indices + folds[text_indices]], len(texts)
            )
            misses = np.flatnonzero(indices < 0)
            n_rare += np.bincount(text_indices[misses], minlength=len(texts))
            rare_ngrams.append(ngrams_to_strings(ngrams[rows[misses]]))
        yield (
            batch.drop_columns("text")
            .append_column("n_grams", pa.array([len(text) + 1 for text in texts]))
            .append_column("cost", pa.array(total.astype(np.int64)))
            .append_column(
                "rare",
                pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare), pa.concat_arrays(rare_ngrams)
                ),
            )
        )
