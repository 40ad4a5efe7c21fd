"""Language model scoring with Stupid Backoff (Brants et al., 2007) over word n-grams.

The model is a hash-partitioned table of all n-gram counts in the corpus and is never collected on
one machine. Scoring joins against that table in three grouped stages:

1. Per document block: explode and count the n-grams, then shuffle them to their hash partitions.
2. Per partition: sum the block counts into the count table and join it to each block's n-grams.
3. Per block: apply backoff to each word and sum the scores per document.

Block and partition sizes stay constant while their number scales with the corpus. Even the most
frequent n-gram has only one entry per block, so there are no hot keys. The n-grams of each order
that a block sends to a partition are packed into a single row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tailwake.llm.grams import (
    hash_rows,
    hash_words,
    lengths_to_offsets,
    split_batches,
    sliding_windows,
)
from tailwake.llm.packing import pack_counts, pack_fixed, unpack_counts, unpack_fixed
from tailwake.llm.rows import text_or_empty
from tailwake.operators.common.sizing import get_shuffle_partitions

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 2**22

# An n-gram key is its partition id plus this many hash bytes. A partition holds about as many
# n-grams as a block, so the collision rate is about one in a million at any corpus size.
_KEY_BYTES = 5
_TAIL_BYTES = _KEY_BYTES - 1
_ROW_BYTES = 32
_NGRAMS_SCHEMA = (
    "block int, n int, partition int, heads binary, tails binary, counts binary"
)
_SCORES_SCHEMA = (
    "n_words bigint, n_unseen bigint, n_full_matches bigint, log_score double"
)


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document using n-gram counts from ``corpus`` (default: all other documents).

    A word's score is its relative frequency given the longest context it has in the corpus,
    multiplied by ``backoff`` for each context word dropped. An out-of-vocabulary word backs off
    once more from a count of one. Text is tokenized by `hash_words`.

    Returns ``doc_id``, ``n_words``, ``n_unseen``, ``n_full_matches`` (words that did not back off),
    ``log_score`` (sum of natural logs) and ``perplexity``. Text that is null or has no words scores
    zero and has a null perplexity. Rows with the same id and text are deduplicated to one row.
    Each task needs about 40 times ``block_bytes`` of memory; larger blocks reduce shuffle volume.
    """
    texts, n_scored = _assign_blocks(docs, block_bytes)
    corpus_texts, n_known = (
        (None, 0) if corpus is None else _assign_blocks(corpus, block_bytes, n_scored)
    )
    model = _BackoffModel(order, backoff, n_scored, n_known)
    n_tasks = min(model.n_partitions, get_shuffle_partitions(docs.sparkSession))

    def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to tasks round-robin. Groups are equally sized, so the load is balanced."""
        return df.repartitionById(n_tasks, id_col).groupBy(id_col)

    def to_ngrams(df: DataFrame) -> DataFrame:
        return group_by_id(df, "block").applyInArrow(
            lambda rows: model.explode(rows), _NGRAMS_SCHEMA
        )

    ngrams = (
        to_ngrams(texts).union(to_ngrams(corpus_texts)) if n_known else to_ngrams(texts)
    )
    ngram_counts = group_by_id(ngrams, "partition").applyInArrow(
        lambda rows: model.join_count_table(rows),
        "block int, n int, partition int, counts binary",
    )
    scores = (
        group_by_id(texts, "block")
        .cogroup(group_by_id(ngram_counts, "block"))
        .applyInArrow(
            lambda rows, counts: model.score(rows, counts),
            f"doc_id {dict(docs.dtypes)['doc_id']}, {_SCORES_SCHEMA}",
        )
    )
    return scores.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    )


def _assign_blocks(
    docs: DataFrame, block_bytes: int, start_id: int = 0
) -> tuple[DataFrame, int]:
    """Assign ``block`` ids starting at ``start_id`` and return the documents and block count."""
    texts = docs.select("doc_id", text_or_empty())
    n_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / block_bytes), n_cores)
    block = (
        (F.pmod(F.xxhash64("doc_id", "text"), n_blocks) + start_id)
        .cast("int")
        .alias("block")
    )
    texts = texts.select(block, "doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(_compress_batches, texts.schema), n_blocks


class _DocumentBlock:
    """A block's deduplicated documents, flattened into a single array of word hashes."""

    def __init__(self, rows: pa.Table):
        rows = _drop_duplicates(rows)
        decompress = zstandard.ZstdDecompressor().decompress
        texts = pa.array(map(decompress, rows["text"].to_pylist()), pa.large_string())
        self.ids = rows["doc_id"]
        self.words, offsets = hash_words(texts)
        self.lengths = np.diff(offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.lengths)
        self.history = np.arange(len(self.words)) - offsets[self.owners]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.lengths)).astype(np.float64)


@dataclass(frozen=True)
class _BackoffModel:
    """The three scoring stages, over ``n_scored`` document blocks then ``n_known`` corpus blocks.

    Order-zero n-grams are included: their single count is the total number of words in the corpus.
    """

    order: int
    backoff: float
    n_scored: int
    n_known: int

    @property
    def n_partitions(self) -> int:
        return self.n_scored + self.n_known

    def explode(self, rows: pa.Table) -> pa.Table:
        """Return the block's distinct n-grams and counts, one packed row per order and partition.

        Keys are sorted, so their leading bytes (``heads``) compress well when stored separately.
        """
        block, tables = _DocumentBlock(rows), []
        for n in range(self.order + 1):
            keys, counts = np.unique(self._keys(block, n)[1], return_counts=True)
            partitions, sizes = np.unique(
                keys >> np.uint64(8 * _KEY_BYTES), return_counts=True
            )
            columns = {
                "block": np.full(len(sizes), rows["block"][0].as_py(), np.int32),
                "n": np.full(len(sizes), n, np.int32),
                "partition": partitions.astype(np.int32),
                "heads": pack_fixed(
                    keys >> 8 * _TAIL_BYTES, lengths_to_offsets(sizes), 1
                ),
                "tails": pack_fixed(keys, lengths_to_offsets(sizes), _TAIL_BYTES),
                "counts": pack_counts(counts, lengths_to_offsets(sizes)),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def join_count_table(self, ngrams: pa.Table) -> pa.Table:
        """Replace the scored blocks' local counts with corpus-wide counts for one partition."""
        heads = unpack_fixed(ngrams["heads"], 1)
        tails = unpack_fixed(ngrams["tails"], _TAIL_BYTES)
        _, key_indices = np.unique(
            heads << 8 * _TAIL_BYTES | tails, return_inverse=True
        )
        sizes = pc.binary_length(ngrams["heads"]).to_numpy()
        counts = unpack_counts(ngrams["counts"])
        is_scored = ngrams["block"].to_numpy() < self.n_scored
        if self.n_known:
            counts[np.repeat(is_scored, sizes)] = 0
        count_table = np.bincount(key_indices, counts).astype(np.int64)
        totals = pack_counts(count_table[key_indices], lengths_to_offsets(sizes))
        joined = ngrams.select(["block", "n", "partition"]).append_column(
            "counts", totals
        )
        return joined.filter(is_scored)

    def score(self, rows: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        ngram_counts = ngram_counts.sort_by("partition")
        n_corpus_words = np.maximum(self._counts_elsewhere(block, 0, ngram_counts), 1)
        counts = self._counts_elsewhere(block, 1, ngram_counts)
        unseen = backed_off = counts == 0
        scores = np.where(unseen, self.backoff, counts) / n_corpus_words
        for n in range(2, self.order + 1):
            context_counts = np.roll(counts, 1)
            counts = self._counts_elsewhere(block, n, ngram_counts)
            needs_backoff = (counts == 0) & (block.history >= n - 1)
            scores[needs_backoff] *= self.backoff
            np.divide(
                counts, np.maximum(context_counts, counts), out=scores, where=counts > 0
            )
            backed_off = backed_off | needs_backoff
        return pa.table(
            {
                "doc_id": block.ids,
                "n_words": block.lengths,
                "n_unseen": block.per_document(unseen).astype(np.int64),
                "n_full_matches": block.per_document(~backed_off).astype(np.int64),
                "log_score": block.per_document(np.log(scores)),
            }
        )

    def _keys(self, block: _DocumentBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's last word index and its key, prefixed with the partition id."""
        ends = np.flatnonzero(block.history >= n - 1)
        hashes = hash_rows(sliding_windows(block.words, n))[ends - n + 1]
        return ends, hashes % np.uint64(
            min(self.n_partitions << 8 * _KEY_BYTES, 2**64 - 1)
        )

    def _counts_elsewhere(
        self, block: _DocumentBlock, n: int, ngram_counts: pa.Table
    ) -> np.ndarray:
        """Count how often the n-gram ending at each word occurs outside its own document."""
        ends, keys = self._keys(block, n)
        sort_order = np.argsort(keys, kind="stable")
        ends = ends[sort_order]
        is_new_key = _changes(keys[sort_order])
        totals = unpack_counts(
            ngram_counts["counts"].filter(pc.equal(ngram_counts["n"], n))
        )
        counts = np.zeros(len(block.words), np.int64)
        counts[ends] = totals[np.cumsum(is_new_key) - 1]
        if not self.n_known:
            group_ids = np.cumsum(is_new_key | _changes(block.owners[ends])) - 1
            counts[ends] -= np.bincount(group_ids)[group_ids]
        return counts


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts before their only shuffle and deduplicate rows within each batch."""
    compress = zstandard.ZstdCompressor().compress
    for batch in split_batches(batches, BLOCK_BYTES):
        texts = pa.array(map(compress, batch["text"].to_pylist()), batch["text"].type)
        yield from _drop_duplicates(
            pa.table(batch.set_column(2, "text", texts))
        ).to_batches()


def _drop_duplicates(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
