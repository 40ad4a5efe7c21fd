"""Benchmark decontamination by greedy string tiling, which also detects reordered passages.

A seed is an n-gram of ``min_match`` words. Every tile consists of seeds shared by a document and a
benchmark item, so joining on seeds finds all candidate pairs and an upper bound on their coverage.
Before the join, a bitmap of benchmark seeds prefilters each document to the spans that could be
part of a tile. Full texts are never shuffled, and there is no limit on benchmark size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.llm.grams import hash_rows, hash_words, split_batches, sliding_windows
from tailwake.llm.rows import drop_rows, row_key, text_or_empty
from tailwake.llm.tiling import greedy_string_tiling
from tailwake.operators.common.sizing import repartition_small_scan
from tailwake.runtime.workspace import materialize, materialize_with_metrics

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Seeds found in at least this many items are boilerplate, such as the opening of a question.
_COMMON_SEED_THRESHOLD = 16
_BITS_PER_SEED = 4096
_MAX_BITMAP_BITS = 2**28
_BATCH_BYTES = 2**20
# Placeholder for words filtered out of a document, so that matches cannot span the gap.
_GAP_SENTINEL = 0
_TILE_TYPE = pa.struct(
    {"item_start": pa.int64(), "text_start": pa.int64(), "n_words": pa.int64()}
)
_TILES_SCHEMA = "array<struct<item_start bigint, text_start bigint, n_words bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag rows whose tiles cover at least ``min_coverage`` of any benchmark item's words.

    ``benchmark`` has ``item_id`` and ``text``. Texts are tokenized by `hash_words`, ignoring case
    and punctuation. Items with identical words are deduplicated, keeping the smallest id. Null
    texts, and texts or items of fewer than ``min_match`` words, never match.

    Returns ``doc_id``, ``contaminated`` and ``n_items`` for every row, plus ``coverage``,
    ``item_id`` and ``tiles`` (zero-based word offsets) for the matched item with the highest
    coverage. Ties go to the smallest id. Clean rows have zero coverage and null ``item_id`` and
    ``tiles``. Duplicate rows get the same result and ``row_key``.
    """
    items = _prepare_benchmark_items(benchmark, min_match)
    seed_index, n_seeds = _build_seed_index(items, min_match, min_coverage)
    excerpts = _extract_candidate_excerpts(
        docs, _build_seed_bitmap(items, n_seeds), min_match
    )

    seeds = excerpts.select("place", F.explode(F.array_distinct("seeds")).alias("seed"))
    candidates = (
        seeds.join(seed_index, "seed")
        .groupBy("place", "item", "n_item_words", "n_assumed")
        .agg(F.expr(f"{_covered_word_count_sql(min_match)} AS n_seeded"))
        .filter(F.expr("(n_seeded + n_assumed) / n_item_words") >= min_coverage)
        .join(excerpts.filter("size(words) > 0"), "place")
        .join(items.selectExpr("item", "item_id", "words AS item_words"), "item")
        .select("place", "item_id", "item_words", "words", "positions")
    )
    schema_template = candidates.selectExpr(
        "place", "item_id", "0D AS coverage", f"null::{_TILES_SCHEMA} AS tiles"
    )
    best_match_sql = "min_by(struct(coverage, item_id, tiles), struct(-coverage, item_id, tiles)) AS best"
    matches = (
        candidates.mapInArrow(partial(_tile_batches, min_match), schema_template.schema)
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("place")
        .agg(F.count("*").alias("n_items"), F.expr(best_match_sql))
    )
    return excerpts.join(matches, "place", "left").selectExpr(
        "row_key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(best.coverage, 0) AS coverage",
        "best.item_id",
        "best.tiles",
        "row_key",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop rows flagged by `find_contamination`, preserving all columns."""
    results = find_contamination(docs, benchmark, min_match, min_coverage)
    return drop_rows(docs, row_key(), results.filter("contaminated"))


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return the distinct items long enough to match, with hashed ``words`` and ``seeds``."""
    texts = benchmark.select(F.col("item_id").alias("key"), text_or_empty())
    return materialize(
        _find_candidate_spans(texts, np.full(1, 255, np.uint8), min_match)
        .filter("size(seeds) > 0")
        .groupBy("words", "seeds")
        .agg(F.min("key").alias("item_id"))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, int]:
    """Return an inverted index from ``seed`` to item and start position, and its row count.

    Common seeds would cause a many-to-many join explosion. Unless they alone reach the coverage
    threshold, they are excluded and their ``n_assumed`` words are assumed to match every candidate.
    """
    seeds = items.selectExpr(
        "item", "size(words) n_item_words", "posexplode(seeds) (start, seed)"
    )
    seed_frequencies = seeds.groupBy("seed").agg(
        F.count_distinct("item").alias("n_items")
    )
    common_seeds = materialize(
        seed_frequencies.filter(F.col("n_items") >= _COMMON_SEED_THRESHOLD)
    )
    assumed_counts = (
        seeds.join(common_seeds, "seed", "left_semi")
        .groupBy("item", "n_item_words")
        .agg(F.expr(f"{_covered_word_count_sql(min_match)} AS n_assumed"))
        .filter(F.expr("n_assumed / n_item_words") < min_coverage)
    )
    seed_index, metrics = materialize_with_metrics(
        seeds.join(common_seeds, "seed", "left")
        .join(assumed_counts, ["item", "n_item_words"], "left")
        .filter("n_items IS NULL OR n_assumed IS NULL")
        .selectExpr(
            "seed", "item", "start", "n_item_words", "coalesce(n_assumed, 0) n_assumed"
        ),
        n_seeds=F.count("*"),
    )
    return seed_index, metrics["n_seeds"]


def _covered_word_count_sql(min_match: int) -> str:
    """Return a SQL aggregate counting an item's words covered by the seeds at ``start``."""
    return f"size(array_distinct(flatten(collect_list(sequence(start, start + {min_match - 1})))))"


def _build_seed_bitmap(items: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a bitmap indexed by seed hashes' high bits. The size cap only adds false positives."""
    n_bits = min(max(n_seeds, 1) * _BITS_PER_SEED, _MAX_BITMAP_BITS).bit_length() - 1
    nonzero_bytes = (
        items.selectExpr("explode(seeds) AS seed")
        .select(F.shiftrightunsigned("seed", 64 - n_bits).alias("slot"))
        .groupBy(F.expr("int(slot DIV 8) AS byte"))
        .agg(F.expr("smallint(bit_or(shiftleft(1, int(slot % 8)))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**n_bits // 8, np.uint8)
    bitmap[nonzero_bytes["byte"].to_numpy()] = nonzero_bytes["bits"].to_numpy()
    return bitmap


def _extract_candidate_excerpts(
    docs: DataFrame, bitmap: np.ndarray, min_match: int
) -> DataFrame:
    texts = repartition_small_scan(docs.select(row_key().alias("key"), text_or_empty()))
    excerpts = _find_candidate_spans(texts, bitmap, min_match).withColumnRenamed(
        "key", "row_key"
    )
    return materialize(excerpts.withColumn("place", F.monotonically_increasing_id()))


def _find_candidate_spans(
    texts: DataFrame, bitmap: np.ndarray, min_match: int
) -> DataFrame:
    """Return each ``key`` with its bitmap-filtered ``seeds``, their ``words`` and ``positions``."""
    array_exprs = (
        f"cast(null AS array<bigint>) {name}"
        for name in ("seeds", "words", "positions")
    )
    schema = texts.selectExpr("key", *array_exprs).schema
    return texts.mapInArrow(partial(_filter_seed_batches, bitmap, min_match), schema)


def _filter_seed_batches(
    bitmap: np.ndarray, min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shift = np.uint64(64 - (8 * len(bitmap) - 1).bit_length())
    for batch in split_batches(batches, _BATCH_BYTES):
        words, offsets = hash_words(batch["text"])
        positions = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
        seeds = hash_rows(sliding_windows(words, min_match))
        slots = (seeds >> shift).view(np.int64)
        starts = np.flatnonzero(bitmap[slots >> 3] >> (slots & 7) & 1)
        starts = starts[positions[starts + min_match - 1] >= min_match - 1]

        covered = np.zeros(len(words), bool)
        covered[starts[:, None] + np.arange(min_match)] = True
        word_indices = np.flatnonzero(covered | (np.roll(covered, 1) & (positions > 0)))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "seeds": _group_values_by_text(seeds.view(np.int64), starts, offsets),
                "words": _group_values_by_text(
                    np.where(covered, words.view(np.int64), _GAP_SENTINEL),
                    word_indices,
                    offsets,
                ),
                "positions": _group_values_by_text(positions, word_indices, offsets),
            }
        )


def _group_values_by_text(
    values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(indices, offsets), values[indices])


def _tile_batches(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = [], []
        for row in zip(batch["item_words"], batch["words"], batch["positions"]):
            item_words, words, positions = (
                cell.values.to_numpy().tolist() for cell in row
            )
            tiles = sorted(greedy_string_tiling(item_words, words, min_match))
            coverages.append(sum(tile.n_words for tile in tiles) / len(item_words))
            tilings.append(
                [(start, positions[index], n_words) for start, index, n_words in tiles]
            )
        yield (
            batch.select(["place", "item_id"])
            .append_column("coverage", pa.array(coverages, pa.float64()))
            .append_column("tiles", pa.array(tilings, pa.list_(_TILE_TYPE)))
        )
