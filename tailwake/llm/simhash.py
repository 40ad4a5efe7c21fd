"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k has a segment
that differs in at most one bit. Each segment is indexed both unchanged and with each bit in turn
masked as a wildcard. An equi-join on these signatures produces candidates that include every
near-duplicate pair, and the candidates are then verified by Hamming distance.

Fingerprints are deduplicated first. Those that share a segment are grouped into bounded-size tiles,
which spreads large near-duplicate clusters across tasks to limit skew. Each pair of tiles emits
only the edges of a spanning forest.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tailwake.functions.sql import sql_array
from tailwake.llm.rows import drop_duplicate_docs, row_key, text_or_empty
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.sizing import repartition_small_scan
from tailwake.operators.graph.components import connected_components, local_roots
from tailwake.runtime.workspace import (
    materialize,
    materialize_with_cleanup,
    drop_scratch_tables,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_SIZE = 1024

_SHINGLE_BATCH_SIZE = 2**15


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute the ``row_key`` and 64-bit SimHash ``fingerprint`` of each row.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it
    is set in the XXH64 hash of more than half the shingles, counting duplicates. A text shorter
    than one shingle is treated as a single shingle. Null or blank text has a fingerprint of zero.
    """
    texts = repartition_small_scan(
        docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    )
    schema = texts.selectExpr("row_key", "0L AS fingerprint").schema
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked into connected components. A
    component's id is its smallest ``doc_id``, and is null only if all its ids are null. Exactly one
    row per component is kept, even if the input has duplicate rows, and that row has this id.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    sort_key = F.struct(F.isnull("row_key.doc_id").alias("unnamed"), "row_key", "place")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = materialize_with_cleanup(partial(_with_roots, distinct, max_distance))
    drop_scratch_tables(distinct)

    # Use sort-merge joins: each side has about one row per document and needs far more memory than
    # its file size suggests.
    canonical_rows = (
        components.groupBy("root").agg(F.min("first").alias("keeper")).hint("merge")
    )
    lookup = join_per_group(components, canonical_rows, ["root"]).select(
        "fingerprint", "keeper"
    )
    return join_per_group(
        fingerprints, lookup.hint("merge"), ["fingerprint"]
    ).selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "keeper.row_key.doc_id AS component_id",
        "place = keeper.place AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as ``kept``, with all their columns."""
    return drop_duplicate_docs(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def find_near_duplicate_edges(
    distinct: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``first``, ``second``) between distinct fingerprints.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    n_segments = max_distance // 2 + 1
    boundaries = [64 * segment // n_segments for segment in range(n_segments + 1)]

    # Wildcard -1 denotes the unmasked segment. For other wildcards, a masked 0 only needs to join
    # a masked 1, so identical segments match once rather than once per bit.
    variants = (
        _build_tiles(distinct, boundaries, tile_size)
        .selectExpr(
            "*", "explode(array_append(sequence(low, high - 1), -1)) AS wildcard"
        )
        .selectExpr(
            "*", "if(wildcard < 0, 0L, segment & shiftleft(1L, wildcard)) AS hidden"
        )
        .selectExpr(
            "if(wildcard < 0, -high, wildcard) AS variant",
            "segment ^ hidden AS signature",
            "if(wildcard < 0, tile, 0) AS tile",
            "members",
            "hidden",
        )
    )
    zero_variants = variants.filter("hidden = 0").alias("a")
    one_variants = variants.filter("hidden != 0 OR variant < 0").alias("b")
    # Force a sort-merge join: Spark estimates sizes before the explode and would broadcast.
    return (
        zero_variants.join(one_variants.hint("merge"), ["variant", "signature"])
        .filter("a.tile <= b.tile AND (size(a.members) > 1 OR a.members != b.members)")
        .selectExpr("a.members AS first", "b.members AS second")
        .repartition("first", "second")
        .mapInArrow(
            partial(_verify_candidates, max_distance), "first long, second long"
        )
    )


def _with_roots(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``root`` column holding the smallest fingerprint in each connected component."""
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance), "first", "second"
    )
    roots = roots.withColumnRenamed("node", "fingerprint").hint("merge")
    joined = distinct.join(roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _build_tiles(
    distinct: DataFrame, boundaries: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints by ``segment`` (bits ``low`` to ``high``) into evenly sized tiles.

    Each tile lists its fingerprints in ``members``.
    """
    segments = sql_array(
        f"named_struct('low', {low}, 'high', {high}, 'segment',"
        f" fingerprint & shiftleft(shiftrightunsigned(-1L, {64 - high + low}), {low}))"
        for low, high in pairwise(boundaries)
    )
    keys = ["low", "high", "segment"]
    segmented = distinct.selectExpr("fingerprint", f"inline({segments})")
    hot_keys = materialize(
        segmented.groupBy(*keys).count().filter(F.col("count") > tile_size)
    )
    n_tiles = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))
    return (
        join_per_group(segmented, hot_keys, keys, "left")
        .groupBy(*keys, F.pmod(F.xxhash64("fingerprint"), n_tiles).alias("tile"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = (
            np.split(tiles.flatten().to_numpy(), np.cumsum(tiles.value_lengths())[:-1])
            for tiles in batch.columns
        )
        edges = np.hstack(
            [
                _build_spanning_forest(first, second, max_distance)
                for first, second in zip(*sides)
            ]
        )
        yield pa.record_batch(list(edges), ["first", "second"])


def _build_spanning_forest(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> np.ndarray:
    """Build a forest with the same connectivity as the near-duplicate pairs between two tiles.

    Returns an array of shape ``(2, n_edges)`` with at most one edge per tile member.
    """
    distances = np.bitwise_count((first[:, None] ^ second).view(np.uint64))
    left, right = np.nonzero(distances <= max_distance)
    nodes = np.concatenate([first, second])
    edges = np.stack([nodes, nodes[local_roots(len(nodes), left, len(first) + right)]])
    return edges[:, edges[0] != edges[1]]


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        )
        yield pa.record_batch(
            {"row_key": batch["row_key"], "fingerprint": np.frombuffer(hashes, "<i8")}
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * counts > n_shingles).tobytes()
