import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tailwake.llm import queries
from tailwake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tailwake.runtime.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import executed_plan, create_df, query, collect_sorted_rows


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_near_duplicates(fingerprints, max_distance: int = 3) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, ((a, b) for a, b in pairs if distance(a, b) <= max_distance)
    )


def distance(first: int, second: int) -> int:
    return ((first ^ second) % 2**64).bit_count()


def test_fingerprints_and_components_match_brute_force(spark, medium_dir, tmp_path):
    for data_dir in (medium_dir, write_corpus(tmp_path, documents=EDGE_CASE_ROWS)):
        docs = query(data_dir, "FROM documents").to_pylist()
        fingerprints = [(doc["doc_id"], simhash(doc["text"])) for doc in docs]
        components = cluster_near_duplicates([value for _, value in fingerprints])
        pairs_with_id = sorted(pair for pair in fingerprints if pair[0] is not None)
        min_doc_ids = {
            components[value]: doc_id for doc_id, value in reversed(pairs_with_id)
        }
        expected = [
            (n, f"{value:016x}", min_doc_ids.get(components[value]))
            for n, value in fingerprints
        ]

        actual = queries.near_copies(spark, data_dir).collect()
        assert in_order(row[:3] for row in actual) == in_order(expected)
        assert (
            sum(row.kept for row in actual) == len(set(components.values())) < len(docs)
        )
        assert all(row.doc_id == row.component_id for row in actual if row.kept)


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(1, 99), (3, 99), (3, 2), (4, 5), (7, 5)]
)
def test_signature_join_matches_brute_force_on_dense_clusters(
    spark, max_distance, tile_size
):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, -(2**63)}
    for cluster_size in [60] + [2] * 150:
        centre = rng.getrandbits(64)
        for n_flips in [0] + [
            rng.randint(1, max_distance + 2) for _ in range(cluster_size - 1)
        ]:
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), n_flips))
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, tile_size
    ).collect()
    assert find_connected_components(fingerprints, edges) == cluster_near_duplicates(
        fingerprints, max_distance
    )


def test_signature_join_uses_sort_merge_even_for_small_input(spark):
    fingerprints_df = materialize(
        spark.range(500).selectExpr("xxhash64(id DIV 2) ^ id % 2 fingerprint")
    )
    joins = [
        line
        for line in executed_plan(
            find_near_duplicate_edges(fingerprints_df)
        ).splitlines()
        if "Join" in line
    ]
    (signature_join,) = (join for join in joins if "signature" in join)
    assert "SortMergeJoin" in signature_join


def test_drop_near_duplicates_keeps_first_row_per_component_with_all_columns(spark):
    text = generate_text(1, 3_000)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (3, text.upper()),
        (5, generate_text(2)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        collect_sorted_rows(docs)[0],
        collect_sorted_rows(docs)[-1],
    ]


def test_rejects_out_of_range_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicates(documents(spark, []), max_distance=64)


def test_components_are_joined_to_documents_without_broadcast(spark):
    docs = documents(spark, [(n, generate_text(n // 2)) for n in range(20)])
    assert "Broadcast" not in executed_plan(find_near_duplicates(docs))
