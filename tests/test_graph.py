import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from tailwake.operators.graph import analysis
from tailwake.operators.graph import triples as graph_triples
from tailwake.operators.graph.components import connected_components
from tailwake.operators.graph.mapping import (
    NAMESPACE,
    RDF_TYPE,
    XSD,
    Attribute,
    Entity,
    Fact,
    GraphMapping,
)
from tailwake.operators.graph.pagerank import pagerank
from tailwake.operators.graph.serialize import with_turtle
from tailwake.operators.graph.triples import build_graph, merge_triples
from tailwake.operators.shipments import rdf, routes
from tailwake.operators.shipments.rdf import SHIPMENT_GRAPH
from tailwake.operators.shipments.resolution import resolve_entities
from tailwake.plans import graphs, graphs_sql, shipments, shipments_sql
from tailwake.plans.common_sql import IS_COMPLETE, iso_utc, slug
from tailwake.sources.tables import read_table
from tests.awkward import make_report
from tests.support import (
    assert_results_equal,
    create_df,
    parse_turtle,
    query,
    collect_sorted_rows,
    list_scratch_tables,
    count_shuffled_rows,
    settings,
    write_inputs,
)


def create_reports_df(spark, *rows):
    return rdf.with_graph_status(create_df(spark, "shipment_events", list(rows)))


@pytest.mark.parametrize(
    ("destination", "n_triples"), [("Elm", 28), ("A B", 27), ("A-B", 26)]
)
def test_locations_with_same_slug_deduplicate_triples(spark, destination, n_triples):
    report_df = create_reports_df(
        spark, make_report(1, origin="A-B", destination=destination)
    )
    triples = collect_sorted_rows(build_graph(report_df, SHIPMENT_GRAPH))
    document = with_turtle(report_df, SHIPMENT_GRAPH).first()
    assert len(triples) == len(set(triples)) == document.n_triples == n_triples
    assert sorted(parse_turtle(document.turtle)) == triples


def test_identical_triples_serialize_to_identical_turtle(spark):
    reports_df = create_reports_df(
        spark,
        make_report(1, origin="A-B", destination="A B"),
        make_report(2, origin="A B", destination="A-B"),
    )
    assert (
        with_turtle(reports_df, SHIPMENT_GRAPH).select("turtle").distinct().count() == 1
    )


def test_mapping_supports_custom_namespace_and_external_iris(spark):
    base = "http://example.org/staff/"
    person_iri = "http://example.org/Person"
    name_iri = "http://example.org/name"
    mapping = GraphMapping(
        root=Entity("person_", "who", person_iri, name_iri),
        attributes=(Attribute("age", "age", f"{XSD}integer"),),
        namespace=base,
        prefix="staff",
    )
    staff_df = create_df(
        spark,
        "who string, age int, boss string",
        [("A. Nonymous", 30, None), (None, 40, "B")],
    )
    expected = [
        (f"{base}person_A_Nonymous", name_iri, "A. Nonymous", True, None),
        (f"{base}person_A_Nonymous", f"{base}age", "30", True, f"{XSD}integer"),
        (f"{base}person_A_Nonymous", RDF_TYPE, person_iri, False, None),
    ]
    assert collect_sorted_rows(build_graph(staff_df, mapping)) == expected
    parsed = [
        triple
        for row in with_turtle(staff_df, mapping).collect()
        for triple in parse_turtle(row.turtle)
    ]
    assert sorted(parsed) == expected

    linked_mapping = replace(
        mapping,
        linked=(Entity("person_", "boss", person_iri, name_iri, link="reportsTo"),),
    )
    assert [
        triple[:2]
        for triple in collect_sorted_rows(build_graph(staff_df, linked_mapping))[3:]
    ] == [
        (f"{base}person_B", name_iri),
        (f"{base}person_B", RDF_TYPE),
    ]


def test_exported_turtle_matches_latest_complete_report(spark, awkward_dir, tmp_path):
    latest_reports_sql = f"""(
        SELECT * REPLACE ({iso_utc("estimated_delivery")} AS estimated_delivery),
            {slug("shipment_id")} AS shipment_key
        FROM shipment_events WHERE {IS_COMPLETE}
        QUALIFY event_id = max(event_id) OVER (PARTITION BY shipment_key))"""
    expected = defaultdict(list)
    triples_sql = graphs_sql.select_triples(
        latest_reports_sql, graphs_sql.DOC_NAME, "event_id"
    )
    for row in query(awkward_dir, triples_sql).to_pylist():
        doc_name, event_id, *triple = row.values()
        expected[doc_name, event_id].append(tuple(triple))

    exported_df = graphs.export_turtle(
        spark, awkward_dir, f"{tmp_path}/out", f"{tmp_path}/files"
    )
    documents = exported_df.collect()
    assert len(documents) == len(expected)
    for row in documents:
        assert sorted(parse_turtle(row.turtle)) == sorted(
            expected[row.doc_name, row.event_id]
        )
        assert row.n_triples == len(expected[row.doc_name, row.event_id])

    files = {
        file.name: file.read_bytes().decode() for file in (tmp_path / "files").iterdir()
    }
    assert files == {
        row.doc_name: row.turtle for row in documents if len(row.doc_name) <= 255
    }
    unwritten_df = spark.read.parquet(
        f"{tmp_path}/out/unwritten", recursiveFileLookup=True
    )
    assert collect_sorted_rows(unwritten_df) == [(f"shipment_{'x' * 300}.ttl",)]
    incomplete = query(awkward_dir, f"FROM shipment_events WHERE NOT ({IS_COMPLETE})")
    assert (
        spark.read.parquet(f"{tmp_path}/out/rejected/reports").count()
        == incomplete.num_rows
    )


def test_export_upserts_documents_by_name(spark, tmp_path):
    batches = {
        "first": [make_report(1, "a"), make_report(2, "b")],
        "second": [make_report(3, "b"), make_report(4, "c")],
    }
    for name, rows in batches.items():
        exported_df = graphs.export_turtle(
            spark,
            write_inputs(tmp_path / name, shipment_events=rows),
            f"{tmp_path}/out",
        )
    assert [row[:2] for row in collect_sorted_rows(exported_df)] == [
        (f"shipment_{key}.ttl", event_id) for key, event_id in zip("abc", (1, 3, 4))
    ]


def test_tiled_two_way_lanes_match_reference_sql(spark, awkward_dir):
    complete_df = rdf.filter_complete_reports(
        read_table(spark, awkward_dir, "shipment_events")
    )
    assert_results_equal(
        routes.find_two_way_lanes(complete_df, tile_routes=2),
        query(awkward_dir, graphs_sql.TWO_WAY_LANES_SQL),
    )


def test_connected_components_handles_long_chains_and_hubs_across_tasks(spark):
    rng = random.Random(9)
    chain = rng.sample(range(400), 400)
    spokes = range(1000, 1200)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, spoke) for spoke in spokes),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    # Single-row Arrow batches keep each task from contracting more than a small part of the graph.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        roots = collect_sorted_rows(
            connected_components(create_df(spark, "a int, b int", edges), "a", "b")
        )
    assert roots == [
        *((n, 0) for n in range(1, 400)),
        *((n, 1000) for n in spokes[1:]),
        (2001, 2000),
    ]


def exact_pagerank(edges: list[tuple]) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    transition_matrix = weights / weights.sum(axis=1, keepdims=True).clip(min=1)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    rows = zip(nodes, weights.sum(axis=1), weights.sum(axis=0), scores / scores.sum())
    return [(*row[:3], approx(row[3], rel=1e-7)) for row in rows]


def test_pagerank_handles_self_loops_dangling_nodes_and_closed_cycle(spark):
    edges = [
        ("a", "b", 3),
        ("a", "", 1),
        ("a", "a", 2),
        ("b", "c", 1),
        ("c", "b", 1),
        ("d", "d", 5),
    ]
    ranks_df = pagerank(
        create_df(spark, "source string, target string, weight bigint", edges)
    )
    assert collect_sorted_rows(ranks_df) == exact_pagerank(edges)


def test_location_pagerank_is_weighted_by_current_lane_volumes(spark, small_dir):
    lanes = query(small_dir, shipments_sql.LANE_VOLUMES_SQL).to_pandas().iloc[:, :3]
    expected = exact_pagerank(list(lanes.itertuples(index=False)))
    assert (
        collect_sorted_rows(shipments.location_pagerank(spark, small_dir)) == expected
    )


def test_entity_resolution_links_name_variants_and_splits_slug_collisions(spark):
    expected = {
        "Acme Post": ("Acme Post", "kept"),
        "Acme-Post 🚚": ("Acme Post", "kept"),
        "ACME POST": ("Acme Post", "linked"),
        'Acme Post "night"\r\nbay 2': ("Acme Post", "linked"),
        "Acme Postal": ("Acme Postal", "kept"),
        "Vélm": ("Vélm", "kept"),
        "VÉLM": ("Vélm", "linked"),
        "Vølm": ("Vølm", "split"),
        "Тарвекс": ("Тарвекс", "split"),
        "ТАРВЕКС": ("Тарвекс", "split"),
        "霧燕便": ("霧燕便", "split"),
        "---": ("---", "split"),
        "???": ("???", "split"),
    }
    names = [*expected, "Acme Post", "Vélm", "Тарвекс", None]
    resolved_df = resolve_entities(
        create_df(spark, "carrier string", [(n,) for n in names]),
        {"carrier": "carrier"},
    )
    rows = resolved_df.collect()

    assert {row.raw_text: (row.entity_name, row.action) for row in rows} == expected
    entities = {(row.entity_name, row.entity_iri) for row in rows}
    assert len(entities) == len(dict(entities)) == len({iri for _, iri in entities})
    assert dict(entities)["Acme Post"] == f"{NAMESPACE}carrier_Acme_Post"
    assert all((row.action == "kept") == (row.iri == row.entity_iri) for row in rows)


def test_entity_resolution_distinguishes_parenthesized_city_qualifiers(spark, tmp_path):
    locations = [
        "Frankfurt (Oder), BB",
        "Frankfurt (Main), HE",
        "Frankfurt (Main), HE (gate 2)",
    ]
    rows = [
        make_report(n, origin=name, destination=name)
        for n, name in enumerate(locations)
    ]
    resolved_df = graphs.entity_resolution(
        spark, write_inputs(tmp_path, shipment_events=rows)
    )
    entities = dict(resolved_df.select("raw_text", "entity_name").collect())
    assert [entities[name] for name in locations] == [
        locations[0],
        locations[1],
        locations[1],
    ]


def test_name_variants_resolve_to_twelve_carriers(spark, large_dir):
    carriers_df = graphs.entity_resolution(spark, large_dir).where("kind = 'carrier'")
    assert carriers_df.select("entity_iri").distinct().count() == 12


def test_entity_triples_supports_arbitrary_tables_and_columns(spark, small_dir):
    for table, key, column in [
        ("orders", "o_orderkey", "o_orderstatus"),
        ("customer", "c_custkey", "c_mktsegment"),
    ]:
        linked = (Entity("kind_", column, "Kind", "kindName", link="hasKind"),)
        mapping = GraphMapping(Entity("row_", key, "Row", "rowId"), linked=linked)
        names_df = graphs.entity_triples(spark, small_dir, table, mapping).where(
            "endswith(predicate, 'kindName')"
        )
        expected = query(small_dir, f"SELECT DISTINCT {column} AS object FROM {table}")
        assert_results_equal(names_df.select("object"), expected)


def test_pagerank_cleans_up_intermediate_scratch_tables(spark, awkward_dir):
    tables_before = list_scratch_tables(spark)
    assert shipments.location_pagerank(spark, awkward_dir).count()
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_merge_triples_bounds_partition_size(spark, monkeypatch):
    def create_orders_df(n_rows):
        columns = "id AS o_orderkey", "id % 7 AS o_custkey", "'low' AS o_orderpriority"
        return spark.range(0, n_rows, 1, 4).selectExpr(*columns)

    original_with_terms = graph_triples.with_terms
    partition_sizes = []

    def with_terms_spy(df, mapping):
        counts_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(n_rows for _, n_rows in counts_df.collect())
        return original_with_terms(df, mapping)

    monkeypatch.setattr(graph_triples, "with_terms", with_terms_spy)
    merge_triples(create_orders_df(2_000_000), graphs.ORDERS_GRAPH)
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 275_000

    duplicated_df = create_orders_df(100).union(create_orders_df(50))
    merged_df = merge_triples(duplicated_df, graphs.ORDERS_GRAPH, triples_per_task=100)
    assert_results_equal(
        merged_df, build_graph(duplicated_df, graphs.ORDERS_GRAPH).distinct()
    )


def test_graph_statistics_shuffles_fewer_rows_than_triple_count(spark, tmp_path):
    reports = [
        make_report(n, f"s{n // 2}", weight_kg=float(n % 2)) for n in range(4_000)
    ]
    stats_df = graphs.graph_statistics(
        spark, write_inputs(tmp_path, shipment_events=reports)
    )
    n_triples = sum(row.n_triples for row in stats_df.collect())
    assert 0 < count_shuffled_rows(stats_df) < n_triples


def test_graph_statistics_handles_skew_duplicates_and_edge_case_ids(spark, tmp_path):
    shipment_ids = ["a-1", "a_1", "a 1", "", "---", None, "燕"]
    reports = [
        *(
            make_report(n, f"busy{'-_'[n % 2]}1", weight_kg=float(n % 401))
            for n in range(1_000)
        ),
        *(
            make_report(1_000 + n, key, status=None)
            for n, key in enumerate(shipment_ids)
        ),
        *[make_report(2_000, "a-1", status="delivered", destination="Oak, XA")] * 2,
        make_report(2_001, "b", carrier=None),
    ]
    data_dir = write_inputs(tmp_path, shipment_events=reports)
    expected = query(data_dir, graphs_sql.GRAPH_STATISTICS_SQL)
    assert_results_equal(graphs.graph_statistics(spark, data_dir), expected)

    graph_df = graphs.merged_graph(spark, data_dir)
    classes = analysis.subject_class(SHIPMENT_GRAPH)
    assert_results_equal(graph_df, query(data_dir, graphs_sql.MERGED_GRAPH_SQL))
    for predicates in ([], [RDF_TYPE, "unused", RDF_TYPE]):
        assert_results_equal(
            analysis.compute_graph_statistics(graph_df, classes, common=predicates),
            expected,
        )


@pytest.mark.parametrize("crowded", ["-1", "null"])
def test_merge_triples_spreads_skewed_root_key_across_partitions(
    spark, monkeypatch, crowded
):
    orders_df = spark.range(0, 40_000, 1, 4).selectExpr(
        f"if(id % 3 = 0, {crowded}, id) AS o_orderkey",
        "id AS o_custkey",
        "'low' o_orderpriority",
    )
    original_with_terms = graph_triples.with_terms
    partition_sizes = []

    def with_terms_spy(df, mapping):
        counts_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(n_rows for _, n_rows in counts_df.collect())
        return original_with_terms(df, mapping)

    monkeypatch.setattr(graph_triples, "with_terms", with_terms_spy)
    merge_triples(orders_df, graphs.ORDERS_GRAPH)
    assert max(partition_sizes) < 11_000


@pytest.mark.parametrize(
    ("root", "linked", "facts"),
    [
        ("person_", "person_", ()),
        ("person_", "person_x_", ()),
        ("person_x_", "person_", ()),
        ("person_", "boss_", (Fact("person_a", RDF_TYPE, "Person"),)),
        ("person_", "boss_", ()),
    ],
)
def test_merge_triples_deduplicates_when_root_shares_iri_with_other_node(
    spark, root, linked, facts
):
    mapping = GraphMapping(
        Entity(root, "name", "Person", "name"),
        linked=(Entity(linked, "boss", "Person", "name", link="reportsTo"),),
        vocabulary=facts,
    )
    rows = [("a", "b"), ("a", "b"), ("b", "x_a"), ("x_b", None), (None, "a"), ("", "")]
    staff_df = create_df(spark, "name string, boss string", rows)
    assert_results_equal(
        merge_triples(staff_df, mapping), build_graph(staff_df, mapping).distinct()
    )


def test_merge_triples_supports_columns_with_leading_underscore(spark):
    linked = (Entity("tree_", "_root", "Tree", "treeId", link="inTree"),)
    mapping = GraphMapping(Entity("leaf_", "_key", "Leaf", "leafId"), linked=linked)
    leaves_df = create_df(
        spark, "_key string, _root string", [("a", "x"), ("a", "y"), ("b", "x")]
    )
    assert_results_equal(
        merge_triples(leaves_df, mapping), build_graph(leaves_df, mapping).distinct()
    )
