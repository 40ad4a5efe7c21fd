"""Jobs that build, export and query the RDF graph of shipments."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tailwake.operators.common.missing import find_incomplete_rows
from tailwake.operators.common.sizing import repartition_small_scan
from tailwake.operators.graph import analysis, iris, serialize, triples, turtle
from tailwake.operators.graph.mapping import NAMESPACE, RDF_TYPE, Entity, GraphMapping
from tailwake.operators.shipments import archive, rdf, resolution, routes
from tailwake.operators.shipments.messages import (
    ARRIVAL_ORDER,
    GRAPH_FIELDS,
    MESSAGE_KEYS,
)
from tailwake.operators.shipments.rdf import SHIPMENT_GRAPH
from tailwake.plans.inputs import valid_messages
from tailwake.runtime.actions import run_concurrently
from tailwake.runtime.workspace import cached, materialize, resolve_output_folder
from tailwake.sources import files
from tailwake.sources.documents import DocumentStore
from tailwake.sources.tables import (
    read_table_with_inferred_schema,
    read_table,
    write_table,
)

ORDERS_GRAPH = GraphMapping(
    root=Entity("order_", "o_orderkey", "Order", "orderId"),
    linked=(
        Entity("customer_", "o_custkey", "Customer", "customerId", link="hasCustomer"),
        Entity(
            "priority_",
            "o_orderpriority",
            "Priority",
            "priorityName",
            link="hasPriority",
        ),
    ),
)
_RELATIVE_SHIPMENT_GRAPH = replace(SHIPMENT_GRAPH, namespace="")


def mint_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mint IRIs for shipments, orders, carriers and locations, and count the spellings per IRI."""
    entity_types = {
        entity.column: entity.prefix.rstrip("_") for entity in SHIPMENT_GRAPH.entities
    }
    return iris.mint_iris(_load_events(spark, data_dir), entity_types)


def entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match carrier and location name variants, separating distinct entities with the same slug."""
    return resolution.resolve_entities(_load_events(spark, data_dir))


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vocabulary, shipment, order, carrier and location triples for each valid message."""
    return triples.build_graph(
        _load_messages(spark, data_dir), SHIPMENT_GRAPH, MESSAGE_KEYS
    )


def vocabulary_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the class and status declarations that make each shipment document self-contained."""
    return triples.vocabulary_triples(
        _load_latest_messages(spark, data_dir), SHIPMENT_GRAPH, ["doc_name"]
    )


def shipment_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shipment triples per valid message: type, ID, weight, estimated delivery and status."""
    return triples.root_triples(
        _load_messages(spark, data_dir), SHIPMENT_GRAPH, MESSAGE_KEYS
    )


def location_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build origin and destination triples per valid message: types, names and shipment links."""
    locations = [rdf.ORIGIN, rdf.DESTINATION]
    return triples.entity_triples(
        _load_messages(spark, data_dir), SHIPMENT_GRAPH, locations, MESSAGE_KEYS
    )


def entity_triples(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    mapping: GraphMapping = ORDERS_GRAPH,
) -> DataFrame:
    """Convert any table to RDF using a column-to-entity mapping.

    The ``datatype`` column is dropped if the mapping has no typed attribute.
    """
    graph = triples.merge_triples(
        read_table_with_inferred_schema(spark, data_dir, table), mapping
    )
    return (
        graph
        if any(attr.datatype for attr in mapping.attributes)
        else graph.drop("datatype")
    )


def merged_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the full history of shipment reports into one graph.

    Incomplete reports are written to ``rejected/reports``.
    """
    _write_rejected_reports(spark, data_dir, resolve_output_folder(spark, output_dir))
    return rdf.build_merged_graph(_load_complete_reports(spark, data_dir))


def export_turtle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Backfill one Turtle document per shipment from the stored reports.

    Documents are upserted into ``documents`` by name. If ``files_dir`` is set, each is also
    written there as a file, and invalid file names are listed in ``unwritten``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    store = DocumentStore(spark, output_dir, "event_id bigint", files_dir=files_dir)
    latest = rdf.get_latest_per_document(
        _load_complete_reports(spark, data_dir), ["event_id"]
    )
    run_concurrently(
        spark,
        lambda: store.upsert(serialize.with_turtle(latest, SHIPMENT_GRAPH)),
        lambda: _write_rejected_reports(spark, data_dir, output_dir),
    )
    return store.read()


def import_turtle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    documents: DataFrame | str | None = None,
) -> DataFrame:
    """Load Turtle documents into the ``shipments`` table.

    ``documents`` is a directory of .ttl files or a DataFrame with ``doc_name`` and ``turtle``
    columns, and defaults to the output of `export_turtle`. Invalid documents are listed in
    ``rejected/documents``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    if documents is None:
        documents = export_turtle(spark, data_dir)
    elif isinstance(documents, str):
        documents = files.read_named_files(spark, documents, "*.ttl").toDF(
            "doc_name", "turtle"
        )
    parsed = turtle.parse_documents(
        repartition_small_scan(documents.select("doc_name", "turtle"), "doc_name")
    )
    with cached(archive.extract_shipments(parsed)) as shipments:
        write_table(
            shipments.filter("reason IS NULL").drop("reason"), f"{output_dir}/shipments"
        )
        rejected = shipments.filter("reason IS NOT NULL").select("doc_name", "reason")
        write_table(rejected, f"{output_dir}/rejected/documents")
    return spark.read.parquet(f"{output_dir}/shipments")


def graph_bulk_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the current shipment graph as N-Triples files for loading into a triple store."""
    path = f"{resolve_output_folder(spark, output_dir)}/dump"
    graph = triples.merge_triples(
        materialize(_load_latest_messages(spark, data_dir)), SHIPMENT_GRAPH
    )
    files.write_lines(serialize.to_ntriples_lines(graph), path)
    return files.read_lines(spark, path)


def graph_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of the shipment triples that each message adds and removes."""
    changes = triples.triple_changes(
        _load_messages(spark, data_dir), SHIPMENT_GRAPH, ARRIVAL_ORDER
    )
    return changes.select(*MESSAGE_KEYS, *changes.drop(*MESSAGE_KEYS).columns)


def graph_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-valued properties that have conflicting values in the merged graph."""
    # Multiple statuses per shipment are valid, and the mapping assigns each node only one type.
    ignored_predicates = [rdf.STATUS.predicate, RDF_TYPE]
    return analysis.find_conflicts(
        _build_relative_graph(spark, data_dir), ignored_predicates, NAMESPACE
    )


def graph_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the merged graph by class and property."""
    classes = analysis.subject_class(_RELATIVE_SHIPMENT_GRAPH)
    predicates = analysis.get_predicates(_RELATIVE_SHIPMENT_GRAPH)
    return analysis.compute_graph_statistics(
        _build_relative_graph(spark, data_dir), classes, NAMESPACE, predicates
    )


def graph_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to the merged graph's IRIs, as required by compact triple stores."""
    return analysis.build_term_dictionary(
        _build_relative_graph(spark, data_dir), NAMESPACE
    )


def graph_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carriers in the merged graph that serve a pair of locations in both directions."""
    return routes.find_two_way_lanes(_load_complete_reports(spark, data_dir))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_events")


def _load_complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return rdf.filter_complete_reports(_load_events(spark, data_dir))


def _build_relative_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged graph with relative IRIs (no namespace prefix)."""
    return rdf.build_merged_graph(
        _load_complete_reports(spark, data_dir), _RELATIVE_SHIPMENT_GRAPH
    )


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return rdf.with_graph_status(valid_messages(spark, data_dir))


def _load_latest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return rdf.get_latest_per_document(valid_messages(spark, data_dir), ARRIVAL_ORDER)


def _write_rejected_reports(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    incomplete = find_incomplete_rows(_load_events(spark, data_dir), GRAPH_FIELDS)
    write_table(incomplete, f"{output_dir}/rejected/reports")
