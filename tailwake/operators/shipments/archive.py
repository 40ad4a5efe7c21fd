"""Build shipment state history, which documents do not retain, and extract rows from documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.sql import alias_expressions, sql_string
from tailwake.functions.times import parse_instant
from tailwake.operators.common.missing import all_not_null, missing_reason
from tailwake.operators.common.ordering import SLICE_ROWS, find_consecutive_runs
from tailwake.operators.graph.mapping import RDF_TYPE, RDFS
from tailwake.operators.shipments import rdf
from tailwake.operators.shipments.messages import GRAPH_FIELDS
from tailwake.operators.shipments.rdf import SHIPMENT_GRAPH
from tailwake.operators.shipments.reports import with_shipment_key

HISTORY_INPUTS = (*GRAPH_FIELDS, "event_ts")

_ROUTE_AND_LOAD_COLUMNS = ("origin", "destination", "weight_kg", "estimated_delivery")
_STATE_COLUMNS = ("status", "order_id", "carrier", *_ROUTE_AND_LOAD_COLUMNS)
_DOCUMENT_COLUMNS = (
    "shipment_id",
    "order_id",
    "carrier",
    "status",
    *_ROUTE_AND_LOAD_COLUMNS,
)
_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def build_state_history(events: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of shipment state, with validity intervals based on scan time.

    Only reports with all `HISTORY_INPUTS` are used. Ties on scan time keep the latest arrival.
    Returning to an earlier state starts a new ``version``. The current one has a null ``valid_to``.
    """
    reports = rdf.with_graph_status(
        with_shipment_key(events.filter(all_not_null(HISTORY_INPUTS)))
    )
    deduplicated = reports.groupBy("shipment_key", "event_ts").agg(
        F.max_by(F.struct(*_STATE_COLUMNS), "event_id").alias("state")
    )
    return find_consecutive_runs(
        deduplicated, ["shipment_key"], "event_ts", "state", slice_rows
    ).selectExpr(
        "shipment_key",
        "run AS version",
        "event_ts AS valid_from",
        "next AS valid_to",
        "state.*",
        "n_rows AS n_reports",
    )


def extract_shipments(parsed_docs: DataFrame) -> DataFrame:
    """Extract one shipment row per parsed document, setting ``reason`` if the document is invalid.

    A valid document has exactly one shipment with all required fields. If a field has multiple
    values, the minimum is used.
    """

    def build_triples_expr(iri: str) -> str:
        indices = f"coalesce(try_element_at(places, {sql_string(iri)}), array())"
        return f"transform({indices}, place -> triples[place])"

    def build_objects_expr(
        subjects: str, predicate: str, is_literal: bool = True
    ) -> str:
        return f"""filter({build_triples_expr(SHIPMENT_GRAPH.iri(predicate))},
            t -> t.is_literal = {is_literal} AND array_contains({subjects}, t.subject)).object"""

    property_paths = {
        node.column: (node.link, node.name_property) for node in SHIPMENT_GRAPH.linked
    }
    property_paths["status"] = (rdf.STATUS.predicate, f"{RDFS}label")
    node_exprs = {
        name: build_objects_expr("roots", link, is_literal=False)
        for name, (link, _) in property_paths.items()
    }
    literal_exprs = {
        name: build_objects_expr(name, label)
        for name, (_, label) in property_paths.items()
    }
    literal_exprs["shipment_id"] = build_objects_expr(
        "roots", rdf.SHIPMENT.name_property
    )
    literal_exprs |= {
        prop.column: build_objects_expr("roots", prop.predicate)
        for prop in (rdf.WEIGHT, rdf.ESTIMATED_DELIVERY)
    }
    typed_cols = {
        "weight_kg": F.filter(
            "weight_kg", lambda text: text.rlike(_NUMBER_PATTERN)
        ).cast("array<double>"),
        "estimated_delivery": F.transform("estimated_delivery", parse_instant),
    }
    roots_expr = f"""filter({build_triples_expr(RDF_TYPE)}, t -> NOT t.is_literal
        AND t.object = {sql_string(SHIPMENT_GRAPH.iri(rdf.SHIPMENT.rdf_class))}).subject"""
    reason = F.coalesce(
        "error",
        F.expr("if(size(roots) = 1, null, size(roots) || ' shipments')"),
        F.when(~all_not_null(_DOCUMENT_COLUMNS), missing_reason(_DOCUMENT_COLUMNS)),
    )
    return (
        parsed_docs.selectExpr(
            "*", f"{roots_expr} AS roots", "bigint(array_size(triples)) AS n_triples"
        )
        .selectExpr("*", *alias_expressions(node_exprs))
        .selectExpr(
            "doc_name", "error", "roots", "n_triples", *alias_expressions(literal_exprs)
        )
        .withColumns(
            {
                name: F.array_min(typed_cols.get(name, name))
                for name in _DOCUMENT_COLUMNS
            }
        )
        .select("doc_name", *_DOCUMENT_COLUMNS, "n_triples", reason.alias("reason"))
    )
