"""The shipment RDF vocabulary, and operators that map reports to graphs and documents."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.status import STATUSES, normalized_status
from tailwake.operators.common.latest import get_latest_per_key
from tailwake.operators.common.missing import all_not_null
from tailwake.operators.graph.mapping import (
    RDF_TYPE,
    RDFS,
    XSD,
    Attribute,
    Entity,
    Fact,
    GraphMapping,
)
from tailwake.operators.graph.triples import merge_triples
from tailwake.operators.shipments.messages import GRAPH_FIELDS
from tailwake.operators.shipments.reports import with_shipment_key
from tailwake.runtime.workspace import materialize

SHIPMENT = Entity("shipment_", "shipment_id", "Shipment", "shipmentId")
ORDER = Entity("order_", "order_id", "Order", "orderId", link="hasOrder")
CARRIER = Entity("carrier_", "carrier", "Carrier", "carrierName", link="hasCarrier")
ORIGIN = Entity("location_", "origin", "Location", "locationName", link="hasOrigin")
DESTINATION = Entity(
    "location_", "destination", "Location", "locationName", link="hasDestination"
)

WEIGHT = Attribute("weight_kg", "weightInKg", datatype=f"{XSD}decimal")
ESTIMATED_DELIVERY = Attribute(
    "estimated_delivery", "estimatedDelivery", datatype=f"{XSD}dateTime"
)
STATUS = Attribute("status", "hasStatus", is_literal=False)

CLASSES = ("Shipment", "Order", "Carrier", "Location", "Status")

# Maps a complete report with a normalised status to 26-28 triples.
SHIPMENT_GRAPH = GraphMapping(
    root=SHIPMENT,
    linked=(ORDER, CARRIER, ORIGIN, DESTINATION),
    attributes=(WEIGHT, ESTIMATED_DELIVERY, STATUS),
    vocabulary=(
        *(Fact(name, RDF_TYPE, f"{RDFS}Class") for name in CLASSES),
        *(Fact(name, RDF_TYPE, "Status") for name in STATUSES),
        *(Fact(name, f"{RDFS}label", name, is_literal=True) for name in STATUSES),
    ),
)


def filter_complete_reports(events: DataFrame) -> DataFrame:
    """Return the reports in which all `GRAPH_FIELDS` are non-null."""
    return events.filter(all_not_null(GRAPH_FIELDS))


def with_graph_status(reports: DataFrame) -> DataFrame:
    """Normalise ``status`` to the values expected by `SHIPMENT_GRAPH`."""
    return reports.withColumn("status", normalized_status())


def document_name(shipment_key: Column | str) -> Column:
    """Build the Turtle file name from a shipment ID's slug."""
    return F.concat(F.lit(SHIPMENT.prefix), shipment_key, F.lit(".ttl"))


def get_latest_per_document(reports: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest complete report by ``order`` per ``doc_name``, with a normalised status."""
    keyed = with_shipment_key(reports.select(*order, *GRAPH_FIELDS, "status"))
    latest = with_graph_status(get_latest_per_key(keyed, ["shipment_key"], order))
    return latest.withColumn("doc_name", document_name("shipment_key"))


def build_merged_graph(
    reports: DataFrame, mapping: GraphMapping = SHIPMENT_GRAPH
) -> DataFrame:
    """Return the distinct triples of all complete reports, without overwriting earlier values.

    A shipment's reports usually differ only in status. Pivoting them into one row with a column
    per status first leaves a fifth as many triples to build and deduplicate.
    """
    status_aggs = (
        F.expr(f"if(bool_or(status = '{name}'), '{name}', null) AS {name}")
        for name in STATUSES
    )
    pivoted = materialize(
        with_graph_status(reports).groupBy(*GRAPH_FIELDS).agg(*status_aggs)
    )
    other_attrs = (attribute for attribute in mapping.attributes if attribute != STATUS)
    status_attrs = (replace(STATUS, column=name) for name in STATUSES)
    return merge_triples(
        pivoted, replace(mapping, attributes=(*other_attrs, *status_attrs))
    )
