"""Graph analytics on the order and location networks formed by shipments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.text import slug
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.graph.components import connected_components
from tailwake.operators.graph.pagerank import pagerank
from tailwake.operators.shipments.reports import get_current_lanes
from tailwake.runtime.workspace import materialize


def find_order_components(events: DataFrame) -> DataFrame:
    """Return each order's connected component and its size, linking orders by shared shipments.

    Each shipment is assigned to its minimum order key (its anchor). Only the few shipments with
    multiple orders produce edges, so connected components runs on a small fraction of the data.
    """
    raw_pairs = events.select("shipment_id", "order_id").distinct()
    slugs = raw_pairs.select(*map(slug, raw_pairs.columns)).toDF(
        "shipment_key", "order_key"
    )
    links = materialize(slugs).filter("shipment_key != '' AND order_key != ''")
    shipments = materialize(
        links.groupBy("shipment_key").agg(
            F.min("order_key").alias("anchor"), F.expr("count(*) > 1 AS rebooked")
        )
    )
    edges = links.join(shipments.filter("rebooked"), "shipment_key")
    roots = connected_components(edges, "order_key", "anchor").toDF("order_key", "root")

    # The full outer join covers all orders: each is an anchor, has a smaller root key, or both.
    orders = materialize(
        shipments.groupBy(F.col("anchor").alias("order_key"))
        .agg(F.count("*").alias("n_pinned"))
        .join(roots, "order_key", "full")
        .selectExpr(
            "order_key", "coalesce(root, order_key) AS component_key", "n_pinned"
        )
    )
    component_sizes = orders.groupBy("component_key").agg(
        F.count("*").alias("n_orders"), F.sum("n_pinned").alias("n_shipments")
    )
    return join_per_group(orders, component_sizes, ["component_key"]).select(
        "order_key", "component_key", "n_orders", "n_shipments"
    )


def compute_location_pagerank(events: DataFrame) -> DataFrame:
    """Compute outbound and inbound shipment counts and PageRank per location on current lanes."""
    lanes = get_current_lanes(events).groupBy("origin_key", "destination_key").count()
    ranked = pagerank(lanes.toDF("source", "target", "weight"))
    return ranked.toDF("location_key", "n_out", "n_in", "score")
