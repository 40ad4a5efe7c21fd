"""Find carriers that serve a pair of locations in both directions.

In the merged graph, a shipment covers the Cartesian product of its origins, destinations and
carriers. Shipments are counted per carrier and direction and the counts are multiplied, which
avoids a self-join of outbound and inbound shipments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.text import slug
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.sizing import get_shuffle_partitions
from tailwake.operators.graph.mapping import NAMESPACE
from tailwake.operators.shipments.rdf import CARRIER, ORIGIN
from tailwake.runtime.workspace import materialize

# To limit skew, shipments with many route versions are salted into buckets (tiles) of about this
# many origins each.
TILE_ROUTES = 64
_ROUTE_KEYS = ("carrier", "origin", "destination")
_LOCATION_PAIR_KEYS = ["location_a", "location_b"]


def find_two_way_lanes(
    reports: DataFrame, namespace: str = NAMESPACE, tile_routes: int = TILE_ROUTES
) -> DataFrame:
    """Return one row per carrier and location pair served both ways, given complete reports."""
    # Deduplicate before computing slugs, which is expensive. As a result, different spellings of
    # the same route count as separate versions.
    raw_routes = reports.select("shipment_id", *_ROUTE_KEYS).distinct()
    routes = materialize(
        raw_routes.withColumns({name: slug(name) for name in raw_routes.columns})
    )
    rerouted = materialize(
        routes.groupBy("shipment_id")
        .count()
        .filter("count > 1")
        .selectExpr("shipment_id", f"int(ceil(count / {tile_routes})) AS n_tiles")
    )
    single_route_legs = _with_direction(
        routes.join(rerouted, "shipment_id", "left_anti")
    )
    versions = materialize(routes.join(rerouted, "shipment_id"))
    rerouted_legs = _with_direction(_expand_legs(versions))

    # Drop legs with no reverse traffic before the join with carriers fans them out.
    two_way_pairs = (
        single_route_legs.drop("carrier")
        .unionByName(rerouted_legs)
        .groupBy(*_LOCATION_PAIR_KEYS)
        .agg(F.expr("bool_or(is_forward) AND NOT bool_and(is_forward) AS both_ways"))
        .filter("both_ways")
    )
    carriers = versions.select("shipment_id", "carrier").distinct()
    carrier_legs = join_per_group(
        rerouted_legs, two_way_pairs, _LOCATION_PAIR_KEYS, "left_semi"
    ).join(carriers, "shipment_id")

    prefixes = {
        "carrier": CARRIER.prefix,
        **dict.fromkeys(_LOCATION_PAIR_KEYS, ORIGIN.prefix),
    }
    return (
        single_route_legs.unionByName(carrier_legs)
        .groupBy("carrier", *_LOCATION_PAIR_KEYS)
        .agg(
            F.expr("count_if(is_forward) AS n_forward"),
            F.expr("count_if(NOT is_forward) AS n_back"),
        )
        .filter("n_forward > 0 AND n_back > 0")
        .withColumns(
            {
                name: F.concat(F.lit(namespace + prefix), name)
                for name, prefix in prefixes.items()
            }
        )
        .withColumn("n_matches", F.expr("n_forward * n_back"))
    )


def _expand_legs(versions: DataFrame) -> DataFrame:
    """Generate all origin-destination pairs for each shipment, using a join salted by ``tile``."""
    origins = versions.selectExpr(
        "shipment_id", "pmod(hash(origin), n_tiles) AS tile", "origin"
    )
    destinations = (
        versions.select("shipment_id", "n_tiles", "destination")
        .distinct()
        .selectExpr(
            "shipment_id", "explode(sequence(0, n_tiles - 1)) AS tile", "destination"
        )
    )
    # Set the partition count explicitly, or AQE would coalesce the small join input into one task.
    join_keys = ["shipment_id", "tile"]
    partitioned_origins = origins.distinct().repartition(
        get_shuffle_partitions(versions.sparkSession), *join_keys
    )
    return partitioned_origins.join(destinations.hint("merge"), join_keys).drop("tile")


def _with_direction(legs: DataFrame) -> DataFrame:
    return (
        legs.filter("origin != destination")
        .selectExpr(
            "*",
            "least(origin, destination) AS location_a",
            "greatest(origin, destination) AS location_b",
            "origin < destination AS is_forward",
        )
        .drop("origin", "destination")
    )
