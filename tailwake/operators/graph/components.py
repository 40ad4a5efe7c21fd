"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration preserves connectivity and rewires edges towards each component's smallest node,
until every component is a star rooted at that node. The iteration count grows with the logarithm
of component size, not with diameter. Each task also contracts its own partition's edges locally.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.operators.common.joins import join_per_group
from tailwake.runtime.workspace import materialize, drop_scratch_tables

# Number of Arrow batches contracted at a time, which bounds memory usage per task.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted."""
    current_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    large_star_edges = current_edges
    while True:
        current_edges = current_edges.filter("node != root").distinct()
        contracted = materialize(
            current_edges.mapInArrow(_contract_local_components, current_edges.schema)
        )
        drop_scratch_tables(large_star_edges)
        if _is_star_forest(contracted):
            return contracted.distinct()
        large_star_edges = materialize(_large_star(contracted))
        drop_scratch_tables(contracted)
        current_edges = _small_star(large_star_edges)


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, for an in-memory edge list."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_per_group(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return join_per_group(edges, _smallest_neighbours(edges), ["node"]).selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node is connected only to its root."""
    return (
        edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.max("neighbour").alias("largest"))
        .filter("smallest < node AND smallest < largest")
        .isEmpty()
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs that preserve connectivity."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        node_ids = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(column, node_ids).to_numpy() for column in edges.columns
        )
        roots = local_roots(len(node_ids), src, dst)
        non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(non_roots), "root": node_ids.take(roots[non_roots])}
        )
