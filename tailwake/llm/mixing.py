"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's target gives each of its documents the same expected number of copies. Fractional copies
are resolved by pairwise dependent rounding: two documents randomly exchange mass, measured in
words, until one has a whole number of copies. This preserves their sum and each expectation.
Undecided documents move up a reduction tree whose nodes are small groups in separate tasks. At the
root, one document per source remains and is rounded to the nearest whole copy, so each source is
within half a document of its target.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.draws import seeded_row_hash
from tailwake.llm.rows import deduplicate_by_key, repeat_rows, row_key, text_or_empty
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.ordering import number_labels
from tailwake.operators.common.sizing import materialize_summary
from tailwake.runtime.workspace import materialize, drop_scratch_tables

MAX_COPIES = 3
FAN_IN = 512

_WORD = r"[^\x20\x09-\x0D]+"
_IS_UNDECIDED = "mass > 0 AND mass < size"


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    labels = sources.selectExpr("source", "coalesce(concat('0', source), '1') AS label")
    weights = F.lit([float(weight) for weight in cycle])
    return number_labels(labels, "label", "place").select(
        "source", weights[(F.col("place") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row to sample so source word counts follow ``weights``.

    The budget is ``share`` of all words, allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed. Returns one row per input
    row, including duplicates, with ``doc_id``, ``size`` (word count), ``source_size``, ``target``,
    ``taken`` (words sampled), ``source`` and ``copies``.

    Null is treated as its own source. Sources without a positive weight and documents without words
    are never sampled. The result depends on the seed, but not on the partitioning.
    """
    rounded = _round_copies(docs, weights, share, max_copies, seed, fan_in)
    return (
        repeat_rows(rounded, "n_rows", "repeat")
        .withColumn("copies", F.expr("(copies + repeat) DIV n_rows"))
        .selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Sample documents as in `plan_mix`, returning one row per copy with a zero-based ``copy``.

    All input columns are preserved, except that an existing ``copy`` column is replaced.
    """
    rounded = _round_copies(docs, weights, share, max_copies, seed, FAN_IN)
    # Match the materialized key's type exactly; a cast in the join would shuffle the texts again.
    join_key = (
        row_key("source").cast(rounded.schema["row_key"].dataType).alias("row_key")
    )
    joined = deduplicate_by_key(docs.drop("copy"), join_key).join(
        rounded.select("row_key", "copies"), "row_key"
    )
    return repeat_rows(joined, "copies", "copy").select("row.*", "copy")


def _round_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return each distinct document with its ``n_rows`` and total ``copies`` across those rows."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long").alias("size")
    )
    distinct_docs = materialize(
        docs.select(row_key("source"), word_count)
        .groupBy("row_key", "size")
        .agg(F.count("*").alias("n_rows"))
        .select("*", "row_key.source")
    )
    sources = distinct_docs.groupBy("source").agg(
        F.expr("sum(size * n_rows) AS source_size"),
        F.ceil(F.count("*") / fan_in).alias("n_leaves"),
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = join_per_group(sources, weights, ["source"], "left")
    sources = materialize_summary(
        sources.withColumn("weight", F.expr("coalesce(double(weight), 0D)"))
    )
    n_words, n_nodes = (
        sources.agg(F.sum("source_size"), F.max("n_leaves")).fillna(0).first()
    )
    targets = _with_targets(sources, share * n_words, max_copies)

    expected_copies = F.expr(
        "coalesce(try_divide(target, source_size), 0) * n_rows * sign(size)"
    )
    row_hash = seeded_row_hash(seed, ["row_key"])
    undecided = (
        join_per_group(distinct_docs, targets, ["source"])
        .withColumns(
            {
                "copies": F.floor(expected_copies),
                "mass": expected_copies % 1 * F.col("size"),
                "draw": row_hash,
                "node": F.pmod(row_hash, F.col("n_leaves")),
            }
        )
        .drop("weight", "n_leaves")
    )
    rounded = _run_tree_sampling(undecided, n_nodes, fan_in)
    drop_scratch_tables(distinct_docs, sources)
    return rounded.withColumn("copies", F.expr("copies + int(2 * mass > size)"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add a ``target`` word count per source by water-filling the budget, subject to each cap."""
    weight = F.col("weight")
    cap = (max_copies * F.col("source_size")).cast("double")
    scale = 0.0
    while True:
        is_capped = cap < scale * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= scale:
            return materialize_summary(
                sources.withColumn("target", F.least(cap, scale * weight))
            )
        scale = (budget - capped_words) / uncapped_weight


def _run_tree_sampling(undecided: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Run pivotal sampling at each level of the reduction tree.

    Every ``mass`` ends as 0 or ``size``, except for at most one per source.
    """
    decided = []
    while True:
        sampled = materialize(_sample_within_nodes(undecided, len(decided)))
        if n_nodes <= 1:
            return reduce(DataFrame.union, decided, sampled)
        decided.append(sampled.filter(f"NOT ({_IS_UNDECIDED})"))
        undecided = sampled.filter(_IS_UNDECIDED).withColumn(
            "node", F.expr(f"node DIV {fan_in}")
        )
        n_nodes = math.ceil(n_nodes / fan_in)


def _sample_within_nodes(undecided: DataFrame, level: int) -> DataFrame:
    def sample_node(node: pa.Table) -> pa.Table:
        node = node.sort_by("draw")
        rng = np.random.default_rng([node["draw"][0].as_py() % 2**64, level])
        masses = pivotal_sample(node["mass"].to_numpy(), node["size"].to_numpy(), rng)
        return node.set_column(
            node.column_names.index("mass"), "mass", pa.array(masses)
        )

    return undecided.groupBy("source", "node").applyInArrow(
        sample_node, undecided.schema
    )


def pivotal_sample(
    masses: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one mass to zero or its size, preserving the sum and expectations."""
    masses = masses.copy()
    while len(undecided := np.flatnonzero((masses > 0) & (masses < sizes))) > 1:
        first, second = undecided[:-1:2], undecided[1::2]
        pair_mass = masses[first] + masses[second]
        upper = np.minimum(pair_mass, sizes[first])
        lower = np.maximum(pair_mass - sizes[second], 0)
        increase_first = (
            rng.random(len(first)) * (upper - lower) < masses[first] - lower
        )
        increased, decreased = np.where(
            increase_first, [first, second], [second, first]
        )
        masses[increased] = np.minimum(pair_mass, sizes[increased])
        masses[decreased] = pair_mass - masses[increased]
    return masses
