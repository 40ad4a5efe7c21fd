"""Exact deduplication by progressive refinement, using only DataFrame operations.

Duplicate texts must have the same length and the same prefix. These two cheap checks prune the
candidates in turn, and only texts that pass both are normalized and hashed in full. Only lengths
and hashes are shuffled to find duplicates.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.llm.rows import (
    drop_duplicate_docs,
    row_key,
    flag_possible_matches,
    text_or_empty,
)
from tailwake.operators.common.joins import join_per_group
from tailwake.runtime.workspace import materialize, drop_scratch_tables

PREFIX_CHARS = 256


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the normalized ``text``."""
    return F.sha2(lower_ascii(text_or_empty()), 256)


def find_exact_duplicates(
    docs: DataFrame, *extra_cols: Column, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_cols`` for every row.

    Texts are compared after `lower_ascii`; null and empty texts form one group. Exactly one row per
    group is kept, even among identical rows: one with the largest id. Null ids rank lowest.
    ``prefix_chars`` affects how many texts are hashed in full, but never the result.
    """
    rows = docs.select(
        F.struct("doc_id", *extra_cols).alias("row"),
        text_or_empty(),
        F.octet_length(text_or_empty()).alias("length"),
        F.xxhash64(lower_ascii(F.substring(text_or_empty(), 1, prefix_chars))).alias(
            "prefix"
        ),
    )
    blocking_keys = materialize(rows.select("length", "prefix"))
    same_length = join_per_group(
        blocking_keys,
        _find_duplicate_keys(blocking_keys, "length"),
        ["length"],
        "left_semi",
    )
    duplicate_keys = _find_duplicate_keys(same_length, "length", "prefix")

    hashed = materialize(
        flag_possible_matches(rows, duplicate_keys, ["length", "prefix"]).select(
            "row",
            F.struct(
                "row.doc_id", F.monotonically_increasing_id().alias("place")
            ).alias("rank"),
            F.when(F.col("may_match"), F.unhex(text_digest())).alias("digest"),
        )
    )
    drop_scratch_tables(blocking_keys)

    candidates = hashed.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max("rank").alias("keeper"), F.count("*").alias("group_size")
    )
    singletons = hashed.filter("digest IS NULL").selectExpr(
        "*", "rank AS keeper", "1L AS group_size"
    )
    extra_col_names = hashed.schema["row"].dataType.names[1:]
    return (
        join_per_group(candidates, groups, ["digest"])
        .unionByName(singletons)
        .select(
            "rank.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            F.expr("rank.place = keeper.place AS kept"),
            *(F.col("row")[name].alias(name) for name in extra_col_names),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Drop the duplicates identified by `find_exact_duplicates`, preserving all columns."""
    return drop_duplicate_docs(
        docs, find_exact_duplicates(docs, row_key(), prefix_chars=prefix_chars)
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)
