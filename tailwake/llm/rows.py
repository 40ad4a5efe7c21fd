"""Helpers for applying results computed on narrow rows to documents with minimal text shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.sql import sql_name
from tailwake.runtime.workspace import materialize_with_metrics

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 500_000
# Number of Spark bitmaps in the prefilter. Each holds 2**15 bits, for just under 8 MiB in total.
_BITMAP_PAGES = 2_000
_PAGE_BITS = 2**15
_REPEAT_BATCH_SIZE = 2**16


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a document join key that works even when ids are null or shared by different texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), *extra_cols).alias(
        "row_key"
    )


def materialize_lookup(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize the narrow side of a join, broadcasting it if it has at most ``limit`` rows."""
    lookup, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    return F.broadcast(lookup) if metrics["n_rows"] <= limit else lookup


def flag_possible_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``may_match``, true for every row whose key is in ``keys``, without shuffling ``df``.

    Keys are hashed into a fixed-size bitmap (a single-hash Bloom filter). False positives are
    possible and become more frequent as the bitmap fills.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    page = F.pmod(F.shiftright(key_hash, 32), _BITMAP_PAGES)
    bit = F.pmod(key_hash, _PAGE_BITS)
    pages = keys.groupBy(page.alias("_page")).agg(
        F.bitmap_construct_agg(bit).alias("_bits")
    )
    byte = F.conv(
        F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_bit_set = F.bit_get(byte, (bit % 8).cast("int")).eqNullSafe(1)
    joined = df.join(F.broadcast(pages), page == F.col("_page"), "left")
    return joined.select(*df.columns, is_bit_set.alias("may_match"))


def join_labels(
    docs: DataFrame, labels: DataFrame, how: str, limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Join documents to a narrow, sparse label table on ``doc_id`` (``inner`` or ``left``).

    Labels are broadcast if there are at most ``limit`` of them. Otherwise, only the documents
    flagged by `flag_possible_matches` are shuffled.
    """
    labels, metrics = materialize_with_metrics(labels, n_rows=F.count("*"))
    if metrics["n_rows"] <= limit:
        return docs.join(F.broadcast(labels), "doc_id", how)
    flagged = flag_possible_matches(docs, labels, ["doc_id"])
    joined = flagged.filter("may_match").join(labels, "doc_id", how)
    if how == "left":
        joined = joined.unionByName(
            flagged.filter("NOT may_match"), allowMissingColumns=True
        )
    return joined.drop("may_match")


def drop_rows(docs: DataFrame, key: Column, drop_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` matches a ``row_key`` in ``drop_keys``, keeping all columns."""
    drop_keys = materialize_lookup(drop_keys.select("row_key").distinct())
    return (
        _pack_into_struct(docs, key)
        .join(drop_keys, "row_key", "left_anti")
        .select("row.*")
    )


def drop_duplicate_docs(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept``, given one flag and `row_key` per input row.

    Rows with the same id and text as a kept document share its key and are deduplicated to one row.
    """
    duplicate_keys = keep_flags.groupBy("row_key").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    duplicate_keys = materialize_lookup(duplicate_keys.filter("NOT all_stay"))
    keyed_docs = _pack_into_struct(docs, row_key())
    retained_docs = keyed_docs.join(duplicate_keys, "row_key", "left_anti").select(
        "row.*"
    )
    shared_keys = duplicate_keys.filter("one_stays")
    if shared_keys.isEmpty():
        return retained_docs
    exact_duplicates = keyed_docs.join(shared_keys, "row_key", "left_semi").select(
        "row.*"
    )
    return retained_docs.union(
        deduplicate_by_key(exact_duplicates, row_key()).select("row.*")
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deterministically select one document per ``row_key``, returned as the struct ``row``."""
    metadata_json = F.to_json(F.struct(*map(sql_name, docs.drop("text").columns)))
    keyed = docs.select(
        key, F.struct("*").alias("row"), F.xxhash64(metadata_json).alias("order")
    )
    return keyed.groupBy("row_key").agg(F.min_by("row", "order").alias("row"))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, adding a zero-based index as ``index_col``."""
    last = F.col(count_col) - 1
    batch_starts = F.sequence(F.lit(0).cast("long"), last, F.lit(_REPEAT_BATCH_SIZE))
    indices = F.sequence(
        F.col("_start"), F.least(last, F.col("_start") + _REPEAT_BATCH_SIZE - 1)
    )
    batches = df.filter(last >= 0).select("*", F.explode(batch_starts).alias("_start"))
    return batches.select(*df.columns, F.explode(indices).alias(index_col))


def _pack_into_struct(docs: DataFrame, key: Column) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with internal columns."""
    return docs.select(key, F.struct("*").alias("row"))
