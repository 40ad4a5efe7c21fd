"""Token counting with a cache keyed by content digest, to avoid re-encoding the same text.

The cache is an append-only Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``. Duplicate entries written by concurrent runs are harmless.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwake.llm.grams import split_batches
from tailwake.llm.rows import flag_possible_matches, text_or_empty
from tailwake.llm.tokenizer import Tokenizer
from tailwake.operators.common.joins import join_per_group
from tailwake.runtime.folders import Folder
from tailwake.runtime.workspace import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
)

CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"

_BATCH_BYTES = 2**24


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each input row.

    Duplicate rows are preserved. Each distinct text not yet cached for this tokenizer is encoded
    once and its count is appended to the cache in ``cache_dir``. Normalization is limited to steps
    that cannot change a count: text is treated as UTF-8, and null as an empty string (zero tokens).
    """
    spark = docs.sparkSession
    version = tokenizer.digest()
    Folder(spark, cache_dir).create()
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "content_digest", F.unhex(F.sha2("text", 256))
    )
    digests = texts.selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "content_digest"
    )
    cache_lookup, metrics = materialize_with_metrics(
        join_per_group(
            digests, _read_cache(spark, cache_dir, version), ["content_digest"], "left"
        ),
        n_misses=F.count_if(F.isnull("n_tokens")),
    )
    result = cache_lookup.filter("n_tokens IS NOT NULL").withColumn(
        "was_cached", F.lit(True)
    )

    if metrics["n_misses"]:
        misses = cache_lookup.filter("n_tokens IS NULL").drop("n_tokens")
        new_counts = _encode(texts, misses, tokenizer)
        entries = new_counts.withColumn("tokenizer_digest", F.lit(version))
        entries.write.mode("append").partitionBy("tokenizer_digest").parquet(cache_dir)
        computed = misses.join(new_counts, "content_digest").withColumn(
            "was_cached", F.lit(False)
        )
        result = result.unionByName(computed)
    return result.drop("content_digest")


def _read_cache(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    entries = cache.filter(F.col("tokenizer_digest") == version)
    return entries.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))


def _encode(texts: DataFrame, misses: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count tokens once per uncached digest, prefiltering to avoid shuffling cached texts."""
    missing_digests = materialize(misses.select("content_digest").distinct())
    counts = materialize(
        flag_possible_matches(texts, missing_digests, ["content_digest"])
        .filter("may_match")
        .select("content_digest", "text")
        .dropDuplicates(["content_digest"])
        .join(missing_digests, "content_digest")
        .mapInArrow(
            partial(_count_batches, tokenizer), "content_digest binary, n_tokens bigint"
        )
    )
    drop_scratch_tables(missing_digests)
    return counts


def _count_batches(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count = tokenizer.counter()
    for batch in split_batches(batches, _BATCH_BYTES):
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(count(batch["text"]))
        )
