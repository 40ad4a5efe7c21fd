"""Skew-tolerant streaming deduplication, with no limit on how late a duplicate can arrive.

Spark's streaming ``dropDuplicates`` shuffles all duplicates of a row to the same task, so a salted
pass runs first to reduce their number. Both passes store only keys in state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], salt: Column | None = None
) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Duplicates may be identical in every column, so the salt defaults to the input partition ID.
    """
    salted = stream.withColumn(
        "_salt", F.spark_partition_id() if salt is None else salt
    )
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Emit one message per distinct non-null payload. State stores digests, not full payloads."""
    digest = F.unhex(F.sha2("msg_value", 256))
    hashed = messages.filter("msg_value IS NOT NULL").withColumn("_digest", digest)
    return deduplicate_stream(
        hashed, ["_digest"], F.pmod(F.hash("msg_offset"), _NUM_SALTS)
    ).drop("_digest")
