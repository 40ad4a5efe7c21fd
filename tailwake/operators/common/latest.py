"""Last-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any aggregates over all rows for that key.

    Partial aggregation means each task shuffles one candidate per key, regardless of skew. The
    entire row is shuffled, so select only the required columns first.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest_df.select(*keys, "_latest.*", *aggregates)
