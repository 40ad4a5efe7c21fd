"""Null checks for required columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.sql import sql_name, sql_string


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that no column is null. Unlike ``dropna``, it pushes down to Parquet."""
    return F.expr(
        " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in columns) or "true"
    )


def missing_reason(columns: Sequence[str]) -> Column:
    """Build a message listing the null columns, such as ``missing beta, weight``."""
    names = ", ".join(
        f"if({sql_name(name)} IS NULL, {sql_string(name)}, null)" for name in columns
    )
    return F.expr(f"'missing ' || concat_ws(', ', {names})")


def find_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, with a ``reason`` listing the null columns."""
    return df.filter(~all_not_null(columns)).withColumn(
        "reason", missing_reason(columns)
    )
