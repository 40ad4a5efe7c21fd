"""Position preparation, weight normalization and category indexing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.missing import all_not_null
from tailwake.operators.common.ordering import number_labels
from tailwake.operators.common.sizing import broadcast_if_local

# Weights cannot be normalized if their sum is within this tolerance of zero.
ZERO_TOTAL_TOLERANCE = 1e-12
_ROUNDED_WEIGHT = "bround(weight, 6) AS weight"


def prepare_positions(instruments: DataFrame) -> DataFrame:
    """Conform raw instrument rows to the positions schema.

    Adds the ticker, takes the absolute volatility, floors the yield at 0, and rounds half to even.
    """
    return instruments.selectExpr(
        "instrument_id",
        "format_string('INST-%06d', instrument_id) AS ticker",
        "sector",
        "asset_class",
        _ROUNDED_WEIGHT,
        "bround(annual_return, 6) AS annual_return",
        "bround(abs(annual_volatility), 6) AS annual_volatility",
        "bround(if(dividend_yield < 0, 0, dividend_yield), 6) AS dividend_yield",
        "bround(beta, 4) AS beta",
        "credit_rating_score",
    )


def build_lot_positions(holdings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build a conformed position for each lot with a matching instrument, using the lot weight."""
    positions = prepare_positions(instruments)
    lot_cols = holdings.drop("instrument_id", "weight").columns
    lots = holdings.selectExpr(*lot_cols, "instrument_id", _ROUNDED_WEIGHT)
    return lots.join(positions.drop("weight"), "instrument_id").select(
        *lot_cols, *positions.columns
    )


def find_unmatched_lots(holdings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return lots with no matching instrument, adding a ``reason`` column."""
    reason = "if(instrument_id IS NULL, 'missing instrument', 'unknown instrument') AS reason"
    unmatched = holdings.join(instruments, "instrument_id", "left_anti")
    return unmatched.selectExpr(*holdings.columns, reason)


def net_lots(holdings: DataFrame) -> DataFrame:
    """Count lots and sum their weights into ``raw_weight`` per portfolio and instrument."""
    return (
        holdings.filter(all_not_null(["instrument_id", "weight"]))
        .groupBy("portfolio_id", "instrument_id")
        .agg(F.count("*").alias("n_lots"), F.sum("weight").alias("raw_weight"))
    )


def is_normalizable(total: Column | str) -> Column:
    """Check whether weights with this total can be normalized to sum to 1."""
    return F.abs(total) > ZERO_TOTAL_TOLERANCE


def normalize_weights(
    df: DataFrame, column: str = "weight", by: Sequence[str] = ()
) -> DataFrame:
    """Set ``weight`` to ``column`` divided by its group total, or null if that total is zero."""
    totals = df.groupBy(*by).agg(F.sum(column).alias("_total"))
    weight = F.when(is_normalizable("_total"), F.try_divide(column, "_total"))
    return join_per_group(df, totals, by).withColumn("weight", weight).drop("_total")


def index_categories(df: DataFrame, column: str = "sector") -> DataFrame:
    """Add ``<column>_idx``, the zero-based index of each value among the sorted distinct values.

    Values are sorted by code point, so case and whitespace matter. Nulls get a null index.
    """
    index_col = f"{column}_idx"
    labels = df.select(column).filter(all_not_null([column])).distinct()
    indexed = df.join(
        broadcast_if_local(number_labels(labels, column, index_col)), column, "left"
    )
    return indexed.select(*df.columns, F.col(index_col).cast("int"))
