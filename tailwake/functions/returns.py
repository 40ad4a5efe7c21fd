"""Expressions and aggregates over returns, which are fractions (0.01 is 1%)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252
TAIL_THRESHOLD = 0.04


def is_tail_event(
    shock: Column | str = "market_shock", threshold: float = TAIL_THRESHOLD
) -> Column:
    """Return whether the absolute shock strictly exceeds the threshold; false for null."""
    return F.coalesce(F.abs(shock) > threshold, F.lit(False))


def compound_return(column: str) -> Column:
    """Aggregate returns as ``product(1 + r) - 1``, skipping total-loss days (r <= -1)."""
    return F.expm1(F.sum(F.log1p(column)))


def compound_return_with_total_loss(column: str) -> Column:
    """Aggregate like `compound_return`, but return -1 if any day is a total loss."""
    return F.when(F.min(column) <= -1, -1.0).otherwise(compound_return(column))


def volatility(column: str) -> Column:
    """Aggregate to the sample standard deviation; exactly 0 if two or more values are all equal."""
    is_constant = (F.count(column) > 1) & (F.min(column) == F.max(column))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(column))
