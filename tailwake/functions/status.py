"""Shipment statuses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailwake.functions.sql import sql_string

# Maps each normalized status to its lowercase raw statuses.
STATUSES: Mapping[str, Sequence[str]] = {
    "Booked": ("booked", "label_created", "returned"),
    "Shipped": ("shipped", "picked_up", "in_transit", "out_for_delivery"),
    "Delivered": ("delivered",),
}
DEFAULT_STATUS = "Booked"


def is_status_in(*raw_statuses: str, column: str = "status") -> Column:
    """Return whether the lowercased status is in ``raw_statuses``. Whitespace is not trimmed."""
    return F.lower(column).isin(*raw_statuses)


def lookup_status(
    column: str = "status", statuses: Mapping[str, Sequence[str]] = STATUSES
) -> Column:
    """Return the normalized status, or null if the raw status is missing or unknown."""
    pairs = (
        f"{sql_string(raw)}, {sql_string(name)}"
        for name in statuses
        for raw in statuses[name]
    )
    return F.try_element_at(F.expr(f"map({', '.join(pairs)})"), F.lower(column))


def normalized_status(column: str = "status") -> Column:
    """Return Booked, Shipped or Delivered. Missing and unknown statuses default to Booked."""
    return F.coalesce(lookup_status(column), F.lit(DEFAULT_STATUS))
