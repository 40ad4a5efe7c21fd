"""Time expressions in UTC. None of them depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * SECONDS_PER_HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours; negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def format_iso_utc(timestamp: Column | str) -> Column:
    """An instant as text like ``2025-03-04T05:06:07.000000+00:00``."""
    epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    utc_datetime = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(timestamp), MICROS_PER_SECOND).cast("string")
    return F.concat(
        F.replace(utc_datetime, F.lit(" "), F.lit("T")),
        F.lit("."),
        F.lpad(micros, 6, "0"),
        F.lit("+00:00"),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset; return null for any other text."""
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))
