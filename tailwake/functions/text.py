"""Text expressions for slugs and decimal formatting."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(text: Column | str) -> Column:
    """Slugify text for IRIs and file names: ``St. Louis, MO`` becomes ``St_Louis_MO``.

    Each run of characters other than ASCII letters and digits becomes one underscore, and
    underscores are trimmed from both ends. Case is preserved. Slugs can collide and can be empty.
    """
    # The JVM's POSIX class is ASCII-only, and several times faster than the equivalent ranges.
    return F.btrim(F.regexp_replace(text, r"\P{Alnum}+", "_"), F.lit("_"))


def format_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip string, with no exponent and at least one decimal.

    The JVM's string cast works for typical values. It uses scientific notation outside 0.001 to
    10 million and may add a redundant last digit, so other values are reformatted.
    """
    jvm_string = number.cast("string")
    magnitude = F.abs(number)
    # Any decimal of up to 15 digits survives a round trip, except for subnormal numbers.
    precisions = F.sequence(
        F.when(magnitude < sys.float_info.min, 0).otherwise(14), F.lit(16)
    )
    candidates = F.transform(
        precisions, lambda n: F.printf(F.format_string("%%.%de", n), magnitude)
    )
    lossless = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == magnitude
    )
    unsigned = F.get(F.transform(lossless, _expand_scientific_notation), 0)
    return F.when(
        (F.length(jvm_string) <= 16) & ~jvm_string.contains("E"), jvm_string
    ).when(
        number.isNotNull(), F.concat(F.when(number < 0, "-").otherwise(""), unsigned)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    zero = F.lit("0")
    padded = F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, exponent + 1))
    fixed_point = F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    return F.regexp_replace(fixed_point, r"(?<!\.)0+$", "")
