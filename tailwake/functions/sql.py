"""Helpers for writing Spark SQL expressions.

This library builds wide expressions as SQL strings because each `Column` operation is a call
into the JVM, and a few hundred of them take longer than a small job does.
"""

from collections.abc import Iterable, Mapping

# The dollar sign is escaped too, or Spark would substitute variables such as ${env:HOME}.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def sql_string(text: str | None) -> str:
    """Return the text as an escaped Spark SQL string literal."""
    if text is None:
        return "string(null)"
    return f"'{text.translate(_SQL_ESCAPES)}'"


def sql_name(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_array(items: Iterable) -> str:
    """Build a Spark SQL array from the given expressions."""
    return f"array({', '.join(map(str, items))})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key, for use in ``selectExpr``."""
    return [
        f"{expression} AS {sql_name(name)}" for name, expression in expressions.items()
    ]


def make_unique_name(
    name: str, existing_names: Iterable[str], prefix: str = "_"
) -> str:
    """Prepend the prefix until the name differs from every existing name, ignoring case."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name = prefix + name
    return name
