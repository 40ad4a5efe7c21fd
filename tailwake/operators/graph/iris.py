"""IRI generation for entity names in a table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.sql import sql_name, sql_string
from tailwake.functions.text import slug
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.graph.mapping import NAMESPACE
from tailwake.runtime.workspace import materialize


def count_names(df: DataFrame, column_kinds: Mapping[str, str]) -> DataFrame:
    """Count occurrences per ``kind`` and ``raw_text``. ``column_kinds`` maps columns to kinds."""
    stack_args = ", ".join(
        f"{sql_string(kind)}, string({sql_name(name)})"
        for name, kind in column_kinds.items()
    )
    return (
        df.selectExpr(f"stack({len(column_kinds)}, {stack_args}) AS (kind, raw_text)")
        .filter("raw_text IS NOT NULL")
        .groupBy("kind", "raw_text")
        .agg(F.count("*").alias("n_reports"))
    )


def entity_iri(name_slug: Column, namespace: str = NAMESPACE) -> Column:
    """Build an entity IRI from the row's ``kind`` and the given slug."""
    return F.concat(F.lit(namespace), "kind", F.lit("_"), name_slug)


def mint_iris(
    df: DataFrame, column_kinds: Mapping[str, str], namespace: str = NAMESPACE
) -> DataFrame:
    """Return each distinct kind and name with its slug, IRI and number of spellings per IRI."""
    names = materialize(
        count_names(df, column_kinds).select(
            "kind", "raw_text", slug("raw_text").alias("slug")
        )
    )
    spelling_counts = names.groupBy("kind", "slug").agg(
        F.count("*").alias("n_spellings")
    )
    return join_per_group(names, spelling_counts, ["kind", "slug"]).select(
        "kind",
        "raw_text",
        "slug",
        entity_iri(F.col("slug"), namespace).alias("iri"),
        "n_spellings",
    )
