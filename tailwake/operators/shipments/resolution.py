"""Entity resolution for carrier and location names.

IRIs are derived from slugs, which cause both duplicates and collisions. Slugs preserve case and
remarks, so one carrier can have several IRIs. They drop non-ASCII letters, so different carriers
can share one. Names are grouped on a match key that does the opposite, with no pairwise comparison.
"""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.text import slug
from tailwake.operators.common.joins import join_per_group
from tailwake.operators.graph.iris import count_names, entity_iri
from tailwake.operators.graph.mapping import NAMESPACE
from tailwake.runtime.workspace import materialize

ENTITY_KIND_BY_COLUMN: Mapping[str, str] = {
    "carrier": "carrier",
    "origin": "location",
    "destination": "location",
}

# A trailing remark follows whitespace, starts with a bracket or double quote, and runs to the end
# of the string. If a comma follows, as in "Town (River), XX", the text is part of the name.
_TRAILING_REMARK_PATTERN = r'(?<=\S)\s+[(\["][^,]*\z'
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def resolve_entities(
    df: DataFrame,
    kind_by_column: Mapping[str, str] = ENTITY_KIND_BY_COLUMN,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Map each name variant of each kind to its current ``iri`` and canonical ``entity_iri``.

    An entity's canonical name and IRI come from its most frequent variant. On an IRI collision, the
    most frequent entity keeps the IRI and the others get a suffix hashed from their match key.
    ``action`` is ``kept`` if the IRI is unchanged, ``split`` if it is suffixed because of a
    collision or an empty slug, and ``linked`` if the variant maps to another variant's IRI.
    """
    names = materialize(
        count_names(df, kind_by_column).withColumn(
            "match_key", _match_key(F.col("raw_text"))
        )
    )
    entities = materialize(
        names.groupBy("kind", "match_key")
        .agg(
            F.expr("min_by(raw_text, (-n_reports, raw_text)) AS entity_name"),
            F.sum("n_reports").alias("entity_reports"),
        )
        .withColumn("slug", slug("entity_name"))
    )
    slug_owners = entities.groupBy("kind", "slug").agg(
        F.expr("min_by(match_key, (-entity_reports, match_key)) AS owner")
    )
    # Slugs never contain a double underscore, so suffixed and plain IRIs cannot collide.
    suffix = F.expr(
        "if(match_key = owner AND slug != '', '', '__' || left(sha2(match_key, 256), 16))"
    )
    resolved = join_per_group(entities, slug_owners, ["kind", "slug"]).select(
        "kind",
        "match_key",
        "entity_name",
        entity_iri(F.col("slug"), namespace).alias("plain_iri"),
        suffix.alias("suffix"),
    )
    return (
        join_per_group(names, resolved, ["kind", "match_key"])
        .withColumn("iri", entity_iri(slug("raw_text"), namespace))
        .selectExpr(
            "kind",
            "raw_text",
            "n_reports",
            "iri",
            "entity_name",
            "plain_iri || suffix AS entity_iri",
            "if(iri != plain_iri, 'linked', if(suffix != '', 'split', 'kept')) AS action",
        )
    )


def _match_key(name: Column) -> Column:
    """Case-fold a name in any script and strip punctuation, symbols and any trailing remark.

    Accents are preserved because they distinguish real locations. A name with no word characters
    falls back to its trimmed value, so it matches only itself.
    """

    @F.pandas_udf("string")
    def nfkc_casefold(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC").str.casefold()

    normalized = F.trim(
        F.regexp_replace(
            nfkc_casefold(F.regexp_replace(name, _TRAILING_REMARK_PATTERN, "")),
            _NON_WORD_PATTERN,
            " ",
        )
    )
    return F.when(normalized != "", normalized).otherwise(F.trim(name))
