"""Validation, profiling and dictionary encoding for a graph of distinct triples.

Input IRIs may omit a common ``base`` prefix, which reduces runtime by about a third.
Results always contain absolute IRIs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwake.functions.sql import sql_string
from tailwake.operators.common.ordering import number_rows
from tailwake.operators.graph.mapping import RDF_TYPE, GraphMapping
from tailwake.operators.graph.statements import row_statements


def find_conflicts(
    triples: DataFrame, ignored_predicates: Sequence[str] = (), base: str = ""
) -> DataFrame:
    """Find subject-predicate pairs with multiple objects, excluding ``ignored_predicates``."""
    object_value = F.when(F.col("is_literal"), F.col("object")).otherwise(
        _expand_iri("object", base)
    )
    # This aggregation is sort-based. IRIs share a prefix, so a leading hash speeds up comparisons.
    return (
        triples.filter(~F.col("predicate").isin(*ignored_predicates))
        .groupBy(
            F.xxhash64("subject", "predicate").alias("_hash"), "subject", "predicate"
        )
        .agg(
            F.count("*").alias("n_objects"),
            F.min(object_value).alias("min_object"),
            F.max(object_value).alias("max_object"),
        )
        .filter("n_objects > 1")
        .withColumns(
            {name: _expand_iri(name, base) for name in ("subject", "predicate")}
        )
        .drop("_hash")
    )


def subject_class(mapping: GraphMapping) -> Column:
    """Derive the subject's RDF class from its IRI using the mapping, which avoids a join."""
    subject = F.col("subject")
    entities = sorted(mapping.entities, key=lambda entity: -len(entity.prefix))
    cases = [
        (subject.startswith(mapping.iri(e.prefix)), e.rdf_class) for e in entities
    ] + [
        (subject == mapping.iri(fact.subject), fact.object)
        for fact in mapping.vocabulary
        if fact.predicate == RDF_TYPE
    ]
    return F.coalesce(
        *(F.when(condition, mapping.iri(name)) for condition, name in cases)
    )


def get_predicates(mapping: GraphMapping) -> list[str]:
    """Return the distinct predicates that the mapping generates for a row's nodes."""
    return list(
        dict.fromkeys(
            statement.shape.predicate for statement in row_statements(mapping)
        )
    )


def compute_graph_statistics(
    triples: DataFrame, class_expr: Column, base: str = "", common: Sequence[str] = ()
) -> DataFrame:
    """Count triples, distinct subjects and objects, and maximum fan-out per class and predicate.

    The ``common`` predicates are pivoted into count columns, so a task shuffles each term once for
    all of them. Every other predicate needs a separate row. This does not affect the result.
    """
    keys = ["subject_class", "predicate"]
    other_predicate = F.when(~F.col("predicate").isin(*common), F.col("predicate"))
    predicate_exprs = [*map(sql_string, dict.fromkeys(common)), "other"]
    count_aggs = (
        F.expr(f"count_if(predicate <=> {name}) AS n{i}")
        for i, name in enumerate(predicate_exprs)
    )
    stack_args = ", ".join(f"{name}, n{i}" for i, name in enumerate(predicate_exprs))
    return (
        triples.withColumns({"subject_class": class_expr, "other": other_predicate})
        .selectExpr(
            *keys,
            "other",
            "stack(2, true, subject, false, object) AS (is_subject, term)",
        )
        .groupBy("subject_class", "other", "is_subject", "term")
        .agg(*count_aggs)
        .selectExpr(
            "*", f"stack({len(predicate_exprs)}, {stack_args}) AS (predicate, count)"
        )
        .filter("count > 0")
        .groupBy(*keys)
        .agg(
            F.expr("sum(count) FILTER (WHERE is_subject) AS n_triples"),
            F.expr("count_if(is_subject) AS n_subjects"),
            F.expr("count_if(NOT is_subject) AS n_objects"),
            F.expr("max(count) FILTER (WHERE is_subject) AS max_per_subject"),
            F.expr("max(count) FILTER (WHERE NOT is_subject) AS max_per_object"),
        )
        .withColumns({name: _expand_iri(name, base) for name in keys})
    )


def build_term_dictionary(triples: DataFrame, base: str = "") -> DataFrame:
    """Assign each IRI a dense ``term_id`` in code point order and count its uses by position."""
    count_cols = ("n_as_subject", "n_as_predicate", "n_as_object")
    explode_expr = "posexplode(array(subject, predicate, if(is_literal, null, object))) AS (position, iri)"
    terms = (
        triples.selectExpr(explode_expr)
        .filter("iri IS NOT NULL")
        .groupBy("iri")
        .agg(
            *(
                F.count_if(F.col("position") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
        .withColumn("iri", _expand_iri("iri", base))
    )
    return number_rows(terms, "iri", "term_id").select("iri", "term_id", *count_cols)


def _expand_iri(column: str, base: str) -> Column:
    iri = F.col(column)
    return F.when(iri.contains(":"), iri).otherwise(F.concat(F.lit(base), iri))
