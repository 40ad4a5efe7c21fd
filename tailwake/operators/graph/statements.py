"""Spark SQL expressions for the triples that a mapping generates from one row.

Nodes are kept as namespace-local names for as long as possible, which halves the shuffle size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampType

from tailwake.functions.sql import sql_name, sql_string
from tailwake.functions.text import format_decimal, slug
from tailwake.functions.times import format_iso_utc
from tailwake.operators.graph.mapping import RDF_TYPE, Entity, GraphMapping, is_absolute


class StatementShape(NamedTuple):
    """The constant parts of a statement. ``base`` is prepended to the object's text."""

    predicate: str
    base: str
    is_literal: bool = False
    datatype: str | None = None


class Statement(NamedTuple):
    """SQL template for one triple. The object evaluates to null for rows that do not emit it."""

    subject: str
    object: str
    shape: StatementShape


def with_terms(rows: DataFrame, mapping: GraphMapping) -> DataFrame:
    """Add the columns that statements reference: node names and the lexical forms of values."""
    terms = {}
    for i, entity in enumerate(mapping.entities):
        terms[f"_name{i}"] = _lexical_form(rows, entity.column)
        terms[f"_node{i}"] = node_name(rows, entity)
    for i, attribute in enumerate(mapping.attributes):
        terms[f"_value{i}"] = _lexical_form(rows, attribute.column)
    return rows.withColumns(terms)


def node_name(rows: DataFrame, entity: Entity) -> Column:
    """Return the local name of the entity's node, or null if the row has no such node."""
    return F.concat(F.lit(entity.prefix), slug(_lexical_form(rows, entity.column)))


def vocabulary_statements(mapping: GraphMapping) -> list[Statement]:
    """Build statements for the constant vocabulary triples."""
    return [
        Statement(
            sql_string(triple.subject),
            sql_string(triple.object),
            _shape(
                mapping,
                triple.predicate,
                triple.is_literal,
                absolute=is_absolute(triple.object),
            ),
        )
        for triple in mapping.vocabulary
    ]


def attribute_statements(mapping: GraphMapping) -> list[Statement]:
    """Build statements for the root node's attributes."""
    return [
        Statement(
            "_node0",
            f"if(_node0 IS NOT NULL, _value{i}, null)",
            _shape(
                mapping, attribute.predicate, attribute.is_literal, attribute.datatype
            ),
        )
        for i, attribute in enumerate(mapping.attributes)
    ]


def entity_statements(
    mapping: GraphMapping, entities: Sequence[Entity]
) -> list[Statement]:
    """Build statements for each entity's type, name and link from the root.

    If two columns of a row map to the same node, their shared triples are deduplicated.
    """
    statements = []
    for entity in entities:
        i = mapping.entities.index(entity)
        type_shape = _shape(mapping, RDF_TYPE, absolute=is_absolute(entity.rdf_class))
        node_statements = [
            Statement(f"_node{i}", sql_string(entity.rdf_class), type_shape),
            Statement(
                f"_node{i}", f"_name{i}", _shape(mapping, entity.name_property, True)
            ),
        ]
        if entity.link:
            node_statements.append(
                Statement("_node0", f"_node{i}", _shape(mapping, entity.link))
            )
        statements += node_statements
    return [
        _null_if_duplicate(statement, statements[:i])
        for i, statement in enumerate(statements)
    ]


def row_statements(mapping: GraphMapping) -> list[Statement]:
    """Build all row-dependent statements, i.e. everything except the vocabulary."""
    return entity_statements(mapping, mapping.entities) + attribute_statements(mapping)


def is_about_root(statement: Statement) -> bool:
    return statement.subject == "_node0"


def _null_if_duplicate(
    statement: Statement, preceding: Sequence[Statement]
) -> Statement:
    conditions = [f"{statement.subject} IS NOT NULL"] + [
        f"NOT ({other.object} <=> {statement.object} AND {other.subject} <=> {statement.subject})"
        for other in preceding
        if other.shape == statement.shape
    ]
    return statement._replace(
        object=f"if({' AND '.join(conditions)}, {statement.object}, null)"
    )


def _shape(
    mapping: GraphMapping,
    predicate: str,
    is_literal: bool = False,
    datatype: str | None = None,
    absolute: bool = False,
) -> StatementShape:
    base = "" if is_literal or absolute else mapping.namespace
    return StatementShape(mapping.iri(predicate), base, is_literal, datatype)


def _lexical_form(rows: DataFrame, column_name: str) -> Column:
    value = F.col(sql_name(column_name))
    match rows.schema[column_name].dataType:
        case DoubleType():
            return format_decimal(value)
        case TimestampType():
            return format_iso_utc(value)
    return value.cast("string")
