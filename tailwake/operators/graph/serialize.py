"""Serialize RDF graphs as one Turtle document per row or one N-Triples line per triple."""

import re

from pyspark.sql import DataFrame

from tailwake.functions.sql import sql_string
from tailwake.operators.graph.mapping import RDF_TYPE, RDFS, XSD, GraphMapping
from tailwake.operators.graph.statements import (
    Statement,
    is_about_root,
    row_statements,
    with_terms,
)

# Characters that must be escaped in a quoted literal. The backslash must be replaced first.
_LITERAL_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r"}
_PLAIN_NAME = re.compile(r"\w+", re.ASCII)


def to_ntriples_lines(triples: DataFrame) -> DataFrame:
    """Serialize each triple as an N-Triples ``line``, without a trailing newline."""
    literal = (
        f"concat({_quote_literal('object')}, coalesce('^^<' || datatype || '>', ''))"
    )
    term = f"if(is_literal, {literal}, '<' || object || '>')"
    return triples.selectExpr(
        f"concat('<', subject, '> <', predicate, '> ', {term}, ' .') AS line"
    )


def with_turtle(rows: DataFrame, mapping: GraphMapping) -> DataFrame:
    """Add ``turtle``, the row's serialized graph, and ``n_triples``, without a shuffle.

    The output is deterministic: the same triples always produce the same text.
    """
    writer = _TurtleWriter(mapping)
    statements = row_statements(mapping)
    root_clauses = ", ".join(writer.clause(s) for s in statements if is_about_root(s))
    non_root_lines = ", ".join(
        rf"concat('{mapping.prefix}:', {s.subject}, ' ', {writer.clause(s)}, ' .\n')"
        for s in statements
        if not is_about_root(s)
    )
    blocks = [
        sql_string(writer.preamble()),
        rf"concat('{mapping.prefix}:', _node0, ' ', concat_ws(' ;\n    ', {root_clauses}), ' .\n')",
        f"array_join(sort_array(array({non_root_lines})), '')",
    ]
    count_sql = " + ".join(f"if({s.object} IS NULL, 0, 1)" for s in statements)
    return with_terms(rows, mapping).selectExpr(
        *rows.columns,
        f"{len(mapping.vocabulary)}L + {count_sql} AS n_triples",
        rf"concat_ws('\n', {', '.join(blocks)}) AS turtle",
    )


class _TurtleWriter:
    def __init__(self, mapping: GraphMapping):
        self._mapping = mapping
        self._prefixes = {mapping.prefix: mapping.namespace, "xsd": XSD, "rdfs": RDFS}

    def preamble(self) -> str:
        """Return the header shared by all documents: prefix declarations and vocabulary triples."""
        lines = [
            f"@prefix {prefix}: <{iri}> ." for prefix, iri in self._prefixes.items()
        ] + [""]
        for triple in self._mapping.vocabulary:
            literal = f'"{triple.object.translate(str.maketrans(_LITERAL_ESCAPES))}"'
            term = literal if triple.is_literal else self._term(triple.object)
            lines.append(
                f"{self._term(triple.subject)} {self._verb(triple.predicate)} {term} ."
            )
        return "\n".join(lines) + "\n"

    def clause(self, statement: Statement) -> str:
        """Build SQL for the predicate-object pair, which evaluates to null if the object is null."""
        shape = statement.shape
        if shape.is_literal:
            datatype = f"^^{self._term(shape.datatype)}" if shape.datatype else ""
            term = f"{_quote_literal(statement.object)}, {sql_string(datatype)}"
        elif shape.base:
            term = f"'{self._mapping.prefix}:', {statement.object}"
        else:
            term = f"'<', {statement.object}, '>'"
        return f"concat({sql_string(self._verb(shape.predicate) + ' ')}, {term})"

    def _verb(self, predicate: str) -> str:
        return "a" if predicate == RDF_TYPE else self._term(predicate)

    def _term(self, name: str) -> str:
        iri = self._mapping.iri(name)
        for prefix, namespace in self._prefixes.items():
            if iri.startswith(namespace) and _PLAIN_NAME.fullmatch(iri, len(namespace)):
                return f"{prefix}:{iri.removeprefix(namespace)}"
        return f"<{iri}>"


def _quote_literal(text_sql: str) -> str:
    """Build SQL that escapes and quotes a string expression as an RDF literal."""
    for character, escape in _LITERAL_ESCAPES.items():
        text_sql = f"replace({text_sql}, {sql_string(character)}, {sql_string(escape)})"
    return f"""concat('"', {text_sql}, '"')"""
