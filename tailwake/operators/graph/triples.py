"""Convert rows to RDF triples.

A triple has ``subject``, ``predicate``, ``object``, ``is_literal`` and ``datatype``. IRIs are
fully expanded, and a literal's object is its unquoted text.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.sql import sql_array, sql_name, sql_string
from tailwake.operators.common.ordering import with_previous_row
from tailwake.operators.common.sizing import detect_skewed_keys, spread
from tailwake.operators.graph.mapping import Entity, GraphMapping
from tailwake.operators.graph.statements import (
    StatementShape,
    Statement,
    attribute_statements,
    entity_statements,
    is_about_root,
    node_name,
    row_statements,
    vocabulary_statements,
    with_terms,
)
from tailwake.runtime.workspace import materialize

TRIPLE_SCHEMA = "subject string, predicate string, object string, is_literal boolean, datatype string"
# A task holds the distinct triples of its rows in memory, at about 100 bytes each.
TRIPLES_PER_TASK = 2_000_000


def build_graph(
    rows: DataFrame, mapping: GraphMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's distinct triples, preceded by its ``keep`` columns, without a shuffle."""
    return _triples(
        rows, mapping, vocabulary_statements(mapping) + row_statements(mapping), keep
    )


def vocabulary_triples(
    rows: DataFrame, mapping: GraphMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the subset of `build_graph` that is the same for every row."""
    return _triples(rows, mapping, vocabulary_statements(mapping), keep)


def root_triples(
    rows: DataFrame, mapping: GraphMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the subset of `build_graph` that describes the root: its type, name and attributes."""
    statements = entity_statements(mapping, [mapping.root]) + attribute_statements(
        mapping
    )
    return _triples(rows, mapping, statements, keep)


def entity_triples(
    rows: DataFrame,
    mapping: GraphMapping,
    entities: Sequence[Entity],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the subset of `build_graph` that describes ``entities`` and links the root to them."""
    return _triples(rows, mapping, entity_statements(mapping, entities), keep)


def merge_triples(
    rows: DataFrame, mapping: GraphMapping, triples_per_task: int = TRIPLES_PER_TASK
) -> DataFrame:
    """Return the union of all rows' graphs, deduplicating triples in their compact form.

    Partitions are sized by the number of triples generated, not by input file size. The rows are
    counted first, so pass a scan or a materialized table.

    Rows are partitioned by root, so each root's triples are deduplicated within one task. Only
    triples about other nodes, and about skewed roots too large for one task, are shuffled.
    """
    # The vocabulary is the same for every row, so only the first row of each partition emits it.
    is_first = F.expr("monotonically_increasing_id() % shiftleft(1L, 33) = 0")
    statements = row_statements(mapping) + [
        statement._replace(object=f"if(_is_first, {statement.object}, null)")
        for statement in vocabulary_statements(mapping)
    ]
    columns = dict.fromkeys(
        sql_name(c.column) for c in (*mapping.entities, *mapping.attributes)
    )
    hashed = rows.select(
        *columns, F.hash(node_name(rows, mapping.root)).alias("_root_hash")
    )
    is_skewed, n_rows = detect_skewed_keys(hashed, "_root_hash")
    # Rows can be equal in every mapped column, so the salt includes the input partition ID.
    salt = F.hash(
        *(F.col(name).cast("string") for name in columns), F.spark_partition_id()
    )
    partition_key = F.when(F.col("_scattered"), salt).otherwise(F.col("_root_hash"))
    keyed = hashed.withColumn(
        "_scattered", is_skewed if mapping.root_is_apart else F.lit(True)
    )
    keyed = keyed.select(*columns, "_scattered", partition_key.alias("_task_key"))
    # Spark aggregates a root's rows in partial and final phases, each holding all the task's rows.
    rows_per_task = max(1, triples_per_task // (2 * len(statements)))
    terms = with_terms(
        spread(keyed, rows_per_task, "_task_key", n_rows=n_rows), mapping
    )

    shuffled_statements = [
        (
            s._replace(object=f"if(_scattered, {s.object}, null)")
            if is_about_root(s)
            else s
        )
        for s in statements
    ]
    compact = _build_compact_triples(
        terms.withColumn("_is_first", is_first), shuffled_statements, ()
    ).distinct()
    if mapping.root_is_apart:
        compact = compact.unionByName(_deduplicate_per_root(terms, statements))
    return compact.selectExpr(*_expand_triple_columns(mapping, statements))


def with_triples(rows: DataFrame, mapping: GraphMapping) -> DataFrame:
    """Add a ``triples`` array column containing the row's full graph."""
    statements = vocabulary_statements(mapping) + row_statements(mapping)
    fields_sql = ", ".join(
        _expand_triple_columns(mapping, statements, subject="_subjects[_shape]")
    )
    triples_sql = f"transform({_objects_array_sql(statements)}, (_object, _shape) -> struct({fields_sql}))"
    return (
        with_terms(rows, mapping)
        .selectExpr("*", f"explode(array({_subjects(statements)})) AS _subjects")
        .selectExpr(
            *rows.columns,
            f"filter({triples_sql}, t -> t.object IS NOT NULL) AS triples",
        )
    )


def triple_changes(
    rows: DataFrame, mapping: GraphMapping, order: Sequence[str]
) -> DataFrame:
    """Return a changelog of the root triples each row adds and removes, sequenced by ``order``.

    A node's first row adds all of its triples. Replaying the changes yields those of its last row.
    """
    statements = list(filter(is_about_root, row_statements(mapping)))
    versions = with_terms(rows, mapping).selectExpr(
        "_node0 AS _subject", *order, f"{_objects_array_sql(statements)} AS _objects"
    )
    return (
        with_previous_row(materialize(versions), ["_subject"], order)
        .selectExpr("*", "posexplode(_objects) AS (_shape, _new)")
        .withColumn("_old", F.expr("previous._objects[_shape]"))
        .filter("_new IS DISTINCT FROM _old")
        .selectExpr("*", "stack(2, 'remove', _old, 'add', _new) AS (change, _object)")
        .filter("_object IS NOT NULL")
        .selectExpr(*order, "change", *_expand_triple_columns(mapping, statements))
    )


def _triples(
    rows: DataFrame,
    mapping: GraphMapping,
    statements: list[Statement],
    keep: Sequence[str],
) -> DataFrame:
    compact = _build_compact_triples(with_terms(rows, mapping), statements, keep)
    return compact.selectExpr(*keep, *_expand_triple_columns(mapping, statements))


def _build_compact_triples(
    terms: DataFrame, statements: list[Statement], keep: Sequence[str]
) -> DataFrame:
    """Explode rows into compact triples of ``_subject``, ``_shape`` and ``_object``.

    ``_shape`` is the index of the first statement with that shape.
    """
    shapes = [statement.shape for statement in statements]
    shape_indices = sql_array(map(shapes.index, shapes))
    return (
        terms.selectExpr("*", f"{_subjects(statements)} AS _subjects")
        .selectExpr(
            *keep,
            "_subjects",
            f"posexplode({_objects_array_sql(statements)}) AS (_i, _object)",
        )
        .filter("_object IS NOT NULL")
        .selectExpr(
            *keep,
            "_subjects[_i] AS _subject",
            f"{shape_indices}[_i] AS _shape",
            "_object",
        )
    )


def _deduplicate_per_root(terms: DataFrame, statements: list[Statement]) -> DataFrame:
    """Return the distinct compact triples of each root with co-located rows, without a shuffle."""
    shapes = [statement.shape for statement in statements]
    objects, arrays_by_shape = [], defaultdict(list)
    for i, statement in enumerate(filter(is_about_root, statements)):
        objects.append(f"{statement.object} AS object{i}")
        arrays_by_shape[shapes.index(statement.shape)].append(f"_stated.object{i}")
    collect_sql = (
        f"collect_list(struct({', '.join(objects)})) FILTER (WHERE NOT _scattered)"
    )
    stack_args = ", ".join(
        f"{shape}, array_distinct(concat({', '.join(arrays)}))"
        for shape, arrays in arrays_by_shape.items()
    )
    return (
        terms.groupBy("_task_key", "_node0")
        .agg(F.expr(collect_sql).alias("_stated"))
        .selectExpr(
            "_node0 AS _subject",
            f"stack({len(arrays_by_shape)}, {stack_args}) AS (_shape, _objects)",
        )
        .selectExpr("_subject", "_shape", "explode(_objects) AS _object")
        .filter("_object IS NOT NULL")
    )


def _expand_triple_columns(
    mapping: GraphMapping, statements: list[Statement], subject="_subject"
) -> list[str]:
    """Build the SQL expressions that expand a compact triple into its five output columns."""
    shapes = StatementShape(*zip(*(statement.shape for statement in statements)))
    return [
        f"concat({sql_string(mapping.namespace)}, {subject}) AS subject",
        f"{sql_array(map(sql_string, shapes.predicate))}[_shape] AS predicate",
        f"concat({sql_array(map(sql_string, shapes.base))}[_shape], _object) AS object",
        f"{sql_array(shapes.is_literal)}[_shape] AS is_literal",
        f"{sql_array(map(sql_string, shapes.datatype))}[_shape] AS datatype",
    ]


def _subjects(statements: list[Statement]) -> str:
    return sql_array(statement.subject for statement in statements)


def _objects_array_sql(statements: list[Statement]) -> str:
    return sql_array(statement.object for statement in statements)
