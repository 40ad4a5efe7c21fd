"""Shared test helpers."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tailwake.runtime.folders import Folder
from tailwake.runtime.workspace import get_shared_folder
from tailwake.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or an input table name."""
    fields = (
        field.split() for field in schemas.TABLE_SCHEMAS.get(schema, schema).split(",")
    )
    row_type = pa.struct({name: _ARROW_TYPES[data_type] for name, data_type in fields})
    return pa.Table.from_struct_array(pa.array(rows, row_type))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_inputs(folder: Path, **tables: list[tuple]) -> str:
    """Append the rows to each named input table as a new Parquet file."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def to_pandas(df: DataFrame, *order: str) -> pd.DataFrame:
    """Convert to pandas, sorted by the `order` columns (default: the first column)."""
    sort_keys = [(name, "ascending") for name in order or df.columns[:1]]
    return df.toArrow().sort_by(sort_keys).to_pandas()


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a relative tolerance of 1e-9.
    """
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    schema_fields = [
        [(field.name, field.type) for field in table.schema] for table in tables
    ]
    assert schema_fields[0] == schema_fields[1]
    fields_floats_last = sorted(
        schema_fields[0], key=lambda field: pa.types.is_floating(field[1])
    )
    sort_keys = [(name, "ascending") for name, _ in fields_floats_last]
    pandas_dfs = [table.sort_by(sort_keys).to_pandas() for table in tables]
    pd.testing.assert_frame_equal(*pandas_dfs, rtol=1e-9, atol=1e-12)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written by an already collected DataFrame."""

    def sum_shuffle_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        children = node.children()
        return n_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage this thread ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    task_counts += [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the existing scratch tables."""
    return set(Folder(spark, get_shared_folder(spark)).names("table-*"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_TURTLE_TOKEN_PATTERN = re.compile(
    r'\s*(@prefix|<[^<>"\s]*>|"(?:[^"\\\n\r]|\\[\\"nr])*"|\^\^|\w+:\w*|[a;.])', re.ASCII
)


def parse_turtle(document: str) -> list[tuple]:
    """Parse a strict subset of Turtle into triples, failing on any other syntax."""
    assert not _TURTLE_TOKEN_PATTERN.sub("", document).strip()
    tokens = iter(_TURTLE_TOKEN_PATTERN.findall(document))
    prefixes = {}
    triples = []

    def resolve_iri(token: str) -> str:
        if token == "a":
            return "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
        prefix, _, name = token.partition(":")
        return token[1:-1] if token.startswith("<") else prefixes[prefix] + name

    for subject in tokens:
        if subject == "@prefix":
            prefix, namespace, delimiter = next(tokens), next(tokens), next(tokens)
            prefixes[prefix.removesuffix(":")] = resolve_iri(namespace)
        else:
            delimiter = ";"
        while delimiter == ";":
            predicate = next(tokens)
            term = next(tokens)
            delimiter = next(tokens)
            datatype = None
            if delimiter == "^^":
                datatype = resolve_iri(next(tokens))
                delimiter = next(tokens)
            is_literal = term.startswith('"')
            text = re.sub(
                r"\\(.)", lambda m: {"n": "\n", "r": "\r"}.get(m[1], m[1]), term[1:-1]
            )
            value = text if is_literal else resolve_iri(term)
            triples.append(
                (
                    resolve_iri(subject),
                    resolve_iri(predicate),
                    value,
                    is_literal,
                    datatype,
                )
            )
        assert delimiter == "."
    return triples
