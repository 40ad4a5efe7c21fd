"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tailwake.runtime.folders import TemporaryFolder

_scratch_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tailwake-')}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark), label).path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch folder."""
    return output_dir or create_scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    The table truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics for planning broadcast joins.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark), "table")
    rows.write.mode("append").parquet(folder.path)
    table = spark.read.schema(rows.schema).parquet(folder.path)
    table._scratch_folder = folder
    if (scratch_tables := _scratch_scope.get()) is not None:
        scratch_tables.append(table)
    return table


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed.

    Only tables returned by `materialize` are deleted. Other DataFrames are ignored.
    """
    for table in tables:
        if folder := vars(table).pop("_scratch_folder", None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch tables created by this thread inside the block and drop them on exit."""
    scratch_tables = []
    token = _scratch_scope.set(scratch_tables)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        drop_scratch_tables(*scratch_tables)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and drop its intermediate scratch tables."""
    run_in_outer_scope = copy_context().run
    with scratch_scope():
        return run_in_outer_scope(materialize, compute())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
