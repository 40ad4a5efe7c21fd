"""Parquet table I/O. Reads use explicit schemas, and writes run on the executors."""

from pyspark.sql import DataFrame, SparkSession

from tailwake.runtime.folders import Folder
from tailwake.sources import schemas

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read an input table as a stream, picking up new files as they arrive."""
    return stream_files(
        spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name], **options
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream, passing ``options`` to Spark's file source.

    By default, a backlog is processed in micro-batches sized to the cluster, and no file is
    skipped because of its age.
    """
    defaults = {"maxFileAge": "36500d"}
    if "maxFilesPerTrigger" not in options:
        cores = spark.sparkContext.defaultParallelism
        defaults["maxBytesPerTrigger"] = str(cores * _BATCH_BYTES_PER_CORE)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**defaults | options).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet, overwriting existing output."""
    df.write.mode("overwrite").parquet(path)


def write_results(results: DataFrame, path: str) -> None:
    """Write scenario results, overwriting existing output."""
    write_table(results.select("scenario_id", "n_steps", *schemas.RESULT_METRICS), path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read stored scenario results."""
    return spark.read.schema(schemas.RESULTS_SCHEMA).parquet(path)
