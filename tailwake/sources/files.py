"""Text file I/O: line-delimited files and one named file per row."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwake.runtime.folders import Folder

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as UTF-8 text files, overwriting existing output."""
    lines.write.mode("overwrite").text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files into a single ``line`` column."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def read_named_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the ``name`` and binary ``content`` of each file in the folder matching the pattern."""
    files = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    return files.select(F.substring_index("path", "/", -1).alias("name"), "content")


def write_named_files(
    df: DataFrame, name_col: str, text_col: str, folder: str
) -> DataFrame:
    """Write each row's ``text_col`` to a UTF-8 file named by ``name_col``, overwriting if present.

    As with other outputs, a folder without a scheme resolves to the session's default file system.
    Executors write the files, so PyArrow must support that file system. Names must be unique.
    Returns the names that were skipped because they are too long or contain a slash.
    """
    folder_uri = Folder(df.sparkSession, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        filesystem.create_dir(root)
        for batch in batches:
            for file_name, content in zip(
                batch[name_col].to_pylist(), batch[text_col].to_pylist()
            ):
                with filesystem.open_output_stream(
                    f"{root}/{file_name}", compression=None
                ) as file:
                    file.write(content.encode())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    is_valid_name = (F.octet_length(name_col) <= MAX_NAME_BYTES) & ~F.col(
        name_col
    ).contains("/")
    file_counts = (
        df.filter(is_valid_name)
        .select(name_col, text_col)
        .mapInArrow(write_partition, "n_files bigint")
    )
    file_counts.write.format("noop").mode("append").save()
    return df.filter(~is_valid_name).select(name_col)
