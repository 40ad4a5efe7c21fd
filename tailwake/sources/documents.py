"""Storage for Turtle documents, keyed by name."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tailwake.sources.files import write_named_files
from tailwake.sources.stores import AppendTable, KeyedTable

_log = logging.getLogger(__name__)


class DocumentStore:
    """Store Turtle text and metadata in a ``documents`` table keyed by ``doc_name``.

    If ``files_dir`` is set, each document is also written there as a file named ``doc_name``.
    Invalid file names are recorded in the ``unwritten`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        metadata_schema: str,
        order: Sequence[str] = (),
        files_dir: str | None = None,
    ):
        schema = f"doc_name string, {metadata_schema}, n_triples bigint, turtle string"
        self.unwritten = AppendTable(spark, f"{folder}/unwritten", "doc_name string")
        self._table = KeyedTable(
            spark, f"{folder}/documents", schema, ["doc_name"], order
        )
        self._files_dir = files_dir

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, documents: DataFrame, token: str | None = None) -> None:
        """Upsert documents by name, unless the stored version is newer according to ``order``."""
        self._table.upsert(documents, token)
        if self._files_dir:
            # Read back from the table: a late-arriving document may be older than the stored one.
            current_docs = self._table.read(keys=documents)
            rejected_names = write_named_files(
                current_docs, "doc_name", "turtle", self._files_dir
            )
            if n_rejected := self.unwritten.append(rejected_names, token):
                _log.warning("%d document names are too long for a file", n_rejected)
