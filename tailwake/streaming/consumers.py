"""Shipment topic consumers. Each has its own checkpoint, so each receives every message."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.functions.text import slug
from tailwake.operators.common.sizing import repartition_small_scan
from tailwake.operators.graph.mapping import GraphMapping
from tailwake.operators.graph.serialize import with_turtle
from tailwake.operators.graph.triples import TRIPLE_SCHEMA, with_triples
from tailwake.operators.shipments import messages, rdf
from tailwake.operators.shipments.messages import ARRIVAL_ORDER, MESSAGE_KEYS
from tailwake.runtime.actions import run_concurrently
from tailwake.sources import schemas
from tailwake.sources.documents import DocumentStore
from tailwake.sources.stores import AppendTable, KeyedTable
from tailwake.streaming.repeats import deduplicate_payloads
from tailwake.streaming.runner import StreamJob, computed

_log = logging.getLogger(__name__)

_POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"


class ShipmentConsumer(StreamJob, ABC):
    """Decodes shipment messages and routes invalid ones to the ``rejected`` dead-letter table."""

    required = messages.GRAPH_FIELDS

    @property
    def rejected(self) -> AppendTable:
        return self._append_table(
            "rejected", f"{_POSITION_SCHEMA}, msg_value binary, reason string"
        )

    def follow(self, envelopes: DataFrame) -> int:
        """Consume a stream of messages and return the number processed."""
        n_processed = self._run(envelopes, self._consume)
        _log.info("%s processed %d messages", type(self).__name__, n_processed)
        return n_processed

    def _consume(self, batch: DataFrame, token: str) -> int:
        batch = repartition_small_scan(batch, *MESSAGE_KEYS)
        with computed(messages.decode_required_fields(batch, self.required)) as (
            decoded,
            n_rows,
        ):
            run_concurrently(
                self.spark,
                lambda: self._store(messages.filter_valid_messages(decoded), token),
                lambda: self.rejected.append(
                    messages.rejected(decoded, self.required), token
                ),
            )
        return n_rows

    @abstractmethod
    def _store(self, valid_messages: DataFrame, token: str) -> None:
        """Write one micro-batch of valid messages."""


class AuditLog(ShipmentConsumer):
    """Appends one human-readable line per message to ``log``."""

    required = messages.LOG_FIELDS

    @property
    def log(self) -> AppendTable:
        fields_ddl = ", ".join(f"{name} string" for name in self.required)
        return self._append_table(
            "log", f"{_POSITION_SCHEMA}, {fields_ddl}, line string"
        )

    def _store(self, valid_messages: DataFrame, token: str) -> None:
        self.log.append(messages.build_shipment_log(valid_messages), token)


@dataclass(kw_only=True)
class DocumentWriter(ShipmentConsumer):
    """Upserts a Turtle document from each shipment's latest message, with optional file export."""

    files_dir: str | None = None
    mapping: GraphMapping = rdf.SHIPMENT_GRAPH

    @property
    def documents(self) -> DocumentStore:
        fields_ddl = f"{_POSITION_SCHEMA}, shipment_id string, status string"
        return DocumentStore(
            self.spark, self.output_dir, fields_ddl, ARRIVAL_ORDER, self.files_dir
        )

    @property
    def receipts(self) -> AppendTable:
        """Table mapping each valid message to its target document."""
        return self._append_table(
            "receipts", f"{_POSITION_SCHEMA}, carrier string, doc_name string"
        )

    def _store(self, valid_messages: DataFrame, token: str) -> None:
        receipts = valid_messages.withColumn(
            "doc_name", rdf.document_name(slug("shipment_id"))
        )
        latest = rdf.get_latest_per_document(valid_messages, ARRIVAL_ORDER)
        run_concurrently(
            self.spark,
            lambda: self.documents.upsert(with_turtle(latest, self.mapping), token),
            lambda: self.receipts.append(receipts, token),
        )


@dataclass(kw_only=True)
class GraphWriter(ShipmentConsumer):
    """Upserts the RDF triples from each shipment's latest message."""

    mapping: GraphMapping = rdf.SHIPMENT_GRAPH

    @property
    def graphs(self) -> KeyedTable:
        """Table with one row per document, so a newer message replaces its triples atomically."""
        schema = f"doc_name string, {_POSITION_SCHEMA}, triples array<struct<{TRIPLE_SCHEMA}>>"
        return self._keyed_table("graphs", schema, ["doc_name"], ARRIVAL_ORDER)

    def triples(self) -> DataFrame:
        """Return the current triples, each with its ``doc_name``."""
        return self.graphs.read().select("doc_name", F.inline("triples"))

    def _store(self, valid_messages: DataFrame, token: str) -> None:
        latest = rdf.get_latest_per_document(valid_messages, ARRIVAL_ORDER)
        self.graphs.upsert(with_triples(latest, self.mapping), token)


class Archiver(StreamJob):
    """Archives raw messages and their offsets beyond the topic's retention period."""

    @property
    def archive(self) -> AppendTable:
        return self._append_table("archive", schemas.ENVELOPE_SCHEMA)

    def follow(self, envelopes: DataFrame) -> int:
        """Consume a stream of messages and return the number archived."""
        return self._run(envelopes, self.archive.append)


class Deduplicator(StreamJob):
    """Deduplicates messages by payload. The ``passed`` directory can be consumed as a topic."""

    @property
    def passed(self) -> AppendTable:
        return self._append_table("passed", schemas.ENVELOPE_SCHEMA)

    def follow(self, envelopes: DataFrame) -> int:
        """Consume a stream of messages and return the number written after deduplication."""
        return self._run(deduplicate_payloads(envelopes), self._store)

    def _store(self, batch: DataFrame, token: str) -> int:
        with computed(batch) as (deduplicated, _):
            return self.passed.append(deduplicated, token)
