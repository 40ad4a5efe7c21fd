"""Run streaming queries with a ``foreachBatch`` writer."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailwake.runtime.workspace import cached, scratch_scope
from tailwake.sources.stores import AppendTable, KeyedTable

# Writes one micro-batch and returns its row count. The idempotency token is stable when the batch
# is replayed after a restart, and unique across all batches and streams.
BatchWriter = Callable[[DataFrame, str], int]

# Late rows are never dropped, so state never expires and belongs on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# A query copies the session config on startup, so queries must start one at a time.
_query_start_lock = Lock()
_POLL_SECONDS = 1


@dataclass
class StreamJob:
    """A streaming job with its own output tables and checkpoint.

    Attributes:
        output_dir: Directory for the job's tables.
        position_dir: Checkpoint directory for offsets and state. Defaults to a subdirectory of
            ``output_dir``.
        interval: Trigger interval, such as ``"10 seconds"``. If set, the job runs until
            interrupted. Otherwise it processes the available input and exits.
        state_partitions: Number of state store partitions. This is fixed on the first run, so
            size it for the expected cluster and data volume. Defaults to the session's shuffle
            partition count, or to the core count in a local session that does not set one.
    """

    spark: SparkSession
    output_dir: str
    position_dir: str | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def _run(self, stream: DataFrame, write_fn: BatchWriter) -> int:
        checkpoint_dir = self.position_dir or f"{self.output_dir}/position"
        return run_stream(
            stream, write_fn, checkpoint_dir, self.interval, self.state_partitions
        )

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_dir}/{name}", schema)

    def _keyed_table(
        self, name: str, schema: str, keys: Sequence[str], order: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/{name}", schema, keys, order)


def run_stream(
    stream: DataFrame,
    write_fn: BatchWriter,
    checkpoint_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> int:
    """Pass a stream's new and updated rows to ``write_fn``, and return the sum of its row counts.

    With a trigger ``interval``, the query runs until interrupted, which counts as a clean shutdown.
    """
    spark = stream.sparkSession
    total_rows = 0

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal total_rows
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            total_rows += write_fn(batch, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _query_start_lock, _override_settings(
        spark, _resolve_stream_settings(spark, state_partitions)
    ):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        # Poll in Python, because interrupts are not handled cleanly while blocked in the JVM.
        while interval and query.isActive:
            time.sleep(_POLL_SECONDS)
        query.awaitTermination()
    except KeyboardInterrupt:
        if not interval:
            raise
    finally:
        query.stop()
    return total_rows


@contextmanager
def computed(batch: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Materialize and cache a micro-batch for the ``with`` block, yielding it with its row count.

    Stateful batches must always use this: Spark commits state only when the batch is fully
    evaluated, even on a replay that has nothing left to write.
    """
    with cached(batch):
        # Count rows in the pass that populates the cache; ``count()`` would add two more stages.
        observation = Observation()
        observed = batch.select().observe(observation, F.count("*").alias("n_rows"))
        observed.write.format("noop").mode("append").save()
        yield batch, observation.get["n_rows"]


def _resolve_stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> dict[str, str]:
    """Return defaults for unset session configs, plus any ``state_partitions`` override."""
    defaults = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return unset | (
        {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
    )


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
