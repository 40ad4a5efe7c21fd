"""Parquet tables with atomic, exactly-once batch writes.

Each batch is staged in a hidden directory and committed by renaming it to ``<number>-<token>``, so
readers never see a partial batch. A batch whose idempotency token is already committed is skipped,
which makes replays after a restart safe. Like Spark's own streaming checkpoints, a table requires
atomic renames and a single writer.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tailwake.operators.common.latest import get_latest_per_key
from tailwake.operators.common.sizing import create_empty_df
from tailwake.runtime.folders import Folder

_NUMBER_DIGITS = 10
_SNAPSHOT = "snapshot"
# Messages, log lines and documents are verbose text, for which Snappy files are twice as large.
_COMPRESSION = {"compression": "zstd"}


class AppendTable:
    """An append-only Parquet table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, **options: str
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._write_options = _COMPRESSION | options

    def batches(self, token_pattern: str = "*") -> Iterator[str]:
        """Return the names of committed batches whose token matches the pattern, newest first."""
        return self.folder.names(f"{'[0-9]' * _NUMBER_DIGITS}-{token_pattern}")

    def next_number(self, token_pattern: str = "*") -> int:
        """Return the latest matching batch number plus one, or 0 if no batch matches."""
        return next(
            (int(name[:_NUMBER_DIGITS]) + 1 for name in self.batches(token_pattern)), 0
        )

    def append(self, df: DataFrame, token: str | None = None) -> int:
        """Append a batch unless its token is already committed. Return the number of rows added."""
        if token and any(self.batches(token)):
            return 0
        write_id = uuid.uuid4().hex
        staging = self.folder / f"_pending-{write_id}"
        observation = Observation()
        df = df.select(self.schema.names).observe(
            observation, F.count("*").alias("n_rows")
        )
        df.write.options(**self._write_options).parquet(staging.path)
        staging.rename(
            self.folder / f"{self.next_number():0{_NUMBER_DIGITS}}-{token or write_id}"
        )
        return observation.get["n_rows"]

    def read(self, batch_names: Sequence[str] | None = None) -> DataFrame:
        """Read the named batches, or all batches by default."""
        names = list(self.batches()) if batch_names is None else batch_names
        if not names:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.folder.path}/{name}" for name in names]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_newest(self) -> DataFrame:
        """Read the latest batch. Intended for small tables where each batch is a full snapshot."""
        return self.read(list(islice(self.batches(), 1)))


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by upserts.

    An upsert writes only the changed rows. Reads return the latest row per key by ``order``, with
    ties going to the most recent write. Once the deltas reach the size of the last snapshot, they
    are compacted into a new one. Earlier batches are never read again and can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        snapshot_interval: int = 8,
    ):
        fields = StructType.fromDDL(schema).fields
        meta_fields = [
            StructField("_deleted", BooleanType()),
            StructField("_batch", LongType()),
        ]
        self.columns = [field.name for field in fields]
        self.keys = list(keys)
        self._order = order
        self._snapshot_interval = snapshot_interval
        self._changes = AppendTable(spark, path, StructType(fields + meta_fields))

    def exists(self) -> bool:
        return any(self._changes.batches())

    def upsert(
        self, df: DataFrame, token: str | None = None, delete: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``df`` and remove those in ``delete``. Each key may appear only once.

        ``delete`` only needs the key and order columns.
        """
        changes = df.select(self.columns).withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones = delete.select(*self.keys, *self._order).withColumn(
                "_deleted", F.lit(True)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, token)
        if self._snapshot_is_due():
            self._write(self._winners(), f"{uuid.uuid4().hex}.{_SNAPSHOT}")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the given ``keys``."""
        return self._winners(keys).filter("NOT _deleted").select(self.columns)

    def _winners(self, keys: DataFrame | None = None) -> DataFrame:
        batch_names = self._live_batches()
        df = self._changes.read(batch_names)
        if batch_names and keys is not None:
            # Push down a range filter, which lets Parquet skip most data for recent hours or IDs.
            bounds = (
                keys.agg(agg_fn(self.keys[0])).scalar() for agg_fn in (F.min, F.max)
            )
            in_range = df.filter(F.col(self.keys[0]).between(*bounds))
            df = in_range.join(
                keys.select(self.keys).distinct(), self.keys, "left_semi"
            )
        if len(batch_names) < 2:
            return df
        return get_latest_per_key(df, self.keys, [*self._order, "_batch"])

    def _write(self, changes: DataFrame, token: str | None) -> None:
        batch_number = F.lit(self._changes.next_number()).cast("long")
        self._changes.append(changes.withColumn("_batch", batch_number), token)

    def _live_batches(self) -> list[str]:
        """Return batch names from the newest back to the latest snapshot, inclusive."""
        batch_names = []
        for name in self._changes.batches():
            batch_names.append(name)
            if name.endswith(f".{_SNAPSHOT}"):
                break
        return batch_names

    def _snapshot_is_due(self) -> bool:
        n_deltas = self._changes.next_number() - (
            self._changes.next_number(f"*.{_SNAPSHOT}") or 1
        )
        if not n_deltas or n_deltas % self._snapshot_interval:
            return False
        *delta_sizes, base_size = (
            (self._changes.folder / b).size() for b in self._live_batches()
        )
        return sum(delta_sizes) >= base_size
