"""Topics of unkeyed messages, backed by Kafka or by a directory of Parquet files.

Both backends expose the same envelope schema (`schemas.ENVELOPE_SCHEMA`), read from the earliest
offset, and publish one binary ``payload`` per row, which defaults to the ``msg_value`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwake.functions.sql import make_unique_name
from tailwake.operators.common.ordering import number_rows
from tailwake.runtime.workspace import cached, scratch_scope
from tailwake.sources import schemas
from tailwake.sources.stores import AppendTable
from tailwake.sources.tables import stream_files

DEFAULT_TOPIC = "shipments"
_KAFKA_SCHEME = "kafka://"
_BATCH_MESSAGES_PER_CORE = 1_000_000
# Decoding costs far more than reading, so use small row groups to allow finer input splits.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2 * 1024 * 1024)}


class FolderTopic:
    """A topic that stores message envelopes as Parquet files.

    Messages are published to partition 0 with consecutive offsets. Publishers and consumers
    parallelize over files rather than topic partitions.
    """

    def __init__(self, spark: SparkSession, path: str, name: str = DEFAULT_TOPIC):
        self.spark = spark
        self.path = path
        self.name = name
        self._table = AppendTable(
            spark, path, schemas.ENVELOPE_SCHEMA, **_ROW_GROUP_OPTIONS
        )

    def create(self) -> None:
        """Create the topic if it does not exist, so it can be read while still empty."""
        self._table.folder.create()

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        reader = self.spark.read.schema(schemas.ENVELOPE_SCHEMA)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def stream(self, **options: str) -> DataFrame:
        """Read all messages as a stream."""
        return stream_files(
            self.spark,
            self.path,
            schemas.ENVELOPE_SCHEMA,
            recursiveFileLookup="true",
            **options,
        )

    @scratch_scope()
    def publish(
        self,
        df: DataFrame,
        token: str | None = None,
        payload: Column | None = None,
        order: Sequence[str] = (),
    ) -> int:
        """Append the messages exactly once per token, and return the number sent.

        Offsets are assigned by the ``order`` columns, with ties broken by input row order.
        """
        sort_key = F.struct(*order, F.monotonically_increasing_id().alias("_place"))
        keyed = df.select(F.struct("*").alias("row"), sort_key.alias("turn"))
        row_number_col = make_unique_name("_number", df.columns)
        numbered = number_rows(keyed, "turn", row_number_col).select(
            "row.*", row_number_col
        )
        envelopes = numbered.select(
            (F.col(row_number_col) + self._next_offset()).alias("msg_offset"),
            F.expr("0L AS partition_id"),
            F.lit(self.name).alias("topic"),
            (F.col("msg_value") if payload is None else payload).alias("msg_value"),
            F.current_timestamp().alias("broker_ts"),
        )
        return self._table.append(envelopes, token)

    def _next_offset(self) -> int:
        if not any(self._table.folder.names()):
            return 0
        # The latest batch has the max offset, unless it is empty or files were written externally.
        for read_fn in (self._table.read_newest, self.read):
            max_offset = read_fn().agg(F.max("msg_offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, brokers: str, name: str = DEFAULT_TOPIC):
        self.spark = spark
        self.brokers = brokers
        self.name = name

    def read(self) -> DataFrame:
        """Read all messages retained by the brokers."""
        return kafka_records_to_envelopes(
            self.spark.read.load(format="kafka", **self._subscription())
        )

    def stream(self, **options: str) -> DataFrame:
        """Read all messages as a stream, passing ``options`` to Spark's Kafka source."""
        batch_size = (
            self.spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
        )
        options = (
            self._subscription() | {"maxOffsetsPerTrigger": str(batch_size)} | options
        )
        return kafka_records_to_envelopes(
            self.spark.readStream.load(format="kafka", **options)
        )

    def publish(
        self,
        df: DataFrame,
        token: str | None = None,
        payload: Column | None = None,
        order: Sequence[str] = (),
    ) -> int:
        """Publish the messages and return the number sent.

        Spark's Kafka sink is at-least-once, so the token cannot prevent duplicates on retry.
        Each task sorts its rows by ``order``, but Kafka does not guarantee ordering across tasks
        or partitions.
        """
        options = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        value = (F.col("msg_value") if payload is None else payload).alias("value")
        with cached(
            (df.sortWithinPartitions(*order) if order else df)[[value]]
        ) as records:
            records.write.save(format="kafka", mode="append", **options)
            return records.count()

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


Topic = FolderTopic | KafkaTopic


def kafka_records_to_envelopes(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the envelope schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "bigint(partition) AS partition_id",
        "topic",
        "value AS msg_value",
        "timestamp AS broker_ts",
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a directory path."""
    if address.startswith(_KAFKA_SCHEME):
        brokers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, brokers, name or DEFAULT_TOPIC)
    return FolderTopic(spark, address)
