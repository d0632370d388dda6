"""Message log between the poller and bronze, backed by Kafka or, without a broker, a folder."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.schemas import MESSAGE_SCHEMA
from claimloom.sources.files import Folder

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33
BATCH_BYTES = 16 << 30

_KAFKA_SCHEME = "kafka://"


class MessageLog(Protocol):
    """A log of keyed binary messages."""

    def publish(self, messages: DataFrame) -> None:
        """Append ``(msg_key, msg_value)`` rows."""

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset as ``schemas.MESSAGE_SCHEMA`` rows."""


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    topic: str
    messages_per_batch: int = 50_000_000

    def publish(self, messages: DataFrame) -> None:
        """Append ``(msg_key, msg_value)`` rows. Messages with the same key share a partition."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        records.write.format("kafka").options(**options).save()

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset as ``schemas.MESSAGE_SCHEMA`` rows."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``schemas.MESSAGE_SCHEMA``."""
    return records.select(
        F.col("partition").cast("long").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


class FolderLog:
    """A folder-backed log with one Parquet segment per append. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = MESSAGE_SCHEMA
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark.sparkContext, path)
        self._segments = f"{self._folder.location}/segment-"

    def _next_segment(self) -> int:
        names = [name for name in self._folder.names() if name.startswith("segment-")]
        return (
            max((int(name.removeprefix("segment-")) for name in names), default=-1) + 1
        )

    def append(self, df: DataFrame) -> None:
        """Append rows that already have the log's columns."""
        df.select(self.schema.names).write.parquet(
            f"{self._segments}{self._next_segment():08d}"
        )

    def publish(self, messages: DataFrame) -> None:
        """Append ``(msg_key, msg_value)`` rows. Offsets increase within a partition, with gaps."""
        row_in_partition = F.monotonically_increasing_id().bitwiseAND(
            (1 << _ROW_BITS) - 1
        )
        position_columns = {
            "log_partition": F.spark_partition_id().cast("long"),
            "log_offset": row_in_partition + (self._next_segment() << _ROW_BITS),
            "log_ts": F.current_timestamp(),
        }
        self.append(messages.withColumns(position_columns))

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self.spark.read.schema(self.schema).parquet(f"{self._segments}*")

    def stream(self) -> DataFrame:
        """Stream existing and future rows, splitting any backlog into size-limited batches."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        return reader.schema(self.schema).parquet(f"{self._segments}*")

    def replay(
        self, archive: DataFrame, order_by: str, instalments: int
    ) -> Iterator[DataFrame]:
        """Backfill the log from an archive in chunks, in ascending ranges of ``order_by``.

        ``order_by`` must be a non-null timestamp or numeric column. Yields the log's stream after
        each chunk so that a consumer can catch up before the next one is appended.
        """
        order_value = F.col(order_by).cast("double")
        min_value, max_value = archive.agg(
            F.min(order_value), F.max(order_value)
        ).first()
        width = ((max_value or 0.0) - (min_value or 0.0)) / instalments or 1.0
        chunk = F.least(
            F.floor((order_value - F.lit(min_value)) / width), F.lit(instalments - 1)
        )
        for index in range(instalments):
            self.append(archive.filter(chunk == index))
            yield self.stream()


def open_log(spark: SparkSession, location: str) -> MessageLog:
    """Open a Kafka log for ``kafka://<servers>/<topic>``, or a folder log for other locations."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderLog(spark, location)
    servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {_KAFKA_SCHEME}<servers>/<topic>, not {location}")
    return KafkaLog(spark, servers, topic)
