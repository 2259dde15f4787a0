"""Message topic sources, backed by Kafka or by a Parquet directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorewire.functions.times import epoch_micros
from scorewire.sources.folders import read_parquet, read_parquet_stream

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, topic string, msg_key binary, msg_value binary, "
    "msg_ts timestamp, ts_type int"
)

# The columns that uniquely identify a message, and those that sort messages by arrival.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_ts", *POSITION_COLUMNS)


class Topic(Protocol):
    """A source of messages with the columns of `MESSAGE_SCHEMA`."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a stream, starting from the earliest."""

    def history(self, spark: SparkSession) -> DataFrame:
        """Read the messages that have arrived so far as a batch."""

    def limits_batches(self) -> bool:
        """Return whether rate limits may end a micro-batch before the latest message."""

    def since(self, start_time: datetime) -> "Topic":
        """Return a topic whose stream may skip messages that arrived before `start_time`."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to those of `MESSAGE_SCHEMA`."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("msg_ts"),
        col("timestampType").alias("ts_type"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    brokers: str
    name: str
    max_batch_messages: int | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Return the Kafka source options. A stream's checkpoint overrides the starting offsets."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.extra_options,
        }

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream with the raw schema of Spark's Kafka source."""
        reader = spark.readStream.format("kafka").options(**self.options())
        if self.max_batch_messages is not None:
            reader = reader.option("maxOffsetsPerTrigger", self.max_batch_messages)
        return reader.load()

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(self.records(spark))

    def history(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.options()).load()
        )

    def limits_batches(self) -> bool:
        has_trigger_limit = any(
            name.lower().endswith("pertrigger") for name in self.extra_options
        )
        return has_trigger_limit or self.max_batch_messages is not None

    def since(self, start_time: datetime) -> "KafkaTopic":
        start_options = {
            "startingTimestamp": str(epoch_micros(start_time) // 1000),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return replace(self, extra_options={**self.extra_options, **start_options})


@dataclass(frozen=True)
class TopicFolder:
    """A topic backed by Parquet files. When streaming, new files are read as new messages."""

    path: str
    max_batch_bytes: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_parquet_stream(
            spark, self.path, MESSAGE_SCHEMA, self.max_batch_bytes
        )

    def history(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path, MESSAGE_SCHEMA)

    def limits_batches(self) -> bool:
        return self.max_batch_bytes is not None

    def since(self, start_time: datetime) -> "TopicFolder":
        return self
