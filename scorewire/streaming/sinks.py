"""Append-only output sinks."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scorewire.functions.encoding import decode_utf8
from scorewire.functions.json_text import to_json_record
from scorewire.sources.folders import read_parquet, read_parquet_stream
from scorewire.sources.topics import KafkaTopic
from scorewire.storage.outputs import BatchFolder
from scorewire.storage.scratch import materialize

KEYED_RECORD_SCHEMA = "key string, value string"


class Sink(ABC):
    """A destination for an append-mode stream or for individual batches identified by batch ID."""

    def prepare(self, df: DataFrame) -> DataFrame:
        """Convert rows to the schema that this sink expects."""
        return df

    @abstractmethod
    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query that writes to this sink using a configured writer."""

    @abstractmethod
    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Batch IDs increase from 0, and the last may be retried after a failure."""


@dataclass(frozen=True)
class FolderSink(Sink):
    """A Parquet directory sink. Spark readers see each row exactly once, even after a failed write."""

    path: str
    partition_by: tuple[str, ...] = ()

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start(
            self.path, "parquet", partitionBy=list(self.partition_by) or None
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        BatchFolder(df.sparkSession, self.path).append(df, batch_id, self.partition_by)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the rows written so far."""
        return read_parquet(spark, self.path, schema)

    def follow(
        self, spark: SparkSession, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Read this sink's key-value records as a stream."""
        return read_parquet_stream(
            spark, self.path, KEYED_RECORD_SCHEMA, max_batch_bytes
        )


@dataclass(frozen=True)
class KafkaSink(Sink):
    """A Kafka topic sink with at-least-once delivery.

    Columns other than `key` and `value` are sent as headers. If there is no `value` column, rows
    are serialized as JSON and keyed by `customer` when that column exists.
    """

    brokers: str
    topic: str
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def prepare(self, df: DataFrame) -> DataFrame:
        if "value" not in df.columns:
            key_cols = (
                [col("customer").alias("key")] if "customer" in df.columns else []
            )
            return df.select(*key_cols, to_json_record(*df.columns).alias("value"))
        header_cols = df.drop("key", "value").columns
        header_values = {
            name: df[name].cast("string").cast("binary").alias("value")
            for name in header_cols
        }
        headers = (
            struct(lit(name).alias("key"), value)
            for name, value in header_values.items()
        )
        return (
            df.withColumn("headers", array(*headers)).drop(*header_cols)
            if header_cols
            else df
        )

    def _options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            **self.extra_options,
        }

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start(format="kafka", **self._options())

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.prepare(df).write.save(format="kafka", **self._options())

    def follow(
        self,
        spark: SparkSession,
        dedup_headers: Sequence[str],
        max_batch_messages: int | None = None,
    ) -> DataFrame:
        """Read this sink's key-value records as a deduplicated stream.

        Records are duplicates if they match on all `dedup_headers`. A record missing any of these
        headers is always kept. A writer may retry its last batch after arbitrarily long downtime,
        so deduplication keys are never evicted from state.
        """
        if not dedup_headers:
            raise ValueError("name at least one header that identifies a record")
        options = {**self.extra_options, "includeHeaders": "true"}
        records_df = KafkaTopic(
            self.brokers, self.topic, max_batch_messages, options
        ).records(spark)
        key_exprs = [_get_last_header(name) for name in dedup_headers]
        has_missing_header = isnull(concat(*key_exprs))
        key_exprs += [
            when(has_missing_header, col(name)) for name in ("partition", "offset")
        ]
        dedup_cols = {f"identity{i}": expr for i, expr in enumerate(key_exprs)}
        return (
            records_df.withColumns(dedup_cols)
            .select(*dedup_cols, "key", "value")
            .dropDuplicates(list(dedup_cols))
            .select(*(decode_utf8(col(name)).alias(name) for name in ("key", "value")))
        )


def _get_last_header(name: str) -> Column:
    """Return the value of a Kafka record's last header with the given name, or null if absent."""
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return try_element_at(matching_headers, lit(-1))["value"]


@dataclass(frozen=True)
class TableSink(Sink):
    """A catalog table sink. The table is created if it does not exist."""

    name: str

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.toTable(self.name)

    def append(self, df: DataFrame, batch_id: int) -> None:
        spark, latest_batch_id = df.sparkSession, None
        if spark.catalog.tableExists(self.name):
            current_or_later_df = spark.table(self.name).filter(
                col("batch") >= batch_id
            )
            latest_batch_id = current_or_later_df.agg(F.max("batch")).first()[0]
        if latest_batch_id is None:
            batch_df = df.withColumn("batch", lit(batch_id))
            batch_df.write.saveAsTable(self.name, mode="append", partitionBy="batch")
        elif latest_batch_id > batch_id:
            raise ValueError(
                f"{self.name} is past batch {batch_id}; a new job needs a new table"
            )


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """A debugging sink that prints the first rows of each micro-batch."""

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start(format="console", truncate=False)

    def append(self, df: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        df.show(truncate=False)


def publish_backfill(records_df: DataFrame, sink: Sink | None) -> DataFrame:
    """Write backfill records to the sink, if given, as its only batch, and return them."""
    if sink is not None:
        records_df = materialize(records_df)
        sink.append(records_df, 0)
    return records_df
