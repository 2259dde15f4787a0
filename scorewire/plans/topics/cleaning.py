"""Validation, quarantine and deduplication of risk messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from scorewire.records.risk import with_reading_columns, with_record_columns
from scorewire.schemas import RISK_SCHEMA
from scorewire.sources.archive import RISK_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS
from scorewire.storage.outputs import write_table

_TYPED_COLUMNS = ("customer", "score", "risk_time")
_RAW_COLUMNS = ("msg_key", "msg_value")


class ValidatedTables(NamedTuple):
    """Valid typed readings, and quarantined messages with their raw bytes and `outcome`."""

    readings: DataFrame
    quarantine: DataFrame


def with_validation_outcome(messages: DataFrame) -> DataFrame:
    """Add the typed fields and an `outcome` column holding the first failed check, or 'valid'."""
    outcome = (
        when(col("msg_value").isNull(), "no_value")
        .when(~col("well_formed"), "malformed")
        .when(col("customer").isNull() | (col("customer") == ""), "no_customer")
        .when(col("score").isNull(), "bad_score")
        .when(col("risk_time").isNull(), "bad_time")
        .otherwise("valid")
    )
    return with_reading_columns(messages, col("msg_value")).withColumn(
        "outcome", outcome
    )


def validate_and_load(
    messages: DataFrame, table_path: str | None = None
) -> ValidatedTables:
    """Write valid messages to a typed table and invalid messages to a quarantine table.

    The tables are the `table=readings` and `table=quarantine` partitions of a single version. They
    are written in one pass and committed atomically, so a failure cannot leave a message in both
    tables or in neither.
    """
    is_valid = col("outcome") == "valid"
    routed = with_validation_outcome(messages).select(
        *ARRIVAL_ORDER,
        "outcome",
        *(when(is_valid, col(name)).alias(name) for name in _TYPED_COLUMNS),
        *(when(~is_valid, col(name)).alias(name) for name in _RAW_COLUMNS),
        when(is_valid, "readings").otherwise("quarantine").alias("table"),
    )
    stored = write_table(routed, table_path, partition_by=["table"])
    return ValidatedTables(
        stored.filter(col("table") == "readings").select(
            *ARRIVAL_ORDER, *_TYPED_COLUMNS
        ),
        stored.filter(col("table") == "quarantine").select(
            *ARRIVAL_ORDER, "outcome", *_RAW_COLUMNS
        ),
    )


def risk_validate_quarantine(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Load valid risk messages as typed rows and quarantine the rest for investigation.

    Returns one row per message with its `outcome`: 'valid', or the first that applies of
    'no_value', 'malformed', 'no_customer', 'bad_score' and 'bad_time'. `customer`, `score` and
    `risk_time` are populated only for valid rows. The quarantine table also stores the raw bytes.
    """
    tables = validate_and_load(RISK_TOPIC.read(spark, data_dir), table_path)
    return (
        tables.readings.withColumn("outcome", lit("valid"))
        .unionByName(tables.quarantine, allowMissingColumns=True)
        .select(*POSITION_COLUMNS, "outcome", *_TYPED_COLUMNS)
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by value, returning the earliest message's risk record and a `copies` count."""
    # Messages share a common prefix, so leading with the hash makes the aggregation's sort cheap.
    # The raw bytes stay in the grouping key so that hash collisions are not treated as duplicates.
    deduplicated = (
        messages.filter(col("msg_value").isNotNull())
        .groupBy(xxhash64("msg_value"), "msg_value")
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"), count("*").alias("copies"))
        .select("first.*", "msg_value", "copies")
    )
    records = with_record_columns(deduplicated, col("msg_value"))
    return records.select(*POSITION_COLUMNS, *RISK_SCHEMA.names, "copies")


def risk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate messages resent by producers to prevent double counting.

    Returns one row per distinct non-null message value, compared byte for byte, with the position
    of its first occurrence, its risk record and the total number of `copies` received.
    """
    return deduplicate_messages(RISK_TOPIC.read(spark, data_dir))
