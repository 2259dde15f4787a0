"""Producer audits: inconsistent message keys, outages and conflicting scores."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead, when

from scorewire.functions.encoding import decode_utf8
from scorewire.functions.text import loose_email
from scorewire.functions.times import millis_between
from scorewire.operators.rows import drop_nulls
from scorewire.operators.sessions import merge_sessions
from scorewire.records.risk import readings, with_score_strings
from scorewire.sources.archive import RISK_TOPIC, read_both_topics


def audit_key_consistency(risk_messages: DataFrame) -> DataFrame:
    """Summarize risk messages by how the message key compares to the customer in the value."""
    key = decode_utf8(col("msg_key"))
    customer = col("customer")
    status = (
        when(customer.isNull(), "no_customer")
        .when(key.isNull(), "no_key")
        .when(key == customer, "same")
        .when(loose_email(key) == loose_email(customer), "other_spelling")
        .otherwise("different")
    )
    return (
        with_score_strings(risk_messages, col("msg_value"))
        .groupBy(status.alias("key_status"))
        .agg(
            count("*").alias("messages"),
            count_distinct("customer").alias("customers"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
    )


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that risk messages are keyed by customer, which alert ordering depends on.

    Returns one row per `key_status` ('same', 'other_spelling', 'different', 'no_key' or
    'no_customer'), with message and distinct customer counts, and first and last arrival times.
    """
    return audit_key_consistency(RISK_TOPIC.read(spark, data_dir))


def find_arrival_gaps(messages: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return gaps longer than `max_gap` between consecutive arrivals in each `source_table`."""
    arrivals = messages.select(
        "source_table",
        col("msg_ts").alias("start_time"),
        col("msg_ts").alias("end_time"),
    )
    next_start = lead("start_time").over(
        Window.partitionBy("source_table").orderBy("start_time")
    )
    gaps = merge_sessions(arrivals, "source_table", max_gap, {}).select(
        "source_table",
        col("end_time").alias("silent_from"),
        next_start.alias("silent_until"),
    )
    return drop_nulls(gaps, "silent_until").withColumn(
        "silent_ms", millis_between(col("silent_from"), col("silent_until"))
    )


def topic_outages(spark: SparkSession, data_dir: str, minutes: int = 120) -> DataFrame:
    """Find topic-wide outages, so that they are not mistaken for customer inactivity.

    Returns one row per gap longer than `minutes` across all partitions of a topic: the arrival
    times before and after it (`silent_from`, `silent_until`) and its duration in milliseconds.
    """
    return find_arrival_gaps(
        read_both_topics(spark, data_dir), timedelta(minutes=minutes)
    )


def find_conflicting_scores(risk_readings: DataFrame) -> DataFrame:
    """Return the event times at which a customer has readings with different scores."""
    return (
        risk_readings.groupBy("customer", "risk_time")
        .agg(
            count("*").alias("readings"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .filter(col("min_score") < col("max_score"))
    )


def risk_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting scores that deduplication cannot resolve.

    Returns one row per customer and event time with more than one distinct score: the number of
    `readings`, and the minimum and maximum score.
    """
    return find_conflicting_scores(readings(RISK_TOPIC.read(spark, data_dir)))
