"""Enrichment jobs that join risk scores with customer data from the change topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, when

from scorewire.functions.times import to_micros, micros_between, millis_between
from scorewire.operators.asof import asof_join
from scorewire.operators.joins import lookup_join
from scorewire.operators.rows import to_keyed_json
from scorewire.records.changes import parse_activities
from scorewire.records.customers import get_latest_profiles, customer_years
from scorewire.records.pairs import join_archived_messages
from scorewire.records.risk import customer_scores, readings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import POSITION_COLUMNS
from scorewire.storage.outputs import write_table
from scorewire.streaming.sinks import Sink, publish_backfill


def _read_joined_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_archived_messages(
        RISK_TOPIC.read(spark, data_dir), CHANGE_TOPIC.read(spark, data_dir)
    )


def risk_join(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Rebuild the table of scores and birth years used to chart risk against age.

    Returns one row per risk message and profile pair with an exact email match, like the streaming
    join. Each score appears three times for a customer with three profile records, and is dropped
    for a customer with none. Each run overwrites the table.
    """
    return write_table(_read_joined_pairs(spark, data_dir), table_path)


def risk_kafka_payload(
    spark: SparkSession, data_dir: str, publish_to: Sink | None = None
) -> DataFrame:
    """Backfill the topic that the `stream_risk_join` job publishes to.

    Serializes each `risk_join` row with the customer as `key` and the row as a JSON `value`.
    """
    return publish_backfill(
        to_keyed_json(_read_joined_pairs(spark, data_dir), "customer"), publish_to
    )


def with_current_birth_year(
    risk_messages: DataFrame, change_messages: DataFrame
) -> DataFrame:
    """Left join each score to the `birthYear` of the customer's latest profile."""
    scores = customer_scores(risk_messages)
    joined_df = lookup_join(
        scores,
        get_latest_profiles(change_messages),
        ["customer"],
        POSITION_COLUMNS,
        "left",
    )
    return joined_df.select(*POSITION_COLUMNS, "customer", "score", "birthYear")


def risk_join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current birth year to every score, for reports that must count each score once.

    Returns one row per risk message that has a customer. `birthYear` comes from the customer's
    latest profile, even if it was saved after the score, and is null if there is no profile.
    """
    return with_current_birth_year(
        RISK_TOPIC.read(spark, data_dir), CHANGE_TOPIC.read(spark, data_dir)
    )


def with_birth_year_as_of_arrival(
    risk_messages: DataFrame, change_messages: DataFrame
) -> DataFrame:
    """As-of join each score to the latest profile at its arrival time, with nulls if unmatched."""
    scores = customer_scores(risk_messages)
    birth_years = customer_years(change_messages)
    return asof_join(
        scores, birth_years, "customer", "msg_ts", POSITION_COLUMNS
    ).select(
        *POSITION_COLUMNS,
        "customer",
        "score",
        "earlier.birthYear",
        col("earlier.msg_ts").alias("profile_ts"),
    )


def risk_join_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the point-in-time birth year to every score, for audits and leakage-free training data.

    Returns one row per risk message that has a customer. `birthYear` and `profile_ts` come from the
    latest profile that arrived at or before the message, and are null if there is none.
    """
    return with_birth_year_as_of_arrival(
        RISK_TOPIC.read(spark, data_dir), CHANGE_TOPIC.read(spark, data_dir)
    )


def with_next_score(
    activities: DataFrame, risk_readings: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Add the customer's first score within `max_delay` after each activity ends, or nulls."""
    activity_ends = activities.select(
        *POSITION_COLUMNS,
        "customer",
        timestamp_millis("stop_ms").alias("time"),
        (col("stop_ms") - col("start_ms")).alias("duration_ms"),
    )
    scores = risk_readings.select(
        *POSITION_COLUMNS, "customer", col("risk_time").alias("time"), "score"
    )
    ended_at = col("time")
    scored_at = col("later.time")
    is_within_delay = micros_between(ended_at, scored_at) <= to_micros(max_delay)
    return asof_join(
        activity_ends, scores, "customer", "time", POSITION_COLUMNS, "forward"
    ).select(
        *POSITION_COLUMNS,
        "customer",
        "duration_ms",
        when(is_within_delay, col("later.score")).alias("score"),
        when(is_within_delay, millis_between(ended_at, scored_at)).alias("delay_ms"),
    )


def activity_score_delay(
    spark: SparkSession, data_dir: str, minutes: int = 10
) -> DataFrame:
    """Check that each completed activity was followed by a score, and measure the delay.

    Returns one row per activity with its `duration_ms`. `score` and `delay_ms` come from the
    customer's first reading within `minutes` after the activity ends, or are null if there is none.
    """
    return with_next_score(
        parse_activities(CHANGE_TOPIC.read(spark, data_dir)),
        readings(RISK_TOPIC.read(spark, data_dir)),
        timedelta(minutes=minutes),
    )
