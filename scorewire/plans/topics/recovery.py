"""Merge and reconcile scores from the risk topic and the application logs.

A *score event* is a distinct combination of customer, event time and numeric score, regardless of
its formatting or how often it was sent or logged. An *observation* is one occurrence of a score
event in either source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from scorewire.functions.times import utc_date
from scorewire.records.logs import parse_logged_readings
from scorewire.records.risk import readings
from scorewire.sources.archive import APP_LOG, RISK_TOPIC
from scorewire.storage.outputs import VersionedTable

SCORE_EVENT_KEY = ("customer", "risk_time", "score")


def _to_observations(
    risk_readings: DataFrame, arrival_time_col: str, in_topic: bool
) -> DataFrame:
    return risk_readings.select(
        *SCORE_EVENT_KEY,
        lit(in_topic).alias("in_topic"),
        lit(not in_topic).alias("in_log"),
        col(arrival_time_col).alias("first_seen"),
    )


def extract_topic_observations(messages: DataFrame) -> DataFrame:
    """Return the topic's readings in the input schema of `combine_sightings`."""
    return _to_observations(readings(messages), "msg_ts", in_topic=True)


def extract_log_observations(log_lines: DataFrame) -> DataFrame:
    """Return the logged readings in the input schema of `combine_sightings`."""
    return _to_observations(
        parse_logged_readings(log_lines, "line_text"), "landed_at", in_topic=False
    )


def combine_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate observations to one row per score event, regardless of order or duplicates."""
    return sightings.groupBy(*SCORE_EVENT_KEY).agg(
        bool_or("in_topic").alias("in_topic"),
        bool_or("in_log").alias("in_log"),
        F.min("first_seen").alias("first_seen"),
    )


def open_score_events_table(
    spark: SparkSession, table_path: str | None = None
) -> VersionedTable:
    """Open the score events table, which accepts upserts from either source in any order."""
    return VersionedTable(spark, table_path, combine_sightings)


def read_scorings(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the score events table maintained by `risk_sources_merge`."""
    return open_score_events_table(spark, table_path).read()


def risk_sources_merge(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Build the complete score history, using the logs to fill in events missing from the topic.

    Returns one row per score event with the `in_topic` and `in_log` flags and `first_seen`, its
    earliest arrival time in either source. Merges are idempotent and order-independent.
    """
    return (
        open_score_events_table(spark, table_path)
        .merge(extract_topic_observations(RISK_TOPIC.read(spark, data_dir)))
        .merge(extract_log_observations(APP_LOG.read(spark, data_dir)))
        .read()
    )


def reconcile_topic_with_log(messages: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Count the score events in both sources, or in only one, per UTC event date."""
    in_topic = col("in_topic")
    in_log = col("in_log")
    return (
        combine_sightings(
            extract_topic_observations(messages).unionByName(
                extract_log_observations(log_lines)
            )
        )
        .groupBy(utc_date(col("risk_time")).alias("risk_day"))
        .agg(
            count_if(in_topic & in_log).alias("in_both"),
            count_if(~in_log).alias("topic_only"),
            count_if(~in_topic).alias("log_only"),
        )
    )


def log_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which scores were logged but never reached the topic.

    Returns one row per UTC event date with the score event counts `in_both`, `topic_only` and
    `log_only`.
    """
    return reconcile_topic_with_log(
        RISK_TOPIC.read(spark, data_dir), APP_LOG.read(spark, data_dir)
    )
