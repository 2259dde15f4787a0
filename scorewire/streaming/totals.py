"""Jobs that incrementally maintain a table with one row per birth year or per customer.

The table is the job's only state. Each micro-batch is aggregated by key and merged into it.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide
from pyspark.sql.streaming import StreamingQuery

from scorewire.functions.text import finite_number
from scorewire.operators.rows import drop_nulls, with_parsed_json
from scorewire.records.customers import customer_years
from scorewire.records.pairs import JoinSpread
from scorewire.records.risk import READING_ORDER, parse_on_time_readings
from scorewire.schemas import JOINED_RISK_SCHEMA
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER, Topic
from scorewire.storage.outputs import VersionedTable
from scorewire.streaming.joins import start_risk_join
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_merging

_YEAR_TOTALS_SCHEMA = (
    "birthYear string, records bigint, scored bigint, score_total double"
)
_CUSTOMER_RISK_SCHEMA = (
    "customer string, reading struct<risk_time: timestamp, score: double>, "
    "profile struct<birthYear: string>"
)


def _merge_year_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("records", "scored", "score_total")
    )
    return totals.groupBy("birthYear").agg(*sum_exprs)


def start_year_totals(
    published: DataFrame, table_path: str, run: RunOptions
) -> StreamingQuery:
    """Aggregate the risk join's stream of keyed JSON records into running totals per birth year."""
    parsed_df = with_parsed_json(published, "record", col("value"), JOINED_RISK_SCHEMA)
    increments_df = parsed_df.select(
        "record.birthYear",
        lit(1).alias("records"),
        finite_number(col("record.score")).alias("score_total"),
    ).withColumn("scored", col("score_total").isNotNull().cast("int"))
    table = VersionedTable(published.sparkSession, table_path, _merge_year_totals)
    return start_merging(drop_nulls(increments_df, "birthYear"), table, run)


def read_year_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the record count, numeric score count and mean score for each `birthYear` string."""
    totals_df = VersionedTable(spark, table_path, _merge_year_totals).read(
        _YEAR_TOTALS_SCHEMA
    )
    mean_score = try_divide("score_total", "scored").alias("mean_score")
    return totals_df.select("birthYear", "records", "scored", mean_score)


def stream_birth_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published join output for a live chart of risk by birth year.

    Returns one row per `birthYear` string: the number of published `records`, the number with a
    numeric score (`scored`), and the mean of those scores.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, CHANGE_TOPIC)
    table_path = replay.path("totals")
    totals_run = replace(replay.run, checkpoint=replay.path("totals-checkpoint"))
    replay.through(start_risk_join, replay.output, spread=JoinSpread())
    published_df = replay.output.follow(spark, replay.batch_bytes)
    start_year_totals(published_df, table_path, totals_run).awaitTermination()
    return read_year_totals(spark, table_path)


def _merge_latest_per_customer(updates: DataFrame) -> DataFrame:
    return updates.groupBy("customer").agg(
        F.max("reading").alias("reading"), F.max("profile").alias("profile")
    )


def start_customer_risk(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    table_path: str,
    run: RunOptions,
) -> StreamingQuery:
    """Upsert each customer's latest on-time reading and latest profile into a table.

    Both are stored with their ordering columns, so an older record never overwrites a newer one.
    """
    readings_df = parse_on_time_readings(risk_topic.stream(spark)).select(
        "customer", struct(*READING_ORDER, "score").alias("reading")
    )
    profiles_df = customer_years(change_topic.stream(spark)).select(
        "customer", struct(*ARRIVAL_ORDER, "birthYear").alias("profile")
    )
    updates_df = readings_df.unionByName(profiles_df, allowMissingColumns=True)
    return start_merging(
        updates_df, VersionedTable(spark, table_path, _merge_latest_per_customer), run
    )


def read_customer_risk(spark: SparkSession, table_path: str) -> DataFrame:
    """Return each customer's latest score and current birth year, with nulls where not yet known."""
    customers_df = VersionedTable(spark, table_path, _merge_latest_per_customer).read(
        _CUSTOMER_RISK_SCHEMA
    )
    return customers_df.select(
        "customer", "reading.score", "reading.risk_time", "profile.birthYear"
    )


def stream_customer_risk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each customer's current risk.

    Returns one row per customer seen on either topic: the `score` and `risk_time` of their latest
    on-time reading and the `birthYear` of their latest profile, each null until available.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, CHANGE_TOPIC)
    replay.through(start_customer_risk, replay.output.path)
    return read_customer_risk(spark, replay.output.path)
