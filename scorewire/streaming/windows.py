"""Score aggregates per event-time window. A window is written as soon as it has a reading."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from scorewire.functions.text import birth_year, floor_to_decade
from scorewire.functions.times import interval, period_start
from scorewire.operators.joins import PersistedLookup
from scorewire.records.customers import get_exported_birth_years
from scorewire.records.risk import is_on_time, parse_on_time_readings, readings
from scorewire.sources.archive import CUSTOMER_EXPORT, RISK_TOPIC
from scorewire.sources.topics import POSITION_COLUMNS, Topic
from scorewire.storage.outputs import BatchFolder, VersionedTable
from scorewire.storage.scratch import materialize
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_foreach_batch

_DECADE_WINDOW_SCHEMA = (
    "window_start timestamp, birth_decade int, readings bigint, score_total double"
)
_HOURLY_SCHEMA = "hour_start timestamp, readings bigint, score_total double, min_score double, max_score double"


def _merge_hourly_aggregates(hours: DataFrame, *kept_apart: str) -> DataFrame:
    return hours.groupBy("hour_start", *kept_apart).agg(
        F.sum("readings").alias("readings"),
        F.sum("score_total").alias("score_total"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    )


def start_hourly(
    spark: SparkSession,
    risk_topic: Topic,
    table_path: str,
    run: RunOptions,
    set_aside_folder: str,
) -> StreamingQuery:
    """Aggregate on-time readings by UTC hour and append all other readings to a side output.

    Both outputs share one read of the topic. State lives in the output table with no watermark, so
    every reading reaches exactly one output even if a partition lags far behind the others.
    """
    hourly_table = VersionedTable(spark, table_path, _merge_hourly_aggregates)
    side_output = BatchFolder(spark, set_aside_folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = materialize(_merge_hourly_aggregates(batch_df, "mistimed"))
        side_output.append(
            aggregated_df.filter(isnotnull("mistimed")).select("mistimed.*"), batch_id
        )
        hourly_table.merge(
            aggregated_df.filter(isnull("mistimed")).drop("mistimed"), batch_id
        )

    classified_df = readings(risk_topic.stream(spark)).select(
        period_start(col("risk_time"), timedelta(hours=1)).alias("hour_start"),
        lit(1).alias("readings"),
        *(
            col("score").alias(name)
            for name in ("score_total", "min_score", "max_score")
        ),
        when(~is_on_time(), struct("*")).alias("mistimed"),
    )
    return start_foreach_batch(classified_df, process_batch, run)


def read_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the current count, mean, minimum and maximum of on-time scores per hour."""
    hourly_df = VersionedTable(spark, table_path, _merge_hourly_aggregates).read(
        _HOURLY_SCHEMA
    )
    mean_score = (col("score_total") / col("readings")).alias("mean_score")
    return hourly_df.select(
        "hour_start", "readings", mean_score, "min_score", "max_score"
    )


def stream_risk_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly score statistics, excluding readings affected by device clock skew.

    Returns one row per UTC hour with the count, mean, minimum and maximum of its on-time readings.
    All other readings go to a side output.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC)
    replay.through(
        start_hourly, replay.output.path, set_aside_folder=replay.path("set-aside")
    )
    return read_hourly(spark, replay.output.path)


def _merge_window_aggregates(windows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("readings", "score_total"))
    return windows.groupBy("window_start", "birth_decade").agg(*sums)


def start_decade_windows(
    spark: SparkSession,
    risk_topic: Topic,
    table_path: str,
    run: RunOptions,
    export: DataFrame,
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=6),
) -> StreamingQuery:
    """Aggregate on-time readings by sliding window and birth decade from the customer export.

    State lives in the output table with no watermark, so no reading is dropped as late data.
    """
    birth_decade = floor_to_decade(birth_year(col("birthYear"))).alias("birth_decade")
    decades_df = get_exported_birth_years(export).select("customer", birth_decade)
    decade_lookup = PersistedLookup(decades_df, ["customer"], run.partitions)
    window_table = VersionedTable(spark, table_path, _merge_window_aggregates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = decade_lookup.join(batch_df, POSITION_COLUMNS, "left").select(
            window("risk_time", interval(length), interval(slide))["start"].alias(
                "window_start"
            ),
            "birth_decade",
            lit(1).alias("readings"),
            col("score").alias("score_total"),
        )
        window_table.merge(windowed_df, batch_id)

    return start_foreach_batch(
        parse_on_time_readings(risk_topic.stream(spark)), process_batch, run
    )


def read_decade_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the current reading count and mean score per window and birth decade."""
    windows_df = VersionedTable(spark, table_path, _merge_window_aggregates).read(
        _DECADE_WINDOW_SCHEMA
    )
    mean_score = (col("score_total") / col("readings")).alias("mean_score")
    return windows_df.select("window_start", "birth_decade", "readings", mean_score)


def stream_birth_decade_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk statistics per birth decade over a 24-hour window that slides every six hours.

    Returns one row per window and `birth_decade` (from the customer export, null if unknown), with
    the count and mean of its on-time readings.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC)
    export = CUSTOMER_EXPORT.read(spark, data_dir)
    replay.through(start_decade_windows, replay.output.path, export=export)
    return read_decade_windows(spark, replay.output.path)
