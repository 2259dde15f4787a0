"""Per-customer score history. The transformations take the output of `records.risk.readings`."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    regr_slope,
    struct,
    unix_micros,
    when,
)

from scorewire.functions.times import DAY, to_micros, utc_date
from scorewire.operators.smoothing import exponential_mean, trailing_mean
from scorewire.operators.timeline import Lag, RunningTotal, Total, scan_in_order
from scorewire.records.risk import READING_ORDER, parse_on_time_readings, readings
from scorewire.sources.archive import RISK_TOPIC
from scorewire.sources.topics import POSITION_COLUMNS


def _select_history_columns(risk_readings: DataFrame) -> DataFrame:
    return risk_readings.select(*POSITION_COLUMNS, "customer", "risk_time", "score")


def summarize_customers(risk_readings: DataFrame) -> DataFrame:
    """Compute activity counts, first and last readings, and score statistics per customer."""
    reading = struct(*READING_ORDER, "score")
    first, last = F.min(reading), F.max(reading)
    return risk_readings.groupBy("customer").agg(
        count("*").alias("readings"),
        count_distinct(utc_date(col("risk_time"))).alias("active_days"),
        first["risk_time"].alias("first_time"),
        last["risk_time"].alias("last_time"),
        first["score"].alias("first_score"),
        last["score"].alias("last_score"),
        avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's risk history as an overview for care teams.

    Returns one row per customer with the `readings` and `active_days` counts, the timestamp and
    score of the first and last readings, and the mean, minimum and maximum score.
    """
    return summarize_customers(readings(RISK_TOPIC.read(spark, data_dir)))


def risk_moving_average(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute a per-customer moving average to distinguish brief spikes from sustained changes.

    Returns one row per reading with the count and mean of the customer's readings in the trailing
    window of `days` days, up to and including its event time.
    """
    history = _select_history_columns(readings(RISK_TOPIC.read(spark, data_dir)))
    count_col = f"readings_{days}d"
    mean_col = f"mean_{days}d"
    averaged = trailing_mean(
        history,
        "customer",
        "risk_time",
        "score",
        timedelta(days=days),
        count_col,
        mean_col,
        POSITION_COLUMNS,
    )
    return averaged.select(*history.columns, count_col, mean_col)


def risk_smoothed_score(
    spark: SparkSession, data_dir: str, weight: float = 0.2
) -> DataFrame:
    """Smooth each customer's scores with an exponential moving average.

    Returns one row per reading. `smoothed` is initialized to the customer's first score and updated
    with smoothing factor `weight` at each reading, regardless of the time between readings.
    """
    history = _select_history_columns(readings(RISK_TOPIC.read(spark, data_dir)))
    smoothed = exponential_mean(
        history,
        "customer",
        READING_ORDER,
        "score",
        weight,
        "smoothed",
        POSITION_COLUMNS,
    )
    return smoothed.drop("risk_time")


def find_score_jumps(risk_readings: DataFrame, threshold: float) -> DataFrame:
    """Return readings that differ from the customer's previous score by at least `threshold`."""
    score_deltas = scan_in_order(
        _select_history_columns(risk_readings),
        ["customer"],
        READING_ORDER,
        row_id=POSITION_COLUMNS,
        previous_time=Lag(col("risk_time")),
        previous_score=Lag(col("score")),
    ).withColumn("delta", col("score") - col("previous_score"))
    return score_deltas.filter(F.abs("delta") >= threshold)


def risk_score_jumps(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Find abrupt changes in a customer's score, which suggest an incident or a faulty device.

    Returns one row per reading that differs from the previous one by at least `threshold`, with the
    previous reading's timestamp and score and the signed `delta`.
    """
    return find_score_jumps(readings(RISK_TOPIC.read(spark, data_dir)), threshold)


def find_negative_streaks(risk_readings: DataFrame, min_readings: int) -> DataFrame:
    """Return each customer's streaks of at least `min_readings` consecutive negative scores.

    Uses gaps and islands: the running count of non-negative scores is constant within a streak and
    serves as its grouping key. A streak is `ongoing` if that count equals the customer's total
    number of non-negative scores.
    """
    non_negative_flag = (col("score") >= 0).cast("int")
    with_counts = scan_in_order(
        _select_history_columns(risk_readings),
        ["customer"],
        READING_ORDER,
        row_id=POSITION_COLUMNS,
        recoveries=RunningTotal(non_negative_flag),
        all_recoveries=Total(non_negative_flag),
    )
    streaks = (
        with_counts.filter(col("score") < 0)
        .groupBy("customer", "recoveries")
        .agg(
            F.min("risk_time").alias("start_time"),
            F.max("risk_time").alias("end_time"),
            count("*").alias("readings"),
            F.min("score").alias("min_score"),
            (F.max("all_recoveries") == col("recoveries")).alias("ongoing"),
        )
        .filter(col("readings") >= min_readings)
    )
    numbered_streaks = scan_in_order(
        streaks, ["customer"], ["recoveries"], streak_no=RunningTotal(lit(1))
    )
    return numbered_streaks.select(
        "customer",
        "streak_no",
        "start_time",
        "end_time",
        "readings",
        "min_score",
        "ongoing",
    )


def risk_negative_streaks(
    spark: SparkSession, data_dir: str, min_readings: int = 5
) -> DataFrame:
    """Find streaks of consecutive negative scores for each customer.

    Returns one row per streak of at least `min_readings` readings, numbered per customer, with its
    start and end times, length, minimum score and `ongoing` flag.
    """
    return find_negative_streaks(
        readings(RISK_TOPIC.read(spark, data_dir)), min_readings
    )


def compute_customer_trends(risk_readings: DataFrame, min_days: int) -> DataFrame:
    """Fit a least-squares score trend for each customer active on at least `min_days` UTC dates."""
    epoch_days = unix_micros("risk_time") / to_micros(DAY)
    is_constant = F.min("score") == F.max("score")
    return (
        risk_readings.groupBy("customer")
        .agg(
            count_distinct(utc_date(col("risk_time"))).alias("days"),
            count("*").alias("readings"),
            avg("score").alias("mean_score"),
            when(is_constant, 0.0)
            .otherwise(regr_slope("score", epoch_days))
            .alias("slope_per_day"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def risk_trend_per_customer(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Compute each customer's linear score trend to detect gradual changes in risk.

    Returns one row per customer with on-time readings on at least `min_days` UTC dates, with the
    reading count, mean score and least-squares `slope_per_day` of score over time.
    """
    return compute_customer_trends(
        parse_on_time_readings(RISK_TOPIC.read(spark, data_dir)), min_days
    )
