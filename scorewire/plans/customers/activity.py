"""Customer step timing statistics and weekly retention cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    get,
    lag,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    transform,
    when,
    zeroifnull,
)

from scorewire.functions.times import utc_date, week_start
from scorewire.operators.percentiles import percentile, rank_values
from scorewire.records.changes import parse_step_timings
from scorewire.records.risk import readings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER
from scorewire.storage.scratch import materialize


def compute_step_statistics(timings: DataFrame) -> DataFrame:
    """Compute step duration statistics per customer, after deduplicating resent activities."""
    earliest_steps = F.min(struct(*ARRIVAL_ORDER, "steps"))["steps"].alias("steps")
    activities = materialize(
        timings.groupBy("customer", "startTime").agg(earliest_steps).drop("startTime")
    )

    steps = col("steps")
    deltas = transform(
        steps, lambda step, i: zeroifnull(F.abs(step - get(steps, i - 1)))
    )
    exploded_steps = activities.select(
        "customer", posexplode(arrays_zip(steps.alias("ms"), deltas.alias("change")))
    ).select("customer", (col("pos") == 0).alias("is_first"), "col.*")
    stats = exploded_steps.groupBy("customer").agg(
        count_if("is_first").alias("activities"),
        count("*").alias("steps"),
        avg("ms").alias("mean_ms"),
        stddev_pop("ms").alias("stddev_ms"),
        avg(when(~col("is_first"), col("change"))).alias("mean_change_ms"),
    )
    ranked = rank_values(exploded_steps, ["customer"], "ms")
    medians = ranked.groupBy("customer").agg(percentile("ms", 50).alias("median_ms"))
    return stats.join(medians, "customer").select(
        "customer",
        "activities",
        "steps",
        "mean_ms",
        "stddev_ms",
        "median_ms",
        "mean_change_ms",
    )


def activity_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's pace and variability from step timings that other jobs discard.

    Returns one row per customer with activities: counts of `activities` and `steps`, the mean,
    standard deviation and lower median of step duration in milliseconds, and the mean absolute
    change between consecutive steps.
    """
    return compute_step_statistics(
        parse_step_timings(CHANGE_TOPIC.read(spark, data_dir))
    )


def build_retention_cohorts(risk_readings: DataFrame) -> DataFrame:
    """Count `active` and `returned` customers per cohort week and week offset."""
    week = col("week")
    customer_window = Window.partitionBy("customer").orderBy("week")
    weekly_counts = materialize(
        risk_readings.select(
            "customer", week_start(utc_date(col("msg_ts"))).alias("week")
        )
        .distinct()
        .select(
            week,
            first(week).over(customer_window).alias("cohort_week"),
            (datediff(week, lag(week).over(customer_window)) > 7).alias("has_returned"),
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active"), count_if("has_returned").alias("returned"))
    )
    max_week_offset = (
        datediff(weekly_counts.agg(F.max(week)).scalar(), "cohort_week") / 7
    ).cast("int")
    week_spine = (
        weekly_counts.filter(week == col("cohort_week"))
        .select(
            "cohort_week",
            col("active").alias("cohort_size"),
            max_week_offset.alias("last_no"),
        )
        .withColumn("week_no", explode(sequence(lit(0), "last_no")))
        .withColumn("week", date_add("cohort_week", 7 * col("week_no")))
    )
    return (
        week_spine.join(weekly_counts, ["cohort_week", "week"], "left")
        .select("cohort_week", "week_no", "cohort_size", "active", "returned")
        .fillna(0)
        .withColumn("active_share", col("active") / col("cohort_size"))
    )


def customer_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each weekly cohort of new customers.

    Returns one row per `cohort_week` (the week customers were first scored) and offset `week_no`:
    the cohort size, the customers `active` that week, how many of those `returned` after at least
    one inactive week, and the `active_share`. Weeks with no active customers are included.
    """
    return build_retention_cohorts(readings(RISK_TOPIC.read(spark, data_dir)))
