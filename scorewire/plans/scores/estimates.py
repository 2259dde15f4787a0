"""Approximate aggregates from fixed-size sketches, for monitoring with a single scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from scorewire.functions.times import utc_date, week_start
from scorewire.operators.sketches import estimate_frequent_values, merge_bucket
from scorewire.records.customers import customer_years
from scorewire.records.risk import customer_scores, readings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.storage.outputs import write_table

QUANTILE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)

# Sketches with 2 ** 14 slots estimate distinct counts with a standard error of about 0.8%.
_SKETCH_BITS = 14
# The rank error of a quantile is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2_000


def _hash_customer() -> Column:
    """Hash `customer` so that the empty string, a valid ID that sketches ignore, is counted."""
    return xxhash64("customer")


def build_daily_customer_sketches(scores: DataFrame) -> DataFrame:
    """Compute the exact `messages` count and an HLL `sketch` of customers per UTC arrival `day`."""
    return scores.groupBy(utc_date(col("msg_ts")).alias("day")).agg(
        count("*").alias("messages"),
        hll_sketch_agg(_hash_customer(), _SKETCH_BITS).alias("sketch"),
    )


def estimate_active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly and total message counts and customer estimates."""
    day = col("day")
    period_start_by_grain = map_from_arrays(
        lit(["day", "week", "all"]), array(day, week_start(day), lit(None))
    )
    return (
        daily_sketches.select(
            "*", explode(period_start_by_grain).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Estimate active customers per period without rescanning the messages.

    Writes one fixed-size sketch per arrival day and computes the result from the stored sketches.
    Returns one row per day, one per week and one for 'all', with the exact `messages` count and the
    estimated distinct `customers`.
    """
    sketches = build_daily_customer_sketches(
        customer_scores(RISK_TOPIC.read(spark, data_dir))
    )
    return estimate_active_customers(write_table(sketches, table_path))


def estimate_daily_score_quantiles(risk_readings: DataFrame) -> DataFrame:
    """Compute approximate score percentiles per UTC arrival day, each an observed score."""
    fractions = [percent / 100 for percent in QUANTILE_PERCENTS]
    daily_quantiles = risk_readings.groupBy(
        utc_date(col("msg_ts")).alias("arrival_day")
    ).agg(
        count("*").alias("readings"),
        percentile_approx("score", fractions, _QUANTILE_ACCURACY).alias("scores"),
    )
    score_by_percent = map_from_arrays(lit(list(QUANTILE_PERCENTS)), "scores")
    return daily_quantiles.select(
        "*", explode(score_by_percent).alias("pct", "score")
    ).select("arrival_day", "pct", "readings", "score")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily score quantiles in a single scan, for drift monitoring.

    Returns one row per UTC arrival day and `pct`, with the day's exact `readings` count and a
    `score` whose rank is within 0.05% of that percentile.
    """
    return estimate_daily_score_quantiles(readings(RISK_TOPIC.read(spark, data_dir)))


def find_heavy_hitters(scores: DataFrame, share: float) -> DataFrame:
    """Return all customers with more than `share` of the messages and none below `share / 2`.

    The cutoff is midway between the two bounds, so the margin on each side exceeds the sketch's
    maximum error.
    """
    if share < 0.004:
        raise ValueError("the sketch cannot tell shares below 0.4% apart reliably")
    return (
        estimate_frequent_values(scores, col("customer"), count=int(2 / share))
        .filter(col("estimate") > 0.75 * share * col("total"))
        .toDF("customer", "messages", "total")
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the customers that account for a large share of risk messages.

    Returns one row per heavy hitter with the estimated `messages` count and the exact `total`.
    Customers above `share` of the total are always included, and those below `share / 2` never are.
    """
    return find_heavy_hitters(customer_scores(RISK_TOPIC.read(spark, data_dir)), share)


def estimate_customer_overlap(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate distinct customers in each input, their union and their intersection, as one row."""
    hashed_inputs = [
        df.select(_hash_customer().alias(name))
        for name, df in {"scored": scores, "profiled": profiles}.items()
    ]
    hashes = hashed_inputs[0].unionByName(hashed_inputs[1], allowMissingColumns=True)
    sketches = (
        hashes.groupBy(merge_bucket())
        .agg(
            *(
                theta_sketch_agg(name, _SKETCH_BITS).alias(name)
                for name in hashes.columns
            )
        )
        .agg(
            *(
                theta_union_agg(name, _SKETCH_BITS).alias(name)
                for name in hashes.columns
            )
        )
    )
    estimate = theta_sketch_estimate
    return sketches.select(
        estimate("scored").alias("scored"),
        estimate("profiled").alias("profiled"),
        estimate(theta_union("scored", "profiled", _SKETCH_BITS)).alias("in_either"),
        estimate(theta_intersection("scored", "profiled")).alias("in_both"),
    )


def approx_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many scored customers have a profile, without running the risk join.

    Returns one row with the estimated distinct customer counts `scored`, `profiled`, `in_either`
    and `in_both`.
    """
    return estimate_customer_overlap(
        customer_scores(RISK_TOPIC.read(spark, data_dir)),
        customer_years(CHANGE_TOPIC.read(spark, data_dir)),
    )
