"""Risk score analysis by birth-year cohort.

The transformations take the outputs of `records.risk.readings` and
`records.customers.get_latest_birth_years`. Birth years have four digits, so a table with one row
per year has at most 10,001 rows, including the null year, and is safe to broadcast.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    explode,
    get,
    greatest,
    grouping,
    grouping_id,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from scorewire.functions.text import floor_to_decade
from scorewire.functions.times import utc_date, week_start
from scorewire.operators.joins import lookup_join
from scorewire.operators.percentiles import percentile, rank_values
from scorewire.operators.rows import top_n_per_group, last_per_key
from scorewire.records.customers import get_latest_birth_years
from scorewire.records.risk import READING_ORDER, readings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import POSITION_COLUMNS
from scorewire.storage.scratch import materialize

PERCENTILES = (5, 25, 50, 75, 95)
REFERENCE_YEAR = 1950


def _load_readings_and_birth_years(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        readings(RISK_TOPIC.read(spark, data_dir)),
        get_latest_birth_years(CHANGE_TOPIC.read(spark, data_dir)),
    )


def _materialize_cohort_readings(
    risk_readings: DataFrame, birth_years: DataFrame
) -> DataFrame:
    """Materialize the readings with a known birth year, since callers scan them twice."""
    joined = lookup_join(risk_readings, birth_years, ["customer"], POSITION_COLUMNS)
    return materialize(
        joined.select(*POSITION_COLUMNS, "customer", "birth_year", "score")
    )


def summarize_cohorts(risk_readings: DataFrame, birth_years: DataFrame) -> DataFrame:
    """Compute score statistics per birth year, treating unknown years as a separate group.

    Readings are pre-aggregated per customer before the join. Cohort variance is the sum of the
    within-customer and between-customer components, which avoids subtracting large sums.
    """
    customer_stats = materialize(
        risk_readings.groupBy("customer")
        .agg(
            F.count("*").alias("n"),
            avg("score").alias("mean"),
            var_pop("score").alias("variance"),
            F.min("score").alias("low"),
            F.max("score").alias("high"),
        )
        .join(birth_years, "customer", "left")
        .drop("customer")
    )
    n, mean = col("n"), col("mean")
    cohort_means = customer_stats.groupBy(col("birth_year").alias("cohort")).agg(
        (F.sum(n * mean) / F.sum(n)).alias("cohort_mean")
    )
    sum_of_squares = F.sum(n * (col("variance") + (mean - col("cohort_mean")) ** 2))
    return (
        customer_stats.join(
            broadcast(cohort_means), col("birth_year").eqNullSafe(col("cohort"))
        )
        .groupBy("birth_year")
        .agg(
            F.count("*").alias("customers"),
            F.sum(n).alias("readings"),
            F.max("cohort_mean").alias("mean_score"),
            sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev_score"),
            F.min("low").alias("min_score"),
            F.max("high").alias("max_score"),
            avg(mean).alias("mean_of_customers"),
        )
    )


def risk_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk scores by birth year.

    Returns one row per `birth_year` (null if unknown) with customer and reading counts and the
    mean, sample standard deviation, minimum and maximum score. `mean_of_customers` weights all
    customers equally, so high-volume accounts do not dominate.
    """
    return summarize_cohorts(*_load_readings_and_birth_years(spark, data_dir))


def compute_cohort_rollup(
    risk_readings: DataFrame, birth_years: DataFrame
) -> DataFrame:
    """Compute reading counts and exact customer counts over a cube of birth decade and week.

    A customer belongs to one decade but can be active in many weeks. Totals across weeks count each
    customer only in their first week, which makes the distinct counts additive and lets the cube
    run on a small pre-aggregated table.
    """
    customer_weeks = risk_readings.groupBy(
        "customer", week_start(utc_date(col("risk_time"))).alias("week_start")
    ).agg(
        F.count("*").alias("readings"),
        count_if(col("score") < 0).alias("negative"),
        F.sum("score").alias("score_total"),
    )
    decade_week_stats = (
        customer_weeks.withColumn(
            "first_week", F.min("week_start").over(Window.partitionBy("customer"))
        )
        .join(birth_years, "customer", "left")
        .groupBy(floor_to_decade(col("birth_year")).alias("birth_decade"), "week_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings", "negative", "score_total")
            ),
            F.count("*").alias("active"),
            count_if(col("week_start") == col("first_week")).alias("new"),
        )
    )
    grains = lit(["decade_week", "decade", "week", "all"])
    is_weekly = grouping("week_start") == 0
    rolled_up = decade_week_stats.cube("birth_decade", "week_start").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        F.sum("readings").alias("readings"),
        when(is_weekly, F.sum("active")).otherwise(F.sum("new")).alias("customers"),
        F.sum("negative").alias("negative"),
        (F.sum("score_total") / F.sum("readings")).alias("mean_score"),
    )
    return rolled_up.select(
        "grain",
        "birth_decade",
        "week_start",
        "readings",
        "customers",
        "negative",
        "mean_score",
    )


def risk_cohort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk by birth decade and week, with subtotals, for use in a pivot table.

    Returns one row per group at each `grain` ('decade_week', 'decade', 'week' and 'all') with the
    reading count, exact distinct customer count, `negative` score count and mean score. Weeks start
    on Monday in UTC.
    """
    return compute_cohort_rollup(*_load_readings_and_birth_years(spark, data_dir))


def compute_cohort_percentiles(
    risk_readings: DataFrame, birth_years: DataFrame
) -> DataFrame:
    """Compute exact, uninterpolated score percentiles per birth year, including the null year."""
    scores = lookup_join(
        risk_readings, birth_years, ["customer"], POSITION_COLUMNS, "left"
    )
    return (
        rank_values(scores, ["birth_year"], "score")
        .groupBy("birth_year")
        .agg(
            F.sum("copies").alias("readings"),
            *(
                percentile("score", percent).alias(f"p{percent:02d}")
                for percent in PERCENTILES
            ),
        )
    )


def risk_cohort_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score percentiles per birth year as a baseline for comparing customers.

    Returns one row per `birth_year` (null if unknown) with the reading count and exact percentiles
    `p05` to `p95`. Each percentile is an observed score, with no interpolation.
    """
    return compute_cohort_percentiles(*_load_readings_and_birth_years(spark, data_dir))


def find_cohort_extremes(
    risk_readings: DataFrame, birth_years: DataFrame, count: int
) -> DataFrame:
    """Return the top and bottom `count` customers per birth year, ranked by latest score."""
    scores = risk_readings.select(
        "customer", *READING_ORDER, col("score").alias("latest_score")
    )
    candidates = (
        last_per_key(scores, ["customer"], READING_ORDER)
        .join(birth_years, "customer")
        .withColumn("list_name", explode(lit(["highest", "lowest"])))
    )
    sign = when(col("list_name") == "highest", -1).otherwise(1)
    order_by = [sign * col("latest_score"), "customer"]
    ranked = top_n_per_group(
        candidates, ["birth_year", "list_name"], order_by, count, "rank_no"
    )
    return ranked.select(
        "birth_year", "list_name", "rank_no", "customer", "latest_score"
    )


def risk_top_customers(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the customers with the highest and lowest latest scores in each birth year.

    Returns a 'highest' and a 'lowest' list per known birth year, each with up to `count` customers
    numbered by `rank_no`. Ties are broken by email in ascending order.
    """
    return find_cohort_extremes(*_load_readings_and_birth_years(spark, data_dir), count)


def find_cohort_outliers(
    risk_readings: DataFrame, birth_years: DataFrame, limit: float
) -> DataFrame:
    """Return readings more than `limit` sample standard deviations from their cohort mean."""
    cohort_readings = _materialize_cohort_readings(risk_readings, birth_years)
    cohort_stats = cohort_readings.groupBy("birth_year").agg(
        avg("score").alias("mean"),
        when(F.min("score") < F.max("score"), stddev_samp("score")).alias("spread"),
    )
    z_score = try_divide(col("score") - col("mean"), col("spread"))
    return (
        cohort_readings.join(broadcast(cohort_stats), "birth_year")
        .select(*cohort_readings.columns, z_score.alias("z_score"))
        .filter(F.abs("z_score") > limit)
    )


def risk_cohort_outliers(
    spark: SparkSession, data_dir: str, limit: float = 3.0
) -> DataFrame:
    """Find scores that are outliers for the customer's birth year.

    Returns one row per reading whose absolute `z_score`, relative to all readings for that birth
    year, exceeds `limit`.
    """
    return find_cohort_outliers(*_load_readings_and_birth_years(spark, data_dir), limit)


def sample_cohorts(
    risk_readings: DataFrame, birth_years: DataFrame, count: int, seed: int
) -> DataFrame:
    """Sample up to `count` readings per birth year and add each row's sampling `weight`.

    Readings are selected in order of a seeded hash of their topic position. The sample is uniform
    and deterministic for a given input and seed, regardless of row order or partitioning.
    """
    cohort_readings = _materialize_cohort_readings(risk_readings, birth_years)
    weights = cohort_readings.groupBy("birth_year").agg(
        greatest(F.count("*") / count, lit(1.0)).alias("weight")
    )
    order_by = [xxhash64(lit(seed), *POSITION_COLUMNS), *POSITION_COLUMNS]
    return (
        top_n_per_group(cohort_readings, ["birth_year"], order_by, count, "draw_no")
        .join(broadcast(weights), "birth_year")
        .select(
            "birth_year", "draw_no", *POSITION_COLUMNS, "customer", "score", "weight"
        )
    )


def risk_stratified_sample(
    spark: SparkSession, data_dir: str, count: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample that is small enough to plot and still covers rare birth years.

    Returns up to `count` readings per known birth year, deterministic for a given input and `seed`.
    `weight` is the number of readings that each sampled row represents.
    """
    return sample_cohorts(*_load_readings_and_birth_years(spark, data_dir), count, seed)


def fit_age_regression(risk_readings: DataFrame, birth_years: DataFrame) -> DataFrame:
    """Fit a least-squares regression of mean score on birth year, with one point per customer."""
    # Averaging identical scores can introduce floating-point error that would look like variance.
    mean = when(F.min("score") == F.max("score"), F.min("score")).otherwise(
        avg("score")
    )
    customer_means = (
        risk_readings.groupBy("customer")
        .agg(mean.alias("mean"))
        .join(birth_years, "customer")
    )
    x = col("birth_year") - REFERENCE_YEAR
    y = col("mean")
    has_multiple_years = F.min(x) < F.max(x)
    return customer_means.agg(
        F.count("*").alias("customers"),
        when(has_multiple_years, regr_slope(y, x)).alias("slope"),
        when(has_multiple_years, regr_intercept(y, x)).alias(
            f"score_at_{REFERENCE_YEAR}"
        ),
        when(has_multiple_years & (F.min(y) < F.max(y)), regr_r2(y, x)).alias(
            "r_squared"
        ),
    )


def risk_age_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the linear relationship between birth year and each customer's mean score.

    Returns one row with the number of `customers` with a known birth year, the `slope`, the fitted
    score at 1950 and `r_squared`. The regression outputs are null if there are fewer than two
    distinct birth years.
    """
    return fit_age_regression(*_load_readings_and_birth_years(spark, data_dir))
