"""Unsupervised account anomaly detection: shared logins, faulty devices and clock skew.

The baseline is estimated from the accounts themselves, without labels. Continuous metrics are
standardized with the median and interquartile range, which are robust to outliers. Fault counts
are compared with the baseline fault rate using binomial deviance residuals. Both yield z-scores,
so the highest one can be reported as the reason for a flag.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from scorewire.functions.times import micros_between, utc_date
from scorewire.records.changes import parse_profiles
from scorewire.records.risk import is_on_time, is_valid_reading, with_reading_columns
from scorewire.schemas import CONTACT_SCHEMA
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.storage.scratch import materialize

# Continuous metrics are fitted and scored only for accounts with at least this many readings.
_MIN_READINGS = 5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the scale estimate. Metrics are logarithms, so much smaller differences are negligible.
_MIN_SPREAD = 0.1
# Scores that vary by less than this are treated as constant.
_SCORE_RESOLUTION = 0.01
# One busy day is weak evidence, so the volume z-score is shrunk unless active days far exceed this.
_PRIOR_DAYS = 3


def build_account_features(risk_messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return one row per scored customer with the features used for anomaly detection."""
    parsed = with_reading_columns(risk_messages, col("msg_value"))
    parsed = parsed.filter(col("customer") != "")
    lag_seconds = micros_between(col("risk_time"), col("msg_ts")) / 1e6
    is_valid = is_valid_reading()
    reading_stats = parsed.groupBy("customer").agg(
        count("*").alias("messages"),
        count_if(is_valid).alias("readings"),
        count_if(is_valid & ~is_on_time()).alias("mistimed"),
        count_if(is_valid & (F.abs(lag_seconds) > 60)).alias("off_by_a_minute"),
        count_distinct(utc_date(col("msg_ts"))).alias("active_days"),
        stddev_samp(when(is_valid, col("score"))).alias("stddev_score"),
    )
    identity_stats = contacts.groupBy(col("email").alias("customer")).agg(
        count("*").alias("saves"),
        count_distinct(struct("birthDay", "phone")).alias("identities"),
    )
    return reading_stats.join(identity_stats, "customer", "left").fillna(
        0, ["saves", "identities"]
    )


def _excess_deviance_residual(faults: Column, trials: Column, rate: float) -> Column:
    """Return the binomial deviance residual if faults exceed the expected count, otherwise 0."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    deviance = 2 * (
        deviance_term(faults, trials * rate)
        + deviance_term(trials - faults, trials * (1 - rate))
    )
    return when(faults > trials * rate, sqrt(F.abs(deviance))).otherwise(0.0)


def _fit_z_scores(accounts: DataFrame) -> dict[str, Column]:
    """Fit baseline statistics and return a z-score expression for each anomaly reason."""
    messages = col("messages")
    readings = col("readings")
    has_enough_readings = readings >= _MIN_READINGS
    metrics = {
        "volume": when(has_enough_readings, log(messages / col("active_days"))),
        "spread": when(
            has_enough_readings, log(col("stddev_score") + _SCORE_RESOLUTION)
        ),
    }
    fault_counts = {
        "wrong_clock": (col("mistimed"), readings),
        "lagging_clock": (col("off_by_a_minute") - col("mistimed"), readings),
        "garbled_messages": (messages - readings, messages),
        "changing_identity": tuple(
            greatest(col(name) - 1, lit(0)) for name in ("identities", "saves")
        ),
    }
    baseline = accounts.agg(
        *(
            percentile_approx(metric, [0.25, 0.5, 0.75]).alias(name)
            for name, metric in metrics.items()
        ),
        # Weight accounts equally, so that one high-volume account cannot skew the baseline rate.
        *(
            ((zeroifnull(F.sum(fault_rate)) + 0.5) / (count(fault_rate) + 1)).alias(
                name
            )
            for name, fault_rate in (
                (name, try_divide(*counts)) for name, counts in fault_counts.items()
            )
        ),
    ).first()

    def robust_z_score(name: str) -> Column:
        q1, median, q3 = baseline[name] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)
        return zeroifnull((metrics[name] - median) / scale)

    active_days = col("active_days")
    return {
        "shared_login": robust_z_score("volume")
        * sqrt(active_days / (active_days + _PRIOR_DAYS)),
        "erratic_scores": robust_z_score("spread"),
        "stuck_scores": -robust_z_score("spread"),
        **{
            name: _excess_deviance_residual(*counts, baseline[name])
            for name, counts in fault_counts.items()
        },
    }


def flag_accounts(accounts: DataFrame, threshold: float) -> DataFrame:
    """Add each account's highest z-score, whether it exceeds `threshold`, and the reason if so."""
    accounts = materialize(accounts)
    signals = (
        struct(z_score.alias("z_score"), lit(reason).alias("reason"))
        for reason, z_score in _fit_z_scores(accounts).items()
    )
    is_anomaly = col("strongest.z_score") > threshold
    return accounts.withColumn("strongest", greatest(*signals)).select(
        "customer",
        col("strongest.z_score").alias("anomaly_score"),
        is_anomaly.alias("is_anomaly"),
        when(is_anomaly, col("strongest.reason")).alias("reason"),
        *accounts.drop("customer").columns,
    )


def risk_anomaly_model(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Flag accounts whose scores are unlikely to reflect one person's actual risk.

    Returns one row per scored customer with the `anomaly_score`, whether it exceeds `threshold`,
    the `reason` if so, and the underlying counts.
    """
    contacts = parse_profiles(CHANGE_TOPIC.read(spark, data_dir), CONTACT_SCHEMA)
    return flag_accounts(
        build_account_features(RISK_TOPIC.read(spark, data_dir), contacts), threshold
    )
