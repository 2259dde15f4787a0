"""Predict which customers are about to drop out (stop receiving scores)."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    exp,
    floor,
    lit,
    log,
    log1p,
    when,
)

from scorewire.models.backtest import (
    DEFAULT_CUTOFF,
    HORIZON_DAYS,
    days_since_cutoff,
    is_training_view,
    with_backtest_views,
)
from scorewire.records.risk import readings
from scorewire.sources.archive import RISK_TOPIC
from scorewire.storage.scratch import materialize


def _summarize_attendance(risk_readings: DataFrame, cut: datetime) -> DataFrame:
    """Aggregate past activity per customer and view, with `dropped` as the next-horizon label."""
    arrival = days_since_cutoff(cut)
    daily_activity = risk_readings.groupBy("customer", floor(arrival).alias("day")).agg(
        F.max(arrival).alias("last_arrival")
    )
    day, as_of = col("day"), col("as_of")
    is_past = day < as_of
    return (
        with_backtest_views(daily_activity)
        .groupBy("customer", "as_of")
        .agg(
            count_if(is_past).alias("active_days"),
            (as_of - F.min(day)).alias("known_days"),
            (as_of - F.max(when(is_past, col("last_arrival")))).alias("quiet_days"),
            (~bool_or(~is_past & (day < as_of + HORIZON_DAYS))).alias("dropped"),
        )
        .filter(col("active_days") > 0)
    )


def _build_features() -> list[Column]:
    """Build the features: inactivity duration, visit rate and estimated missed visits.

    Using rates rather than counts keeps the two views comparable, although one has more history.
    """
    active = col("active_days")
    tenure = col("known_days")
    inactive = col("quiet_days")
    visit_rate = active / (tenure - inactive + HORIZON_DAYS / 2)
    return [inactive / HORIZON_DAYS, log(visit_rate), log1p(inactive * visit_rate)]


def _fit_dropout_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    The fit needs at least one example of each class. Otherwise, fall back to a heuristic in which
    the probability rises with inactivity and reaches 0.5 after one horizon.
    """
    if not all(training_df.agg(count_if("dropped"), count_if(~col("dropped"))).first()):
        return col("quiet_days") / (col("quiet_days") + HORIZON_DAYS)
    features = _build_features()
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(
        training_df.select(
            array_to_vector(array(*features)).alias("features"),
            col("dropped").cast("double").alias("label"),
        )
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_dropout_probabilities(risk_readings: DataFrame, cut: datetime) -> DataFrame:
    """Predict the `probability` of no reading in the horizon per customer scored before the cutoff.

    `dropped` is the actual outcome. It is included for evaluation and is not used in training.
    """
    views = materialize(_summarize_attendance(risk_readings, cut))
    probability = _fit_dropout_model(views.filter(is_training_view()))
    return views.filter(~is_training_view()).select(
        "customer", "dropped", probability.alias("probability")
    )


def customer_dropout_model(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate each customer's dropout risk so that at-risk customers can be contacted in time.

    Returns one row per customer scored before `cut`, with the `probability` of no reading in the
    next two weeks, trained only on earlier messages, and the actual outcome as `dropped`.
    """
    return predict_dropout_probabilities(
        readings(RISK_TOPIC.read(spark, data_dir)), cut
    )
