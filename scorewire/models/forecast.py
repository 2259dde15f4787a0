"""Forecast each customer's future scores.

The forecast is the customer's mean plus two adjustments: shrinkage towards the baseline for their
birth year, which is stronger for customers with fewer readings, and a shift towards their recent
scores. The adjustment weights are fitted on the horizon before the cutoff.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    when,
    zeroifnull,
)

from scorewire.models.backtest import (
    DEFAULT_CUTOFF,
    days_since_cutoff,
    is_training_view,
    with_backtest_views,
)
from scorewire.operators.joins import lookup_join
from scorewire.records.customers import MAX_AGE_YEARS, get_latest_birth_years
from scorewire.records.risk import readings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import POSITION_COLUMNS
from scorewire.storage.scratch import materialize

_HALF_LIFE_DAYS = 7

# Each adjustment has a prior weight of 0.5, which counts about as much as a few customers' data.
_PRIOR_WEIGHT, _PRIOR_STRENGTH = 0.5, 10.0


def _compute_score_levels(past_readings: DataFrame, cut: datetime) -> DataFrame:
    """Compute the past mean, recency-weighted sums and subsequent mean per customer and view."""
    age_days = col("as_of") - days_since_cutoff(cut)
    score = col("score")
    is_past = age_days > 0
    recency_weight = when(is_past, F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    return (
        with_backtest_views(past_readings)
        .groupBy("customer", "as_of")
        .agg(
            count_if(is_past).alias("readings"),
            avg(when(is_past, score)).alias("mean"),
            F.sum(recency_weight).alias("recent_readings"),
            F.sum(recency_weight * score).alias("recent_total"),
            count_if(~is_past).alias("next_readings"),
            avg(when(~is_past, score)).alias("next_mean"),
        )
    )


def _is_training_example() -> Column:
    return is_training_view() & (col("readings") > 0) & (col("next_readings") > 0)


def _fit_weights(views: DataFrame, adjustments: list[Column]) -> list[float]:
    """Fit the adjustment weights that predict the change from a customer's past to next mean.

    Uses ridge regression towards the prior weights, which is defined for any number of examples
    and returns the prior weights if there are none.
    """
    # Log-scale the sample weight so that a few very active accounts do not dominate the fit.
    weight = log1p("next_readings")
    target = col("next_mean") - col("mean")
    sums = (
        zeroifnull(F.sum(weight * x * y))
        for x in adjustments
        for y in [*adjustments, target]
    )
    equations = np.reshape(
        views.filter(_is_training_example()).agg(*sums).first(), (len(adjustments), -1)
    )
    return np.linalg.solve(
        equations[:, :-1] + _PRIOR_STRENGTH * np.eye(len(adjustments)),
        equations[:, -1] + _PRIOR_STRENGTH * _PRIOR_WEIGHT,
    ).tolist()


def forecast_scores(
    risk_readings: DataFrame, change_messages: DataFrame, cut: datetime
) -> DataFrame:
    """Return each reading at or after the cutoff, with a score `predicted` from pre-cutoff data."""
    is_before_cutoff = col("msg_ts") < cut
    birth_years = get_latest_birth_years(
        change_messages.filter(is_before_cutoff)
    ).filter(col("birth_year").between(cut.year - MAX_AGE_YEARS, cut.year))
    levels = _compute_score_levels(risk_readings.filter(is_before_cutoff), cut)
    views = materialize(levels.join(birth_years, "customer", "full").fillna(0, "as_of"))

    mean = col("mean")
    birth_year = col("birth_year")
    current_mean = when(~is_training_view(), mean)
    global_mean, intercept, slope = views.agg(
        zeroifnull(avg(current_mean)),
        regr_intercept(current_mean, birth_year),
        regr_slope(current_mean, birth_year),
    ).first()
    baseline = coalesce(lit(intercept) + lit(slope) * birth_year, lit(global_mean))
    adjustments = [
        (baseline - mean) / (col("readings") + 1),
        (col("recent_total") - mean * col("recent_readings"))
        / (col("recent_readings") + 1),
    ]
    weights = _fit_weights(views, adjustments)

    adjusted_mean = sum(
        (weight * adjustment for weight, adjustment in zip(weights, adjustments)), mean
    )
    forecasts = views.filter(~is_training_view()).select(
        "customer", coalesce(adjusted_mean, baseline).alias("predicted")
    )
    future_readings = risk_readings.filter(~is_before_cutoff)
    return lookup_join(
        future_readings, forecasts, ["customer"], POSITION_COLUMNS, "left"
    ).select(
        *POSITION_COLUMNS,
        "customer",
        "score",
        coalesce("predicted", lit(global_mean)).alias("predicted")
    )


def risk_score_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each customer's future scores as a baseline for detecting anomalies.

    Returns one row per reading that arrived at or after `cut`, with its actual `score` and the one
    `predicted` from earlier readings and birth years only. New customers also get a forecast.
    """
    return forecast_scores(
        readings(RISK_TOPIC.read(spark, data_dir)),
        CHANGE_TOPIC.read(spark, data_dir),
        cut,
    )
