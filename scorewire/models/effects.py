"""Separate scoring drift from differences between customers.

The model is score = overall mean + customer effect + day effect, fitted by least squares with a
ridge penalty on all effects. Given the day effects, each customer's effect has a closed form.
Substituting it leaves a linear system with one unknown per calendar day, which is solved by the
conjugate gradient method. The solver is matrix-free: each matrix-vector product is one pass over
the customers, and only vectors with one value per day are collected to the driver.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_from_unix_date,
    from_json,
    get,
    inline,
    lit,
    struct,
)

from scorewire.functions.times import DAY, period_index
from scorewire.records.risk import parse_on_time_readings
from scorewire.sources.archive import RISK_TOPIC
from scorewire.storage.outputs import create_empty_df
from scorewire.storage.scratch import materialize

EFFECTS_SCHEMA = "factor string, label string, readings bigint, effect double"


def _aggregate_customer_days(risk_readings: DataFrame) -> DataFrame:
    """Aggregate `readings` and the score `total` per customer, with a daily breakdown in `days`."""
    return (
        risk_readings.groupBy(
            "customer", period_index(col("risk_time"), DAY).alias("day")
        )
        .agg(count("*").alias("n"), F.sum("score").alias("day_total"))
        .groupBy("customer")
        .agg(
            F.sum("n").alias("readings"),
            F.sum("day_total").alias("total"),
            collect_list(struct("day", "n", "day_total")).alias("days"),
        )
    )


def _sum_per_day(customers: DataFrame, *terms: Column) -> np.ndarray:
    """Return an array with a row of sorted day indices, then a row of daily sums for each term."""
    sums = customers.select("*", inline("days")).groupBy("day").agg(*map(F.sum, terms))
    return np.array(sorted(sums.collect()), dtype=float).T


def _make_day_lookup(
    days: np.ndarray, values: np.ndarray
) -> Callable[[Column], Column]:
    """Return a function that maps a day index column to that day's value."""
    first_day = int(days[0])
    dense_values = np.zeros(int(days[-1]) - first_day + 1)
    dense_values[days.astype(int) - first_day] = values
    lookup_array = from_json(lit(json.dumps(dense_values.tolist())), "array<double>")
    return lambda day: get(lookup_array, (day - first_day).cast("int"))


def _sum_over_readings(day_lookup: Callable[[Column], Column]) -> Column:
    """Sum a per-day value over all of a customer's readings."""
    return aggregate(
        "days", lit(0.0), lambda acc, x: acc + x["n"] * day_lookup(x["day"])
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    residual_tolerance: np.ndarray,
) -> np.ndarray:
    """Solve matvec(x) = rhs with a diagonal preconditioner, to a per-element residual tolerance."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    while np.any(np.abs(residual) > residual_tolerance):
        rho = residual @ (residual / preconditioner)
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / preconditioner
            + direction * (residual @ (residual / preconditioner)) / rho
        )
    return solution


def fit_effects(
    risk_readings: DataFrame, penalty: float, tolerance: float = 1e-3
) -> DataFrame:
    """Fit one effect per customer and per UTC day, each within `tolerance` of the optimum."""
    customers = materialize(_aggregate_customer_days(risk_readings))
    n = col("n")
    weight = col("readings") + penalty
    sums = _sum_per_day(
        customers, n, col("day_total"), n * col("total") / weight, n * penalty / weight
    )
    if not sums.size:
        return create_empty_df(customers.sparkSession, EFFECTS_SCHEMA)
    days, day_readings, day_totals, explained, unexplained_readings = sums
    mean = float(day_totals.sum() / day_readings.sum())

    def matvec(day_effects: np.ndarray) -> np.ndarray:
        absorbed = _sum_over_readings(_make_day_lookup(days, day_effects)) / weight
        per_day = _sum_per_day(
            customers.withColumn("absorbed", absorbed), n * col("absorbed")
        )
        return (day_readings + penalty) * day_effects - per_day[1]

    # The system is diagonally dominant, so the error in any effect is bounded by the largest ratio
    # of a residual to its row sum.
    row_sums = unexplained_readings + penalty
    rhs = day_totals - explained - mean * unexplained_readings
    solution = _solve_conjugate_gradient(
        matvec, rhs, day_readings + penalty, tolerance * row_sums
    )

    day_effect = _make_day_lookup(days, solution)
    residual_sum = (
        col("total") - mean * col("readings") - _sum_over_readings(day_effect)
    )
    customer_effects_df = customers.select(
        lit("customer").alias("factor"),
        col("customer").alias("label"),
        "readings",
        (residual_sum / weight).alias("effect"),
    )
    day_effects_df = (
        customers.select(inline("days"))
        .groupBy("day")
        .agg(F.sum(n).alias("readings"))
        .select(
            lit("day").alias("factor"),
            date_from_unix_date(col("day").cast("int")).cast("string").alias("label"),
            "readings",
            day_effect(col("day")).alias("effect"),
        )
    )
    return customer_effects_df.unionByName(day_effects_df)


def risk_customer_day_effects(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Distinguish scoring drift from changes in the mix of customers being scored.

    Returns one row per customer and per UTC day, identified by `factor` and `label`, with its count
    of on-time `readings` and its `effect` on the score. `penalty` shrinks effects estimated from
    few readings.
    """
    return fit_effects(
        parse_on_time_readings(RISK_TOPIC.read(spark, data_dir)), penalty
    )
