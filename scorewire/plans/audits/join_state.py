"""Measure how a time bound on the streaming join trades lost matches against state size."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from scorewire.functions.times import to_micros, floor_div_duration
from scorewire.operators.joins import lookup_join
from scorewire.operators.timeline import RunningTotal, Total, scan_in_order
from scorewire.records.customers import customer_years
from scorewire.records.risk import customer_scores
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import POSITION_COLUMNS
from scorewire.storage.scratch import materialize

BOUND_HOURS = (1, 24, 168, 672)

_HOUR_MICROS = to_micros(timedelta(hours=1))

# Bucket size for the coarse peak search. Any duration that divides an hour gives the same peaks.
_PERIOD = timedelta(minutes=5)


def _steps(*deltas: tuple[Column, int]) -> Column:
    """Generate one row per delta, with its `time` and the `step` to add to a running count."""
    return inline(
        array(
            *(
                struct(time.alias("time"), lit(step).alias("step"))
                for time, step in deltas
            )
        )
    )


def _explode_bounds(rows: DataFrame, bounds: Sequence[int]) -> DataFrame:
    return rows.withColumn("bound_hours", explode(lit(bounds).cast("array<int>")))


def _count_join_pairs(
    scores: DataFrame, profiles: DataFrame, bounds: Sequence[int]
) -> DataFrame:
    """Count the profiles within each bound of each score, using running sums instead of a join.

    All bounds share one timeline, with one running sum per bound, so each score is sorted once.
    """
    arrival = col("arrival")
    bound_micros = col("bound_hours") * _HOUR_MICROS
    step = col("step")
    interval_events = _explode_bounds(profiles, bounds).select(
        "customer",
        "bound_hours",
        _steps((arrival - bound_micros, 1), (arrival + bound_micros + 1, -1)),
    )
    timeline = interval_events.unionByName(
        scores.select("customer", _steps((arrival, 0))), allowMissingColumns=True
    )
    match_scans = {
        f"near{i}": RunningTotal(when(col("bound_hours") == hours, step).otherwise(0))
        for i, hours in enumerate(bounds)
    }
    match_counts = scan_in_order(
        timeline,
        ["customer"],
        ["time"],
        reaches=Total(greatest(step, lit(0))),
        **match_scans,
    )
    matches_by_bound = map_from_arrays(
        lit(bounds).cast("array<int>"), array(*match_scans).cast("array<bigint>")
    )
    matches = col("near")
    profiles = call_function("div", col("reaches"), lit(len(bounds)))
    return (
        match_counts.filter(step == 0)
        .select("reaches", explode(matches_by_bound).alias("bound_hours", "near"))
        .groupBy("bound_hours")
        .agg(
            F.sum(matches).alias("pairs_kept"),
            F.sum(profiles - matches).alias("pairs_lost"),
            count_if((profiles > 0) & (matches == 0)).alias("scores_lost"),
        )
    )


def _find_candidate_peak_periods(
    records: DataFrame, bounds: Sequence[int]
) -> DataFrame:
    """Return each bound's candidate peak periods, with their initial state size (`held_before`).

    A period is pruned only if its state size, counting all arrivals and no evictions, would stay
    below the largest end-of-period state size.
    """
    counts = records.groupBy(
        floor_div_duration(col("arrival"), _PERIOD).alias("period")
    ).count()
    period, step = col("period"), col("step")
    eviction_period = period + col("bound_hours").cast("bigint") * (
        _HOUR_MICROS // to_micros(_PERIOD)
    )
    deltas = (
        _explode_bounds(counts, bounds)
        .select("bound_hours", "count", _steps((period, 1), (eviction_period, -1)))
        .groupBy("bound_hours", col("time").alias("period"))
        .agg(
            F.sum(step * col("count")).alias("change"),
            F.sum(when(step == 1, col("count"))).alias("arrivals"),
        )
    )
    state_sizes = materialize(
        scan_in_order(
            deltas, ["bound_hours"], ["period"], held=RunningTotal(col("change"))
        )
    )
    max_state_sizes = state_sizes.groupBy("bound_hours").agg(
        F.max("held").alias("reached")
    )
    return (
        state_sizes.join(broadcast(max_state_sizes), "bound_hours")
        .withColumn("held_before", col("held") - col("change"))
        .filter(col("held_before") + col("arrivals") >= col("reached"))
        .select("bound_hours", "period", "held_before")
    )


def _compute_peak_state(records: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Find each bound's peak state size by replaying the events in its candidate periods."""
    arrival = col("arrival")
    bound_micros = col("bound_hours") * _HOUR_MICROS
    time = col("time")
    is_arrival = col("step") == 1
    key = ["bound_hours", "period"]
    # An eviction takes effect just after the record's last timestamp in state, but is assigned to
    # that timestamp's period.
    timeline = (
        _explode_bounds(records, bounds)
        .select(
            "bound_hours", "record", _steps((arrival, 1), (arrival + bound_micros, -1))
        )
        .withColumn("period", floor_div_duration(time, _PERIOD))
        .withColumn("time", when(is_arrival, time).otherwise(time + 1))
    )
    candidates = lookup_join(
        timeline, _find_candidate_peak_periods(records, bounds), key, ["record"]
    )
    net_changes = scan_in_order(
        candidates.drop("record"), key, ["time"], gain=RunningTotal(col("step"))
    )
    state_size = col("held_before") + col("gain")
    peak = F.max(struct(state_size.alias("held"), (-time).alias("earliness")))
    return (
        net_changes.filter(is_arrival)
        .groupBy("bound_hours")
        .agg(
            peak["held"].alias("peak_records"),
            timestamp_micros(-peak["earliness"]).alias("peak_at"),
        )
    )


def join_state_sizing(
    spark: SparkSession, data_dir: str, bound_hours: Sequence[int] = BOUND_HOURS
) -> DataFrame:
    """Compare time bounds for the streaming join by lost matches and required state.

    Returns one row per bound: `pairs_kept` and `pairs_lost` when arrival times may differ by that
    many hours, the scores that lose all their matches (`scores_lost`), the maximum number of
    records in state (`peak_records`), and the time that maximum is first reached (`peak_at`).
    """
    bounds = sorted(set(bound_hours))

    def materialize_arrivals(records: DataFrame) -> DataFrame:
        arrival = unix_micros("msg_ts")
        record_hash = F.hash(*POSITION_COLUMNS)
        return materialize(
            records.select(
                "customer", arrival.alias("arrival"), record_hash.alias("record")
            )
        )

    scores = materialize_arrivals(customer_scores(RISK_TOPIC.read(spark, data_dir)))
    profiles = materialize_arrivals(customer_years(CHANGE_TOPIC.read(spark, data_dir)))
    return (
        _explode_bounds(spark.range(1), bounds)
        .select("bound_hours")
        .join(_count_join_pairs(scores, profiles, bounds), "bound_hours", "left")
        .join(
            _compute_peak_state(scores.union(profiles), bounds), "bound_hours", "left"
        )
        .fillna(0)
    )
