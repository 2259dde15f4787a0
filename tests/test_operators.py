"""Tests that compare the generic operators with plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import accumulate
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, when

from scorewire.operators.asof import asof_join
from scorewire.operators.components import (
    build_edges_from_shared_keys,
    find_connected_components,
)
from scorewire.operators.joins import fits_broadcast, lookup_join
from scorewire.operators.percentiles import percentile, rank_values
from scorewire.operators.rows import top_n_per_group
from scorewire.operators.sessions import merge_sessions
from scorewire.operators.smoothing import exponential_mean, trailing_mean
from scorewire.operators.timeline import (
    LastNonNull,
    Lag,
    RunningTotal,
    Total,
    scan_in_order,
)
from scorewire.records.pairs import JoinSpread
from scorewire.settings import BROADCAST_BYTES, session_settings
from scorewire.storage.scratch import materialize
from tests.compare import assert_rows
from tests.inputs import time_at

SKEWED_KEYS = ["hot"] * 6 + [None] * 3 + ["warm"] * 2 + [""]


@pytest.fixture
def dice() -> random.Random:
    return random.Random(0)


@pytest.fixture
def stored(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(rows, schema))


def pick_random_key(rng: random.Random) -> str | None:
    return rng.choice([*SKEWED_KEYS, f"cold{rng.randrange(20)}"])


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    """Group rows by their first column and sort each group by the remaining columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return [sorted(group, key=lambda row: row[1:]) for group in groups.values()]


def test_scans_in_both_directions(stored, dice, either_scale):
    rows = [
        (pick_random_key(dice), step, dice.randrange(60))
        for step in dice.sample(range(5000), 1500)
    ]
    value = col("value")
    rare_step = when(value == 0, col("step"))
    scanned_df = scan_in_order(
        stored(rows, "key string, step int, value int"),
        ["key"],
        ["step"],
        before=Lag(value),
        after=Lag(value, backwards=True),
        last_rare=LastNonNull(rare_step),
        next_rare=LastNonNull(rare_step, backwards=True),
        so_far=RunningTotal(value),
        to_come=RunningTotal(value, backwards=True),
        total=Total(value),
    )
    expected = []
    for group in group_by_key(rows):
        values = [row[2] for row in group]
        rare_steps = [step for _, step, value in group if value == 0]
        for i, row in enumerate(group):
            lag_and_lead = [None, *values, None][i : i + 3 : 2]
            last_rare = max(
                (step for step in rare_steps if step <= row[1]), default=None
            )
            next_rare = min(
                (step for step in rare_steps if step >= row[1]), default=None
            )
            sums = sum(values[: i + 1]), sum(values[i:]), sum(values)
            expected.append((*row, *lag_and_lead, last_rare, next_rare, *sums))
    assert_rows(scanned_df, expected)


def test_rolling_mean_handles_duplicates_and_extreme_outlier(
    stored, dice, either_scale
):
    rows = [
        (pick_random_key(dice), time_at(hours=dice.randrange(90)), dice.random())
        for _ in range(600)
    ]
    rows += [("hot", time_at(hours=40), 0.25)] * 300 + [
        ("hot", time_at(hours=20), 1e200)
    ]
    rows += [("old", time_at(days=-30_000, hours=hour), 1.0) for hour in range(20)]
    duration = timedelta(hours=7)
    expected = []
    for group in group_by_key(rows):
        for row in group:
            window = [
                value for _, time, value in group if row[1] - duration < time <= row[1]
            ]
            expected.append((*row, len(window), fmean(window)))
    df = stored(rows, "key string, time timestamp, value double")
    assert_rows(
        trailing_mean(df, "key", "time", "value", duration, "count", "mean"), expected
    )


@pytest.mark.parametrize("weight", [0.2, 0.9])
def test_exponential_mean_matches_recurrence(stored, dice, either_scale, weight):
    rows = [
        ("long", step, 1e100 if step == 27_000 else dice.gauss())
        for step in range(30_000)
    ]
    rows += [(pick_random_key(dice), step, dice.gauss()) for step in range(300)]
    expected = []
    for group in group_by_key(rows):
        values = (row[2] for row in group)
        means = accumulate(
            values, lambda mean, value: weight * value + (1 - weight) * mean
        )
        expected += [(*row, mean) for row, mean in zip(group, means)]
    df = stored(rows, "key string, step int, value double")
    assert_rows(
        exponential_mean(df, "key", ["step"], "value", weight, "mean"), expected
    )


@pytest.mark.parametrize("direction", ["backward", "forward", "both"])
def test_asof_join_matches_nearest_row(stored, dice, either_scale, direction):
    left = [(pick_random_key(dice), dice.randrange(40), i) for i in range(500)]
    right = [
        (pick_random_key(dice), dice.randrange(40), i, f"row {i}") for i in range(60)
    ]
    expected = []
    for key, time, i in left:
        candidates = sorted(
            row[1:] for row in right if key is not None and row[0] == key
        )
        start = time + 1 if direction == "both" else time
        earlier = [None, *((ts, name) for ts, _, name in candidates if ts <= time)][-1]
        later = next(((ts, name) for ts, _, name in candidates if ts >= start), None)
        matches = {"backward": [earlier], "forward": [later], "both": [earlier, later]}
        expected.append((key, time, i, *matches[direction]))
    schema = "key string, time int, no int"
    input_dfs = stored(left, schema), stored(right, f"{schema}, name string")
    assert_rows(asof_join(*input_dfs, "key", "time", ["no"], direction), expected)


def test_percentiles_are_exact(spark, dice, either_scale):
    rows = [(pick_random_key(dice), round(dice.gauss(), 2)) for _ in range(2000)]
    percents = (1, 50, 95, 100)
    ranked_df = rank_values(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    expected = [
        (
            group[0][0],
            *(group[-(-len(group) * percent // 100) - 1][1] for percent in percents),
        )
        for group in group_by_key(rows)
    ]
    actual_df = ranked_df.groupBy("key").agg(
        *(percentile("x", percent) for percent in percents)
    )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_standard_join(stored, dice, either_scale, how):
    facts_df = stored(
        [(pick_random_key(dice), i) for i in range(10_000)], "key string, no int"
    )
    lookup_df = stored(
        [("hot", 1), ("cold1", 2), (None, 3), ("unused", 4)], "key string, found int"
    )
    expected = facts_df.join(lookup_df, "key", how).collect()
    assert_rows(lookup_join(facts_df, lookup_df, ["key"], ["no"], how), expected)


def test_broadcast_check_uses_row_size_not_compressed_file_size(spark):
    compressible_df = materialize(
        spark.range(1000).select(repeat(lit("x"), 5000).alias("text"))
    )
    with session_settings(spark, {BROADCAST_BYTES.key: 1_000_000}):
        assert not fits_broadcast(compressible_df)
        assert fits_broadcast(compressible_df.limit(100))


def test_join_with_hot_keys_on_both_sides_emits_each_pair_once(stored):
    schema = "msg_partition int, msg_offset int, customer string"
    scores = [(0, i, "ann" if i % 400 else "bob", str(i)) for i in range(4000)]
    birth_years = [(0, i, "bob" if i % 400 else "ann", str(i)) for i in range(4000)]
    input_dfs = stored(scores, f"{schema}, score string"), stored(
        birth_years, f"{schema}, birthYear string"
    )
    spread = replace(JoinSpread.measure(*input_dfs), min_pieces=2, min_profile_pieces=3)
    assert len(spread.busy_in_scores) == len(spread.busy_in_profiles) == 1
    assert JoinSpread.from_json(spread.to_json()) == spread

    hot_keys = {**spread.busy_in_scores, **spread.busy_in_profiles}
    pair_counts = Counter(
        map(tuple, JoinSpread(hot_keys, hot_keys).pairs(*input_dfs).collect())
    )
    assert len(pair_counts) == pair_counts.total() == 2 * 3990 * 10


def test_connected_components_of_long_chain_and_hub(stored, dice, either_scale):
    chain = dice.sample(range(100), 100)
    links = [(node, link) for link in range(99) for node in chain[link : link + 2]]
    links += [(node, 1000) for node in range(200, 500)] + [
        (499, 1001),
        (150, 1001),
        (900, 1002),
    ]
    edges_df = build_edges_from_shared_keys(
        stored(links, "id int, link int"), "id", ["link"]
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 150) for node in range(200, 500)
    ]
    assert_rows(find_connected_components(edges_df), expected)


def test_sessions_split_only_when_gap_is_exceeded(spark):
    intervals = [
        (0, 0),
        (30, 30),
        (61, 61),
        (70, 300),
        (100, 100),
        (200, 200),
        (330, 330),
    ]
    partial_sessions_df = spark.createDataFrame(
        [
            ("ann", time_at(minutes=start), time_at(minutes=end), 1)
            for start, end in intervals
        ],
        "key string, start_time timestamp, end_time timestamp, n int",
    )
    assert_rows(
        merge_sessions(partial_sessions_df, "key", timedelta(minutes=30), {"n": F.sum}),
        [
            ("ann", time_at(minutes=0), time_at(minutes=30), 2),
            ("ann", time_at(minutes=61), time_at(minutes=330), 5),
        ],
    )


def test_top_n_rejects_n_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_group(spark.range(1), ["id"], ["id"], 5000, "rank")
