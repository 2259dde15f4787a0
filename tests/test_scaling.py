"""Tests for the query plan properties that determine scalability on a cluster."""

from datetime import timedelta
from unittest.mock import Mock, create_autospec

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from scorewire.catalog import ARCHIVE_JOBS
from scorewire.operators import slices
from scorewire.operators.joins import PersistedLookup, find_hot_keys, lookup_join
from scorewire.operators.smoothing import exponential_mean, trailing_mean
from scorewire.operators.timeline import Lag, scan_in_order
from scorewire.plans.audits import join_state
from scorewire.records.pairs import JoinSpread, join_archived_messages
from scorewire.records.risk import parse_on_time_readings
from scorewire.settings import BROADCAST_BYTES, session_settings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.progress import Progress
from scorewire.storage.scratch import materialize
from scorewire.streaming.joins import stream_risk_join_restart
from scorewire.streaming.run import RunOptions
from scorewire.streaming.sinks import FolderSink
from scorewire.streaming.topics import start_deduplicating
from tests.compare import assert_rows
from tests.inputs import (
    START_TIME,
    Archive,
    LiveTopic,
    time_at,
    make_profile_message,
    risk,
)

NUM_ROWS = 900_000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame where a third of the rows share the same key, time and value."""
    skewed_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return materialize(
        spark.range(NUM_ROWS, numPartitions=4).select(
            "id",
            (skewed_id % 10_000).alias("key"),
            timestamp_seconds(skewed_id).alias("time"),
            skewed_id.cast("double").alias("value"),
        )
    )


KEYED_OPERATORS = {
    "previous": lambda df: scan_in_order(
        df, ["key"], ["time", "id"], ["id"], result=Lag(col("value"))
    ),
    "trailing_mean": lambda df: trailing_mean(
        df, "key", "time", "value", timedelta(days=7), "count", "result", ["id"]
    ),
    "exponential_mean": lambda df: exponential_mean(
        df, "key", ["time", "id"], "value", 0.2, "result", ["id"]
    ),
    "lookup_join": lambda df: lookup_join(
        df, df.groupBy("key").agg(F.max("value").alias("result")), ["key"], ["id"]
    ),
}


@pytest.mark.parametrize("operator", KEYED_OPERATORS)
def test_hot_key_is_distributed_across_partitions(spark, skewed, operator):
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
        BROADCAST_BYTES.key: 0,
    }
    with session_settings(spark, settings):
        by_partition = KEYED_OPERATORS[operator](skewed).groupBy(spark_partition_id())
        row_counts = [
            row[1] for row in by_partition.agg(count("*"), F.max("result")).collect()
        ]
    assert sum(row_counts) == NUM_ROWS
    assert max(row_counts) < NUM_ROWS / 10


@pytest.mark.parametrize("key", ["key", "id"], ids=["one_large_key", "small_keys"])
def test_ordered_scan_parallelism_scales_with_row_count(spark, skewed, key):
    settings = {
        "spark.sql.shuffle.partitions": 2,
        "spark.scorewire.sortTaskRows": 50_000,
    }
    with session_settings(spark, settings):
        scanned_df = scan_in_order(
            skewed, [key], ["time", "id"], result=Lag(col("value"))
        )
        by_partition = scanned_df.groupBy(spark_partition_id())
        row_counts = [
            row[1] for row in by_partition.agg(count("*"), F.max("result")).collect()
        ]
    assert sum(row_counts) == NUM_ROWS
    assert max(row_counts) < 100_000


def test_join_sizing_does_not_sort_scores_once_per_bound(spark, tmp_path, monkeypatch):
    archive = Archive().change(make_profile_message("ann", "1950"))
    for second in range(3000):
        archive.reading("ann", 1.0, time_at(seconds=second))
    scan_spy = Mock(wraps=scan_in_order)
    monkeypatch.setattr(join_state, "scan_in_order", scan_spy)
    assert_rows(
        join_state.join_state_sizing(spark, archive.write(tmp_path)),
        [
            (hours, 3000, 0, 0, 3001, time_at(seconds=2999))
            for hours in join_state.BOUND_HOURS
        ],
    )
    assert sum(call.args[0].count() for call in scan_spy.call_args_list) < 2 * 3001


def test_join_distributes_key_skewed_on_both_sides(spark, tmp_path):
    archive = Archive()
    for _ in range(2000):
        archive.reading("ann", 1.0).change(make_profile_message("ann", "1950"))
    data_dir = archive.write(tmp_path)
    joined_df = join_archived_messages(
        RISK_TOPIC.read(spark, data_dir), CHANGE_TOPIC.read(spark, data_dir)
    )
    row_counts = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 2000**2
    assert max(row_counts) < sum(row_counts) / 3


def test_restarted_join_measures_skew_once_for_both_runs(spark, tmp_path, monkeypatch):
    archive, stop_time = Archive(), time_at(days=5)
    # The null, empty, malformed and duplicate messages are synthetic test data.
    for value in (None, "", b"\xff{", risk(None, 1.0), risk("ann", None)):
        archive.risk(value).change(value)
    archive.risk(risk("ann", None), offset=4).change(make_profile_message(None, "1940"))
    archive.change(make_profile_message("ann", "1950")).change(
        make_profile_message("ann", "1951"), stop_time
    )
    archive.change(make_profile_message("bob", "1960"))
    for _ in range(2000):
        archive.reading("bob", 2.0, stop_time)
    measure_spy = Mock(wraps=JoinSpread.measure)
    pairs_spy = create_autospec(JoinSpread.pairs, side_effect=JoinSpread.pairs)
    monkeypatch.setattr(JoinSpread, "measure", measure_spy)
    monkeypatch.setattr(JoinSpread, "pairs", pairs_spy)
    assert_rows(
        stream_risk_join_restart(spark, archive.write(tmp_path), stop_time),
        [("ann", None, "ann", "1950", 1), ("ann", None, "ann", "1951", 2)] * 2
        + [("bob", "2.0", "bob", "1960", 2)] * 2000,
    )
    assert [len(call.args[0].busy_in_scores) for call in pairs_spy.call_args_list] == [
        1,
        1,
    ]
    assert measure_spy.call_count == 1


def test_find_hot_keys_does_not_cap_key_count(spark):
    df = spark.range(2_000_000).withColumn("key", col("id") % 600)
    assert len(find_hot_keys(df, ["key"], ["id"], partitions=2000)) == 600


def test_persisted_lookup_shuffles_only_batch_keys(spark, plan_of):
    with session_settings(spark, {BROADCAST_BYTES.key: 0}):
        lookup = PersistedLookup(
            spark.range(1000).withColumn("year", lit(1950)), ["id"], buckets=3
        )
    matched_df = lookup.rows_for(spark.range(995, 1005))
    plan = plan_of(matched_df)
    exchanges = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert "Bucketed: true" in plan and not any("year" in node for node in exchanges)
    assert matched_df.count() == 5


def test_windows_and_aggregates_share_one_scan_and_one_shuffle(skewed, plan_of):
    result_df = KEYED_OPERATORS["previous"](skewed).agg(F.max("result"))
    result_df.collect()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == final_plan.count("ReusedExchange") == 1


def test_streaming_deduplication_aggregates_before_shuffle(spark, tmp_path, capsys):
    topic = LiveTopic(tmp_path / "scores")
    topic.deliver(*[(risk("ann", 1.0), START_TIME)] * 1000)
    run_options = RunOptions(str(tmp_path / "checkpoint"), until_end=True, partitions=2)
    query = start_deduplicating(
        spark, topic.source, FolderSink(str(tmp_path / "output")), run_options
    )
    query.awaitTermination()
    query.explain()
    assert "partial_first" in capsys.readouterr().out.partition("Exchange")[2]


def test_incremental_read_pushes_down_timestamp_filter(spark, tmp_path, plan_of):
    archive = Archive().reading("ann", 1.0).reading("ann", 2.0, time_at(days=1))
    messages_df = RISK_TOPIC.read(spark, archive.write(tmp_path))
    progress, _ = Progress().advance(messages_df.filter("msg_offset = 0"))
    _, new_messages_df = progress.advance(messages_df)
    assert "GreaterThanOrEqual(msg_ts" in plan_of(new_messages_df)
    assert [row.msg_offset for row in new_messages_df.collect()] == [1]


def test_split_point_count_is_bounded(spark, skewed, monkeypatch):
    monkeypatch.setattr(slices, "MAX_CUTS", 30)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 100}):
        assert 5 <= len(slices.Cuts.choose(skewed, ["key"], ["id"]).places) <= 30


@pytest.mark.parametrize(
    "name",
    [
        "text_scan_lines",
        "log_json_tail",
        "log_risk_recovered",
        "topic_value_decode",
        "parse_risk",
        "parse_envelope",
        "cdc_all_entries",
        "cdc_republish",
    ],
)
def test_decoding_uses_no_shuffle_or_python_udf(spark, tiny_dir, plan_of, name):
    plan = plan_of(ARCHIVE_JOBS[name](spark, tiny_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_filters_are_pushed_down_and_messages_are_parsed_once(spark, tiny_dir, plan_of):
    readings_df = parse_on_time_readings(RISK_TOPIC.read(spark, tiny_dir))
    plan = plan_of(
        readings_df.filter((col("msg_ts") > START_TIME) & (col("score") < 0)).select(
            "score"
        )
    )
    assert "GreaterThan(msg_ts" in plan
    assert "ReadSchema: struct<msg_value:binary,msg_ts:timestamp>" in plan
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("name", ["risk_top_customers", "risk_stratified_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of, name):
    plan = plan_of(ARCHIVE_JOBS[name](spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
