"""Test the output and emission timing of streaming jobs restarted between input batches."""

import os
import random
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorewire.records.pairs import JoinSpread
from scorewire.settings import SMALL_PART_BYTES, session_settings
from scorewire.sources.folders import read_lines_stream, read_server_lines_stream
from scorewire.sources.topics import TopicFolder
from scorewire.streaming import (
    grace,
    joins,
    logs,
    sessions,
    topics,
    totals,
    transitions,
    windows,
)
from scorewire.streaming.alert_feed import start_alert_feed
from scorewire.streaming.handover import start_handover, start_respread_join
from scorewire.streaming.run import STATE_STORE_PROVIDER_KEY, RunOptions
from scorewire.streaming.sinks import KEYED_RECORD_SCHEMA, FolderSink
from tests.compare import assert_rows
from tests.inputs import (
    START_TIME,
    Archive,
    LiveTopic,
    time_at,
    compact,
    delete_last_commit,
    make_profile_message,
    risk,
)


@pytest.fixture
def scores(tmp_path) -> LiveTopic:
    return LiveTopic(tmp_path / "scores")


@pytest.fixture
def changes(tmp_path) -> LiveTopic:
    return LiveTopic(tmp_path / "changes")


@pytest.fixture
def output(tmp_path) -> FolderSink:
    return FolderSink(str(tmp_path / "output"))


@pytest.fixture
def run(tmp_path) -> RunOptions:
    checkpoint = str(tmp_path / "checkpoint")
    return RunOptions(checkpoint, until_end=True, partitions=2, max_skew=timedelta(0))


@pytest.fixture
def resume(run) -> Callable:
    """Run a job to the end of its input after a simulated crash that replays its last batch."""

    def restart_after_crash(start_query: Callable[[], StreamingQuery]) -> None:
        delete_last_commit(Path(run.checkpoint))
        start_query().awaitTermination()

    return restart_after_crash


def make_on_time_message(customer: str, score: float, **time_offset: float) -> tuple:
    return risk(customer, score, time_at(**time_offset)), time_at(**time_offset)


def read_state_store(spark, run: RunOptions, **options: str) -> DataFrame:
    return spark.read.format("statestore").options(**options).load(run.checkpoint)


def test_log_files_are_ingested_incrementally(spark, tmp_path, output, run, resume):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    start_query = partial(
        logs.start_line_archive, read_lines_stream(spark, str(log_dir)), output, run
    )
    (log_dir / "monday.log").write_bytes(b" one\t\r\n\r\n")
    resume(start_query)
    (log_dir / "tuesday.log").write_bytes("två".encode())
    resume(start_query)
    assert_rows(output.read(spark, "value string"), [(" one\t",), ("",), ("två",)])


@pytest.mark.parametrize("job", ["text_folder", "log_risk", "level_counts"])
def test_log_files_are_ingested_regardless_of_modification_time(
    spark, tmp_path, output, run, resume, job
):
    log_dir = tmp_path / "logs" / "server_name=app"
    log_dir.mkdir(parents=True)
    lines_df = read_server_lines_stream(spark, str(log_dir.parent))
    start_query = {
        "text_folder": partial(logs.start_line_archive, lines_df, output, run),
        "log_risk": partial(logs.start_log_risk, lines_df, output, run),
        "level_counts": partial(logs.start_level_counts, lines_df, output.path, run),
    }[job]
    for i, years in enumerate([0, -20, 50, 0]):
        (log_dir / f"{i}.log").write_text(
            f"INFO: Risk for customer: ann {risk('ann', i)}"
        )
        os.utime(log_dir / f"{i}.log", (time.time() + years * 365 * 86_400,) * 2)
        resume(start_query)
    if job == "level_counts":
        assert_rows(logs.read_level_counts(spark, output.path), [("app", "INFO", 4, 4)])
    else:
        assert spark.read.parquet(output.path).count() == 4


def test_level_counts_accumulate_across_files(spark, tmp_path, output, run, resume):
    log_dir = tmp_path / "logs" / "server_name=007"
    log_dir.mkdir(parents=True)
    lines_df = read_server_lines_stream(spark, str(log_dir.parent))
    for day in range(3):
        (log_dir / f"{day}.log").write_text(
            "INFO: Risk for customer x, SEVERE: y\nINFO:\n"
        )
        resume(partial(logs.start_level_counts, lines_df, output.path, run))
    counts_df = logs.read_level_counts(spark, output.path)
    assert_rows(counts_df, [("007", "INFO", 3, 3), ("007", "NONE", 3, 0)])


def test_query_stays_active_until_stopped(spark, scores, output, run):
    query = topics.start_risk_events(
        spark, scores.source, output, replace(run, until_end=False)
    )
    try:
        for message in ("not JSON", risk("ann", 7)):
            scores.deliver((message, START_TIME))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(
        output.read(spark, "customer string, score string"),
        [(None, None), ("ann", "7")],
    )
    assert spark.table("risk_records").isStreaming
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_join_retains_state_for_both_sides_across_restarts(
    spark, scores, changes, output, run, resume
):
    start_query = partial(
        joins.start_risk_join, spark, scores.source, changes.source, output, run
    )
    scores.deliver(make_on_time_message("ann", 1.0))
    changes.deliver((make_profile_message("bob", "1960-01-01"), START_TIME))
    resume(start_query)
    assert output.read(spark, KEYED_RECORD_SCHEMA).isEmpty()

    scores.deliver(make_on_time_message("bob", None, days=400))
    changes.deliver(
        *[(make_profile_message("ann", "1950-01-01"), time_at(days=400))] * 2
    )
    resume(start_query)
    resume(start_query)
    ann_row = (
        "ann",
        compact(customer="ann", score="1.0", email="ann", birthYear="1950"),
    )
    bob_row = ("bob", compact(customer="bob", email="bob", birthYear="1960"))
    assert_rows(output.read(spark, KEYED_RECORD_SCHEMA), [ann_row, ann_row, bob_row])


def test_bounded_join_evicts_only_expired_state(spark, scores, changes, output, run):
    def deliver_and_run(hours: int, profile_customer: str) -> None:
        scores.deliver(make_on_time_message("ann", hours, hours=hours))
        changes.deliver(
            (make_profile_message(profile_customer, "1950"), time_at(hours=hours))
        )
        joins.start_bounded_join(
            spark, scores.source, changes.source, output, run, spread=JoinSpread()
        ).awaitTermination()

    for hours in (0, 1, 25, 25, 100, 101):
        deliver_and_run(hours, profile_customer="ann" if hours == 1 else "bob")
    assert_rows(output.read(spark, "score string"), [("0",), ("1",), ("25",), ("25",)])
    assert_rows(
        read_state_store(spark, run, joinSide="left").select("value.score"),
        [("100",), ("101",)],
    )


def test_bounded_join_quarantines_late_messages_from_lagging_partition(
    spark, scores, changes, output, run, caplog
):
    skew_tolerant_run = replace(run, max_skew=timedelta(hours=1))
    sources = scores.source, changes.source
    start_query = partial(
        joins.start_bounded_join,
        spark,
        *sources,
        output,
        skew_tolerant_run,
        spread=JoinSpread(),
    )
    changes.deliver(
        (make_profile_message("ann", "1950"), START_TIME),
        (make_profile_message("bob", "1960"), time_at(hours=10)),
    )
    for seconds in ([36_000], [36_001], [25_200, 32_399, 32_400]):
        scores.deliver(
            *(make_on_time_message("ann", second, seconds=second) for second in seconds)
        )
        start_query().awaitTermination()
    assert_rows(
        output.read(spark, "score string"), [("36000",), ("36001",), ("32400",)]
    )
    late_df = spark.read.parquet(skew_tolerant_run.late_path("risk_topic"))
    assert_rows(
        late_df.select("msg_ts"),
        [(time_at(seconds=25_200),), (time_at(seconds=32_399),)],
    )
    assert "2 messages came too late" in caplog.text


def test_deduplication_quarantines_late_messages(spark, scores, output, run):
    stale_messages = [
        make_on_time_message("bob", 2.0, days=1),
        (risk("mistimed", 2.0), time_at(days=2)),
        (None, START_TIME),
    ]
    latest_messages = [make_on_time_message("ann", 1.0, days=9)]
    for messages in (
        latest_messages,
        latest_messages,
        [*stale_messages, make_on_time_message("eve", 3.0, days=8)],
    ):
        scores.deliver(*messages)
        topics.start_deduplicating(spark, scores.source, output, run).awaitTermination()
    assert_rows(output.read(spark, "customer string"), [("ann",), ("eve",)])
    assert_rows(
        spark.read.parquet(run.late_path("risk_topic")).select("msg_offset"), [(2,)]
    )


def test_new_hot_keys_are_salted_without_republishing(
    spark, tmp_path, scores, changes, output, run
):
    sources = (scores.source, changes.source)
    salting = JoinSpread({}, {}, 2, 2)
    for hot_key_count in (1, 3000):
        scores.deliver(
            *[make_on_time_message("ann", 1.0)] * hot_key_count,
            make_on_time_message("bob", 1.0),
        )
        changes.deliver(
            (make_profile_message("ann", "1950"), START_TIME),
            *[(make_profile_message("bob", "1960"), START_TIME)] * hot_key_count,
        )
        joins.start_risk_join(spark, *sources, output, run, salting).awaitTermination()

    new_run = replace(run, checkpoint=str(tmp_path / "new-checkpoint"), partitions=3)
    new_output = FolderSink(str(tmp_path / "new-output"))
    scores.deliver(make_on_time_message("bob", 2.0))
    changes.deliver((make_profile_message("ann", "1951"), START_TIME))
    start_respread_join(
        spark, *sources, new_output, new_run, run.checkpoint, JoinSpread()
    ).awaitTermination()

    published_df = spark.read.parquet(output.path).union(
        spark.read.parquet(new_output.path)
    )
    assert published_df.count() == published_df.distinct().count() == 2 * 3 * 3001
    for side, customer, salt_col in (
        ("left", "ann", "score_piece"),
        ("right", "bob", "profile_piece"),
    ):
        state_df = read_state_store(spark, new_run, joinSide=side).filter(
            f"value.customer = '{customer}'"
        )
        assert state_df.select(f"value.{salt_col}").distinct().count() >= 4


def test_handover_publishes_backfill_once_then_switches_to_streaming_join(
    spark, scores, changes, output, run, resume
):
    sink = Mock(wraps=output)
    start_query = partial(
        start_handover, spark, scores.source, changes.source, sink, run, time_at(days=5)
    )
    scores.deliver(*(make_on_time_message("ann", 1.0, days=day) for day in (6, 4, 5)))
    changes.deliver((make_profile_message("ann", "1950"), START_TIME))
    resume(start_query)
    changes.deliver((make_profile_message("ann", "1951"), time_at(days=9)))
    resume(start_query)
    assert_rows(
        output.read(spark, "risk_offset bigint, profile_offset bigint, phase string"),
        [(0, 0, "backfill"), (1, 0, "backfill"), (2, 0, "live")]
        + [(offset, 1, "live") for offset in range(3)],
    )
    assert [call.args[1] for call in sink.append.call_args_list] == [0, 1, 1, 2]


def test_backfilled_scores_join_new_profiles_without_entering_state_store(
    spark, tmp_path, scores, changes, output, run
):
    sources = (scores.source, changes.source)
    offsets_schema = "risk_offset long, profile_offset long"
    scores.deliver(*(make_on_time_message("ann", 1.0, days=day) for day in (1, 2, 6)))
    changes.deliver((make_profile_message("ann", "1950"), time_at(days=7)))
    start_handover(spark, *sources, output, run, time_at(days=5)).awaitTermination()
    assert_rows(output.read(spark, offsets_schema), [(0, 0), (1, 0), (2, 0)])
    assert_rows(
        read_state_store(spark, run, joinSide="left").select("value.risk_offset"),
        [(2,)],
    )

    new_run = replace(run, checkpoint=str(tmp_path / "new-checkpoint"))
    new_output = FolderSink(str(tmp_path / "new-output"))
    changes.deliver((make_profile_message("ann", "1951"), time_at(days=8)))
    start_respread_join(
        spark, *sources, new_output, new_run, run.checkpoint
    ).awaitTermination()
    assert_rows(new_output.read(spark, offsets_schema), [(0, 1), (1, 1), (2, 1)])


def test_handover_of_complete_topics_does_not_reread_history(
    spark, scores, changes, output, run, monkeypatch
):
    old_archive, new_archive = Archive(), Archive()
    for i in range(100):
        old_archive.risk(risk("ann", 1.0), partition=i % 2)
    # The out-of-order, null, empty and duplicate messages are synthetic test data.
    for arrival_time in (time_at(days=6), time_at(days=4), time_at(days=5), None):
        new_archive.risk(
            risk("ann", None),
            arrival_time,
            offset=100 + len(new_archive.rows["risk_topic"]),
        )
    new_archive.risk(None, time_at(days=6), offset=104).risk(
        "", time_at(days=6), offset=105
    )
    new_archive.risk(risk("ann", None), time_at(days=5), offset=102)
    for name, archive in (("old", old_archive), ("new", new_archive)):
        archive.write(Path(scores.source.path) / name)
    source = TopicFolder(f"{scores.source.path}/*/risk_topic.parquet")
    changes.deliver((make_profile_message("ann", "1950"), START_TIME))
    changes.deliver((make_profile_message("ann", "1951"), time_at(days=5)))
    measure_spy = Mock(wraps=JoinSpread.measure)
    monkeypatch.setattr(JoinSpread, "measure", measure_spy)

    start_query = partial(
        start_handover, spark, source, changes.source, output, run, time_at(days=5)
    )
    query = start_query(end_of_input=True)
    query.awaitTermination()
    assert_rows(
        output.read(spark, "risk_offset bigint, profile_offset bigint, phase string"),
        [(offset, 0, "backfill") for offset in range(102)]
        + [(offset, 0, "live") for offset in (102, 102, 103)]
        + [(offset, 1, "live") for offset in (*range(104), 102)],
    )
    (risk_progress,) = (
        progress
        for progress in query.lastProgress.sources
        if "risk_topic" in progress.description
    )
    assert risk_progress.numInputRows == len(new_archive.rows["risk_topic"])
    assert measure_spy.call_args.args[0].count() == 3


def test_live_handover_publishes_late_messages_from_before_cutoff(
    spark, scores, changes, output, run
):
    start_query = partial(
        start_handover,
        spark,
        scores.source,
        changes.source,
        output,
        cut=time_at(days=5),
    )
    with pytest.raises(ValueError, match="until the end"):
        start_query(replace(run, until_end=False), end_of_input=True)
    changes.deliver((make_profile_message("ann", "1950"), START_TIME))
    for day in (1, 2):
        scores.deliver(make_on_time_message("ann", 1.0, days=day))
        start_query(run).awaitTermination()
    published_df = output.read(spark, "risk_offset bigint, phase string")
    assert_rows(published_df, [(0, "backfill"), (1, "live")])


def test_deduplication_evicts_only_expired_state(spark, scores, output, run):
    start_query = partial(topics.start_deduplicating, spark, scores.source, output, run)
    early_message = risk("bob", 0.0, time_at(hours=24, minutes=5)), time_at(hours=24)
    for messages in (
        [make_on_time_message("ann", 1.0), early_message],
        [early_message],
        [
            (risk("ann", "1.00"), time_at(hours=24)),
            (risk("ann", 2.0), time_at(hours=24)),
        ],
        [make_on_time_message("ann", 3.0, days=9)],
        [make_on_time_message("ann", 3.0, days=9)],
    ):
        scores.deliver(*messages)
        start_query().awaitTermination()
    output_df = spark.read.parquet(output.path).select("batch", "score")
    assert_rows(output_df, [(0, 0.0), (0, 1.0), (2, 2.0), (3, 3.0)])
    assert read_state_store(spark, run).count() == 1


def test_grace_join_buffers_unmatched_scores_for_one_hour(
    spark, scores, changes, output, run, resume
):
    grace_join = grace.GracePeriodJoin(spark, output, run)
    start_query = partial(grace_join.start, scores.source, changes.source)

    def read_output() -> DataFrame:
        return output.read(spark, grace.ENRICHED_SCHEMA).select(
            "customer", "birthYear", "match_kind"
        )

    changes.deliver(
        (make_profile_message("ann", "1950"), time_at(minutes=0)),
        (None, time_at(minutes=30)),
    )
    scores.deliver(
        *(make_on_time_message(customer, 1.0) for customer in ("ann", "bob", "eve"))
    )
    resume(start_query)
    expected = [("ann", "1950", "known")]
    assert_rows(read_output(), expected)

    changes.deliver(
        (make_profile_message("bob", "1960"), time_at(minutes=60)),
        (make_profile_message("eve", "1970"), time_at(minutes=61)),
    )
    scores.deliver(make_on_time_message("joe", 1.0, minutes=61))
    resume(start_query)
    expected += [("bob", "1960", "waited"), ("eve", None, "unmatched")]
    assert_rows(read_output(), expected)

    grace_join.finish()
    grace_join.finish()
    assert_rows(read_output(), [*expected, ("joe", None, "unmatched")])
    with pytest.raises(RuntimeError, match="finished"):
        start_query()


def test_grace_join_stores_pending_scores_incrementally(
    spark, scores, changes, output, run
):
    grace_join = grace.GracePeriodJoin(spark, output, run)
    with session_settings(spark, {SMALL_PART_BYTES.key: 0}):
        for minute, customer_ids in enumerate((range(2000), [7])):
            scores.deliver(
                *(
                    make_on_time_message(f"user{i}", minute, minutes=minute)
                    for i in customer_ids
                )
            )
            grace_join.start(scores.source, changes.source).awaitTermination()
    latest_part = max(Path(run.state_path("waiting")).glob("v*"))
    assert_rows(
        spark.read.parquet(str(latest_part)).select("customer", "score"),
        [("user7", "1")],
    )
    grace_join.finish()
    assert output.read(spark, grace.ENRICHED_SCHEMA).count() == 2001


def test_changing_grace_period_does_not_duplicate_or_drop_scores(
    spark, scores, changes, output, run
):
    with session_settings(spark, {SMALL_PART_BYTES.key: 0}):
        for arrival_minutes, grace_minutes in (
            (range(30), 60),
            ([70], 60),
            ([5, 80], 600),
            ([90], 1),
        ):
            scores.deliver(
                *(
                    make_on_time_message("ann", 1.0, minutes=minute)
                    for minute in arrival_minutes
                )
            )
            grace_join = grace.GracePeriodJoin(
                spark, output, run, timedelta(minutes=grace_minutes)
            )
            grace_join.start(scores.source, changes.source).awaitTermination()
    grace_join.finish()
    assert_rows(
        output.read(spark, "msg_offset bigint"), [(offset,) for offset in range(34)]
    )


def test_grace_join_emits_each_score_exactly_once_in_earliest_eligible_batch(
    spark, scores, changes, output, run, resume
):
    rng = random.Random(0)
    pending, profiles, expected, watermark = [], [], [], -100

    def get_expected_match(customer: str, minute: int) -> tuple[int, str | None, str]:
        customer_profiles = sorted(
            (ts, year) for name, ts, year in profiles if name == customer
        )
        if known_years := [year for ts, year in customer_profiles if ts <= minute]:
            return minute, known_years[-1], "known"
        if customer_profiles and customer_profiles[0][0] <= minute + 60:
            return *customer_profiles[0], "waited"
        return minute + 60, None, "unmatched"

    # Profiles are read up to an hour late, and the allowed skew changes from run to run.
    for batch_id, (now, skew) in enumerate(
        [(20, 10), (40, 10), (60, 40), (90, 10), (120, 0)]
    ):
        new_scores = [
            (f"user{rng.randrange(80)}", now - rng.randrange(20)) for _ in range(150)
        ]
        profile_times = [now, *(now - rng.randrange(60) for _ in range(19))]
        years = map(str, range(1900 + len(profiles), 2100))
        new_profiles = [
            (f"user{rng.randrange(80)}", ts, year)
            for ts, year in zip(profile_times, years)
        ]
        scores.deliver(
            *(
                make_on_time_message(name, minute, minutes=minute)
                for name, minute in new_scores
            )
        )
        changes.deliver(
            *(
                (make_profile_message(name, year), time_at(minutes=ts))
                for name, ts, year in new_profiles
            )
        )
        options = replace(run, max_skew=timedelta(minutes=skew))
        grace_join = grace.GracePeriodJoin(spark, output, options)
        resume(partial(grace_join.start, scores.source, changes.source))

        profiles, watermark = profiles + new_profiles, max(watermark, now - skew)
        candidates = [
            (*score, *get_expected_match(*score)) for score in pending + new_scores
        ]
        pending = [
            (name, minute) for name, minute, due, *_ in candidates if due >= watermark
        ]
        expected += [
            (batch_id, name, str(minute), *match)
            for name, minute, due, *match in candidates
            if due < watermark
        ]
    grace_join.finish()
    expected += [
        (5, name, str(minute), *get_expected_match(name, minute)[1:])
        for name, minute in pending
    ]
    assert {row[-1] for row in expected} == {"known", "waited", "unmatched"}
    output_df = spark.read.parquet(output.path)
    assert_rows(
        output_df.select("batch", "customer", "score", "birthYear", "match_kind"),
        expected,
    )


@pytest.mark.parametrize("max_batch_bytes", [None, 1])
def test_grace_join_emits_scores_while_change_topic_is_idle(
    spark, scores, changes, output, run, max_batch_bytes
):
    change_topic = replace(changes.source, max_batch_bytes=max_batch_bytes)
    changes.deliver((make_profile_message("ann", "1950"), START_TIME))
    for day in (1, 2):
        scores.deliver(make_on_time_message("ann", day, days=day))
        grace.start_grace_join(
            spark, scores.source, change_topic, output, run
        ).awaitTermination()
    assert_rows(output.read(spark, "score string, match_kind string"), [("1", "known")])


def test_alert_feed_emits_alerts_while_change_topic_is_idle(
    spark, scores, changes, output, run, resume
):
    start_query = partial(
        start_alert_feed, spark, scores.source, changes.source, output, run
    )
    changes.deliver((make_profile_message("ann", "1950"), time_at(hours=1)))
    for message in (
        make_on_time_message("ann", -5.0, microseconds=1999),
        make_on_time_message("bob", 1.0, days=4),
    ):
        scores.deliver(message, (None, START_TIME))
        resume(start_query)
    raised_alert = compact(
        customer="ann", kind="raised", alertTime="2024-03-04T00:00:00.001Z"
    )
    silence_alert = compact(
        customer="ann",
        kind="silent",
        alertTime="2024-03-07T00:00:00.001Z",
        birthYear="1950",
    )
    assert_rows(
        output.read(spark, KEYED_RECORD_SCHEMA),
        [("ann", raised_alert), ("ann", silence_alert)],
    )


def test_batch_stores_sessions_only_for_updated_customers(spark, scores, output, run):
    with session_settings(spark, {SMALL_PART_BYTES.key: 0}):
        for customer_ids in (range(2000), [7]):
            scores.deliver(
                *(make_on_time_message(f"user{i}", 1.0) for i in customer_ids)
            )
            sessions.start_visits(spark, scores.source, output, run).awaitTermination()
    latest_part = max((Path(output.path) / "_open").glob("v*"))
    assert_rows(
        spark.read.parquet(str(latest_part)).select("customer", "readings"),
        [("user7", 2)],
    )
    assert sessions.read_visits(spark, output.path).count() == 2000


def test_open_alert_persists_across_restarts(spark, scores, output, run, resume):
    for minute, score in enumerate([3.0, -5.0, -9.0, -0.1, 0.0]):
        scores.deliver(make_on_time_message("ann", score, minutes=minute))
        resume(partial(transitions.start_alerts, spark, scores.source, output, run))
    alerts_df = spark.read.parquet(output.path).select("score", "alert_state")
    assert_rows(alerts_df, [(-5.0, "raised"), (0.0, "cleared")])


def test_silence_alert_is_emitted_before_next_customer_reading(
    spark, scores, output, run, resume
):
    start_query = partial(
        sessions.start_silence_alerts, spark, scores.source, output, run
    )
    scores.deliver(
        make_on_time_message("ann", 1.0), make_on_time_message("bob", 1.0, hours=72)
    )
    resume(start_query)
    assert spark.read.parquet(output.path).isEmpty()
    for message in (
        make_on_time_message("bob", 1.0, hours=72, microseconds=1),
        make_on_time_message("ann", 1.0, hours=99),
    ):
        scores.deliver(message)
        resume(start_query)
        assert_rows(
            spark.read.parquet(output.path).drop("batch"),
            [("ann", START_TIME, time_at(hours=72))],
        )


def test_lagging_partition_does_not_trigger_false_silence_alert(
    spark, scores, output, run, resume
):
    skew_tolerant_run = replace(run, max_skew=timedelta(hours=1))
    start_query = partial(
        sessions.start_silence_alerts, spark, scores.source, output, skew_tolerant_run
    )
    scores.deliver(
        make_on_time_message("ann", 1.0), make_on_time_message("bob", 1.0, hours=72.5)
    )
    resume(start_query)
    scores.deliver(
        make_on_time_message("ann", 1.0, hours=71.9),
        make_on_time_message("bob", 1.0, hours=80),
    )
    resume(start_query)
    assert spark.read.parquet(output.path).isEmpty()


def test_late_reading_merges_two_sessions(spark, scores, output, run, resume):
    start_query = partial(sessions.start_visits, spark, scores.source, output, run)
    scores.deliver(
        make_on_time_message("ann", 1.0), make_on_time_message("ann", 2.0, minutes=60)
    )
    resume(start_query)
    assert sessions.read_visits(spark, output.path).count() == 2
    scores.deliver(
        (risk("ann", 6.0, time_at(minutes=30)), time_at(hours=24)),
        make_on_time_message("bob", 0.0, days=3),
    )
    resume(start_query)
    closed_sessions_df = spark.read.parquet(output.path).drop("batch")
    assert_rows(closed_sessions_df, [("ann", START_TIME, time_at(minutes=60), 3, 3.0)])


def test_hourly_windows_accept_allowed_lateness_and_quarantine_out_of_range_readings(
    spark, tmp_path, scores, output, run, resume
):
    quarantine_path = str(tmp_path / "aside")
    start_query = partial(
        windows.start_hourly, spark, scores.source, output.path, run, quarantine_path
    )
    scores.deliver(
        make_on_time_message("ann", 1.0),
        (risk("early", 9.0, time_at(minutes=6)), START_TIME),
    )
    resume(start_query)
    scores.deliver(
        (risk("bob", 3.0), time_at(hours=24)), (risk("late", 9.0), time_at(hours=25))
    )
    resume(start_query)
    assert_rows(
        windows.read_hourly(spark, output.path), [(START_TIME, 2, 2.0, 1.0, 3.0)]
    )
    assert_rows(
        spark.read.parquet(quarantine_path).select("customer"), [("early",), ("late",)]
    )


def test_out_of_order_score_does_not_overwrite_newer_score(
    spark, scores, changes, output, run, resume
):
    sources = scores.source, changes.source
    start_query = partial(totals.start_customer_risk, spark, *sources, output.path, run)
    scores.deliver(make_on_time_message("ann", 2.0, hours=1))
    resume(start_query)
    scores.deliver((risk("ann", 1.0), time_at(hours=2)))
    changes.deliver((make_profile_message("ann", "1950-01-01"), time_at(hours=2)))
    resume(start_query)
    assert_rows(
        totals.read_customer_risk(spark, output.path),
        [("ann", 2.0, time_at(hours=1), "1950")],
    )


def test_routing_partitions_by_route_and_preserves_dead_letter_bytes(
    spark, changes, output, run, resume
):
    # The malformed bytes are synthetic test data.
    for message in (b"\xff{", make_profile_message("ann", "1950")):
        changes.deliver((message, START_TIME))
        resume(partial(topics.start_routing, spark, changes.source, output.path, run))
    routed_df = spark.read.parquet(output.path).select("route", "raw_message")
    assert_rows(routed_df, [("dead_letter", b"\xff{"), ("customers", None)])
    assert (Path(output.path) / "route=dead_letter").is_dir()
