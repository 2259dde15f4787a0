"""Tests for replaying archives as streaming sources."""

from itertools import pairwise
from pathlib import Path

import pytest

from scorewire.settings import REPLAY_BYTES_PER_CORE, session_settings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER
from scorewire.streaming.replay import Replay
from scorewire.streaming.topics import start_risk_events
from tests.compare import collect_rows
from tests.inputs import Archive, time_at
from tests.messy import LARGE_SCALE_SETTINGS


@pytest.mark.parametrize(
    "table", [RISK_TOPIC, CHANGE_TOPIC], ids=lambda table: table.name
)
def test_large_archive_is_fully_replayed_in_arrival_order(spark, messy_dir, table):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        replay = Replay(spark, messy_dir, table, in_arrival_order=True)
    delivered, periods = set(), []
    for (topic,) in replay.periods():
        cumulative_rows = set(collect_rows(topic.history(spark).select(*ARRIVAL_ORDER)))
        periods.append(cumulative_rows - delivered)
        delivered = cumulative_rows
    assert len(periods) >= 3
    assert all(max(earlier) < min(later) for earlier, later in pairwise(periods))
    assert len(delivered) == table.read(spark, messy_dir).count()
    assert not Path(topic.path).parent.exists()


def test_shuffled_archive_produces_one_file_per_core_per_period(spark, tmp_path):
    archive = Archive()
    for i in range(4000):
        archive.reading("ann", 1.0, time_at(minutes=i))
    data_dir = archive.write(tmp_path, files=20)
    num_cores = spark.sparkContext.defaultParallelism
    bytes_per_core = RISK_TOPIC.size(spark, data_dir) // (20 * num_cores) + 1
    settings = {
        REPLAY_BYTES_PER_CORE.key: bytes_per_core,
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    with session_settings(spark, settings):
        periods = Replay(spark, data_dir, RISK_TOPIC, in_arrival_order=True).periods()
        file_counts = [len(topic.history(spark).inputFiles()) for (topic,) in periods]
    assert file_counts == [num_cores * period for period in range(1, 21)]


def test_unordered_replay_reads_archive_in_place(spark, messy_dir):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        replay = Replay(spark, messy_dir, RISK_TOPIC)
    ((topic,),) = replay.periods()
    query = start_risk_events(spark, topic, replay.output, replay.run)
    query.awaitTermination()
    assert topic.path == RISK_TOPIC.path(messy_dir)
    assert len(query.recentProgress) > 1
