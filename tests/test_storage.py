"""Tests for failure recovery and idempotency of table writes, and for scratch data handling."""

import zlib
from collections import defaultdict
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, raise_error

from scorewire.catalog import ARCHIVE_JOBS, STORED_RESULTS
from scorewire.plans.customers.retention import inactive_customer_purge
from scorewire.plans.topics.cleaning import validate_and_load
from scorewire.plans.topics.daily import DailyRiskTable, risk_daily_incremental
from scorewire.plans.topics.republishing import lost_scores_republish
from scorewire.settings import SMALL_PART_BYTES, session_settings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import TopicFolder
from scorewire.storage import daily_archive
from scorewire.storage.daily_archive import DailyArchive
from scorewire.storage.files import Location
from scorewire.storage.outputs import BatchFolder, VersionedTable, read_table
from scorewire.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_shared_root,
)
from scorewire.streaming.archiving import start_topic_archive, stream_topic_archive
from scorewire.streaming.run import RunOptions
from scorewire.streaming.sinks import FolderSink
from tests.compare import assert_rows, collect_rows
from tests.inputs import START_TIME, Archive, time_at, make_profile_message, risk


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_unit_counts(spark, num_keys: int) -> DataFrame:
    return spark.range(num_keys, numPartitions=1).withColumn("n", lit(1))


def with_injected_failure(rows: DataFrame) -> DataFrame:
    return rows.filter(raise_error("disk on fire").isNull())


def test_merge_is_idempotent_and_rejects_stale_version(spark):
    table = VersionedTable(spark, combine=add_up)
    for version in (0, 1, 1, 2, 2):
        table.merge(make_unit_counts(spark, 1), version)
    assert_rows(table.read(), [(0, 3)])
    assert_rows(table.read(before=2), [(0, 2)])
    with pytest.raises(ValueError, match="new checkpoint needs a new table"):
        table.merge(make_unit_counts(spark, 1), 0)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), add_up).merge(
        make_unit_counts(spark, 1)
    )
    existing_paths = set(tmp_path.rglob("*"))
    for write in (table.merge, table.replace):
        with pytest.raises(PySparkException, match="disk on fire"):
            write(with_injected_failure(make_unit_counts(spark, 5)))
    assert_rows(table.read(), [(0, 1)])
    assert existing_paths <= set(tmp_path.rglob("*"))


def test_small_merges_are_compacted_without_rewriting_large_part(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), add_up, keep_versions=2)
    with session_settings(spark, {SMALL_PART_BYTES.key: 0}):
        large_files = set(
            table.merge(make_unit_counts(spark, 50_000)).read().inputFiles()
        )
        for _ in range(16):
            table.merge(make_unit_counts(spark, 2))
    assert large_files <= set(table.read().inputFiles())
    assert len(list(tmp_path.iterdir())) <= 6
    assert_rows(table.read().filter("id < 3"), [(0, 17), (1, 17), (2, 1)])


def test_table_cleanup_preserves_files_from_previous_runs(spark, tmp_path):
    open_table = partial(VersionedTable, spark, str(tmp_path), keep_versions=2)
    open_table().replace(make_unit_counts(spark, 1))
    (tmp_path / "notes.txt").write_text("somebody else's")
    existing_paths = set(tmp_path.rglob("*"))
    table = open_table()
    for num_keys in range(2, 6):
        table.replace(make_unit_counts(spark, num_keys))
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert [Path(path).name for path in table.obsolete_paths()] == [
        "v00000000-00000000"
    ]
    assert read_table(spark, str(tmp_path)).count() == 5


def test_batch_append_is_idempotent(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path / "out"))
    assert folder.read("id bigint").isEmpty()
    for batch_id in (0, 1, 1):
        folder.append(spark.range(1), batch_id)
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(0, 0), (0, 1)])
    with pytest.raises(ValueError, match="new checkpoint needs a new folder"):
        folder.append(spark.range(1), 0)


@pytest.mark.parametrize(
    "name",
    [
        "log_risk",
        "cdc_birthyear",
        "risk_join",
        "risk_validate_quarantine",
        "risk_sources_merge",
        "customer_upsert",
        "risk_daily_incremental",
        "approx_active_customers",
    ],
)
def test_job_rerun_is_idempotent(spark, tiny_dir, tmp_path, name):
    job = partial(ARCHIVE_JOBS[name], spark, tiny_dir, table_path=str(tmp_path))
    first_run_rows = collect_rows(job())
    assert_rows(job(), first_run_rows)
    if name in STORED_RESULTS:
        assert_rows(STORED_RESULTS[name](spark, str(tmp_path)), first_run_rows)


def test_interrupted_load_can_be_retried(spark, tmp_path):
    archive = Archive().reading("ann", 2.0).reading("ann", 2.0)
    messages_df = RISK_TOPIC.read(spark, archive.write(tmp_path))
    table = DailyRiskTable(spark)
    table.load(messages_df.filter("msg_offset = 0"), 1)
    with pytest.raises(PySparkException, match="disk on fire"):
        table.load(messages_df.withColumn("msg_value", raise_error("disk on fire")), 2)
    assert table.finished_loads() == [1]
    for load_no in (2, 1, 2):
        table.load(messages_df, load_no)
    assert_rows(table.read(), [("ann", START_TIME.date(), 2, 2.0, 2.0, 2.0, 2)])


def test_incremental_loads_match_full_load_with_new_data_and_boundaries(
    spark, tmp_path
):
    archive = Archive()
    table_path = str(tmp_path / "table")
    # Per run: new messages as (arrival day, partition), some out of order, and load boundaries.
    runs = [
        ([(1, 0), (2, 0)], [5, 10]),
        ([(12, 0), (3, 0), (7, 0), (0, 1)], [5, 10]),
        ([(12, 0), (11, 0), (1, 0), (30, 1)], [5, 10]),
        ([], [5, 10, 20]),
    ]
    for i, (arrivals, boundary_days) in enumerate(runs):
        for day, partition in arrivals:
            archive.risk(
                risk("ann", day, time_at(days=day % 2)),
                time_at(days=day),
                partition=partition,
            )
        data_dir = archive.write(tmp_path / str(i))
        boundaries = [time_at(days=day) for day in boundary_days]
        full_load_df = risk_daily_incremental(spark, data_dir, boundaries=[]).drop(
            "last_load"
        )
        incremental_df = risk_daily_incremental(spark, data_dir, table_path, boundaries)
        assert_rows(incremental_df.drop("last_load"), collect_rows(full_load_df))
    assert_rows(incremental_df.agg(F.sum("readings")), [(10,)])


def test_incremental_loads_handle_thousands_of_topic_partitions(spark, tmp_path):
    archive, num_partitions = Archive(), 3000
    for day in (1, 7):
        for partition in range(num_partitions):
            # A few partitions, interleaved with the rest, first appear in the second load.
            if day == 7 or partition % 1000 != 500:
                archive.risk(
                    risk("ann", 2.0), time_at(days=day), partition=partition, offset=day
                )
    incremental_df = risk_daily_incremental(
        spark, archive.write(tmp_path), boundaries=[time_at(days=5)]
    )
    assert_rows(
        incremental_df,
        [("ann", START_TIME.date(), 2 * num_partitions - 3, 2.0, 2.0, 2.0, 2)],
    )


def test_interrupted_compaction_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    archive = Archive()
    output_dir = tmp_path / "daily"
    for i in range(12):
        archive.reading("ann", i, time_at(days=i % 2))
    messages_df = RISK_TOPIC.read(spark, archive.write(tmp_path))
    batches = [
        messages_df.filter(floor(col("msg_offset") / 4) == batch_id)
        for batch_id in range(3)
    ]
    first_run = DailyArchive(spark, str(output_dir))
    original_move_to = Location.move_to
    for batch_id in (0, 1, 1):
        first_run.append(batches[batch_id], batch_id)
    other_day_files = set((output_dir / "arrival_day=2024-03-05").iterdir())

    def fail_between_renames(source: Location, target: Location) -> None:
        if "_compacted/arrival_day" in source.path:
            raise OSError("power cut")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "move_to", fail_between_renames)
        first_run.compact(START_TIME.date())
    second_run = DailyArchive(spark, str(output_dir))
    for batch_id in (1, 2):
        second_run.append(batches[batch_id], batch_id)
    second_run.compact(START_TIME.date())
    second_run.remove_replaced()
    assert_rows(
        pq.read_table(output_dir).drop_columns("arrival_day"), collect_rows(messages_df)
    )
    assert len(list((output_dir / "arrival_day=2024-03-04").glob("*.parquet"))) == 1
    assert other_day_files < set((output_dir / "arrival_day=2024-03-05").iterdir())
    assert len(second_run.replaced_paths()) == 2


def test_archiving_reads_batch_once_and_writes_one_file_per_day(spark, tmp_path):
    archive = Archive()
    output_dir = tmp_path / "daily"
    # The null, empty, malformed and duplicate messages are synthetic test data.
    for i, value in enumerate([None, "", b"\xff{", risk("ann", 1.0)] * 21):
        archive.risk(value, time_at(days=i % 3), offset=i % 48, key=value)
    topic = TopicFolder(RISK_TOPIC.path(archive.write(tmp_path, files=4)))
    run_options = RunOptions(str(tmp_path / "checkpoint"), until_end=True, partitions=2)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    ):
        query = start_topic_archive(spark, topic, str(output_dir), run_options)
    query.awaitTermination()
    assert_rows(
        pq.read_table(output_dir).drop_columns("arrival_day"),
        collect_rows(topic.history(spark)),
    )
    assert query.lastProgress.numInputRows == len(archive.rows["risk_topic"])
    assert len(list(output_dir.glob("arrival_day=*/*.parquet"))) == 3


@pytest.mark.parametrize("adaptive", [True, False])
def test_high_volume_day_is_archived_by_multiple_tasks(spark, tmp_path, adaptive):
    archive = Archive()
    output_dir = tmp_path / "daily"
    for i in range(4000):
        archive.reading("ann", i)
    topic = TopicFolder(RISK_TOPIC.path(archive.write(tmp_path, files=8)))
    run_options = RunOptions(str(tmp_path / "checkpoint"), until_end=True)
    settings = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        "spark.sql.files.maxPartitionBytes": "64k",
    }
    with session_settings(spark, settings):
        start_topic_archive(
            spark, topic, str(output_dir), run_options
        ).awaitTermination()
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in output_dir.glob("arrival_day=*/*.parquet")
    ]
    assert sum(row_counts) == 4000
    assert max(row_counts) <= 1000


@pytest.mark.parametrize("files", [1, 2])
def test_compaction_sorts_partition_and_shuffles_only_for_multiple_files(
    spark, tmp_path, monkeypatch, capsys, files
):
    archive = Archive()
    partition_dir = tmp_path / "daily" / "arrival_day=2024-03-04"
    for i in range(40):
        archive.reading("ann", i)
    messages_df = RISK_TOPIC.read(spark, archive.write(tmp_path))
    daily_table = DailyArchive(spark, str(partition_dir.parent))
    for batch_id in range(3):
        daily_table.append(
            messages_df.filter(col("msg_offset") % 3 == batch_id), batch_id
        )
    publish_spy = Mock(wraps=daily_archive.publish)
    monkeypatch.setattr(daily_archive, "publish", publish_spy)
    daily_table.compact(
        START_TIME.date(), Location(spark, str(partition_dir)).size() // files + 1
    )
    offsets = [
        pq.read_table(file)["msg_offset"].to_pylist()
        for file in partition_dir.glob("*.parquet")
    ]
    assert len(offsets) == files and sum(sorted(offsets), []) == list(range(40))
    publish_spy.call_args.args[0].explain()
    assert ("Exchange" in capsys.readouterr().out) == (files > 1)


def test_compacted_archive_manifest_reconciles_with_source_messages(
    spark, messy_dir, either_scale
):
    groups = defaultdict(list)
    for table in (RISK_TOPIC, CHANGE_TOPIC):
        for offset, partition, _, key, value, arrival_time, _ in collect_rows(
            table.read(spark, messy_dir)
        ):
            groups[table.name, arrival_time.date(), partition].append(
                (offset, key, value)
            )
    expected = []
    for group_key, messages in groups.items():
        offsets, keys, values = zip(*messages)
        sums = (
            sum(map(metric_fn, filter(None, keys + values)))
            for metric_fn in (len, zlib.crc32)
        )
        stats = len(messages), min(offsets), max(offsets), values.count(None)
        expected.append((*group_key, *stats, *sums))
    assert_rows(stream_topic_archive(spark, messy_dir), expected)


def test_purge_removes_erased_rows_from_all_files(spark, tmp_path):
    data_dir = (
        Archive()
        .reading(" ANN", 1.0)
        .reading("bob", 1.0, time_at(days=28, microseconds=-1))
        .reading("", 1.0)
        .change(make_profile_message("ann", "1950"), time_at(days=28))
        .exported("Bob", "1960")
        .write(tmp_path / "archive")
    )
    purge = partial(inactive_customer_purge, spark, data_dir, str(tmp_path / "tables"))
    expected = [("parse_risk", 3, 1, 2, 1, 1), ("log_risk", 0, 0, 0, 0, 0)]
    expected += [("cdc_birthyear", 1, 0, 1, 0, 1), ("customer_export", 1, 1, 0, 1, 0)]
    assert_rows(purge(), expected)
    files = (tmp_path / "tables").rglob("*.parquet")
    assert "bob" not in str([pq.read_table(file).to_pylist() for file in files]).lower()
    assert_rows(purge().agg(F.sum("rows_erased"), F.sum("rows_after")), [(0, 3)])


def test_lost_scores_are_republished_once_after_sink_failure(spark, tmp_path):
    log_lines = [
        f"INFO: Risk for customer: x {risk(name, 4.5)}"
        for name in ("ann", "ann", "bob")
    ]
    archive = (
        Archive()
        .log_file(1, [*log_lines, f"FINE: {risk('eve', 1e9)}"])
        .reading("bob", "4.50")
    )
    data_dir = archive.write(tmp_path / "archive")
    sink = FolderSink(str(tmp_path / "topic"))
    republish = partial(
        lost_scores_republish, spark, data_dir, table_path=str(tmp_path / "sent")
    )
    with pytest.raises(OSError, match="broker down"):
        republish(Mock(append=Mock(side_effect=OSError("broker down"))))
    assert_rows(
        republish(sink).drop("value"),
        [("ann", START_TIME, 4.5), ("eve", START_TIME, 1e9)],
    )
    assert republish(sink).isEmpty()
    for (value,) in collect_rows(sink.read(spark, "value string")):
        archive.risk(value)
    assert len(archive.rows["risk_topic"]) == 3
    assert lost_scores_republish(spark, archive.write(tmp_path / "repaired")).isEmpty()


def test_quarantine_preserves_raw_bytes(spark, tmp_path):
    # The malformed bytes are synthetic test data.
    data_dir = Archive().reading("ann", 2.0).risk(b"\xff{", key="k").write(tmp_path)
    tables = validate_and_load(RISK_TOPIC.read(spark, data_dir))
    assert_rows(tables.readings, [(START_TIME, 0, 0, "ann", 2.0, START_TIME)])
    assert_rows(tables.quarantine, [(START_TIME, 0, 1, "malformed", b"k", b"\xff{")])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY)) and file.exists()
    assert not file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    for master in ("yarn", "local-cluster[2,1,1024]"):
        mock_spark.sparkContext.master = master
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
            get_shared_root(mock_spark)
