"""Streaming jobs that ingest a folder of log files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from scorewire.records.logs import RISK_MARKER, RISK_PHRASE, log_level
from scorewire.records.views import register_logged_risk_view
from scorewire.sources.archive import APP_LOG
from scorewire.sources.folders import (
    read_lines_stream,
    read_parquet_stream,
    write_lines,
)
from scorewire.storage.outputs import VersionedTable
from scorewire.storage.scratch import create_scratch_folder, scratch_scope
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_appending, start_merging
from scorewire.streaming.sinks import FolderSink, Sink

LEVEL_COUNTS_SCHEMA = (
    "server_name string, log_level string, line_count bigint, risk_lines bigint"
)


def _replay_log_files(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> FolderSink:
    """Replay the archived log through a job in its original text format, and return the sink."""
    replay = Replay(spark, data_dir, APP_LOG)
    with scratch_scope():
        log_dir = (create_scratch_folder(spark) / "logs").path
        write_lines(APP_LOG.read(spark, data_dir), "line_text", log_dir)
        lines = read_lines_stream(spark, log_dir, replay.batch_bytes)
        start_query(lines, replay.output, replay.run).awaitTermination()
    return replay.output


def start_line_archive(lines: DataFrame, sink: Sink, run: RunOptions) -> StreamingQuery:
    """Append each line's `value` to the sink unchanged."""
    return start_appending(lines.select("value"), sink, run)


def stream_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every line written to the log folder before log rotation removes it.

    Returns one row per line, with the raw text in `value`. Empty and duplicate lines are kept.
    """
    return _replay_log_files(spark, data_dir, start_line_archive).read(
        spark, "value string"
    )


def start_log_risk(
    lines: DataFrame,
    sink: Sink,
    run: RunOptions,
    marker: str = RISK_MARKER,
    drop_malformed: bool = False,
) -> StreamingQuery:
    """Append the risk record from each line with `marker`; malformed ones yield nulls by default."""
    return start_appending(
        register_logged_risk_view(lines, marker, drop_malformed), sink, run
    )


def stream_log_risk(
    spark: SparkSession, data_dir: str, marker: str = RISK_MARKER
) -> DataFrame:
    """Extract risk scores from incoming log files, as a fallback when the topic is unavailable.

    Returns one row per line with the risk marker: `customer` and `score` as strings, and
    `riskDate`. A line with malformed JSON yields a row of nulls.
    """
    output = _replay_log_files(spark, data_dir, partial(start_log_risk, marker=marker))
    return output.read(spark, "customer string, score string, riskDate date")


def _merge_level_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("server_name", "log_level").agg(
        F.sum("line_count").alias("line_count"), F.sum("risk_lines").alias("risk_lines")
    )


def start_level_counts(
    server_lines: DataFrame, table_path: str, run: RunOptions
) -> StreamingQuery:
    """Aggregate log lines, with `value` and `server_name` columns, into a table of running counts."""
    line = col("value")
    counts = server_lines.select(
        "server_name",
        log_level(line).alias("log_level"),
        lit(1).alias("line_count"),
        line.contains(RISK_PHRASE).cast("int").alias("risk_lines"),
    )
    table = VersionedTable(server_lines.sparkSession, table_path, _merge_level_counts)
    return start_merging(counts, table, run)


def read_level_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the running counts of all lines and lines mentioning risk, per server and log level."""
    return VersionedTable(spark, table_path, _merge_level_counts).read(
        LEVEL_COUNTS_SCHEMA
    )


def stream_log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running log counts per server, to detect servers that fail or stop scoring.

    Returns one row per `server_name` and `log_level` ('NONE' for lines without a level), with the
    total `line_count` and the number of `risk_lines`.
    """
    replay = Replay(spark, data_dir, APP_LOG)
    log_stream = read_parquet_stream(
        spark, APP_LOG.path(data_dir), APP_LOG.schema, replay.batch_bytes
    )
    lines = log_stream.withColumnRenamed("line_text", "value")
    start_level_counts(lines, replay.output.path, replay.run).awaitTermination()
    return read_level_counts(spark, replay.output.path)
