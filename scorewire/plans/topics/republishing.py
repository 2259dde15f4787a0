"""Republish scores that appear only in the logs to the risk topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from scorewire.functions.json_text import to_json_record
from scorewire.functions.times import format_utc_timestamp
from scorewire.plans.logs.risk_lines import find_missed_readings
from scorewire.plans.topics.recovery import SCORE_EVENT_KEY
from scorewire.records.logs import RISK_MARKER, parse_logged_readings
from scorewire.records.risk import readings
from scorewire.schemas import RISK_SCHEMA
from scorewire.sources.archive import APP_LOG, RISK_TOPIC
from scorewire.storage.files import Location
from scorewire.storage.outputs import BatchFolder
from scorewire.storage.scratch import create_scratch_folder
from scorewire.streaming.sinks import FolderSink, Sink

_REPAIR_SCHEMA = "key string, risk_time timestamp, score double, value string"


def recover_missing_scores(
    log_lines: DataFrame, known_events: DataFrame, marker: str = RISK_MARKER
) -> DataFrame:
    """Build one keyed risk message for each logged score event that is not in `known_events`."""

    def flag_events(events: DataFrame, is_known: bool) -> DataFrame:
        return events.select(*SCORE_EVENT_KEY, lit(is_known).alias("is_known"))

    return (
        flag_events(parse_logged_readings(log_lines, "line_text", marker), False)
        .union(flag_events(find_missed_readings(log_lines, marker), False))
        .union(flag_events(known_events, True))
        .groupBy(*SCORE_EVENT_KEY)
        .agg(bool_or("is_known").alias("is_known"))
        .filter(~col("is_known"))
        .withColumn("riskDate", format_utc_timestamp(col("risk_time"), digits=6))
        .withColumn("value", to_json_record(*RISK_SCHEMA.names))
        .select(col("customer").alias("key"), "risk_time", "score", "value")
    )


def lost_scores_republish(
    spark: SparkSession,
    data_dir: str,
    publish_to: Sink | None = None,
    table_path: str | None = None,
    marker: str = RISK_MARKER,
) -> DataFrame:
    """Republish logged scores that are missing or corrupt in the risk topic.

    Returns one row per record published by this run, with the customer as `key`, the `risk_time`
    and `score`, and the risk JSON as `value`. Records are written to an outbox at `table_path`
    before publishing, so a rerun completes an interrupted run and does not resend records, even if
    they have not reached the topic archive yet.
    """
    if publish_to is not None and table_path is None:
        raise ValueError(
            "publishing needs a table path, to remember what has been sent"
        )
    root = (
        create_scratch_folder(spark)
        if table_path is None
        else Location(spark, table_path)
    )
    sink = publish_to or FolderSink((root / "published").path)
    outbox = BatchFolder(spark, (root / "records").path)
    commit_dir = root / "receipts"

    def publish_batch(records: DataFrame, batch_id: int) -> DataFrame:
        staged = outbox.append(records, batch_id)
        sink.append(staged, batch_id)
        (commit_dir / str(batch_id)).write_text("")
        return staged

    batch_id, published = len(commit_dir.names()), outbox.read(_REPAIR_SCHEMA).limit(0)
    if outbox.has(batch_id):
        batch_id, published = batch_id + 1, publish_batch(published, batch_id)
    known_events = readings(RISK_TOPIC.read(spark, data_dir)).select(*SCORE_EVENT_KEY)
    known_events = known_events.union(outbox.read(_REPAIR_SCHEMA).drop("value"))
    return published.union(
        publish_batch(
            recover_missing_scores(APP_LOG.read(spark, data_dir), known_events, marker),
            batch_id,
        )
    )
