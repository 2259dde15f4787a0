"""The combined feed of low-score and inactivity alerts, enriched with birth year, as keyed JSON."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from scorewire.functions.times import format_utc_timestamp
from scorewire.operators.rows import to_keyed_json
from scorewire.records.risk import readings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER, Topic
from scorewire.streaming.grace import GracePeriodJoin
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions
from scorewire.streaming.sessions import INACTIVITY_TIMEOUT, InactivityDetector
from scorewire.streaming.sinks import KEYED_RECORD_SCHEMA, Sink
from scorewire.streaming.transitions import (
    CLEAR_AT,
    RAISE_AT,
    extract_alert_signals,
    create_alert_detector,
)


class AlertFeed(GracePeriodJoin):
    """A `GracePeriodJoin` with a zero grace period, whose events are each micro-batch's alerts."""

    def __init__(
        self,
        spark: SparkSession,
        sink: Sink,
        run: RunOptions,
        raise_at: float = RAISE_AT,
        clear_at: float = CLEAR_AT,
        limit: timedelta = INACTIVITY_TIMEOUT,
    ):
        super().__init__(spark, sink, run, grace=timedelta(0))
        self._thresholds = raise_at, clear_at
        self._low_scores = create_alert_detector(spark, run)
        self._silences = InactivityDetector(spark, run, limit)

    def _parse(self, risk_messages: DataFrame) -> DataFrame:
        return readings(risk_messages).drop("risk_time")

    def _events(self, parsed_df: DataFrame, batch_id: int) -> DataFrame:
        transitions_df = self._low_scores.advance(
            extract_alert_signals(parsed_df, *self._thresholds), batch_id
        )
        # An inactivity alert has no source message. Its synthetic partition and offset only
        # serve to distribute these alerts across tasks.
        inactivity_df = self._silences.advance(parsed_df, batch_id).select(
            "alert_ts",
            lit(-1),
            xxhash64("customer", "alert_ts"),
            "customer",
            lit("silent"),
        )
        kind_col = col("alert_state").alias("kind")
        return transitions_df.select(*ARRIVAL_ORDER, "customer", kind_col).union(
            inactivity_df
        )

    def _records(self, enriched_df: DataFrame) -> DataFrame:
        alert_time = format_utc_timestamp(col("msg_ts"), digits=3).alias("alertTime")
        return to_keyed_json(
            enriched_df.select("customer", "kind", alert_time, "birthYear"), "customer"
        )


def start_alert_feed(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    sink: Sink,
    run: RunOptions,
    raise_at: float = RAISE_AT,
    clear_at: float = CLEAR_AT,
    limit: timedelta = INACTIVITY_TIMEOUT,
    end_of_input: bool = False,
) -> StreamingQuery:
    """Publish each 'raised', 'cleared' and 'silent' alert with the birth year as of the alert time.

    An alert is buffered until the topics advance `run.max_skew` past it, so keep that value small.
    `end_of_input` signals that no more messages will arrive, which flushes all buffered alerts.
    """
    feed = AlertFeed(spark, sink, run, raise_at, clear_at, limit)
    return feed.start(risk_topic, change_topic, end_of_input)


def stream_alert_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a single care-team feed of low-score and inactivity alerts, with birth years.

    Returns one record per alert. The `key` is the customer, and the `value` is JSON with
    `customer`, `kind`, `alertTime` and, if a profile had arrived by then, `birthYear`.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, CHANGE_TOPIC, in_arrival_order=True)
    feed = AlertFeed(spark, replay.output, replay.run)
    for topics in replay.periods():
        feed.start(*topics).awaitTermination()
    feed.finish()
    return replay.output.read(spark, KEYED_RECORD_SCHEMA)
