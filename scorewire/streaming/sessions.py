"""Sessionization jobs that derive visits and inactivity alerts from gaps in a customer's readings.

Spark's built-in session windows only emit a session once it has closed. These jobs store open
sessions in their own state table instead, where they can be queried at any time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scorewire.functions.times import to_micros, add_duration
from scorewire.operators.joins import filter_by_keys
from scorewire.operators.sessions import Measures, merge_sessions
from scorewire.records.risk import MAX_LATENESS, parse_on_time_readings, readings
from scorewire.sources.archive import RISK_TOPIC
from scorewire.sources.topics import Topic
from scorewire.storage.outputs import BatchFolder, VersionedTable
from scorewire.storage.scratch import materialize
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_appending_batches
from scorewire.streaming.sinks import FolderSink, Sink

VISIT_SCHEMA = "customer string, start_time timestamp, end_time timestamp, readings bigint, mean_score double"
INACTIVITY_ALERT_SCHEMA = "customer string, last_ts timestamp, alert_ts timestamp"

INACTIVITY_TIMEOUT = timedelta(hours=72)

# Sentinel timestamp earlier than any arrival time, in epoch microseconds.
_NOT_STARTED_MICROS = -(2**55)


def _is_session_open(horizon_micros: int) -> Column:
    return col("end_time") >= timestamp_micros(lit(horizon_micros))


def _get_latest_session_versions(sessions_df: DataFrame) -> DataFrame:
    """Keep each customer's latest batch, since an update rewrites all of their (few) open sessions."""
    latest_batch_id = F.max("batch_id").over(Window.partitionBy("customer"))
    return (
        sessions_df.withColumn("newest", latest_batch_id)
        .filter("batch_id = newest")
        .drop("newest")
    )


class OpenSessionStore:
    """State store at `path` for each customer's open sessions, sessionized on the `time` column.

    A session closes when the *horizon* (latest arrival time minus `gap` and `lateness`) passes its
    end. Each batch shuffles and writes sessions only for customers with new events or a closing
    session. Stored rows older than the horizon are treated as expired and removed on compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str,
        gap: timedelta,
        lateness: timedelta,
        measures: Measures,
    ):
        self._time = time
        self._gap = gap
        self._measures = measures
        self._delay = to_micros(gap + lateness)
        self._horizon = _NOT_STARTED_MICROS
        self._table = VersionedTable(spark, path, self._compacted)

    def advance(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch into the state and return the sessions it closes. Idempotent on retry."""
        bounds = (col(self._time).alias(name) for name in ("start_time", "end_time"))
        intervals_df = events_df.select("customer", *bounds, *self._measures, "msg_ts")
        measures_with_arrival = {**self._measures, "msg_ts": F.max}
        sessions_df = materialize(
            merge_sessions(intervals_df, "customer", self._gap, measures_with_arrival)
        )
        batch_horizon = sessions_df.agg(
            F.max(unix_micros("msg_ts")) - self._delay
        ).first()[0]
        previous_horizon = self._table.notes(before=batch_id).get(
            "horizon", _NOT_STARTED_MICROS
        )
        self._horizon = (
            previous_horizon
            if batch_horizon is None
            else max(previous_horizon, batch_horizon)
        )

        sessions_df = sessions_df.drop("msg_ts")
        is_open = _is_session_open(self._horizon)
        if batch_id > 0:
            state_df = self._table.read(before=batch_id, combined=False).filter(
                _is_session_open(previous_horizon)
            )
            affected_keys_df = sessions_df.select("customer").union(
                state_df.filter(~is_open).select("customer")
            )
            affected_sessions_df = _get_latest_session_versions(
                filter_by_keys(state_df, affected_keys_df)
            )
            intervals_df = sessions_df.unionByName(
                affected_sessions_df.drop("batch_id")
            )
            sessions_df = materialize(
                merge_sessions(intervals_df, "customer", self._gap, self._measures)
            )
        open_df = sessions_df.filter(is_open).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        self._table.merge(open_df, batch_id, notes={"horizon": self._horizon})
        return sessions_df.filter(~is_open)

    def _compacted(self, sessions_df: DataFrame) -> DataFrame:
        """Keep current open sessions, sorted by end time so scans for closing ones can skip the rest."""
        current_df = _get_latest_session_versions(
            sessions_df.filter(_is_session_open(self._horizon))
        )
        return current_df.sortWithinPartitions("end_time")


def _get_open_visits_path(folder: str) -> str:
    """Return the open-visits path in the output folder. The underscore hides it from folder readers."""
    return f"{folder.rstrip('/')}/_open"


def _sessions_to_visits(sessions_df: DataFrame) -> DataFrame:
    mean_score = (col("score") / col("readings")).alias("mean_score")
    return sessions_df.select(
        "customer", "start_time", "end_time", "readings", mean_score
    )


def start_visits(
    spark: SparkSession,
    risk_topic: Topic,
    sink: Sink,
    run: RunOptions,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Append one visit per session of a customer's on-time readings at most `gap` apart in event time.

    A visit is written once no on-time reading can extend it or merge it with another. With a
    folder sink, `read_visits` also returns open visits.
    """
    is_folder_sink = isinstance(sink, FolderSink)
    session_store = OpenSessionStore(
        spark,
        (
            _get_open_visits_path(sink.path)
            if is_folder_sink
            else run.state_path("visits")
        ),
        time="risk_time",
        gap=gap,
        lateness=MAX_LATENESS + run.max_skew,
        measures={"readings": F.sum, "score": F.sum},
    )

    def sessionize_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return _sessions_to_visits(
            session_store.advance(batch_df.withColumn("readings", lit(1)), batch_id)
        )

    readings_df = parse_on_time_readings(risk_topic.stream(spark))
    return start_appending_batches(readings_df, sessionize_batch, sink, run)


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return all open and closed visits as of the job's last completed batch."""
    state_table = VersionedTable(spark, _get_open_visits_path(folder))
    output = BatchFolder(spark, folder)
    latest_version = state_table.version()
    next_batch_id = (
        latest_version + 1 if output.has(latest_version) else max(latest_version, 0)
    )
    closed_df = output.read(VISIT_SCHEMA, before=next_batch_id)
    if not next_batch_id:
        return closed_df
    is_open = _is_session_open(state_table.notes(before=next_batch_id)["horizon"])
    state_df = state_table.read(before=next_batch_id, combined=False)
    return closed_df.unionByName(
        _sessions_to_visits(_get_latest_session_versions(state_df.filter(is_open)))
    )


def stream_risk_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings into visits, since customers repeat a test several times per visit.

    Returns one row per session of a customer's on-time readings with no gap over 30 minutes,
    including open sessions: the start and end time, the `readings` count and the mean score.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, in_arrival_order=True)
    replay.through(start_visits, replay.output)
    return read_visits(spark, replay.output.path)


class InactivityDetector:
    """Detects periods longer than `limit` in which no readings arrive for a customer."""

    def __init__(self, spark: SparkSession, run: RunOptions, limit: timedelta):
        path = run.state_path("arrivals")
        self._arrivals = OpenSessionStore(
            spark, path, "msg_ts", limit, run.max_skew, measures={}
        )
        self._limit = limit

    def advance(self, readings_df: DataFrame, batch_id: int) -> DataFrame:
        """Return `customer`, `last_ts` and `alert_ts` for each inactive period detected in a micro-batch."""
        last_ts = col("end_time")
        return self._arrivals.advance(readings_df, batch_id).select(
            "customer",
            last_ts.alias("last_ts"),
            add_duration(last_ts, self._limit).alias("alert_ts"),
        )


def start_silence_alerts(
    spark: SparkSession,
    risk_topic: Topic,
    sink: Sink,
    run: RunOptions,
    limit: timedelta = INACTIVITY_TIMEOUT,
) -> StreamingQuery:
    """Append an alert each time no readings arrive for a customer for longer than `limit`.

    Inactivity is the end of an arrival-time session. The alert fires as soon as a reading from any
    customer shows that `limit` plus `run.max_skew` has elapsed, even if this customer never returns.
    """
    detector = InactivityDetector(spark, run, limit)
    return start_appending_batches(
        readings(risk_topic.stream(spark)), detector.advance, sink, run
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a customer has been inactive for three days.

    Returns one row per inactive period: `last_ts` is the arrival time of the preceding reading and
    `alert_ts` is when the timeout expired. Uses message timestamps, not wall-clock time.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, in_arrival_order=True)
    replay.through(start_silence_alerts, replay.output)
    return replay.output.read(spark, INACTIVITY_ALERT_SCHEMA)
