"""Jobs that emit an event only when it changes its customer's state.

They require each customer's messages to be read in arrival order, which holds when the topic is
keyed by customer. Each customer's latest state is persisted in a table under the checkpoint.
Micro-batches are compared with it using `scan_in_order`, which, unlike per-key streaming state,
can distribute a hot key across many tasks.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from scorewire.operators.rows import last_per_key, drop_nulls
from scorewire.operators.timeline import Lag, scan_in_order
from scorewire.records.changes import parse_profiles
from scorewire.records.risk import readings
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER, Topic
from scorewire.storage.outputs import VersionedTable
from scorewire.storage.scratch import materialize
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_appending_batches
from scorewire.streaming.sinks import Sink

RAISE_AT, CLEAR_AT = -5.0, 0.0

ALERT_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, customer string, msg_ts timestamp, score double, "
    "alert_state string"
)
YEAR_CHANGE_SCHEMA = "msg_partition bigint, msg_offset bigint, email string, birthYear string, previous_year string"


class TransitionDetector:
    """Detects events whose `state` column differs from the preceding event with the same key.

    The prior state is added as the `previous` column. A key's first event is compared with `initial`.
    """

    _ORDER = ("batch_id", *ARRIVAL_ORDER)

    def __init__(
        self,
        spark: SparkSession,
        run: RunOptions,
        key: str,
        state: str,
        previous: str,
        initial: str | None = None,
    ):
        self._key = key
        self._state = state
        self._previous = previous
        self._initial = initial
        keep_latest = partial(last_per_key, key=[key], order=self._ORDER)
        self._last_changes = VersionedTable(
            spark, run.state_path("last-changes"), keep_latest
        )

    def advance(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the stored state and return a micro-batch's transitions. Idempotent on retry."""
        key_col = self._key
        state_col = self._state
        previous_col = self._previous
        batch_id_col = lit(batch_id).cast("bigint").alias("batch_id")
        history_df = events_df.select("*", batch_id_col)
        if batch_id > 0:
            history_df = materialize(history_df)
            previous_state_df = self._last_changes.read(
                before=batch_id, keys=history_df.select(key_col)
            )
            history_df = history_df.unionByName(
                previous_state_df, allowMissingColumns=True
            )
        transitions_df = materialize(
            scan_in_order(
                history_df,
                [key_col],
                self._ORDER,
                **{previous_col: Lag(col(state_col))}
            )
            .withColumn(previous_col, coalesce(previous_col, lit(self._initial)))
            .filter(
                (col("batch_id") == batch_id)
                & ~col(state_col).eqNullSafe(col(previous_col))
            )
        )
        self._last_changes.merge(
            transitions_df.select(key_col, state_col, *self._ORDER), batch_id
        )
        return transitions_df.drop("batch_id")


def extract_alert_signals(
    readings_df: DataFrame, raise_at: float, clear_at: float
) -> DataFrame:
    """Assign each reading an `alert_state`, dropping those with scores between the thresholds."""
    if raise_at >= clear_at:
        raise ValueError("alerts must clear at a higher score than they are raised at")
    score = col("score")
    alert_state = when(score <= raise_at, "raised").when(score >= clear_at, "cleared")
    signals_df = readings_df.select(
        *ARRIVAL_ORDER, "customer", "score", alert_state.alias("alert_state")
    )
    return drop_nulls(signals_df, "alert_state")


def create_alert_detector(spark: SparkSession, run: RunOptions) -> TransitionDetector:
    """Create a detector that converts the output of `extract_alert_signals` into alerts."""
    return TransitionDetector(
        spark, run, "customer", "alert_state", "previous_state", initial="cleared"
    )


def start_alerts(
    spark: SparkSession,
    risk_topic: Topic,
    sink: Sink,
    run: RunOptions,
    raise_at: float = RAISE_AT,
    clear_at: float = CLEAR_AT,
) -> StreamingQuery:
    """Append a row when a score falls to `raise_at`, and another when it recovers to `clear_at`."""
    signals_df = extract_alert_signals(
        readings(risk_topic.stream(spark)), raise_at, clear_at
    )
    return start_appending_batches(
        signals_df, create_alert_detector(spark, run).advance, sink, run
    )


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a customer's score falls to -5, and clear it when the score recovers to 0.

    Returns one row per reading that changes the customer's `alert_state` to 'raised' or 'cleared',
    evaluated in arrival order. The gap between the thresholds (hysteresis) prevents alerts from
    flapping when a score fluctuates.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, in_arrival_order=True)
    replay.through(start_alerts, replay.output)
    return replay.output.read(spark, ALERT_SCHEMA)


def start_year_changes(
    spark: SparkSession, change_topic: Topic, sink: Sink, run: RunOptions
) -> StreamingQuery:
    """Append the first profile for each email, and every later one that changes its birth year."""
    profiles_df = parse_profiles(change_topic.stream(spark)).select(
        *ARRIVAL_ORDER, "email", "birthYear"
    )
    detector = TransitionDetector(
        spark, run, key="email", state="birthYear", previous="previous_year"
    )
    return start_appending_batches(profiles_df, detector.advance, sink, run)


def stream_cdc_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated profile saves, which would fan out a customer's rows in the risk join.

    Returns one row per profile that is the first for its email or changes its `birthYear`, along
    with the `previous_year`.
    """
    replay = Replay(spark, data_dir, CHANGE_TOPIC, in_arrival_order=True)
    replay.through(start_year_changes, replay.output)
    return replay.output.read(spark, YEAR_CHANGE_SCHEMA)
