"""Enrich each risk message exactly once, with a grace period for late-arriving profiles."""

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scorewire.functions.text import birth_year_text
from scorewire.functions.times import to_micros, micros_between
from scorewire.operators.asof import asof_join
from scorewire.operators.joins import lookup_join, filter_by_keys
from scorewire.operators.rows import last_per_key, drop_nulls
from scorewire.records.changes import parse_envelopes, parse_payload_records
from scorewire.records.risk import customer_scores
from scorewire.schemas import CUSTOMER_SCHEMA, prune_envelope_schema
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS, Topic
from scorewire.storage.outputs import VersionedTable
from scorewire.storage.scratch import materialize, scratch_scope
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_foreach_batch
from scorewire.streaming.sinks import Sink

ENRICHED_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, customer string, score string, birthYear string, "
    "match_kind string"
)

DEFAULT_GRACE_PERIOD = timedelta(hours=1)

_PROFILE_COLUMNS = (*ARRIVAL_ORDER, "customer", "birthYear")

# Sentinel values for a topic's clock: the maximum arrival time seen, in epoch microseconds.
_NOT_STARTED_MICROS = -(2**62)
_END_OF_STREAM_MICROS = 2**62


class _JoinProgress(NamedTuple):
    """Join watermarks: profiles are read up to `horizon`, and scores before `expiry` have expired.

    Both are monotonic, even if the job is resumed with a longer grace period or maximum skew.
    """

    horizon: int = _NOT_STARTED_MICROS
    expiry: int = _NOT_STARTED_MICROS


def _arrived_before(time_micros: int) -> Column:
    return col("msg_ts") < timestamp_micros(lit(time_micros))


class GracePeriodJoin:
    """Streaming join that emits each risk message once, with a birth year and a `match_kind`.

    - 'known': matched the customer's latest profile that arrived at or before the message;
    - 'waited': had no such profile, but matched the first one within `grace` after the message;
    - 'unmatched': matched neither, so the birth year is null.

    Output is append-only, so a message stays pending until the change topic has been read far
    enough for its match to be final. An idle change topic is treated as read up to the latest risk
    message. Pending messages and profiles that may still match are kept in two state tables next
    to the checkpoint. They are matched with an as-of join, which, unlike per-key state, can
    distribute a hot key across many tasks.

    A message is emitted once its grace period expires, or the change topic has been read past both
    the message and any profile of its customer. Stored messages therefore never need updating:
    each micro-batch appends its own pending messages, and re-evaluates only the stored ones that
    may now meet this condition.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: Sink,
        run: RunOptions,
        grace: timedelta = DEFAULT_GRACE_PERIOD,
    ):
        self._spark = spark
        self._sink = sink
        self._run = run
        self._grace = to_micros(grace)
        self._skew = to_micros(run.max_skew)
        self._waiting = VersionedTable(
            spark, run.state_path("waiting"), self._within_grace
        )
        self._profiles = VersionedTable(
            spark, run.state_path("profiles"), self._needed_profiles
        )
        self._clocks = {"risk": _NOT_STARTED_MICROS, "change": _NOT_STARTED_MICROS}
        self._progress = _JoinProgress()

    def start(
        self, risk_topic: Topic, change_topic: Topic, end_of_input: bool = False
    ) -> StreamingQuery:
        """Start or resume the job. Stopping it leaves unresolved messages pending.

        With `end_of_input`, process all available messages and call `finish` before returning.
        """
        if end_of_input and not self._run.until_end:
            raise ValueError("only a run until the end can reach the end of the input")
        if self._is_finished():
            raise RuntimeError("this join has been finished and takes no more input")
        scores = self._parse(risk_topic.stream(self._spark))
        # Keep non-profile changes too, because they advance the change topic's clock.
        envelopes = parse_envelopes(
            change_topic.stream(self._spark), prune_envelope_schema()
        )
        changes = parse_payload_records(envelopes, CUSTOMER_SCHEMA).select(
            *ARRIVAL_ORDER,
            col("email").alias("customer"),
            birth_year_text(col("birthDay")).alias("birthYear"),
        )
        combined_stream = scores.withColumn("side", lit("risk")).unionByName(
            changes.withColumn("side", lit("change")), allowMissingColumns=True
        )
        process_batch = partial(self._process, is_limited=change_topic.limits_batches())
        query = start_foreach_batch(combined_stream, process_batch, self._run)
        if end_of_input:
            query.awaitTermination()
            self.finish()
        return query

    def finish(self) -> None:
        """Flush all pending messages. Call only after the job has consumed all of its input."""
        if not self._waiting.exists() or self._is_finished():
            return
        self._clocks = {"risk": _END_OF_STREAM_MICROS, "change": _END_OF_STREAM_MICROS}
        empty_scores, empty_profiles = (
            table.read().limit(0) for table in (self._waiting, self._profiles)
        )
        with scratch_scope():
            self._settle(empty_scores, empty_profiles, self._waiting.version() + 1)

    def _parse(self, risk_messages: DataFrame) -> DataFrame:
        """Parse raw risk messages into the job's input records."""
        return customer_scores(risk_messages)

    def _events(self, parsed: DataFrame, batch_id: int) -> DataFrame:
        """Return the events to enrich, with `customer`, `msg_ts`, partition and offset columns."""
        return parsed

    def _records(self, resolved: DataFrame) -> DataFrame:
        """Build the sink records from events enriched with `birthYear` and `match_kind`."""
        return resolved

    def _is_finished(self) -> bool:
        return self._waiting.notes().get("change") == _END_OF_STREAM_MICROS

    def _process(self, batch: DataFrame, batch_id: int, is_limited: bool) -> None:
        batch = materialize(batch)
        metadata = self._waiting.notes(before=batch_id)
        self._clocks = {
            side: metadata.get(side, _NOT_STARTED_MICROS) for side in self._clocks
        }
        max_arrivals = dict(
            batch.groupBy("side").agg(F.max(unix_micros("msg_ts"))).collect()
        )
        for side, max_arrival in max_arrivals.items():
            self._clocks[side] = max(self._clocks[side], max_arrival)
        if not (is_limited and "change" in max_arrivals):
            self._clocks["change"] = max(self._clocks.values())

        scores = self._events(
            batch.filter("side = 'risk'").drop("side", "birthYear"), batch_id
        )
        profiles = drop_nulls(batch, "customer", "birthYear").select(*_PROFILE_COLUMNS)
        self._profiles.merge(profiles, batch_id)
        self._settle(scores, profiles, batch_id)

    def _settle(
        self, new_scores: DataFrame, profiles: DataFrame, batch_id: int
    ) -> None:
        """Emit the scores whose match is final, and store the remaining new scores as pending."""
        prev_progress = _JoinProgress(
            *self._waiting.notes(before=batch_id).get("progress", ())
        )
        horizon = max(prev_progress.horizon, self._clocks["change"] - self._skew)
        self._progress = _JoinProgress(
            horizon, max(prev_progress.expiry, horizon - self._grace)
        )
        scores = new_scores.withColumn("is_new", lit(True))
        if batch_id > 0:
            scores, profiles = self._with_stored(
                scores, profiles, prev_progress, batch_id
            )
        matched = materialize(self._matched(scores, profiles))
        self._sink.append(
            self._records(drop_nulls(matched, "match_kind").drop("is_new")), batch_id
        )
        pending = matched.filter("is_new AND match_kind IS NULL").select(
            *new_scores.columns
        )
        self._waiting.merge(
            pending, batch_id, notes={**self._clocks, "progress": self._progress}
        )

    def _with_stored(
        self,
        scores: DataFrame,
        new_profiles: DataFrame,
        prev_progress: _JoinProgress,
        batch_id: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Add pending scores that may now be resolvable, and stored profiles for all the scores."""
        was_before_horizon, was_expired = map(_arrived_before, prev_progress)
        is_before_horizon, is_expired = map(_arrived_before, self._progress)
        crossed_horizon = is_before_horizon & ~was_before_horizon
        stored_scores = self._waiting.read(before=batch_id, combined=False).filter(
            ~was_expired
        )
        stored_profiles = self._profiles.read(before=batch_id, combined=False)
        updated_customers = new_profiles.unionByName(
            stored_profiles.filter(crossed_horizon)
        ).select("customer")
        affected_scores = filter_by_keys(
            stored_scores.filter(was_before_horizon & ~is_expired), updated_customers
        )
        candidates = stored_scores.filter(crossed_horizon | is_expired).unionByName(
            affected_scores
        )
        scores = scores.unionByName(candidates.withColumn("is_new", lit(False)))

        stored_profiles = materialize(
            filter_by_keys(stored_profiles, scores.select("customer"))
        )
        customers = stored_profiles.groupBy("customer").agg(
            bool_or(was_before_horizon).alias("had_profile")
        )
        already_emitted = ~col("is_new") & was_before_horizon & col("had_profile")
        flagged = lookup_join(scores, customers, ["customer"], POSITION_COLUMNS, "left")
        unresolved = flagged.filter(~already_emitted.eqNullSafe(True)).select(
            *scores.columns
        )
        return unresolved, new_profiles.unionByName(stored_profiles)

    def _matched(self, scores: DataFrame, profiles: DataFrame) -> DataFrame:
        """Add `birthYear` and `match_kind`, leaving `match_kind` null until the match is final."""
        has_prior_match = col("earlier").isNotNull()
        has_grace_match = (
            micros_between(col("msg_ts"), col("later.msg_ts")) <= self._grace
        )
        grace_end = unix_micros("msg_ts") + self._grace
        resolved_at = (
            when(has_prior_match, unix_micros("msg_ts"))
            .when(has_grace_match, unix_micros("later.msg_ts"))
            .otherwise(grace_end)
        )
        birth_year = when(has_prior_match, col("earlier")).when(
            has_grace_match, col("later")
        )["birthYear"]
        match_kind = (
            when(has_prior_match, "known")
            .when(has_grace_match, "waited")
            .otherwise("unmatched")
        )
        is_resolved = (resolved_at < self._progress.horizon) | _arrived_before(
            self._progress.expiry
        )
        return asof_join(
            scores, profiles, "customer", "msg_ts", POSITION_COLUMNS, "both"
        ).select(
            *scores.columns,
            birth_year.alias("birthYear"),
            when(is_resolved, match_kind).alias("match_kind"),
        )

    def _within_grace(self, scores: DataFrame) -> DataFrame:
        """Drop expired scores, and sort by arrival time so that later scans can skip data."""
        return scores.filter(
            ~_arrived_before(self._progress.expiry)
        ).sortWithinPartitions("msg_ts")

    def _needed_profiles(self, profiles: DataFrame) -> DataFrame:
        """Deduplicate profiles older than all unresolved scores; only a customer's latest can match."""
        arrival_micros = unix_micros("msg_ts")
        is_compactable = self._has_passed("risk", arrival_micros) & self._has_passed(
            "change", arrival_micros
        )
        keyed = profiles.withColumn(
            "kept_apart", when(~is_compactable, struct(*POSITION_COLUMNS))
        )
        return last_per_key(keyed, ["customer", "kept_apart"], ARRIVAL_ORDER).drop(
            "kept_apart"
        )

    def _has_passed(self, side: str, time_micros: Column) -> Column:
        """Return whether all of a topic's messages up to `time_micros` have been read."""
        return time_micros < self._clocks[side] - self._skew


def start_grace_join(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    sink: Sink,
    run: RunOptions,
    grace: timedelta = DEFAULT_GRACE_PERIOD,
    end_of_input: bool = False,
) -> StreamingQuery:
    """Append each score once with a birth year, waiting up to `grace` for a first profile.

    Set `end_of_input` if no more messages will arrive, so that all pending scores are flushed.
    """
    return GracePeriodJoin(spark, sink, run, grace).start(
        risk_topic, change_topic, end_of_input
    )


def stream_risk_join_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each score exactly once, even if a new customer's profile arrives shortly after it.

    Returns one row per risk message that has a customer, with its `birthYear` and `match_kind`;
    see `GracePeriodJoin`. Messages still pending at the end of the archive are flushed.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, CHANGE_TOPIC, in_arrival_order=True)
    job = GracePeriodJoin(spark, replay.output, replay.run)
    for topics in replay.periods():
        job.start(*topics).awaitTermination()
    job.finish()
    return replay.output.read(spark, ENRICHED_SCHEMA)
