"""Cut over to the live risk join from an earlier job, without gaps or duplicates.

The earlier job is either a batch backfill or a streaming join with skewed state. The scores and
profiles it processed are snapshotted next to the new checkpoint, along with its last offsets, and
only pairs that include a later message are published. The snapshots bootstrap the new join's state
in the first micro-batch, except for backfilled scores. Those make up most of the history and cost
far more to load into the state store than to scan, so new profiles are joined directly against
their snapshot.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from scorewire.records.customers import customer_years
from scorewire.records.pairs import (
    PAIR_ID_COLUMNS,
    PROFILE_POSITION_COLUMNS,
    RISK_POSITION_COLUMNS,
    JoinSpread,
    join_batch_scores,
    serialize_pairs,
)
from scorewire.records.risk import customer_scores
from scorewire.schemas import JOINED_RISK_SCHEMA
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.folders import read_parquet_stream
from scorewire.sources.progress import Progress
from scorewire.sources.topics import POSITION_COLUMNS, Topic
from scorewire.storage.files import Location
from scorewire.storage.outputs import VersionedTable
from scorewire.storage.scratch import materialize
from scorewire.streaming.joins import LIVE_SALTING, load_or_create_salting
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_appending, start_foreach_batch
from scorewire.streaming.sinks import KEYED_RECORD_SCHEMA, Sink

CUTOVER_TIME = datetime(2024, 4, 15, tzinfo=timezone.utc)

CUTOVER_OUTPUT_SCHEMA = (
    "risk_partition bigint, risk_offset bigint, profile_partition bigint, profile_offset bigint, "
    f"{KEYED_RECORD_SCHEMA}, phase string"
)

# The parser for each side of the join, keyed by the field that side contributes.
_PARSERS = {"score": customer_scores, "birthYear": customer_years}


class _JoinSide:
    """One side of the join: a snapshot of processed records, plus the topic's later messages."""

    def __init__(self, spark: SparkSession, field: str, topic: Topic, run: RunOptions):
        self._spark = spark
        self._field = field
        self._topic = topic
        self.taken = VersionedTable(spark, run.state_path(f"taken-{field}"))

    def take_before(self, cut: datetime, end_of_input: bool) -> None:
        """Snapshot each partition through its last message before `cut`, unless already done."""
        if not self.taken.exists():
            messages = self._topic.history(self._spark)
            progress = Progress.through_offsets_of(messages.filter(col("msg_ts") < cut))
            notes = {"all_before": cut.isoformat()} if end_of_input else {}
            self._store(self._records(progress.read_among(messages)), progress, **notes)

    def take(self, records: DataFrame) -> None:
        """Snapshot `records` and their last offset per partition, unless already done."""
        if not self.taken.exists():
            self._store(records, Progress.through_offsets_of(records))

    def so_far(self) -> DataFrame:
        """Return all records to date, including those the topic no longer retains."""
        return self.taken.read().unionByName(self.later_so_far())

    def later_so_far(self) -> DataFrame:
        """Return the records after the snapshot as a batch DataFrame."""
        return self._after_taken(self._topic.history(self._spark))

    def taken_stream(self) -> DataFrame:
        """Read the snapshot as a stream."""
        (path,) = self.taken.current_paths()
        return read_parquet_stream(self._spark, path, self.taken.read().schema.toDDL())

    def later_stream(self, since: datetime | None = None) -> DataFrame:
        """Stream the records after the snapshot."""
        topic = self._topic if since is None else self._topic.since(since)
        return self._after_taken(topic.stream(self._spark))

    def stream(self) -> DataFrame:
        """Stream all records, with a `new_<field>` column that is false for snapshot records."""
        is_new_column = f"new_{self._field}"
        new_records = self.later_stream().withColumn(is_new_column, lit(True))
        return new_records.unionByName(
            self.taken_stream().withColumn(is_new_column, lit(False))
        )

    def _store(self, records: DataFrame, progress: Progress, **notes: str) -> None:
        self.taken.replace(records, notes={"progress": progress.to_notes(), **notes})

    def _after_taken(self, messages: DataFrame) -> DataFrame:
        notes = self.taken.notes()
        if "all_before" in notes:
            # Parquet files that mix topic partitions can be pruned by timestamp, but rarely by offset.
            is_after_cutover = col("msg_ts") >= datetime.fromisoformat(
                notes["all_before"]
            )
            messages = messages.filter(
                is_after_cutover | isnull("msg_ts") | isnull("msg_offset")
            )
        return self._records(
            Progress.from_notes(notes["progress"]).unread_among(messages)
        )

    def _records(self, messages: DataFrame) -> DataFrame:
        return _PARSERS[self._field](messages).select(
            *POSITION_COLUMNS, "customer", self._field
        )


def _start_after_backfill(
    score_side: _JoinSide,
    profile_side: _JoinSide,
    sink: Sink,
    run: RunOptions,
    spread: JoinSpread,
    cut: datetime,
) -> StreamingQuery:
    """Stream-join new scores with all profiles, and batch-join new profiles with backfilled scores."""
    backfilled_scores = score_side.taken.read()
    live_profiles = profile_side.later_stream(cut)
    pairs = spread.pairs(
        score_side.later_stream(cut),
        live_profiles.unionByName(profile_side.taken_stream()),
    )
    pairs = pairs.select(
        *PAIR_ID_COLUMNS, *JOINED_RISK_SCHEMA.names, lit(True).alias("is_pair")
    )
    profiles = live_profiles.withColumn("is_pair", lit(False))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark commits join state only if the batch is evaluated, even one the sink already has.
        batch = materialize(batch)
        records = serialize_pairs(batch.filter("is_pair"))
        new_profiles = batch.filter("NOT is_pair").select(*live_profiles.columns)
        if not new_profiles.isEmpty():
            records = records.union(
                serialize_pairs(join_batch_scores(backfilled_scores, new_profiles))
            )
        sink.append(records.withColumn("phase", lit("live")), batch_id + 1)

    return start_foreach_batch(
        pairs.unionByName(profiles, allowMissingColumns=True), write_batch, run
    )


def start_handover(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    sink: Sink,
    run: RunOptions,
    cut: datetime = CUTOVER_TIME,
    spread: JoinSpread = LIVE_SALTING,
    end_of_input: bool = False,
) -> StreamingQuery:
    """Backfill the pairs from before `cut` in one batch, then start the live join.

    Each record has the partition and offset of both messages, and a `phase` of 'backfill' or
    'live'. A resumed job keeps its original cutover time and does not repeat a completed backfill.

    Set `end_of_input` if the topics are complete on the first start, as in an archive. The live
    join then skips data from before the cutover instead of scanning it for newly added messages.
    """
    if end_of_input and not run.until_end:
        raise ValueError("only a run until the end can reach the end of the input")
    if cut > datetime.now(timezone.utc):
        raise ValueError(
            "the cut must lie in the past, or messages could still arrive before it"
        )
    score_side = _JoinSide(spark, "score", risk_topic, run)
    profile_side = _JoinSide(spark, "birthYear", change_topic, run)
    backfill_marker = Location(spark, run.state_path("backfill-published"))
    if not backfill_marker.exists():
        score_side.take_before(cut, end_of_input)
        profile_side.take_before(cut, end_of_input)
        backfill = serialize_pairs(
            join_batch_scores(score_side.taken.read(), profile_side.taken.read())
        )
        sink.append(backfill.withColumn("phase", lit("backfill")), 0)
        backfill_marker.publish_text(cut.isoformat())
    original_cutover = datetime.fromisoformat(backfill_marker.read_text())
    # Backfilled scores never enter the join state; they only help predict future hot keys.
    historical_scores = (
        score_side.later_so_far() if end_of_input else score_side.so_far()
    )
    spread = load_or_create_salting(
        historical_scores, profile_side.so_far(), run, spread
    )
    return _start_after_backfill(
        score_side, profile_side, sink, run, spread, original_cutover
    )


def risk_join_handover(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOVER_TIME
) -> DataFrame:
    """Backfill a new output topic with the joined history, then cut over to the live join.

    Returns the records of `stream_risk_join`, plus the partition and offset of the risk message
    and profile, and the `phase`: 'backfill' if the backfill covered both messages, else 'live'.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, CHANGE_TOPIC)
    replay.through(
        start_handover, replay.output, cut=cut, spread=JoinSpread(), end_of_input=True
    )
    return replay.output.read(spark, CUTOVER_OUTPUT_SCHEMA)


def start_respread_join(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    sink: Sink,
    run: RunOptions,
    old_checkpoint: str,
    spread: JoinSpread = LIVE_SALTING,
) -> StreamingQuery:
    """Migrate a stopped risk join to a new checkpoint, salted for the current hot keys.

    Use this when a customer has become a hot key, or to change the partition count. No pair is
    republished. An output topic can be reused, but an output folder or table must be new. The old
    join must have read each partition either in offset order, as it does from Kafka, or in full.
    """
    score_side = _JoinSide(spark, "score", risk_topic, run)
    profile_side = _JoinSide(spark, "birthYear", change_topic, run)

    def read_join_state(
        side: str, salt_column: str, renames: Mapping[str, str], field: str
    ) -> DataFrame:
        state = spark.read.load(old_checkpoint, "statestore", joinSide=side).select(
            "value.*"
        )
        deduplicated = state.filter(col(salt_column) == 0).withColumnsRenamed(renames)
        return deduplicated.select(*POSITION_COLUMNS, "customer", field)

    if not profile_side.taken.exists():
        old_scores = read_join_state(
            "left",
            "profile_piece",
            dict(zip(RISK_POSITION_COLUMNS, POSITION_COLUMNS)),
            "score",
        )
        old_score_side = _JoinSide(
            spark, "score", risk_topic, replace(run, checkpoint=old_checkpoint)
        )
        if old_score_side.taken.exists():
            snapshot = old_score_side.taken.read()
            old_scores = snapshot.unionByName(
                old_scores.join(snapshot, list(POSITION_COLUMNS), "left_anti")
            )
        score_side.take(old_scores)
        profile_side.take(
            read_join_state(
                "right",
                "score_piece",
                dict(zip(PROFILE_POSITION_COLUMNS, POSITION_COLUMNS)),
                "birthYear",
            )
        )
    spread = load_or_create_salting(
        score_side.so_far(), profile_side.so_far(), run, spread
    )
    pairs = spread.pairs(score_side.stream(), profile_side.stream()).filter(
        "new_score OR new_birthYear"
    )
    return start_appending(serialize_pairs(pairs), sink, run)
