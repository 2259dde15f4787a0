"""Stream-stream and stream-static joins of risk scores with customer birth years."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    make_dt_interval,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from scorewire.functions.times import to_micros, period_index, add_duration
from scorewire.operators.joins import PersistedLookup
from scorewire.records.customers import customer_years, get_exported_birth_years
from scorewire.records.pairs import PAIR_JOIN_KEY, JoinSpread, serialize_pairs
from scorewire.records.risk import customer_scores
from scorewire.schemas import JOINED_RISK_SCHEMA
from scorewire.sources.archive import CHANGE_TOPIC, CUSTOMER_EXPORT, RISK_TOPIC
from scorewire.sources.topics import POSITION_COLUMNS, Topic
from scorewire.storage.files import Location
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_appending, start_foreach_batch
from scorewire.streaming.sinks import KEYED_RECORD_SCHEMA, Sink
from scorewire.streaming.watermarks import start_with_late_data_capture

RESTART_TIME = datetime(2024, 4, 1, tzinfo=timezone.utc)

# Maximum difference between adding calendar days in the session time zone and adding elapsed time.
_DST_MARGIN = timedelta(hours=2)

# A live join cannot predict future hot keys, so it lightly salts every customer's scores.
LIVE_SALTING = JoinSpread(min_pieces=8)


def _get_salting_file(spark: SparkSession, run: RunOptions) -> Location:
    return Location(spark, run.state_path("join-spread.json"))


def load_or_create_salting(
    historical_scores: DataFrame,
    historical_profiles: DataFrame,
    run: RunOptions,
    base_salting: JoinSpread,
) -> JoinSpread:
    """Load the salting configuration for a checkpoint's join state, creating it if missing.

    It combines `base_salting` with the hot keys in the historical records, and is fixed on the
    first start because existing state would no longer match under different salting. Use
    `handover.start_respread_join` to migrate the state to a new configuration.
    """
    salting_file = _get_salting_file(historical_scores.sparkSession, run)
    if not salting_file.exists():
        measured = JoinSpread.measure(
            historical_scores, historical_profiles, run.partitions
        )
        spread = replace(
            base_salting,
            busy_in_scores={**measured.busy_in_scores, **base_salting.busy_in_scores},
            busy_in_profiles={
                **measured.busy_in_profiles,
                **base_salting.busy_in_profiles,
            },
        )
        salting_file.publish_text(spread.to_json())
    return JoinSpread.from_json(salting_file.read_text())


def _resolve_topic_salting(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    run: RunOptions,
    base_salting: JoinSpread,
) -> JoinSpread:
    history = customer_scores(risk_topic.history(spark)), customer_years(
        change_topic.history(spark)
    )
    return load_or_create_salting(*history, run, base_salting)


def resolve_archive_salting(
    spark: SparkSession, data_dir: str, run: RunOptions
) -> JoinSpread:
    """Compute salting for a multi-period replay, where all hot keys are known in advance."""
    return JoinSpread.measure(
        customer_scores(RISK_TOPIC.read(spark, data_dir)),
        customer_years(CHANGE_TOPIC.read(spark, data_dir)),
        run.partitions,
    )


def join_topic_streams(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    run: RunOptions,
    spread: JoinSpread = LIVE_SALTING,
) -> DataFrame:
    """Join each score with every profile of the same customer, regardless of arrival order.

    There is no time bound, so the state retains both topics indefinitely. See
    `start_bounded_join` and `GracePeriodJoin` for joins with bounded state.
    """
    return _resolve_topic_salting(spark, risk_topic, change_topic, run, spread).pairs(
        customer_scores(risk_topic.stream(spark)),
        customer_years(change_topic.stream(spark)),
    )


def start_risk_join(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    sink: Sink,
    run: RunOptions,
    spread: JoinSpread = LIVE_SALTING,
) -> StreamingQuery:
    """Publish each score-profile pair as a JSON record keyed by customer.

    Each record includes the partition and offset of both messages, as columns or Kafka headers.
    """
    pairs = join_topic_streams(spark, risk_topic, change_topic, run, spread)
    return start_appending(serialize_pairs(pairs), sink, run)


def stream_risk_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scores joined with birth years, for a live chart of risk against age.

    Returns one record per risk message and profile whose emails match exactly. The `key` is the
    customer, and the `value` is JSON with `customer`, `score`, `email` and `birthYear`.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, CHANGE_TOPIC)
    replay.through(start_risk_join, replay.output, spread=JoinSpread())
    return replay.output.read(spark, KEYED_RECORD_SCHEMA)


def stream_risk_join_restart(
    spark: SparkSession, data_dir: str, stop: datetime = RESTART_TIME
) -> DataFrame:
    """Simulate a redeployment: stop the streaming join, then resume it from its checkpoint.

    Returns the rows of `risk_join`, each with the `run_no` that wrote it. The second run reads
    only messages from `stop` onward, and recovers earlier ones from the state store.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, CHANGE_TOPIC)
    spread = resolve_archive_salting(spark, data_dir, replay.run)
    # This salting covers both runs, so save it to keep the first run from measuring skew again.
    _get_salting_file(spark, replay.run).publish_text(spread.to_json())
    for run_no, topics in enumerate(replay.periods_between([stop]), start=1):
        pairs = join_topic_streams(spark, *topics, replay.run, spread)
        tagged_pairs = pairs.select(
            *JOINED_RISK_SCHEMA.names, lit(run_no).alias("run_no")
        )
        start_appending(tagged_pairs, replay.output, replay.run).awaitTermination()
    return replay.output.read(
        spark,
        "customer string, score string, email string, birthYear string, run_no int",
    )


def start_bounded_join(
    spark: SparkSession,
    risk_topic: Topic,
    change_topic: Topic,
    sink: Sink,
    run: RunOptions,
    before: timedelta = timedelta(hours=1),
    after: timedelta = timedelta(hours=24),
    spread: JoinSpread = LIVE_SALTING,
) -> StreamingQuery:
    """Append pairs whose score arrived within `[profile_ts - before, profile_ts + after]`.

    Records are evicted from state once the other stream passes their join window. The join key
    includes a time bucket as long as that window, so each record is compared only with those close
    to it in time. Changing the bounds therefore requires a new checkpoint. Messages read more than
    `run.max_skew` behind both topics go to the run's late-data folder instead of being joined.
    """
    risk_messages = risk_topic.stream(spark)
    change_messages = change_topic.stream(spark)
    scores, profiles = _resolve_topic_salting(
        spark, risk_topic, change_topic, run, spread
    ).sides(customer_scores(risk_messages), customer_years(change_messages))
    arrival_ts = col("msg_ts")
    window_size = before + after
    overlapping_buckets = sequence(
        period_index(add_duration(arrival_ts, -before), window_size),
        period_index(add_duration(arrival_ts, after), window_size),
    )
    scores = scores.select(
        *PAIR_JOIN_KEY,
        period_index(arrival_ts, window_size).alias("period"),
        "score",
        arrival_ts.alias("risk_ts"),
        unix_micros(arrival_ts).alias("risk_micros"),
    ).withWatermark("risk_ts", run.watermark_delay())
    profiles = profiles.select(
        *PAIR_JOIN_KEY,
        explode(overlapping_buckets).alias("period"),
        "birthYear",
        arrival_ts.alias("profile_ts"),
        unix_micros(arrival_ts).alias("profile_micros"),
    ).withWatermark("profile_ts", run.watermark_delay())

    # Spark derives state eviction from the inequalities, and can only analyze those on the raw
    # timestamp columns. They are therefore padded, and the exact check is written as an equality.
    lag = scores.risk_micros - profiles.profile_micros
    in_window = lag == least(
        greatest(lag, lit(-to_micros(before))), lit(to_micros(after))
    )
    in_retention_range = scores.risk_ts.between(
        profiles.profile_ts
        - make_dt_interval(secs=lit((before + _DST_MARGIN).total_seconds())),
        profiles.profile_ts
        + make_dt_interval(secs=lit((after + _DST_MARGIN).total_seconds())),
    )
    key_conditions = [
        scores[name] == profiles[name] for name in (*PAIR_JOIN_KEY, "period")
    ]
    pairs = scores.join(
        profiles, [*key_conditions, in_window, in_retention_range]
    ).select(scores.customer, "score", "birthYear", "risk_ts", "profile_ts")
    topics = {RISK_TOPIC.name: risk_messages, CHANGE_TOPIC.name: change_messages}
    return start_with_late_data_capture(pairs, topics, sink, run)


def stream_risk_join_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scores with profiles saved around the same time, keeping state bounded.

    Returns one row per risk message and profile with the same email, where the message arrived
    from an hour before to a day after the profile: `customer`, `score`, `birthYear` and both
    arrival times.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, CHANGE_TOPIC, in_arrival_order=True)
    spread = resolve_archive_salting(spark, data_dir, replay.run)
    replay.through(start_bounded_join, replay.output, spread=spread)
    return replay.output.read(
        spark,
        "customer string, score string, birthYear string, risk_ts timestamp, profile_ts timestamp",
    )


def start_static_join(
    spark: SparkSession,
    risk_topic: Topic,
    sink: Sink,
    run: RunOptions,
    export: DataFrame,
) -> StreamingQuery:
    """Append each score of an exported customer once, with the exported birth year.

    The export is read when the job starts; restart the job to pick up a newer one.
    """
    birth_year_lookup = PersistedLookup(
        get_exported_birth_years(export), ["customer"], run.partitions
    )

    def enrich_batch(scores: DataFrame, batch_id: int) -> None:
        enriched = birth_year_lookup.join(scores, POSITION_COLUMNS).select(
            *POSITION_COLUMNS, "customer", "score", "birthYear"
        )
        sink.append(enriched, batch_id)

    return start_foreach_batch(
        customer_scores(risk_topic.stream(spark)).drop("msg_ts"), enrich_batch, run
    )


def stream_risk_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add birth years from the customer export, without the change topic or any streaming state.

    Returns one row per risk message of an exported customer, with the `birthYear` from their
    latest export row. Scores of other customers are dropped.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC)
    replay.through(
        start_static_join, replay.output, export=CUSTOMER_EXPORT.read(spark, data_dir)
    )
    return replay.output.read(
        spark,
        "msg_partition bigint, msg_offset bigint, customer string, score string, birthYear string",
    )
