"""Jobs that decode, route or deduplicate a single topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, when
from pyspark.sql.streaming import StreamingQuery

from scorewire.records.changes import (
    decode_message_payloads,
    parse_envelopes,
    get_first_entry,
    filter_profiles,
    with_payload,
)
from scorewire.records.views import register_customer_view, query_risk_scores
from scorewire.schemas import (
    CUSTOMER_SCHEMA,
    prune_envelope_schema,
    build_string_schema,
)
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS, Topic
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_appending
from scorewire.streaming.sinks import KEYED_RECORD_SCHEMA, FolderSink, Sink
from scorewire.streaming.watermarks import (
    READING_EVENT_TIME,
    start_with_late_data_capture,
    parse_watermarked_readings,
)

DISTINCT_READING_SCHEMA = "customer string, risk_time timestamp, score double"
ROUTED_SCHEMA = (
    "msg_ts timestamp, msg_partition bigint, msg_offset bigint, payload string, key string, "
    "value string, raw_message binary, route string"
)


def start_risk_events(
    spark: SparkSession,
    risk_topic: Topic,
    sink: Sink,
    run: RunOptions,
    drop_malformed: bool = False,
) -> StreamingQuery:
    """Append each message's `customer` and `score` as strings; by default, nulls if malformed."""
    return start_appending(
        query_risk_scores(risk_topic.stream(spark), drop_malformed), sink, run
    )


def stream_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the risk topic into a table as messages arrive.

    Returns one row per message, with `customer` and `score` as unvalidated strings. A malformed
    message produces a row of nulls instead of failing the job.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC)
    replay.through(start_risk_events, replay.output)
    return replay.output.read(spark, "customer string, score string")


def start_birth_years(
    spark: SparkSession, change_topic: Topic, sink: Sink, run: RunOptions
) -> StreamingQuery:
    """Append the `email` and `birthYear` of every profile, skipping other messages."""
    profiles_df = filter_profiles(register_customer_view(change_topic.stream(spark)))
    return start_appending(profiles_df.select("email", "birthYear"), sink, run)


def stream_cdc_birthyear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract customer birth years from CDC events, without querying the source store.

    Returns one row per profile, including repeated saves, with its `email` and `birthYear` (the
    part of the birth date before the first hyphen).
    """
    replay = Replay(spark, data_dir, CHANGE_TOPIC)
    replay.through(start_birth_years, replay.output)
    return replay.output.read(spark, "email string, birthYear string")


def start_republishing(
    spark: SparkSession, change_topic: Topic, sink: Sink, run: RunOptions
) -> StreamingQuery:
    """Publish each message's decoded payload, keyed by its source store key."""
    return start_appending(
        decode_message_payloads(change_topic.stream(spark)), sink, run
    )


def stream_cdc_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish CDC events as plain text for consumers that cannot parse the envelope format.

    Returns one record per change message: the store `key`, still base64-encoded, and the decoded
    payload as `value`. Either is null if it cannot be parsed.
    """
    replay = Replay(spark, data_dir, CHANGE_TOPIC)
    replay.through(start_republishing, replay.output)
    return replay.output.read(spark, KEYED_RECORD_SCHEMA)


def route_change_messages(messages_df: DataFrame) -> DataFrame:
    """Assign each change message a `route` by record type. Dead letters keep their raw bytes."""
    has_undecodable_element = (
        get_first_entry()["element"].isNotNull() & col("payload").isNull()
    )
    is_malformed = ~col("well_formed") | has_undecodable_element
    route = (
        when(is_malformed, "dead_letter")
        .when(
            col("record.email").isNotNull() & col("record.birthDay").isNotNull(),
            "customers",
        )
        .when(col("record.startTime").isNotNull(), "activities")
        .when(col("value").isNotNull(), "plain_values")
        .otherwise("other")
    )
    envelopes_df = parse_envelopes(messages_df, prune_envelope_schema("key", "value"))
    return with_payload(
        envelopes_df, build_string_schema(*CUSTOMER_SCHEMA.names, "startTime")
    ).select(
        *ARRIVAL_ORDER,
        "payload",
        "key",
        "value",
        when(is_malformed, col("msg_value")).alias("raw_message"),
        route.alias("route"),
    )


def start_routing(
    spark: SparkSession, change_topic: Topic, folder: str, run: RunOptions
) -> StreamingQuery:
    """Append each message to its `route=NAME` partition directory.

    A single sink commits all routes atomically. To read one route, read the parent directory,
    which holds the log of committed files, and filter on `route`.
    """
    sink = FolderSink(folder, partition_by=("route",))
    return start_appending(route_change_messages(change_topic.stream(spark)), sink, run)


def stream_cdc_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the change topic by record type, so each consumer reads only the type it needs.

    Returns one row per message with its decoded `payload` and its `route`: 'customers',
    'activities', 'plain_values', 'other', or 'dead_letter' if it cannot be decoded.
    """
    replay = Replay(spark, data_dir, CHANGE_TOPIC)
    replay.through(start_routing, replay.output.path)
    return replay.output.read(spark, ROUTED_SCHEMA).select(
        *POSITION_COLUMNS, "route", "payload"
    )


def start_deduplicating(
    spark: SparkSession, risk_topic: Topic, sink: Sink, run: RunOptions
) -> StreamingQuery:
    """Append on-time readings, deduplicated by customer, event time and score.

    A reading stays in state only while a duplicate could still arrive on time. One that is read
    later than `run.max_skew` allows is written to the run's late-data directory instead.
    """
    # `dropDuplicates` would shuffle all duplicates of a hot key to one task, whereas an aggregation
    # combines them map-side. A reading is new if its first-seen message is in the current batch.
    messages_df = risk_topic.stream(spark)
    updates_df = (
        parse_watermarked_readings(messages_df, run)
        .groupBy("customer", "risk_time", "score")
        .agg(*(first(name).alias(name) for name in POSITION_COLUMNS))
    )

    def filter_new_readings(
        readings_df: DataFrame, positions_df: DataFrame
    ) -> DataFrame:
        return readings_df.join(positions_df, list(POSITION_COLUMNS), "left_semi").drop(
            *POSITION_COLUMNS
        )

    source_streams = {RISK_TOPIC.name: messages_df}
    return start_with_late_data_capture(
        updates_df,
        source_streams,
        sink,
        run,
        READING_EVENT_TIME,
        filter_new_readings,
        "update",
    )


def stream_risk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent scores, keeping only about a day of readings in state.

    Returns one row per distinct `customer`, `risk_time` and `score` among the on-time readings.
    """
    replay = Replay(spark, data_dir, RISK_TOPIC, in_arrival_order=True)
    replay.through(start_deduplicating, replay.output)
    return replay.output.read(spark, DISTINCT_READING_SCHEMA)
