"""Jobs that expose each stage of decoding and parsing topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorewire.functions.encoding import is_utf8, decode_utf8
from scorewire.operators.rows import with_parsed_json
from scorewire.records.changes import (
    decode_message_payloads,
    explode_entries,
    parse_envelopes,
    get_first_entry,
    decode_payload,
)
from scorewire.records.views import (
    register_customer_view,
    register_envelope_view,
    query_risk_scores,
    register_risk_view,
)
from scorewire.schemas import CUSTOMER_SCHEMA, ENVELOPE_SCHEMA, RISK_SCHEMA
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC, read_both_topics
from scorewire.sources.topics import POSITION_COLUMNS
from scorewire.streaming.sinks import Sink, publish_backfill


def topic_value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw message values of both topics as UTF-8, without parsing them.

    Returns one row per message with the decoded `value`. When `valid_utf8` is false, invalid bytes
    are replaced with U+FFFD. Both columns are null for a null message value.
    """
    raw_value = col("msg_value")
    return read_both_topics(spark, data_dir).select(
        "source_table",
        *POSITION_COLUMNS,
        decode_utf8(raw_value).alias("value"),
        is_utf8(raw_value).alias("valid_utf8"),
    )


def parse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the risk topic with its declared schema and register the SQL view `risk_records`.

    Returns one row per message with `customer` and `score` as unvalidated strings and the date
    prefix of `riskDate`, ignoring its time zone. Unparseable fields are null.
    """
    return register_risk_view(RISK_TOPIC.read(spark, data_dir)).select(
        *POSITION_COLUMNS, *RISK_SCHEMA.names
    )


def risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table that the `stream_risk_events` job appends to.

    Returns one row per message with `customer` and `score` as strings, queried from the SQL view
    `risk_records`.
    """
    return query_risk_scores(RISK_TOPIC.read(spark, data_dir))


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the change topic's envelopes and register the SQL view `change_envelopes`.

    Returns one row per message with the eight schema fields, leaving base64 values encoded. A type
    mismatch nulls only the affected field; a malformed message nulls all of them.
    """
    return register_envelope_view(CHANGE_TOPIC.read(spark, data_dir)).select(
        *POSITION_COLUMNS, *ENVELOPE_SCHEMA.names
    )


def cdc_first_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoding step from envelope to payload, for debugging the customer jobs.

    Returns one row per change message with the first entry's base64 `element`, its `entry_score`
    and the decoded `payload`. All three are null if the message has no entries.
    """
    return parse_envelopes(CHANGE_TOPIC.read(spark, data_dir)).select(
        *POSITION_COLUMNS,
        get_first_entry()["element"].alias("element"),
        get_first_entry()["score"].alias("entry_score"),
        decode_payload().alias("payload"),
    )


def parse_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload with the customer schema and register the SQL view `customer_records`.

    Returns one row per change message. `email` and `birthDay` are null for non-customer payloads.
    """
    return register_customer_view(CHANGE_TOPIC.read(spark, data_dir)).select(
        *POSITION_COLUMNS, *CUSTOMER_SCHEMA.names
    )


def cdc_republish(
    spark: SparkSession, data_dir: str, publish_to: Sink | None = None
) -> DataFrame:
    """Backfill the topic of decoded payloads that the `stream_cdc_republish` job publishes to.

    Publishes one record per change message, with the base64 store `key` and the payload as `value`.
    """
    return publish_backfill(
        decode_message_payloads(CHANGE_TOPIC.read(spark, data_dir)), publish_to
    )


def decode_customer_entries(messages: DataFrame) -> DataFrame:
    """Explode and decode all sorted-set entries, parsing the customer fields from each element."""
    return with_parsed_json(
        explode_entries(messages), "record", col("element_text"), CUSTOMER_SCHEMA
    ).select(
        *POSITION_COLUMNS,
        "entry_no",
        "store_key",
        "element_text",
        "entry_score",
        "record.email",
        "record.birthDay",
    )


def cdc_all_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bulk writes into all their entries; the other customer jobs read only the first.

    Returns one row per sorted-set entry, indexed from 0 within its message, with the decoded
    `store_key` and `element_text`, the `entry_score`, and `email` and `birthDay` when present.
    """
    return decode_customer_entries(CHANGE_TOPIC.read(spark, data_dir))
