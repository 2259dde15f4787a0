"""Parse key-value store writes from the change topic.

Each message is an *envelope*. Its *payload* is the decoded element of its first sorted-set entry.
A *profile* is a message whose payload has an email and a birth date, under any store key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, get, posexplode, size
from pyspark.sql.types import StructType

from scorewire.functions.encoding import base64_text, decode_utf8
from scorewire.functions.json_text import may_have_field
from scorewire.functions.text import birth_year_text, parse_digits
from scorewire.functions.times import EPOCH_MILLIS_DIGITS
from scorewire.operators.rows import drop_nulls, with_columns_once, with_parsed_json
from scorewire.schemas import (
    ACTIVITY_SCHEMA,
    CUSTOMER_SCHEMA,
    ENVELOPE_SCHEMA,
    STEPS_SCHEMA,
    prune_envelope_schema,
)
from scorewire.sources.topics import ARRIVAL_ORDER


def parse_envelopes(
    messages: DataFrame, schema: StructType = ENVELOPE_SCHEMA
) -> DataFrame:
    """Add `well_formed` and the envelope fields in `schema`, without decoding base64 values."""
    return with_parsed_json(
        messages, "envelope", decode_utf8(col("msg_value")), schema
    ).select(
        *messages.columns,
        col("envelope").isNotNull().alias("well_formed"),
        *(f"envelope.{name}" for name in schema.names),
    )


def get_first_entry() -> Column:
    """Return an envelope's first sorted-set entry, or null if the array is missing or empty."""
    return get("zSetEntries", 0)


def decode_payload() -> Column:
    """Decode an envelope's payload; null if the first element is missing or invalid base64."""
    return base64_text(get_first_entry()["element"])


def with_payload(envelopes: DataFrame, schema: StructType) -> DataFrame:
    """Add the `payload` string and its parsed `record` struct, which is null if malformed."""
    decoded = envelopes.withColumn("payload", decode_payload())
    return with_parsed_json(decoded, "record", col("payload"), schema)


def parse_payload_records(envelopes: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per envelope with the payload fields in `schema`, null where missing."""
    fields = (f"record.{name}" for name in schema.names)
    return with_payload(envelopes, schema).select(*ARRIVAL_ORDER, *fields)


def _parse_records_with_field(
    messages: DataFrame, schema: StructType, required_field: str
) -> DataFrame:
    """Like `parse_payload_records`, but skip payloads that cannot contain `required_field`."""
    decoded = with_columns_once(
        parse_envelopes(messages, prune_envelope_schema()), payload=decode_payload()
    )
    candidates = decoded.filter(may_have_field(col("payload"), required_field))
    parsed = with_parsed_json(candidates, "record", col("payload"), schema)
    return parsed.select(*ARRIVAL_ORDER, *(f"record.{name}" for name in schema.names))


def decode_message_payloads(messages: DataFrame) -> DataFrame:
    """Return each message's base64-encoded store `key` and its decoded payload as `value`."""
    return parse_envelopes(messages, prune_envelope_schema("key")).select(
        "key", decode_payload().alias("value")
    )


def filter_profiles(customer_records: DataFrame) -> DataFrame:
    """Keep records that have an email and a birth date, and add the `birthYear` string."""
    return drop_nulls(customer_records, "email", "birthDay").withColumn(
        "birthYear", birth_year_text(col("birthDay"))
    )


def parse_profiles(
    messages: DataFrame, schema: StructType = CUSTOMER_SCHEMA
) -> DataFrame:
    """Return one row per profile message, without deduplicating repeated saves."""
    return filter_profiles(_parse_records_with_field(messages, schema, "birthDay"))


def parse_activities(messages: DataFrame) -> DataFrame:
    """Parse payloads with a `customer` and valid `start_ms` and `stop_ms` epoch timestamps."""
    records = _parse_records_with_field(messages, ACTIVITY_SCHEMA, "stopTime").select(
        *ARRIVAL_ORDER,
        "customer",
        parse_digits(col("startTime"), EPOCH_MILLIS_DIGITS).alias("start_ms"),
        parse_digits(col("stopTime"), EPOCH_MILLIS_DIGITS).alias("stop_ms"),
    )
    return drop_nulls(records, "customer", "start_ms", "stop_ms")


def parse_step_timings(messages: DataFrame) -> DataFrame:
    """Parse payloads with a `customer`, a `startTime` and `steps` of up to nine digits each."""
    records = _parse_records_with_field(
        messages, STEPS_SCHEMA, "stepMillis"
    ).withColumnRenamed("stepMillis", "steps")
    all_steps_valid = forall("steps", lambda millis: millis.between(0, 10**9 - 1))
    return drop_nulls(records, "customer", "startTime").filter(
        all_steps_valid & (size("steps") > 0)
    )


def explode_entries(messages: DataFrame) -> DataFrame:
    """Return one row per sorted-set entry, with the decoded key and element and the write flags."""
    envelopes = parse_envelopes(messages).withColumn(
        "store_key", base64_text(col("key"))
    )
    return envelopes.select(
        "*", posexplode("zSetEntries").alias("entry_no", "entry")
    ).select(
        *ARRIVAL_ORDER,
        "entry_no",
        "store_key",
        base64_text(col("entry.element")).alias("element_text"),
        col("entry.score").alias("entry_score"),
        "existType",
        "incr",
    )
