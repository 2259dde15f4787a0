"""Schemas for the JSON that the application produces.

Scalar fields are declared as strings so that a value of the wrong type does not invalidate the
rest of the record. `scorewire.functions` parses the strings into numbers, dates and timestamps.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def build_string_schema(*field_names: str) -> StructType:
    """Build a schema of nullable string fields."""
    return StructType([StructField(name, StringType()) for name in field_names])


# A risk score, as sent to the risk topic and written to the log.
RISK_SCHEMA = build_string_schema("customer", "score", "riskDate")

# One write to the key-value store, as sent to the change topic. Keys, values and the elements
# of sorted-set entries are base64-encoded.
ENVELOPE_SCHEMA = (
    build_string_schema(
        "key", "value", "expiredType", "expiredValue", "existType", "ch"
    )
    .add("incr", BooleanType())
    .add("zSetEntries", ArrayType(build_string_schema("element", "score")))
)


def prune_envelope_schema(*field_names: str) -> StructType:
    """Prune `ENVELOPE_SCHEMA` to the given fields and the entry elements, for faster parsing."""
    pruned_schema = StructType([ENVELOPE_SCHEMA[name] for name in field_names])
    return pruned_schema.add("zSetEntries", ArrayType(build_string_schema("element")))


# Payload records encoded in the elements of sorted-set entries.
CUSTOMER_SCHEMA = build_string_schema("email", "birthDay")
CONTACT_SCHEMA = build_string_schema("email", "birthDay", "phone")
ACTIVITY_SCHEMA = build_string_schema("customer", "startTime", "stopTime")
STEPS_SCHEMA = build_string_schema("customer", "startTime").add(
    "stepMillis", ArrayType(LongType())
)

# A score enriched with its customer's birth year, as published by the risk join.
JOINED_RISK_SCHEMA = build_string_schema("customer", "score", "email", "birthYear")
