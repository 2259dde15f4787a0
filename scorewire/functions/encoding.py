"""Decode bytes and base64 to strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_replace,
    try_to_binary,
)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_utf8(data: Column) -> Column:
    """Return whether the bytes are valid UTF-8."""
    return is_valid_utf8(data.cast("string"))


def base64_text(encoded: Column) -> Column:
    """Decode base64 to a string, returning null if the input is invalid.

    Trailing padding is optional and whitespace is ignored. Spark's decoder rejects whitespace
    after the padding, so rejected values are retried with all whitespace removed.
    """
    base64_format = lit("base64")
    stripped = regexp_replace(encoded, r"\s+", "")
    return decode_utf8(
        coalesce(
            try_to_binary(encoded, base64_format),
            try_to_binary(stripped, base64_format),
        )
    )
