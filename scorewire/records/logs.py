"""Parse risk scores from log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from scorewire.functions.json_text import json_tail
from scorewire.operators.rows import filter_contains
from scorewire.records.risk import (
    is_valid_reading,
    with_reading_columns,
    with_record_columns,
)

# The phrase appears in every risk score line; the marker identifies those with a JSON payload.
RISK_PHRASE = "Risk for customer"
RISK_MARKER = "INFO: Risk for customer: "

# Matches the start of a non-empty JSON object, as opposed to any other opening brace.
JSON_OBJECT_START_PATTERN = r'\{\s*"'

LOG_LEVELS = ("SEVERE", "WARNING", "INFO", "FINE")


def log_level(line: Column) -> Column:
    """Extract the first log level followed by a colon and a space, or 'NONE' if there is none."""
    level = regexp_extract(line, f"({'|'.join(LOG_LEVELS)}): ", 1)
    return when(level != "", level).otherwise("NONE")


def extract_from_first_json_object(line: Column) -> Column:
    """Return the line from its first JSON object onward, skipping other braces; empty if none."""
    return regexp_extract(line, f"(?s){JSON_OBJECT_START_PATTERN}.*", 0)


def is_extractable(line: Column, marker: str = RISK_MARKER) -> Column:
    """Check whether `parse_logged_risk_records` would parse this line's first JSON object."""
    return line.contains(marker) & line.rlike(rf"\A[^{{]*+{JSON_OBJECT_START_PATTERN}")


def parse_logged_risk_records(
    lines: DataFrame,
    column: str,
    marker: str = RISK_MARKER,
    drop_malformed: bool = False,
) -> DataFrame:
    """Parse the risk record at the first brace of each line with `marker`; null fields if none."""
    matching_lines = filter_contains(lines, column, marker)
    return with_record_columns(matching_lines, json_tail(col(column)), drop_malformed)


def parse_logged_readings(
    lines: DataFrame, column: str, marker: str = RISK_MARKER
) -> DataFrame:
    """Keep lines with `marker` and a valid reading, adding `customer`, `score` and `risk_time`."""
    matching_lines = filter_contains(lines, column, marker)
    return with_reading_columns(matching_lines, json_tail(col(column))).filter(
        is_valid_reading()
    )
