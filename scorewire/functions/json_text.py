"""Extract, parse and serialize JSON objects in string columns.

A string is well-formed if it starts with one complete JSON object after any leading whitespace;
trailing content is ignored. Anything else (null, empty, truncated, an array) is malformed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    from_json,
    instr,
    json_object_keys,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from scorewire.schemas import build_string_schema

_CORRUPT_RECORD_COLUMN = "_rejected_text"
_CONTROL_CHAR_PATTERN = r"[\x00-\x1f]"


def parse_json_permissive(text: Column, schema: StructType) -> Column:
    """Parse JSON in permissive mode, keeping any fields Spark can read. See `null_if_malformed`.

    A missing or mistyped field becomes null without affecting the others. A JSON number in a string
    field is reformatted, so 4.50 becomes '4.5' and 1e1 becomes '10.0'.
    """
    permissive_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    return from_json(
        text, permissive_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


def _is_malformed_json(text: Column) -> Column:
    # A string field accepts any JSON type, so only syntax errors mark the record as corrupt.
    return parse_json_permissive(text, build_string_schema("any"))[
        _CORRUPT_RECORD_COLUMN
    ].isNotNull()


def null_if_malformed(parsed: Column, schema: StructType) -> Column:
    """Return the struct from `parse_json_permissive`, or null if its input was malformed."""
    corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
    if all(field.dataType == StringType() for field in schema):
        return when(corrupt_record.isNull(), parsed)
    # Spark marks type mismatches as corrupt too, so check the syntax separately.
    return when(corrupt_record.isNull() | ~_is_malformed_json(corrupt_record), parsed)


def may_have_field(text: Column, field_name: str) -> Column:
    """Cheaply check for a field, with no false negatives even if its name is escaped."""
    return text.contains(field_name) | text.contains("\\")


def field_names(text: Column) -> Column:
    """Return the distinct top-level field names, or null if the JSON is malformed."""
    # json_object_keys accepts unescaped control characters in strings, so check such input strictly.
    is_malformed = text.rlike(_CONTROL_CHAR_PATTERN) & _is_malformed_json(text)
    return when(
        text.contains("{") & ~is_malformed, array_distinct(json_object_keys(text))
    )


def json_tail(line: Column) -> Column:
    """Return the substring from the first '{' to the end of the line, or null without a '{'."""
    start = instr(line, "{")
    return when(start > 0, substr(line, start))


def to_json_record(*columns: str) -> Column:
    """Serialize the columns, in order, as a compact JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})
