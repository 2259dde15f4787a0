"""Parse and normalize lines, numbers, years and emails in string columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    replace,
    size,
    split,
    substring_index,
    translate,
    trim,
    when,
)

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def substring_before(text: Column, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def split_lines(text: Column) -> Column:
    """Split file contents on CRLF, LF or CR. A trailing line ending does not add an empty line."""
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    lines = split(normalized, "\n")
    is_last_empty = (text == "") | text.endswith("\n") | text.endswith("\r")
    return F.slice(lines, 1, size(lines) - is_last_empty.cast("int"))


def finite_number(text: Column) -> Column:
    """Parse a string as a double, returning null unless it is exactly a finite JSON number."""
    # Adding zero normalizes -0.0 to 0.0, which streaming state would otherwise treat as distinct.
    value = text.try_cast("double") + 0.0
    return when(text.rlike(_JSON_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_digits(text: Column, max_digits: int, min_digits: int = 1) -> Column:
    """Parse a string of `min_digits` to `max_digits` digits as a bigint, or return null."""
    return when(
        text.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), text.try_cast("bigint")
    )


def birth_year_text(birth_day: Column) -> Column:
    """Return the part of a birth date before the first hyphen, without trimming or validation."""
    return substring_before(birth_day, "-")


def birth_year(birth_day: Column) -> Column:
    """Return the birth year, or null unless the part before the first hyphen is four digits."""
    return parse_digits(birth_year_text(birth_day), max_digits=4, min_digits=4).cast(
        "int"
    )


def floor_to_decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - year % 10


def loose_email(email: Column) -> Column:
    """Normalize an email by trimming spaces and lowercasing A-Z. Other letters keep their case."""
    return translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)
