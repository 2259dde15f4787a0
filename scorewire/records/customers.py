"""Derive current customer attributes from profiles and the customer export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorewire.functions.text import birth_year, birth_year_text
from scorewire.operators.rows import last_per_key, drop_nulls
from scorewire.records.changes import parse_profiles
from scorewire.sources.topics import ARRIVAL_ORDER

# A birth year that implies an age above this is a placeholder or a data entry error.
MAX_AGE_YEARS = 120


def customer_years(change_messages: DataFrame) -> DataFrame:
    """Return every profile's `birthYear` string, with its email as the `customer` join key."""
    return parse_profiles(change_messages).select(
        *ARRIVAL_ORDER, col("email").alias("customer"), "birthYear"
    )


def get_latest_profiles(change_messages: DataFrame) -> DataFrame:
    """Return each `customer` with the `birthYear` string from their latest profile."""
    profiles = customer_years(change_messages)
    return last_per_key(profiles, ["customer"], ARRIVAL_ORDER).select(
        "customer", "birthYear"
    )


def get_latest_birth_years(change_messages: DataFrame) -> DataFrame:
    """Return the `birth_year` of each `customer` whose latest profile has a four-digit year."""
    birth_years = get_latest_profiles(change_messages).select(
        "customer", birth_year(col("birthYear")).alias("birth_year")
    )
    return drop_nulls(birth_years, "birth_year")


def deduplicate_customer_export(export: DataFrame) -> DataFrame:
    """Keep the latest complete row per email, breaking ties by the greatest `birth_day`."""
    complete_rows = drop_nulls(export, "email", "birth_day")
    return last_per_key(complete_rows, ["email"], ["exported_at", "birth_day"]).drop(
        "exported_at"
    )


def get_exported_birth_years(export: DataFrame) -> DataFrame:
    """Return each exported `customer` with their `birthYear` string."""
    return deduplicate_customer_export(export).select(
        col("email").alias("customer"),
        birth_year_text(col("birth_day")).alias("birthYear"),
    )
