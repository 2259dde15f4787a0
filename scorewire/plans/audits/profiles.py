"""Audits of change messages that the customer jobs drop or parse incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from scorewire.functions.encoding import base64_text
from scorewire.functions.text import substring_before, birth_year
from scorewire.functions.times import calendar_date, utc_date
from scorewire.records.changes import (
    parse_envelopes,
    get_first_entry,
    parse_profiles,
    with_payload,
)
from scorewire.schemas import CUSTOMER_SCHEMA, prune_envelope_schema
from scorewire.sources.archive import CHANGE_TOPIC


def count_drop_reasons(messages: DataFrame) -> DataFrame:
    """Count messages by store key prefix and `outcome` (the first failed check, or 'profile')."""
    outcome = (
        when(~col("well_formed"), "malformed")
        .when(get_first_entry()["element"].isNull(), "no_entry")
        .when(col("payload").isNull(), "bad_base64")
        .when(col("record").isNull(), "not_json")
        .when(col("record.email").isNull(), "no_email")
        .when(col("record.birthDay").isNull(), "no_birth_day")
        .otherwise("profile")
    )
    key_prefix = substring_before(base64_text(col("key")), ":")
    return (
        with_payload(
            parse_envelopes(messages, prune_envelope_schema("key")), CUSTOMER_SCHEMA
        )
        .groupBy(key_prefix.alias("key_family"), outcome.alias("outcome"))
        .agg(count("*").alias("messages"))
    )


def cdc_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why change messages are dropped instead of parsed into customer profiles.

    Returns one row per `key_family` (the store key up to its first colon) and `outcome`:
    'malformed', 'no_entry', 'bad_base64', 'not_json', 'no_email', 'no_birth_day' or 'profile'.
    Every message is counted in exactly one row.
    """
    return count_drop_reasons(CHANGE_TOPIC.read(spark, data_dir))


def summarize_birthday_formats(profiles: DataFrame) -> DataFrame:
    """Count profiles and distinct emails per `birthDay` format, with the smallest example."""
    birthday = col("birthDay")
    parsed_date = calendar_date(birthday)
    date_status = (
        when(parsed_date.isNull(), "impossible")
        .when(parsed_date > utc_date(col("msg_ts")), "future")
        .otherwise("iso_date")
    )
    birthday_format = (
        when(birthday == "", "empty")
        .when(birthday.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date_status)
        .when(birth_year(birthday).isNotNull(), "year_usable")
        .otherwise("unusable")
    )
    return profiles.groupBy(birthday_format.alias("layout")).agg(
        count("*").alias("profiles"),
        count_distinct("email").alias("emails"),
        F.min("birthDay").alias("example"),
    )


def birthday_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the reliability of birth years by classifying birthday formats.

    Returns one row per `layout`: 'iso_date', 'future', 'impossible' (ISO format but an invalid
    date), 'year_usable', 'unusable' or 'empty', with profile and distinct email counts and an
    example.
    """
    return summarize_birthday_formats(
        parse_profiles(CHANGE_TOPIC.read(spark, data_dir))
    )
