"""Parse risk scores from the risk topic.

A *risk record* holds the raw, unvalidated fields of a message. A *reading* is a validated risk
record: it has a non-empty customer, a numeric score and a full timestamp.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from scorewire.functions.encoding import decode_utf8
from scorewire.functions.text import finite_number
from scorewire.functions.times import calendar_date, instant, to_micros, micros_between
from scorewire.operators.rows import drop_nulls, with_columns_once, with_parsed_json
from scorewire.schemas import RISK_SCHEMA
from scorewire.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS

# Sort order for a customer's readings: event time, with partition and offset as tiebreakers.
READING_ORDER = ("risk_time", *POSITION_COLUMNS)

# A reading is on time if its message arrived within these tolerances of its event time.
MAX_EARLINESS = timedelta(minutes=5)
MAX_LATENESS = timedelta(hours=24)


def _with_json_fields(df: DataFrame, json_col: Column, *field_names: str) -> DataFrame:
    """Add `well_formed` and the given `RISK_SCHEMA` fields from a string or binary JSON column."""
    parsed = with_parsed_json(
        df,
        "_risk",
        decode_utf8(json_col),
        StructType([RISK_SCHEMA[name] for name in field_names]),
    )
    fields = {name: col("_risk")[name] for name in field_names}
    return parsed.withColumns({"well_formed": isnotnull("_risk"), **fields}).drop(
        "_risk"
    )


def with_score_strings(df: DataFrame, json_col: Column) -> DataFrame:
    """Add `customer` and `score` as strings; each is null if it cannot be parsed."""
    return _with_json_fields(df, json_col, "customer", "score").drop("well_formed")


def with_record_columns(
    df: DataFrame, json_col: Column, drop_malformed: bool = False
) -> DataFrame:
    """Add `customer` and `score` as strings and `riskDate` as a date; null if unparseable."""
    parsed = _with_json_fields(df, json_col, *RISK_SCHEMA.names)
    filtered = parsed.filter("well_formed") if drop_malformed else parsed
    return filtered.drop("well_formed").withColumn(
        "riskDate", calendar_date(col("riskDate"))
    )


def with_reading_columns(df: DataFrame, json_col: Column) -> DataFrame:
    """Add `well_formed`, `customer`, a numeric `score` and the `risk_time` timestamp."""
    return with_columns_once(
        _with_json_fields(df, json_col, *RISK_SCHEMA.names),
        score=finite_number(col("score")),
        risk_time=instant(col("riskDate")),
    ).drop("riskDate")


def is_valid_reading() -> Column:
    """Check whether the columns added by `with_reading_columns` form a valid reading."""
    return (
        (col("customer") != "")
        & col("score").isNotNull()
        & col("risk_time").isNotNull()
    )


def is_on_time() -> Column:
    """Check whether a reading arrived within the allowed tolerances of its event time."""
    lag_micros = micros_between(col("risk_time"), col("msg_ts"))
    return lag_micros.between(-to_micros(MAX_EARLINESS), to_micros(MAX_LATENESS))


def risk_records(messages: DataFrame, drop_malformed: bool = False) -> DataFrame:
    """Parse one risk record per message. By default, malformed ones are kept with null fields."""
    records = with_record_columns(messages, col("msg_value"), drop_malformed)
    return records.select(*ARRIVAL_ORDER, *RISK_SCHEMA.names)


def customer_scores(messages: DataFrame) -> DataFrame:
    """Return the `customer` and `score` strings of messages with a non-null customer."""
    scores = with_score_strings(messages, col("msg_value"))
    return drop_nulls(scores, "customer").select(*ARRIVAL_ORDER, "customer", "score")


def readings(messages: DataFrame) -> DataFrame:
    """Parse messages into valid readings, without deduplicating them."""
    return (
        with_reading_columns(messages, col("msg_value"))
        .filter(is_valid_reading())
        .select(*ARRIVAL_ORDER, "customer", "risk_time", "score")
    )


def parse_on_time_readings(messages: DataFrame) -> DataFrame:
    """Return readings whose event time is close enough to their arrival time to be trusted."""
    return readings(messages).filter(is_on_time())
