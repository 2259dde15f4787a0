"""Extract and analyze risk scores from application log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    regexp_extract,
    timestamp_millis,
    when,
)

from scorewire.functions.json_text import json_tail
from scorewire.functions.text import substring_before
from scorewire.functions.times import EPOCH_MILLIS_DIGITS, millis_between
from scorewire.operators.percentiles import percentile, rank_values
from scorewire.operators.rows import filter_contains, drop_nulls
from scorewire.records.logs import (
    RISK_MARKER,
    RISK_PHRASE,
    extract_from_first_json_object,
    is_extractable,
    parse_logged_risk_records,
)
from scorewire.records.risk import is_valid_reading, with_reading_columns
from scorewire.schemas import RISK_SCHEMA
from scorewire.sources.archive import APP_LOG
from scorewire.storage.outputs import write_table

# Delimiter between a sent message and the epoch milliseconds at the end of its log line.
SENT_TIMESTAMP_MARKER = " with timestamp: "


def filter_risk_mentions(
    lines: DataFrame, column: str = "value", marker: str = RISK_PHRASE
) -> DataFrame:
    """Return the lines that mention a customer's risk, at any log level, with or without JSON."""
    return filter_contains(lines, column, marker)


def log_risk_count(
    spark: SparkSession, data_dir: str, marker: str = RISK_PHRASE
) -> DataFrame:
    """Count the log lines that mention a customer's risk, as a health check for scoring.

    Returns a single row with `risk_lines`. Includes all log levels, with or without a JSON payload.
    """
    mentions = filter_risk_mentions(APP_LOG.read(spark, data_dir), "line_text", marker)
    return mentions.agg(count("*").alias("risk_lines"))


def log_risk(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    marker: str = RISK_MARKER,
) -> DataFrame:
    """Rebuild the table of logged risk records, the only copy of scores missing from the topic.

    Returns one row per line with the risk marker: its file ID and line number, `customer` and
    `score` as strings, and `riskDate`. Lines with malformed JSON are kept with null fields. Each
    run overwrites the table.
    """
    records = parse_logged_risk_records(
        APP_LOG.read(spark, data_dir), "line_text", marker
    )
    return write_table(
        records.select("file_id", "line_no", *RISK_SCHEMA.names), table_path
    )


def find_missed_readings(log_df: DataFrame, marker: str = RISK_MARKER) -> DataFrame:
    """Return the valid readings that marker-based extraction misses, each with a reason code."""
    line = col("line_text")
    reason = (
        when(line.contains(marker), "earlier_brace")
        .when(lower(line).contains("risk for"), "other_marker")
        .when(line.contains(SENT_TIMESTAMP_MARKER), "sent_message")
        .otherwise("unmarked")
    )
    missed_lines = filter_contains(log_df, "line_text", "{").filter(
        ~is_extractable(line, marker)
    )
    return (
        with_reading_columns(missed_lines, extract_from_first_json_object(line))
        .filter(is_valid_reading())
        .withColumn("missed_because", reason)
        .select(
            "file_id", "line_no", "customer", "score", "risk_time", "missed_because"
        )
    )


def log_risk_recovered(
    spark: SparkSession, data_dir: str, marker: str = RISK_MARKER
) -> DataFrame:
    """Recover the logged scores that `log_risk` does not extract.

    Returns one row per recovered line, with its `customer`, `score` and `risk_time`.
    `missed_because` is 'earlier_brace', 'other_marker', 'sent_message' or, by default, 'unmarked'.
    """
    return find_missed_readings(APP_LOG.read(spark, data_dir), marker)


def split_at_json(log_df: DataFrame) -> DataFrame:
    """Split each line containing '{' into `lead_text` and `json_tail`, before the first '{'."""
    line = col("line_text")
    return filter_contains(log_df, "line_text", "{").select(
        "file_id",
        "line_no",
        substring_before(line, "{").alias("lead_text"),
        json_tail(line).alias("json_tail"),
    )


def log_json_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split log lines at the first brace, so their JSON can later be parsed with any schema.

    Returns one row per line containing '{'. Concatenating `lead_text` and `json_tail` gives the
    original line. `json_tail` is not validated as JSON.
    """
    return split_at_json(APP_LOG.read(spark, data_dir))


def compute_publish_delays(log_df: DataFrame) -> DataFrame:
    """Compute exact per-server percentiles of the milliseconds from `risk_time` to send time."""
    line = col("line_text")
    epoch_millis = regexp_extract(
        line, rf"{SENT_TIMESTAMP_MARKER}([0-9]{{1,{EPOCH_MILLIS_DIGITS}}})\z", 1
    )
    sent_at = timestamp_millis(epoch_millis.try_cast("bigint"))
    delays = with_reading_columns(
        filter_contains(log_df, "line_text", SENT_TIMESTAMP_MARKER), json_tail(line)
    ).select("server_name", millis_between(col("risk_time"), sent_at).alias("delay_ms"))
    return (
        rank_values(drop_nulls(delays, "delay_ms"), ["server_name"], "delay_ms")
        .groupBy("server_name")
        .agg(
            F.sum("copies").alias("sends"),
            percentile("delay_ms", 50).alias("p50_ms"),
            percentile("delay_ms", 95).alias("p95_ms"),
            F.max("delay_ms").alias("max_ms"),
        )
    )


def log_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publish latency per server, to identify servers that are slow to send their scores.

    Returns one row per server with its message count as `sends`, and the p50, p95 and maximum
    milliseconds from a score's event time to the timestamp that ends its 'with timestamp' line.
    """
    return compute_publish_delays(APP_LOG.read(spark, data_dir))
