"""Temporary SQL views over parsed records, for both batch and streaming queries."""

from pyspark.sql import DataFrame, SparkSession

from scorewire.operators.rows import register_temp_view
from scorewire.records.changes import parse_envelopes, parse_payload_records
from scorewire.records.logs import RISK_MARKER, parse_logged_risk_records
from scorewire.records.risk import risk_records
from scorewire.schemas import CUSTOMER_SCHEMA, ENVELOPE_SCHEMA, RISK_SCHEMA
from scorewire.sources.archive import APP_LOG, CHANGE_TOPIC, RISK_TOPIC, TABLES
from scorewire.sources.topics import ARRIVAL_ORDER

RISK_VIEW = "risk_records"
LOGGED_RISK_VIEW = "logged_risk_records"
ENVELOPE_VIEW = "change_envelopes"
CUSTOMER_VIEW = "customer_records"


def register_risk_view(messages: DataFrame, drop_malformed: bool = False) -> DataFrame:
    """Register and return a view with one risk record per message."""
    return register_temp_view(risk_records(messages, drop_malformed), RISK_VIEW)


def query_risk_scores(messages: DataFrame, drop_malformed: bool = False) -> DataFrame:
    """Register the risk view and select `customer` and `score` from it."""
    spark = register_risk_view(messages, drop_malformed).sparkSession
    return spark.sql(f"SELECT customer, score FROM {RISK_VIEW}")


def register_logged_risk_view(
    lines: DataFrame, marker: str = RISK_MARKER, drop_malformed: bool = False
) -> DataFrame:
    """Register and return a view with one risk record per line whose `value` contains `marker`."""
    records = parse_logged_risk_records(lines, "value", marker, drop_malformed)
    return register_temp_view(records.select(*RISK_SCHEMA.names), LOGGED_RISK_VIEW)


def register_envelope_view(messages: DataFrame) -> DataFrame:
    """Register and return a view with one envelope per change message."""
    return register_temp_view(
        parse_envelopes(messages).select(*ARRIVAL_ORDER, *ENVELOPE_SCHEMA.names),
        ENVELOPE_VIEW,
    )


def register_customer_view(messages: DataFrame) -> DataFrame:
    """Register the envelope view, then register and return its payloads as customer records."""
    return register_temp_view(
        parse_payload_records(register_envelope_view(messages), CUSTOMER_SCHEMA),
        CUSTOMER_VIEW,
    )


def register_archive(spark: SparkSession, data_dir: str) -> None:
    """Register each existing archive table under its own name, along with its derived views."""
    for table in TABLES:
        if not table.exists(spark, data_dir):
            continue
        df = register_temp_view(table.read(spark, data_dir), table.name)
        if table is RISK_TOPIC:
            register_risk_view(df)
        elif table is CHANGE_TOPIC:
            register_customer_view(df)
        elif table is APP_LOG:
            register_logged_risk_view(df.withColumnRenamed("line_text", "value"))
