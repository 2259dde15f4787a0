"""Data retention: purge inactive customers from the stored tables.

A row's *person* key is its customer or email, with surrounding spaces trimmed and A-Z lowercased.
"""

import logging
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    nullif,
    zeroifnull,
)

from scorewire.functions.text import loose_email
from scorewire.operators.joins import lookup_join
from scorewire.records.changes import parse_profiles
from scorewire.records.logs import parse_logged_risk_records
from scorewire.records.risk import customer_scores, risk_records
from scorewire.schemas import RISK_SCHEMA
from scorewire.sources.archive import (
    APP_LOG,
    CHANGE_TOPIC,
    CUSTOMER_EXPORT,
    LINE_ID_COLUMNS,
    RISK_TOPIC,
)
from scorewire.storage.files import Location
from scorewire.storage.outputs import VersionedTable
from scorewire.storage.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
)

RETENTION_DATE = datetime(2024, 4, 1, tzinfo=timezone.utc)

_LOG = logging.getLogger(__name__)


def _person_key(df: DataFrame) -> Column:
    email = col("customer" if "customer" in df.columns else "email")
    return nullif(loose_email(email), lit("")).alias("person")


def find_active_persons(
    risk_messages: DataFrame, change_messages: DataFrame, since: datetime
) -> DataFrame:
    """Return each distinct `person` with a risk message or profile at or after `since`."""
    is_recent = col("msg_ts") >= since
    recent_dfs = customer_scores(risk_messages.filter(is_recent)), parse_profiles(
        change_messages.filter(is_recent)
    )
    return DataFrame.union(
        *(df.select(_person_key(df)) for df in recent_dfs)
    ).distinct()


def purge_table(table: VersionedTable, active_persons: DataFrame) -> DataFrame:
    """Delete the rows of persons not in `active_persons`, and return deleted and remaining counts.

    Rows with a null person key are kept. Earlier versions are deleted only if this `table` instance
    wrote them. Versions from other runs are only logged in a warning, and the purge is incomplete
    until they are deleted too.
    """
    df = table.read()
    person_counts = materialize(df.groupBy(_person_key(df)).count())
    inactive_persons = materialize(
        person_counts.filter(isnotnull("person")).join(
            active_persons, "person", "left_anti"
        )
    )
    if not inactive_persons.isEmpty():
        keyed_df = df.select("*", _person_key(df))
        joined_df = lookup_join(
            keyed_df, inactive_persons, ["person"], df.columns, "left"
        )
        table.replace(joined_df.filter(isnull("count")).select(*df.columns))
    for path in table.forget_history():
        _LOG.warning(
            "%s is from an earlier run and may hold erased rows; delete it", path
        )

    def aggregate_or_zero(counts_df: DataFrame, agg_expr: Column) -> Column:
        return zeroifnull(counts_df.agg(agg_expr).scalar())

    remaining_counts = table.read().agg(
        count("*").alias("rows_after"),
        count_distinct(_person_key(df)).alias("persons_after"),
    )
    return remaining_counts.select(
        aggregate_or_zero(person_counts, F.sum("count")).alias("rows_before"),
        aggregate_or_zero(inactive_persons, F.sum("count")).alias("rows_erased"),
        "rows_after",
        aggregate_or_zero(inactive_persons, count("*")).alias("persons_erased"),
        "persons_after",
    )


def inactive_customer_purge(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    retention_date: datetime = RETENTION_DATE,
) -> DataFrame:
    """Purge customers with no score or profile update since `retention_date`.

    Processes four tables under `table_path`, initializing any missing ones from the archive.
    Returns one row per `stored_table`, with counts of deleted and remaining rows and persons.
    The archive itself is not modified.
    """
    risk_messages = RISK_TOPIC.read(spark, data_dir)
    change_messages = CHANGE_TOPIC.read(spark, data_dir)
    log_records = parse_logged_risk_records(APP_LOG.read(spark, data_dir), "line_text")
    seed_data = {
        "parse_risk": risk_records(risk_messages).drop("msg_ts"),
        "log_risk": log_records.select(*LINE_ID_COLUMNS, *RISK_SCHEMA.names),
        "cdc_birthyear": parse_profiles(change_messages).drop("msg_ts"),
        "customer_export": CUSTOMER_EXPORT.read(spark, data_dir),
    }
    root = (
        create_scratch_folder(spark)
        if table_path is None
        else Location(spark, table_path)
    )

    def purge_all() -> DataFrame:
        active_persons = materialize(
            find_active_persons(risk_messages, change_messages, retention_date)
        )
        reports = []
        for table_name, seed_df in seed_data.items():
            table = VersionedTable(spark, (root / table_name).path)
            if not table.exists():
                table.replace(seed_df)
            report = purge_table(table, active_persons)
            reports.append(report.select(lit(table_name).alias("stored_table"), "*"))
        return reduce(DataFrame.union, reports)

    return materialize_result(spark, purge_all)
