"""Recover birth years for customers whose profile is missing or malformed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_extract, when

from scorewire.functions.text import loose_email
from scorewire.functions.times import utc_date
from scorewire.operators.rows import last_per_key, drop_nulls, with_parsed_json
from scorewire.records.changes import explode_entries
from scorewire.records.customers import MAX_AGE_YEARS
from scorewire.records.risk import customer_scores
from scorewire.schemas import CUSTOMER_SCHEMA
from scorewire.sources.archive import CHANGE_TOPIC, CUSTOMER_EXPORT, RISK_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER
from scorewire.storage.scratch import materialize

_ENTRY_ORDER = (*ARRIVAL_ORDER, "entry_no")
_YEAR_PATTERN = (
    r"(?<![0-9])([0-9]{4})(?:(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01]))?(?![0-9])"
)


def extract_birth_year(birth_day: Column, recorded_at: Column) -> Column:
    """Extract the year from the first YYYY or YYYYMMDD match in `birth_day`.

    Returns null unless the implied age at `recorded_at` is between 0 and `MAX_AGE_YEARS`.
    """
    year = regexp_extract(birth_day, _YEAR_PATTERN, 1).try_cast("int")
    age = F.year(utc_date(recorded_at)) - year
    return when(age.between(0, MAX_AGE_YEARS), year)


def _latest_years_from_changes(change_messages: DataFrame) -> DataFrame:
    """Return each `customer`'s latest valid `year` across all envelope entries, with its position."""
    birth_years = with_parsed_json(
        explode_entries(change_messages), "record", col("element_text"), CUSTOMER_SCHEMA
    ).select(
        col("record.email").alias("customer"),
        extract_birth_year(col("record.birthDay"), col("msg_ts")).alias("year"),
        *_ENTRY_ORDER,
    )
    return last_per_key(
        drop_nulls(birth_years, "customer", "year"), ["customer"], _ENTRY_ORDER
    )


def _latest_years_from_export(export_df: DataFrame) -> DataFrame:
    birth_years = export_df.select(
        col("email").alias("customer"),
        extract_birth_year(col("birth_day"), col("exported_at")).alias("year"),
        "exported_at",
    )
    return last_per_key(
        drop_nulls(birth_years, "customer", "year"),
        ["customer"],
        ["exported_at", "year"],
    )


def resolve_birth_years(
    scores: DataFrame, change_messages: DataFrame, export_df: DataFrame
) -> DataFrame:
    """Return each scored customer's `birth_year` from the highest-priority `source` that has one."""
    normalized_email = loose_email(col("customer"))
    store_years = materialize(_latest_years_from_changes(change_messages))
    similar_email_years = last_per_key(
        store_years.withColumn("spelling", normalized_email), ["spelling"], _ENTRY_ORDER
    )
    sources = {
        "store": (store_years, "customer"),
        "export": (_latest_years_from_export(export_df), "customer"),
        "similar_email": (similar_email_years, "spelling"),
    }
    customers = (
        scores.select("customer").distinct().withColumn("spelling", normalized_email)
    )
    for name, (birth_years, join_key) in sources.items():
        customers = customers.join(
            birth_years.select(join_key, col("year").alias(name)), join_key, "left"
        )
    return customers.select(
        "customer",
        coalesce(*sources).alias("birth_year"),
        coalesce(*(when(col(name).isNotNull(), name) for name in sources)).alias(
            "source"
        ),
    )


def birth_year_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a plausible birth year for as many scored customers as possible.

    Returns one row per scored customer. `birth_year` may come from a birth date in any format.
    Its `source` is, in priority order, 'store' (including bulk writes), 'export', or
    'similar_email' (a stored email that differs only in case and surrounding spaces). Both columns
    are null if no source has a valid year.
    """
    return resolve_birth_years(
        customer_scores(RISK_TOPIC.read(spark, data_dir)),
        CHANGE_TOPIC.read(spark, data_dir),
        CUSTOMER_EXPORT.read(spark, data_dir),
    )
