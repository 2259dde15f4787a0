"""Customer tables: the change log, the current state, and the version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from scorewire.functions.text import birth_year_text
from scorewire.operators.timeline import Lag, RunningTotal, Total, scan_in_order
from scorewire.records.changes import parse_profiles
from scorewire.records.customers import deduplicate_customer_export
from scorewire.sources.archive import CHANGE_TOPIC, CUSTOMER_EXPORT
from scorewire.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS
from scorewire.storage.outputs import VersionedTable, write_table


def cdc_birthyear(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Rebuild the customer change log from CDC messages, without querying the source store.

    Returns one row per profile record with its topic position, `email`, `birthDay` and `birthYear`,
    all as originally saved. Each run overwrites the table.
    """
    profiles = parse_profiles(CHANGE_TOPIC.read(spark, data_dir))
    return write_table(
        profiles.select(*POSITION_COLUMNS, "email", "birthDay", "birthYear"), table_path
    )


def _merge_customer_records(rows: DataFrame) -> DataFrame:
    # Exported rows have null arrival columns and nulls sort first, so any profile takes precedence.
    return (
        rows.groupBy("email")
        .agg(
            F.max("exported_birthDay").alias("exported_birthDay"),
            F.max(struct(*ARRIVAL_ORDER, "birthDay")).alias("current"),
        )
        .select("email", "exported_birthDay", "current.*")
    )


class CustomerTable:
    """Current-state table keyed by email, seeded from the export and updated by profile upserts.

    Each row stores the timestamp and position of its source message, so upserts are idempotent
    and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._table = VersionedTable(spark, path, _merge_customer_records)

    def start_from(self, export_df: DataFrame) -> None:
        """Write the exported customers as the initial version, unless the table already exists."""
        if self._table.exists():
            return
        seed_df = deduplicate_customer_export(export_df).select(
            "email",
            col("birth_day").alias("exported_birthDay"),
            lit(None).cast("timestamp").alias("msg_ts"),
            *(lit(None).cast("bigint").alias(name) for name in POSITION_COLUMNS),
            col("birth_day").alias("birthDay"),
        )
        self._table.replace(seed_df)

    def upsert(self, profiles: DataFrame) -> None:
        """Atomically insert new emails and update existing ones."""
        null_exported_birthday = lit(None).cast("string").alias("exported_birthDay")
        self._table.merge(
            profiles.select("email", null_exported_birthday, *ARRIVAL_ORDER, "birthDay")
        )

    def read(self) -> DataFrame:
        """Return each customer with its change type relative to the export and last update time."""
        change_kind = (
            when(col("exported_birthDay").isNull(), "inserted")
            .when(col("exported_birthDay") != col("birthDay"), "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            "email",
            "birthDay",
            birth_year_text(col("birthDay")).alias("birthYear"),
            change_kind.alias("change_kind"),
            col("msg_ts").alias("changed_at"),
        )


def read_customers(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current customers from the table maintained by `customer_upsert`."""
    return CustomerTable(spark, table_path).read()


def customer_upsert(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert profiles from the change topic into the exported customer list.

    Returns one row per email with its current `birthDay` and `birthYear`. `change_kind` is
    'inserted', 'updated' or 'unchanged' relative to the export, and `changed_at` is the timestamp
    of the latest profile record.
    """
    table = CustomerTable(spark, table_path)
    table.start_from(CUSTOMER_EXPORT.read(spark, data_dir))
    table.upsert(parse_profiles(CHANGE_TOPIC.read(spark, data_dir)))
    return table.read()


def build_birthday_versions(profiles: DataFrame) -> DataFrame:
    """Collapse each email's consecutive profiles with the same `birthDay` into one version row."""
    numbered_profiles = scan_in_order(
        profiles.select("email", "birthDay", *ARRIVAL_ORDER),
        ["email"],
        ARRIVAL_ORDER,
        before=Lag(col("birthDay")),
        save_no=RunningTotal(lit(1)),
        all_saves=Total(lit(1)),
    )
    versions = scan_in_order(
        numbered_profiles.filter(~col("birthDay").eqNullSafe(col("before"))),
        ["email"],
        ["save_no"],
        version_no=RunningTotal(lit(1)),
        following=Lag(struct("msg_ts", "save_no"), backwards=True),
    )
    next_version_start = coalesce("following.save_no", col("all_saves") + 1)
    return versions.select(
        "email",
        col("version_no").cast("int"),
        "birthDay",
        col("msg_ts").alias("valid_from"),
        col("following.msg_ts").alias("valid_to"),
        (next_version_start - col("save_no")).alias("saves"),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of corrections to each customer's birth date.

    Returns one row per run of consecutive profiles with the same `birthDay`, with its `version_no`,
    `valid_from`, `valid_to` (null for the current version), and profile count as `saves`.
    """
    return build_birthday_versions(parse_profiles(CHANGE_TOPIC.read(spark, data_dir)))
