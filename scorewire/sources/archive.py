"""Read the archive: a directory with one `<table>.parquet` file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorewire.sources.folders import read_parquet
from scorewire.sources.topics import MESSAGE_SCHEMA
from scorewire.storage.files import Location


@dataclass(frozen=True)
class ArchivedTable:
    """An archive table and its declared schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return Location(spark, self.path(data_dir)).exists()

    def size(self, spark: SparkSession, data_dir: str) -> int:
        """Return the table's on-disk size in bytes."""
        return Location(spark, self.path(data_dir)).size()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_parquet(spark, self.path(data_dir), self.schema)


RISK_TOPIC = ArchivedTable("risk_topic", MESSAGE_SCHEMA)
CHANGE_TOPIC = ArchivedTable("change_topic", MESSAGE_SCHEMA)
APP_LOG = ArchivedTable(
    "app_log",
    "file_id bigint, line_no bigint, line_text string, server_name string, landed_at timestamp",
)
TEXT_FILES = ArchivedTable("text_files", "file_id bigint, file_text string")
CUSTOMER_EXPORT = ArchivedTable(
    "customer_export", "email string, birth_day string, exported_at timestamp"
)
SEARCH_TERMS = ArchivedTable("search_terms", "term_id bigint, term string")

# The columns that uniquely identify a line of `APP_LOG`.
LINE_ID_COLUMNS = ("file_id", "line_no")

TABLES = (RISK_TOPIC, CHANGE_TOPIC, APP_LOG, TEXT_FILES, CUSTOMER_EXPORT, SEARCH_TERMS)


def read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the risk and change topics, adding each message's table name as `source_table`."""
    risk_messages, change_messages = (
        table.read(spark, data_dir).withColumn("source_table", lit(table.name))
        for table in (RISK_TOPIC, CHANGE_TOPIC)
    )
    return risk_messages.unionByName(change_messages)
