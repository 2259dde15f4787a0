"""Incrementally loaded table of daily score aggregates per customer."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scorewire.functions.times import utc_date
from scorewire.records.risk import readings
from scorewire.settings import use_session_defaults
from scorewire.sources.archive import RISK_TOPIC
from scorewire.sources.progress import Progress
from scorewire.storage.outputs import VersionedTable

# Arrival-time cutoffs that split the archive into incremental loads.
LOAD_BOUNDARIES = (
    datetime(2024, 3, 25, tzinfo=timezone.utc),
    datetime(2024, 4, 15, tzinfo=timezone.utc),
)

# A load's messages are clustered in the archive, but Spark sizes input partitions from the whole
# archive. Without smaller partitions, a few tasks would do all the parsing.
_LOAD_DEFAULTS = {"spark.sql.files.maxPartitionBytes": "16m"}


def _merge_daily_aggregates(days: DataFrame) -> DataFrame:
    return days.groupBy("customer", "risk_day").agg(
        F.sum("readings").alias("readings"),
        F.sum("score_total").alias("score_total"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
        F.max("last_load").alias("last_load"),
    )


class DailyRiskTable:
    """Score aggregates per customer and UTC event date.

    The table stores sums rather than means, so late-arriving scores can be merged without
    reprocessing earlier messages. Per-partition read progress is committed atomically with the
    rows, so a load is safe to rerun, even after new messages arrive in its period or elsewhere in
    the topic.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._table = VersionedTable(spark, path, _merge_daily_aggregates)

    def finished_loads(self) -> list[int]:
        """Return the IDs of the loads that changed the table, in commit order."""
        return self._table.notes().get("loads", [])

    def load(self, messages: DataFrame, load_id: int) -> None:
        """Merge messages into the table, skipping those processed by earlier loads."""
        metadata = self._table.notes()
        if metadata and "progress" not in metadata:
            raise ValueError(
                "this table does not tell how far it has read; load into a new one"
            )
        previous_progress = Progress.from_notes(metadata.get("progress", []))
        new_progress, new_messages = previous_progress.advance(messages)
        if metadata and new_progress == previous_progress:
            return
        updates = readings(new_messages).select(
            "customer",
            utc_date(col("risk_time")).alias("risk_day"),
            lit(1).cast("bigint").alias("readings"),
            *(
                col("score").alias(name)
                for name in ("score_total", "min_score", "max_score")
            ),
            lit(load_id).alias("last_load"),
        )
        load_ids = [*self.finished_loads(), load_id]
        with use_session_defaults(messages.sparkSession, _LOAD_DEFAULTS):
            self._table.merge(
                updates, notes={"loads": load_ids, "progress": new_progress.to_notes()}
            )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "customer",
            "risk_day",
            "readings",
            (col("score_total") / col("readings")).alias("mean_score"),
            "min_score",
            "max_score",
            "last_load",
        )


def read_daily_risk(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the daily per-customer aggregates maintained by `risk_daily_incremental`."""
    return DailyRiskTable(spark, table_path).read()


def risk_daily_incremental(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Incrementally update daily per-customer aggregates without reprocessing the whole topic.

    Messages are loaded in batches split by arrival time at `boundaries`. Returns one row per
    customer and UTC event date with the count, mean, minimum and maximum of the scores and the
    `last_load` that updated the row. Later runs process only new messages, even if the boundaries
    change.
    """
    messages = RISK_TOPIC.read(spark, data_dir)
    table = DailyRiskTable(spark, table_path)
    for load_id, cutoff in enumerate([*sorted(boundaries), None], start=1):
        table.load(
            messages if cutoff is None else messages.filter(col("msg_ts") < cutoff),
            load_id,
        )
    return table.read()
