"""Jobs that archive raw topic messages beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, crc32, isnull, length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from scorewire.functions.times import utc_date
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC, read_both_topics
from scorewire.sources.topics import Topic
from scorewire.storage.daily_archive import DailyArchive
from scorewire.storage.scratch import create_scratch_folder
from scorewire.streaming.replay import Replay
from scorewire.streaming.run import RunOptions, start_foreach_batch


def start_topic_archive(
    spark: SparkSession, topic: Topic, folder: str, run: RunOptions
) -> StreamingQuery:
    """Append a topic's raw messages to a day-partitioned directory, such as an archive table."""
    return start_foreach_batch(
        topic.stream(spark), DailyArchive(spark, folder).append, run
    )


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts, offset range, bytes and checksum per topic, UTC day and partition."""
    payload_cols = ("msg_key", "msg_value")
    return (
        read_both_topics(spark, data_dir)
        .groupBy(
            "source_table",
            utc_date(F.col("msg_ts")).alias("arrival_day"),
            "msg_partition",
        )
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(isnull("msg_value")).alias("null_values"),
            F.sum(sum(zeroifnull(length(col)) for col in payload_cols)).alias(
                "total_bytes"
            ),
            F.sum(sum(zeroifnull(crc32(col)) for col in payload_cols)).alias(
                "checksum"
            ),
        )
    )


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both topics by arrival day, so backfills can go beyond the broker's retention period.

    Each day's small files are then compacted. Returns the new archive's manifest: one row per
    topic, `arrival_day` and partition, whose `checksum` sums the CRC-32 of all keys and values.
    """
    archive_dir = create_scratch_folder(spark).path
    for table in (RISK_TOPIC, CHANGE_TOPIC):
        replay = Replay(spark, data_dir, table)
        archive = DailyArchive(spark, table.path(archive_dir))
        for (topic,) in replay.periods():
            start_foreach_batch(
                topic.stream(spark), archive.append, replay.run
            ).awaitTermination()
        for day in archive.days():
            archive.compact(day)
        archive.remove_replaced()
    return archive_manifest(spark, archive_dir)
