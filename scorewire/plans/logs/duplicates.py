"""Detect log files that were ingested more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from scorewire.operators.joins import lookup_join
from scorewire.sources.archive import APP_LOG
from scorewire.storage.scratch import materialize

_HASH_COLUMNS = ("first_digest", "second_digest")
_FINGERPRINT_COLUMNS = ("line_count", *_HASH_COLUMNS)


def find_duplicate_files(log_df: DataFrame) -> DataFrame:
    """Return the files whose line numbers and text match those of a previously ingested file.

    Each file is fingerprinted with a 128-bit, order-independent XOR of its line hashes, so no
    text is shuffled and one large file costs no more than many small ones.
    """
    hash_exprs = (
        bit_xor(xxhash64(lit(name), "line_no", "line_text")).alias(name)
        for name in _HASH_COLUMNS
    )
    fingerprints = materialize(
        log_df.groupBy("file_id").agg(
            F.min("landed_at").alias("landed_at"),
            count("*").alias("line_count"),
            *hash_exprs
        )
    )
    earliest_file_id = F.min(struct("landed_at", "file_id"))["file_id"]
    originals = (
        fingerprints.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(earliest_file_id.alias("original_file_id"), count("*").alias("landings"))
        .filter(col("landings") > 1)
    )
    return (
        lookup_join(fingerprints, originals, _FINGERPRINT_COLUMNS, ["file_id"])
        .filter(col("file_id") != col("original_file_id"))
        .select("file_id", "landed_at", "line_count", "original_file_id")
    )


def log_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered log files, whose lines are double-counted in every log count.

    Returns one row per duplicate file, with its `landed_at`, its `line_count`, and the
    `original_file_id` of the earliest file with the same content.
    """
    return find_duplicate_files(APP_LOG.read(spark, data_dir))
