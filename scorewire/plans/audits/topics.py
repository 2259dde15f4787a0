"""Topic audits for completeness, delivery lag and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    shiftleft,
    shiftright,
    when,
    zeroifnull,
)

from scorewire.functions.encoding import decode_utf8
from scorewire.functions.json_text import field_names
from scorewire.functions.times import DAY, MILLISECOND, millis_between, utc_date
from scorewire.operators.percentiles import percentile, rank_values
from scorewire.records.changes import parse_envelopes, decode_payload
from scorewire.records.risk import readings
from scorewire.schemas import (
    CUSTOMER_SCHEMA,
    ENVELOPE_SCHEMA,
    RISK_SCHEMA,
    prune_envelope_schema,
)
from scorewire.sources.archive import CHANGE_TOPIC, RISK_TOPIC, read_both_topics

_PARTITION_KEY = ("source_table", "msg_partition")


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Summarize offsets, gaps, null values and load per `source_table` and partition.

    Gaps are counted without sorting. Offsets are packed into 64-bit bitmaps, where each set bit
    after an unset bit starts a run of consecutive offsets. A partition with n runs has n - 1 gaps.
    """
    bit_index = col("msg_offset").bitwiseAND(63).cast("int")
    is_original = col("ahead") == 0
    # Copy each bitmap's last offset into the next bitmap to detect runs that cross the boundary.
    exploded = messages.select(
        *_PARTITION_KEY,
        "msg_offset",
        length("msg_value").alias("size"),
        explode(when(bit_index == 63, lit([0, 1])).otherwise(lit([0]))).alias("ahead"),
    )
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmaps = exploded.groupBy(
        *_PARTITION_KEY, shiftright("msg_offset", 6) + col("ahead")
    ).agg(
        bit_or(when(is_original, bit_mask)).alias("bits"),
        F.max("ahead").alias("run_reaches_in"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(is_original).alias("messages"),
        count_if(is_original & col("size").isNull()).alias("null_values"),
        F.sum(when(is_original, col("size"))).alias("value_bytes"),
    )
    predecessor_bits = shiftleft("bits", 1).bitwiseOR(col("run_reaches_in"))
    run_starts = col("bits").bitwiseAND(bitwise_not(predecessor_bits))
    expected_offsets = F.max("last_offset") - F.min("first_offset") + 1
    partition_stats = bitmaps.groupBy(*_PARTITION_KEY).agg(
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (expected_offsets - F.sum(bit_count("bits"))).alias("missing_offsets"),
        (F.sum(bit_count(run_starts)) - 1).alias("gaps"),
        F.sum("null_values").alias("null_values"),
        zeroifnull(F.sum("value_bytes")).alias("value_bytes"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("source_table"))
    return partition_stats.withColumn("load_share", col("messages") / topic_total)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check an archive for missing offsets and partition skew before relying on it.

    Returns one row per topic and partition: message count, offset range, the `missing_offsets` in
    that range and the `gaps` they form, null values, bytes, and its `load_share` of the topic.
    """
    return audit_partitions(read_both_topics(spark, data_dir))


def compute_delivery_lag_stats(risk_readings: DataFrame) -> DataFrame:
    """Compute exact statistics of event-to-arrival lag in milliseconds, per UTC arrival day."""
    lags = risk_readings.select(
        utc_date(col("msg_ts")).alias("arrival_day"),
        millis_between(col("risk_time"), col("msg_ts")).alias("lag_ms"),
    )

    def count_readings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return (
        rank_values(lags, ["arrival_day"], "lag_ms")
        .groupBy("arrival_day")
        .agg(
            F.sum("copies").alias("readings"),
            count_readings_if(col("lag_ms") < 0).alias("early"),
            count_readings_if(col("lag_ms") > DAY // MILLISECOND).alias("over_a_day"),
            percentile("lag_ms", 50).alias("p50_ms"),
            percentile("lag_ms", 99).alias("p99_ms"),
            F.max("lag_ms").alias("max_ms"),
        )
    )


def risk_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late scores reach the topic, to help choose streaming watermark delays.

    Returns one row per UTC arrival day: the number of readings, how many arrived `early` or
    `over_a_day` late, and the exact median, 99th percentile and maximum lag in milliseconds.
    """
    return compute_delivery_lag_stats(readings(RISK_TOPIC.read(spark, data_dir)))


def profile_json_fields(
    risk_messages: DataFrame, change_messages: DataFrame
) -> DataFrame:
    """Profile each layer's top-level JSON fields: count, first and last seen, and if declared."""

    def profile_layer(
        layer: str, df: DataFrame, json_keys: Column, schema_fields: list[str]
    ) -> DataFrame:
        return (
            df.select("msg_ts", explode(json_keys).alias("field_name"))
            .groupBy(lit(layer).alias("layer"), "field_name")
            .agg(
                count("*").alias("messages"),
                F.min("msg_ts").alias("first_ts"),
                F.max("msg_ts").alias("last_ts"),
            )
            .withColumn("declared", col("field_name").isin(schema_fields))
        )

    envelopes = parse_envelopes(change_messages, prune_envelope_schema())
    json_keys = field_names(decode_utf8(col("msg_value")))
    return (
        profile_layer("risk", risk_messages, json_keys, RISK_SCHEMA.names)
        .unionByName(
            profile_layer("envelope", change_messages, json_keys, ENVELOPE_SCHEMA.names)
        )
        .unionByName(
            profile_layer(
                "payload",
                envelopes,
                field_names(decode_payload()),
                CUSTOMER_SCHEMA.names,
            )
        )
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift, where producers start or stop sending a field.

    Returns one row per `layer` ('risk', 'envelope' or 'payload') and top-level `field_name`: the
    number of messages containing it, their first and last arrival times, and whether the field is
    `declared` in the schema.
    """
    return profile_json_fields(
        RISK_TOPIC.read(spark, data_dir), CHANGE_TOPIC.read(spark, data_dir)
    )
