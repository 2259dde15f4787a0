"""Rebuild the state of the key-value store from its change topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from scorewire.functions.encoding import base64_text
from scorewire.functions.json_text import may_have_field
from scorewire.functions.text import finite_number, parse_digits
from scorewire.operators.joins import lookup_join
from scorewire.operators.rows import last_per_key, drop_nulls, with_columns_once
from scorewire.records.changes import explode_entries, parse_envelopes
from scorewire.sources.archive import CHANGE_TOPIC
from scorewire.sources.topics import ARRIVAL_ORDER
from scorewire.storage.scratch import materialize

_MEMBER_KEY = ("store_key", "member_text")
_COMMAND_ORDER = (*ARRIVAL_ORDER, "entry_no")


def _parse_sorted_set_commands(messages: DataFrame) -> DataFrame:
    """Parse valid entries and flag whether each can create, overwrite or increment a member."""
    only_if_absent = col("existType").eqNullSafe("NX")
    only_if_present = col("existType").eqNullSafe("XX")
    is_increment = col("incr").eqNullSafe(True)
    commands = explode_entries(messages).select(
        *_COMMAND_ORDER,
        "store_key",
        col("element_text").alias("member_text"),
        finite_number(col("entry_score")).alias("score"),
        (~only_if_present).alias("creates"),
        (~only_if_absent & ~is_increment).alias("overwrites"),
        (~only_if_absent & is_increment).alias("adds"),
    )
    return drop_nulls(commands, *_MEMBER_KEY, "score")


def replay_sorted_sets(messages: DataFrame) -> DataFrame:
    """Compute the final score of every member of every sorted set.

    Commands are aggregated rather than applied sequentially. Members are never removed, so a
    member's score is that of its *base* command plus all later increments. The base is the last
    overwrite after the member was created or, if there is none, the command that created it.
    """
    commands = materialize(_parse_sorted_set_commands(messages))
    command_struct = struct(*_COMMAND_ORDER, "score")
    members = materialize(
        commands.groupBy(*_MEMBER_KEY)
        .agg(
            F.min(when(col("creates"), command_struct)).alias("creation"),
            F.max(when(col("overwrites"), command_struct)).alias("last_overwrite"),
            bool_or("adds").alias("is_counter"),
        )
        .filter(col("creation").isNotNull())
        .select(
            *_MEMBER_KEY,
            "is_counter",
            greatest("creation", "last_overwrite").alias("base"),
        )
    )

    base_order_columns = [f"base_{name}" for name in _COMMAND_ORDER]
    counters = members.filter("is_counter")
    counter_bases = (
        counters.select(*_MEMBER_KEY, "base.*")
        .drop("score")
        .toDF(*_MEMBER_KEY, *base_order_columns)
    )
    increments = lookup_join(
        commands.filter("adds"), counter_bases, _MEMBER_KEY, _COMMAND_ORDER
    ).filter(struct(*_COMMAND_ORDER) > struct(*base_order_columns))
    counter_totals = (
        counters.select(*_MEMBER_KEY, "base.score")
        .unionByName(increments.select(*_MEMBER_KEY, "score"))
        .groupBy(*_MEMBER_KEY)
        .agg(F.sum("score").alias("score"))
    )
    return (
        members.filter(~col("is_counter"))
        .select(*_MEMBER_KEY, "base.score")
        .unionByName(counter_totals)
    )


def sorted_set_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the store's sorted sets from the change topic alone, e.g. after losing the store.

    Returns one row per `store_key` and `member_text` with its final `score`. 'NX' writes apply
    only to absent members, 'XX' writes only to existing ones, and increments are summed.
    """
    return replay_sorted_sets(CHANGE_TOPIC.read(spark, data_dir))


def get_unexpired_values(messages: DataFrame) -> DataFrame:
    """Return each key's latest plain value, unless it has expired as of the latest message."""
    ttl_unit = col("expiredType")
    micros_per_unit = when(ttl_unit == "SECOND", 1_000_000).when(
        ttl_unit == "MS", 1_000
    )
    candidates = messages.filter(
        may_have_field(col("msg_value").cast("string"), "value")
    )
    decoded = with_columns_once(
        drop_nulls(parse_envelopes(candidates), "key", "value"),
        store_key=base64_text(col("key")),
        value_text=base64_text(col("value")),
        life_micros=parse_digits(col("expiredValue"), max_digits=10) * micros_per_unit,
    )
    writes = drop_nulls(decoded, "store_key", "value_text").select(
        "store_key", "value_text", "life_micros", *ARRIVAL_ORDER
    )
    latest_msg_ts = messages.agg(F.max("msg_ts")).scalar()
    return (
        last_per_key(writes, ["store_key"], ARRIVAL_ORDER)
        .select(
            "store_key",
            "value_text",
            col("msg_ts").alias("written_at"),
            timestamp_micros(unix_micros("msg_ts") + col("life_micros")).alias(
                "expires_at"
            ),
        )
        .filter(col("expires_at").isNull() | (col("expires_at") > latest_msg_ts))
    )


def store_live_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the plain values that were still live at the end of the change topic.

    Returns one row per `store_key` with its latest `value_text`, write time and expiry time, if
    any. A key whose latest write has expired is excluded, regardless of earlier writes.
    """
    return get_unexpired_values(CHANGE_TOPIC.read(spark, data_dir))
