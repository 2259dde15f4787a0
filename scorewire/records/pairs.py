"""The risk join: pair every score with every profile of the same customer.

This is an inner join on exact email match, with no time condition and no deduplication, so a
customer with m scores and n profiles produces m * n pairs.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from scorewire.functions.json_text import to_json_record
from scorewire.operators.joins import (
    HotKeys,
    find_hot_keys,
    fits_broadcast,
    salt_join_sides,
)
from scorewire.records.customers import customer_years
from scorewire.records.risk import customer_scores
from scorewire.schemas import JOINED_RISK_SCHEMA
from scorewire.settings import SHUFFLE_PARTITIONS
from scorewire.sources.topics import POSITION_COLUMNS
from scorewire.storage.scratch import materialize

# Join key for the salted DataFrames returned by `JoinSpread.sides`.
PAIR_JOIN_KEY = ("customer", "score_piece", "profile_piece")

# A pair is uniquely identified by the partitions and offsets of its two messages.
RISK_POSITION_COLUMNS = ("risk_partition", "risk_offset")
PROFILE_POSITION_COLUMNS = ("profile_partition", "profile_offset")
PAIR_ID_COLUMNS = (*RISK_POSITION_COLUMNS, *PROFILE_POSITION_COLUMNS)


@dataclass(frozen=True)
class JoinSpread:
    """Salting configuration for a skewed shuffle join of `customer_scores` and `customer_years`.

    A customer's scores and profiles are each split into salt buckets, and every combination of
    two buckets is joined independently. `min_pieces` and `min_profile_pieces` set the minimum
    bucket counts for every customer's scores and profiles, to guard against keys that become hot
    only after a stream has started. The other side is replicated once per bucket.
    """

    busy_in_scores: HotKeys = field(default_factory=dict)
    busy_in_profiles: HotKeys = field(default_factory=dict)
    min_pieces: int = 1
    min_profile_pieces: int = 1

    @classmethod
    def measure(
        cls, scores: DataFrame, profiles: DataFrame, num_partitions: int | None = None
    ) -> "JoinSpread":
        """Detect hot customer keys in batches of historical scores and profiles."""
        hot_keys = (
            find_hot_keys(df, ["customer"], POSITION_COLUMNS, num_partitions)
            for df in (scores, profiles)
        )
        return cls(*hot_keys)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "JoinSpread":
        config = json.loads(json_str)
        score_hot_keys, profile_hot_keys = (
            {int(key): num_buckets for key, num_buckets in config[side].items()}
            for side in ("busy_in_scores", "busy_in_profiles")
        )
        return cls(
            score_hot_keys,
            profile_hot_keys,
            config["min_pieces"],
            config["min_profile_pieces"],
        )

    def sides(
        self, scores: DataFrame, profiles: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Salt both sides so that joining on `PAIR_JOIN_KEY` produces each pair exactly once."""
        join_key = ["customer"]
        scores, profiles = salt_join_sides(
            scores,
            profiles,
            join_key,
            POSITION_COLUMNS,
            self.busy_in_scores,
            "score_piece",
            self.min_pieces,
        )
        profiles, scores = salt_join_sides(
            profiles,
            scores,
            join_key,
            POSITION_COLUMNS,
            self.busy_in_profiles,
            "profile_piece",
            self.min_profile_pieces,
        )
        return scores, profiles

    def pairs(self, scores: DataFrame, profiles: DataFrame) -> DataFrame:
        """Join batches or streams, returning `JOINED_RISK_SCHEMA` fields and `PAIR_ID_COLUMNS`."""
        return _join_scores_with_years(*self.sides(scores, profiles), PAIR_JOIN_KEY)


def serialize_pairs(pairs: DataFrame) -> DataFrame:
    """Serialize pairs as JSON keyed by customer, keeping their IDs to detect redeliveries."""
    value = to_json_record(*JOINED_RISK_SCHEMA.names).alias("value")
    return pairs.select(*PAIR_ID_COLUMNS, col("customer").alias("key"), value)


def join_archived_messages(
    risk_messages: DataFrame, change_messages: DataFrame
) -> DataFrame:
    """Join batches of risk and change messages, returning the `JOINED_RISK_SCHEMA` fields."""
    profiles = materialize(customer_years(change_messages).drop("msg_ts"))
    return join_batch_scores(customer_scores(risk_messages), profiles).select(
        *JOINED_RISK_SCHEMA.names
    )


def join_batch_scores(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Like `JoinSpread.pairs`, but for a batch of scores and materialized profiles.

    Uses a broadcast join to avoid shuffling scores if the profiles fit and no key is hot in both.
    """
    can_broadcast = fits_broadcast(profiles)
    profile_hot_keys = find_hot_keys(profiles, ["customer"], POSITION_COLUMNS)
    may_shuffle = profile_hot_keys or not can_broadcast
    score_hot_keys = (
        find_hot_keys(scores, ["customer"], POSITION_COLUMNS) if may_shuffle else {}
    )
    if can_broadcast and score_hot_keys.keys().isdisjoint(profile_hot_keys):
        return _join_scores_with_years(scores, broadcast(profiles), ["customer"])

    # Repartition explicitly, or AQE would coalesce partitions by input size and ignore join fan-out.
    num_partitions = SHUFFLE_PARTITIONS.of(scores.sparkSession)
    salted_sides = JoinSpread(score_hot_keys, profile_hot_keys).sides(scores, profiles)
    scores, profiles = (
        df.repartition(num_partitions, *PAIR_JOIN_KEY) for df in salted_sides
    )
    return _join_scores_with_years(scores, profiles.hint("merge"), PAIR_JOIN_KEY)


def _join_scores_with_years(
    scores: DataFrame, profiles: DataFrame, on: Sequence[str]
) -> DataFrame:
    scores = scores.drop("msg_ts").withColumnsRenamed(
        dict(zip(POSITION_COLUMNS, RISK_POSITION_COLUMNS))
    )
    profiles = profiles.drop("msg_ts").withColumnsRenamed(
        dict(zip(POSITION_COLUMNS, PROFILE_POSITION_COLUMNS))
    )
    return scores.join(profiles, list(on)).withColumn("email", col("customer"))
