"""Exact set similarity join across components, using prefix filtering.

With shingles globally ordered from rarest to most frequent, the entire overlap of two similar sets
lies at or after their rarest shared shingle in both (Xiao et al., "Efficient Similarity Joins",
2008). Each set therefore needs inverted index entries (*postings*) for only a few shingles, or none
if too many of its shingles are unique. Sets in the same component are never compared, so an already
connected cluster has only linear cost.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from scorewire.llm.shingles import ShingleSimilarity, with_other_prefix
from scorewire.operators.joins import find_hot_keys, salted_join, salt_join_sides
from scorewire.storage.scratch import materialize

_POSTING_KEY = ("node", "shingle")


def build_prefix_postings(
    shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Index each `node` by its rarest shingles, with the suffix length from each `shingle` as `rest`.

    Expects materialized sets with `component`, `size` and `shingles`. Shingles confined to a single
    component cannot contribute to a cross-component overlap and are treated as the rarest.
    """
    postings = shingle_sets.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    spans_components = F.min("component") != F.max("component")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), spans_components.alias("spans_components"))
        .filter("spans_components")
        .select("shingle", "holders")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return (
        salted_join(postings, shared_shingles, ["shingle"], ["node"])
        .withColumn("rest", row_number().over(frequency_window).cast("bigint"))
        .filter(col("rest") * 100 >= col("size") * similarity.percent)
    )


def filter_cross_component_postings(
    postings: DataFrame, shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Keep the postings that could still connect two components, and add their set's `bitmap`.

    Also adds the length of each posting list (`listed`) and its most frequent component (`largest`).
    """
    postings = materialize(postings.select(*_POSTING_KEY, "component", "size", "rest"))
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .agg(count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.sum("members").alias("listed"),
            F.max(struct("members", "component"))["component"].alias("largest"),
            F.min("size").alias("other_size"),
            count("*").alias("components"),
        )
        .filter(col("components") > 1)
    )
    return materialize(
        salted_join(postings, shingle_stats, ["shingle"], _POSTING_KEY)
        .filter(similarity.is_reached(col("rest")))
        .drop("other_size", "components")
        .join(shingle_sets.select("node", "bitmap").hint("shuffle_hash"), "node")
    )


def generate_candidate_pairs(
    postings: DataFrame, similarity: ShingleSimilarity, sample_size: int
) -> DataFrame:
    """Generate the (`node`, `other_node`) pairs that pass the positional, size and bitmap filters.

    Expects the output of `filter_cross_component_postings`. Each posting is compared with about
    `sample_size` others from its posting list, sampled by hash. If no list is longer than that,
    the result includes every similar pair that spans two components.
    """
    component = col("component")
    largest = col("largest")
    minority = with_other_prefix(postings.filter(component != largest), "shingle")
    sampled = postings.filter(pmod(xxhash64("shingle", "node"), "listed") < sample_size)

    # A shingle can be a hot key on either side, so salt both and join every combination of salts.
    join_keys = ["shingle"]
    sampled_hot_keys = find_hot_keys(sampled, join_keys, _POSTING_KEY)
    minority_hot_keys = find_hot_keys(minority, join_keys, ["other_node", *join_keys])
    sampled, minority = salt_join_sides(
        sampled, minority, join_keys, ["node"], sampled_hot_keys, "piece"
    )
    minority, sampled = salt_join_sides(
        minority, sampled, join_keys, ["other_node"], minority_hot_keys, "part"
    )
    return (
        minority.join(sampled.hint("merge"), [*join_keys, "piece", "part"])
        .filter((component == largest) | (component < col("other_component")))
        .filter(
            similarity.is_reached(least("rest", "other_rest"))
            & similarity.is_possible()
        )
        .select("node", "other_node")
    )
