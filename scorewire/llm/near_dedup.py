"""Near-duplicate detection using MinHash and an LSH forest.

Documents with identical shingle sets collapse into one *node*. Neighbours in the forest form
candidate pairs, and every edge is verified against the full sets. Two candidates per node are
verified first, which connects a dense cluster in linear time; the remaining candidates are verified
only if they span different components. Where the forest used longer prefixes to keep leaves small,
an exact similarity join covers the skipped pairs, so oversized buckets do not reduce recall. Very
large buckets are first compared against samples of increasing size, so only nodes that remain
unconnected are compared exhaustively.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from scorewire.llm.arrays import to_list_array, counts_to_offsets, mix64
from scorewire.llm.documents import doc_key, filter_by_verdicts
from scorewire.llm.lsh_forest import PATHS_TYPE, Forest
from scorewire.llm.prefix_filter import (
    filter_cross_component_postings,
    generate_candidate_pairs,
    build_prefix_postings,
)
from scorewire.llm.shingles import (
    ShingleSimilarity,
    with_other_prefix,
    compute_parity_bitmaps,
)
from scorewire.llm.tasks import Columns, to_utf8_bytes, with_computed_columns
from scorewire.operators.components import find_connected_components
from scorewire.operators.joins import salted_join
from scorewire.operators.rows import top_n_per_group
from scorewire.storage.scratch import materialize, materialize_result

_SET_DIGEST_COLUMNS = ("set_hash", "set_check")
_INITIAL_PAIRS_PER_NODE = 2
_FIRST_PARTNERS, _PARTNER_GROWTH = 2048, 32
_LINKS_PER_SHARE = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    forest: Forest | None = None,
) -> DataFrame:
    """Group documents that are directly or transitively connected by text similarity.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its group), `kept` (whether the row has that id) and `doc_key`. The default forest misses a pair
    at the similarity threshold with a probability of 1 in 100,000, and more similar pairs far less
    often.

    Null texts and texts without words have no shingles and no edges. Long texts are not truncated.
    Duplicate rows get the same result. A row with a null `doc_id` is grouped like any other, but is
    kept only if every id in its group is null. Other columns are ignored. Empty input produces
    empty output.
    """
    forest = forest or Forest.for_similarity(similarity.percent)
    texts = docs.select(doc_key().alias("doc_key"), "text")

    def find_groups() -> DataFrame:
        sketches = materialize(_compute_sketches(texts, similarity, forest))
        nodes = materialize(_build_nodes(sketches))
        return _assign_group_ids(
            sketches, nodes, _cluster_nodes(texts, nodes, similarity, forest)
        )

    return materialize_result(docs.sparkSession, find_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return one row, with all input columns, per document kept by `find_near_duplicates`."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, similarity))


def _compute_sketches(
    texts: DataFrame, similarity: ShingleSimilarity, forest: Forest
) -> DataFrame:
    """Compute the size, 128-bit digest, bitmap and forest paths of each text's shingle set."""

    def sketch_chunk(chunk: pa.Array) -> Columns:
        shingles, sizes = similarity.shingle_sets(chunk)

        def sum_per_set(values: np.ndarray) -> np.ndarray:
            return np.diff(
                counts_to_offsets(values.view(np.int64))[counts_to_offsets(sizes)]
            )

        return {
            "size": sizes,
            "set_hash": sum_per_set(shingles),
            "set_check": sum_per_set(mix64(shingles)),
            "bitmap": compute_parity_bitmaps(shingles, sizes),
            "paths": forest.paths(shingles, sizes),
        }

    schema = f"size long, set_hash long, set_check long, bitmap array<long>, paths {PATHS_TYPE}"
    sketches = with_computed_columns(texts, sketch_chunk, schema, to_utf8_bytes()).drop(
        "text"
    )
    return sketches.withColumn("row_no", monotonically_increasing_id())


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one `node` per distinct non-empty set, using the sketch with the lowest document id."""
    representative = struct(
        isnull("doc_key.doc_id").alias("lacks_id"),
        "doc_key",
        col("row_no").alias("node"),
        "size",
        "bitmap",
        "paths",
    )
    groups = sketches.filter(col("size") > 0).groupBy(*_SET_DIGEST_COLUMNS)
    return (
        groups.agg(F.min(representative).alias("first"))
        .select(*_SET_DIGEST_COLUMNS, "first.*")
        .drop("lacks_id")
    )


def _cluster_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: ShingleSimilarity, forest: Forest
) -> DataFrame:
    """Map each connected `node` to its component's minimum node (`least`), which has no row itself."""
    bitmaps = nodes.select("node", "doc_key", "size", "bitmap").hint("shuffle_hash")
    neighbours = materialize(
        forest.neighbours(nodes)
        .join(bitmaps, "node")
        .join(with_other_prefix(bitmaps), "other_node")
        .filter(similarity.is_possible())
        .select("node", "doc_key", "other_node", "other_doc_key")
    )
    shingle_sets = materialize(
        _build_candidate_shingle_sets(texts, neighbours, similarity)
    )
    candidates = neighbours.filter("node != other_node").select("node", "other_node")
    components = _find_components(
        _verify_pairs(_sample_initial_pairs(candidates), shingle_sets, similarity)
    )

    unresolved_sets = materialize(
        _with_component(shingle_sets.filter("unsettled"), components)
    )
    postings = filter_cross_component_postings(
        build_prefix_postings(unresolved_sets, similarity), shingle_sets, similarity
    )
    sample_size = _FIRST_PARTNERS
    while not postings.filter(col("listed") > sample_size).isEmpty():
        sampled_pairs = _sample_initial_pairs(
            generate_candidate_pairs(postings, similarity, sample_size)
        )
        components = _find_components(
            _verify_pairs(sampled_pairs, shingle_sets, similarity).union(components)
        )
        postings = filter_cross_component_postings(
            _with_component(postings, components), shingle_sets, similarity
        )
        sample_size *= _PARTNER_GROWTH

    cross_component_pairs = (
        _with_component(candidates, components)
        .join(with_other_prefix(components), "other_node", "left")
        .filter(col("component") != coalesce("other_least", "other_node"))
        .select("node", "other_node")
    )
    remaining_pairs = cross_component_pairs.union(
        generate_candidate_pairs(postings, similarity, sample_size)
    )
    return _find_components(
        _verify_pairs(remaining_pairs, shingle_sets, similarity).union(components)
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.hint("shuffle_hash"), "node", "left")
    return joined.withColumn("component", coalesce("least", "node")).drop("least")


def _sample_initial_pairs(pairs: DataFrame) -> DataFrame:
    """Sample a few pairs per node by hash, nearly always enough to connect a dense cluster."""
    swapped = struct(col("other_node").alias("node"), col("node").alias("other_node"))
    symmetric_pairs = pairs.select(
        inline(array(struct("node", "other_node"), swapped))
    ).distinct()
    hash_order = [xxhash64("node", "other_node")]
    return top_n_per_group(
        symmetric_pairs, ["node"], hash_order, _INITIAL_PAIRS_PER_NODE, "try_no"
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, neighbours: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Build shingle sets only for nodes that have a candidate or need the exact join (`unsettled`)."""
    is_self_pair = (col("node") == col("other_node")).alias("unsettled")
    candidate_nodes = materialize(
        neighbours.select("node", "doc_key", is_self_pair)
        .union(neighbours.select("other_node", "other_doc_key", is_self_pair))
        .groupBy("node", "doc_key")
        .agg(bool_or("unsettled").alias("unsettled"))
    )
    node_texts = texts.join(
        candidate_nodes.hint("shuffle_hash"), "doc_key"
    ).dropDuplicates(["node"])

    def shingle_chunk(chunk: pa.Array) -> Columns:
        shingles, sizes = similarity.shingle_sets(chunk)
        return {
            "size": sizes,
            "shingles": to_list_array(shingles.view(np.int64), sizes),
            "bitmap": compute_parity_bitmaps(shingles, sizes),
        }

    schema = "size long, shingles array<long>, bitmap array<long>"
    return with_computed_columns(
        node_texts, shingle_chunk, schema, to_utf8_bytes()
    ).drop("doc_key", "text")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the distinct pairs whose full sets are similar. Pairs may be heavily skewed by node."""
    pair_cols = ("node", "other_node")
    pairs = materialize(
        pairs.select(least(*pair_cols), greatest(*pair_cols))
        .toDF(*pair_cols)
        .distinct()
    )
    full_sets = shingle_sets.select("node", "size", "shingles")
    with_left_set = salted_join(pairs, full_sets, ["node"], pair_cols)
    with_both_sets = salted_join(
        with_left_set,
        with_other_prefix(full_sets),
        ["other_node"],
        pair_cols,
        typical_facts=pairs,
    )
    return with_both_sets.filter(similarity.holds()).select(*pair_cols)


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting bounded edge chunks locally to save iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for batch in batches:
            buffer.append(np.array(batch.columns))
            count += len(batch)
            if count >= _LINKS_PER_SHARE:
                yield _contract_edges(np.hstack(buffer))
                buffer, count = [], 0
        if buffer:
            yield _contract_edges(np.hstack(buffer))

    edges = materialize(edges)
    coalesced = edges.coalesce(math.ceil(edges.count() / _LINKS_PER_SHARE) or 1)
    return find_connected_components(
        coalesced.mapInArrow(contract_partition, "node bigint, smaller bigint")
    )


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Replace the edges with one edge from each node to the minimum node of its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parents]
    return pa.record_batch(
        {"node": nodes[is_non_root], "smaller": nodes[parents][is_non_root]}
    )


def _assign_group_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    ids = nodes.select("node", *_SET_DIGEST_COLUMNS, "doc_key.doc_id")
    members = materialize(_with_component(ids, components).drop("node"))
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    ids_by_digest = salted_join(
        members, component_ids, ["component"], _SET_DIGEST_COLUMNS
    ).drop("doc_id")
    doc_id = col("doc_key.doc_id")
    component_id = coalesce("component_id", doc_id)
    return salted_join(
        sketches, ids_by_digest, _SET_DIGEST_COLUMNS, ["row_no"], "left"
    ).select(
        doc_id.alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "doc_key",
    )
