"""Connected components by alternating large-star and small-star steps.

The method is that of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edges never grow in number, and the steps needed grow with the logarithm of a component's size,
not with the length of its chains.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    least,
    struct,
    when,
)

from scorewire.operators.joins import lookup_join
from scorewire.settings import LARGE_GROUP_ROWS
from scorewire.storage.scratch import materialize

# Adds `least`, the smallest value of a column among the rows with the same key.
_GroupMinFn = Callable[[DataFrame, Sequence[str], str], DataFrame]


def _group_min_by_window(rows: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    return rows.withColumn("least", F.min(value).over(Window.partitionBy(*key)))


def _group_min_by_join(rows: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    return lookup_join(
        rows, rows.groupBy(*key).agg(F.min(value).alias("least")), key, [value]
    )


def _choose_group_min_strategy(rows: DataFrame) -> _GroupMinFn:
    """A window takes fewer jobs than a join, but is safe only if no key can be large."""
    is_small = rows.count() <= LARGE_GROUP_ROWS.of(rows.sparkSession)
    return _group_min_by_window if is_small else _group_min_by_join


def build_edges_from_shared_keys(
    links: DataFrame, node: str, link: Sequence[str]
) -> DataFrame:
    """Connect the nodes that share a link: each `node` to the `smaller` one that is its least.

    A link shared by n nodes gives n - 1 edges, not all pairs. Pass stored rows.
    """
    return (
        _choose_group_min_strategy(links)(links, link, node)
        .select(col(node).alias("node"), col("least").alias("smaller"))
        .filter(col("node") != col("smaller"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Each `node` with the `least` node of its component, which itself gets no row.

    Every edge leads from a `node` to a `smaller` one.
    """
    edges = materialize(edges.distinct())
    with_least = _choose_group_min_strategy(edges)
    while not _is_star_forest(edges):
        edges = materialize(
            _large_star(_small_star(edges, with_least), with_least).distinct()
        )
    return edges.withColumnRenamed("smaller", "least")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    ends = array(
        struct("node", col("smaller").alias("neighbour")),
        struct(col("smaller").alias("node"), col("node").alias("neighbour")),
    )
    return edges.select(inline(ends))


def _small_star(edges: DataFrame, with_least: _GroupMinFn) -> DataFrame:
    """Leave each node only its least neighbour, and tie its other smaller ones to that."""
    is_least = col("smaller") == col("least")
    return with_least(edges, ["node"], "smaller").select(
        when(is_least, col("node")).otherwise(col("smaller")).alias("node"),
        col("least").alias("smaller"),
    )


def _large_star(edges: DataFrame, with_least: _GroupMinFn) -> DataFrame:
    """Tie the greater neighbours of each node to the least node around it."""
    return (
        with_least(_symmetrize_edges(edges), ["node"], "neighbour")
        .filter(col("neighbour") > col("node"))
        .select(col("neighbour").alias("node"), least("node", "least").alias("smaller"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that has a smaller neighbour has no other edge."""
    is_leaf = bool_or(col("neighbour") < col("node")).alias("is_leaf")
    nodes = _symmetrize_edges(edges).groupBy("node").agg(is_leaf, count("*").alias("n"))
    return nodes.filter(col("is_leaf") & (col("n") > 1)).isEmpty()
