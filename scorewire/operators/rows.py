"""Row-level transformations and small aggregations shared by many jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from scorewire.functions.json_text import (
    null_if_malformed,
    to_json_record,
    parse_json_permissive,
)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expensive expression only once per row.

    Predicate pushdown inlines projected expressions into filters, so a message would be parsed
    again for every condition on its fields. A generator blocks that pushdown, and this one emits
    exactly one output row per input row.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )


def with_parsed_json(
    rows: DataFrame, name: str, json_text: Column, schema: StructType
) -> DataFrame:
    """Parse `json_text` with `schema` into the struct column `name`, or null if it is malformed."""
    # Skip obvious non-JSON: the parser rejects input by throwing, which costs more than parsing.
    parsed = rows.withColumn(name, json_text).withColumn(
        name, when(col(name).contains("{"), parse_json_permissive(col(name), schema))
    )
    return with_columns_once(parsed, **{name: null_if_malformed(col(name), schema)})


def sample_rows(rows: DataFrame, row_id: Sequence[str], fraction: float) -> DataFrame:
    """Return a deterministic sample of the rows, for planning how to partition the full dataset.

    Rows are selected by a hash of `row_id`, which lets Spark apply the filter before any parsing.
    """
    return rows.filter(
        shiftrightunsigned(xxhash64(*row_id), 32) < int(fraction * 2**32)
    )


def filter_contains(df: DataFrame, column: str, substring: str) -> DataFrame:
    """Keep the rows whose `column` contains the literal `substring` (case-sensitive)."""
    return df.filter(col(column).contains(substring))


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop the rows that have a null in any of the given columns."""
    for column in columns:
        rows = rows.filter(col(column).isNotNull())
    return rows


def to_keyed_json(rows: DataFrame, key: str) -> DataFrame:
    """Serialize rows as topic records, with one column as `key` and the row as a JSON `value`."""
    return rows.select(
        col(key).cast("string").alias("key"),
        to_json_record(*rows.columns).alias("value"),
    )


def register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Register a batch or streaming DataFrame as a temporary view and return that view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by `order`.

    Partial aggregation means that each task shuffles only one candidate row per key.
    """
    other_columns = [name for name in rows.columns if name not in (*key, *order)]
    last_rows = rows.groupBy(*key).agg(
        F.max(struct(*order, *other_columns)).alias("_last")
    )
    return last_rows.select(*key, "_last.*").select(*rows.columns)


def top_n_per_group(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first `n` rows in a total order, numbered from 1 in `rank_column`.

    Spark applies the limit in every task before the shuffle, so a large group sends only `n` rows
    per task. It does so only up to a configured threshold, above which this raises `ValueError`.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(rows.sparkSession.conf.get(config_key)):
        raise ValueError(
            f"raise {config_key} to at least {n} to keep large groups spread out"
        )
    row_number = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
