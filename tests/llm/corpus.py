"""Builders for small test corpora. All texts, URLs and chat turns in these tests are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewire.llm.tables import TEXT_TABLES

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' own columns or need special handling, such as quoting.
CONFLICTING_COLUMNS = (
    "_",
    "_piece",
    "a.b",
    "bucket",
    "check",
    "depth",
    "digest",
    "doc",
    "doc_key",
    "host",
    "kept",
    "kept_text",
    "key",
    "keys",
    "lang_pred",
    "layout",
    "matches",
    "node",
    "path",
    "rank",
    "row_no",
    "rule",
    "run",
    "Score",
    "shard",
    "size",
    "slot",
    "token_ids",
    "turns",
    "value",
    "verdict",
)


def _table(rows: Iterable[tuple], schema: str) -> pa.Table:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_table(rows, schema))


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with `CONFLICTING_COLUMNS` appended, each holding its own name."""
    return create_df(spark, rows, schema).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    for table in TEXT_TABLES:
        pq.write_table(
            _table(tables.get(table.name, []), table.schema), table.path(folder)
        )
    return str(folder)


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstué"
) -> list:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def as_utf8(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(texts, pa.string()).cast(pa.binary())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
