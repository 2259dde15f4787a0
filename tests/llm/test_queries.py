"""Test the queries on the sample archive against reference SQL or expected invariants."""

import duckdb
import pyarrow as pa
import pytest

from scorewire.llm import queries
from scorewire.llm.__main__ import main
from scorewire.llm.tables import TEXT_TABLES
from tests.compare import assert_rows, assert_tables_equal, collect_rows

REFERENCE_SQL_BY_JOB = {
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.near_copies: queries.NEAR_DUPLICATES_SQL,
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TEXT_TABLES:
            conn.read_parquet(table.path(data_dir)).create_view(table.name)
        return conn.sql(sql).to_arrow_table()


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_JOB)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_tables_equal(
        query(spark, small_dir).toArrow(),
        run_sql(small_dir, REFERENCE_SQL_BY_JOB[query]),
    )


def test_each_document_is_assigned_to_one_shard_within_size_limit(spark, small_dir):
    shards_df = queries.document_shards(spark, small_dir, max_bytes=200_000)
    expected_sizes = run_sql(
        small_dir, "SELECT doc_id, strlen(text) + 8 FROM documents"
    )
    assert_rows(shards_df.select("doc_id", "doc_bytes"), collect_rows(expected_sizes))
    assert (
        max(
            size
            for _, size in collect_rows(shards_df.groupBy("shard").sum("doc_bytes"))
        )
        <= 200_000
    )


def test_tokenization_round_trips_for_every_document(spark, small_dir):
    encoded_df = queries.document_tokens(spark, small_dir).select(
        "doc_id", "round_trips"
    )
    assert_rows(
        encoded_df,
        collect_rows(run_sql(small_dir, "SELECT doc_id, true FROM documents")),
    )


def test_contamination_flags_all_full_matches_and_requires_a_partial_match(
    spark, small_dir
):
    def find_docs_containing(substring_expr: str) -> set:
        sql = f"SELECT doc_id FROM documents d, benchmark b WHERE contains(lower(d.text), {substring_expr})"
        return set(collect_rows(run_sql(small_dir, sql)))

    contaminated_df = (
        queries.benchmark_leaks(spark, small_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    full_matches = find_docs_containing("lower(b.text)")
    partial_matches = find_docs_containing("lower(b.text)[20:50]")
    assert (
        full_matches
        and full_matches <= set(collect_rows(contaminated_df)) <= partial_matches
    )


def test_cli_writes_every_conversation(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "chats")
    main(
        [
            "--log-level",
            "ERROR",
            "formatted_chats",
            "--archive",
            small_dir,
            "--output",
            output_path,
        ]
    )
    sql = "SELECT conv_id, count(*) FILTER (role = 'assistant') FROM conversations GROUP BY ALL"
    span_counts_df = spark.read.parquet(output_path).selectExpr(
        "conv_id", "size(loss_spans)"
    )
    assert_rows(span_counts_df, collect_rows(run_sql(small_dir, sql)))
