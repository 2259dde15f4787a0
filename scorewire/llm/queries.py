"""Queries that apply the text operators to an archive's full tables.

Where a query has a DuckDB SQL equivalent, it is defined below the query and tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
    zeroifnull,
)

from scorewire.llm.chat_layouts import normalize_turns
from scorewire.llm.chat_template import format_turns
from scorewire.llm.decontamination import find_benchmark_items
from scorewire.llm.documents import ASCII_WHITESPACE, assign_fold
from scorewire.llm.exact_dedup import find_exact_duplicates
from scorewire.llm.language_id import identify_languages, train_language_model
from scorewire.llm.near_dedup import find_near_duplicates
from scorewire.llm.pieces import Vocabulary, encode_documents
from scorewire.llm.sharding import SHARD_BYTES, write_shards
from scorewire.llm.shingles import ShingleSimilarity
from scorewire.llm.substring_dedup import remove_repeated_passages
from scorewire.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from scorewire.llm.toxicity import score_toxicity, train_toxicity_model
from scorewire.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from scorewire.storage.scratch import create_scratch_folder

URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and report which copy of each document is kept."""
    return find_exact_duplicates(DOCUMENTS.read(spark, data_dir)).drop("doc_key")


EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER best_first = 1 AS kept, text_sha256
FROM hashed
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def document_shards(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards and return each document's shard assignment."""
    output_path = table_path or (create_scratch_folder(spark) / "shards").path
    sharded = write_shards(DOCUMENTS.read(spark, data_dir), output_path, max_bytes)
    return sharded.select("doc_id", "shard", "depth", "doc_bytes")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the remaining text's hash."""
    deduplicated = remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("kept_text", f"[{ASCII_WHITESPACE}]+", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT doc_id, place, word,
        CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
        passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to its text."""
    encoded = encode_documents(
        DOCUMENTS.read(spark, data_dir), Vocabulary.load(model_path)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    classified = classify_urls(PAGES.read(spark, data_dir), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant's messages."""
    position = col("turn").alias("position")
    record = struct("role", "text").alias("record")
    records = CONVERSATIONS.read(spark, data_dir).select("conv_id", position, record)
    return format_turns(normalize_turns(records))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = train_language_model(docs.filter(assign_fold(4) != 2))
    held_out = assign_fold(4).eqNullSafe(2).alias("held_out")
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "code_bits")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by at least 85% Jaccard similarity of five-word shingles."""
    return find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), ShingleSimilarity(85)
    ).drop("doc_key")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one_id, other_id FROM common
    JOIN sizes one ON one.doc_id = one_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 85 * (one.size + other.size - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other_id FROM reachable JOIN links ON reached = one_id
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, size
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and their positions."""
    docs = DOCUMENTS.read(spark, data_dir)
    benchmark = BENCHMARK.read(spark, data_dir)
    similarity = zeroifnull(array_max("matches.similarity")).alias("similarity")
    with_matches = find_benchmark_items(docs, benchmark)
    return with_matches.select("doc_id", "contaminated", similarity, "matches")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a fifth of the labels out of training."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = train_toxicity_model(
        docs, LABELS.read(spark, data_dir).filter(assign_fold(5) != 0)
    )
    held_out = assign_fold(5).eqNullSafe(0).alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")
