"""Mine message templates from log lines and find those whose risk data is not extracted.

Obvious values are masked first, which leaves few distinct masked lines (*shapes*). The remaining
variable tokens are inferred from frequency: a template's constant tokens occur at their position
at least as often as the template does, so a token that is much rarer than the rest of its line is
a wildcard candidate. Shapes that differ only in their candidates are merged into one template if
there are enough of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    md5,
    median,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from scorewire.operators.joins import lookup_join
from scorewire.records.logs import (
    JSON_OBJECT_START_PATTERN,
    extract_from_first_json_object,
    is_extractable,
)
from scorewire.records.risk import with_score_strings
from scorewire.sources.archive import APP_LOG
from scorewire.storage.scratch import materialize

WILDCARD = "<*>"

# Value patterns and their placeholders, applied in order. Emails use two patterns because a single
# one with a lookbehind would cost more than all of these combined.
_MASKS = {
    rf"(?s){JSON_OBJECT_START_PATTERN}(?:.*\}}|.*)": "<json>",
    r"\A[^\s@]++@\S++": "<email>",
    r" [^\s@]++@\S++": " <email>",
    r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\S*+": "<time>",
    r"\d++(?:\.\d++)?": "<num>",
}
_COUNT_COLUMNS = ("line_count", "risk_lines", "missed_lines")
_TOKEN_KEY = ("width", "position", "word")


def aggregate_masked_lines(log_df: DataFrame) -> DataFrame:
    """Count lines per masked shape, keeping the lexicographically smallest line as `example`.

    A line has risk data if its first JSON object has a customer and a score. It counts as missed
    if it lacks the risk marker, or if an earlier brace prevents that object from being extracted.
    """
    line = col("line_text")
    shape = line
    for pattern, mask in _MASKS.items():
        shape = regexp_replace(shape, pattern, mask)
    parsed = with_score_strings(
        log_df, when(line.contains('"score"'), extract_from_first_json_object(line))
    )
    has_risk = col("customer").isNotNull() & col("score").isNotNull()
    return (
        parsed.withColumn("shape", shape)
        .groupBy(xxhash64("shape").alias("shape_hash"), "shape")
        .agg(
            count("*").alias("line_count"),
            count_if(has_risk).alias("risk_lines"),
            count_if(has_risk & ~is_extractable(line)).alias("missed_lines"),
            F.min(line).alias("example"),
        )
        .select(md5("shape").alias("shape_id"), "shape", *_COUNT_COLUMNS, "example")
    )


def _explode_words(shapes: DataFrame, *passthrough_columns: str) -> DataFrame:
    tokenized = shapes.withColumn("words", split("shape", " "))
    return tokenized.withColumn("width", size("words")).select(
        *passthrough_columns, "width", posexplode("words").alias("position", "word")
    )


def _collect_by_position(*fields: str) -> Column:
    return sort_array(collect_list(struct("position", *fields)))


def _assign_shape_families(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Map each `shape_id` to its `family`, a hash of the shape with wildcard candidates masked."""
    tokens = _explode_words(shapes, "shape_id", "line_count")
    support = tokens.groupBy(*_TOKEN_KEY).agg(F.sum("line_count").alias("support"))
    shape_tokens = (
        lookup_join(tokens, support, _TOKEN_KEY, ["shape_id"])
        .groupBy("shape_id")
        .agg(
            _collect_by_position("word", "support").alias("words"),
            median("support").alias("usual"),
        )
    )
    constant_tokens = transform(
        "words",
        lambda token: when(
            token["support"] * (min_variants - 1) > col("usual"), token["word"]
        ),
    )
    return shape_tokens.select(
        "shape_id", md5(array_join(constant_tokens, " ", WILDCARD)).alias("family")
    )


def discover_templates(log_df: DataFrame, min_variants: int) -> DataFrame:
    """Return one row per template, with its total, risk and missed line counts and an example."""
    shapes = materialize(aggregate_masked_lines(log_df))
    shapes = materialize(
        shapes.join(_assign_shape_families(shapes, min_variants), "shape_id")
    )
    template_token = when(F.min("word") == F.max("word"), F.min("word")).otherwise(
        WILDCARD
    )
    family_templates = (
        _explode_words(shapes, "family")
        .groupBy("family", "position")
        .agg(template_token.alias("word"), count("*").alias("variants"))
        .filter(col("variants") >= min_variants)
        .groupBy("family")
        .agg(array_join(_collect_by_position("word")["word"], " ").alias("merged"))
    )
    return (
        lookup_join(shapes, family_templates, ["family"], ["shape_id"], "left")
        .groupBy(coalesce("merged", "shape").alias("template"))
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.min("example").alias("example"),
        )
    )


def log_template_discovery(
    spark: SparkSession, data_dir: str, min_variants: int = 3
) -> DataFrame:
    """Discover log templates and report which contain scores that marker-based extraction misses.

    Returns one row per `template`, with its `line_count`, the `risk_lines` among them, the
    `missed_lines` that the log jobs do not extract, and an `example`.
    """
    return discover_templates(APP_LOG.read(spark, data_dir), min_variants)
