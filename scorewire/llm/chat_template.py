"""Format canonical turns as training text with a loss mask, and parse them back.

A turn is rendered as `<turn ROLE>`, a newline, its text, `</turn>` and a newline. Within the text,
`<turn` and `</turn` are escaped with a backslash after the bracket, and already escaped forms get
one more. This prevents text from opening or closing a turn while leaving all other backslashes,
such as those in code, unchanged. Roles are percent-encoded.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    instr,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURNS_PER_PART = 256

_OPEN = "<turn "
_OPEN_END = ">\n"
_CLOSE = "</turn>\n"
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def _escape_turn_tags(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+/?turn)", r"<\\")


def _unescape_turn_tags(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+/?turn)", "<")


def format_turns(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of `normalize_turns` as `conv_id`, `part`, `formatted` and `loss_spans`.

    To bound row size, each conversation is split into rows of at most `turns_per_part` turns.
    Concatenating its parts in order gives the full text. Loss spans are zero-based, half-open code
    point ranges, one over the text of each turn in `trained_roles`, even if that text is empty.
    Null roles and texts become empty strings, other columns are ignored, and empty input produces
    empty output.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    rendered_turn = struct(
        "turn_no",
        concat(lit(_OPEN), url_encode(role), lit(_OPEN_END)).alias("header"),
        _escape_turn_tags(text).alias("body"),
        role.isin(list(trained_roles)).alias("trained"),
    )
    part = floor(col("turn_no") / turns_per_part).alias("part")
    parts = turns.groupBy("conv_id", part).agg(
        sort_array(collect_list(rendered_turn)).alias("turns")
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        stop = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn["trained"], appended).otherwise(acc["spans"])
        return struct((stop + len(_CLOSE)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, stop: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    texts = transform(
        "turns", lambda turn: concat(turn["header"], turn["body"], lit(_CLOSE))
    )
    return parts.select(
        "conv_id",
        "part",
        array_join(texts, "").alias("formatted"),
        aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def parse_formatted_turns(parts: DataFrame) -> DataFrame:
    """Add the `turns` parsed from `formatted` and the `loss_text` covered by its loss spans."""

    def parse_turn(rendered_turn: Column) -> Column:
        header_end = instr(rendered_turn, _OPEN_END)
        role = substring(rendered_turn, len(_OPEN) + 1, header_end - len(_OPEN) - 1)
        body = substr(rendered_turn, header_end + len(_OPEN_END))
        return struct(
            url_decode(role).alias("role"), _unescape_turn_tags(body).alias("text")
        )

    def extract_span_text(span: Column) -> Column:
        return _unescape_turn_tags(
            substring("formatted", span["start"] + 1, span["stop"] - span["start"])
        )

    return parts.withColumns(
        {
            "turns": transform(
                array_remove(split("formatted", _CLOSE), ""), parse_turn
            ),
            "loss_text": array_join(transform("loss_spans", extract_span_text), ""),
        }
    )


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute conversation checksums from the formatted output alone, to audit against the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each role and text followed by a newline),
    `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans), and
    `formatted_chars`. SHA-256 cannot be computed in parallel, so each conversation's parts are
    streamed through the hash in order instead of being collected.
    """
    newline = lit("\n")
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
    parsed = parse_formatted_turns(parts).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        "loss_text",
        length("formatted").alias("formatted_chars"),
    )
    schema = StructType([parsed.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _compute_digest(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_parts = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(digest_partition, schema)


def _compute_digest(conv_id: object, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
