"""Normalize prompt, instruction and message records of any known layout into canonical turns.

A record is a JSON string, a variant or a nested column. Its schema *fingerprint* is a hash of its
field paths, such as `messages[].role`. Each distinct fingerprint is matched once against the
declared layouts to select the mapping for all its records. Uses only built-in Spark functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    flatten,
    isnotnull,
    isnull,
    lit,
    ltrim,
    map_entries,
    md5,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from scorewire.operators.joins import lookup_join
from scorewire.operators.rows import with_columns_once
from scorewire.operators.timeline import RunningTotal, scan_in_order

# Fields and array elements nested deeper than this do not affect the schema fingerprint.
MAX_PATH_DEPTH = 8


def _get_field(value: Column, path: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _get_text_field(value: Column, path: str) -> Column:
    """Return a field as a string. For an array of parts, concatenate their `text` fields."""
    parts = _get_field(value, path, "array<struct<text: string>>")
    return coalesce(
        array_join(parts["text"], ""), _get_field(value, path, "string"), lit("")
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FixedRoleMapping:
    """Maps a record to one turn with a fixed role, joining non-empty `fields` with blank lines."""

    role: str
    fields: Sequence[str]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        texts = (nullif(_get_text_field(record, path), lit("")) for path in self.fields)
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each element of the array at `path` to a turn, or the record itself if it is None."""

    path: str | None
    role_field: str
    text_field: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_field(message, self.role_field, "string")
            renamed = (
                when(role == old, new) for old, new in self.renamed_roles.items()
            )
            return _make_turn(
                coalesce(*renamed, role, lit("")),
                _get_text_field(message, self.text_field),
            )

        messages = (
            array(record)
            if self.path is None
            else _get_field(record, self.path, "array<variant>")
        )
        return transform(messages, to_turn)


@dataclass(frozen=True)
class ChatLayout:
    """Matches records that have all `required` paths and emits the turns of `parts` in order."""

    name: str
    required: Sequence[str]
    parts: Sequence[FixedRoleMapping | MessageListMapping]


_SYSTEM_TURN = FixedRoleMapping("system", ["system"], optional=True)


def _prompt_response_layout(
    prompt_field: str, response_field: str, *context_fields: str
) -> ChatLayout:
    parts = [
        _SYSTEM_TURN,
        FixedRoleMapping("user", [prompt_field, *context_fields]),
        FixedRoleMapping("assistant", [response_field]),
    ]
    return ChatLayout(
        f"{prompt_field}_{response_field}", [prompt_field, response_field], parts
    )


# Common layouts in public chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    ChatLayout(
        "messages",
        ["messages[].role", "messages[].content"],
        [_SYSTEM_TURN, MessageListMapping("messages", "role", "content")],
    ),
    ChatLayout(
        "conversations",
        ["conversations[].from", "conversations[].value"],
        [
            _SYSTEM_TURN,
            MessageListMapping(
                "conversations", "from", "value", dict(human="user", gpt="assistant")
            ),
        ],
    ),
    ChatLayout(
        "message_list",
        ["[].role", "[].content"],
        [MessageListMapping("", "role", "content")],
    ),
    _prompt_response_layout("instruction", "output", "input"),
    _prompt_response_layout("instruction", "response", "context"),
    _prompt_response_layout("prompt", "completion"),
    _prompt_response_layout("prompt", "response"),
    _prompt_response_layout("question", "answer"),
    ChatLayout(
        "message", ["role", "content"], [MessageListMapping(None, "role", "content")]
    ),
    ChatLayout("turn", ["role", "text"], [MessageListMapping(None, "role", "text")]),
)


def profile_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return each schema `fingerprint` in `record` with its `paths`, `n_records` and `layout`.

    The layout is null when none matches, which identifies schemas that need a new mapping. Null
    and malformed records have no paths, nor does JSON containing a string over Spark's parser
    limit of 20 million characters. A variant or nested record can be up to 128 MB.
    """
    layout_matches = (
        when(size(array_except(lit(list(layout.required)), "paths")) == 0, layout.name)
        for layout in layouts
    )
    return (
        _with_schema_fingerprint(records.select("record"))
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("n_records"))
        .withColumn("layout", coalesce(*layout_matches))
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return one row per turn: `conv_id`, zero-based `turn_no`, `role`, `text` and `layout`.

    Expects `conv_id`, `record` and a numeric `position` that orders records within a
    conversation; other columns are ignored. Null positions sort last, and ties are broken by the
    MD5 of the turns. Duplicate records are kept, and records with a null `conv_id` form one
    conversation. Null roles and texts become empty strings. Records that match no layout produce
    no turns and are reported by `profile_layouts`. Very large conversations are split across
    tasks for numbering.
    """
    matched_layouts = profile_layouts(records, layouts).filter(isnotnull("layout"))
    parsed = _with_schema_fingerprint(records.select("conv_id", "position", "record"))
    mapped = lookup_join(
        parsed,
        matched_layouts.select("fingerprint", "layout"),
        ["fingerprint"],
        ["conv_id", "position"],
    )

    def extract_turns_if_matched(layout: ChatLayout) -> Column:
        turns = concat(*(part.turns(col("value")) for part in layout.parts))
        return when(col("layout") == layout.name, turns)

    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"])
    )
    sort_keys = {
        "lacks_position": isnull("position").cast("int"),
        "position": zeroifnull("position"),
        "digest": conv(
            substring(md5(concat_ws("\n", serialized_turns)), 1, 15), 16, 10
        ).cast("long"),
        "row_no": monotonically_increasing_id(),
    }
    with_sort_keys = (
        mapped.withColumn(
            "turns", coalesce(*map(extract_turns_if_matched, layouts), array())
        )
        .select("conv_id", "position", "layout", "turns")
        .withColumns(sort_keys)
    )
    conv_ids = records.select("conv_id")
    running_count = RunningTotal(size("turns"))
    with_counts = scan_in_order(
        with_sort_keys,
        ["conv_id"],
        list(sort_keys),
        keys_only=conv_ids,
        so_far=running_count,
    )
    first_turn_no = (col("so_far") - size("turns")).alias("first_no")
    return with_counts.select(
        "conv_id", "layout", first_turn_no, posexplode("turns")
    ).select(
        "conv_id", (col("first_no") + col("pos")).alias("turn_no"), "col.*", "layout"
    )


def _with_schema_fingerprint(records: DataFrame) -> DataFrame:
    """Add the parsed `value` of each record, its sorted `paths` and their `fingerprint`."""
    raw_paths = _extract_nested_paths(col("value"), lit(""), MAX_PATH_DEPTH)
    paths = transform(array_distinct(raw_paths), lambda path: ltrim(path, lit(".")))
    converters = {"string": try_parse_json, "variant": col}
    to_variant = converters.get(dict(records.dtypes)["record"], to_variant_object)
    parsed = records.withColumn("value", to_variant("record"))
    return with_columns_once(
        parsed.withColumn("paths", sort_array(paths)), fingerprint=xxhash64("paths")
    )


def _extract_nested_paths(value: Column, path: Column, depth: int) -> Column:
    def make_child(segment: Column, child_value: Column) -> Column:
        return struct(concat(path, segment).alias("path"), child_value.alias("value"))

    fields = map_entries(_get_field(value, "", "map<string, variant>"))
    children = coalesce(
        transform(
            fields, lambda entry: make_child(concat(lit("."), entry.key), entry.value)
        ),
        transform(
            _get_field(value, "", "array<variant>"),
            lambda item: make_child(lit("[]"), item),
        ),
        array(),
    )
    if depth == 1:
        return children["path"]

    def get_subtree_paths(node: Column) -> Column:
        return concat(
            array(node.path), _extract_nested_paths(node.value, node.path, depth - 1)
        )

    return flatten(transform(children, get_subtree_paths))
