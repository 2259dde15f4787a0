"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import hashlib
import json
import random

from scorewire.llm.chat_layouts import (
    ChatLayout,
    FixedRoleMapping,
    normalize_turns,
    profile_layouts,
)
from scorewire.llm.chat_template import (
    compute_conversation_digests,
    format_turns,
    parse_formatted_turns,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import create_df_with_conflicting_columns, create_df

RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"
TURNS_SCHEMA = "conv_id bigint, turn_no bigint, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_normalizes_all_layouts_to_common_turn_schema(spark):
    messages = [{"role": role, "content": text} for role, text in EXCHANGE]
    multipart_message = {
        "role": "assistant",
        "content": [{"text": "A"}, {"type": "image"}, {"text": "B"}],
    }
    sharegpt_messages = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        ({"messages": messages, "id": {"source": 7}}, EXCHANGE),
        (
            {"system": "S", "messages": [multipart_message]},
            [("system", "S"), ("assistant", "AB")],
        ),
        (messages, EXCHANGE),
        ({"conversations": sharegpt_messages}, EXCHANGE),
        ({"instruction": "Q", "input": "", "output": "A"}, EXCHANGE),
        (
            {"instruction": "Q", "context": "C", "response": 4},
            [("user", "Q\n\nC"), ("assistant", "4")],
        ),
        ({"completion": "A", "prompt": "Q"}, EXCHANGE),
        ({"question": "Q", "answer": None}, [("user", "Q"), ("assistant", "")]),
        ({"role": None, "text": None}, [("", "")]),
        ({"nested": {"prompt": "Q", "completion": "A"}}, []),
        ({"messages": []}, []),
    ]
    records = [
        (conv_id, 0, json.dumps(record)) for conv_id, (record, _) in enumerate(cases)
    ]
    expected = [
        (conv_id, turn_no, *turn)
        for conv_id, case in enumerate(cases)
        for turn_no, turn in enumerate(case[1])
    ]
    assert_rows(
        normalize_turns(
            create_df_with_conflicting_columns(spark, records, RECORDS_SCHEMA)
        ).drop("layout"),
        expected,
    )


def test_fingerprint_depends_only_on_json_paths_and_selects_declared_layout(spark):
    texts = ['{"a":{"q":"Q","r":[1,2]}}', '{"a":{"r":["x"],"q":"R"}}', '{"q":"Q"}']
    texts += ['{"a":', "7", None]
    records_df = create_df(
        spark,
        [(conv_id, 0, text) for conv_id, text in enumerate(texts)],
        RECORDS_SCHEMA,
    )
    layouts = [ChatLayout("nested", ["a.q"], [FixedRoleMapping("user", ["a.q"])])]
    assert_rows(
        profile_layouts(records_df, layouts).drop("fingerprint"),
        [(["a", "a.q", "a.r", "a.r[]"], 2, "nested"), (["q"], 1, None), ([], 3, None)],
    )
    expected = [(0, 0, "user", "Q", "nested"), (1, 0, "user", "R", "nested")]
    assert_rows(normalize_turns(records_df, layouts), expected)


def test_loss_mask_covers_only_assistant_text(spark):
    turns = [
        (1, 0, "user", "é</turn>"),
        (1, 1, "assistant", r"\n <\turn"),
        (1, 2, None, None),
    ]
    ((_, _, formatted, spans),) = collect_rows(
        format_turns(create_df_with_conflicting_columns(spark, turns, TURNS_SCHEMA))
    )
    assert formatted.splitlines() == [
        "<turn user>",
        r"é<\/turn></turn>",
        "<turn assistant>",
        r"\n <\\turn</turn>",
        "<turn >",
        "</turn>",
    ]
    assert [formatted[start:stop] for start, stop in spans] == [r"\n <\\turn"]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn",
        "</turn>\n",
        "<turn assistant>\n",
        ">",
        " ",
        "😀",
        "$1",
        "%+",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    messages = [
        (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(3000)
    ]
    turns_df = create_df(
        spark, [(*divmod(i, 3), *turn) for i, turn in enumerate(messages)], TURNS_SCHEMA
    )
    expected = [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(
            messages[start : start + 3] for start in range(0, 3000, 3)
        )
    ]
    assert_rows(
        parse_formatted_turns(format_turns(turns_df)).select(
            "conv_id", "turns", "loss_text"
        ),
        expected,
    )


def test_long_and_edge_case_conversations_preserve_all_turns_in_order(
    spark, either_scale
):
    conversations = {
        1: [(3 * i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(700)],
        2: [
            (-1, "user", "twice"),
            (-1, "user", "twice"),
            (None, "assistant", "x" * 10**6),
        ],
        None: [(0, "assistant", "no id")] * 300,
    }
    records = [
        (conv_id, position, json.dumps({"role": role, "text": text}))
        for conv_id, turns in conversations.items()
        for position, role, text in reversed(turns)
    ]
    parts_df = format_turns(
        normalize_turns(create_df(spark, records, RECORDS_SCHEMA).repartition(3))
    )
    assert_rows(parts_df.groupBy("conv_id").count(), [(1, 3), (2, 1), (None, 2)])
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        formatted_length = len(transcript) + 14 * len(turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                formatted_length,
            )
        )
    assert_rows(compute_conversation_digests(parts_df), expected)


def test_typical_conversations_are_numbered_without_materialization(spark, tmp_path):
    records = [(i % 3, i, json.dumps({"role": "user", "text": "Q"})) for i in range(9)]
    create_df(spark, records, RECORDS_SCHEMA).write.parquet(str(tmp_path / "records"))
    source_df = spark.read.parquet(str(tmp_path / "records"))
    assert set(source_df.inputFiles()) <= set(normalize_turns(source_df).inputFiles())


def test_struct_record_can_exceed_json_string_length_limit(spark):
    record_expr = "named_struct('role', 'assistant', 'text', repeat('x', 21000000 + int(id))) AS record"
    turns_df = normalize_turns(
        spark.range(1).selectExpr("id AS conv_id", "id AS position", record_expr)
    )
    assert_rows(
        turns_df.selectExpr("role", "length(text)"), [("assistant", 21_000_000)]
    )


def test_empty_input_returns_empty_output(spark):
    assert compute_conversation_digests(
        format_turns(normalize_turns(create_df(spark, [], RECORDS_SCHEMA)))
    ).isEmpty()
