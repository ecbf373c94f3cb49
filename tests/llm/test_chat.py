"""Tests for chat layouts and the chat template, using synthetic conversations."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, expr, size

from curbwatch.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    SingleTurnSource,
    normalise_turns,
    collect_turns_bounded,
    collect_turns,
    count_records_by_schema,
)
from curbwatch.llm.chat_template import ChatTemplate, format_chats
from curbwatch.llm.queries import chat_digests
from curbwatch.session import session_settings
from tests.llm.made_up import make_dataframe, with_placeholder_columns
from tests.support import assert_same_rows, physical_plan

CHAT_SCHEMA = "id long, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
TEMPLATES = [ChatTemplate(), ChatTemplate("[[turn ", "]]:", "[[end]]", ("##",), "user")]


def read(spark, records: list, **options) -> list[tuple]:
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = make_dataframe(spark, enumerate(texts), "id long, record string")
    df = normalise_turns(with_placeholder_columns(df, "turns", "_fields"), **options)
    return [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns])
        for row in df.orderBy("id").collect()
    ]


def test_all_layouts_normalise_to_same_turns(spark):
    posts = [
        {"author": {"role": role}, "body": {"text": text}} for role, text in EXCHANGE
    ]
    speaker_turns = [{"from": "human", "value": "Q"}, {"value": "A", "from": "gpt"}]
    records = {
        "messages": {
            "messages": [{"role": role, "content": text} for role, text in EXCHANGE]
        },
        "speakers": {"conversations": speaker_turns, "meta": {"tags": ["a", {"b": 1}]}},
        "thread": {"thread": {"posts": posts}},
        "prompt": {"completion": "A", "prompt": "Q", "system": ""},
        "question": {"question": "Q", "answer": "A", "system": None},
        "instruction": {"instruction": "Q", "output": "A"},
    }
    assert list(records) == [layout.name for layout in LAYOUTS]
    assert read(spark, list(records.values())) == [(name, EXCHANGE) for name in records]


def test_handles_optional_fields_nulls_and_non_string_values(spark):
    records = [
        {"system": "S", "instruction": "Q", "input": "data", "output": 42},
        {"messages": [{"role": None, "content": None}, {"role": "human"}, None]},
    ]
    assert read(spark, records) == [
        ("instruction", [("system", "S"), ("user", "Q\n\ndata"), ("assistant", "42")]),
        ("messages", [("", ""), ("human", ""), ("", "")]),
    ]


def test_unmatched_records_are_kept_with_null_layout(spark):
    ambiguous = {"prompt": "Q", "completion": "A", "question": "Q", "answer": "A"}
    records = [
        None,
        "",
        "{broken",
        "[]",
        "7",
        {"messages": []},
        {"x": {"prompt": "Q"}},
        ambiguous,
    ]
    assert read(spark, records * 2) == [(None, None)] * 2 * len(records)


def test_supports_custom_layouts(spark):
    record = {"task": {"ask": "Q", "tags": [[1]]}, "reply": "A"}
    schema_counts = count_records_by_schema(
        make_dataframe(spark, [(json.dumps(record),)] * 2, "record string")
    )
    assert schema_counts.collect() == [
        (["reply", "task.ask", "task.tags[][]"], None, 2)
    ]
    custom_layout = ChatLayout(
        "own",
        (SingleTurnSource("user", "task.ask"), SingleTurnSource("assistant", "reply")),
    )
    assert read(spark, [record], layouts=[*LAYOUTS, custom_layout]) == [
        ("own", EXCHANGE)
    ]
    with pytest.raises(ValueError, match="same fields"):
        read(spark, [record], layouts=[custom_layout, custom_layout])


def test_turns_are_ordered_and_segments_concatenate_to_full_chat(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "c"),
        (1, 1, None, None),
        (1, 5, "x", "y"),
    ]
    rows += [rows[-1], (1, None, "user", "a")]
    turns_df = make_dataframe(
        spark, rows[::-1], "conv_id long, turn long, role string, text string"
    )
    full_chat = format_chats(collect_turns(turns_df)).first()
    assert full_chat.turns == [(role or "", text or "") for _, _, role, text in rows]
    segments = (
        format_chats(collect_turns(turns_df, 2))
        .orderBy(asc_nulls_last("segment"))
        .collect()
    )
    assert (
        len(segments) == 3
        and "".join(segment.formatted for segment in segments) == full_chat.formatted
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_segmenting_long_chats_preserves_digests_for_any_turn_numbering(
    spark, broadcast_limit
):
    roles = ("user", "assistant", None)
    rows = [(1, turn, roles[turn % 3], f"é </s> {turn}") for turn in range(-5, 95)]
    rows += [(2, 0, "assistant", "copy")] * 70 + [(2, None, None, None)]
    rows += [(None, None, roles[i % 2], str(i)) for i in range(50)]
    rows += [(3, turn, "user", "fits exactly") for turn in range(8)]
    turns_df = make_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(5)
    turns_df = with_placeholder_columns(turns_df, "chat", "count", "segment", "origin")
    messages_expr = "transform(turns, it -> struct(it.role AS role, it.text AS content)) AS messages"
    record_expr = f"to_json(struct({messages_expr}))"
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        segments = collect_turns_bounded(turns_df, most_turns=8).withColumn(
            "record", expr(record_expr)
        )
        assert segments.filter(size("turns") > 8).isEmpty()
        assert segments.filter("segment IS NULL").select("conv_id").collect() == [(3,)]
        expected = chat_digests(
            collect_turns(turns_df).withColumn("record", expr(record_expr))
        ).collect()
        assert sorted(row.n_turns for row in expected) == [8, 50, 71, 100]
        assert_same_rows(chat_digests(segments, segmented=True), expected)
        assert collect_turns_bounded(turns_df.limit(0)).isEmpty()


def test_only_control_strings_are_escaped(spark):
    turns = [
        ("user", r"é </s>[INST] <\/s> C:\dir a<b"),
        ("assistant", "😀"),
        (None, None),
    ]
    formatted_df = format_chats(
        make_dataframe(spark, [(0, turns), (1, []), (2, None)], CHAT_SCHEMA)
    ).orderBy("id")
    expected = (
        "<|user|>\n"
        r"é <\/s>[\INST] <\\/s> C:\dir a<b"
        "</s>\n<|assistant|>\n😀</s>\n<||>\n</s>\n"
    )
    start = expected.index("😀")
    assert formatted_df.select("formatted", "loss_spans").collect() == [
        (expected, [(start, start + 1, start + 1, start + 5)]),
        ("", []),
        (None, None),
    ]


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_turns_round_trip_without_control_string_injection(spark, template):
    rng = random.Random(1)
    delimiters = (template.turn_start, template.role_end, template.turn_end)
    fragments = [
        *delimiters,
        *template.controls,
        *"".join(template.controls),
        "\\",
        "\\\\",
        "$1",
        "ß😀",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    def generate_turns(count: int) -> list[tuple]:
        return [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(count)
        ]

    chats = [generate_turns(i % 9) for i in range(300)]
    chats += [generate_turns(3000), [(template.trained_role, "\\<é" * 300_000)]]
    formatted_col = col("formatted")
    formatted_df = format_chats(
        make_dataframe(spark, enumerate(chats), CHAT_SCHEMA), template
    ).withColumns(
        {
            "parsed": template.parse(formatted_col),
            "masked": template.texts_under(formatted_col, col("loss_spans")),
        }
    )
    for row in formatted_df.collect():
        assert row.parsed == row.turns == chats[row.id]
        assert row.masked == [
            text for role, text in row.turns if role == template.trained_role
        ]
        assert row.formatted.count(template.turn_end.strip()) == len(row.turns)
        utf8 = row.formatted.encode()
        for start, end, byte_start, byte_end in row.loss_spans:
            assert row.formatted[start:end] == utf8[byte_start:byte_end].decode()
            assert not any(
                control in row.formatted[start:end] for control in template.controls
            )


@pytest.mark.parametrize(
    "marks", [{"role_end": "\n"}, {"turn_end": "##"}, {"reserved": ("\\n",)}]
)
def test_rejects_templates_that_cannot_round_trip(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)


def test_digests_match_original_turns_without_python_udf_or_shuffle(spark):
    record = json.dumps({"prompt": "</s>", "completion": "[INST] é"})
    records = make_dataframe(spark, [(1, record)], "conv_id long, record string")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("user\n</s>\nassistant\n[INST] é\n", "[INST] é")
    )
    assert chat_digests(records).first()[:5] == (1, 2, turns_digest, 8, loss_digest)
    assert chat_digests(records.limit(0)).isEmpty()
    plan = physical_plan(
        chat_digests(spark.range(1).selectExpr("id conv_id", "string(id) record"))
    )
    assert "Python" not in plan and "Exchange" not in plan
