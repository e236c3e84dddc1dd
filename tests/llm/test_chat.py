"""Tests for chat layout detection and template round trips. All turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from rotorwatch.llm.chat_format import ChatTemplate, format_chats
from rotorwatch.llm.chat_layouts import LAYOUTS, Layout, Turn, detect_layouts
from tests.llm.support import (
    collect_by_id,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)

RECORDS_SCHEMA = "conv_id long, turn long, record string"
OPENING_TURNS = [("user", "Hi"), ("assistant", "Yes")]


def table(spark, rows):
    encoded = [
        (*keys, json.dumps(r) if isinstance(r, dict) else r) for *keys, r in rows
    ]
    return add_conflicting_columns(
        spark.createDataFrame(encoded, RECORDS_SCHEMA), "turns", "layout", "part", "key"
    )


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_each_layout_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "Hi"}, {"type": "image"}, {"text": "there"}]
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yes"}]
    multipart_turns = [("user", "Hi\n\nthere"), ("assistant", "Yes")]
    cases = [
        (messages(OPENING_TURNS), "messages", OPENING_TURNS),
        (
            {"id": 7, **messages(OPENING_TURNS), "meta": {"tags": [{"text": "x"}]}},
            "messages",
            OPENING_TURNS,
        ),
        (
            messages([("user", parts), ("assistant", "Yes")]),
            "messages",
            multipart_turns,
        ),
        (
            {"system": "Go", "conversations": speakers},
            "speakers",
            [("system", "Go"), *OPENING_TURNS],
        ),
        (
            {"instruction": "Hi", "input": "there", "output": "Yes"},
            "instruction",
            multipart_turns,
        ),
        (
            {"output": "Yes", "input": "", "instruction": "Hi"},
            "instruction",
            OPENING_TURNS,
        ),
        (
            {"instruction": "Hi", "response": "Yes"},
            "instruction_with_context",
            OPENING_TURNS,
        ),
        (
            {"prompt": "Hi", "completion": "Yes", "system": None},
            "prompt",
            OPENING_TURNS,
        ),
        (
            {"question": "Hi", "answer": 42},
            "question",
            [("user", "Hi"), ("assistant", "42")],
        ),
        ({"role": None, "text": None}, "turn", [("", "")]),
        *[
            (invalid, None, None)
            for invalid in ({"prompt": "Hi"}, {"messages": []}, "[1]", "{", "", None)
        ],
    ]
    detected_df = detect_layouts(
        table(spark, [(n, 0, case[0]) for n, case in enumerate(cases)])
    )
    rows = collect_by_id(detected_df, "conv_id")
    assert [(rows[n].layout, rows[n].turns) for n in range(len(cases))] == [
        c[1:] for c in cases
    ]
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    expected_paths = ["id", "messages[].content", "messages[].role", "meta.tags[].text"]
    assert rows[1].field_paths == expected_paths


def test_custom_layout_reads_nested_structs(spark):
    layout = Layout("log", (Turn(("body.words",), role_path="by", each="log.lines"),))
    line_type = "struct<by: string, body: struct<words: string>>"
    schema = f"record struct<log: struct<lines: array<{line_type}>>>"
    records_df = spark.createDataFrame([((([("user", ("Hi",))],),),)], schema)
    assert detect_layouts(records_df, [layout]).first().turns == [("user", "Hi")]
    with pytest.raises(ValueError):
        detect_layouts(records_df, [*LAYOUTS, LAYOUTS[0]])


def test_template_round_trips_arbitrary_text(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = "< \\ /s> </s> <|role|> |text|> [ INST] [/INST] \n 😀 $1".split(" ")

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(1 + n % 5)
        ]
        for n in range(200)
    ]
    chats += [[("assistant", generate_text(100_000, 1))], OPENING_TURNS * 1500]
    formatted_df = format_chats(
        table(spark, [(n, 0, messages(chat)) for n, chat in enumerate(chats)])
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "learned": template.masked_texts(col("formatted"), col("loss_spans")),
        }
    )
    for conv_id, row in collect_by_id(parsed_df, "conv_id").items():
        assert row.turns == chats[conv_id]
        assert row.learned == [
            text for role, text in chats[conv_id] if role == "assistant"
        ]
        assert row.formatted.count("</s>") == row.n_turns
        assert "[INST]" not in row.formatted and "[/INST]" not in row.formatted
        encoded = row.formatted.encode()
        for start, end, byte_start, byte_end in row.loss_spans:
            assert row.formatted[start:end].encode() == encoded[byte_start:byte_end]
    assert not uses_python_udf(parsed_df)


def make_assistant_message(text):
    return {"role": "assistant", "text": text}


def test_sorts_records_and_splits_long_conversations(spark):
    rows = [
        (1, 1, make_assistant_message("b")),
        (1, 1, make_assistant_message("b")),
        (1, 1, make_assistant_message("a")),
        (1, 0, make_assistant_message("z")),
        (1, 2, "{"),
    ]
    rows += [
        (1, 10, make_assistant_message("later")),
        (1, None, make_assistant_message("last")),
        (None, 0, None),
    ]
    rows += [
        (2, None, make_assistant_message("y")),
        (2, 10**12, make_assistant_message("x")),
    ]
    template = ChatTemplate("<r>", "<t>", "</s>", reserved=())
    formatted_rows = format_chats(
        table(spark, rows), template, part_records=5
    ).collect()
    parts = {row[:2]: row for row in formatted_rows}
    n_parts = {part_key: row.n_parts for part_key, row in parts.items()}
    assert n_parts == {(1, 0): 2, (1, 1): 2, (2, 0): 1, (None, 0): 1}
    for part_key, texts in {
        (1, 0): "zabb",
        (1, 1): ("later", "last"),
        (2, 0): "xy",
    }.items():
        assert parts[part_key].formatted == "".join(
            f"<r>assistant<t>{text}</s>" for text in texts
        )
    assert (parts[1, 0].layouts, parts[1, 0].n_unrecognised) == (["turn"], 1)
    assert parts[1, 1].loss_spans == [(15, 20, 15, 20), (39, 43, 39, 43)]
    assert parts[None, 0][2:5] == (0, "", [])


def test_splits_large_group_with_null_key_and_position(spark, as_if_huge):
    texts = [generate_text(12, n) for n in range(200)] + ["again"] * 95
    rows = [(None, None, make_assistant_message(text)) for text in texts] + [
        (1, 0, make_assistant_message("short"))
    ]
    formatted_rows = format_chats(
        table(spark, rows), layouts=LAYOUTS[:1], part_records=10
    ).collect()
    null_key_parts = sorted(row[1:4] for row in formatted_rows if row.conv_id is None)
    assert [row[:2] for row in null_key_parts] == [
        *((n, 10) for n in range(29)),
        (29, 5),
    ]
    expected = "".join(f"<|role|>assistant<|text|>{text}</s>" for text in sorted(texts))
    assert "".join(row[2] for row in null_key_parts) == expected
    assert len(formatted_rows) == len(null_key_parts) + 1


def test_rejects_forgeable_markers():
    for marker in ("<<SYS>>", "</s", "x", r"<\n>"):
        with pytest.raises(ValueError):
            ChatTemplate(reserved=(marker,))


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_chats(table(spark, []), layouts=LAYOUTS[:1], position=None).collect()
        == []
    )
