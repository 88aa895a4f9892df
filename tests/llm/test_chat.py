"""Tests for chat normalization and formatting. All records and turns are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import collect_sorted_by_id
from yearline.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    Turn,
    normalize_turns,
    schema_fingerprint,
    profile_layouts,
    turns_from_rows,
)
from yearline.llm.chat_template import ChatTemplate, format_chats, parse_chats

SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        ["\\", "#", "### ", ":", " ", "<", "</turn>", "/turn>", "\n", "assistant", "😀"]
    )
).map("".join)


def _make_records_df(spark, records: list):
    texts = [
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    ]
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "record": pa.array(texts, pa.string()),
        "turns": pa.nulls(len(texts), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def _role_text_pairs(row: dict) -> list[tuple] | None:
    return row["turns"] and [(turn["role"], turn["text"]) for turn in row["turns"]]


def test_normalizes_all_layouts_to_canonical_turns(spark):
    blocks = [
        {"type": "text", "text": "a"},
        {"type": "image"},
        {"type": "text", "text": "b"},
    ]
    conversation = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        (
            {
                "messages": [
                    {"role": role, "content": text} for role, text in SAMPLE_TURNS
                ]
            },
            SAMPLE_TURNS,
        ),
        (
            {"messages": [{"role": "tool", "content": blocks}, {}]},
            [("tool", "ab"), ("", "")],
        ),
        ({"conversations": conversation}, SAMPLE_TURNS),
        ({"contents": [{"role": "model", "parts": [{"text": "A"}]}]}, SAMPLE_TURNS[1:]),
        ({"instruction": "Q", "input": "", "output": "A", "id": 7}, SAMPLE_TURNS),
        (
            {"instruction": "Add", "input": "1 2", "output": None},
            [("user", "Add\n\n1 2")],
        ),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            [("system", "S"), *SAMPLE_TURNS],
        ),
        (
            '{"prompt": "\\ud800", "completion": 1.50}',
            [("user", "?"), ("assistant", "1.50")],
        ),
        *(
            (record, None)
            for record in (None, "", "{", "[]", "[" * 100_000, {"question": "Q"})
        ),
    ]
    rows = collect_sorted_by_id(
        normalize_turns(_make_records_df(spark, [record for record, _ in cases]))
    )
    assert [_role_text_pairs(row) for row in rows] == [turns for _, turns in cases]


def test_fingerprint_uses_only_field_paths_and_layouts_are_configurable(spark):
    records_df = _make_records_df(
        spark,
        [
            {"ask": "Q", "replies": [{"text": "A"}]},
            {"replies": [{"text": "A"}, {"text": "B"}], "ask": "Other"},
            {"ask": "Q", "replies": {"text": "A"}},
        ],
    )
    profile = profile_layouts(normalize_turns(records_df)).collect()
    assert sorted((row.records, row.layout) for row in profile) == [
        (1, None),
        (2, None),
    ]

    turn_specs = (Turn("user", ("ask",)), Turn("assistant", ("replies[].text",)))
    custom_layout = Layout("forum", ("ask",), turn_specs)
    assert (
        _role_text_pairs(
            collect_sorted_by_id(
                normalize_turns(records_df, [*LAYOUTS, custom_layout])
            )[0]
        )
        == SAMPLE_TURNS
    )


def test_preserves_history_and_structured_system_prompts(spark):
    user_msg, assistant_msg = (
        {"role": role, "content": text} for role, text in SAMPLE_TURNS
    )
    history = [["Hi", "Hello"], [None, 2], "no list"]
    history_turns = [
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", ""),
        ("assistant", "2"),
    ]
    cases = [
        (
            {"instruction": "Q", "output": "A", "history": history},
            history_turns + SAMPLE_TURNS,
        ),
        (
            {"prompt": "Q", "response": "A", "history": history[:1]},
            history_turns[:2] + SAMPLE_TURNS,
        ),
        ({"prompt": [user_msg], "completion": [assistant_msg]}, SAMPLE_TURNS),
        (
            {"system": [{"text": "S"}], "messages": [user_msg, assistant_msg]},
            [("system", "S"), *SAMPLE_TURNS],
        ),
    ]
    rows = collect_sorted_by_id(
        normalize_turns(_make_records_df(spark, [record for record, _ in cases]))
    )
    assert [_role_text_pairs(row) for row in rows] == [turns for _, turns in cases]


def test_layout_profile_reports_unmapped_fields(spark):
    tool_call = {
        "id": 1,
        "messages": [{"role": "assistant", "tool_calls": [{"name": "look"}]}],
    }
    records = [
        tool_call,
        {"prompt": "Q"},
        '{"instruction": "Q", "\\ud800": 1}',
        "{",
        None,
    ]
    profile = profile_layouts(
        normalize_turns(_make_records_df(spark, records))
    ).collect()
    assert {row.layout: row.unread_paths for row in profile} == {
        "messages": ["id", "messages[].tool_calls[].name"],
        "prompt": [],
        "instruction": ["?"],
        None: None,
    }


def test_pinned_fingerprint_overrides_detected_layout(spark):
    records_df = _make_records_df(
        spark, [{"prompt": "Q", "chosen": "A"}, {"prompt": "Q"}]
    )
    pinned_layout = Layout(
        "choice", (), (Turn("user", ("prompt",)), Turn("assistant", ("chosen",)))
    )
    rows = collect_sorted_by_id(
        normalize_turns(
            records_df, pinned={schema_fingerprint({"prompt", "chosen"}): pinned_layout}
        )
    )
    assert [row["layout"] for row in rows] == ["choice", "prompt"]
    assert _role_text_pairs(rows[0]) == SAMPLE_TURNS


@given(
    st.lists(
        st.tuples(
            EDGE_CASE_TEXT_STRATEGY | st.just("assistant"), EDGE_CASE_TEXT_STRATEGY
        ),
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_escaping_prevents_turn_delimiter_injection(turns):
    template = ChatTemplate()
    formatted, spans = template.render(turns)
    assert template.parse(formatted) == turns
    assert formatted.count("### ") == formatted.count("</turn>") == len(turns)
    loss_texts = [template.unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize(
    "markers", [{"closing": "!"}, {"opening": "\\x"}, {"divider": "::"}]
)
def test_rejects_unparseable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_format_and_parse_round_trip(spark):
    long_text = "😀 </turn>" * 200_000
    chats = [
        SAMPLE_TURNS,
        [(None, None), None, ("assistant", long_text)],
        [],
        None,
        SAMPLE_TURNS * 5000,
    ]
    columns = {
        "doc_id": range(5),
        "turns": pa.array(chats, TURNS_TYPE),
        "formatted": range(5),
    }
    rows = collect_sorted_by_id(
        parse_chats(format_chats(spark.createDataFrame(pa.table(columns))))
    )
    assert rows[0]["formatted"] == "### user: Q</turn>\n### assistant: A</turn>\n"
    assert rows[0]["loss_spans"] == [{"start": 34, "end": 35}]
    assert [_role_text_pairs(row) for row in rows] == [
        SAMPLE_TURNS,
        [("", ""), ("assistant", long_text)],
        *chats[2:],
    ]
    assert [row["loss_text"] for row in rows] == ["A", long_text, "", None, "A" * 5000]


def test_formatted_segments_concatenate_to_full_conversation(spark):
    turns = [
        (None, None, "first"),
        *((turn // 2, "user", f"{turn:02d}") for turn in range(20)),
    ]
    turns_df = spark.createDataFrame(turns[::-1], "turn long, role string, text string")
    segments_df = format_chats(
        turns_from_rows(turns_df.selectExpr("*", "7 AS conv_id"), 4)
    )
    parts = [row.formatted for row in segments_df.orderBy("segment").collect()]
    assert len(parts) == 4
    expected, _ = ChatTemplate().render([(role or "", text) for _, role, text in turns])
    assert "".join(parts) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        parse_chats(
            format_chats(normalize_turns(_make_records_df(spark, [])))
        ).collect()
        == []
    )
