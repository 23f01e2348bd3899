"""Test chat layout detection and template round trips. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException

from shiftsignal.llm import queries
from shiftsignal.llm.chat import (
    ChatTemplate,
    format_records,
    collect_turns,
    parse_formatted,
)
from shiftsignal.llm.chat_layouts import Turn, normalize_turns
from tests.builders import make_df, values
from tests.llm.corpus import uses_python_workers, add_conflicting_columns

SINGLE_TURN_MESSAGES = [("user", "Q"), ("assistant", "A")]


def make_conversations_df(spark, records):
    rows = [
        (n, r if r is None or isinstance(r, str) else json.dumps(r))
        for n, r in enumerate(records)
    ]
    return make_df(spark, "conv_id long, record string", rows)


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_detects_layout_from_field_paths(spark):
    speakers = [
        {"from": "human", "value": "Q"},
        {"value": "A", "from": "gpt", "stars": 5},
    ]
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "?"}]
    cases = [
        (
            messages(SINGLE_TURN_MESSAGES) | {"meta": {"prompt": "x"}},
            "messages",
            SINGLE_TURN_MESSAGES,
        ),
        (
            messages([("user", parts), (None, None)]),
            "messages",
            [("user", "Q?"), ("", "")],
        ),
        (messages([("user", "[1, 2]")]), "messages", [("user", "[1, 2]")]),
        (
            {"system": "S", "conversations": speakers},
            "speakers",
            [("system", "S"), *SINGLE_TURN_MESSAGES],
        ),
        (
            {"completion": "A", "prompt": "Q", "system": None, "id": 3},
            "completion",
            SINGLE_TURN_MESSAGES,
        ),
        ({"prompt": "Q", "response": "A"}, "response", SINGLE_TURN_MESSAGES),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction",
            SINGLE_TURN_MESSAGES,
        ),
        (
            {"question": "Q", "context": "C", "answer": 4},
            "question",
            [("user", "Q\n\nC"), ("assistant", "4")],
        ),
        ({"prompt": "Q"}, None, None),
        ({"prompt": "Q", "completion": "A", "response": "B"}, None, None),
        ({"messages": [{"speaker": "user"}]}, None, None),
        ("{broken", None, None),
        ([1], None, None),
        (None, None, None),
    ]
    df = add_conflicting_columns(
        make_conversations_df(spark, [record for record, _, _ in cases]),
        "layout",
        "turns",
        "turn",
    )
    actual = values(normalize_turns(df), "conv_id", "layout", "turns")
    assert actual == [(n, layout, turns) for n, (_, layout, turns) in enumerate(cases)]


def test_struct_and_json_records_yield_same_fingerprints_and_turns(spark, tmp_path):
    records = [
        messages([("user", [{"text": "Q"}, {"text": "?"}]), (None, None)]),
        {"system": "S", "conversations": [{"from": "gpt", "value": "A", "stars": 5}]},
        {"completion": "A", "prompt": "Q"},
        {"question": "Q", "context": "C", "answer": 4},
        {"prompt": "Q", "completion": "A", "response": "B"},
        None,
    ]
    lines = (
        json.dumps({"conv_id": n, "record": record}) for n, record in enumerate(records)
    )
    (tmp_path / "mixed.json").write_text("\n".join(lines))
    struct_rows = values(normalize_turns(spark.read.json(str(tmp_path / "mixed.json"))))
    assert struct_rows == values(normalize_turns(make_conversations_df(spark, records)))
    assert [row[2] for row in struct_rows][:5] == [
        "messages",
        "speakers",
        "completion",
        "question",
        None,
    ]


def test_preserves_turn_of_21_million_characters(spark, tmp_path):
    text = "long " * 4_200_000
    digests = (sha256(s.encode()).hexdigest() for s in (f"assistant\n{text}\n", text))
    expected = [(0, 1, next(digests), len(text), next(digests))]
    turn_exprs = (
        "0L AS conv_id",
        "0 AS turn",
        "'assistant' AS role",
        "repeat('long ', 4200000) AS text",
    )
    spark.range(1).selectExpr(*turn_exprs).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    json_df = queries.read_table(spark, str(tmp_path), "conversations").selectExpr(
        "conv_id",
        "to_json(struct(array(struct(role, text AS content)) AS messages)) AS record",
    )
    for result_df in queries.formatted_conversations(
        spark, tmp_path
    ), queries.chat_digests(json_df):
        assert values(result_df.drop("formatted_chars", "layout")) == expected
    with pytest.raises(PySparkException, match="very long JSON"):
        values(
            normalize_turns(json_df.selectExpr("conv_id", "'{' || record AS record")),
            "layout",
        )


def test_supports_custom_layout_with_nested_fields(spark):
    layouts = {"ticket": [Turn("user", "ticket.body.text"), Turn("assistant", "reply")]}
    df = make_conversations_df(
        spark, [{"ticket": {"body": {"text": "Q"}}, "reply": "A"}]
    )
    assert values(normalize_turns(df, layouts), "layout", "turns") == [
        ("ticket", SINGLE_TURN_MESSAGES)
    ]


def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark):
    template, rng = ChatTemplate(), random.Random(0)
    markers = [template.start, template.separator, template.end]
    fragments = [*markers, *template.reserved, "\\", "<", "<\\/s>", "<|im_"]
    fragments += ["\n", "$1", "\U0001f600", "x"]
    roles = ["user", "assistant", "assistant", "", template.end]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(num_turns)
        ]
        for num_turns in [*range(1, 9)] * 20 + [20_000]
    ]
    chats += [chats[0], [("assistant", "long " * 500_000)]]
    df = add_conflicting_columns(
        make_conversations_df(spark, map(messages, chats)), "text", "segments"
    )
    parsed_df = parse_formatted(format_records(df))
    assert not uses_python_workers(parsed_df)
    for row, turns in zip(parsed_df.orderBy("conv_id").collect(), chats, strict=True):
        assert row.turns == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row.text == "".join(segment.text for segment in row.segments)
        assert [row.text.count(marker) for marker in markers] == [len(turns)] * 3
        assert not any(token in row.text for token in template.reserved)


def test_collect_turns_orders_rows_with_nulls_and_ties(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, -1, None, None),
    ]
    rows += [(None, 0, "user", "twice")] * 2
    result_df = collect_turns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )
    assert values(result_df) == [
        (None, [("user", "twice")] * 2),
        (1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]),
    ]


def test_handles_empty_input_and_null_records(spark):
    assert values(format_records(make_conversations_df(spark, []))) == []
    assert values(
        parse_formatted(format_records(make_conversations_df(spark, [None]))),
        "text",
        "turns",
    ) == [(None, None)]


@pytest.mark.parametrize("markers", [{"start": "#"}, {"end": "a\\b"}, {"start": "<<"}])
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
