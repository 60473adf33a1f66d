"""Tests for chat normalization and formatting. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from starmart.llm.chat.digests import conversation_digests
from starmart.llm.chat.template import CONTROL_STRINGS, ChatTemplate, format_turns
from starmart.llm.chat.turns import (
    normalize_turns,
    collect_turns,
    build_schema_catalogue,
)
from tests.compare import values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
RECORD_CASES = [
    ({"prompt": "Hi", "completion": "Hello"}, EXCHANGE),
    ({"completion": "Hello", "prompt": "Hi"}, EXCHANGE),
    (
        {"question": "Hi", "answer": 42, "meta": {"tags": [{"a": 1}]}},
        [("user", "Hi"), ("assistant", "42")],
    ),
    (
        {"system": "Be brief", "instruction": "Hi", "input": "", "output": "Hello"},
        [("system", "Be brief"), *EXCHANGE],
    ),
    (
        {"instruction": "Add", "context": "1 2", "response": "3"},
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hel"}, {"text": "lo"}]}]},
        EXCHANGE[1:],
    ),
    (
        {
            "prompt": "x",
            "messages": [
                {"role": "user", "content": [{"text": "Hi"}]},
                {"role": "tool", "content": None},
            ],
        },
        [("user", "Hi"), ("tool", "")],
    ),
    ({"title": "no conversation"}, None),
]


def make_records(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")
    return df.withColumns(
        dict.fromkeys(["paths", "layout", "fingerprint", "turns"], lit("extra"))
    )


def test_normalizes_all_layouts_to_canonical_turns(spark):
    texts = [
        *(json.dumps(record) for record, _ in RECORD_CASES),
        None,
        "",
        "{broken",
        "[1]",
    ]
    expected = [turns for _, turns in RECORD_CASES] + [None] * 4
    assert values(
        normalize_turns(make_records(spark, texts)), "conv_id", "turns"
    ) == dict(enumerate(expected))


def test_schema_fingerprint_depends_only_on_nested_paths(spark):
    catalogue_df = build_schema_catalogue(
        make_records(
            spark,
            [json.dumps(record) for record, _ in RECORD_CASES[:3] + RECORD_CASES[-1:]],
        )
    )
    assert sorted(
        values(catalogue_df, "fingerprint", "paths", "records", "layout").values()
    ) == [
        (
            ["answer", "meta", "meta.tags", "meta.tags[]", "meta.tags[].a", "question"],
            1,
            "question and answer",
        ),
        (["completion", "prompt"], 2, "prompt and completion"),
        (["title"], 1, None),
    ]


def test_formatting_prevents_turn_injection_and_round_trips(spark):
    rng, template = random.Random(16), ChatTemplate()
    fragments = [*CONTROL_STRINGS, "<|turn|>", "<|text|>", "<|end|>"]
    fragments += ["<|end", "|>", "<", "\\", "<\\/s>", "$1", "\n", "🦜", ""]
    conversations = [
        [
            (
                rng.choice(["user", "assistant", rng.choice(fragments)]),
                "".join(rng.choices(fragments, k=4)),
            )
            for _ in range(n % 5)
        ]
        for n in range(200)
    ] + [[("assistant", "long 🦜 " * 50_000)] * 2]
    schema = "conv_id long, part long, turns array<struct<role string, text string>>"
    formatted_df = format_turns(
        spark.createDataFrame(
            [(conv_id, 0, turns) for conv_id, turns in enumerate(conversations)], schema
        )
    )
    parsed_columns = {
        "turns": template.read_turns(col("text")),
        "trained": template.read_trained_text(col("text"), col("loss_spans")),
    }
    for row in formatted_df.withColumns(parsed_columns).collect():
        turns = conversations[row.conv_id]
        assert row.turns == turns and row.text.count("<|end|>") == len(turns)
        assert row.trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert not any(control_string in row.text for control_string in CONTROL_STRINGS)


def test_multipart_digests_match_unsplit_conversation(crowded):
    turn_rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"é{turn}</s>")
        for turn in range(-5, 300)
    ]
    edge_case_rows = [
        (None, 0, None, None),
        (None, 1, "assistant", "a"),
        (None, 1, "assistant", "a"),
        (None, None, "user", "z"),
    ]
    parts_df = collect_turns(
        crowded.createDataFrame(
            edge_case_rows[::-1] + turn_rows[::-1], TURN_SCHEMA
        ).withColumn("part", lit("extra")),
        16,
    )
    assert parts_df.agg(F.max(size("turns"))).first()[0] < 32

    def expected_digests(rows):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in rows)
        loss_text = "".join(text for *_, role, text in rows if role == "assistant")
        return (
            len(rows),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    digests_df = conversation_digests(format_turns(parts_df))
    columns = "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    assert values(digests_df, "conv_id", *columns) == {
        1: expected_digests(turn_rows),
        None: expected_digests(edge_case_rows),
    }


def test_empty_input_returns_no_rows(spark):
    assert normalize_turns(make_records(spark, [])).collect() == []
    assert (
        conversation_digests(
            format_turns(collect_turns(spark.createDataFrame([], TURN_SCHEMA)))
        ).collect()
        == []
    )


@pytest.mark.parametrize("closing", ["\n", "a\\b", "##"])
def test_rejects_markers_vulnerable_to_injection(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
