"""Tests for chat layout detection and formatting, using synthetic conversations."""

import json
import random

import pytest
from pyspark.sql.functions import array, from_json, inline, lit, schema_of_json

from obole.llm.chat import ChatTemplate, audit_chats, format_chats, format_turns
from obole.llm.chat_layouts import LayoutRegistry, field_paths, fingerprint
from tests.llm.brute_force import sha256
from tests.llm.made_up import make_dataframe, with_extra_columns

EXCHANGE = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": "I", "output": "A"},
        [("user", "Q\n\nI"), ("assistant", "A")],
    ),
    ({"output": "A", "instruction": "Q", "system": "S"}, [("system", "S"), *EXCHANGE]),
    (
        {"instruction": "Q", "context": "", "response": "A", "meta": {"tags": ["x"]}},
        EXCHANGE,
    ),
    ({"prompt": "Q", "completion": "A"}, EXCHANGE),
    ({"question": "Q", "answer": 7}, [("user", "Q"), ("assistant", "7")]),
]


def make_turn_rows(conv_id: int, turns: list[tuple]) -> list[tuple]:
    return [(conv_id, index, *turn) for index, turn in enumerate(turns)]


@pytest.mark.parametrize("record, turns", RECORDS)
def test_converts_table_to_turns_based_on_schema(spark, record, turns):
    json_col = lit(json.dumps(record | {"conv_id": 1}))
    df = spark.range(1).select(
        inline(array(from_json(json_col, schema_of_json(json_col))))
    )
    assert LayoutRegistry().turns_of_table(df).collect() == make_turn_rows(1, turns)


def test_converts_mixed_json_using_per_record_fingerprints(spark):
    invalid_texts = [None, "", "{broken", "[1]", '{"title": "no chat"}']
    texts = [json.dumps(record) for record, _ in RECORDS] + invalid_texts
    records = make_dataframe(
        spark, "conv_id long, record string", list(enumerate(texts))
    )
    expected = [
        row for n, (_, turns) in enumerate(RECORDS) for row in make_turn_rows(n, turns)
    ]
    assert sorted(LayoutRegistry().turns_of_json(records).collect()) == expected

    classified = sorted(
        LayoutRegistry().classify_json(records).drop("parsed").collect()
    )
    assert [row.layout is None for row in classified] == [
        text in invalid_texts for text in texts
    ]
    assert classified[0].fingerprint == fingerprint(
        ["$.messages[].role", "$.messages[].content"]
    )


def test_pinned_fingerprint_resolves_ambiguous_schema_and_unknown_schema_raises(spark):
    df = make_dataframe(spark, "prompt string, completion string, response string", [])
    pinned_registry = LayoutRegistry(
        pinned={fingerprint(field_paths(df.schema)): "prompt_response"}
    )
    assert LayoutRegistry().layout_of(df.schema).name == "prompt_completion"
    assert pinned_registry.layout_of(df.schema).name == "prompt_response"
    with pytest.raises(ValueError, match=r"no layout .*\$\.prompt"):
        pinned_registry.layout_of(df.select("prompt").schema)


def make_adversarial_turns() -> list[tuple]:
    """Generate turns whose texts and roles contain template markers and escape sequences.

    The rows include nulls, tied turn indices and duplicates.
    """
    rng = random.Random(3)
    fragments = [
        "<turn>",
        "</turn>",
        "</tu",
        "rn>",
        "<|end|>",
        "\\",
        "\\1",
        "0",
        "2",
        "\n",
        "😀",
        " ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 5, 9, 3000])))

    roles = ["user", "assistant", "assistant", "system", None, "as\nsistant</turn>\\"]
    turn_indices = [*range(8), None]
    rows = [
        (
            conv_id,
            rng.choice(turn_indices),
            rng.choice(roles),
            rng.choice([random_text(), random_text(), None]),
        )
        for conv_id in [*range(30), None]
        for _ in range(rng.randint(1, 7))
    ]
    return rows + rows[:9]


@pytest.mark.parametrize(
    "template, turns_per_part",
    [(ChatTemplate(), 100), (ChatTemplate("<|start|>", "<|end|>"), 3)],
)
def test_formatted_text_and_loss_mask_round_trip(spark, template, turns_per_part):
    rows = make_adversarial_turns()
    df = with_extra_columns(
        make_dataframe(spark, "conversations", rows),
        "formatted",
        "part",
        "end",
        "output",
    )
    chats = format_chats([df], template, turns_per_part=turns_per_part)
    parts = chats.collect()
    audit_rows = audit_chats(chats, template).collect()
    assert len(audit_rows) == len({row[0] for row in rows})

    for conv_id, *metrics in audit_rows:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (n is None, n or 0, role or "", text or "") for n, role, text in conv_rows
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        formatted = "".join(part.formatted for part in parts if part.conv_id == conv_id)
        assert metrics == [
            len(turns),
            sha256("".join(f"{role}\n{text}\n" for *_, role, text in turns)),
            len(assistant_text),
            sha256(assistant_text),
            len(formatted),
        ]
        assert (
            formatted.count(template.start)
            == formatted.count(template.end)
            == len(turns)
        )
    for part in parts:
        for start, end in part.loss_spans:
            assert part.formatted[:start].endswith(f"{template.start}assistant\n")
            assert part.formatted.index(template.end, start) == end


def test_long_conversation_is_split_into_parts_losslessly(spark):
    turns = make_dataframe(spark, "conversations", make_turn_rows(1, EXCHANGE * 500))
    parts = sorted(format_turns(turns, turns_per_part=64).collect())
    assert len(parts) == 16
    assert (
        "".join(part.formatted for part in parts)
        == format_turns(turns).first().formatted
    )


def test_part_size_is_bounded_with_tied_unnumbered_and_duplicate_turns(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tied = [(1, 0, EXCHANGE[n % 2][0], f"text {n}") for n in range(150)]
    unnumbered = [(None, None, "assistant", f"text {n % 40}") for n in range(100)]
    duplicates = [(3, 2, "assistant", "again")] * 99 + make_turn_rows(3, EXCHANGE * 3)
    rows = (
        tied
        + unnumbered
        + duplicates
        + make_turn_rows(4, EXCHANGE * 20)
        + make_turn_rows(5, EXCHANGE)
    )
    turns = make_dataframe(spark, "conversations", rows)

    parts = sorted(
        format_turns(turns, turns_per_part=16).collect(), key=lambda row: row.part or 0
    )
    assert max(part.formatted.count("<turn>") for part in parts) == 16
    for unsplit in format_turns(turns).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        assert "".join(part.formatted for part in conv_parts) == unsplit.formatted
        assert sum(len(part.loss_spans) for part in conv_parts) == len(
            unsplit.loss_spans
        )


def test_streamed_audit_of_oversized_conversation_gives_same_hashes(spark):
    many_turns = [(role, f"{text} é {n}") for n in range(60) for role, text in EXCHANGE]
    rows = (
        make_turn_rows(None, many_turns)
        + make_turn_rows(1, many_turns[1:])
        + make_turn_rows(2, many_turns[:12])
    )
    turns = make_dataframe(spark, "conversations", rows + make_turn_rows(3, EXCHANGE))
    streamed = audit_chats(
        format_turns(turns, turns_per_part=8), max_gathered_chars=1000
    )
    assert set(streamed.collect()) == set(audit_chats(format_turns(turns)).collect())


@pytest.mark.parametrize(
    "start, end", [("###", "</t>"), ("<t", "<t>"), ("\\a", "<b>"), ("", ">")]
)
def test_rejects_markers_vulnerable_to_injection(start, end):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(start, end)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_dir, capsys):
    conversations = spark.read.parquet(f"{small_dir}/conversations.parquet")
    audit_chats(format_chats([conversations])).explain()
    plan = capsys.readouterr().out
    plan_above_scan, _ = plan.split("FileScan")
    assert plan_above_scan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
    assert audit_chats(format_chats([conversations.limit(0)])).collect() == []
