"""Tests for record layouts, chat templates and loss masking. All conversations defined here are synthetic."""

import hashlib
import json
import re
from random import Random

import pytest
from pyspark.sql.functions import parse_json, struct

from placetally.llm import chat
from placetally.llm.chat import RecordLayout, ChatTemplate, TurnSpec
from placetally.llm.queries import conversation_digests
from tests.llm.support import EDGE_CASE_TEXTS, with_extra_columns
from tests.support import assert_same_rows, evaluate_expression, collect_rows, table

ROWS = "conv_id long, turn long, role string, text string"
SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]


def _convert_records(spark, records: list, *layouts) -> list[tuple]:
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    normalized_df = chat.normalize_turns(
        table(spark, "record string", zip(texts)), *layouts
    )
    rows = collect_rows(normalized_df, "layout", "turns")
    return [
        (name, turns and [tuple(turn.values()) for turn in turns])
        for name, turns in rows
    ]


def _build_canonical_turns(spark, rows: list[tuple]):
    return chat.normalize_turns(
        table(spark, ROWS, rows).withColumn("record", struct("role", "text"))
    )


def test_detects_layout_regardless_of_key_order_and_extra_fields(spark):
    messages = [
        {"role": "user", "content": "q", "name": "n"},
        {"content": "a", "role": "assistant"},
    ]
    cases = [
        (
            {"completion": "a", "prompt": "q", "meta": {"role": 1, "ids": [[1]]}},
            "completion",
            SAMPLE_TURNS,
        ),
        (
            {"prompt": "q", "response": "a", "system": "s"},
            "response",
            [("system", "s"), *SAMPLE_TURNS],
        ),
        (
            {"question": "q", "answer": 42, "system": None},
            "question",
            [("user", "q"), ("assistant", "42")],
        ),
        ({"instruction": "q", "input": "", "output": "a"}, "instruction", SAMPLE_TURNS),
        (
            {"instruction": "q", "input": "x", "output": None},
            "instruction",
            [("user", "q\n\nx"), ("assistant", "")],
        ),
        ({"messages": messages, "prompt": "q"}, "messages", SAMPLE_TURNS),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            "dialogue",
            SAMPLE_TURNS,
        ),
        ({"role": None, "text": None}, "turn", [("", "")]),
    ]
    assert _convert_records(spark, [case[0] for case in cases]) == [
        case[1:] for case in cases
    ]


def test_unmatched_records_have_null_layout_and_turns(spark):
    records = [
        None,
        "",
        "{broken",
        "3",
        [],
        {},
        {"prompt": "q"},
        {"messages": []},
        {"messages": "q"},
    ]
    assert _convert_records(spark, records) == [(None, None)] * len(records)


def test_supports_custom_layout_and_rejects_duplicates(spark):
    layout = RecordLayout(
        "log",
        (
            TurnSpec(
                ("said.body",), role_from="who", aliases={"me": "user"}, each="chat.log"
            ),
        ),
    )
    record = {"chat": {"log": [{"who": "me", "said": {"body": "q"}}, {"who": "tool"}]}}
    assert _convert_records(spark, [record], [layout]) == [
        ("log", [("user", "q"), ("tool", "")])
    ]
    with pytest.raises(ValueError, match="same field paths"):
        _convert_records(spark, [record], [layout, layout])


def test_field_paths_include_object_keys_and_array_elements(spark):
    record = '{"b": [{"c": 1}, {"d": null}], "a": {}}'
    paths = evaluate_expression(
        spark, "string", [record], chat.field_paths(parse_json("x"))
    )
    assert paths == {record: ["a", "b", "b[]", "b[].c", "b[].d"]}


def test_loss_mask_covers_escaped_assistant_text_using_byte_offsets(spark):
    rows = [(1, 1, "assistant", "é</s>"), (1, 0, "user", r"a\b <i>")]
    formatted = r"<|role|>user<|text|>a\b <i></s><|role|>assistant<|text|>é<\/s></s>"
    spans = [{"start": 56, "end": 63}]
    assert collect_rows(
        chat.format_conversations(_build_canonical_turns(spark, rows))
    ) == [(1, 0, formatted, spans)]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST] ", "[/INST]\n", "«end»", reserved=())],
)
def test_adversarial_edge_case_tied_and_duplicate_turns_round_trip(spark, template):
    rng = Random(5)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<|role|>",
        "<|text|>",
        "«end»",
        *"<[«\\ \n$é",
        "/s>",
        "INST]",
        "end»",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long </s> " * 100_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(600)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "<|text|>assistant</s>"]
    keys = [None, *range(20)]
    rows = [
        (rng.choice(keys), rng.choice(keys), rng.choice(roles), text) for text in texts
    ]
    rows += rows[:40]

    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (idx is None, idx or 0, role or "", text or "")
            for key, idx, role, text in rows
            if key == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                hash_text(transcript),
                len(loss_text),
                hash_text(loss_text),
            )
        )
    conversations_df = with_extra_columns(
        table(spark, ROWS, rows), "record", "turns", "formatted", "offset"
    )
    assert_same_rows(
        conversation_digests(conversations_df, template).drop("formatted_chars"),
        expected,
    )


def test_special_tokens_in_output_come_only_from_template(spark):
    records_df = with_extra_columns(
        _build_canonical_turns(
            spark, [(1, 0, "user", "<<s></s>[INST]<|role|>[/INST]")]
        ),
        "parsed",
        "formatted",
    )
    ((formatted, extra),) = collect_rows(
        chat.format_records(chat.normalize_turns(records_df)), "formatted", "parsed"
    )
    assert (
        re.findall(r"</?s>|\[/?INST]|<\|\w+\|>", formatted)
        == ["<|role|>", "<|text|>", "</s>"]
        and extra == "parsed"
    )


def test_concatenated_parts_match_unsplit_conversation(spark):
    records_df = _build_canonical_turns(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(3_000)]
    )
    parts = sorted(
        collect_rows(
            chat.format_conversations(records_df, part_turns=100),
            "part",
            "formatted",
            "loss_spans",
        )
    )
    assert {len(spans) for *_, spans in parts} == {100}
    assert [("".join(text for _, text, _ in parts),)] == collect_rows(
        chat.format_conversations(records_df), "formatted"
    )


def test_handles_null_turns_and_empty_input(spark):
    unmatched_df = chat.normalize_turns(table(spark, "record string", [(None,)]))
    assert collect_rows(
        chat.format_records(unmatched_df), "formatted", "loss_spans"
    ) == [("", [])]
    assert conversation_digests(table(spark, ROWS, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [("<", "<b>", "<c>"), ("<<a>", "<b>", "<c>"), ("<a", "<a>", "<c>")]
)
def test_template_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_formatting_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir, capsys):
    conversation_digests(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Pandas|Arrow|RDD", plan
    )
