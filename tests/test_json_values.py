"""Tests for JSON handling, using Python's parser as the reference. Malformed inputs are synthetic."""

import json
from random import Random

from pyspark.sql.functions import (
    col,
    format_string,
    map_from_entries,
    parse_json,
    to_json,
)

from placetally.categories import DEFAULT_CATEGORIES
from placetally.functions.answers import extract_count
from placetally.functions.json_values import (
    json_quote,
    json_shape,
    with_json,
    with_json_entries,
)
from placetally.operators.snapshot_content import parse_snapshot_entries
from tests.support import assert_same_rows, evaluate_expression, collect_rows, table

_INVALID = "invalid"
_DOCUMENT = '{"a": {"b": {"n": "1"}, "b": [2, null]}, "c": true,\n "d": "e\\n", "a": {"f": -3.5}, "": {}}'
_EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "null",
        "3",
        '"text"',
        "[]",
        "[{}]",
        "{}",
        " {}\n",
        "{},{}",
        "{}]",
        "{} x",
        "{}{}",
        "\ufeff{}",
    ),
    *(
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\n"}',
        '{"a": 1 /* note */}',
    ),
    *(
        '{"a": 1, "\\u0061": 2}',
        '{"a": 1, "A": 2}',
        '{"a": null}',
        '{"a": "{\\"b\\": 1}"}',
    ),
]


def _generate_json_texts() -> list[str]:
    rng = Random(3)
    texts = [
        *_EDGE_CASE_TEXTS,
        *(_DOCUMENT[:length] for length in range(len(_DOCUMENT) + 1)),
    ]
    for _ in range(3000):
        start = rng.randrange(len(_DOCUMENT) + 1)
        replacement = "".join(rng.choices('{}[]",: 1a\\', k=rng.randrange(3)))
        texts.append(
            _DOCUMENT[:start] + replacement + _DOCUMENT[start + rng.randrange(4) :]
        )
    return texts


def _parse(text: str | None):
    try:
        return json.loads(text, parse_constant=int)
    except (ValueError, TypeError):
        return _INVALID


def test_with_json_accepts_exactly_one_strict_json_value(spark):
    parsed_df = with_json(
        table(spark, "text string", zip(_generate_json_texts())), "value", col("text")
    )
    for text, actual in collect_rows(parsed_df, "text", to_json("value")):
        assert _parse(actual) == _parse(text), text


def test_with_json_entries_requires_valid_object_and_keeps_last_duplicate_key(spark):
    parsed_df = with_json_entries(
        table(spark, "text string", zip(_generate_json_texts())), "entries", col("text")
    )
    for text, actual in collect_rows(
        parsed_df, "text", to_json(map_from_entries("entries"))
    ):
        expected = _parse(text)
        assert _parse(actual) == (
            expected if isinstance(expected, dict) else _INVALID
        ), text


def test_counts_are_parsed_without_precision_loss(spark):
    expected = {
        "9.007199254740993e15": 2**53 + 1,
        "-9.223372036854775808E+18": -(2**63),
        "1200e-2": 12,
        "0.05e2": 5,
    }
    expected |= {
        "7." + "0" * 2000: 7,
        "0e99999999999": 0,
        "1" + "0" * 1500 + "e-1500": 1,
    }
    expected |= dict.fromkeys(
        [
            "9.223372036854775808e18",
            "1.00000000000000000001e0",
            "1e-400",
            "15e-1",
            "9" * 1001,
        ]
    )
    expected |= dict.fromkeys(
        ["1." + "0" * 60 + "1", "1e" + "9" * 400, "01e1", "1.e1", "1e", "+1e1"]
    )
    responses_df = with_json(
        table(spark, "x string", zip(expected)),
        "answer",
        format_string('{"count": %s}', "x"),
    )
    assert (
        dict(collect_rows(responses_df, "x", extract_count(col("answer")))) == expected
    )


def test_response_exceeding_parser_limits_does_not_affect_other_entries(spark):
    nested = '[{"a":' * 20_000 + '"]]"' + "}]" * 20_000
    counts = {
        "9" * 1001: None,
        nested: None,
        f'2, "x": {nested}, "y": {nested}': 2,
        f'3, "{"k" * 60_000}" : 0': 3,
    }
    counts[f'4, "x": "{"s" * 21_000_000}"'] = 4
    template = '{"Bad": {"cafes": {"count": %s}, "restaurants": {"count": 8}}, "1e5 \\"[": {"cafes": {"count": 9}}}'
    files_df = table(
        spark, "file int, body string", enumerate(template % value for value in counts)
    )
    assert_same_rows(
        parse_snapshot_entries(files_df, DEFAULT_CATEGORIES).select(
            "file", "city", "count"
        ),
        [
            (file, *row)
            for file, n in enumerate(counts.values())
            for row in [("Bad", n), ("Bad", 8), ('1e5 "[', 9)]
        ],
    )


def test_json_shape(spark):
    expected = {
        '{"b": 1.5, "a-": [], "a": null, "B": {"c": 1}}': "{B:object,a:null,a-:array,b:number}",
        '{"count": "1", "ok": false}': "{count:string,ok:boolean}",
        "{}": "{}",
        "[1]": "array",
        "1e3": "number",
        "null": "null",
    }
    assert (
        evaluate_expression(spark, "string", expected, json_shape(parse_json("x")))
        == expected
    )


def test_json_quote_round_trips(spark):
    texts = ["", "[a]", 'say "b"\\', "line\nbreak\x00", "å\U0001f600"]
    quoted = evaluate_expression(spark, "string", texts, json_quote(col("x")))
    assert [json.loads(quoted[text]) for text in texts] == texts
