"""Tests for column expressions, using hand-picked cases and fuzzed input."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StringType

from profilecast.functions.json_text import (
    is_json,
    is_json_of_any_size,
    json_outline,
    extract_property_text,
)
from profilecast.functions.list_cells import classify_list_cell, list_cell_json
from profilecast.functions.phones import compose_phone, is_e164, normalize_phone
from profilecast.functions.text import clean_identifier, compose_dob, parse_flag
from profilecast.functions.times import format_utc_timestamp

INVALID_JSON = object()


@pytest.fixture
def apply(spark):
    """Return a function that maps each input to the result of an expression."""

    def evaluate(expr_fn, inputs, data_type="string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = spark.createDataFrame(
            rows, ", ".join(f"c{i} {data_type}" for i in range(len(rows[0])))
        )
        results = df.select(expr_fn(*map(col, df.columns))).collect()
        return {value: row[0] for value, row in zip(inputs, results)}

    return evaluate


def parse_strict_json(text):
    """Parse strict JSON or return INVALID_JSON. Duplicate keys keep their first value."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_constant=reject_constant,
            object_pairs_hook=lambda p: dict(p[::-1]),
        )
    except ValueError:
        return INVALID_JSON


def generate_mutated_json(n):
    rng = random.Random(1)
    seeds = [
        '{"a":"x","k":"v","n":10,"o":{"k":"y"},"l":[true,null]}',
        '{ "k" : "q\\"\\u00e9🙂", "n": -0.5e+3 }',
        '["a", 1.50, {"b":[],"a":{}}, "\\n", false]',
    ]
    tokens = [*"{}[],:\"'\\ \t01.e-k", "", "", "NaN", ",0]", '"k":"w",']
    texts = set()
    while len(texts) < n:
        text = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(tokens) + text[pos + rng.randrange(2) :]
        texts.add(text)
    return sorted(texts)


def test_compose_phone(apply):
    cases = {
        ("+82", "01000000001"): "+821000000001",
        ("+82", "0010"): "+82010",
        ("82", "010"): "82010",
        ("", "010"): "010",
        (None, "010"): None,
        ("+82", None): None,
    }
    assert apply(compose_phone, cases) == cases


def test_normalize_phone(apply):
    cases = {
        "01000000001": "+821000000001",
        "8201000000001": "+8201000000001",
        "010-0000-0001": "+8210-0000-0001",
        "0110000001": "0110000001",
        " 010": " 010",
        None: None,
    }
    assert apply(normalize_phone, cases) == cases


def test_is_e164(apply):
    valid = ["+12", "+123456789012345", "+12\n", "+1４２"]
    invalid = [
        "",
        "+1",
        "+0123",
        "+1234567890123456",
        "+12\r",
        "+12\n\n",
        "+４2",
        "+82 10",
        " +12",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert apply(is_e164, cases) == cases


def test_parse_flag_is_false_only_for_false_literals_or_zero(apply):
    false_values = [
        "false",
        " FALSE ",
        "f",
        "No",
        "n",
        "0",
        "0.0",
        "-0",
        ".0",
        "00",
        "0e3",
    ]
    true_values = [
        "true",
        "t",
        "1",
        "2",
        "0.1",
        "동의",
        " ",
        ".",
        "off",
        "false\n",
        "\tf",
    ]
    cases = (
        dict.fromkeys(false_values, False)
        | dict.fromkeys(true_values, True)
        | {None: None}
    )
    assert apply(parse_flag, cases) == cases


def test_compose_dob_concatenates_without_validation(apply):
    cases = {
        ("1990", "0105"): "1990-01-05",
        ("1990", "105"): "1990-10-5",
        ("90", "1"): "90-1-",
        ("1990", "🙂\n$1"): "1990-🙂\n-$1",
        ("1990", None): None,
        (None, "0105"): None,
    }
    assert apply(compose_dob, cases) == cases


def test_clean_identifier_strips_only_whitespace(apply):
    padded = [f"{chr(code_point)}i d{chr(code_point)}" for code_point in range(0x3100)]
    assert apply(clean_identifier, padded) == {text: text.strip() for text in padded}
    assert apply(clean_identifier, [" \t"]) == {" \t": None}


def test_list_cells_are_classified_and_converted_to_json(apply):
    cases = {
        '["a","b"]': ("json", '["a","b"]'),
        '["a b" , "🙂"]\n': ("json", '["a b","🙂"]'),
        '[1.0, 1e5, {"b": null, "a": 1}]': ("json", '[1.0,1e5,{"b":null,"a":1}]'),
        '["\\ud83d\\ude42\\/\\u0022"]': ("json", '["🙂/\\""]'),
        "[ ]": ("json", "[]"),
        "[a, b]": ("fallback", '["a","b"]'),
        "['a,b']": ("fallback", '["a","b"]'),
        "[' a ']": ("fallback", '[" a "]'),
        "[\x1ca\x1f ,\x1d'b']": ("fallback", '["a","b"]'),
        '["a",]': ("fallback", '["a",""]'),
        '["a"b"]': ("fallback", '["a\\"b"]'),
        "[[a],[b]]": ("fallback", '["a]","[b"]'),
        '["a"] x': ("fallback", '["a\\"] x"]'),
        '["a"]}': ("fallback", '["a\\"]}"]'),
        "[NaN]": ("fallback", '["NaN"]'),
        "[": ("fallback", "[]"),
        "[ ": ("fallback", '[""]'),
        "kdt]": ("scalar", '"kdt]"'),
        ' ["a"]': ("scalar", '" [\\"a\\"]"'),
        None: (None, None),
    }
    assert (
        apply(lambda c: struct(classify_list_cell(c), list_cell_json(c)), cases)
        == cases
    )


def test_long_lists_are_parsed_without_truncation(apply):
    items = [f'"{i}"é' for i in range(50_000)]
    compact = json.dumps(items, ensure_ascii=False, separators=(",", ":"))
    assert set(apply(list_cell_json, [json.dumps(items), compact]).values()) == {
        compact
    }


def test_valid_lists_exceeding_parser_limits_are_preserved(apply):
    cells = ["[" * 1100 + "]" * 1100, f"[{'9' * 1200}]", f'[{{"{"k" * 60_000}":1}}]']
    cells += [r'["\ud800"]', r'["a\uDC00\ud83d b","\\ud800"]']
    assert apply(list_cell_json, cells) == {cell: cell for cell in cells}
    mixed = r'[ "\ud83d🙂A\/" ]'
    assert apply(list_cell_json, [mixed]) == {mixed: r'["\ud83d🙂A/"]'}


def test_json_exceeding_parser_limits_is_validated_strictly(apply):
    texts = [f"[{'9' * 1200},{text}]" for text in generate_mutated_json(3000)]
    expected = {text: parse_strict_json(text) is not INVALID_JSON for text in texts}
    assert (
        apply(lambda text: is_json_of_any_size(text).eqNullSafe(True), texts)
        == expected
    )


def test_pathological_input_does_not_fail_job(apply):
    values = [
        "[" * 5000 + "]" * 5000,
        "9" * 5000,
        "1e999999",
        '"' + "\\" * 99_999,
        " " * 200_000,
    ]
    values += [
        json.dumps(text) for text in (chr(0xD800), chr(0xD800) + "a", chr(0xDC00), "\0")
    ]
    assert (
        None not in apply(list_cell_json, [f"[{value}]" for value in values]).values()
    )
    payloads = [f'{{"k":{value}}}' for value in values]
    apply(
        lambda c: struct(extract_property_text(c, StringType(), "k"), json_outline(c)),
        payloads,
    )


def test_is_json_matches_strict_python_parser(apply):
    texts = generate_mutated_json(5000)
    expected = {text: parse_strict_json(text) is not INVALID_JSON for text in texts}
    assert 500 < sum(expected.values()) < 4500
    assert apply(lambda text: is_json(text).eqNullSafe(True), texts) == expected


def test_json_outline_preserves_validity_keys_and_types(apply):
    def infer_structure(value):
        if isinstance(value, dict):
            return {key: infer_structure(member) for key, member in value.items()}
        if isinstance(value, list):
            return [infer_structure(item) for item in value]
        return float if type(value) is int else type(value)

    for text, outline in apply(json_outline, generate_mutated_json(5000)).items():
        assert infer_structure(parse_strict_json(outline)) == infer_structure(
            parse_strict_json(text)
        ), text


def test_property_is_extracted_only_from_valid_json_objects(apply):
    results = apply(
        lambda c: extract_property_text(c, StringType(), "k"),
        generate_mutated_json(5000),
    )
    for text, value in results.items():
        parsed = parse_strict_json(text)
        assert value == (parsed.get("k") if isinstance(parsed, dict) else None), text


@pytest.mark.parametrize(
    "bag",
    [
        "map('k', 7)",
        "named_struct('k', 7)",
        """parse_json('{"k":7}')""",
        """'{"k":7}'""",
    ],
)
def test_property_is_extracted_from_map_struct_variant_and_json(spark, bag):
    df = spark.sql(f"SELECT {bag} AS bag")
    columns = [
        extract_property_text(df.bag, df.schema[0].dataType, name)
        for name in ("k", "K")
    ]
    assert df.select(columns).first() == ("7", None)


def test_format_utc_timestamp_uses_historical_offsets_not_session_timezone(apply):
    cases = {
        datetime(2025, 10, 28, 3, 0, 0, 999999): "2025-10-27T18:00:00Z",
        datetime(1988, 7, 1, 12): "1988-07-01T02:00:00Z",
        datetime(2025, 3, 9, 11, 30): "2025-03-09T02:30:00Z",
        None: None,
    }
    assert (
        apply(lambda ts: format_utc_timestamp(ts, "Asia/Seoul"), cases, "timestamp_ntz")
        == cases
    )
