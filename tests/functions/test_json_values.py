"""Tests for strict, typed JSON access. The malformed documents are synthetic."""

import json
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import struct, transform

from tallyhall.functions.json_values import (
    array_elements,
    fields,
    members,
    number,
    parse,
    text,
)
from tests.support import evaluate_column_function

TEXTS = st.text(st.sampled_from('"\\|:,{}[] \n1.e-Пц😀'), max_size=8)
VALUES = (
    st.none()
    | st.booleans()
    | st.integers(-(2**63), 2**63 - 1)
    | TEXTS
    | st.lists(TEXTS)
)


def typed_members(document):
    return transform(
        members(parse(document)),
        lambda m: struct(
            m.key.alias("key"),
            text(m.value).alias("text"),
            number(m.value, "bigint").alias("int"),
        ),
    )


def test_malformed_documents_parse_to_null(spark):
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, "end"',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += [
        '{"a": 01}',
        '{"a": 1.}',
        "{1: 2}",
        '{"a": 1,}',
        '{"a": "b 12',
        '"a\nb"',
        "",
        None,
    ]
    assert evaluate_column_function(spark, parse, "string", malformed) == [None] * len(
        malformed
    )


@given(st.lists(st.dictionaries(TEXTS, VALUES), min_size=10), st.booleans())
def test_members_round_trip_serialized_objects(spark, objects, ascii_only):
    documents = [
        json.dumps(value, ensure_ascii=ascii_only, indent=1) for value in objects
    ]
    expected = [
        [
            {
                "key": k,
                "text": v if type(v) is str else None,
                "int": v if type(v) is int else None,
            }
            for k, v in value.items()
        ]
        for value in objects
    ]
    assert (
        evaluate_column_function(spark, typed_members, "string", documents) == expected
    )


def test_numbers_preserve_precision_and_must_fit_target_type(spark):
    documents = [
        "12.345",
        "-1.5e2",
        "9999999999999999.99",
        "1e16",
        "1e400",
        "1e-999999999",
    ]
    documents += ['"5"', "true"]
    decimals = evaluate_column_function(
        spark, lambda d: number(parse(d), "decimal(18,2)"), "string", documents
    )
    assert decimals[:3] == [Decimal("12.35"), -150, Decimal("9999999999999999.99")]
    assert decimals[3:] == [None, None, 0, None, None]
    integers = evaluate_column_function(
        spark, lambda d: number(parse(d), "bigint"), "string", ["-7", "7.0", "1e1"]
    )
    assert integers == [-7, None, None]


def test_double_encoded_json_is_not_parsed_recursively(spark):
    documents = [json.dumps('{"a": 1}'), json.dumps("[1]")]
    assert evaluate_column_function(
        spark, lambda d: members(parse(d)), "string", documents
    ) == [None, None]
    assert evaluate_column_function(
        spark, lambda d: array_elements(parse(d)), "string", documents
    ) == [None, None]


def test_fields_use_last_value_for_duplicate_keys(spark):
    documents = [
        '{"k": 1, "\\u006b": 2}',
        '{"k": 1, "k": null}',
        '{"K": 1}',
        '[{"k": 1}]',
    ]
    actual = evaluate_column_function(
        spark, lambda d: number(fields(parse(d), "k").k, "int"), "string", documents
    )
    assert actual == [2, None, None, None]


def test_parses_long_string_with_many_escapes(spark):
    content = 'a"\\' * 100_000
    assert evaluate_column_function(
        spark, lambda d: text(parse(d)), "string", [json.dumps(content)]
    ) == [content]
