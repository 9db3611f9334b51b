"""Strict JSON decoding matches Python's parser combined with a reference schema validator."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct
from pyspark.sql.types import ArrayType, StructType

from faunalake.functions.addresses import (
    folder_of_path,
    id_from_url,
    table_name_from_path,
)
from faunalake.functions.json_values import (
    decode_json,
    is_json_object,
    is_valid_json,
    key_types,
    missing_keys,
    parse_permissive,
    scalar_or_null,
)
from faunalake.operators.frames import create_small_df
from faunalake.schemas import (
    BOOLEAN,
    DOCUMENT_SCHEMAS,
    DOUBLE,
    LISTING_PAGE_SCHEMA,
    LONG,
    TEXT,
    make_struct,
)

# Synthetic, deliberately malformed response bodies.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[{}]",
    "{",
    "{}x",
    "{}{}",
    "{},{}",
    "{}]}",
    '{},{"__end_of_text":1}]} junk',
    '{}],"items":[{}',
    '{"a": "unclosed}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": "\t"}',
    '{"a": {"b": "\\q"}}',
    '{"a": 1} // note',
    "﻿{}",
]


def evaluate(spark, texts, column):
    df = create_small_df(spark, [(text,) for text in texts], make_struct(text=TEXT))
    return df.select(column).toArrow().column(0).to_pylist()


def conform_to_type(data_type, value):
    """Conform `value` to `data_type`, dropping extra fields. Raise on a type mismatch."""
    if isinstance(data_type, ArrayType):
        assert isinstance(value, list)
        return [conform_to_type(data_type.elementType, element) for element in value]
    if value is None:
        return None
    if isinstance(data_type, StructType):
        assert isinstance(value, dict)
        return {
            field.name: conform_to_type(field.dataType, value.get(field.name))
            for field in data_type
        }
    assert type(value) in {TEXT: [str], LONG: [int], DOUBLE: [int, float]}[data_type]
    assert data_type != LONG or -(2**63) <= value < 2**63
    return float(value) if data_type == DOUBLE else value


def expected_document(schema, body):
    try:
        assert set(schema.names) <= set(body)
        return conform_to_type(schema, body)
    except AssertionError:
        return None


AMBIGUOUS_STRINGS = [
    "12",
    "-1.5e3",
    "true",
    "[1]",
    "{}",
    "a\n7\n",
    ' "',
    "\\",
    '\\"',
    "",
]
STRINGS = st.text(max_size=4) | st.sampled_from(AMBIGUOUS_STRINGS)
SCALARS = {TEXT: STRINGS, LONG: st.integers(-(2**63), 2**63), DOUBLE: st.floats(0, 100)}
ANY_JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | STRINGS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("name"), children),
    max_leaves=3,
)


def mostly_valid_values(data_type):
    """Return a strategy for `data_type` that occasionally injects arbitrary JSON at any depth."""
    if isinstance(data_type, ArrayType):
        typed_values = st.lists(mostly_valid_values(data_type.elementType), max_size=2)
    elif isinstance(data_type, StructType):
        typed_values = objects_for_schema(data_type)
    else:
        typed_values = SCALARS[data_type]
    return st.integers(0, 11).flatmap(lambda n: ANY_JSON if n == 7 else typed_values)


def objects_for_schema(schema):
    complete_objects = st.fixed_dictionaries(
        {field.name: mostly_valid_values(field.dataType) for field in schema}
    )
    keys_to_drop = st.sampled_from([None] * 20 + schema.names)
    return st.builds(
        lambda body, key: {k: v for k, v in body.items() if k != key},
        complete_objects,
        keys_to_drop,
    )


@pytest.mark.parametrize("resource", ["creature", "move"])
@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_decoding_matches_reference_validator(spark, resource, data):
    schema = DOCUMENT_SCHEMAS[resource]
    bodies = data.draw(st.lists(objects_for_schema(schema), min_size=25, max_size=25))
    expected = [expected_document(schema, body) for body in bodies]
    texts = list(map(json.dumps, bodies))
    key = data.draw(st.sampled_from(schema.names))
    overridden = json.dumps(data.draw(ANY_JSON))
    with_duplicate_keys = [
        text.replace(f'"{key}": ', f'"{key}": {overridden}, "{key}": ')
        for text in texts
    ]
    with_trailing_data = [
        text + data.draw(st.sampled_from([",{}]}", '],"a":[{}', "}"])) for text in texts
    ]
    decoded = decode_json("text", schema)
    is_valid = is_valid_json("text", schema)
    result_col = struct(decoded.alias("a"), is_valid.alias("b"))
    assert evaluate(
        spark, texts + with_duplicate_keys + with_trailing_data, result_col
    ) == [
        {"a": document, "b": document is not None}
        for document in expected * 2 + [None] * 25
    ]


def test_accepts_only_a_single_well_formed_json_object(spark):
    assert not any(evaluate(spark, INVALID_JSON_OBJECTS, is_json_object("text")))
    assert not any(evaluate(spark, INVALID_JSON_OBJECTS, key_types("text").isNotNull()))
    assert all(
        evaluate(spark, ["{}", ' \n{"a": 1, "a": [{}]}\t'], is_json_object("text"))
    )


def test_missing_keys_allows_nulls_but_requires_exact_top_level_names(spark):
    bodies = [
        '{"name": null, "accuracy": null}',
        '{"Name": "x", "extra": {"accuracy": 1}}',
    ]
    assert evaluate(spark, bodies, missing_keys("text", DOCUMENT_SCHEMAS["move"])) == [
        ["learned_by_creature"],
        ["accuracy", "learned_by_creature", "name"],
    ]


def test_numbers_are_not_coerced_to_strings_or_integers(spark):
    schema = make_struct(n=LONG, s=TEXT)
    values = [
        ("1.0", '"a"'),
        ("1e2", '"a"'),
        ("1", "1e999"),
        ("1", "1"),
        ("-0", '"\\u0031"'),
    ]
    bodies = [f'{{"n": {n}, "s": {s}}}' for n, s in values]
    assert evaluate(spark, bodies, decode_json("text", schema)) == [None] * 4 + [
        {"n": 0, "s": "1"}
    ]


@pytest.mark.parametrize("nested", ['{"x": 1}', '{"x": 1, "x": 2}'])
def test_key_types_returns_top_level_json_types(spark, nested):
    body = f'{{"a": "x", "b": 1.5, "c": false, "d": [], "e": [null], "f": {nested}, "g": null}}'
    expected_types = ["string", "number", "boolean", "array", "array", "object", "null"]
    assert evaluate(spark, [body], key_types("text")) == [
        list(zip("abcdefg", expected_types))
    ]


def test_key_types_handles_duplicate_keys(spark):
    body = '{"k":1, "a":"123", "b":"true", "c":"[x", "d":{"x":1, "x":2}, "e":1e999, "k":"s"}'
    expected_types = ["string", "string", "string", "object", "number", "string"]
    assert evaluate(spark, [body], key_types("text")) == [
        list(zip("abcdek", expected_types))
    ]


def test_optional_and_extra_keys_do_not_invalidate_listing_page(spark):
    extras = ['"next": {"a": 1, "a": 2}', '"count": [{"a": 1, "a": 2}], "next": "7"']
    bodies = [f'{{"results": [], "__end_of_text": "x", {extra}}}' for extra in extras]
    page = decode_json("text", LISTING_PAGE_SCHEMA)
    assert evaluate(spark, bodies, page["results"]) == [[], []]
    assert evaluate(spark, bodies, scalar_or_null(page["next"], TEXT)) == [None, "7"]


def test_permissive_parsing_nulls_only_type_mismatches(spark):
    schema = make_struct(
        **{"it's`": BOOLEAN, "a": ArrayType(make_struct(n=LONG, s=TEXT))}
    )
    bodies = [
        """{"it's`":true, "a":[{"n":"1", "s":" \\u0022 x"}, 5, {"n":1.0, "s":1}, {"n":-2}]}""",
        """{"it's`": "true", "a": "[]"}""",
        "[]",
    ]
    elements = [
        {"n": None, "s": ' " x'},
        None,
        {"n": None, "s": None},
        {"n": -2, "s": None},
    ]
    expected = [{"it's`": True, "a": elements}, {"it's`": None, "a": None}, None]
    assert evaluate(spark, bodies, parse_permissive("text", schema)) == expected


def test_id_from_url(spark):
    ids = {
        "/move/7/": 7,
        "/move/007/?slice=2": 7,
        "7/": 7,
        f"/{'9' * 18}/": 10**18 - 1,
        **dict.fromkeys(
            ["/move/7", "/7//", "/-7/", "/٧/", "/7\n/", f"/{'1' * 19}/", "", None]
        ),
    }
    assert evaluate(spark, ids, id_from_url(col("text"))) == list(ids.values())


def test_extracts_folder_and_table_name_from_object_path(spark):
    parts_by_path = {
        "a.b/x.snappy.parquet": ["a.b", "x"],
        "a/b/": ["a/b", ""],
        "a/.x.crc": ["a", ""],
        "X y": ["", "X y"],
    }
    result_col = array(folder_of_path(col("text")), table_name_from_path(col("text")))
    assert evaluate(spark, parts_by_path, result_col) == list(parts_by_path.values())
