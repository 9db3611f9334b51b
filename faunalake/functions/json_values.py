"""Strict JSON decoding with built-in expressions.

By default `from_json` is permissive: it ignores text after the first value, treats a missing key as
null, and coerces any value to a string where one is expected. These functions add the missing
validation. Typical documents are parsed once on a fast path; only ambiguous ones are parsed again.

The fallback parses a marked copy, with a space inserted after every quote that opens or closes a
string. This preserves the structure, but when values are read as text, only JSON strings start with
a space. Values of any type can therefore be read without errors and their types identified exactly.
If an object has duplicate keys, the last value is used.

The functions take the name of a string column. Expressions are built as SQL because they have
hundreds of nodes, each of which would otherwise require a JVM call.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import schema_of_variant, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from faunalake.schemas import (
    VARIANT,
    BOOLEAN,
    DOUBLE,
    LONG,
    TEXT,
    extend_schema,
    make_struct,
)

# Random keys prevent the input from closing or spoofing the wrapper object it is parsed in.
_ITEMS, _END = (f"k{secrets.token_hex(8)}" for _ in range(2))
_VALUE = f"get(frame.{_ITEMS}, 0)"
_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'damage')"""

_UP_TO_QUOTE = r'\G(?:[^"\\]++|\\.)*+"'
# Matches the start of a non-string value that was coerced to a string, given one value per line.
_NON_STRING_PATTERN = r'\n(?:\[|\{|(?:true|false|-?[0-9][-+.0-9eE]*|"-?Infinity")\n)'


def parse_object(col_name: str, schema: StructType) -> Column:
    """Parse the column as a struct, or null unless it is exactly one object matching `schema`."""
    return F.expr(
        _parse_single_object_sql(col_name, schema, _project_fields_sql(schema))
    )


def is_json_object(col_name: str) -> Column:
    """Check whether the column holds exactly one standard JSON object, regardless of its keys."""
    return F.expr(_parse_single_object_sql(col_name, StructType(), "true")).isNotNull()


def decode_json(col_name: str, schema: StructType) -> Column:
    """Decode the column into a struct of `schema`, returning null for invalid documents.

    A valid document has every top-level key, and each value has its declared type. Scalars are
    nullable but arrays are not. Missing fields inside an array are read as null. Variant fields are
    optional and not validated, and arrays or objects in them may be returned empty. Keys outside
    the schema are ignored.
    """
    fast_path = f"if({_fast_validation_sql(col_name, schema)}, {_project_fields_sql(schema)}, NULL)"
    fallback = f"if({_full_validation_sql(col_name, schema)}, {_decode_document_sql(col_name, schema)}, NULL)"
    attempts = _parse_single_object_sql(
        col_name, schema, fast_path
    ), _parse_marked_object_sql(col_name, schema, fallback)
    return F.expr(f"coalesce({', '.join(attempts)})")


def is_valid_json(col_name: str, schema: StructType) -> Column:
    """Check whether `decode_json` would succeed, without the cost of building the struct."""
    fast_path = _parse_single_object_sql(
        col_name, schema, _fast_validation_sql(col_name, schema)
    )
    fallback = _parse_marked_object_sql(
        col_name, schema, _full_validation_sql(col_name, schema)
    )
    return F.expr(f"{fast_path} IS TRUE OR {fallback} IS TRUE")


def parse_permissive(col_name: str, schema: StructType) -> Column:
    """Parse any single JSON object into a struct of `schema`, returning null for other input.

    Missing fields and type mismatches are read as null at any depth.
    """
    return F.expr(
        _parse_marked_object_sql(
            col_name, schema, _decode_document_sql(col_name, schema)
        )
    )


def missing_keys(col_name: str, schema: StructType) -> Column:
    """Return the sorted required keys of `schema` that are missing from a JSON object."""
    return F.expr(_missing_keys_sql(col_name, schema))


def key_types(col_name: str) -> Column:
    """Map each top-level key to its JSON type, or return null if the input is not an object."""
    keys = f"map_keys({_VALUE})"
    deduped_entries = f"""if(size(array_distinct({keys})) = size({_VALUE}), map_entries({_VALUE}),
        filter(map_entries({_VALUE}), (e, i) ->
            array_position(reverse({keys}), e.key) = size({_VALUE}) - i))"""
    type_map = f"map_from_entries(transform({deduped_entries}, e -> (substr(e.key, 2), {_json_type_sql('e.value')})))"
    return F.expr(
        _parse_with_sentinel_sql(
            _mark_strings_sql(col_name), MapType(TEXT, TEXT), type_map
        )
    )


def matches_type(value: Column, data_type: DataType) -> Column:
    """Check whether a variant is a JSON null or has `data_type`, which must be string or long."""
    return schema_of_variant(value).isin("VOID", data_type.simpleString().upper())


def scalar_or_null(value: Column, data_type: DataType) -> Column:
    """Return a variant's scalar value if it has `data_type`, otherwise null."""
    return when(matches_type(value, data_type), value.try_cast(data_type))


def _parse_single_object_sql(col_name: str, schema: StructType, result_sql: str) -> str:
    return _parse_with_sentinel_sql(f"`{col_name}`", schema, result_sql)


def _parse_marked_object_sql(col_name: str, schema: StructType, result_sql: str) -> str:
    return _parse_with_sentinel_sql(
        _mark_strings_sql(col_name), _to_marked_schema(schema), result_sql
    )


def _parse_with_sentinel_sql(
    source_sql: str, data_type: StructType | MapType, result_sql: str
) -> str:
    """Build SQL that evaluates `result_sql` if the input is exactly one object, otherwise null.

    The input is parsed as the first of two array elements. The sentinel appears as the second and
    last element only if the object is not truncated and has no trailing content. `result_sql`
    accesses the object as `_VALUE`. Binding it in a lambda ensures it is parsed only once.
    """
    element_type = (
        extend_schema(data_type, **{_END: LONG})
        if isinstance(data_type, StructType)
        else data_type
    )
    wrapper_schema = _quote_literal(
        make_struct(**{_ITEMS: ArrayType(element_type)}, damage=TEXT).json()
    )
    wrapped_json = f"""concat('{{"{_ITEMS}":[', {source_sql}, ',{{"{_END}":1}}]}}')"""
    return f"""transform(array(from_json({wrapped_json}, {wrapper_schema}, {_OPTIONS})), frame -> CASE
        WHEN frame.damage IS NULL AND size(frame.{_ITEMS}) = 2
            AND {_VALUE} IS NOT NULL AND get(frame.{_ITEMS}, 1).{_END} IS NOT NULL
        THEN {result_sql} END)[0]"""


def _project_fields_sql(schema: StructType) -> str:
    fields = [f"'{name}', {_VALUE}.`{name}`" for name in schema.names]
    return f"named_struct({', '.join(fields)})"


def _fast_validation_sql(col_name: str, schema: StructType) -> str:
    """Build the checks that typed parsing omits. Keys are listed only to tell null from missing.

    A string that looks like another JSON type may have been coerced, so it needs full validation.
    """
    string_arrays = ", ".join(["array()", *_string_arrays_sql(_VALUE, schema)])
    required_fields = [field for field in schema if field.dataType != VARIANT]
    array_fields = [
        field for field in required_fields if isinstance(field.dataType, ArrayType)
    ]

    def all_not_null_sql(fields: list[StructField]) -> str:
        return " AND ".join(
            ["true", *[f"{_VALUE}.`{field.name}` IS NOT NULL" for field in fields]]
        )

    return rf"""{all_not_null_sql(array_fields)}
        AND ({all_not_null_sql(required_fields)} OR size({_missing_keys_sql(col_name, schema)}) = 0)
        AND concat_ws('\n', '', {string_arrays}, '') NOT RLIKE r'{_NON_STRING_PATTERN}'"""


def _missing_keys_sql(col_name: str, schema: StructType) -> str:
    required_keys = sorted(
        _quote_literal(field.name) for field in schema if field.dataType != VARIANT
    )
    return f"array_except(array({', '.join(required_keys)}), json_object_keys(`{col_name}`))"


def _string_arrays_sql(
    path: str, data_type: DataType, in_list: bool = False
) -> list[str]:
    """Build one SQL array per string field under `path`. Nested arrays are not supported."""
    if isinstance(data_type, ArrayType):
        return _string_arrays_sql(path, data_type.elementType, in_list=True)
    if isinstance(data_type, StructType):
        nested = [
            _string_arrays_sql(f"{path}.`{field.name}`", field.dataType, in_list)
            for field in data_type
        ]
        return [expr for field_exprs in nested for expr in field_exprs]
    return [path if in_list else f"array({path})"] if data_type == TEXT else []


def _mark_strings_sql(col_name: str) -> str:
    return f"regexp_replace(`{col_name}`, r'{_UP_TO_QUOTE}', '$0 ')"


def _to_marked_schema(schema: StructType) -> StructType:
    return make_struct(**{f" {name}": TEXT for name in schema.names})


def _json_type_sql(value: str) -> str:
    return f"""CASE coalesce(left({value}, 1), '')
        WHEN '' THEN 'null' WHEN ' ' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def _full_validation_sql(col_name: str, schema: StructType) -> str:
    return f"size({_missing_keys_sql(col_name, schema)}) = 0 AND {_field_checks_sql(_VALUE, schema, 0)}"


def _decode_document_sql(col_name: str, schema: StructType) -> str:
    def decode_field_sql(field: StructField) -> str:
        value = _decode_value_sql(_get_field_sql(_VALUE, field), field.dataType, 0)
        if field.dataType != VARIANT:
            return value
        has_key = f"array_contains(json_object_keys(`{col_name}`), {_quote_literal(field.name)})"
        return f"coalesce({value}, if({has_key}, parse_json('null'), NULL))"

    return _named_struct_sql(schema, decode_field_sql)


def _type_check_sql(value: str, data_type: DataType, depth: int) -> str:
    """Build SQL that checks a marked value against `data_type`. Null is valid except for arrays."""
    lambda_var = f"v{depth}"
    if isinstance(data_type, ArrayType):
        element_check = _type_check_sql(lambda_var, data_type.elementType, depth + 1)
        return f"(forall({_parse_array_sql(value)}, {lambda_var} -> {element_check}) IS TRUE)"
    if isinstance(data_type, StructType):
        field_checks = _field_checks_sql(lambda_var, data_type, depth + 1)
        return f"({value} IS NULL OR {_bind_object_sql(value, data_type, lambda_var, field_checks)} IS TRUE)"
    return (
        f"({value} IS NULL OR {_decode_value_sql(value, data_type, depth)} IS NOT NULL)"
    )


def _field_checks_sql(struct_sql: str, schema: StructType, depth: int) -> str:
    typed_fields = [field for field in schema if field.dataType != VARIANT]
    return " AND ".join(
        [
            "true",
            *[
                _type_check_sql(_get_field_sql(struct_sql, f), f.dataType, depth)
                for f in typed_fields
            ],
        ]
    )


def _decode_value_sql(value: str, data_type: DataType, depth: int) -> str:
    """Build SQL that decodes a marked value as `data_type`, or null on a type mismatch."""
    lambda_var = f"v{depth}"
    if isinstance(data_type, ArrayType):
        element_sql = _decode_value_sql(lambda_var, data_type.elementType, depth + 1)
        return f"transform({_parse_array_sql(value)}, {lambda_var} -> {element_sql})"
    if isinstance(data_type, StructType):
        struct_sql = _named_struct_sql(
            data_type,
            lambda field: _decode_value_sql(
                _get_field_sql(lambda_var, field), field.dataType, depth + 1
            ),
        )
        return _bind_object_sql(value, data_type, lambda_var, struct_sql)
    scalars = {
        TEXT: f"if({value} LIKE ' %', substr({value}, 2), NULL)",
        BOOLEAN: f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END",
        LONG: f"if({value} RLIKE '^-?[0-9]+$', try_cast({value} AS BIGINT), NULL)",
        DOUBLE: f"""if({value} RLIKE '^[-0-9"]', try_cast(btrim({value}, '"') AS DOUBLE), NULL)""",
    }
    if data_type != VARIANT:
        return scalars[data_type]
    empty_container = f"parse_json(CASE left({value}, 1) WHEN '[' THEN '[]' WHEN '{{' THEN '{{}}' END)"
    variants = [f"CAST({scalar} AS VARIANT)" for scalar in scalars.values()]
    return f"coalesce({', '.join(variants)}, {empty_container})"


def _parse_array_sql(value: str) -> str:
    return f"from_json(if({value} LIKE '[%', {value}, NULL), 'array<string>')"


def _bind_object_sql(
    value: str, schema: StructType, lambda_var: str, result_sql: str
) -> str:
    struct_sql = (
        f"from_json({value}, {_quote_literal(_to_marked_schema(schema).json())})"
    )
    return f"if({value} LIKE '{{%', transform(array({struct_sql}), {lambda_var} -> {result_sql})[0], NULL)"


def _get_field_sql(struct_sql: str, field: StructField) -> str:
    return f"{struct_sql}.` {field.name.replace('`', '``')}`"


def _named_struct_sql(
    schema: StructType, field_to_sql: Callable[[StructField], str]
) -> str:
    return f"named_struct({', '.join(f'{_quote_literal(f.name)}, {field_to_sql(f)}' for f in schema)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
