"""Parse JSON mapping files that map another service's endpoints and fields to tables.

    {"endpoint_position": 4,
     "endpoints": {"<path>": <entries per listing page>},
     "listing": {"entries": "results", "name": "name", "url": "url", "next": "next"},
     "tables": {"<table>": {"endpoint": "<path>", "rows": "<array path>", "keep_empty": false,
                            "columns": {"<column>": {"type": "<type>", "from": "<source>"}}}}}

Only `endpoints`, `tables`, `endpoint`, `columns` and `type` are required; the values shown are the
defaults. `endpoint_position` is the zero-based index of the endpoint in a URL split on slashes.
Nested keys use dot notation. A table has one row per element of `rows`, or one per document if
`rows` is omitted. With `keep_empty`, a null or empty array also produces one row.

A column's type is string, integer, number or boolean. Its source is `body.<keys>`, `item` or
`item.<keys>` for the array element, `url`, `url_id` or `listed_name`. A column without a source
is null.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from pyspark.sql.types import ArrayType, DataType, StructType

from faunalake.errors import MappingError
from faunalake.schemas import BOOLEAN, DOUBLE, LONG, TEXT, make_struct

_TYPES = {"string": TEXT, "integer": LONG, "number": DOUBLE, "boolean": BOOLEAN}
_REQUEST_ORIGINS = {"url": TEXT, "url_id": LONG, "listed_name": TEXT}
_LISTING_DEFAULTS = {"entries": "results", "name": "name", "url": "url", "next": "next"}
_ARRAY_WILDCARD = None  # Path segment that selects the elements of an array.


class MappedColumn(NamedTuple):
    """A column's name, data type and source path (the source root, followed by nested keys)."""

    name: str
    kind: DataType
    path: list[str]


class MappedTable(NamedTuple):
    """Specification for flattening one endpoint's documents into rows."""

    endpoint: str
    rows: list[str]
    keep_empty: bool
    columns: list[MappedColumn]


@dataclass(frozen=True)
class ServiceMapping:
    """A validated mapping, with the schemas of its listing pages and documents."""

    endpoint_position: int
    limits: Mapping[str, int]
    listing: Mapping[str, list[str]]
    tables: Mapping[str, MappedTable]
    page: StructType
    documents: Mapping[str, StructType]


def read_mapping(file: str | Path) -> ServiceMapping:
    """Read a mapping from a local file, raising `MappingError` if it is invalid."""
    try:
        spec = json.loads(Path(file).read_text(encoding="utf-8"))
    except ValueError as error:
        raise MappingError(f"{file} is not JSON: {error}") from error
    defaults = {"endpoint_position": 4, "listing": {}}
    spec = _validate_settings(
        spec, "the mapping", {"endpoints": dict, "tables": dict}, defaults
    )
    limits = spec["endpoints"]
    _require(
        all(type(n) is int and n > 0 for n in limits.values()),
        "limits must be positive",
    )
    _require(spec["endpoint_position"] >= 0, "endpoint_position must not be negative")
    listing = _validate_settings(spec["listing"], "listing", {}, _LISTING_DEFAULTS)
    listing = {field: _split_path(path) for field, path in listing.items()}
    page_schema = StructType()
    for field in ("name", "url"):
        page_schema = _with_path(
            page_schema, [*listing["entries"], _ARRAY_WILDCARD, *listing[field]], TEXT
        )

    tables = {
        name: _table(name, table) for name, table in _named(spec["tables"], "table")
    }
    doc_schemas = {}
    for name, table in tables.items():
        _require(
            table.endpoint in limits,
            f"the endpoint of {name} is not among the endpoints",
        )
        doc_schemas[table.endpoint] = _widen_schema(
            doc_schemas.get(table.endpoint, StructType()), table
        )
    for table in tables.values():
        if table.rows:
            doc_schemas[table.endpoint] = _with_path(
                doc_schemas[table.endpoint], [*table.rows, _ARRAY_WILDCARD]
            )
    return ServiceMapping(
        spec["endpoint_position"], limits, listing, tables, page_schema, doc_schemas
    )


def _table(name: str, spec) -> MappedTable:
    defaults = {"rows": "", "keep_empty": False}
    spec = _validate_settings(spec, name, {"endpoint": str, "columns": dict}, defaults)
    rows_path = _split_path(spec["rows"]) if spec["rows"] else []
    columns = []
    for col_name, col_spec in _named(spec["columns"], "column"):
        col_spec = _validate_settings(
            col_spec, f"{name}.{col_name}", {"type": str}, {"from": ""}
        )
        dtype = _TYPES.get(col_spec["type"])
        path = _split_path(col_spec["from"]) if col_spec["from"] else []
        _require(dtype is not None, f"{name}.{col_name} has an unknown type")
        in_document = (
            path[:1] == ["body"] and path[1:] or path[:1] == ["item"] and rows_path
        )
        is_valid_source = (
            not path or in_document or _REQUEST_ORIGINS.get(col_spec["from"]) == dtype
        )
        _require(
            is_valid_source, f"{name}.{col_name} cannot come from {col_spec['from']}"
        )
        columns.append(MappedColumn(col_name, dtype, path))
    return MappedTable(spec["endpoint"], rows_path, spec["keep_empty"], columns)


def _widen_schema(schema: StructType, table: MappedTable) -> StructType:
    path_prefixes = {"body": [], "item": [*table.rows, _ARRAY_WILDCARD]}
    for _, dtype, path in table.columns:
        if path and path[0] in path_prefixes:
            schema = _with_path(schema, path_prefixes[path[0]] + path[1:], dtype)
    return schema


def _with_path(
    dtype: DataType | None, path: Sequence, leaf_type: DataType | None = None
) -> DataType:
    """Extend `dtype` with a `leaf_type` value at `path`. If `leaf_type` is None, allow any type."""
    conflict_msg = "one key is mapped as two different kinds of value"
    if not path:
        _require(None in (dtype, leaf_type) or dtype == leaf_type, conflict_msg)
        return dtype or leaf_type or TEXT
    segment, *rest = path
    _require(
        dtype is None
        or isinstance(dtype, ArrayType if segment is _ARRAY_WILDCARD else StructType),
        conflict_msg,
    )
    if segment is _ARRAY_WILDCARD:
        return ArrayType(_with_path(dtype and dtype.elementType, rest, leaf_type))
    fields = {field.name: field.dataType for field in dtype or ()}
    return make_struct(
        **fields | {segment: _with_path(fields.get(segment), rest, leaf_type)}
    )


def _validate_settings(
    spec, label: str, required: dict[str, type], defaults: dict
) -> dict:
    _require(isinstance(spec, dict), f"{label} must be an object")
    types = required | {key: type(default) for key, default in defaults.items()}
    settings = defaults | spec
    _require(
        settings.keys() == types.keys(),
        f"{label} needs {[*required]}, may have {[*defaults]}",
    )
    for key, value in settings.items():
        _require(
            type(value) is types[key],
            f"{key} of {label} must be a {types[key].__name__}",
        )
    return settings


def _named(specs: dict, label: str) -> list[tuple]:
    valid_names = {
        name.lower() for name in specs if re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
    }
    _require(
        0 < len(specs) == len(valid_names),
        f"give one or more {label}s plain, distinct names",
    )
    return list(specs.items())


def _split_path(path: str) -> list[str]:
    _require(all(path.split(".")), f"{path!r} has an empty key")
    return path.split(".")


def _require(condition, message: str) -> None:
    if not condition:
        raise MappingError(message)
