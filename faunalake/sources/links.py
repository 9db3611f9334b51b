"""Link extraction from JSON documents."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    regexp_extract_all,
    to_json,
    try_parse_json,
    when,
)

from faunalake.operators.frames import with_columns_once
from faunalake.operators.kernels import register_module_by_value

_LINK_PATTERN = r'[{,]"url":("(?:[^"\\]++|\\.)++")'


def with_links(documents_df: DataFrame) -> DataFrame:
    """Replace the JSON `body` with `links`, the distinct non-empty strings under any `url` key.

    Round-tripping through VARIANT normalizes the JSON so that a regex can extract the links. Only
    documents with duplicate keys, which VARIANT rejects, fall back to a Python UDF.
    """
    matches = regexp_extract_all(to_json(try_parse_json("body")), lit(_LINK_PATTERN), 1)
    links_json = concat(lit("["), array_join(matches, ","), lit("]"))
    links_df = with_columns_once(
        documents_df, {"links": from_json(links_json, "array<string>")}
    )
    unparsed_body = when(col("links").isNull(), col("body"))
    fallback_links = arrow_udf(_extract_links_batch, "array<string>")(unparsed_body)
    return links_df.withColumn(
        "links", array_distinct(coalesce("links", fallback_links))
    ).drop("body")


def _extract_links_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [body and _extract_links(body) for body in bodies.to_pylist()],
        pa.list_(pa.string()),
    )


def _extract_links(body: str) -> list[bytes]:
    links, stack = [], [json.loads(body)]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            if isinstance(link := value.get("url"), str) and link:
                links.append(link.encode(errors="replace"))
            stack += value.values()
        elif isinstance(value, list):
            stack += value
    return links


register_module_by_value(__name__)
