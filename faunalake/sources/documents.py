"""Parsing and validation of API responses: listing pages and detail documents."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from faunalake.functions.addresses import id_from_url
from faunalake.functions.json_values import (
    decode_json,
    is_json_object,
    is_valid_json,
    missing_keys,
    scalar_or_null,
)
from faunalake.operators.frames import with_columns_once
from faunalake.schemas import (
    DOCUMENT_SCHEMAS,
    LISTING_PAGE_SCHEMA,
    LONG,
    RESOURCES,
    TEXT,
)

HTTP_OK = 200

# Neither row order nor response_id is chronological. The id is only a tiebreaker.
FETCH_ORDER = ("fetched_at", "response_id")


def is_successful() -> Column:
    """Return whether the status is 200. Evaluates to false, not null, if there was no response."""
    return col("status").eqNullSafe(HTTP_OK)


def document(resource: str, schema: StructType | None = None) -> Column:
    """Parse the body of a usable `resource` response, returning null for all other rows.

    A response is usable if its status is 200, its body matches the resource's schema and, for a
    move, its URL contains an id. Pass a wider `schema` to extract more fields in the same parse.
    """
    return when(
        _is_eligible(resource),
        decode_json("body", schema or DOCUMENT_SCHEMAS[resource]),
    )


def with_usable_flag(responses_df: DataFrame) -> DataFrame:
    """Add only the `usable` flag, which is cheaper than also building the documents."""
    checks = [
        _is_eligible(name) & is_valid_json("body", DOCUMENT_SCHEMAS[name])
        for name in RESOURCES
    ]
    return with_columns_once(responses_df, {"usable": reduce(or_, checks)})


def with_documents(
    responses_df: DataFrame, resources: Sequence[str] = RESOURCES, strict: bool = False
) -> DataFrame:
    """Add a parsed `document` column named after each resource, plus the `usable` flag.

    With `strict`, evaluation fails on an invalid body with status 200. It also fails on any
    unusable move response, because one missing move drops rows for many creatures.
    """
    parse = _parse_document_or_raise if strict else document
    parsed_df = with_columns_once(
        responses_df, {name: parse(name) for name in resources}
    )
    not_null_flags = array(*[col(name).isNotNull() for name in resources])
    return parsed_df.withColumn("usable", array_contains(not_null_flags, True))


def usable_documents(
    responses_df: DataFrame, resources: Sequence[str] = RESOURCES
) -> DataFrame:
    """Return parsed, usable responses for `resources`. Status and resource filters are pushed down."""
    candidates_df = responses_df.filter(
        is_successful() & col("resource").isin(*resources)
    )
    return with_documents(candidates_df, resources).filter("usable").drop("usable")


def with_rejection_reason(parsed_df: DataFrame) -> DataFrame:
    """Add `reason` and `missing_keys` columns for the unusable rows from `with_documents`."""
    resource = col("resource")
    missing = [
        when(resource == name, missing_keys("body", DOCUMENT_SCHEMAS[name]))
        for name in RESOURCES
    ]
    is_valid_move = (resource == "move") & is_valid_json(
        "body", DOCUMENT_SCHEMAS["move"]
    )
    return _with_reason(
        parsed_df,
        known=resource.isin(*RESOURCES),
        absent=coalesce(*missing),
        otherwise=when(is_valid_move, "bad_url").otherwise("wrong_type"),
    )


def clear_usable_bodies(parsed_df: DataFrame) -> DataFrame:
    """Set `body` to null for usable rows. It dominates row size and is redundant once parsed."""
    return parsed_df.withColumn("body", when(~col("usable"), col("body")))


def creature_documents(responses_df: DataFrame) -> DataFrame:
    """Flatten usable creature responses into columns, keeping duplicates."""
    stats = transform(
        "creature.stats",
        lambda entry: struct(
            entry["stat"]["name"].alias("name"), entry["base_stat"].alias("base_stat")
        ),
    )
    return usable_documents(responses_df, ["creature"]).select(
        "response_id",
        "crawl_date",
        "fetched_at",
        "creature.id",
        "creature.name",
        "creature.height",
        "creature.weight",
        col("creature.types.type.name").alias("type_names"),
        stats.alias("stats"),
    )


def creature_documents_with_id(responses_df: DataFrame) -> DataFrame:
    """Return the `creature_documents` with a non-null id, which can be tracked over time."""
    return creature_documents(responses_df).filter(col("id").isNotNull())


def with_pages(listings_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add each listing page's `results`, `next`, `previous` and `count`, plus the `usable` flag.

    With `strict`, evaluation fails on the first unusable page.
    """
    page = when(is_successful(), decode_json("body", LISTING_PAGE_SCHEMA))
    if strict:
        page = coalesce(page, _raise_unusable_error("listing page"))
    fields = {
        "results": col("page.results"),
        "next": scalar_or_null(col("page.next"), TEXT),
        "previous": scalar_or_null(col("page.previous"), TEXT),
        "count": scalar_or_null(col("page.count"), LONG),
        "usable": col("page").isNotNull(),
    }
    return (
        with_columns_once(listings_df, {"page": page}).withColumns(fields).drop("page")
    )


def usable_pages(listings_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return parsed listing pages with status 200 and a valid body, keeping duplicates."""
    return with_pages(listings_df, strict).filter("usable").drop("usable", "body")


def with_page_rejection_reason(parsed_df: DataFrame) -> DataFrame:
    """Add `reason` and `missing_keys` columns for the unusable rows from `with_pages`."""
    missing = missing_keys("body", LISTING_PAGE_SCHEMA)
    return _with_reason(
        parsed_df, known=lit(True), absent=missing, otherwise=lit("wrong_type")
    )


def rejected_pages(listings_df: DataFrame) -> DataFrame:
    """Return the distinct unusable listing pages with their `reason` and `missing_keys`."""
    rejected_df = with_page_rejection_reason(
        with_pages(listings_df).filter("NOT usable")
    )
    return rejected_df.select(*listings_df.columns, "reason", "missing_keys").distinct()


def listed_entries(listings_df: DataFrame) -> DataFrame:
    """Explode usable pages into `crawl_date, resource, name, url` rows, keeping duplicates."""
    return usable_pages(listings_df).select("crawl_date", "resource", inline("results"))


def listed_urls(entries_df: DataFrame) -> DataFrame:
    """Return the distinct `crawl_date, url` pairs of listing entries, excluding null URLs."""
    return (
        entries_df.select("crawl_date", "url").filter(col("url").isNotNull()).distinct()
    )


def _is_eligible(resource: str) -> Column:
    is_candidate = (col("resource") == resource) & is_successful()
    return (
        is_candidate & id_from_url(col("url")).isNotNull()
        if resource == "move"
        else is_candidate
    )


def _parse_document_or_raise(resource: str) -> Column:
    must_be_usable = (col("resource") == resource) & (
        lit(resource == "move") | is_successful()
    )
    return coalesce(
        document(resource),
        when(must_be_usable, _raise_unusable_error(f"{resource} response")),
    )


def _raise_unusable_error(label: str) -> Column:
    return raise_error(
        format_string(f"unusable {label} from %s (status %s)", "url", "status")
    )


def _with_reason(
    df: DataFrame, known: Column, absent: Column, otherwise: Column
) -> DataFrame:
    """Add `reason` and `missing_keys`, re-parsing the body only for unusable rows."""
    reason = (
        when(col("usable"), None)
        .when(col("status").isNull(), "no_answer")
        .when(~is_successful(), "bad_status")
        .when(~known, "unknown_resource")
        .when(~is_json_object("body"), "not_json_object")
        .when(size(absent) > 0, "missing_key")
        .otherwise(otherwise)
    )
    missing_keys_csv = when(col("reason") == "missing_key", array_join(absent, ","))
    return df.withColumn("reason", reason).withColumn("missing_keys", missing_keys_csv)
