"""Crawl audit reports: request failures, coverage gaps and API schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline,
    lit,
    map_entries,
    max_by,
    struct,
    when,
)

from faunalake.functions.addresses import id_from_url
from faunalake.functions.json_values import matches_type, key_types
from faunalake.functions.values import bind
from faunalake.operators.frames import last_per_key, union_all, with_columns_once
from faunalake.operators.ranking import exact_percentiles
from faunalake.operators.walks import walk_links
from faunalake.schemas import (
    VARIANT,
    DOCUMENT_SCHEMAS,
    LISTINGS,
    LONG,
    RESPONSES,
    TEXT,
    extend_schema,
)
from faunalake.scratch import materialize
from faunalake.sources.documents import (
    document,
    listed_entries,
    is_successful,
    usable_pages,
    with_usable_flag,
)
from faunalake.sources.tables import read_table


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request outcome counts and exact latency percentiles per crawl and resource."""
    responses = read_table(spark, data_dir, RESPONSES)
    group_cols = ["crawl_date", "resource"]
    has_status = col("status").isNotNull()
    outcome_counts = (
        with_usable_flag(responses)
        .select("response_id", *group_cols, "url", "status", "usable")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_requests"),
            count_distinct("url").alias("n_urls"),
            count_if(~has_status).alias("n_no_answer"),
            count_if(has_status & ~is_successful()).alias("n_http_errors"),
            count_if("usable").alias("n_usable"),
            count_if(is_successful() & ~col("usable")).alias("n_rejected"),
        )
    )
    latencies = responses.select("response_id", *group_cols, "elapsed_ms").distinct()
    percentiles = exact_percentiles(
        latencies, group_cols, "elapsed_ms", {"median_ms": 50, "p95_ms": 95}
    )
    return outcome_counts.join(percentiles.drop("n_values"), group_cols, "left")


def crawl_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed URLs with no usable document, and fetched but unlisted URLs, in each crawl."""
    key_cols = ["crawl_date", "url"]
    entries = listed_entries(read_table(spark, data_dir, LISTINGS)).filter(
        col("url").isNotNull()
    )
    responses = with_usable_flag(read_table(spark, data_dir, RESPONSES))
    url_records = union_all(
        [
            entries.select(*key_cols),
            responses.select(*key_cols, "response_id", "usable"),
        ]
    )
    url_stats = (
        url_records.distinct()
        .groupBy(*key_cols)
        .agg(
            bool_or(col("response_id").isNull()).alias("listed"),
            count("response_id").alias("n_responses"),
            count_if("usable").alias("n_usable"),
        )
    )
    gap = (
        when(~col("listed"), "not_listed")
        .when(col("n_responses") == 0, "never_requested")
        .when(col("n_usable") == 0, "no_usable_response")
    )
    return url_stats.select(*key_cols, gap.alias("gap"), "n_responses").filter(
        col("gap").isNotNull()
    )


def listing_detail_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usable documents whose name or id does not match the listing entry's name or URL."""
    field_types = {"name": TEXT, "id": LONG}

    def extract_fields(resource: str) -> Column:
        """Extract the body's name and id. Fields not required by the schema may have any type."""
        schema = DOCUMENT_SCHEMAS[resource]
        optional = {key: VARIANT for key in field_types if key not in schema.names}

        def extract_field(body: Column, key: str) -> Column:
            is_comparable = (
                matches_type(body[key], field_types[key])
                if key in optional
                else body.isNotNull()
            )
            value = body[key].cast(TEXT).alias("body_value")
            return when(is_comparable, struct(lit(key).alias("field_name"), value))

        decoded = document(resource, extend_schema(schema, **optional))
        return bind(
            decoded,
            lambda body: array(*[extract_field(body, key) for key in field_types]),
        )

    url_id = id_from_url(col("url")).cast(TEXT)
    listed_value = when(col("field_name") == "name", col("name")).otherwise(url_id)
    return (
        read_table(spark, data_dir, RESPONSES)
        .filter(is_successful())
        .select(
            "*", inline(array_compact(concat(*map(extract_fields, DOCUMENT_SCHEMAS))))
        )
        .filter(~listed_value.eqNullSafe(col("body_value")))
        .select(
            "response_id",
            "field_name",
            "resource",
            listed_value.alias("listed_value"),
            "body_value",
        )
        .distinct()
    )


def document_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's top-level JSON keys and value types, and when each was first seen.

    Documents are aggregated by schema first, so only a few distinct schemas are exploded into keys.
    """
    group_cols = ["crawl_date", "resource"]
    successful_responses = read_table(spark, data_dir, RESPONSES).filter(
        is_successful()
    )
    schema_counts = (
        with_columns_once(
            successful_responses, {"shape": map_entries(key_types("body"))}
        )
        .filter(col("shape").isNotNull())
        .groupBy(*group_cols, "shape")
        .agg(count_distinct("response_id").alias("n"))
    )
    # Append a null sentinel key to every schema; its count is the group's total document count.
    key_counts = materialize(
        schema_counts.select(
            *group_cols, "n", inline(array_append(array_distinct("shape"), None))
        )
        .groupBy(
            *group_cols, col("key").alias("json_key"), col("value").alias("value_kind")
        )
        .agg(F.sum("n").alias("n_documents"))
    )
    is_total = col("json_key").isNull()
    totals = key_counts.filter(is_total).select(
        *group_cols, col("n_documents").alias("n_all")
    )
    key_window = Window.partitionBy("resource", "json_key", "value_kind")
    return (
        key_counts.filter(~is_total)
        .join(totals, group_cols)
        .select(
            *key_counts.columns,
            (col("n_documents") / col("n_all")).alias("share"),
            F.min("crawl_date").over(key_window).alias("first_seen"),
        )
    )


def follow_listing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's pagination links and compare the entries found with the reported count.

    `ending` is 'end' if the last page has no next link, 'loop' if it links to a visited page and
    'broken' if it links to a page missing from the crawl.
    """
    order_cols = ["fetched_at", "listing_id"]
    page_versions = usable_pages(read_table(spark, data_dir, LISTINGS)).select(
        "crawl_date",
        "url",
        *order_cols,
        "next",
        "previous",
        "count",
        col("results.url").alias("urls"),
    )
    latest_pages = last_per_key(page_versions, ["crawl_date", "url"], order_cols)
    pages = materialize(latest_pages.withColumnRenamed("listing_id", "node"))
    targets = pages.select(
        "crawl_date", col("url").alias("next"), col("node").alias("target")
    )
    links = pages.join(targets, ["crawl_date", "next"]).select("node", "target")
    first_pages = pages.filter(col("previous").isNull())
    visited_pages = walk_links(links, first_pages)

    stop_reason = (
        when(col("next").isNull(), "end")
        .when(col("target").isNull(), "broken")
        .otherwise("loop")
    )
    last_pages = (
        visited_pages.groupBy("origin")
        .agg(count("*").alias("n_pages"), max_by("node", "step").alias("node"))
        .join(pages, "node")
        .join(links, "node", "left")
        .select(
            "origin",
            col("url").alias("last_url"),
            stop_reason.alias("ending"),
            "n_pages",
        )
    )
    entry_counts = (
        visited_pages.join(pages, "node")
        .select("origin", explode_outer("urls").alias("entry"))
        .groupBy("origin")
        .agg(count_distinct("entry").alias("n_entries"))
    )
    chains = (
        first_pages.withColumnRenamed("node", "origin")
        .join(last_pages, "origin")
        .join(entry_counts, "origin")
    )
    return chains.select(
        "crawl_date",
        col("url").alias("first_url"),
        "last_url",
        "ending",
        "n_pages",
        "n_entries",
        col("count").alias("announced"),
    )
