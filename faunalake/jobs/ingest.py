"""Ingest API data into the five flat lake tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faunalake.errors import CrawlError
from faunalake.operators.frames import union_with_label
from faunalake.plans.extraction import flatten
from faunalake.schemas import (
    BASE_STATS,
    GENERATIONS,
    HABITATS,
    INFO,
    MOVES,
    NAME_COLUMNS,
    RESOURCES,
    TEXT,
    WAREHOUSE_TABLES,
    make_struct,
)
from faunalake.scratch import new_scratch_path
from faunalake.session import run_concurrently
from faunalake.sources.api import REQUEST_KEY, Api
from faunalake.sources.documents import (
    listed_entries,
    listed_urls,
    rejected_pages,
    with_documents,
    with_rejection_reason,
    clear_usable_bodies,
)
from faunalake.sources.lake import Lake
from faunalake.sources.replay import ReplayedApi
from faunalake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_LABEL_COLUMNS = {
    INFO: "types",
    GENERATIONS: "generation_name",
    MOVES: "move_name",
    HABITATS: "habitat",
    BASE_STATS: "base_stat_name",
}


def ingest(spark: SparkSession, api: Api, lake_root: str, strict: bool = False) -> Lake:
    """Crawl an API and overwrite the five lake tables with its flattened documents.

    Each listed URL is fetched and decoded once for all tables. Pages and decoded responses are
    written to `crawl/`, and unusable ones to `quarantine/` with their reason and raw body. The
    `summarize_quarantine` counts are logged as a warning. Any table swap left unfinished by an
    earlier run is completed.

    With `strict`, no table is written after a failed listing, exhausted retries, an invalid body or
    an unusable move. Other documents for which the API returns an error status are skipped.
    """
    lake = Lake(spark, lake_root)
    lake.finish_swaps()

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return VersionedTable(spark, f"{lake.root}/{name}").replace(df)

    pages = write_table("crawl/pages", api.listing_pages())
    entries = write_table("crawl/entries", listed_entries(pages).distinct())
    responses = entries.join(api.fetch(listed_urls(entries)), list(REQUEST_KEY))
    decoded = write_table(
        "crawl/answers", clear_usable_bodies(with_documents(responses))
    )

    def write_quarantine() -> None:
        quarantine = write_table(
            "quarantine", _build_quarantine(pages, entries, decoded)
        )
        if summary := sorted(summarize_quarantine(lake).collect()):
            counts = ", ".join(
                f"{n} x {item} ({reason})" for item, reason, n in summary
            )
            log.warning("set aside in %s/quarantine: %s", lake.root, counts)
        if strict:
            _raise_if_quarantined(quarantine)

    def replace_tables() -> None:
        lake.replace({table: flatten(decoded, table) for table in WAREHOUSE_TABLES})

    if strict:
        write_quarantine()
        replace_tables()
    else:
        run_concurrently(spark, lambda step: step(), [write_quarantine, replace_tables])
    return lake


def summarize_quarantine(lake: Lake) -> DataFrame:
    """Count the last ingest's quarantined pages, entries and responses by `item` and `reason`."""
    schema = make_struct(item=TEXT, reason=TEXT)
    quarantine = VersionedTable(lake.spark, f"{lake.root}/quarantine", schema)
    return quarantine.read().groupBy("item", "reason").count()


def read_lake_contents(lake: Lake) -> DataFrame:
    """Union the five lake tables under a common schema, filling missing columns with null."""
    tables = {
        table: lake.read(table).withColumnsRenamed(
            {
                "move_id": "id",
                NAME_COLUMNS[table]: "creature_name",
                _LABEL_COLUMNS[table]: "label",
            }
        )
        for table in WAREHOUSE_TABLES
    }
    value_columns = ["height", "weight", "base_stat", "move_accuracy"]
    return union_with_label("table_name", tables).select(
        "table_name", "id", "creature_name", "label", *value_columns
    )


def ingest_api_to_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the latest archived crawl into a lake and return all rows of the lake tables."""
    api = ReplayedApi.of_newest_crawl(spark, data_dir)
    return read_lake_contents(
        ingest(spark, api, output or new_scratch_path(spark, "lake"))
    )


def _build_quarantine(
    pages: DataFrame, entries: DataFrame, decoded: DataFrame
) -> DataFrame:
    rejected = {
        "page": rejected_pages(pages),
        "entry": entries.filter(col("url").isNull()).withColumn(
            "reason", lit("no_url")
        ),
        "answer": with_rejection_reason(decoded.filter("NOT usable")),
    }
    return union_with_label("item", rejected).select(
        "item",
        "crawl_date",
        "resource",
        "name",
        "url",
        "status",
        "reason",
        "missing_keys",
        "body",
    )


def _raise_if_quarantined(quarantine: DataFrame) -> None:
    item = col("item")
    reason = col("reason")
    resource = col("resource")
    is_required = (resource == "move") | (
        resource.isin(*RESOURCES) & (reason != "bad_status")
    )
    is_fatal = (item == "page") | (
        (item == "answer") & (is_required | (reason == "no_answer"))
    )
    failure = (
        quarantine.filter(is_fatal).select("item", "url", "status", "reason").first()
    )
    if failure:
        raise CrawlError("unusable {} from {} (status {}): {}".format(*failure))
