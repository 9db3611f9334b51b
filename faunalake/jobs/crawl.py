"""Crawl jobs: fetch listed URLs and persist the responses so later steps need not refetch them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    when,
    xxhash64,
)

from faunalake.operators.frames import last_per_key, union_all
from faunalake.schemas import (
    BOOLEAN,
    DATE,
    TIMESTAMP,
    INT,
    LISTINGS,
    LONG,
    RESPONSES,
    TABLE_SCHEMAS,
    TEXT,
    extend_schema,
    make_struct,
)
from faunalake.scratch import new_scratch_path, short_lived_stages
from faunalake.sources.api import REQUEST_KEY, Api
from faunalake.sources.documents import listed_entries, listed_urls, with_pages
from faunalake.sources.replay import ReplayedApi
from faunalake.sources.tables import append_to_archive
from faunalake.sources.versioned import VersionedTable

_KEY = list(REQUEST_KEY)


def crawl_to_archive(api: Api, archive_dir: str) -> DataFrame:
    """Append an API's listing pages and the response for each listed URL to `archive_dir`.

    Failed requests are archived too. Returns the new responses with their `attempts`.
    """
    pages = api.listing_pages()
    responses = api.fetch(_deduplicate_entries_by_url(pages))
    # Write the pages last, because downstream jobs discover a crawl through its pages.
    append_to_archive(
        responses.select(*TABLE_SCHEMAS[RESPONSES].names), archive_dir, RESPONSES
    )
    append_to_archive(pages, archive_dir, LISTINGS)
    return responses


def fetch_details(api: Api, folder: str) -> DataFrame:
    """Fetch every listed URL once per crawl, with retries, and persist the final responses."""
    responses = api.fetch(listed_urls(listed_entries(api.listing_pages())))
    return VersionedTable(responses.sparkSession, folder).replace(responses)


def fetch_details_with_retry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the fetch of every listed URL, retrying up to three times if there is no response."""
    api = ReplayedApi.of_all_crawls(spark, data_dir)
    responses = fetch_details(api, output or new_scratch_path(spark, "answers"))
    body_chars = length("body").cast("long").alias("body_chars")
    return responses.select(*_KEY, "attempts", "response_id", "status", body_chars)


class ResumableCrawl:
    """A crawl that checkpoints to `folder` and can be rerun until every document is fetched.

    Documents and progress are stored in the same rows, so they are always committed together.
    """

    PAGES = extend_schema(TABLE_SCHEMAS[LISTINGS], usable=BOOLEAN)
    URLS = make_struct(crawl_date=DATE, url=TEXT, resource=TEXT, name=TEXT)
    PROGRESS = make_struct(
        crawl_date=DATE,
        url=TEXT,
        attempts=LONG,
        response_id=LONG,
        status=INT,
        body=TEXT,
        fetched_at=TIMESTAMP,
        elapsed_ms=LONG,
        restarted=BOOLEAN,
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.pages = VersionedTable(spark, f"{folder}/pages", self.PAGES)
        self.urls = VersionedTable(spark, f"{folder}/urls", self.URLS)
        self.progress = VersionedTable(spark, f"{folder}/progress", self.PROGRESS)

    @short_lived_stages()
    def run(self, api: Api, instalments: int = 1) -> None:
        """Fetch the listed URLs that have no stored document.

        Pagination resumes from every listing page that has no usable response yet. Results are
        committed in `instalments` batches, so an interruption loses only the current batch.
        """
        self._read_listings(api)
        restarted = lit(bool(self.progress.versions()))
        pending = self.urls.read().join(self.documents(), _KEY, "left_anti")
        for batch_index in range(instalments):
            batch = pending.filter(pmod(xxhash64("url"), instalments) == batch_index)
            self.progress.append(
                api.fetch_usable(batch).withColumn("restarted", restarted)
            )

    def documents(self) -> DataFrame:
        """Return the stored documents, at most one per URL."""
        return self.progress.read().filter(col("response_id").isNotNull())

    def outcomes(self) -> DataFrame:
        """Return each URL's outcome: 'kept' from the first run, 'resumed' or 'missing'."""
        restarted = col("restarted")
        outcome = when(restarted, "resumed").otherwise("kept")
        stored_outcome = F.max(when(col("response_id").isNotNull(), outcome))
        defaults = self.urls.read().withColumns(
            {"attempts": lit(0), "restarted": lit(False)}
        )
        return (
            union_all([defaults, self.progress.read()])
            .groupBy("url")
            .agg(
                coalesce(stored_outcome, lit("missing")).alias("outcome"),
                F.max("response_id").alias("response_id"),
                F.sum(col("attempts") * restarted.cast("int")).alias(
                    "requests_after_restart"
                ),
            )
        )

    def _read_listings(self, api: Api) -> None:
        failed = None
        if self.pages.current():
            by_page = self.pages.read().groupBy("crawl_date", "resource", "url")
            failed = (
                by_page.agg(F.max("usable").alias("usable"))
                .filter("NOT usable")
                .drop("usable")
            )
        if failed is None or not failed.isEmpty():
            self.pages.append(
                with_pages(api.listing_pages(failed)).select(*self.PAGES.names)
            )
        self.urls.replace(
            _deduplicate_entries_by_url(self.pages.read()),
            self.pages.current()[-1].number,
        )


def resume_stopped_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latest crawl, interrupt it at midnight UTC, resume it and report the outcomes."""
    api = ReplayedApi.of_newest_crawl(spark, data_dir)
    midnight = timestamp_seconds(
        (unix_date("crawl_date").cast("long") + 1) * 24 * 60 * 60
    )
    before_cutoff = col("fetched_at") < midnight
    crawl = ResumableCrawl(spark, new_scratch_path(spark, "crawl"))
    crawl.run(ReplayedApi(api.listings, api.responses.filter(before_cutoff)))
    crawl.run(ReplayedApi(api.listings, api.responses.filter(~before_cutoff)))
    return crawl.outcomes()


def _deduplicate_entries_by_url(pages: DataFrame) -> DataFrame:
    """Return one `crawl_date, url, resource, name` row per crawl and URL, preferring named ones."""
    entries = listed_entries(pages).filter(col("url").isNotNull())
    return last_per_key(entries, _KEY, ["name", "resource"])
