"""Streaming jobs that monitor a running crawl."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, explode, lit, unix_micros

from faunalake.functions.values import period_start
from faunalake.operators.frames import union_all
from faunalake.operators.skew import lookup_join
from faunalake.operators.timelines import forward_asof_join, merge_intervals
from faunalake.schemas import (
    BOOLEAN,
    DATE,
    TIMESTAMP,
    LISTINGS,
    LONG,
    RESPONSES,
    TEXT,
    make_struct,
)
from faunalake.sources.documents import is_successful, usable_pages
from faunalake.streaming.runner import StreamJob
from faunalake.streaming.tables import (
    MicroBatch,
    CrawlLog,
    KeyedTable,
    bucket_partition,
    day_partition,
)

HEALTH_WINDOW = timedelta(minutes=10)
ALERT_MIN_REQUESTS = 5
ALERT_FAILURE_RATE_DENOMINATOR = 5
BURST_GAP = timedelta(minutes=5)
BURST_MIN_FAILURES = 2
MAX_RESPONSE_DELAY = timedelta(hours=1)

_DEDUP_COLUMNS = ("response_id", "crawl_date", "fetched_at")


class FetchHealth(StreamJob):
    """Aggregates new responses into ten-minute tumbling windows and upserts those that changed."""

    PERIODS = make_struct(
        period_start=TIMESTAMP,
        resource=TEXT,
        n_requests=LONG,
        n_failed=LONG,
        max_elapsed_ms=LONG,
        alert=BOOLEAN,
    )

    @cached_property
    def periods(self) -> KeyedTable:
        keys = ["period_start", "resource"]
        partition = day_partition("period_start")
        return KeyedTable(
            self.spark, f"{self.output}/periods", self.PERIODS, keys, partition
        )

    def stream(self) -> DataFrame:
        return self.source(RESPONSES).select(
            *_DEDUP_COLUMNS, "resource", "status", "elapsed_ms"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self.periods.keys
        incoming_df = self.new_responses(batch_df, batch_id).select(
            period_start(col("fetched_at"), HEALTH_WINDOW).alias("period_start"),
            "resource",
            lit(1).alias("n_requests"),
            (~is_successful()).cast("int").alias("n_failed"),
            col("elapsed_ms").alias("max_elapsed_ms"),
        )
        existing_df = self.periods.rows(
            before=batch_id, matching=incoming_df.select(*keys)
        )
        n_requests = F.sum("n_requests")
        n_failed = F.sum("n_failed")
        alert = (n_requests >= ALERT_MIN_REQUESTS) & (
            n_failed * ALERT_FAILURE_RATE_DENOMINATOR > n_requests
        )
        updated_df = (
            union_all([existing_df, incoming_df])
            .groupBy(*keys)
            .agg(
                n_requests.alias("n_requests"),
                n_failed.alias("n_failed"),
                F.max("max_elapsed_ms").alias("max_elapsed_ms"),
                alert.alias("alert"),
            )
        )
        self.periods.upsert(updated_df, batch_id)

    def result(self) -> DataFrame:
        return self.periods.rows()


class FailureBursts(StreamJob):
    """Sessionizes failures by URL, merging new failures into the stored bursts.

    Isolated failures are also stored, since a late-arriving failure may extend them into a burst.
    """

    BURSTS = make_struct(
        url=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        n_failures=LONG,
        n_no_answer=LONG,
    )

    @cached_property
    def bursts(self) -> KeyedTable:
        keys = ["url", "started_at"]
        partition = bucket_partition("url")
        return KeyedTable(
            self.spark, f"{self.output}/bursts", self.BURSTS, keys, partition
        )

    def stream(self) -> DataFrame:
        return (
            self.source(RESPONSES)
            .filter(~is_successful())
            .select(*_DEDUP_COLUMNS, "url", "status")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        failures_df = self.new_responses(batch_df, batch_id)
        new_intervals_df = failures_df.select(
            "url",
            "fetched_at",
            "fetched_at",
            lit(1),
            col("status").isNull().cast("int"),
        ).toDF(*self.BURSTS.names)
        existing_df = self.bursts.rows(
            before=batch_id, matching=failures_df.select("url")
        )
        merged_df = merge_intervals(
            union_all([existing_df, new_intervals_df]),
            "url",
            BURST_GAP,
            ["n_failures", "n_no_answer"],
        )
        self.bursts.upsert(merged_df, batch_id, replacing=existing_df)

    def result(self) -> DataFrame:
        return self.bursts.rows().filter(col("n_failures") >= BURST_MIN_FAILURES)


class ListingToDetail(StreamJob):
    """Logs listing entries and responses, and redoes the as-of join for affected entries."""

    EVENTS = make_struct(
        crawl_date=DATE,
        url=TEXT,
        fetched_at=TIMESTAMP,
        listing_id=LONG,
        response_id=LONG,
    )
    PAIRS = make_struct(
        listing_id=LONG,
        url=TEXT,
        listed_at=TIMESTAMP,
        response_id=LONG,
        answered_at=TIMESTAMP,
    )

    @cached_property
    def events(self) -> CrawlLog:
        return CrawlLog(self.spark, f"{self.output}/events", self.EVENTS)

    @cached_property
    def pairs(self) -> KeyedTable:
        keys = ["listing_id", "url"]
        partition = day_partition("listed_at")
        return KeyedTable(
            self.spark, f"{self.output}/pairs", self.PAIRS, keys, partition
        )

    def stream(self) -> DataFrame:
        url_col = explode(array_compact("results.url")).alias("url")
        pages_df = usable_pages(self.source(LISTINGS))
        entries_df = pages_df.select("listing_id", "crawl_date", "fetched_at", url_col)
        responses_df = (
            self.source(RESPONSES)
            .filter(is_successful())
            .select(*_DEDUP_COLUMNS, "url")
        )
        return union_all([entries_df, responses_df])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = ["crawl_date", "url"]
        micro_batch = MicroBatch(batch_df, batch_id)
        self.events.add(micro_batch.rows, batch_id)
        events_df = micro_batch.rows
        history_df = self.events.around(micro_batch, margin=MAX_RESPONSE_DELAY)
        if history_df is not None:
            related_df = lookup_join(
                history_df,
                events_df.select(*join_keys).distinct(),
                join_keys,
                "left_semi",
            )
            events_df = union_all([events_df, related_df]).distinct()
        # Entries listed after the batch's last event cannot match any of its responses.
        is_affected = unix_micros("fetched_at") <= micro_batch.last_micros
        entries_df = events_df.filter(is_affected).drop("response_id").dropna()
        responses_df = events_df.drop("listing_id").dropna()
        pairs_df = forward_asof_join(
            entries_df.withColumnRenamed("fetched_at", "listed_at"),
            responses_df.withColumnRenamed("fetched_at", "answered_at"),
            join_keys,
            "listed_at",
            ["answered_at", "response_id"],
            MAX_RESPONSE_DELAY,
        )
        self.pairs.upsert(pairs_df, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.rows()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count requests and failures per resource in ten-minute windows, and flag outages."""
    return FetchHealth(spark, data_dir, output_dir).catch_up()


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each URL's failed requests into bursts with gaps of less than five minutes."""
    return FailureBursts(spark, data_dir, output_dir).catch_up()


def stream_listing_to_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each listed URL to its first successful response within an hour, or nulls if none."""
    return ListingToDetail(spark, data_dir, output_dir).catch_up()
