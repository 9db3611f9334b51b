"""Replay the API from an archive: the nth request for a URL gets its nth archived response."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    row_number,
    struct,
    when,
)

from faunalake.operators.frames import first_per_key
from faunalake.operators.skew import salted_join
from faunalake.schemas import LISTINGS, RESPONSES
from faunalake.scratch import materialize
from faunalake.sources.api import RESPONSE_COLUMNS, REQUEST_KEY, RetryPolicy
from faunalake.sources.documents import FETCH_ORDER, with_usable_flag
from faunalake.sources.tables import get_latest_crawl_date, read_table

_JOIN_KEYS = list(REQUEST_KEY)


@dataclass(frozen=True)
class ReplayedApi:
    """`Api` implementation that serves requests by joining them to archived responses."""

    listings: DataFrame
    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()

    @classmethod
    def of_all_crawls(cls, spark: SparkSession, data_dir: str) -> "ReplayedApi":
        """Create an API that replays every crawl archived in `data_dir`."""
        return cls(
            read_table(spark, data_dir, LISTINGS),
            read_table(spark, data_dir, RESPONSES),
        )

    @classmethod
    def of_newest_crawl(cls, spark: SparkSession, data_dir: str) -> "ReplayedApi":
        """Create an API that replays the latest crawl with listing pages in `data_dir`."""
        archive = cls.of_all_crawls(spark, data_dir)
        is_latest = col("crawl_date") == lit(get_latest_crawl_date(archive.listings))
        return cls(
            archive.listings.filter(is_latest), archive.responses.filter(is_latest)
        )

    def listing_pages(self, resume_at: DataFrame | None = None) -> DataFrame:
        return self.listings

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        responses_df = self.responses.filter(col("status").isNotNull())
        first_responses_df = first_per_key(
            responses_df.select(*_JOIN_KEYS, *RESPONSE_COLUMNS), _JOIN_KEYS, FETCH_ORDER
        )
        joined_df = requests_df.join(first_responses_df, _JOIN_KEYS, "left").join(
            self._first_failures(), _JOIN_KEYS, "left"
        )

        prior_failures = F.filter(
            "failures", lambda failure: failure < struct(*FETCH_ORDER)
        )
        attempts_needed = coalesce(array_size(prior_failures), lit(0)) + 1
        has_response = col("status").isNotNull() & (
            attempts_needed <= self.policy.max_attempts
        )
        return joined_df.withColumn(
            "attempts", when(has_response, attempts_needed)
        ).select(
            *requests_df.columns,
            coalesce("attempts", lit(self.policy.max_attempts)).alias("attempts"),
            *[
                when(col("attempts").isNotNull(), col(c)).alias(c)
                for c in RESPONSE_COLUMNS
            ],
        )

    def fetch_usable(self, requests_df: DataFrame) -> DataFrame:
        usable_df = (
            with_usable_flag(self.responses)
            .filter("usable")
            .select(*_JOIN_KEYS, *RESPONSE_COLUMNS)
        )
        documents_df = materialize(
            requests_df.select(*_JOIN_KEYS).join(
                first_per_key(usable_df, _JOIN_KEYS, FETCH_ORDER), _JOIN_KEYS, "left"
            )
        )
        sort_key = struct(*FETCH_ORDER)
        attempts_df = self.responses.select(
            *_JOIN_KEYS, sort_key.alias("sent")
        ).distinct()
        cutoffs_df = documents_df.select(*_JOIN_KEYS, sort_key.alias("last"))
        attempt_counts_df = (
            salted_join(attempts_df, cutoffs_df, _JOIN_KEYS)
            .filter(col("last.response_id").isNull() | (col("sent") <= col("last")))
            .groupBy(*_JOIN_KEYS)
            .agg(count("*").alias("attempts"))
        )
        result_df = documents_df.join(attempt_counts_df, _JOIN_KEYS, "left").fillna(
            {"attempts": 0}
        )
        return result_df.select(*_JOIN_KEYS, "attempts", *RESPONSE_COLUMNS)

    def _first_failures(self) -> DataFrame:
        """Collect each URL's earliest attempts that got no response, up to `max_attempts`.

        Spark also applies the rank limit before the shuffle, so a frequently polled, unreachable
        URL does not cause skew.
        """
        no_response_df = self.responses.filter(col("status").isNull())
        window = Window.partitionBy(*_JOIN_KEYS).orderBy(*FETCH_ORDER)
        return (
            no_response_df.select(*_JOIN_KEYS, *FETCH_ORDER)
            .distinct()
            .withColumn("place", row_number().over(window))
            .filter(col("place") <= self.policy.max_attempts)
            .groupBy(*_JOIN_KEYS)
            .agg(collect_list(struct(*FETCH_ORDER)).alias("failures"))
        )
