"""Live API client that distributes HTTP requests across Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    shiftrightunsigned,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faunalake.operators.frames import create_small_df
from faunalake.operators.ranking import with_row_index
from faunalake.schemas import (
    DATE,
    INT,
    LISTINGS,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    make_struct,
)
from faunalake.scratch import materialize, materialize_sequentially
from faunalake.sources.api import RESPONSE_COLUMNS, REQUEST_KEY, RetryPolicy
from faunalake.sources.documents import with_documents
from faunalake.sources.http import (
    Transport,
    http_get,
    batch_responses,
    request_with_retries,
    request_chain,
)

# Listing page size for each resource.
LISTING_LIMITS = {
    "creature": 10_000,
    "generation": 10_000,
    "move": 10_000,
    "habitat": 3_000,
}

_RESPONSE_SCHEMA = make_struct(
    attempts=INT, status=INT, body=TEXT, sent_micros=LONG, elapsed_ms=LONG
)


def build_seed_requests(
    spark: SparkSession,
    base_url: str,
    page_sizes: Mapping[str, int] = LISTING_LIMITS,
    crawl_date: date | None = None,
) -> DataFrame:
    """Return `crawl_date, resource, url` for the first listing page of each resource."""
    crawl_date = crawl_date or datetime.now(timezone.utc).date()
    seed_rows = [
        (crawl_date, resource, f"{base_url.rstrip('/')}/{resource}?limit={limit}")
        for resource, limit in page_sizes.items()
    ]
    return create_small_df(
        spark, seed_rows, make_struct(crawl_date=DATE, resource=TEXT, url=TEXT)
    )


@dataclass(frozen=True)
class LiveApi:
    """`Api` implementation that sends requests through an HTTP transport.

    `seeds` holds the `build_seed_requests` output for any number of listings, and `next_path` is
    the JSON path of the next-page link. Requests run in batches of at most `connections` tasks.
    Each task handles at most `urls_per_task` URLs, one request at a time. A batch's responses are
    materialized before the next batch starts, so a failed or lost task retries only its own
    requests.
    """

    seeds: DataFrame
    transport: Transport = http_get
    policy: RetryPolicy = RetryPolicy()
    connections: int = 16
    urls_per_task: int = 2_000
    next_path: str = "next"

    def listing_pages(self, resume_at: DataFrame | None = None) -> DataFrame:
        paginate = partial(
            request_chain, self.transport, self.policy, next_path=self.next_path
        )
        pages_df = self._send(self.seeds if resume_at is None else resume_at, paginate)
        return pages_df.withColumnRenamed("response_id", "listing_id").select(
            *TABLE_SCHEMAS[LISTINGS].names
        )

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        transport, policy = self.transport, self.policy
        return self._send(
            requests_df, lambda url: [request_with_retries(transport, policy, url)]
        )

    def fetch_usable(self, requests_df: DataFrame) -> DataFrame:
        return with_documents(self.fetch(requests_df)).select(
            *REQUEST_KEY,
            col("attempts").cast("long"),
            *[when(col("usable"), col(name)).alias(name) for name in RESPONSE_COLUMNS],
        )

    def _send(
        self, requests_df: DataFrame, fetch_url: Callable[[str], Iterable[dict]]
    ) -> DataFrame:
        schema = StructType([*requests_df.schema.toNullable(), *_RESPONSE_SCHEMA])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            responses = (
                row | response for row in rows for response in fetch_url(row["url"])
            )
            for response_batch in batch_responses(responses):
                yield pa.RecordBatch.from_pylist(response_batch, arrow_schema)

        indexed_df = with_row_index(materialize(requests_df), ["url"])
        n_requests = indexed_df.count()
        max_batch_size = self.connections * self.urls_per_task
        if n_requests > max_batch_size:
            indexed_df = materialize(
                indexed_df
            )  # Lets each batch read only its own files.

        def fetch_batch(start: int) -> DataFrame:
            size = max(min(max_batch_size, n_requests - start), 1)
            n_tasks = min(self.connections, size)
            batch_df = indexed_df.where(
                col("position").between(start, start + size - 1)
            )
            partition_id = expr(
                f"CAST((position - {start}) * {n_tasks} DIV {size} AS INT)"
            )
            partitioned_df = batch_df.repartitionById(
                n_tasks, partition_id
            ).sortWithinPartitions("position")
            return partitioned_df.drop("position").mapInArrow(fetch_partition, schema)

        responses_df = materialize_sequentially(
            map(fetch_batch, range(0, n_requests or 1, max_batch_size))
        )
        metadata_cols = {
            "response_id": shiftrightunsigned(xxhash64("url", "sent_micros"), 1),
            "fetched_at": timestamp_micros("sent_micros"),
        }
        return responses_df.withColumns(metadata_cols).select(
            *requests_df.columns, "attempts", *RESPONSE_COLUMNS
        )
