"""The API interface used by crawl jobs, for both live requests and archive replay."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

REQUEST_KEY = ("crawl_date", "url")
RESPONSE_COLUMNS = ("response_id", "status", "body", "fetched_at", "elapsed_ms")


@dataclass(frozen=True)
class RetryPolicy:
    """Request timeout, plus retry and backoff settings for requests that get no response."""

    timeout_seconds: float = 1000
    retries: int = 3
    first_pause_seconds: float = 1.0

    @property
    def max_attempts(self) -> int:
        return self.retries + 1


class Api(Protocol):
    """A source of listing pages and detail documents.

    Re-evaluating a returned DataFrame does not resend any requests.
    """

    def listing_pages(self, resume_at: DataFrame | None = None) -> DataFrame:
        """Return the listing pages, including unusable ones, with the `api_listings` schema.

        `resume_at` holds the `crawl_date, resource, url` of the pages to resume from. Earlier pages
        may be skipped.
        """

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each distinct `crawl_date, url`, retrying until any HTTP status is received.

        Keeps all input columns and adds `attempts` and the `RESPONSE_COLUMNS`. Status and body are
        null if no attempt received a response.
        """

    def fetch_usable(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each distinct `crawl_date, url, resource`, retrying until the document is usable.

        Returns the key, `attempts` and the `RESPONSE_COLUMNS`, which are null if no usable document
        was received.
        """
