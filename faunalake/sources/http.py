"""HTTP requests with retries. This code runs on the executors during a crawl."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from http.client import HTTPException
from operator import getitem
from urllib.parse import urlsplit

from faunalake.operators.kernels import register_module_by_value
from faunalake.sources.api import RetryPolicy

# Takes a URL and a timeout in seconds. Returns (status, body), or raises if there is no response.
Transport = Callable[[str, float], tuple[int, str | None]]

TRANSPORT_ERRORS = (OSError, HTTPException, ValueError)
RESPONSES_PER_BATCH = 64
BODY_CHARS_PER_BATCH = 2**20

_HEADERS = {"Accept": "application/json", "User-Agent": "faunalake"}


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. This is the default transport.

    Only HTTP and HTTPS are allowed, because URLs come from remote listings.
    """
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    request = urllib.request.Request(url, headers=_HEADERS)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def request_with_retries(transport: Transport, policy: RetryPolicy, url: str) -> dict:
    """Send a request, retrying transport errors with exponential backoff.

    HTTP error statuses are returned without a retry.
    """
    status = body = None
    for attempt in range(1, policy.max_attempts + 1):
        sent_at_ns = time.time_ns()
        start_ns = time.monotonic_ns()
        try:
            status, body = transport(url, policy.timeout_seconds)
            break
        except TRANSPORT_ERRORS:
            if attempt < policy.max_attempts:
                time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
    return {
        "url": url,
        "attempts": attempt,
        "status": status,
        "body": body,
        "sent_micros": sent_at_ns // 1_000,
        "elapsed_ms": (time.monotonic_ns() - start_ns) // 1_000_000,
    }


def request_chain(
    transport: Transport, policy: RetryPolicy, url: str | None, next_path: str = "next"
) -> Iterator[dict]:
    """Paginate from `url` until there is no next link, a request fails or a URL repeats."""
    visited = set()
    while url is not None and url not in visited:
        visited.add(url)
        response = request_with_retries(transport, policy, url)
        yield response
        url = (
            _extract_next_link(response["body"], next_path)
            if response["status"] == 200
            else None
        )


def batch_responses(responses: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch responses, flushing when the response count or total body length reaches its limit."""
    batch, n_chars = [], 0
    for response in responses:
        batch.append(response)
        n_chars += len(response["body"] or "")
        if len(batch) == RESPONSES_PER_BATCH or n_chars >= BODY_CHARS_PER_BATCH:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _extract_next_link(body: str | None, path: str) -> str | None:
    try:
        link = reduce(getitem, path.split("."), json.loads(body))
    except (ValueError, TypeError, KeyError):
        return None
    return link if isinstance(link, str) else None


register_module_by_value(__name__)
register_module_by_value(RetryPolicy.__module__)
