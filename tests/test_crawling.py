"""Tests for HTTP requests, crawling, ingestion and imports against an offline mock API."""

import io
import json
import urllib.error
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from faunalake.errors import CrawlError
from faunalake.jobs.archive import (
    import_dump,
    latest_document_per_url,
    quarantine_bad_responses,
    rejected_lines,
)
from faunalake.jobs.crawl import ResumableCrawl, crawl_to_archive
from faunalake.jobs.ingest import ingest
from faunalake.plans.extraction import extract, scan_listing_entries
from faunalake.schemas import LISTINGS, MOVES, RESPONSES, TABLE_SCHEMAS
from faunalake.sources import http
from faunalake.sources.api import RetryPolicy
from faunalake.sources.live import LiveApi, build_seed_requests
from faunalake.sources.tables import read_table
from faunalake.sources.versioned import VersionedTable
from tests.support import (
    to_sorted_rows,
    to_arrow_table,
    assert_rows_equal,
    write_data_dir,
)
from tests.tiny_catalogue import (
    API,
    CRAWL_DATE,
    FLAT_TABLES,
    build_archived_responses,
    make_mock_transport,
    build_mock_responses,
    build_resource_url,
)

NO_BACKOFF = RetryPolicy(first_pause_seconds=0)


def make_live_api(spark, responses, log_file=None):
    seeds = build_seed_requests(spark, API, crawl_date=CRAWL_DATE)
    return LiveApi(
        seeds, make_mock_transport(responses, log_file), NO_BACKOFF, connections=2
    )


def count_logged_requests(log_file):
    return Counter(log_file.read_text().splitlines())


@pytest.mark.parametrize(
    ("script", "attempts", "status"),
    [
        ([503, 200], 1, 503),
        ([None, None, None, 200], 4, 200),
        ([None] * 4 + [200], 4, None),
    ],
)
def test_retries_only_requests_without_a_response(
    monkeypatch, script, attempts, status
):
    delays, outcomes = [], iter(script)
    monkeypatch.setattr(http.time, "sleep", delays.append)

    def transport(url, timeout):
        if (outcome := next(outcomes)) is None:
            raise ConnectionResetError
        return outcome, "body"

    response = http.request_with_retries(transport, RetryPolicy(), "url")
    assert (response["attempts"], response["status"]) == (attempts, status)
    assert delays == [1, 2, 4][: attempts - 1]


def test_pagination_stops_on_link_cycle():
    pages = {
        url: (200, json.dumps({"next": next_url}))
        for url, next_url in zip("abc", "bcb")
    }
    fetched_pages = http.request_chain(make_mock_transport(pages), NO_BACKOFF, "a")
    assert [page["url"] for page in fetched_pages] == ["a", "b", "c"]


def test_default_transport_returns_error_statuses_and_rejects_file_urls(monkeypatch):
    def raise_not_found(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 404, "gone", {}, io.BytesIO("é".encode())
        )

    monkeypatch.setattr(http.urllib.request, "urlopen", raise_not_found)
    assert http.http_get(API, 1) == (404, "é")
    with pytest.raises(ValueError):
        http.http_get("file:///made/up", 1)


def test_live_crawl_writes_archive_readable_by_extraction(spark, tmp_path):
    crawl_to_archive(
        make_live_api(spark, build_mock_responses(), tmp_path / "log"), str(tmp_path)
    )
    assert count_logged_requests(tmp_path / "log") == Counter(
        f"{url} 1000" for url in build_mock_responses()
    )
    assert read_table(spark, tmp_path, LISTINGS).count() == 8
    responses = read_table(spark, tmp_path, RESPONSES)
    assert responses.select("response_id").distinct().count() == len(
        build_archived_responses()
    )
    for table, rows in FLAT_TABLES.items():
        assert_rows_equal(extract(responses, table), rows)


def test_ingest_fetches_each_url_once_and_overwrites_lake(spark, tmp_path):
    lake = ingest(spark, make_live_api(spark, {}), str(tmp_path))
    for table in FLAT_TABLES:
        assert (
            lake.read(table).schema == TABLE_SCHEMAS[table]
            and lake.read(table).isEmpty()
        )

    ingest(
        spark,
        make_live_api(spark, build_mock_responses(), tmp_path / "log"),
        str(tmp_path),
        strict=True,
    )
    assert set(count_logged_requests(tmp_path / "log").values()) == {1}
    ingest(spark, make_live_api(spark, build_mock_responses()), str(tmp_path))
    for table, rows in FLAT_TABLES.items():
        assert_rows_equal(
            pq.read_table(tmp_path / "data" / f"{table}.snappy.parquet"), rows
        )
    largest_file = max(
        Path(lake.path(MOVES)).glob("*.parquet"), key=lambda path: path.stat().st_size
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "SNAPPY"
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    expected_row = (build_resource_url("creature", 5), "bad_status", "Not Found")
    assert_rows_equal(quarantine.select("url", "reason", "body"), [expected_row])


@pytest.mark.parametrize(
    ("url", "answer", "reason"),
    [
        (f"{API}/habitat?page=2", (500, ""), "bad_status"),
        (build_resource_url("creature", 1), None, "no_answer"),
        (build_resource_url("generation", 1), (200, "{}"), "missing_key"),
        (build_resource_url("move", 10), (404, ""), "bad_status"),
    ],
)
def test_strict_ingest_fails_before_writing_a_table(
    spark, tmp_path, url, answer, reason
):
    with pytest.raises(CrawlError, match=reason) as exc_info:
        ingest(
            spark,
            make_live_api(spark, build_mock_responses() | {url: answer}),
            str(tmp_path),
            strict=True,
        )
    assert url in str(exc_info.value) and not (tmp_path / "data").exists()


def test_resumed_crawl_requests_only_missing_documents(spark, tmp_path):
    flaky_url = build_resource_url("move", 14)
    missing_url = build_resource_url("creature", 5)
    crawl_dir = str(tmp_path / "crawl")
    flaky_api = make_live_api(
        spark, build_mock_responses() | {flaky_url: (200, "<html>")}
    )
    ResumableCrawl(spark, crawl_dir).run(flaky_api, instalments=2)
    for _ in range(2):
        ResumableCrawl(spark, crawl_dir).run(
            make_live_api(spark, build_mock_responses(), tmp_path / "log")
        )

    assert count_logged_requests(tmp_path / "log") == {
        f"{flaky_url} 1000": 1,
        f"{missing_url} 1000": 2,
    }
    crawl = ResumableCrawl(spark, crawl_dir)
    expected = [
        (row[4], row[6]) for row in build_archived_responses() if row[4] != missing_url
    ]
    assert_rows_equal(crawl.documents().select("url", "body"), expected)
    assert_rows_equal(
        crawl.outcomes().filter("outcome != 'kept'").drop("response_id"),
        [(flaky_url, "resumed", 1), (missing_url, "missing", 2)],
    )


def test_resumed_crawl_refetches_listing_after_outage(spark, tmp_path):
    crawl = ResumableCrawl(spark, str(tmp_path))
    crawl.run(make_live_api(spark, {}))
    crawl.run(make_live_api(spark, build_mock_responses()))
    assert_rows_equal(
        crawl.outcomes().groupBy("outcome").count(), [("resumed", 14), ("missing", 1)]
    )


def test_pagination_resumes_from_failed_page(spark, tmp_path):
    crawl = ResumableCrawl(spark, f"{tmp_path}/crawl")
    page_url = f"{API}/habitat?page=2"
    crawl.run(make_live_api(spark, build_mock_responses() | {page_url: (503, "")}))
    crawl.run(make_live_api(spark, build_mock_responses(), tmp_path / "log"))
    expected_urls = [
        page_url,
        build_resource_url("habitat", 3),
        build_resource_url("creature", 5),
    ]
    assert count_logged_requests(tmp_path / "log") == Counter(
        f"{url} 1000" for url in expected_urls
    )
    assert_rows_equal(
        crawl.outcomes().filter("outcome = 'resumed'").select("url"),
        [expected_urls[1:2]],
    )


def test_requests_are_batched_and_not_repeated_on_read(spark, tmp_path):
    urls = [f"{API}/{i:02d}" for i in range(25)]
    mock_transport = make_mock_transport(
        dict.fromkeys(urls, (200, "")), tmp_path / "log"
    )

    def transport(url, timeout):
        task = TaskContext.get()
        return mock_transport(url, timeout)[0], f"{task.stageId()} {task.partitionId()}"

    api = LiveApi(
        build_seed_requests(spark, API), transport, connections=2, urls_per_task=4
    )
    responses = api.fetch(
        spark.createDataFrame(zip([CRAWL_DATE] * 25, urls), ["crawl_date", "url"])
    )
    for _ in range(2):
        requests_per_task = Counter(
            tuple(row.body.split()) for row in responses.collect()
        )
    assert sorted(requests_per_task.values()) == [1] + [4] * 6
    assert sorted(Counter(stage for stage, _ in requests_per_task).values()) == [
        1,
        2,
        2,
        2,
    ]
    assert count_logged_requests(tmp_path / "log") == Counter(
        f"{url} 1000" for url in urls
    )


def test_ingest_logs_failure_counts(spark, tmp_path, caplog):
    ingest(
        spark,
        make_live_api(
            spark, build_mock_responses() | {f"{API}/habitat?page=2": (503, "")}
        ),
        str(tmp_path),
    )
    assert "1 x answer (bad_status), 1 x page (bad_status)" in caplog.text


def test_strict_extraction_tolerates_only_http_errors_on_non_move_resources(
    spark, tmp_path
):
    def archive_with_response(resource, status, body):
        rows = build_archived_responses()
        template = next(row for row in rows if row[2] == resource)
        rows.append((99, *template[1:5], status, body, *template[7:]))
        data_dir = write_data_dir(tmp_path / f"{resource}-{status}", api_responses=rows)
        return read_table(spark, data_dir, RESPONSES)

    responses_with_error = archive_with_response("creature", 500, "")
    assert_rows_equal(
        extract(responses_with_error, "creature_info", strict=True),
        FLAT_TABLES["creature_info"],
    )
    for table, resource, status, body, reason in [
        ("creature_base_stats", "creature", 200, "{}", "missing_key"),
        ("creature_moves", "move", 404, "", "bad_status"),
    ]:
        responses = archive_with_response(resource, status, body)
        with pytest.raises(PySparkException, match="unusable"):
            extract(responses, table, strict=True).count()
        assert_rows_equal(
            extract(responses, table, f"{tmp_path}/{table}"), FLAT_TABLES[table]
        )
        quarantine = VersionedTable(spark, f"{tmp_path}/{table}").read()
        not_found_rows = [("bad_status", "Not Found")] * (resource == "creature")
        assert_rows_equal(
            quarantine.select("reason", "body"), [(reason, body), *not_found_rows]
        )


def test_strict_listing_scan_error_includes_page_url(spark, awkward_dir):
    with pytest.raises(PySparkException, match="unusable listing page from https://"):
        scan_listing_entries(spark, awkward_dir, strict=True).count()


def test_import_is_lossless_and_quarantines_malformed_lines(
    spark, awkward_dir, tmp_path
):
    responses = to_arrow_table(
        read_table(spark, awkward_dir, RESPONSES).replace("Move", "", "resource")
    )
    lines = [
        json.dumps(row, default=lambda value: value.isoformat())
        for row in responses.to_pylist()
    ]
    # Synthetic, deliberately malformed lines.
    malformed_lines = [
        lines[0][:20],
        lines[0] + "}",
        "{}",
        "",
        lines[0].replace("2024-", "later-"),
    ]
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "a.jsonl").write_text("\n".join(malformed_lines + lines))

    import_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/archive")
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/archive", RESPONSES), to_sorted_rows(responses)
    )
    assert_rows_equal(
        rejected_lines(spark, f"{tmp_path}/archive").read().select("line"),
        zip(malformed_lines),
    )
    assert list(
        tmp_path.glob(
            "archive/api_responses.parquet/crawl_date=2024-03-09/resource=move"
        )
    )


def test_each_response_is_routed_to_clean_or_quarantine_table(
    spark, awkward_dir, tmp_path
):
    quarantine_bad_responses(spark, awkward_dir, str(tmp_path))
    responses = read_table(spark, awkward_dir, RESPONSES)
    clean, rejected = (
        VersionedTable(spark, f"{tmp_path}/{name}").read().select(*responses.columns)
        for name in ("clean", "quarantine")
    )
    assert_rows_equal(clean.union(rejected), set(to_sorted_rows(responses)))


def test_snapshot_stores_full_rows_of_selected_responses(spark, awkward_dir, tmp_path):
    selected_ids = {
        row[1]
        for row in to_sorted_rows(
            latest_document_per_url(spark, awkward_dir, str(tmp_path))
        )
    }
    responses = to_sorted_rows(read_table(spark, awkward_dir, RESPONSES))
    snapshot = (
        VersionedTable(spark, str(tmp_path))
        .read()
        .select(*TABLE_SCHEMAS[RESPONSES].names)
    )
    assert_rows_equal(snapshot, {row for row in responses if row[0] in selected_ids})


def test_responses_are_batched_by_body_size():
    large_response = {"body": "x" * 600_000}
    empty_response = {"body": None}
    assert list(
        map(len, http.batch_responses([large_response] * 4 + [empty_response] * 70))
    ) == [2, 2, 64, 6]
