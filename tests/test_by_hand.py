"""Test nulls, ties and duplicates against hand-computed results. All rows are synthetic."""

import json
from datetime import timedelta

import pytest

from faunalake.catalog import find_queries
from faunalake.schemas import STAT_NAMES
from tests.support import assert_rows_equal, write_data_dir
from tests.tiny_catalogue import CRAWL_DATE, CRAWL_START_TIME, creature

QUERIES = find_queries()
NEXT_CRAWL = CRAWL_DATE + timedelta(days=7)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that duplicates every input row, except those in `lake_objects`."""

    def run_query(name, **tables):
        duplicated = {
            key: rows * (1 if key == "lake_objects" else 2)
            for key, rows in tables.items()
        }
        return QUERIES[name](spark, write_data_dir(tmp_path, **duplicated))

    return run_query


def response(
    id,
    url,
    body=None,
    status=200,
    minute=0,
    resource="creature",
    name=None,
    crawl=CRAWL_DATE,
):
    text = json.dumps(body) if isinstance(body, dict) else body
    return (
        id,
        crawl,
        resource,
        name,
        url,
        status,
        text,
        CRAWL_START_TIME + timedelta(minutes=minute),
        1,
    )


def page(id, *urls, status=200, body=None):
    default_body = json.dumps({"results": [{"url": url} for url in urls]})
    return (
        id,
        CRAWL_DATE,
        "creature",
        f"page{id}",
        status,
        body or default_body,
        CRAWL_START_TIME,
    )


def fern(id=1, **overrides):
    return creature(id, "fern", 7, 69, ["moss", "venom"], vigor=45) | overrides


def move(id, url, name, accuracy, *learners, minute=0):
    learned_by = [learner and {"name": learner} for learner in learners]
    body = {"name": name, "accuracy": accuracy, "learned_by_creature": learned_by}
    return response(id, url, body, minute=minute, resource="move")


def test_retries_stop_at_first_http_status_or_after_four_attempts(run):
    responses = [
        response(2, "tied", "é😀", status=503),
        response(1, "tied", status=None),
        response(3, "tied", "later"),
        *[response(10 + n, "fourth", status=None) for n in range(3)],
        response(9, "fourth", minute=1),
        *[response(20 + n, "fifth", status=None) for n in range(4)],
        response(24, "fifth", "too late"),
        response(30, "silent", "{}", crawl=NEXT_CRAWL),
        response(31, "unlisted", "{}"),
    ]
    pages = [
        page(1, "tied", "fourth", "fifth", "silent", None),
        page(2, "unlisted", status=500),
    ]
    assert_rows_equal(
        run("fetch_details_with_retry", api_listings=pages, api_responses=responses),
        [
            (CRAWL_DATE, "tied", 2, 2, 503, 2),
            (CRAWL_DATE, "fourth", 4, 9, 200, None),
            (CRAWL_DATE, "fifth", 4, None, None, None),
            (CRAWL_DATE, "silent", 4, None, None, None),
        ],
    )


def test_invert_move_learners_uses_latest_valid_responses(run):
    responses = [
        move(1, "m/7/", "outdated", 1, "gone"),
        move(2, "m/7/", "slam", 75, "fern", "fern", None),
        response(3, "m/7/", "{", minute=5, resource="move"),
        move(4, "m/7/?slice=2", None, None, "fern"),
        move(5, "m/8", "no id", 1, "fern"),
        move(6, "m/9/", "unlearned", 1),
    ]
    slam = {"move_id": 7, "move_name": "slam", "move_accuracy": 75.0}
    unnamed_move = {"move_id": 7, "move_name": None, "move_accuracy": None}
    expected = [("fern", 3, [unnamed_move, slam, slam]), (None, 1, [slam])]
    assert_rows_equal(run("invert_move_learners", api_responses=responses), expected)


def test_changes_between_crawls(run):
    reordered = fern(2, name=None, types=fern()["types"][::-1])
    before = [fern(1, height=None), fern(2), fern(3), fern(None)]
    after = [
        fern(1, weight=1),
        fern(1, height=None, x=1),
        reordered,
        fern(3, stats=None),
        fern(4),
    ]
    responses = [response(n, "u", body) for n, body in enumerate(before)]
    responses += [
        response(10 + n, "u", body, crawl=NEXT_CRAWL) for n, body in enumerate(after)
    ]
    changes = [(2, "changed", "name,types"), (3, "missing", None), (4, "added", None)]
    expected = [(NEXT_CRAWL, *change) for change in changes]
    assert_rows_equal(run("changes_between_crawls", api_responses=responses), expected)


def test_coverage_gaps(run):
    responses = [
        response(1, "good", status=None),
        response(2, "good", fern()),
        response(3, "bad", fern(), status=203),
        response(4, "bad", "{}"),
        response(5, "slash", fern()),
        response(6, "good", fern(), crawl=NEXT_CRAWL),
    ]
    pages = [page(1, "good", "bad", "slash/", None)]
    assert_rows_equal(
        run("crawl_coverage_gaps", api_listings=pages, api_responses=responses),
        [
            (CRAWL_DATE, "bad", "no_usable_response", 2),
            (CRAWL_DATE, "slash/", "never_requested", 0),
            (CRAWL_DATE, "slash", "not_listed", 1),
            (NEXT_CRAWL, "good", "not_listed", 1),
        ],
    )


def test_mismatches_between_listing_and_detail(run):
    def make_generation_response(id, extra_fields):
        body = f'{{"creature_species": []{extra_fields}}}'
        return response(id, "g/1/", body, resource="generation", name="i")

    responses = [
        response(1, "c/01/", fern(), name="fern"),
        response(2, "c/1", fern(), name="Fern"),
        response(3, "c/x/", fern(None, name=None)),
        make_generation_response(4, ""),
        make_generation_response(5, ', "name": 5, "id": "2"'),
        make_generation_response(6, ', "name": null, "id": {"a": 1, "a": 2}'),
    ]
    assert_rows_equal(
        run("listing_detail_mismatches", api_responses=responses),
        [
            (2, "name", "creature", "Fern", "fern"),
            (2, "id", "creature", None, "1"),
            (6, "name", "generation", "i", None),
        ],
    )


def test_overview_joins_on_all_names_of_each_creature(run):
    overview_df = run(
        "creature_overview",
        creature_info=[(1, "b", 7, None, "moss"), (1, "B", 9), (2, None, None, 3)],
        creature_generations=[("ii", "b"), ("i", "B"), (None, "b"), ("iii", None)],
        creature_moves=[("b", 5, None, None), ("B", 5, "x", 1.0), ("B", 6, "x", 1.0)],
        creature_base_stats=[
            (2, "b", "pace", 4),
            (2, "B", "pace", 6),
            (2, "b", "x", 1),
            (1, "b", None, 9),
        ],
    )
    expected = [
        (1, ["B", "b"], ["moss"], 9, None, ["i", "ii"], [], 2, 7),
        (2, [], [], None, 3, [], [], 0, None),
    ]
    assert_rows_equal(overview_df, expected)


def test_null_conflicts_with_a_value_but_not_with_nan(run):
    conflicts_df = run(
        "conflicting_values",
        creature_info=[
            (1, "a", 7, 1, "x"),
            (1, "A", None, 1, "y"),
            (None, "b"),
            (None, "c"),
        ],
        creature_moves=[("a", 5, "slam", None), ("b", 5, "slam", float("nan"))],
        creature_base_stats=[
            (1, "a", name, n) for name in ("pace", None) for n in (1, 2, 3)
        ],
    )
    expected = [
        ("creature_info", 1, "name", 2, False),
        ("creature_info", 1, "height", 2, True),
        ("creature_base_stats", 1, "pace", 3, False),
    ]
    assert_rows_equal(conflicts_df, expected)


def test_forms_resolve_to_longest_species_prefix_and_are_included_in_counts(run):
    names = [
        *enumerate(["mo", "mo-ka-x", "moka", "-x", "mo-"], 1),
        (1, "mo-x"),
        (None, "mo"),
    ]
    tables = {
        "creature_info": [(*name, 1, 1, None) for name in names],
        "creature_generations": [("i", "mo"), ("i", ""), ("ii", "m_"), ("ii", None)],
        "creature_habitats": [(None, "mo-ka")],
    }
    expected_forms = [
        (1, "mo", "mo", "exact"),
        (1, "mo-x", "mo", "form"),
        (2, "mo-ka-x", "mo-ka", "form"),
        (3, "moka", None, "none"),
        (4, "-x", None, "none"),
        (5, "mo-", "mo", "form"),
    ]
    assert_rows_equal(run("resolve_species_forms", **tables), expected_forms)
    expected_counts = [("generation", "i", 1, 2), ("habitat", None, 0, 1)]
    assert_rows_equal(run("counts_with_forms", **tables), expected_counts)


def test_source_is_stale_only_when_older_than_six_hours(run):
    fresh_ts, stale_ts = (
        CRAWL_START_TIME - timedelta(seconds=age) for age in (21_600.9, 21_601)
    )
    objects = [
        (1, "other/marker", 0, CRAWL_START_TIME),
        (2, "creature_info.snappy.parquet", 1, fresh_ts),
        (3, "creature_info", None, stale_ts),
        (4, "creature_moves.x", 1, stale_ts),
        (5, "CREATURE_HABITATS.parquet", 1, CRAWL_START_TIME),
    ]
    missing_tables = [
        "creature_generations",
        "creature_habitats",
        "creature_base_stats",
    ]
    assert_rows_equal(
        run("source_freshness", lake_objects=objects),
        [
            ("", "creature_info", fresh_ts, 21_600, "fresh"),
            ("", "creature_moves", stale_ts, 21_601, "stale"),
            *[("", table, None, None, "missing") for table in missing_tables],
        ],
    )


def test_correlations_count_each_complete_profile_once(run):
    profiles = {
        1: (1, 3, 1, 5, 5, 5),
        2: (2, 2, 3, 5, 5, 5),
        3: (3, 1, 2, 5, 5, 5),
        4: (9, 9),
    }
    stats = [
        (id, None, *stat)
        for id, values in profiles.items()
        for stat in zip(STAT_NAMES, values)
    ]
    correlations_df = run(
        "stat_correlations", creature_base_stats=[*stats, (3, None, "vigor", 1)]
    )
    expected = [
        ("guard", "strike", 3, -0.5),
        ("guard", "vigor", 3, 0.5),
        ("strike", "vigor", 3, -1.0),
    ]
    assert_rows_equal(correlations_df.filter("correlation IS NOT NULL"), expected)
    assert correlations_df.count() == 15


def test_unusable_pages_are_reported_once_with_first_failure_reason(run):
    reasons = {
        page(1, status=None): "no_answer",
        page(2, status=203, body="x"): "bad_status",
        page(3, body='{"results": []}],"items":[{}'): "not_json_object",
        page(4, body='{"Results": []}'): "missing_key",
        page(5, body='{"results": null}'): "wrong_type",
        page(6, body='{"results": [], "next": {"a": 1, "a": 2}}'): None,
    }
    expected = [(*row[:5], reason) for row, reason in reasons.items() if reason]
    assert_rows_equal(
        run("unusable_listing_pages", api_listings=list(reasons)), expected
    )


def test_retention_counts_superseded_bytes_and_objects_about_to_expire(run):
    expiring_ts = CRAWL_START_TIME - timedelta(days=23)
    objects = [
        (2, "a/x", 10, CRAWL_START_TIME),
        (1, "a/x", 200, CRAWL_START_TIME),
        (3, "a/y", None, expiring_ts),
        (4, "a/y", 5, expiring_ts - timedelta(days=1)),
        (5, "z", 7, expiring_ts + timedelta(minutes=1)),
    ]
    expected = [("a", 2, 1, 10, 205), ("", 1, 0, 7, 0)]
    assert_rows_equal(run("lake_retention", lake_objects=objects), expected)


def test_link_discovery_searches_nested_json_and_keeps_last_duplicate_key(run):
    def make_link_response(id, url, extra_json):
        return response(id, url, json.dumps(fern())[:-1] + f', "extra": {extra_json}}}')

    responses = [
        make_link_response(1, "b", '{"url": "outdated"}'),
        make_link_response(
            2,
            "b",
            r'[{"url" : "x\/"}, {"url": "x/"}, {"url": "a"}, {"url": "", "URL": "y"}]',
        ),
        make_link_response(
            3,
            "a",
            '{"url": "dropped", "url": {"url": "x/"}, "in": "{\\"url\\":\\"text\\"}"}',
        ),
        response(4, "x/", status=404),
    ]
    assert_rows_equal(
        run("discover_linked_urls", api_responses=responses), [("x/", 2, "a", 1)]
    )
