"""Approximate aggregates match the exact results within their stated error bounds."""

from collections import defaultdict

import pytest

from faunalake.crosscheck import expand_subqueries, load_sql
from faunalake.jobs.name_counts import approx_names_per_crawl
from faunalake.plans.estimates import approx_distinct_learners, approx_size_quantiles
from tests.awkward_data import CRAWL_DATES, generate_edge_case_tables
from tests.support import to_sorted_rows, run_sql, write_data_dir


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def within_five_percent(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_learners(spark, data_dir):
    sql = """SELECT move_id, count(*), count(DISTINCT learned_by_creature)
             FROM creature_moves GROUP BY ALL"""
    exact = to_sorted_rows(run_sql(data_dir, sql))
    estimated = to_sorted_rows(approx_distinct_learners(spark, data_dir))
    assert estimated == [
        (move, n_rows, within_five_percent(n)) for move, n_rows, n in exact
    ]


def test_names_per_crawl(spark, data_dir):
    exact = to_sorted_rows(run_sql(data_dir, load_sql("exact_names_per_crawl")))
    estimated = to_sorted_rows(approx_names_per_crawl(spark, data_dir))
    assert estimated == [
        (*row[:2], *map(within_five_percent, row[2:])) for row in exact
    ]


def test_incremental_sketch_update_matches_full_recompute(spark, awkward_dir, tmp_path):
    responses = generate_edge_case_tables(seed=1)["api_responses"]
    for batch_id, crawl_dates in enumerate([CRAWL_DATES[:3], CRAWL_DATES[2:]]):
        batch = [row for row in responses if row[1] in crawl_dates]
        batch_dir = write_data_dir(tmp_path / str(batch_id), api_responses=batch)
        incremental = to_sorted_rows(
            approx_names_per_crawl(spark, batch_dir, f"{tmp_path}/sketches")
        )
    assert incremental == to_sorted_rows(approx_names_per_crawl(spark, awkward_dir))


def test_size_quantiles(spark, data_dir):
    sql = """SELECT type_name, measure, amount FROM {{creature_types}}
             JOIN (UNPIVOT {{creature_sizes}} ON height, weight INTO NAME measure VALUE amount)
             USING (creature_id)"""
    amounts = defaultdict(list)
    for type_name, measure, amount in to_sorted_rows(
        run_sql(data_dir, expand_subqueries(sql))
    ):
        amounts[type_name, measure].append(amount)

    estimates = to_sorted_rows(approx_size_quantiles(spark, data_dir))
    assert len({row[:3] for row in estimates}) == len(estimates) == 5 * len(amounts)
    for type_name, measure, percentile, n, estimate in estimates:
        values = amounts[type_name, measure]
        assert n == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values) <= (percentile + 1) * n / 100 + 1
        )
        assert (
            sum(value <= estimate for value in values) >= (percentile - 1) * n / 100 - 1
        )
