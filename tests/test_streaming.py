"""Test that streams match batch results across arrival orders, batch sizes, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time, timezone

import pytest
from pyspark.errors import StreamingQueryException

from faunalake.crosscheck import load_sql
from faunalake.schemas import (
    INFO,
    LISTINGS,
    LONG,
    MOVES,
    RESPONSES,
    TABLE_SCHEMAS,
    make_struct,
)
from faunalake.streaming import tables
from faunalake.streaming.creatures import LatestCreatures, TypeDistribution
from faunalake.streaming.monitoring import FailureBursts, FetchHealth, ListingToDetail
from faunalake.streaming.warehouse import ExtractTables, StoredMovesView
from tests.awkward_data import CRAWL_DATES, generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows_equal, write_table

JOBS = {
    "stream_extract_tables": ExtractTables,
    "stream_stg_moves": StoredMovesView,
    "stream_latest_creatures": LatestCreatures,
    "stream_type_distribution": TypeDistribution,
    "stream_fetch_health": FetchHealth,
    "stream_failure_bursts": FailureBursts,
    "stream_listing_to_detail": ListingToDetail,
}
ROWS = generate_edge_case_tables(seed=2)


def write_input_batch(folder, start_fraction, end_fraction):
    """Write a slice of each table's shuffled rows, so most arrive late or as duplicates."""
    for table in (LISTINGS, RESPONSES, MOVES):
        rows = ROWS[table][
            int(start_fraction * len(ROWS[table])) : int(
                end_fraction * len(ROWS[table])
            )
        ]
        write_table(
            folder / f"{table}.parquet" / f"{start_fraction}-{end_fraction}.parquet",
            table,
            rows,
        )


def run_with_disturbances(spark, name, folder):
    class FailBeforeCommitJob(JOBS[name]):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

    def run_job(job_class):
        return job_class(
            spark, str(folder), f"{folder}/output", max_bytes_per_batch=1
        ).catch_up()

    write_table(folder / f"{INFO}.parquet", INFO, ROWS[INFO])
    write_input_batch(folder, 0, 0.4)
    assert_matches_sql(run_job(JOBS[name]), folder, load_sql(name))

    write_input_batch(folder, 0.4, 0.7)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_job(FailBeforeCommitJob)
    for start_fraction, end_fraction in [(0.7, 0.99), (0.99, 0.99), (0.99, 1)]:
        write_input_batch(folder, start_fraction, end_fraction)
    assert_matches_sql(run_job(JOBS[name]), folder, load_sql(name))
    assert len(list(folder.glob("output/checkpoint/commits/[0-9]*"))) == 5


def run_in_narrow_batches(spark, name, folder):
    """Run batches that each span a short time range of one crawl, excluding most stored rows."""
    crawl_start = datetime.combine(CRAWL_DATES[0], time(23), timezone.utc)
    time_ranges = [
        (3600, 3600),
        (0, 0),
        (600, 3599),
        (3600.000001, 7200),
        (1, 300),
        (0, 1),
    ]
    for batch_index, (min_seconds, max_seconds) in enumerate(time_ranges):
        for table in (LISTINGS, RESPONSES):
            fetched_at_index = TABLE_SCHEMAS[table].names.index("fetched_at")
            rows = [
                row
                for row in ROWS[table]
                if min_seconds
                <= (row[fetched_at_index] - crawl_start).total_seconds()
                <= max_seconds
            ]
            write_table(
                folder / f"{table}.parquet" / f"{batch_index}.parquet", table, rows
            )
        result_df = JOBS[name](spark, str(folder), f"{folder}/output").catch_up()
        assert_matches_sql(result_df, folder, load_sql(name))


SCENARIOS = [
    (run_in_narrow_batches, "stream_failure_bursts"),
    (run_in_narrow_batches, "stream_listing_to_detail"),
    *[(run_with_disturbances, name) for name in JOBS],
]


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run all scenarios concurrently, with a compaction interval low enough to trigger mid-run."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(tables, "BATCHES_PER_FOLD", 2)
        yield {
            (run, name): pool.submit(
                run, spark.newSession(), name, tmp_path_factory.mktemp(name)
            )
            for run, name in SCENARIOS
        }


@pytest.mark.parametrize(("run", "name"), SCENARIOS)
def test_stream_matches_batch_result(runs, run, name):
    runs[run, name].result()


def test_single_key_batch_reads_and_compacts_only_its_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_FOLD", 2)
    schema = make_struct(id=LONG, n=LONG)
    partition_expr = tables.bucket_partition("id")
    table = tables.KeyedTable(spark, str(tmp_path), schema, ["id"], partition_expr)
    table.upsert(spark.range(500).selectExpr("id", "id AS n"), 0)
    key_df = spark.range(7, 8)
    previous_df = table.rows(before=1, matching=key_df)
    assert_rows_equal(previous_df, [(7, 7)])
    table.upsert(key_df.selectExpr("id", "-id AS n"), 1)

    partition_dir = f"part={key_df.select(partition_expr).first()[0]}"
    assert len(list(tmp_path.iterdir())) == tables.N_BUCKETS
    assert {
        file.split("/")[-3] for file in previous_df.inputFiles() if "part=" in file
    } == {partition_dir}
    written_dirs = {
        (path.parent.name, path.name.split("-")[1])
        for path in tmp_path.glob("*/00000001-*")
    }
    assert written_dirs == {(partition_dir, "added"), (partition_dir, "whole")}
    assert_rows_equal(table.rows(), [(id, -7 if id == 7 else id) for id in range(500)])
