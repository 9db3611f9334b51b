"""Test loads, publishing, merges and maintenance, including failure recovery and new sessions."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from faunalake.crosscheck import load_sql
from faunalake.errors import (
    CrawlError,
    DataTestError,
    SchemaMismatchError,
    UnfinishedSwapError,
)
from faunalake.jobs import backfill as backfill_module
from faunalake.jobs.backfill import backfill
from faunalake.jobs.compaction import compact
from faunalake.jobs.data_tests import STANDARD_TESTS, check_views, not_null
from faunalake.jobs.load import load
from faunalake.jobs.merges import sync_move_learners, upsert_physical_stats
from faunalake.jobs.name_counts import (
    SKETCHES_SCHEMA,
    add_name_sketches,
    approx_names_per_crawl,
)
from faunalake.jobs.packed_archive import PackedArchive
from faunalake.jobs.publish import publish
from faunalake.jobs.refresh import refresh
from faunalake.jobs.star_schema import build_star_schema
from faunalake.operators.frames import create_small_df
from faunalake.plans.dashboard import build_dashboard_answers
from faunalake.plans.staging import VIEWS, read_view
from faunalake.schemas import (
    GENERATIONS,
    INFO,
    MOVES,
    RESPONSES,
    TABLE_SCHEMAS,
    WAREHOUSE_TABLES,
)
from faunalake.sources import files
from faunalake.sources.api import RetryPolicy
from faunalake.sources.lake import Lake
from faunalake.sources.live import LiveApi, build_seed_requests
from faunalake.sources.tables import read_table, table_path
from faunalake.sources.versioned import VersionedTable
from faunalake.sources.warehouse import Warehouse
from tests.awkward_data import CRAWL_DATES
from tests.support import to_sorted_rows, assert_rows_equal, run_sql, write_data_dir
from tests.tiny_catalogue import (
    EXPECTED_RESULTS,
    API,
    FLAT_TABLES,
    make_mock_transport,
    build_mock_responses,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "ware house"))


@pytest.fixture
def objects(tmp_path):
    data_dir = write_data_dir(tmp_path / "lake.v1", **FLAT_TABLES)
    return [table_path(data_dir, table) for table in WAREHOUSE_TABLES]


def reopen_with_new_database(warehouse):
    """Reopen the same warehouse directory under a database name that is new to the catalog."""
    return Warehouse(warehouse.spark, f"test_{uuid.uuid4().hex}", warehouse.root)


def failing(df):
    return df.filter(raise_error("stopped on purpose").isNull())


def test_new_session_appends_to_existing_tables(warehouse, objects):
    load(objects, warehouse)
    reopened = reopen_with_new_database(warehouse)
    load(objects, reopened)
    for table, rows in FLAT_TABLES.items():
        assert_rows_equal(reopened.read(table), rows * 2)


def test_append_after_compaction_by_another_session_is_not_lost(warehouse, objects):
    load(objects * 2, warehouse)
    compact(reopen_with_new_database(warehouse))
    load(objects, warehouse)
    assert_rows_equal(
        reopen_with_new_database(warehouse).read(INFO), FLAT_TABLES[INFO] * 2
    )


def test_relative_paths_resolve_consistently_in_catalog(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, f"test_{uuid.uuid4().hex}", os.path.relpath(tmp_path))
    warehouse.register_sources(os.path.relpath(awkward_dir))
    warehouse.append("copied", warehouse.read(INFO))
    assert (
        warehouse.read("copied").count() == read_table(spark, awkward_dir, INFO).count()
    )


def test_schema_mismatch_aborts_entire_load(spark, warehouse, objects, tmp_path):
    load(objects, warehouse)
    mismatched_path = f"{tmp_path}/{INFO}.snappy.parquet"
    warehouse.read(INFO).withColumn("weight", lit(2.7)).write.parquet(mismatched_path)
    for target_warehouse in (warehouse, reopen_with_new_database(warehouse)):
        with pytest.raises(SchemaMismatchError):
            load([*objects, mismatched_path], target_warehouse)
        assert_rows_equal(target_warehouse.read(MOVES), FLAT_TABLES[MOVES])


def test_append_limits_files_to_500k_rows(spark, warehouse, tmp_path):
    for _ in range(2):
        warehouse.append("numbers", spark.range(0, 500_001, numPartitions=1))
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(row_counts) == [1, 1, 500_000, 500_000]


def test_rejects_invalid_table_identifiers(warehouse):
    with pytest.raises(ValueError):
        warehouse.read("../elsewhere")


def test_views_reflect_appends_and_survive_compaction(spark, warehouse, objects):
    with pytest.raises(LookupError):
        publish(warehouse)
    load(objects * 2, warehouse)
    publish(warehouse, preview=False)
    assert_rows_equal(build_dashboard_answers(warehouse.read), EXPECTED_RESULTS)
    warehouse.append(
        INFO, spark.read.parquet(objects[0]).withColumn("weight", col("weight") + 1)
    )
    assert warehouse.read("stg_physical_stats").count() == 8

    rows_by_view = {name: to_sorted_rows(warehouse.read(name)) for name in VIEWS}
    assert (INFO, 15, 10, 5, 2) in to_sorted_rows(compact(warehouse))
    assert {
        name: to_sorted_rows(warehouse.read(name)) for name in VIEWS
    } == rows_by_view
    load(objects[:1], warehouse)
    compaction_stats = to_sorted_rows(compact(reopen_with_new_database(warehouse)))
    assert (INFO, 15, 10, 5, 2) in compaction_stats and (
        MOVES,
        6,
        6,
        0,
        1,
    ) in compaction_stats


def test_views_are_sorted_and_previews_return_first_100_rows(
    spark, warehouse, awkward_dir
):
    warehouse.register_sources(awkward_dir)
    publish(warehouse)
    for name in VIEWS:
        all_rows = read_view(spark, awkward_dir, name).collect()
        sort_keys = [
            (row[0] is not None, row[0], row.asDict().get("move_accuracy"))
            for row in all_rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert warehouse.read(name).collect() == all_rows[:100]


def test_refresh_runs_end_to_end(spark, warehouse, tmp_path):
    def make_api(responses):
        return LiveApi(
            build_seed_requests(spark, API),
            make_mock_transport(responses),
            RetryPolicy(retries=0),
            2,
        )

    for _ in range(2):
        assert_rows_equal(
            refresh(make_api(build_mock_responses()), f"{tmp_path}/lake", warehouse),
            EXPECTED_RESULTS,
        )
    with pytest.raises(CrawlError):
        refresh(make_api({}), f"{tmp_path}/lake", warehouse, strict=True)
    assert_rows_equal(warehouse.read(INFO), FLAT_TABLES[INFO] * 2)


def test_backfill_recovers_from_failed_write_in_new_session(
    spark, warehouse, awkward_dir, monkeypatch
):
    responses_df = read_table(spark, awkward_dir, RESPONSES)
    assert backfill(responses_df, warehouse, max_steps=6) == 6
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        original_flatten = backfill_module.flatten
        patch.setattr(
            backfill_module,
            "flatten",
            lambda df, table: original_flatten(
                failing(df) if table == MOVES else df, table
            ),
        )
        backfill(responses_df, warehouse)
    assert warehouse.read(MOVES).select("crawl_date").distinct().count() == 1

    reopened = reopen_with_new_database(warehouse)
    assert [backfill(responses_df, reopened), backfill(responses_df, reopened)] == [
        11,
        0,
    ]
    expected = to_sorted_rows(run_sql(awkward_dir, load_sql("backfill_crawls_once")))
    reader = reopen_with_new_database(warehouse)
    for table in WAREHOUSE_TABLES:
        counts = [
            (crawl_date, n)
            for crawl_date, name, n, _ in expected
            if name == table and n
        ]
        assert_rows_equal(reader.read(table).groupBy("crawl_date").count(), counts)


def test_late_arriving_rows_are_backfilled_and_added_to_sketches(
    spark, warehouse, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, RESPONSES)
    on_time_df = responses_df.filter(
        (col("crawl_date") != CRAWL_DATES[1]) | (col("response_id") % 2 == 0)
    )
    step_counts = [
        backfill(df, warehouse) for df in (on_time_df, responses_df, responses_df)
    ]
    assert step_counts == [20, 5, 0]
    full_load_warehouse = Warehouse.scratch(spark)
    backfill(responses_df, full_load_warehouse)
    for reader in (warehouse, reopen_with_new_database(warehouse)):
        for table in WAREHOUSE_TABLES:
            assert to_sorted_rows(reader.read(table)) == to_sorted_rows(
                full_load_warehouse.read(table)
            )

    add_name_sketches(
        VersionedTable(spark, f"{tmp_path}/sketches", SKETCHES_SCHEMA), on_time_df
    )
    incremental_df = approx_names_per_crawl(spark, awkward_dir, f"{tmp_path}/sketches")
    assert to_sorted_rows(incremental_df) == to_sorted_rows(
        approx_names_per_crawl(spark, awkward_dir)
    )


def test_object_names_differing_only_by_case_load_into_same_table(
    spark, warehouse, tmp_path
):
    for name in ("sizes", "SIZES"):
        spark.range(10).write.parquet(f"{tmp_path}/{name}.parquet")
    load([f"{tmp_path}/sizes.parquet"], warehouse)
    load(
        [f"{tmp_path}/SIZES.parquet", f"{tmp_path}/sizes.parquet"],
        reopen_with_new_database(warehouse),
    )
    assert reopen_with_new_database(warehouse).read("Sizes").count() == 30


def test_interrupted_swap_blocks_load_until_recovered(
    spark, warehouse, tmp_path, monkeypatch
):
    lake = Lake(spark, f"{tmp_path}/lake")
    original_rename = files.rename
    lake.replace(dict.fromkeys("ab", spark.range(1)))

    def rename_or_fail(spark, source, target):
        if target == lake.path("b"):
            raise OSError("stopped on purpose")
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", rename_or_fail)
        lake.replace(dict.fromkeys("ab", spark.range(2)))
    with pytest.raises(UnfinishedSwapError):
        load([lake.path("a")], warehouse)
    lake.finish_swaps()
    load(map(lake.path, "ab"), warehouse)
    assert [warehouse.read(table).count() for table in "ab"] == [2, 2]


def test_failed_write_leaves_all_table_types_unchanged(spark, warehouse, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    lake = Lake(spark, f"{tmp_path}/lake")
    for replace, read in [
        (table.replace, table.read),
        (
            lambda df: warehouse.replace("a", df),
            lambda: reopen_with_new_database(warehouse).read("a"),
        ),
        (lambda df: lake.replace({"a": df}), lambda: lake.read("a")),
    ]:
        replace(spark.range(2))
        replace(read().union(spark.range(2, 3)))
        with pytest.raises(PySparkException):
            replace(spark.range(9).union(failing(read())))
        assert_rows_equal(read(), [(0,), (1,), (2,)])


def test_merges_are_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        to_sorted_rows(upsert_physical_stats(spark, awkward_dir, f"{tmp_path}/stats"))
        for _ in range(2)
    )
    assert [row[:4] for row in second_run] == [row[:4] for row in first_run]
    assert {row[4] for row in second_run} == {"unchanged", "retained"}

    first_run, second_run = (
        to_sorted_rows(sync_move_learners(spark, awkward_dir, f"{tmp_path}/pairs"))
        for _ in range(2)
    )
    assert {row[2] for row in first_run} == {
        "inserted",
        "deleted",
        "unchanged",
        "retained",
    }
    assert {row[2] for row in second_run} == {"unchanged", "retained"}
    expected = [row[:2] for row in first_run if row[2] != "deleted"]
    assert_rows_equal(VersionedTable(spark, f"{tmp_path}/pairs").read(), expected)


def test_data_tests_store_failing_rows_and_raise_after_all_checks(
    spark, warehouse, objects
):
    load(objects, warehouse)
    data_tests = [
        *STANDARD_TESTS,
        not_null("stg_types", "creature_types", name="typed"),
    ]
    with pytest.raises(
        DataTestError, match="stats_relationship, failed_stg_types_typed$"
    ):
        check_views(warehouse, data_tests, strict=True)
    assert_rows_equal(warehouse.read("failed_stg_types_typed"), [(4, "blank", None)])
    assert_rows_equal(
        warehouse.read(STANDARD_TESTS[-1].table), [(3, "shift-alt", 20, 608)]
    )

    warehouse.append(
        GENERATIONS,
        spark.createDataFrame([("ii", "shift-alt")], TABLE_SCHEMAS[GENERATIONS]),
    )
    assert check_views(warehouse, STANDARD_TESTS[-1:], strict=True).first().passed
    assert warehouse.read(STANDARD_TESTS[-1].table).isEmpty()


def test_star_schema_surrogate_keys_are_stable_across_builds(spark, tmp_path):
    def build(*habitats):
        data_dir = write_data_dir(tmp_path / habitats[0][1], creature_habitats=habitats)
        return build_star_schema(spark, data_dir, f"{tmp_path}/star").drop(
            "dimension", "amount"
        )

    assert_rows_equal(build(("sea", "m")), [("m", "sea", 1, 1, False)])
    assert_rows_equal(
        build(("cave", "a"), ("hill", None)), [("a", "cave", 2, 2, False)]
    )
    expected = [("b", "sea", 3, 1, False), ("m", "hill", 1, 3, False)]
    assert_rows_equal(build(("sea", "b"), ("hill", "m")), expected)


def test_packed_archive_accepts_late_rows_and_restores_all_columns(
    spark, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, RESPONSES)
    archive = PackedArchive(spark, str(tmp_path))
    archive.add(responses_df.filter("response_id % 2 = 0"))
    archive.add(responses_df)
    written_paths = set(tmp_path.glob("*/*"))
    archive.add(responses_df)
    assert set(tmp_path.glob("*/*")) == written_paths
    assert_rows_equal(archive.restore(), set(to_sorted_rows(responses_df)))
    assert_rows_equal(
        archive.store.read().select("body"),
        set(to_sorted_rows(responses_df.select("body").dropna())),
    )


def test_restore_distributes_heavily_duplicated_body_across_partitions(
    scattered, awkward_dir, tmp_path
):
    response_df = (
        read_table(scattered, awkward_dir, RESPONSES).dropna(subset="body").limit(1)
    )
    response_df = create_small_df(
        scattered, response_df.collect(), response_df.schema
    ).drop("response_id")
    archive = PackedArchive(scattered, str(tmp_path))
    archive.add(
        response_df.selectExpr("explode(sequence(1L, 20000L)) AS response_id", "*")
    )
    by_partition = (
        archive.restore()
        .selectExpr("spark_partition_id() AS task", "body")
        .groupBy("task")
    )
    row_counts = [row[1] for row in by_partition.agg({"body": "count"}).collect()]
    assert sum(row_counts) == 20_000 and max(row_counts) < 10_000
