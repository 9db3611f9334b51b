"""Test the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest

from faunalake.catalog import find_queries
from faunalake.jobs.archive import responses_among, responses_except
from faunalake.jobs.publish import publish
from faunalake.operators.bloom import BloomFilter
from faunalake.plans.dashboard import build_dashboard_answers
from faunalake.plans.extraction import FLATTEN_SPECS, flatten
from faunalake.schemas import RESPONSES
from faunalake.sources.documents import usable_documents
from faunalake.sources.tables import read_table
from faunalake.sources.warehouse import Warehouse
from tests.support import get_physical_plan, write_data_dir

QUERIES = find_queries()
LAZY_MODULES = (
    "staging",
    "dashboard",
    "marts",
    "quality",
    "inventory",
    "estimates",
    "changes",
)
LAZY_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__.endswith(LAZY_MODULES)
]


@pytest.mark.parametrize("table", FLATTEN_SPECS)
def test_flatten_pushes_down_filters_and_parses_json_once_without_shuffle(
    spark, sample_dir, table
):
    resource = FLATTEN_SPECS[table].resource
    documents_df = usable_documents(
        read_table(spark, sample_dir, RESPONSES), [resource]
    )
    plan = get_physical_plan(flatten(documents_df, table))
    assert (
        f"EqualTo(resource,{resource})" in plan and "EqualNullSafe(status,200)" in plan
    )
    operators = re.split(r"^\(\d+\) ", plan, flags=re.MULTILINE)
    assert sum("from_json" in operator for operator in operators) == 1
    assert "Exchange" not in plan and "elapsed_ms" not in plan


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_report_avoids_python_udfs_cross_joins_and_forced_broadcasts(
    scattered, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](scattered, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|InArrow", plan)


def test_preview_uses_top_k_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(QUERIES["stg_moves_preview"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "ReadSchema: struct<id:bigint,name:string>" in plan and "move_id" not in plan
    assert "IsNotNull(move_accuracy)" in plan


def test_dashboard_skips_global_sort_of_published_views(spark, sample_dir):
    warehouse = Warehouse.scratch(spark)
    warehouse.register_sources(sample_dir)
    publish(warehouse, preview=False)
    assert "rangepartitioning" not in get_physical_plan(
        build_dashboard_answers(warehouse.read)
    )


@pytest.mark.parametrize("pick", [responses_among, responses_except])
def test_bloom_filter_is_applied_before_shuffling_response_bodies(
    scattered, sample_dir, pick
):
    responses_df = read_table(scattered, sample_dir, RESPONSES)
    ids_df = scattered.range(0, 5_000, 50).toDF("response_id")
    operators = re.split(
        r"^\(\d+\) ", get_physical_plan(pick(responses_df, ids_df)), flags=re.MULTILINE
    )
    is_filtered = False
    for operator in operators:
        if operator.startswith("Scan") and "body" in operator:
            is_filtered = False
        is_filtered |= operator.startswith("Filter") and "_bits" in operator
        assert is_filtered or not (
            operator.startswith("Exchange") and "body" in operator
        )
    candidates_df, _ = BloomFilter(ids_df).split(responses_df)
    assert candidates_df.count() == responses_df.join(ids_df, "response_id").count()


def test_tallest_creatures_shuffles_once_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["tallest_creatures"](spark, sample_dir))
    assert plan.count("hashpartitioning") == 1 and "weight" not in plan


@pytest.mark.parametrize(
    "name", ["stg_moves", "moves_per_creature", "generation_habitat_type_totals"]
)
def test_skewed_creature_name_triggers_aqe_skew_join(scattered, tmp_path, name):
    data_dir = write_data_dir(
        tmp_path,
        creature_info=[
            (id, "hot" if id % 5 else f"n{id}", 1, 1, "moss") for id in range(20_000)
        ],
        creature_moves=[("hot", 1, "slam", 75.0)],
        creature_generations=[("i", "hot")],
    )
    for conf_key in [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    ]:
        scattered.conf.set(conf_key, "20KB")
    scattered.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    result_df = QUERIES[name](scattered, data_dir)
    result_df.toArrow()
    assert "skew=true" in get_physical_plan(result_df)
