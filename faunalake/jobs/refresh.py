"""End-to-end refresh pipeline: ingest, load and publish."""

from pyspark.sql import DataFrame, SparkSession

from faunalake.jobs.ingest import ingest
from faunalake.jobs.load import load
from faunalake.jobs.publish import publish
from faunalake.plans.dashboard import build_dashboard_answers
from faunalake.schemas import WAREHOUSE_TABLES
from faunalake.scratch import new_scratch_path
from faunalake.sources.api import Api
from faunalake.sources.replay import ReplayedApi
from faunalake.sources.tables import table_path
from faunalake.sources.warehouse import Warehouse


def refresh(
    api: Api, lake_root: str, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Ingest to the lake, append to the warehouse, publish full views and run dashboard queries.

    Stages communicate only through persisted data, so each can also run independently. If a stage
    fails, it raises and the downstream stages do not run.
    """
    lake = ingest(warehouse.spark, api, lake_root, strict)
    load([lake.path(table) for table in WAREHOUSE_TABLES], warehouse)
    publish(warehouse, preview=False)
    return build_dashboard_answers(warehouse.read)


def refresh_api_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the warehouse tables in `data_dir` from the latest archived crawl."""
    warehouse = Warehouse.scratch(spark)
    load([table_path(data_dir, table) for table in WAREHOUSE_TABLES], warehouse)
    api = ReplayedApi.of_newest_crawl(spark, data_dir)
    return refresh(api, new_scratch_path(spark, "lake"), warehouse)
