"""Publish the staging views as catalog views over the warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from faunalake.operators.frames import union_with_label
from faunalake.plans.staging import VIEWS
from faunalake.schemas import WAREHOUSE_TABLES
from faunalake.sources.warehouse import Warehouse


def publish(warehouse: Warehouse, preview: bool = True) -> None:
    """Create or replace the six views. Rows appended later are visible in them immediately.

    By default each view is limited to its first 100 rows to keep exploratory queries cheap.
    """
    missing = [table for table in WAREHOUSE_TABLES if not warehouse.open(table)]
    if missing:
        raise LookupError(
            f"{warehouse.database} lacks the source tables {', '.join(missing)}"
        )
    sources = {table: warehouse.qualified(table) for table in WAREHOUSE_TABLES}
    for name, view in VIEWS.items():
        warehouse.publish_view(name, view.sql(preview).format(**sources))


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish preview views and then full views over `data_dir`, and return metrics for both."""
    warehouse = Warehouse.scratch(spark)
    warehouse.register_sources(data_dir)

    def summarize_views(*metrics: Column) -> DataFrame:
        views = {name: warehouse.read(name) for name in VIEWS}
        ids = {name: view.select(view[0].alias("id")) for name, view in views.items()}
        return union_with_label(
            "view_name", {name: ids[name].agg(*metrics) for name in VIEWS}
        )

    publish(warehouse, preview=True)
    preview_stats = summarize_views(
        count("*").alias("preview_rows"), F.max("id").alias("preview_last_id")
    )
    publish(warehouse, preview=False)
    full_stats = summarize_views(
        count("*").alias("n_rows"), count_distinct("id").alias("n_creatures")
    )
    return full_stats.join(preview_stats, "view_name")
