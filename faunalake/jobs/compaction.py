"""Compact warehouse tables by removing exact duplicates left by repeated loads."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from faunalake.operators.frames import create_small_df
from faunalake.schemas import LONG, TEXT, WAREHOUSE_TABLES, make_struct
from faunalake.session import run_concurrently
from faunalake.sources.warehouse import Warehouse

REPORT_SCHEMA = make_struct(
    table_name=TEXT, rows_before=LONG, rows_after=LONG, n_repeated=LONG, max_copies=LONG
)


def compact(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the five warehouse tables, and report row and duplicate counts for each.

    Staging view results are unchanged. A table is swapped only after its new files are complete.
    """

    def compact_table(table: str) -> tuple:
        df = warehouse.read(table)
        observation = Observation()
        count_col = col("count")
        counts = df.groupBy(*df.columns).count()
        observed_df = counts.observe(
            observation, F.sum(count_col), count_if(count_col > 1), F.max(count_col)
        )
        warehouse.replace(table, observed_df.drop("count"))
        rows_before, n_repeated, max_copies = (
            value or 0 for value in observation.get.values()
        )
        return table, rows_before, warehouse.read(table).count(), n_repeated, max_copies

    report = run_concurrently(warehouse.spark, compact_table, WAREHOUSE_TABLES)
    return create_small_df(warehouse.spark, report.values(), REPORT_SCHEMA)


def compact_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the five tables in `data_dir` into a new warehouse without modifying the source."""
    warehouse = Warehouse.scratch(spark)
    warehouse.register_sources(data_dir)
    return compact(warehouse)
