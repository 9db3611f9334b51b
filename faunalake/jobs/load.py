"""Load lake objects into warehouse tables."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from faunalake.errors import UnfinishedSwapError
from faunalake.operators.frames import union_with_label
from faunalake.schemas import WAREHOUSE_TABLES
from faunalake.session import run_concurrently
from faunalake.sources.lake import Lake
from faunalake.sources.tables import table_path
from faunalake.sources.warehouse import Warehouse


def get_table_name(object_path: str) -> str:
    """Return an object's target table name: its last path segment up to the first dot."""
    return object_path.rstrip("/").rpartition("/")[2].partition(".")[0]


def load(object_paths: Iterable[str], warehouse: Warehouse) -> None:
    """Append each Parquet object to the table named after it, creating the table if needed.

    Nothing is filtered or cast. If any object's schema differs from that of its existing table,
    or its lake has an unfinished table swap, the load fails before any rows are written. Table
    names are case-insensitive.
    """
    spark = warehouse.spark
    paths_by_table = defaultdict(list)
    lake_roots = set()
    for path in object_paths:
        paths_by_table[get_table_name(path).lower()].append(path)
        lake_roots.add(Lake.root_of(path))
    for root in lake_roots - {None}:
        if Lake(spark, root).unfinished_swaps():
            raise UnfinishedSwapError(
                f"an ingest stopped while replacing {root}; run it again"
            )

    def read_and_validate(table: str) -> list[DataFrame]:
        dfs = [spark.read.parquet(path) for path in paths_by_table[table]]
        for df in dfs:
            warehouse.check_schema(table, df.schema)
        return dfs

    def append_objects(table: str) -> None:
        for df in dfs_by_table[table]:
            warehouse.append(table, df)

    dfs_by_table = run_concurrently(spark, read_and_validate, paths_by_table)
    run_concurrently(spark, append_objects, paths_by_table)


def load_lake_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five tables in `data_dir` into a new warehouse twice and report row counts.

    This shows that loading is not idempotent: row counts double, but distinct counts do not change.
    """
    warehouse = Warehouse.scratch(spark)
    paths = [table_path(data_dir, table) for table in WAREHOUSE_TABLES]
    load(paths, warehouse)
    first_load_counts = run_concurrently(
        spark, lambda table: warehouse.read(table).count(), WAREHOUSE_TABLES
    )
    load(paths, warehouse)

    def summarize(table: str) -> DataFrame:
        df = warehouse.read(table)
        row_frequencies = df.groupBy(*df.columns).count()
        return row_frequencies.agg(
            lit(len(df.columns)).alias("n_columns"),
            lit(first_load_counts[table]).cast("long").alias("rows_after_first"),
            coalesce(F.sum("count"), lit(0)).alias("rows_after_second"),
            count("*").alias("distinct_rows"),
        )

    return union_with_label(
        "table_name", {table: summarize(table) for table in WAREHOUSE_TABLES}
    )
