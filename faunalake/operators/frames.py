"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, max_by, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 1_000_000
MAX_TASKS = 100_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_all`, prepending a `label` column with the key of each source DataFrame."""
    return union_all(df.select(lit(key).alias(label), "*") for key, df in dfs.items())


def spread(rows: DataFrame, *keys: str, n_rows: float = 0) -> DataFrame:
    """Repartition by `keys` across the whole cluster before a high fan-out operation.

    Adaptive query execution sizes partitions by input bytes and would use too few tasks. Pass the
    expected output row count as `n_rows` to allocate a task per `ROWS_PER_TASK` rows.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = min(ceil(n_rows / ROWS_PER_TASK), MAX_TASKS)
    n_tasks = max(
        shuffle_partitions, spark.sparkContext.defaultParallelism, required_tasks
    )
    return rows.repartition(n_tasks, *keys)


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    Filters on generator output are not pushed down, so the columns go through a one-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by `order`, with nulls sorting lowest.

    Partial aggregation shuffles only one row per key and input partition, even for hot keys.
    """
    return _select_row_per_key(rows, keys, order, max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key when sorted by `order`. See `last_per_key`."""
    return _select_row_per_key(rows, keys, order, min_by)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("picked")
    )
    return aggregated.select(*keys, "picked.*")
