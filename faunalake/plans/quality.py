"""Data quality checks on the five warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from faunalake.functions.values import nan_as_null
from faunalake.operators.frames import create_small_df, union_all, union_with_label
from faunalake.schemas import (
    BASE_STATS,
    DOUBLE,
    INFO,
    INT,
    LONG,
    MOVES,
    NAME_COLUMNS,
    TEXT,
    make_struct,
)
from faunalake.sources.tables import read_warehouse_tables

# One value column per data type, so any warehouse column can be unpivoted without a cast.
_VALUE_COLUMN_TYPES = {"text": TEXT, "integer": LONG, "real": DOUBLE}


def profile_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts and min/max per column, scanning each table once.

    For string columns, min and max refer to string length. NaN counts as null.
    """
    tables = read_warehouse_tables(spark, data_dir)
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    unpivoted_df = union_all(
        df.select(
            _unpivot_cells(
                df, {name: columns.index((table, name)) for name in df.columns}
            )
        )
        for table, df in tables.items()
    )
    value_or_length = coalesce(length("text"), "integer", "real").cast("double")
    profiles_df = (
        unpivoted_df.groupBy("tag", *_VALUE_COLUMN_TYPES)
        .count()
        .groupBy("tag")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(value_or_length.isNull(), col("count"))).alias("n_nulls"),
            count(value_or_length).alias("n_distinct"),
            F.min(value_or_length).alias("lowest"),
            F.max(value_or_length).alias("highest"),
        )
    )
    tagged_columns = [(tag, *column) for tag, column in enumerate(columns)]
    columns_df = create_small_df(
        spark, tagged_columns, make_struct(tag=INT, table_name=TEXT, column_name=TEXT)
    )
    report_df = columns_df.join(profiles_df, "tag", "left").drop("tag")
    return report_df.fillna(0, ["n_rows", "n_nulls", "n_distinct"])


def conflicting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting values for an attribute across loads. Null counts as a value."""
    tables = read_warehouse_tables(spark, data_dir)

    def unpivot_attributes(table: str, id_column: str, *columns: str) -> DataFrame:
        df = tables[table]
        return df.select(
            col(id_column).alias("id"),
            _unpivot_cells(df, {name: name for name in columns}),
        )

    stats_df = tables[BASE_STATS].select("id", "base_stat_name", "base_stat")
    attributes_by_table = {
        INFO: unpivot_attributes(INFO, "id", "name", "height", "weight"),
        MOVES: unpivot_attributes(MOVES, "move_id", "move_name", "move_accuracy"),
        BASE_STATS: stats_df.toDF("id", "tag", "integer"),
    }
    is_null = col("text").isNull() & col("integer").isNull() & col("real").isNull()
    return (
        union_with_label("table_name", attributes_by_table)
        .filter(col("id").isNotNull() & col("tag").isNotNull())
        .distinct()
        .groupBy("table_name", "id", col("tag").alias("attribute"))
        .agg(count("*").alias("n_values"), bool_or(is_null).alias("has_null"))
        .filter(col("n_values") > 1)
    )


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table for names that match no creature and are dropped by the staging views."""
    tables = read_warehouse_tables(spark, data_dir)
    names_by_table = {
        table: df.select(col(NAME_COLUMNS[table]).alias("creature_name"))
        for table, df in tables.items()
    }
    known_names_df = names_by_table.pop(INFO).distinct()
    return (
        union_with_label("table_name", names_by_table)
        .groupBy("table_name", "creature_name")
        .agg(count("*").alias("n_rows"))
        .join(known_names_df, "creature_name", "left_anti")
        .select("table_name", "creature_name", "n_rows")
    )


def _unpivot_cells(df: DataFrame, tags_by_column: Mapping[str, int | str]) -> Column:
    """Build a generator expression that unpivots columns into `tag` and three typed value columns."""

    def build_value_struct(name: str) -> Column:
        source_type = df.schema[name].dataType
        value = nan_as_null(col(name)) if source_type == DOUBLE else col(name)
        value_columns = [
            (
                value if target_type == source_type else lit(None).cast(target_type)
            ).alias(target_name)
            for target_name, target_type in _VALUE_COLUMN_TYPES.items()
        ]
        return struct(lit(tags_by_column[name]).alias("tag"), *value_columns)

    return inline(array(*map(build_value_struct, tags_by_column)))
