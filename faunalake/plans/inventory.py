"""Load routing, freshness and retention reports from the lake's inventory of object versions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    max_by,
    struct,
    unix_micros,
    when,
)

from faunalake.functions.addresses import folder_of_path, table_name_from_path
from faunalake.functions.values import to_microseconds
from faunalake.operators.frames import last_per_key
from faunalake.schemas import LAKE_OBJECTS, WAREHOUSE_TABLES
from faunalake.sources.tables import read_table

MAX_AGE = timedelta(hours=6)
RETENTION = timedelta(days=30)
EXPIRY_NOTICE = timedelta(days=7)


def route_lake_objects(
    spark: SparkSession, data_dir: str, database: str = "warehouse"
) -> DataFrame:
    """Map each object's current version to a destination table, if any, based on its path."""
    objects = read_table(spark, data_dir, LAKE_OBJECTS)
    table = table_name_from_path(col("object_path"))
    destination = when(
        table.isin(*WAREHOUSE_TABLES), concat(lit(f"{database}."), table)
    )
    return last_per_key(objects, ["object_path"], ["written_at", "version_id"]).select(
        "object_path",
        "version_id",
        "size_bytes",
        table.alias("table_name"),
        destination.alias("destination"),
    )


def source_freshness(
    spark: SparkSession, data_dir: str, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Classify each of the five tables as 'fresh', 'stale' or 'missing' in each lake folder.

    Age is measured relative to the inventory's latest write, so results are reproducible.
    """
    objects = read_table(spark, data_dir, LAKE_OBJECTS)
    path = col("object_path")
    written_at = col("written_at")
    table = table_name_from_path(path)
    last_writes = [F.max(when(table == name, written_at)) for name in WAREHOUSE_TABLES]
    last_write_by_table = map_from_arrays(
        lit(list(WAREHOUSE_TABLES)), array(*last_writes)
    )
    status = (
        when(col("age_seconds").isNull(), "missing")
        .when(col("age_seconds") > max_age.total_seconds(), "stale")
        .otherwise("fresh")
    )
    return (
        objects.filter(table.isin(*WAREHOUSE_TABLES))
        .groupBy(folder_of_path(path).alias("folder"))
        .agg(last_write_by_table.alias("by_table"))
        .select("folder", explode("by_table").alias("table_name", "last_written_at"))
        .withColumn("now", objects.select(F.max(written_at)).scalar())
        .withColumn(
            "age_seconds",
            expr("(unix_micros(now) - unix_micros(last_written_at)) DIV 1000000"),
        )
        .select(
            "folder",
            "table_name",
            "last_written_at",
            "age_seconds",
            status.alias("verdict"),
        )
    )


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = RETENTION,
    notice: timedelta = EXPIRY_NOTICE,
) -> DataFrame:
    """Report storage used by superseded versions and the expiring object count per lake folder.

    A store that deletes versions after `retention` also deletes an object's current version. It is
    counted as expiring if that will happen within `notice` of the inventory's latest write.
    """
    versions = read_table(spark, data_dir, LAKE_OBJECTS).fillna({"size_bytes": 0})
    written_micros = unix_micros("written_at")
    objects = versions.groupBy("object_path").agg(
        F.max(written_micros).alias("written"),
        max_by("size_bytes", struct("written_at", "version_id")).alias("current"),
        F.sum("size_bytes").alias("stored"),
    )
    age_micros = versions.select(F.max(written_micros)).scalar() - col("written")
    return (
        objects.withColumn(
            "expiring", age_micros >= to_microseconds(retention - notice)
        )
        .groupBy(folder_of_path(col("object_path")).alias("folder"))
        .agg(
            count("*").alias("n_objects"),
            count_if("expiring").alias("n_expiring"),
            F.sum("current").alias("current_bytes"),
            F.sum(col("stored") - col("current")).alias("superseded_bytes"),
        )
    )
