"""Readers for a data directory that stores each table as a `<table>.parquet` file or directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, format_string, xxhash64

from faunalake.schemas import TABLE_SCHEMAS, WAREHOUSE_TABLES
from faunalake.sources import files

MAX_BYTES_PER_TRIGGER = 64 * 2**30


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    reader = spark.read.schema(TABLE_SCHEMAS[table])
    return _conform_to_schema(reader.parquet(table_path(data_dir, table)), table)


def read_warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five flat creature tables from `data_dir`, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in WAREHOUSE_TABLES}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a table from `data_dir` as a file stream, in micro-batches of bounded size."""
    path = table_path(data_dir, table)
    if not files.is_folder(spark, path):
        # The file source accepts a directory or a glob, but not the path of a single file.
        path = f"{files.escape_glob(path[:-1])}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_bytes
    )
    return _conform_to_schema(reader.parquet(path), table)


def append_to_archive(df: DataFrame, data_dir: str, table: str) -> None:
    """Append listing pages or responses to `data_dir`, partitioned by crawl date and resource."""
    writer = df.write.mode("append").partitionBy("crawl_date", "resource")
    writer.parquet(table_path(data_dir, table))


def list_crawl_dates(df: DataFrame) -> list[date]:
    """Return the distinct crawl dates in ascending order. There is at most one crawl per day."""
    return sorted(
        row.crawl_date for row in df.select("crawl_date").distinct().collect()
    )


def get_crawl_fingerprints(responses_df: DataFrame) -> dict[date, str]:
    """Return a fingerprint of each crawl's response IDs, for detecting late-arriving rows."""
    fingerprint = format_string("%d:%x", count("*"), bit_xor(xxhash64("response_id")))
    return dict(sorted(responses_df.groupBy("crawl_date").agg(fingerprint).collect()))


def get_latest_crawl_date(df: DataFrame) -> date | None:
    """Return the latest crawl date, or None if `df` is empty."""
    return max(list_crawl_dates(df), default=None)


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Restore the declared column order and empty `resource` values.

    Partitioning moves the partition columns to the end and turns their empty strings into nulls.
    """
    expected_cols = TABLE_SCHEMAS[table].names
    if df.columns != expected_cols and "resource" in expected_cols:
        df = df.fillna({"resource": ""})
    return df.select(*expected_cols)
