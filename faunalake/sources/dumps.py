"""Crawler dumps: directories of JSON Lines files with one archived response per line."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faunalake.functions.json_values import parse_object
from faunalake.operators.frames import with_columns_once
from faunalake.schemas import RESPONSES, TABLE_SCHEMAS

REQUIRED_FIELDS = ("response_id", "crawl_date", "resource", "url", "fetched_at")


def read_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Read a dump into rows of source `file`, raw `line`, parsed `response` and a `sound` flag.

    `sound` is true if the line is a single, complete JSON object that matches the archive schema
    and has all required fields.
    """
    lines_df = spark.read.text(dump_dir).select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )
    parsed_df = with_columns_once(
        lines_df, {"response": parse_object("line", TABLE_SCHEMAS[RESPONSES])}
    )
    not_null_checks = [col("response")[name].isNotNull() for name in REQUIRED_FIELDS]
    return parsed_df.withColumn("sound", reduce(and_, not_null_checks))
