"""Change detection for the catalogue across archived crawls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    create_map,
    element_at,
    explode,
    lag,
    lead,
    lit,
    size,
    struct,
    when,
)

from faunalake.operators.frames import last_per_key
from faunalake.schemas import RESPONSES
from faunalake.sources.documents import FETCH_ORDER, creature_documents_with_id
from faunalake.sources.tables import list_crawl_dates, read_table

COMPARED_FIELDS = ("name", "height", "weight", "types", "stats")


def changes_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creatures added, missing or changed between consecutive crawls, with changed fields."""
    responses = read_table(spark, data_dir, RESPONSES)
    crawl_dates = lit(list_crawl_dates(responses)).cast("array<date>")
    records = (
        creature_documents_with_id(responses)
        .withColumnRenamed("type_names", "types")
        .withColumn(
            "crawl_no", array_position(crawl_dates, col("crawl_date")).cast("int")
        )
        .select("id", "crawl_no", *FETCH_ORDER, struct(*COMPARED_FIELDS).alias("now"))
    )
    snapshots = last_per_key(records, ["id", "crawl_no"], FETCH_ORDER)

    # After deduplication, each creature has one row per crawl, however often it was fetched.
    crawl_window = Window.partitionBy("id").orderBy("crawl_no")
    crawl_no = col("crawl_no")
    current = col("now")
    previous = lag("now").over(crawl_window)
    in_previous_crawl = lag(crawl_no).over(crawl_window).eqNullSafe(crawl_no - 1)
    in_next_crawl = lead(crawl_no).over(crawl_window).eqNullSafe(crawl_no + 1)
    diffs = [
        when(~current[name].eqNullSafe(previous[name]), name)
        for name in COMPARED_FIELDS
    ]
    compared = snapshots.select(
        "id",
        "crawl_no",
        when(in_previous_crawl, concat_ws(",", *diffs)).alias("fields"),
        (~in_previous_crawl & (crawl_no > 1)).alias("is_new"),
        (~in_next_crawl & (crawl_no < size(crawl_dates))).alias("vanishes"),
    )

    current_change = when(col("is_new"), "added").when(col("fields") != "", "changed")
    next_change = when(col("vanishes"), "missing")
    events = explode(create_map(crawl_no, current_change, crawl_no + 1, next_change))
    return (
        compared.select("id", "fields", events.alias("crawl_no", "change_kind"))
        .filter(col("change_kind").isNotNull())
        .select(
            element_at(crawl_dates, crawl_no).alias("crawl_date"),
            "id",
            "change_kind",
            when(col("change_kind") == "changed", col("fields")).alias(
                "changed_fields"
            ),
        )
    )
