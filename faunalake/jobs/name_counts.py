"""Incremental approximate distinct counts of creature names across crawls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    hll_sketch_estimate,
    hll_union_agg,
)
from pyspark.sql.types import BinaryType

from faunalake.functions.sketches import distinct_sketch
from faunalake.operators.frames import create_small_df
from faunalake.schemas import DATE, RESPONSES, TEXT, make_struct
from faunalake.scratch import new_scratch_path
from faunalake.sources.documents import usable_documents
from faunalake.sources.tables import get_crawl_fingerprints, read_table
from faunalake.sources.versioned import VersionedTable

SKETCHES_SCHEMA = make_struct(crawl_date=DATE, resource=TEXT, sketch=BinaryType())
EXTENTS_SCHEMA = make_struct(crawl_date=DATE, extent=TEXT)


def add_name_sketches(sketches: VersionedTable, responses: DataFrame) -> None:
    """Maintain one HLL sketch per crawl and resource, decoding only crawls with new responses."""
    spark = sketches.spark
    processed = VersionedTable(spark, f"{sketches.folder}/covered", EXTENTS_SCHEMA)
    changed = get_crawl_fingerprints(responses).items() - set(
        map(tuple, processed.read().collect())
    )
    if not changed:
        return
    pending = responses.filter(
        col("crawl_date").isin([crawl_date for crawl_date, _ in changed])
    )
    names = coalesce(
        "move.learned_by_creature.name",
        "generation.creature_species.name",
        "habitat.creature_species.name",
        array("creature.name"),
    )
    new_sketches = (
        usable_documents(pending)
        .select("crawl_date", "resource", explode_outer(names).alias("name"))
        .groupBy("crawl_date", "resource")
        .agg(distinct_sketch(col("name")).alias("sketch"))
    )
    # HLL union is idempotent, so it is safe to rerun after a failure between these two writes.
    grouped = (
        sketches.read().unionByName(new_sketches).groupBy("crawl_date", "resource")
    )
    sketches.replace(grouped.agg(hll_union_agg("sketch").alias("sketch")))
    processed.append(create_small_df(spark, changed, EXTENTS_SCHEMA).coalesce(1))


def approx_names_per_crawl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct name counts for each resource, both per crawl and cumulatively."""
    sketches = VersionedTable(
        spark, output or new_scratch_path(spark, "name-sketches"), SKETCHES_SCHEMA
    )
    add_name_sketches(sketches, read_table(spark, data_dir, RESPONSES))
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("resource").orderBy("crawl_date")
    )
    return sketches.read().select(
        "crawl_date",
        "resource",
        hll_sketch_estimate("sketch").alias("approx_names"),
        hll_sketch_estimate(cumulative).alias("approx_names_so_far"),
    )
