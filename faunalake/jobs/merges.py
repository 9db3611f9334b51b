"""Merge jobs that maintain one current row per key instead of appending new versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    every,
    explode,
    lit,
    struct,
    when,
)

from faunalake.functions.addresses import id_from_url
from faunalake.operators.frames import last_per_key, union_with_label
from faunalake.operators.skew import lookup_join
from faunalake.schemas import INFO, MOVES, RESPONSES
from faunalake.scratch import materialize, new_scratch_path
from faunalake.sources.documents import (
    FETCH_ORDER,
    creature_documents_with_id,
    with_documents,
)
from faunalake.sources.tables import get_latest_crawl_date, read_table
from faunalake.sources.versioned import VersionedTable

PHYSICAL_STATS = ("name", "height", "weight")
MOVE_LEARNER_KEY = ("move_id", "learned_by_creature")


def merge_physical_stats(table: VersionedTable, responses: DataFrame) -> DataFrame:
    """Upsert each creature's latest document into a table by ID, and return the merged table.

    The `outcome` column records the merge action for each row. No rows are deleted.
    """
    documents = creature_documents_with_id(responses).select(
        "id", *FETCH_ORDER, *PHYSICAL_STATS
    )
    values = struct(*PHYSICAL_STATS)
    source = last_per_key(documents, ["id"], FETCH_ORDER).select(
        "id", values.alias("new")
    )
    target = table.read().select("id", values.alias("old"))
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = target.join(source, "id", "full").withColumn("kept", coalesce(new, old))
    return table.replace(merged.select("id", "kept.*", outcome.alias("outcome")))


def upsert_physical_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the archived creatures into a table with one name, height and weight per ID.

    A new table is seeded with the maximum (name, height, weight) tuple per ID in the warehouse.
    """
    table = VersionedTable(spark, output or new_scratch_path(spark, "physical-stats"))
    if not table.versions():
        info = read_table(spark, data_dir, INFO).filter(col("id").isNotNull())
        table.replace(
            last_per_key(info.select("id", *PHYSICAL_STATS), ["id"], PHYSICAL_STATS)
        )
    return merge_physical_stats(table, read_table(spark, data_dir, RESPONSES))


def merge_move_learners(table: VersionedTable, responses: DataFrame) -> DataFrame:
    """Merge the responses of one crawl into a table of (move, learner) pairs.

    A move may be split across several URLs, so a pair is deleted only if all of them returned a
    usable response. Returns every existing and new pair with its `outcome`.
    """
    decoded = with_documents(responses.filter(col("resource") == "move"), ["move"])
    learners = col("move.learned_by_creature.name").alias("learners")
    order_by = ["usable", *FETCH_ORDER]
    slices = materialize(
        last_per_key(
            decoded.select("url", *order_by, learners), ["url"], order_by
        ).select(id_from_url(col("url")).alias("move_id"), "usable", "learners")
    )
    completeness = slices.groupBy("move_id").agg(every("usable").alias("complete"))
    source = slices.select("move_id", explode(array_compact("learners"))).toDF(
        *MOVE_LEARNER_KEY
    )
    sides = {"stored": table.read(), "listed": source}
    pairs = (
        union_with_label("side", sides)
        .groupBy(*MOVE_LEARNER_KEY)
        .agg(*[bool_or(col("side") == side).alias(side) for side in sides])
    )
    outcome = (
        when(~col("stored"), "inserted")
        .when(col("listed"), "unchanged")
        .when(col("complete"), "deleted")
        .otherwise("retained")
    )
    joined = lookup_join(pairs, completeness, ["move_id"], "left")
    changes = materialize(joined.select(*MOVE_LEARNER_KEY, outcome.alias("outcome")))
    table.replace(changes.filter(col("outcome") != "deleted").drop("outcome"))
    return changes


def sync_move_learners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync the stored (move, learner) pairs with the latest crawl and report each pair's outcome.

    A new table is seeded with the pairs in the warehouse.
    """
    table = VersionedTable(spark, output or new_scratch_path(spark, "move-learners"))
    if not table.versions():
        table.replace(
            read_table(spark, data_dir, MOVES)
            .select(*MOVE_LEARNER_KEY)
            .dropna()
            .distinct()
        )
    responses = read_table(spark, data_dir, RESPONSES)
    is_latest_crawl = col("crawl_date") == lit(get_latest_crawl_date(responses))
    return merge_move_learners(table, responses.filter(is_latest_crawl))
