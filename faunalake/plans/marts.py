"""Data marts for the dashboard's lookups and filters: wide tables, subtotals and rankings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    grouping_id,
    lit,
    posexplode,
    size,
    sort_array,
)

from faunalake.operators.ranking import cumulative_histogram, top_with_ties
from faunalake.plans.creatures import (
    MEASURES,
    resolve_creature_ids,
    creature_measures,
    creature_names,
    creature_sizes,
    filter_with_creature_id,
    movesets,
)
from faunalake.schemas import BASE_STATS, GENERATIONS, HABITATS, INFO, MOVES
from faunalake.scratch import materialize
from faunalake.sources.tables import read_table, read_warehouse_tables

LARGEST_TOP_N = 3


def creature_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize all five tables into one row per creature id, joining on any of its names."""
    tables = read_warehouse_tables(spark, data_dir)
    names = creature_names(tables[INFO])

    def with_creature_id(facts: DataFrame) -> DataFrame:
        return facts.distinct().join(names, "creature_name")

    stats = tables[BASE_STATS].drop("id").filter(col("base_stat_name").isNotNull())
    max_stats = (
        with_creature_id(stats)
        .groupBy("creature_id", "base_stat_name")
        .max("base_stat")
    )
    aggregations = [
        (
            with_creature_id(tables[GENERATIONS]),
            _collect_sorted_set("generation_name").alias("generations"),
        ),
        (
            with_creature_id(tables[HABITATS]),
            _collect_sorted_set("habitat").alias("habitats"),
        ),
        (
            with_creature_id(movesets(tables[MOVES])),
            count_distinct("move_id").alias("n_moves"),
        ),
        (max_stats, F.sum("max(base_stat)").alias("stat_total")),
    ]
    overview = (
        filter_with_creature_id(tables[INFO])
        .groupBy("creature_id")
        .agg(
            _collect_sorted_set("name").alias("creature_names"),
            _collect_sorted_set("types").alias("type_names"),
            *[F.max(measure).alias(measure) for measure in MEASURES],
        )
    )
    for facts, agg_expr in aggregations:
        overview = overview.join(
            facts.groupBy("creature_id").agg(agg_expr), "creature_id", "left"
        )
    defaults = {"generations": array(), "habitats": array(), "n_moves": lit(0)}
    return overview.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def generation_habitat_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct creatures over a cube of generation, habitat and type.

    `rolled_up` is the grouping id, a bitmask of rolled-up dimensions (generation 4, habitat 2,
    type 1). It distinguishes subtotals from null dimension values.
    """
    creatures = (
        filter_with_creature_id(read_table(spark, data_dir, INFO))
        .select("creature_id", "name", "types")
        .toDF("creature_id", "creature_name", "type_name")
        .distinct()
    )
    generations, habitats = (
        read_table(spark, data_dir, table).distinct()
        for table in (GENERATIONS, HABITATS)
    )
    memberships = generations.join(habitats, "creature_name", "full")
    creatures = creatures.join(memberships, "creature_name", "left")
    dimensions = ["generation_name", "habitat", "type_name"]
    totals = creatures.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count_distinct("creature_id").alias("n"),
    )
    return totals.select("rolled_up", *dimensions, "n")


def type_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures per type pair, and single-type creatures per type.

    Creatures are aggregated by type set first, so pairs are generated from only a few sets.
    """
    type_sets = (
        filter_with_creature_id(read_table(spark, data_dir, INFO))
        .filter(col("types").isNotNull())
        .groupBy("creature_id")
        .agg(_collect_sorted_set("types").alias("types"))
        .groupBy("types")
        .agg(count("*").alias("n"))
    )
    remaining_types = F.slice("types", col("index") + 2, size("types"))
    return (
        type_sets.select("*", posexplode("types").alias("index", "type_a"))
        .withColumn("type_b", explode_outer(remaining_types))
        .filter(col("type_b").isNotNull() | (size("types") == 1))
        .groupBy("type_a", "type_b")
        .agg(F.sum("n").alias("n"))
        .withColumn("share", col("n") / type_sets.select(F.sum("n")).scalar())
    )


def largest_per_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tallest and three heaviest creatures per habitat, including ties."""
    info = read_table(spark, data_dir, INFO)
    creature_habitats = resolve_creature_ids(
        read_table(spark, data_dir, HABITATS), info, "habitat"
    )
    measurements = creature_habitats.join(creature_measures(info), "creature_id")
    largest = top_with_ties(
        measurements, ["habitat", "measure"], "amount", LARGEST_TOP_N
    )
    return largest.select("habitat", "measure", "creature_id", "amount", "place")


def size_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each creature's global rank and percentile by height and by weight."""
    info = read_table(spark, data_dir, INFO)
    histogram = materialize(
        cumulative_histogram(creature_measures(info), ["measure"], "amount")
    )
    n_at_most = col("n_at_most")
    n_total = col("n_total")
    ranked, output_cols = creature_sizes(info), []
    for measure in MEASURES:
        rank_lookup = histogram.filter(col("measure") == measure).select(
            col("amount").alias(measure),
            (n_total - n_at_most + 1).alias(f"{measure}_rank"),
            (n_at_most / n_total).alias(f"{measure}_percentile"),
        )
        ranked = ranked.join(rank_lookup, measure, "left")
        output_cols += rank_lookup.columns
    return ranked.select("creature_id", *output_cols)


def _collect_sorted_set(column: str) -> Column:
    return sort_array(collect_set(column))
