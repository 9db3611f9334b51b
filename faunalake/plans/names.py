"""Entity resolution for records that exact-name joins miss or match ambiguously."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    length,
    lit,
    sequence,
    size,
    split,
    substring,
    translate,
    trim,
    when,
)

from faunalake.operators.components import connected_components
from faunalake.operators.frames import union_all, union_with_label
from faunalake.operators.near_text import nearest_within_one_edit
from faunalake.operators.skew import lookup_join, salted_join
from faunalake.plans.creatures import creature_names, filter_with_creature_id
from faunalake.schemas import GENERATIONS, HABITATS, INFO, MOVES, NAME_COLUMNS
from faunalake.scratch import materialize
from faunalake.sources.tables import read_table


def resolve_species_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each creature to a species by exact name or longest hyphen-delimited prefix."""
    species = _read_distinct_names(spark, data_dir, GENERATIONS, HABITATS).filter(
        col("name") != ""
    )
    creatures = creature_names(read_table(spark, data_dir, INFO))
    n_parts = size(split("creature_name", "-"))
    prefixes = creatures.withColumn(
        "parts", explode(sequence(lit(1), n_parts))
    ).withColumn("stem", expr("substring_index(creature_name, '-', parts)"))
    longest_matches = (
        salted_join(prefixes, species.withColumn("stem", col("name")), ["stem"], "left")
        .groupBy(*creatures.columns)
        .agg(F.max(length("name")).alias("length"))
    )
    match_length = col("length")
    match_kind = (
        when(match_length.isNull(), "none")
        .when(match_length == length("creature_name"), "exact")
        .otherwise("form")
    )
    return longest_matches.select(
        *creatures.columns,
        substring("creature_name", 1, match_length).alias("species_name"),
        match_kind.alias("match_kind"),
    )


def counts_with_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures per generation and habitat, by exact name and with species forms included.

    The difference is the dashboard's undercount from joining species to creatures by exact name.
    """
    tables_by_question = {"generation": GENERATIONS, "habitat": HABITATS}
    memberships = union_with_label(
        "question",
        {
            question: read_table(spark, data_dir, table).toDF("label", "species_name")
            for question, table in tables_by_question.items()
        },
    )
    return (
        memberships.distinct()
        .join(resolve_species_forms(spark, data_dir), "species_name")
        .groupBy("question", "label", "creature_id")
        .agg(bool_or(col("match_kind") == "exact").alias("exact"))
        .groupBy("question", "label")
        .agg(count_if("exact").alias("n_exact"), count("*").alias("n_with_forms"))
    )


def suggest_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest creature name within edit distance 1 for each orphaned name reference.

    The comparison ignores ASCII case and leading and trailing spaces.
    """
    known_names = _read_distinct_names(spark, data_dir, INFO)
    referenced_names = _read_distinct_names(
        spark, data_dir, GENERATIONS, HABITATS, MOVES
    )
    orphans = materialize(
        referenced_names.join(known_names, "name", "left_anti").select(
            "name", _normalized_name()
        )
    )
    nearest_matches = nearest_within_one_edit(
        orphans, known_names.select(_normalized_name(), col("name").alias("value"))
    )
    return orphans.join(nearest_matches, "text", "left").select(
        col("name").alias("orphan_name"),
        col("value").alias("suggestion"),
        "distance",
        coalesce("n_nearest", lit(0)).alias("n_candidates"),
    )


def creature_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creature ids into connected components linked by shared names.

    Each id is linked to the minimum id for each of its names, so the edge count is linear rather
    than quadratic in the number of ids per name.
    """
    info = filter_with_creature_id(read_table(spark, data_dir, INFO))
    pairs = materialize(info.select("creature_id", "name").distinct())
    min_ids = pairs.groupBy("name").agg(
        F.min("creature_id").alias("a"), count("*").alias("n")
    )
    edges = lookup_join(pairs.toDF("b", "name"), min_ids.filter(col("n") > 1), ["name"])
    components = connected_components(edges).toDF("creature_id", "group_id")
    grouped = pairs.join(components, "creature_id", "left").withColumn(
        "group_id", coalesce("group_id", "creature_id")
    )
    sizes = grouped.groupBy("group_id").agg(
        count_distinct("creature_id").alias("n_ids"),
        count_distinct("name").alias("n_names"),
    )
    members = grouped.select("creature_id", "group_id").distinct()
    return lookup_join(members, sizes, ["group_id"]).select(
        *members.columns, "n_ids", "n_names"
    )


def _read_distinct_names(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read the distinct non-null creature names from the given warehouse tables as `name`."""
    names = union_all(
        read_table(spark, data_dir, table).select(
            col(NAME_COLUMNS[table]).alias("name")
        )
        for table in tables
    )
    return names.filter(col("name").isNotNull()).distinct()


def _normalized_name() -> Column:
    return translate(trim("name"), ascii_uppercase, ascii_lowercase).alias("text")
