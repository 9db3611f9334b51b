"""Creature attributes from the warehouse, deduplicated across repeated loads.

The five tables are append-only and have no primary keys. When loads have conflicting numeric
values, the reports use the maximum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays, when

from faunalake.operators.frames import spread
from faunalake.schemas import STAT_NAMES

MEASURES = ("height", "weight")


def filter_with_creature_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null `id` and rename that column to `creature_id`."""
    return df.filter(col("id").isNotNull()).withColumnRenamed("id", "creature_id")


def creature_names(info: DataFrame) -> DataFrame:
    """Return distinct `creature_id, creature_name` pairs. Ids and names are many-to-many."""
    names = filter_with_creature_id(info).select(
        "creature_id", col("name").alias("creature_name")
    )
    return names.filter(col("creature_name").isNotNull()).distinct()


def creature_types(info: DataFrame) -> DataFrame:
    """Return distinct `creature_id, type_name` pairs."""
    types = filter_with_creature_id(info).select(
        "creature_id", col("types").alias("type_name")
    )
    return types.filter(col("type_name").isNotNull()).distinct()


def creature_sizes(info: DataFrame) -> DataFrame:
    """Return the maximum `height` and `weight` for each `creature_id`."""
    return (
        filter_with_creature_id(info)
        .groupBy("creature_id")
        .agg(*[F.max(m).alias(m) for m in MEASURES])
    )


def creature_measures(info: DataFrame) -> DataFrame:
    """Unpivot `creature_sizes` to `creature_id, measure, amount`, dropping null amounts."""
    amounts = explode(map_from_arrays(lit(list(MEASURES)), array(*MEASURES)))
    unpivoted = creature_sizes(info).select(
        "creature_id", amounts.alias("measure", "amount")
    )
    return unpivoted.filter(col("amount").isNotNull())


def pivot_base_stats(base_stats: DataFrame) -> DataFrame:
    """Pivot the six base stats into columns, one row per `creature_id`. Missing stats are null."""
    max_stat_exprs = [
        F.max(when(col("base_stat_name") == name, col("base_stat"))).alias(name)
        for name in STAT_NAMES
    ]
    return (
        filter_with_creature_id(base_stats).groupBy("creature_id").agg(*max_stat_exprs)
    )


def stat_profiles(base_stats: DataFrame) -> DataFrame:
    """Return the `pivot_base_stats` rows for creatures that have all six stats."""
    return pivot_base_stats(base_stats).dropna()


def stat_total() -> Column:
    """Sum the six stat columns from `pivot_base_stats`. The total is null if any stat is null."""
    return sum(col(name) for name in STAT_NAMES).alias("total")


def movesets(moves: DataFrame) -> DataFrame:
    """Return distinct `creature_name, move_id` pairs, regardless of move accuracy."""
    creature_moves = moves.select(
        col("learned_by_creature").alias("creature_name"), "move_id"
    )
    return creature_moves.filter(col("creature_name").isNotNull()).distinct()


def resolve_creature_ids(
    df: DataFrame, info: DataFrame, column: str, n_rows: int = 0
) -> DataFrame:
    """Join on exact creature name and return distinct, non-null `creature_id, column` pairs.

    For large inputs, pass the expected row count as `n_rows` to repartition matches with `spread`.
    """
    pairs = (
        df.select("creature_name", column).filter(col(column).isNotNull()).distinct()
    )
    matched = pairs.join(creature_names(info), "creature_name").select(
        "creature_id", column
    )
    if n_rows:
        matched = spread(matched, "creature_id", column, n_rows=n_rows)
    return matched.distinct()


def movesets_by_id(moves: DataFrame, info: DataFrame) -> DataFrame:
    """Return `movesets` as distinct `creature_id, move_id`, with partitions sized by row count."""
    n_rows = moves.count()
    repartitioned = spread(moves, "learned_by_creature", n_rows=n_rows)
    return resolve_creature_ids(movesets(repartitioned), info, "move_id", n_rows)


def count_learners_by_type(learners: DataFrame, info: DataFrame) -> DataFrame:
    """Aggregate distinct `creature_id, move_id` to `move_id, type_name, n_of_type, n_learners`."""
    type_counts = (
        learners.join(creature_types(info), "creature_id")
        .groupBy("type_name", "move_id")
        .agg(count("*").alias("n_of_type"))
    )
    move_totals = learners.groupBy("move_id").agg(count("*").alias("n_learners"))
    return type_counts.join(move_totals, "move_id")
