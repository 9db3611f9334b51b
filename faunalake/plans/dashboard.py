"""The six dashboard queries, computed from the full staging views."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, try_divide

from faunalake.operators.frames import union_with_label
from faunalake.plans.staging import read_rows


def count_creatures_by(view: DataFrame, group_col: str) -> DataFrame:
    """Count distinct ids per `group_col` as `n`. The id is the first column of every view."""
    return view.groupBy(group_col).agg(count_distinct(view.columns[0]).alias("n"))


def with_share(counts: DataFrame) -> DataFrame:
    """Add a `share` column with each row's `n` as a fraction of the total."""
    return counts.withColumn(
        "share", try_divide("n", counts.select(F.sum("n")).scalar())
    )


def move_counts(moves_view: DataFrame) -> DataFrame:
    """Count distinct move names per creature, returning `creature_id, creature_name, n`."""
    # Group by a struct: with the plain name column, Spark would reuse the join's partitioning
    # and not split skewed partitions.
    by_creature = moves_view.groupBy(
        struct("creature_id", "creature_name").alias("creature")
    )
    return by_creature.agg(count_distinct("creature_move").alias("n")).select(
        "creature.*", "n"
    )


def filter_to_max(sizes_view: DataFrame, measure: str) -> DataFrame:
    """Return `id, creature_name, measure` for creatures tied for the maximum, without sorting."""
    max_rows = sizes_view.filter(
        col(measure) == sizes_view.select(F.max(measure)).scalar()
    )
    return max_rows.groupBy("id", "creature_name").agg(F.max(measure).alias(measure))


def build_dashboard_answers(read_view: Callable[[str], DataFrame]) -> DataFrame:
    """Union all six results as `question, label, creature_id, amount`, reading via `read_view`."""
    sizes = read_view("stg_physical_stats")
    group_metrics = {
        "generation": count_creatures_by(
            read_view("stg_generations"), "creature_generation"
        ),
        "habitat": count_creatures_by(read_view("stg_habitats"), "creature_habitat"),
        "type": count_creatures_by(read_view("stg_types"), "creature_types"),
    }
    creature_metrics = {
        "moves": move_counts(read_view("stg_moves")),
        "tallest": filter_to_max(sizes, "creature_height"),
        "heaviest": filter_to_max(sizes, "creature_weight"),
    }
    answers = {
        **{key: df.toDF("label", "amount") for key, df in group_metrics.items()},
        **{
            key: df.toDF("creature_id", "label", "amount")
            for key, df in creature_metrics.items()
        },
    }
    return union_with_label("question", answers).select(
        "question", "label", "creature_id", "amount"
    )


def dashboard_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all six dashboard queries in one report."""
    return build_dashboard_answers(partial(read_rows, spark, data_dir))


def count_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creatures in each generation."""
    return count_creatures_by(
        read_rows(spark, data_dir, "stg_generations"), "creature_generation"
    )


def count_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creatures in each habitat."""
    return count_creatures_by(
        read_rows(spark, data_dir, "stg_habitats"), "creature_habitat"
    )


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature count and share per type. A creature with two types counts in both."""
    return with_share(
        count_creatures_by(read_rows(spark, data_dir, "stg_types"), "creature_types")
    )


def moves_per_creature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the moves each creature learns, excluding moves with no accuracy value."""
    return move_counts(read_rows(spark, data_dir, "stg_moves"))


def tallest_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which creatures are the tallest? All ties are kept."""
    return filter_to_max(
        read_rows(spark, data_dir, "stg_physical_stats"), "creature_height"
    )


def heaviest_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heaviest creatures, including all ties."""
    return filter_to_max(
        read_rows(spark, data_dir, "stg_physical_stats"), "creature_weight"
    )
