"""Approximate aggregations for fast dashboard refreshes, using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
)

from faunalake.functions.sketches import distinct_sketch
from faunalake.plans.creatures import creature_measures, creature_types
from faunalake.schemas import INFO, MOVES
from faunalake.sources.tables import read_table

SIZE_PERCENTS = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
FREQUENT_PER_MILLE = 5


def approx_distinct_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count and approximate distinct learner count for each move."""
    approx_learners = hll_sketch_estimate(distinct_sketch(col("learned_by_creature")))
    return (
        read_table(spark, data_dir, MOVES)
        .groupBy("move_id")
        .agg(count("*").alias("n_rows"), approx_learners.alias("approx_learners"))
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of height and weight for each type."""
    info = read_table(spark, data_dir, INFO)
    fractions = [percent / 100 for percent in SIZE_PERCENTS]
    estimates = percentile_approx("amount", fractions, QUANTILE_ACCURACY)
    by_percent = map_from_arrays(lit(list(SIZE_PERCENTS)), estimates)
    return (
        creature_measures(info)
        .join(creature_types(info), "creature_id")
        .groupBy("type_name", "measure")
        .agg(count("*").alias("n"), by_percent.alias("by_percent"))
        .select("*", explode("by_percent").alias("pct", "estimate"))
        .select("type_name", "measure", "pct", "n", "estimate")
    )


def approx_frequent_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves that make up at least 0.5% of the moves table, with their row counts.

    Counting one integer column before the shuffle is cheaper than building a heavy-hitter
    sketch, so these estimates happen to be exact.
    """
    moves = read_table(spark, data_dir, MOVES)
    n_rows = moves.select(count("*")).scalar()
    counts = moves.groupBy("move_id").agg(count("*").alias("approx_rows"))
    return counts.filter(col("approx_rows") * 1000 >= n_rows * FREQUENT_PER_MILLE)
