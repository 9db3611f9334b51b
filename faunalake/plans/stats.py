"""Reports on base stats."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    lit,
    mean,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
)

from faunalake.operators.ranking import exact_medians, top_with_ties
from faunalake.operators.skyline import skyline
from faunalake.plans.creatures import (
    creature_types,
    filter_with_creature_id,
    pivot_base_stats,
    stat_profiles,
    stat_total,
)
from faunalake.schemas import BASE_STATS, INFO, STAT_NAMES
from faunalake.scratch import materialize
from faunalake.sources.tables import read_table

STRONGEST_TOP_N = 5


def base_stats_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot base stats to one row per creature, with a column per stat and their total."""
    return pivot_base_stats(read_table(spark, data_dir, BASE_STATS)).select(
        "*", stat_total()
    )


def strongest_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five creatures by stat total for each type, including ties."""
    totals_df = _read_profiles_with_types(spark, data_dir).select(
        "type_name", "creature_id", stat_total()
    )
    return top_with_ties(totals_df, ["type_name"], "total", STRONGEST_TOP_N)


def unbeaten_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creatures on each type's skyline (Pareto front) over the six stats."""
    profiles_df = materialize(_read_profiles_with_types(spark, data_dir))
    skyline_df = skyline(profiles_df, "type_name", STAT_NAMES)
    non_dominated_df = profiles_df.join(skyline_df, skyline_df.columns, "left_semi")
    return non_dominated_df.select("type_name", "creature_id", stat_total())


def stat_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, mean, exact median and standard deviation per type and stat."""
    values_df = (
        filter_with_creature_id(read_table(spark, data_dir, BASE_STATS))
        .filter(col("base_stat_name").isNotNull() & col("base_stat").isNotNull())
        .groupBy("creature_id", "base_stat_name")
        .agg(F.max("base_stat").alias("value"))
        .join(creature_types(read_table(spark, data_dir, INFO)), "creature_id")
    )
    group_keys = ["type_name", "base_stat_name"]
    summary_df = values_df.groupBy(*group_keys).agg(
        count("*").alias("n"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        mean("value").alias("mean_value"),
        stddev_samp("value").alias("std_dev"),
    )
    medians_df = exact_medians(values_df, group_keys, "value").withColumnRenamed(
        "median", "median_value"
    )
    return summary_df.join(medians_df, group_keys).select(
        *group_keys, "n", "lowest", "highest", "mean_value", "median_value", "std_dev"
    )


def stat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for all 15 stat pairs, or null if either stat is constant."""

    def build_correlation_struct(a: str, b: str) -> Column:
        correlation = try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))
        return struct(
            lit(a).alias("stat_a"),
            lit(b).alias("stat_b"),
            count("*").alias("n"),
            correlation.alias("correlation"),
        )

    pairs = array(
        *[
            build_correlation_struct(a, b)
            for a, b in combinations(sorted(STAT_NAMES), 2)
        ]
    )
    profiles_df = stat_profiles(read_table(spark, data_dir, BASE_STATS))
    return profiles_df.agg(pairs.alias("pairs")).select(inline("pairs"))


def _read_profiles_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles_df = stat_profiles(read_table(spark, data_dir, BASE_STATS))
    return profiles_df.join(
        creature_types(read_table(spark, data_dir, INFO)), "creature_id"
    )
