"""Outlier detection for creature records that are likely data errors.

Each check converts records to log-scale observations, where a type's normal values lie close
together. Each observation gets a robust z-score: its distance from the type's median in IQR-based
standard deviations, which the outliers themselves cannot inflate. The fewer creatures a type has,
the more its statistics shrink towards the global ones. Creatures without a type are scored against
the global statistics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    mean,
    regr_slope,
    rint,
    struct,
    when,
)

from faunalake.operators.frames import first_per_key, union_all
from faunalake.operators.ranking import exact_percentiles
from faunalake.operators.skew import lookup_join
from faunalake.plans.creatures import (
    creature_types,
    filter_with_creature_id,
    count_learners_by_type,
    movesets_by_id,
)
from faunalake.schemas import BASE_STATS, INFO, MOVES
from faunalake.scratch import materialize
from faunalake.sources.tables import read_warehouse_tables

OUTLIER_THRESHOLD = 4.5
# Observation count at which a type's statistics and the global ones are weighted equally.
SHRINKAGE_PRIOR_COUNT = 8

# Log values are quantized to steps of 0.01 so that quartiles can be computed from a histogram.
_LOG_SCALE = 100
_MIN_SPREAD = 0.1 * _LOG_SCALE
_IQR_PER_STDDEV = 1.349
_RECORD_KEY = ["creature_id", "attribute", "value"]
_GLOBAL_PEER_GROUP = "all"


def flag_implausible_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag heights, weights, stats and movesets that are invalid or outliers for their type.

    Returns `creature_id, attribute, value, expected, score, reason`. Weight is compared with the
    type's power law at the record's height, which exposes unit errors, or with all weights if the
    height is missing. A moveset is scored on its size, `n_moves`, and on `move_fit`, the mean
    percentage of its moves' learners that share the creature's type. For a creature with several
    types, each value takes its lowest score. Values of 0 or less are always flagged.
    """
    observations = _build_observations(read_warehouse_tables(spark, data_dir))
    scored = _score_observations(observations.filter(col("value") > 0))
    is_outlier = col("score") > OUTLIER_THRESHOLD
    candidates = lookup_join(
        scored, scored.filter(is_outlier).select(_RECORD_KEY).distinct(), _RECORD_KEY
    )
    direction = when(col("value") > col("expected"), "too_high").otherwise("too_low")
    outliers = first_per_key(candidates, _RECORD_KEY, ["score", "expected"]).filter(
        is_outlier
    )
    non_positive = observations.filter(col("value") <= 0).select(_RECORD_KEY).distinct()
    return union_all(
        [
            outliers.withColumn("reason", direction),
            non_positive.withColumn("reason", lit("not_positive")),
        ]
    )


def _score_observations(observations: DataFrame) -> DataFrame:
    """Compute each record's `expected` value and `score` in each applicable peer group."""
    group_cols = ["peers", "check"]
    quartiles = exact_percentiles(
        observations, group_cols, "reading", {"low": 25, "median": 50, "high": 75}
    )
    robust_stddev = (col("high") - col("low")) / _IQR_PER_STDDEV
    group_stats = _shrink_to_global(
        quartiles.withColumn("spread", robust_stddev), ["median", "spread"]
    )
    score = F.abs(col("reading") - col("median")) / greatest("spread", lit(_MIN_SPREAD))
    expected = rint(10 * exp(col("trend") + col("median") / _LOG_SCALE)) / 10
    joined = lookup_join(observations.filter("judged"), group_stats, group_cols)
    return joined.select(*_RECORD_KEY, expected.alias("expected"), score.alias("score"))


def _shrink_to_global(group_stats: DataFrame, columns: list[str]) -> DataFrame:
    """Shrink `columns` per `peers, check` towards global values, more so for small `n_values`."""
    group_stats = materialize(group_stats)
    global_stats = group_stats.filter(col("peers") == _GLOBAL_PEER_GROUP)
    group_weight = 1 / (1 + (SHRINKAGE_PRIOR_COUNT / col("n_values")) ** 2)

    def shrink(name: str) -> Column:
        global_value = col("overall")[name]
        return (
            global_value + group_weight * (coalesce(name, global_value) - global_value)
        ).alias(name)

    joined = group_stats.join(
        global_stats.select("check", struct(*columns).alias("overall")), "check"
    )
    return joined.select("peers", "check", *map(shrink, columns))


def _build_observations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per record, `peers` and `check`, with `reading` as the scaled log residual.

    Residuals are relative to `trend`. All rows contribute to the group statistics, but only rows
    marked `judged` are scored against them.
    """
    log_height = log("height")
    type_name = col("type_name")
    typed_records = _extract_records(tables).join(
        creature_types(tables[INFO]), "creature_id", "left"
    )
    type_group = concat(lit("type:"), type_name)
    power_law_check = when(log_height.isNotNull(), lit("weight for height"))
    exploded = materialize(
        typed_records.withColumn(
            "peers", explode(array_compact(array(type_group, lit(_GLOBAL_PEER_GROUP))))
        )
        .withColumn(
            "check", explode(array_compact(array(power_law_check, "attribute")))
        )
        .withColumn(
            "judged",
            (col("peers") == coalesce(type_group, lit(_GLOBAL_PEER_GROUP)))
            & (col("check") == coalesce(power_law_check, "attribute")),
        )
    )
    slopes = (
        exploded.filter(col("check") == power_law_check)
        .groupBy("peers", "check")
        .agg(
            count("*").alias("n_values"),
            regr_slope(log("value"), log_height).alias("slope"),
        )
    )
    trend = coalesce(F.round("slope", 6) * log_height, lit(0.0))
    residual = rint((log("value") - trend) * _LOG_SCALE)
    return lookup_join(
        exploded, _shrink_to_global(slopes, ["slope"]), ["peers", "check"], "left"
    ).select(
        *_RECORD_KEY,
        "peers",
        "check",
        "judged",
        trend.alias("trend"),
        residual.alias("reading")
    )


def _extract_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Return distinct `creature_id, attribute, value` across all loads. Weights keep `height`."""

    def record_columns(attribute: Column, value_col: str) -> list[Column | str]:
        return [
            "creature_id",
            attribute.alias("attribute"),
            col(value_col).alias("value"),
        ]

    info = tables[INFO]
    sizes = filter_with_creature_id(info)
    stats = filter_with_creature_id(tables[BASE_STATS])
    moves = materialize(movesets_by_id(tables[MOVES], info))
    records = [
        sizes.select(*record_columns(lit("height"), "height")),
        sizes.select(*record_columns(lit("weight"), "weight"), "height"),
        stats.select(
            *record_columns(concat(lit("stat:"), "base_stat_name"), "base_stat")
        ),
        moves.groupBy("creature_id")
        .count()
        .select(*record_columns(lit("n_moves"), "count")),
        _score_moveset_typicality(moves, info).select(
            *record_columns(lit("move_fit"), "percent")
        ),
    ]
    return union_all(records).dropna(subset=["attribute", "value"]).distinct()


def _score_moveset_typicality(moves: DataFrame, info: DataFrame) -> DataFrame:
    """Return `creature_id, percent`, scoring how typical a moveset is of its best-fitting type."""
    type_shares = count_learners_by_type(moves, info).select(
        "move_id", "type_name", expr("100 * n_of_type DIV n_learners").alias("percent")
    )
    typed_moves = moves.join(creature_types(info), "creature_id")
    return (
        lookup_join(typed_moves, type_shares, ["move_id", "type_name"])
        .groupBy("creature_id", "type_name")
        .agg(mean("percent").alias("percent"))
        .groupBy("creature_id")
        .agg(greatest(ceil(F.max("percent")), lit(1)).alias("percent"))
    )
