"""Classifiers that predict a creature's type and habitat from its other attributes.

Labelled creatures whose id is a multiple of five are held out to measure accuracy. Neither names
nor ids are used as features.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    mode,
    size,
    try_divide,
    when,
    xxhash64,
)

from faunalake.learning.naive_bayes import classify
from faunalake.learning.results import store_with_evaluation
from faunalake.operators.frames import union_all
from faunalake.plans.creatures import (
    resolve_creature_ids,
    creature_sizes,
    creature_types,
    filter_with_creature_id,
    movesets_by_id,
    pivot_base_stats,
)
from faunalake.schemas import BASE_STATS, HABITATS, INFO, MOVES, STAT_NAMES
from faunalake.scratch import materialize, short_lived_stages
from faunalake.session import run_concurrently, small_scan_tasks
from faunalake.sources.tables import read_warehouse_tables

HOLDOUT_MODULUS = 5


def predict_creature_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each creature's type from moves, stats and size. Trains on single-type creatures."""
    tables = read_warehouse_tables(spark, data_dir)
    return _fit_predict(
        "type",
        tables[INFO],
        _extract_features(tables),
        creature_types(tables[INFO]),
        output,
    )


def fill_missing_habitats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a habitat for every creature from its types, moves, stats and size."""
    tables = read_warehouse_tables(spark, data_dir)
    info = tables[INFO]
    type_features = creature_types(info).select(
        "creature_id", _hash_feature("type", col("type_name"))
    )
    habitats = resolve_creature_ids(tables[HABITATS], info, "habitat")
    return _fit_predict(
        "habitat",
        info,
        union_all([_extract_features(tables), type_features]),
        habitats,
        output,
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return `n_test, accuracy, baseline_accuracy`, using a majority-class baseline."""
    df = predictions.toDF("creature_id", "data_split", "known", "predicted")
    label = col("known")
    majority_label = df.filter("data_split = 'train'").select(
        mode(label, deterministic=True)
    )
    test_set = df.filter("data_split = 'test'").withColumn(
        "commonest", majority_label.scalar()
    )
    return test_set.agg(
        count("*").alias("n_test"),
        F.mean((label == col("predicted")).cast("int")).alias("accuracy"),
        F.mean((label == col("commonest")).cast("int")).alias("baseline_accuracy"),
    )


@short_lived_stages()
def _fit_predict(
    subject: str,
    info: DataFrame,
    tokens: DataFrame,
    facts: DataFrame,
    output: str | None,
) -> DataFrame:
    """Train on creatures with exactly one label in the distinct `facts`, then predict for all."""
    labels = (
        facts.toDF("creature_id", "fact")
        .groupBy("creature_id")
        .agg(when(count("*") == 1, F.max("fact")).alias("known"))
    )
    split = (
        when(col("known").isNull(), "unlabelled")
        .when(col("creature_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    ids = filter_with_creature_id(info).select("creature_id").distinct()
    creatures = ids.join(labels, "creature_id", "left").select(
        "creature_id", split.alias("data_split"), "known"
    )
    with small_scan_tasks(info.sparkSession):
        materialized = run_concurrently(
            info.sparkSession, materialize, [creatures, tokens]
        )
        creatures, tokens = materialized.values()
        train_labels = creatures.filter("data_split = 'train'").drop("data_split")
        predicted = classify(tokens, train_labels).toDF(
            "creature_id", f"predicted_{subject}"
        )
        # The materialized table compresses so well that Spark would broadcast over a million rows.
        labelled = creatures.withColumnRenamed("known", f"known_{subject}").hint(
            "shuffle_hash"
        )
        predictions = labelled.join(predicted, "creature_id")
        return store_with_evaluation(predictions, held_out_accuracy, output)


def _extract_features(tables: dict[str, DataFrame]) -> DataFrame:
    """Return `creature_id, token` features for moves, body mass index (BMI) and relative stats.

    Every creature gets a BMI token. Stats are normalized by the creature's own mean, and weight by
    height, because overall strength and size reflect a creature's age more than its class.
    """
    info = tables[INFO]
    moves = movesets_by_id(tables[MOVES], info)
    bmi_bucket = floor((log("weight") - 2 * log("height")) * 3)
    log_stats = [log(name) for name in STAT_NAMES]
    non_null_logs = array_compact(array(*log_stats))
    mean = try_divide(
        aggregate(non_null_logs, lit(0.0), lambda acc, x: acc + x), size(non_null_logs)
    )
    stat_features = [
        _hash_feature(name, floor((value - col("mean")) * 10))
        for name, value in zip(STAT_NAMES, log_stats)
    ]
    stats = pivot_base_stats(tables[BASE_STATS]).withColumn("mean", mean)
    return union_all(
        [
            moves.select("creature_id", _hash_feature("move", col("move_id"))),
            creature_sizes(info).select(
                "creature_id", _hash_feature("build", bmi_bucket)
            ),
            stats.select("creature_id", explode(array(*stat_features)).alias("token")),
        ]
    )


def _hash_feature(namespace: str, value: Column) -> Column:
    return xxhash64(lit(namespace), value).alias("token")
