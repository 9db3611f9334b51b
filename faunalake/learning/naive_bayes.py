"""Naive Bayes over sparse tokens, with the model stored as one row of label weights per token.

Tokens and labels can both grow with the catalogue, so the model is joined to the data and never
collected. Weights are fixed-point integers, so their sums do not depend on aggregation order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    log,
    min_by,
    size,
    struct,
)

from faunalake.operators.frames import spread, union_all
from faunalake.operators.skew import lookup_join, salted_join
from faunalake.scratch import materialize_with_metrics

# Pseudocount added to each token, split across the classes in proportion to their priors.
SMOOTHING = 8.0
# Weights are many times larger in memory than on disk, so broadcasts are capped by weight count.
MAX_BROADCAST_WEIGHTS = 500_000

_FIXED_POINT_SCALE = 1_000_000


def classify(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the ids in `labels` and return `id, predicted` for every id in `tokens`.

    `tokens` has distinct `id, token` rows and is read several times. `labels` has one `id, label`
    row per id. Ties are broken by label sort order. Without labels every prediction is null.
    """
    tokens = tokens.toDF("id", "token")
    labels = labels.toDF("id", "label")
    label_counts, label_metrics = materialize_with_metrics(
        labels.groupBy("label").agg(count("*").alias("size")),
        total=F.sum("size"),
        greatest=F.max("size"),
        commonest=min_by("label", struct(-col("size"), "label")),
    )
    if not label_metrics["total"]:
        return tokens.select(
            "id", lit(None).cast("string").alias("predicted")
        ).distinct()

    # A weight is a token's log-likelihood for a label, relative to labels it never occurred with.
    prior = col("size") / label_metrics["total"]
    evidence = struct(
        "label",
        _fixed_point_log(prior).alias("prior"),
        _fixed_point_log(1 + col("count") / (prior * SMOOTHING)).alias("weight"),
    )
    n_tokens = tokens.count()
    examples = spread(tokens, "id", n_rows=n_tokens).join(labels, "id")
    token_label_counts = (
        examples.groupBy("token", "label").count().join(label_counts, "label")
    )
    model, model_metrics = materialize_with_metrics(
        token_label_counts.groupBy("token").agg(
            collect_list(evidence).alias("evidence"), F.sum("count").alias("count")
        ),
        labels_per_token=F.sum(size("evidence") * col("count")) / F.sum("count"),
    )

    # Explode weights only after partitioning by id, with partitions sized for the exploded rows.
    # A broadcast join preserves that partitioning, so Spark skips the second shuffle.
    n_weights = n_tokens * (1 + (model_metrics["labels_per_token"] or 0))
    weighted_tokens = _join_token_weights(tokens, model, n_tokens, n_weights)

    # Among labels with no weight for any of an id's tokens, only the majority label can win.
    default = struct(
        lit(label_metrics["commonest"]).alias("label"),
        _fixed_point_log(lit(label_metrics["greatest"]) / label_metrics["total"]).alias(
            "prior"
        ),
        lit(0).cast("long").alias("weight"),
    )
    with_default = coalesce(array_append("evidence", default), array(default))
    return (
        spread(weighted_tokens, "id", n_rows=n_weights)
        .select("id", explode(with_default).alias("evidence"))
        .groupBy("id", col("evidence.label").alias("label"))
        .agg((F.max("evidence.prior") + F.sum("evidence.weight")).alias("score"))
        .groupBy("id")
        .agg(min_by("label", struct(-col("score"), "label")).alias("predicted"))
    )


def _join_token_weights(
    tokens: DataFrame, model: DataFrame, n_tokens: int, n_weights: float
) -> DataFrame:
    """Return `id, evidence` per row of `tokens`, with null evidence for tokens not in the model.

    Frequent tokens account for most of the work, so their weights are joined after the shuffle by
    id. Rare tokens that do not fit in `MAX_BROADCAST_WEIGHTS` use a salted join before that
    shuffle, so no task has to hold the whole model.
    """
    min_count, rare_weights_per_token = _plan_broadcast_split(model)
    is_frequent = col("count") >= min_count
    frequent_weights = model.filter(is_frequent).select("token", "evidence")
    evidence = col("evidence")
    if min_count:
        frequent_tokens = broadcast(frequent_weights.select("token"))
        rare_weights = model.filter(~is_frequent).select(
            "token", evidence.alias("rare_evidence")
        )
        rare_tokens = tokens.join(frequent_tokens, "token", "left_anti")
        n_rows = n_tokens * (1 + rare_weights_per_token)
        joined = salted_join(
            rare_tokens, rare_weights, ["token"], "left", n_rows=n_rows
        )
        tokens = union_all([tokens.join(frequent_tokens, "token", "left_semi"), joined])
        evidence = coalesce(evidence, "rare_evidence")
    by_id = spread(tokens, "id", n_rows=n_weights)
    weighted_tokens = lookup_join(by_id, frequent_weights, ["token"], "left", n_weights)
    return weighted_tokens.select("id", evidence.alias("evidence"))


def _plan_broadcast_split(model: DataFrame) -> tuple[int, float]:
    """Return the minimum token count to broadcast and the mean rare weights per training token.

    Both are 0 if the whole model fits. Only one row per power-of-two count bucket is collected.
    """
    n_labels = size("evidence")
    buckets = (
        model.groupBy(length(F.bin("count")).alias("bits"))
        .agg(
            F.sum(n_labels).alias("weights"),
            F.sum("count").alias("examples"),
            F.sum(n_labels * col("count")).alias("work"),
        )
        .collect()
    )
    remaining_capacity = MAX_BROADCAST_WEIGHTS
    for bucket in sorted(buckets, reverse=True):
        remaining_capacity -= bucket.weights
        if remaining_capacity < 0:
            n_rare_weights = sum(
                other.work for other in buckets if other.bits <= bucket.bits
            )
            return 2**bucket.bits, n_rare_weights / sum(
                other.examples for other in buckets
            )
    return 0, 0.0


def _fixed_point_log(value: Column) -> Column:
    return (log(value) * _FIXED_POINT_SCALE).cast("long")
