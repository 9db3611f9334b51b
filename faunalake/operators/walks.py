"""Link chain traversal by pointer jumping, where each pass quadruples the distance covered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from faunalake.operators.frames import union_all
from faunalake.scratch import materialize_with_metrics

_SPAN_GROWTH_FACTOR = 4


def walk_links(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Return `origin, node, step` for every node reachable from each start node (step 0).

    `links` has `node, target` with at most one target per node, and `starts` has `node`. A walk
    ends at a node with no outgoing link, or just before it would revisit a node.
    """
    # One table holds both the visited nodes and the jumps of `span` links, which have a null step.
    visits = starts.select("node", "node", lit(0).cast("long")).toDF(
        "origin", "node", "step"
    )
    state = union_all([visits, links.select("node", "target").toDF("origin", "node")])
    span = 1
    while True:
        state, metrics = materialize_with_metrics(
            _extend_walks(state, span), farthest=F.max("step")
        )
        span *= _SPAN_GROWTH_FACTOR
        if metrics["farthest"] != span - 1:
            return state.filter(col("step").isNotNull())


def _extend_walks(state: DataFrame, span: int) -> DataFrame:
    """Run one pointer-jumping pass. Visit rows keep every hop; jump rows keep only the last."""
    is_jump = col("step").isNull()
    jumps = state.filter(is_jump).drop("step")
    hop_cols = [f"after_{n_jumps}" for n_jumps in range(_SPAN_GROWTH_FACTOR)]
    paths = state.withColumnRenamed("node", hop_cols[0])
    for src_col, dst_col in zip(hop_cols, hop_cols[1:]):
        paths = paths.join(jumps.toDF(src_col, dst_col), src_col, "left")
    return (
        paths.select(
            "origin", "step", posexplode(array(*hop_cols)).alias("n_jumps", "node")
        )
        .filter(
            col("node").isNotNull()
            & (~is_jump | (col("n_jumps") == _SPAN_GROWTH_FACTOR - 1))
        )
        .groupBy("origin", "node", is_jump.alias("is_jump"))
        .agg(F.min(col("step") + col("n_jumps").cast("long") * span).alias("step"))
        .drop("is_jump")
    )
