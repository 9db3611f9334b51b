"""PageRank on an undirected bipartite graph.

Scores only propagate from one side to the other, so each pass over the edges can carry one side's
scores for two consecutive iterations, which halves the number of passes. The edges of high-degree
nodes are salted, and only those nodes' scores are replicated across salt buckets.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from faunalake.operators.skew import MAX_BROADCAST_ROWS, ROWS_PER_PIECE
from faunalake.scratch import materialize, materialize_with_metrics
from faunalake.session import run_concurrently

_ITERATIONS_PER_CHECKPOINT = 7


class _Side(NamedTuple):
    """One side of the graph. Its `nodes` have numeric IDs, which join faster than names."""

    name: str
    nodes: DataFrame
    n_nodes: int
    max_degree: int


def bipartite_pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_bucket: int = ROWS_PER_PIECE,
) -> dict[str, DataFrame]:
    """Return `node, score` for each of the two columns of `edges`. Edges must be distinct."""
    edges = materialize(edges)
    sides = run_concurrently(
        edges.sparkSession, lambda name: _build_side(edges, name), edges.columns
    )
    source, target = sides.values()
    base_score = lit(1 / max(source.n_nodes + target.n_nodes, 1))
    edges = materialize(_index_edges(edges, [source, target], edges_per_bucket))

    def propagate(scores: DataFrame, source: _Side, target: _Side) -> DataFrame:
        new_scores = [
            (
                (1 - damping) * base_score + damping * F.sum(col(name) / col("degree"))
            ).alias(name)
            for name in ("earlier", "later")
        ]
        edge_scores = _join_scores_to_edges(
            edges, scores, source, target, edges_per_bucket
        )
        return edge_scores.groupBy(target.name).agg(
            count("*").alias("degree"), *new_scores
        )

    initial = source.nodes.select("number", "degree", base_score, base_score)
    scores = propagate(
        initial.toDF(source.name, "degree", "earlier", "later"), source, target
    )
    scores = scores.withColumn("earlier", base_score)
    for iteration in range(2, iterations + 1):
        source, target = target, source
        scores = propagate(scores, source, target)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = materialize(scores)
    return {
        target.name: _named(scores, target, "later"),
        source.name: _named(propagate(scores, target, source), source, "earlier"),
    }


def _build_side(edges: DataFrame, name: str) -> _Side:
    degrees = edges.groupBy(col(name).alias("node")).agg(count("*").alias("degree"))
    indexed = degrees.withColumn("number", monotonically_increasing_id())
    nodes, metrics = materialize_with_metrics(
        indexed, n=count("*"), widest=F.max("degree")
    )
    return _Side(name, nodes, metrics["n"], metrics["widest"] or 0)


def _index_edges(
    edges: DataFrame, sides: list[_Side], edges_per_bucket: int
) -> DataFrame:
    """Replace edge endpoints with numeric node IDs and add a salt for each endpoint."""
    edge_hash = xxhash64(*edges.columns)
    columns = []
    for side in sides:
        degree_col = f"{side.name}_degree"
        id_col = f"{side.name}_number"
        edges = edges.join(side.nodes.toDF(side.name, degree_col, id_col), side.name)
        salt = pmod(edge_hash, _salt_bucket_count(degree_col, edges_per_bucket))
        columns += [col(id_col).alias(side.name), salt.alias(f"{side.name}_piece")]
    return edges.select(*columns)


def _join_scores_to_edges(
    edges: DataFrame,
    scores: DataFrame,
    source: _Side,
    target: _Side,
    edges_per_bucket: int,
) -> DataFrame:
    """Join the source side's scores to its edges. Spark reuses edge shuffles across passes."""
    can_broadcast = source.n_nodes <= min(target.n_nodes, MAX_BROADCAST_ROWS)
    if can_broadcast and target.max_degree <= edges_per_bucket:
        # Partition the edges by target so the downstream aggregation needs no shuffle.
        return edges.repartition(target.name).join(broadcast(scores), source.name)
    join_keys = [source.name]
    if source.max_degree > edges_per_bucket:
        join_keys.append(f"{source.name}_piece")
        salts = sequence(lit(0), _salt_bucket_count("degree", edges_per_bucket) - 1)
        scores = scores.withColumn(join_keys[-1], explode(salts))
    return edges.join(scores.hint("shuffle_hash"), join_keys)


def _salt_bucket_count(degree_col: str, edges_per_bucket: int) -> Column:
    return ceil(col(degree_col) / edges_per_bucket)


def _named(scores: DataFrame, side: _Side, score_col: str) -> DataFrame:
    scores_by_id = scores.select(side.name, score_col).toDF("number", "score")
    return side.nodes.join(scores_by_id, "number").select("node", "score")
