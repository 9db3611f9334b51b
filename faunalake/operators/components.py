"""Connected components by iterative graph contraction.

Each task contracts the subgraph in its partition. Every node is then assigned its lowest-ranked
local root across all tasks, and the edges between different roots form the next, smaller graph.
Ranks are re-randomized by hashing in each iteration, which shrinks any graph by a constant
fraction per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis").
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from faunalake.operators.kernels import rebatch_to_tables, register_module_by_value
from faunalake.operators.skew import lookup_join
from faunalake.scratch import materialize, materialize_with_metrics

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for each endpoint of the undirected, non-null edges `a, b`.

    Each component is identified by its smallest node. Node ids may be numbers or strings.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    contractions = []
    for seed in count():
        # Rebalance to co-locate each node's edges, coalesce small partitions and split skewed ones.
        ranked = edges.hint("rebalance", "a").select(
            "a",
            "b",
            *[xxhash64(lit(seed), side).alias(f"{side}_rank") for side in "ab"],
        )
        local_roots = materialize(
            ranked.mapInArrow(
                _emit_local_roots, f"node {node_type}, root {node_type}, rank long"
            )
        )
        assignments = local_roots.groupBy("node").agg(
            F.min(struct("rank", "root"))["root"].alias("label"),
            (F.min("root") != F.max("root")).alias("disputed"),
        )
        labels, metrics = materialize_with_metrics(
            assignments, n_disputed=count_if("disputed")
        )
        contractions.append(labels.drop("disputed"))
        if not metrics["n_disputed"]:
            return _relabel_by_min_node(_compose_contractions(contractions))
        edges = _contract_edges(local_roots, contractions[-1])


def _contract_edges(local_roots: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        local_roots.join(labels.toDF("node", "a"), "node")
        .join(labels.toDF("root", "b"), "root")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _compose_contractions(contractions: list[DataFrame]) -> DataFrame:
    """Resolve each node's final label by composing the contractions, smallest graph first."""
    resolved = contractions[-1]
    for labels in reversed(contractions[:-1]):
        resolved = labels.join(resolved.toDF("label", "final"), "label", "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    return materialize(resolved) if len(contractions) > 1 else resolved


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["label"]).select("node", "component")


def _emit_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node connected to it within each chunk of edges."""
    for edges in rebatch_to_tables(batches, MAX_EDGES_IN_MEMORY):
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate(
            [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
        )
        by_rank = np.argsort(ranks)
        positions = np.argsort(by_rank)
        roots = by_rank[
            _find_component_roots(*np.split(positions[codes], 2), len(nodes))[positions]
        ]
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(roots), "rank": ranks[roots]}
        )


def _find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Run vectorized union-find: link larger roots to smaller ones, then compress paths."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


register_module_by_value(__name__)
