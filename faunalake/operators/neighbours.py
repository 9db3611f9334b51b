"""Approximate k-nearest-neighbour search for low-dimensional points.

Points are sorted along several randomly rotated and shifted Z-order curves, and each curve is split
into equal-sized blocks that are searched exactly (see Zhang, Li and Jestes, "Efficient parallel
kNN joins for large data in MapReduce"). Partitioning by row index instead of by region keeps blocks
balanced for any distribution, even if most points are identical.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    posexplode,
    sort_array,
)

from faunalake.operators.frames import spread
from faunalake.operators.kernels import to_matrix, register_module_by_value
from faunalake.operators.ranking import exact_percentiles, with_row_index
from faunalake.schemas import LONG, extend_schema
from faunalake.scratch import materialize_with_metrics

# These defaults give about 97% recall in six dimensions, for thousands to millions of points.
N_CURVES = 5
POINTS_PER_BLOCK = 1_024

_QUERY_BATCH_SIZE = 128
_NEIGHBOURS_SCHEMA = "id long, found array<struct<distance:double,neighbour:long>>"


def nearest_neighbours(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    n_curves: int = N_CURVES,
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return `id, place, neighbour, distance` for `k` neighbours per `id`, or all if fewer exist.

    Distances are exact Euclidean distances. Only neighbour selection is approximate, and it is
    exact when all points fit in one block. The result is deterministic.
    """
    points, metrics = materialize_with_metrics(points.select("id", *axes), n=count("*"))
    n_blocks = metrics["n"] // max(points_per_block, k + 1)
    if n_blocks > 1:
        indexed = with_row_index(
            _project_onto_curves(points, axes, n_curves), ["curve", "z", "id"]
        )
        # Each curve contains every point once, so this gives `n_blocks` balanced blocks per curve.
        block_id = expr(
            f"CAST(position AS DECIMAL(19)) * {n_blocks} DIV {metrics['n']}"
        )
        blocks = indexed.select("id", *axes, block_id.alias("block"))
    else:
        blocks = points.withColumn("block", lit("all"))

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        return _find_block_neighbours(
            block["id"].to_numpy(), to_matrix(block, axes).astype(np.float64), k
        )

    top_k = F.slice(sort_array(array_distinct(flatten(collect_list("found")))), 1, k)
    return (
        spread(blocks, "block")
        .groupBy("block")
        .applyInArrow(search_block, _NEIGHBOURS_SCHEMA)
        .repartition("id")
        .groupBy("id")
        .agg(top_k.alias("best"))
        .select("id", posexplode("best"))
        .select("id", (col("pos") + 1).alias("place"), "col.neighbour", "col.distance")
    )


def _project_onto_curves(
    points: DataFrame, axes: Sequence[str], n_curves: int
) -> DataFrame:
    """Replicate each point once per `curve` and add its Z-order value `z` on that curve."""
    values = points.select(posexplode(array(*axes)).alias("axis", "value"))
    percentiles = exact_percentiles(
        values, ["axis"], "value", {"low": 5, "centre": 50, "high": 95}
    )
    low, centre, high = np.array(sorted(percentiles.collect()), np.float64)[:, -3:].T
    scale = np.mean(high - low) / 2 or 1.0
    rng = np.random.default_rng(0)
    rotations = [
        np.linalg.qr(rng.normal(size=(len(axes),) * 2))[0] for _ in range(n_curves)
    ]
    shifts = rng.uniform(0, 0.5, (n_curves, len(axes)))

    def add_z_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = (to_matrix(batch, axes) - centre) / scale
            for curve, (rotation, shift) in enumerate(zip(rotations, shifts)):
                unit_coords = (
                    np.arctan(scaled @ rotation / 2) / (2 * np.pi) + 0.25 + shift
                )
                curve_batch = batch.append_column("curve", pa.repeat(curve, len(batch)))
                yield curve_batch.append_column("z", pa.array(_z_order(unit_coords)))

    return points.mapInArrow(
        add_z_values, extend_schema(points.schema, curve=LONG, z=LONG)
    )


def _z_order(unit_coords: np.ndarray) -> np.ndarray:
    n_bits = 62 // unit_coords.shape[1]
    cells = (unit_coords.T * 2**n_bits).astype(np.int64, order="C")
    z = np.zeros(len(unit_coords), np.int64)
    for bit in reversed(range(n_bits)):
        for cell in cells:
            z = (z << 1) | ((cell >> bit) & 1)
    return z


def _find_block_neighbours(ids: np.ndarray, points: np.ndarray, k: int) -> pa.Table:
    """Find each point's `k` nearest neighbours within a block, breaking ties by row order."""
    k = min(k, len(ids) - 1)
    points = points - points[0]
    squared_norms = np.square(points).sum(axis=1)
    nearest = np.empty((len(ids), k), np.int64)
    for start in range(0, len(ids), _QUERY_BATCH_SIZE):
        queries = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(ids)))
        dist_scores = np.einsum(
            "qa,ap->qp", -2 * points[queries], np.ascontiguousarray(points.T)
        )
        dist_scores += squared_norms
        selected = queries
        for rank in range(k):
            dist_scores[queries - start, selected] = np.inf
            selected = nearest[queries, rank] = dist_scores.argmin(axis=1)
    distances = np.sqrt(np.square(points[nearest] - points[:, None]).sum(axis=2))
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), ids[nearest].ravel()], ["distance", "neighbour"]
    )
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * k
    return pa.table({"id": ids, "found": pa.ListArray.from_arrays(offsets, neighbours)})


register_module_by_value(__name__)
