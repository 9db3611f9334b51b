"""The skyline, or Pareto front, of each group of points."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from faunalake.operators.frames import spread
from faunalake.operators.kernels import to_matrix, register_module_by_value
from faunalake.scratch import materialize, materialize_with_metrics

POINTS_PER_BLOCK = 50_000

_MAX_PIVOT_POINTS = 256


def skyline(
    df: DataFrame,
    group_col: str,
    axes: Sequence[str],
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return each group's distinct non-dominated points as `group_col, *axes`, maximizing all axes.

    Groups are hash-partitioned into blocks of bounded size, and dominated points are pruned within
    each block. This repeats while each pass at least halves the data. A front that still spans
    several blocks is resolved exactly, with one task per pair of blocks. Columns must not be null.
    """
    points, metrics = materialize_with_metrics(
        df.select(group_col, *axes).distinct(), n=F.count("*")
    )

    def drop_dominated(block: pa.Table) -> pa.Table:
        return block.filter(_non_dominated_mask(to_matrix(block, axes)))

    def prune_blocks(blocks: DataFrame, *keys: str) -> DataFrame:
        by_block = spread(blocks, group_col, *keys).groupBy(group_col, *keys)
        return by_block.applyInArrow(drop_dominated, blocks.schema)

    for seed in count():
        sizes, size_metrics = materialize_with_metrics(
            points.groupBy(group_col).agg(
                ceil(F.count("*") / points_per_block).alias("n_blocks")
            ),
            blocks=F.max("n_blocks"),
        )
        block_id = pmod(xxhash64(lit(seed), *axes), col("n_blocks"))
        fronts = prune_blocks(
            points.join(sizes, group_col).withColumn("block", block_id), "block"
        )
        if (size_metrics["blocks"] or 0) <= 1:
            return fronts.select(group_col, *axes)
        n_before = metrics["n"]
        fronts, metrics = materialize_with_metrics(fronts, n=F.count("*"))
        if 2 * metrics["n"] > n_before:
            break
        points = fronts.select(group_col, *axes)

    all_block_ids = sequence(lit(0), col("n_blocks") - 1)
    block_pairs = fronts.withColumn("partner", explode(all_block_ids)).withColumns(
        {"block": least("block", "partner"), "partner": greatest("block", "partner")}
    )
    return materialize(
        prune_blocks(block_pairs, "block", "partner")
        .groupBy(group_col, *axes, "n_blocks")
        .count()
        .filter(col("count") == col("n_blocks"))
        .select(group_col, *axes)
    )


def _non_dominated_mask(points: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the Pareto front of distinct points.

    Points with the largest coordinate sums are used as pivots first, as they tend to prune the most.
    """
    remaining = np.lexsort((*points.T, points.sum(axis=1, dtype=np.float64)))[::-1]
    mask = np.zeros(len(points), bool)
    n_pivots = 8
    while len(remaining):
        candidates = points[remaining]
        pivots = candidates[:n_pivots]
        dominates = np.ones((len(pivots), len(candidates)), bool)
        for axis in range(points.shape[1]):
            dominates &= pivots[:, axis, None] >= np.ascontiguousarray(
                candidates[:, axis]
            )
        np.fill_diagonal(dominates, False)
        non_dominated = ~dominates.any(axis=0)
        mask[remaining[:n_pivots]] = non_dominated[:n_pivots]
        remaining = remaining[n_pivots:][non_dominated[n_pivots:]]
        n_pivots = min(2 * n_pivots, _MAX_PIVOT_POINTS)
    return mask


register_module_by_value(__name__)
