"""Joins for skewed data, where one key may account for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, no
downstream operator reuses its partitioning, and the hot key is large in bytes rather than just in
matches. These joins cover the remaining cases.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from faunalake.operators.frames import spread
from faunalake.scratch import materialize_with_metrics
from faunalake.sources.files import stored_bytes

ROWS_PER_PIECE = 200_000
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 4_096
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 * 2**20


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize `lookup` and add a broadcast hint if it is within the size limits."""
    lookup, can_broadcast = _materialize_and_check_size(lookup)
    return broadcast(lookup) if can_broadcast else lookup


def lookup_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_rows: float = 0,
) -> DataFrame:
    """Join skewed data to a lookup table with few rows per key, such as per-key aggregates.

    The lookup is materialized first to check its size. If it is small, it is broadcast to avoid
    shuffling `skewed`. Otherwise this falls back to `salted_join`, which documents `n_rows`.
    """
    lookup, can_broadcast = _materialize_and_check_size(lookup)
    if can_broadcast:
        return skewed.join(broadcast(lookup), list(keys), how)
    return salted_join(skewed, lookup, keys, how, n_rows=n_rows)


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_piece: int = ROWS_PER_PIECE,
    n_rows: float = 0,
) -> DataFrame:
    """Join `skewed` to `other`, salting its hot keys. Supports inner and all left join types.

    The salt is a hash of the row's content, so it is stable across task retries. Matching rows in
    `other` are replicated for each salt bucket. At most `MAX_HOT_KEYS` hot keys are broadcast; any
    key beyond that limit has under a ten-thousandth of the rows and is joined without salting.
    If matched rows contain arrays, pass their total element count as `n_rows` so that `spread` can
    size the join's partitions.
    """
    keys = list(keys)
    hot_keys = broadcast(
        skewed.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_piece).alias("_pieces"))
        .filter(col("_pieces") > 1)
        .orderBy(desc("_pieces"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = least(coalesce("_pieces", lit(1)), lit(MAX_SALT_BUCKETS))
    hashable = [
        name
        for name, dtype in skewed.dtypes
        if not re.search(r"map<|variant\b(?!:)", dtype)
    ]
    salted = skewed.join(hot_keys, keys, "left").select(
        *skewed.columns, pmod(xxhash64(*hashable), n_buckets).alias("_piece")
    )
    replicated = other.join(hot_keys, keys, "left").select(
        *other.columns, explode(sequence(lit(0), n_buckets - 1)).alias("_piece")
    )
    if n_rows:
        salted, replicated = (
            spread(df, *keys, "_piece", n_rows=n_rows) for df in (salted, replicated)
        )
    return salted.join(replicated, [*keys, "_piece"], how).drop("_piece")


def _materialize_and_check_size(lookup: DataFrame) -> tuple[DataFrame, bool]:
    lookup, metrics = materialize_with_metrics(lookup, n=count("*"))
    return (
        lookup,
        metrics["n"] <= MAX_BROADCAST_ROWS
        and stored_bytes(lookup) <= MAX_BROADCAST_BYTES,
    )
