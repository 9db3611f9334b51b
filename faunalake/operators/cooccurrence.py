"""Exact co-occurrence counts for item pairs across baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from faunalake.operators.frames import spread, union_all
from faunalake.operators.skew import ROWS_PER_PIECE, lookup_join
from faunalake.scratch import materialize

ITEMS_PER_BLOCK = 1_000

_MAX_MASKED_BASKETS = 31


def frequent_pairs(
    members: DataFrame, min_support: int, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return `a, b, n_both, n_a, n_b` for item pairs `a < b` in at least `min_support` baskets.

    `members` must contain distinct `basket, item` rows and is scanned multiple times. Pairs are
    generated per basket, never across an item's baskets, so popular items add no extra cost. Three
    optimizations limit the cost of large baskets without affecting the counts:

    - items in fewer than `min_support` baskets are pruned first;
    - the `min_support - 1` largest baskets cannot make a pair frequent on their own, so they skip
      pair generation. Their counts are added back from a per-item bitmask of basket membership;
    - other large baskets are split into blocks, and each pair of blocks is a unit of work.

    The number of tasks scales with the number of pairs. Pairs of two very popular items are salted
    to avoid skew in the aggregation.
    """
    members = members.toDF("basket", "item")
    sizes = members.groupBy("basket").agg(count("*").alias("size"))
    n_masked = min(min_support - 1, _MAX_MASKED_BASKETS)
    largest_baskets = sizes.orderBy(desc("size"), "basket").take(n_masked + 1)
    basket_bit = _basket_bitmask([row.basket for row in largest_baskets[:n_masked]])
    frequent_items = materialize(
        members.groupBy("item")
        .agg(count("*").alias("n"), bit_or(basket_bit).alias("mask"))
        .filter(col("n") >= min_support)
    )

    entry = struct("item", "mask", "n").alias("entry")
    entries = materialize(
        members.filter(basket_bit == 0)
        .join(frequent_items, "item")
        .select("basket", entry)
    )
    n_pairs = (
        entries.groupBy("basket").count().agg(F.sum(F.pow("count", 2) / 2)).first()[0]
        or 0
    )
    if any(row.size > items_per_block for row in largest_baskets[n_masked:]):
        pairs = _pairs_by_block(entries, sizes, items_per_block, n_pairs)
    else:
        pairs = _pairs_within_blocks(_collect_entries(entries, n_pairs, "basket"))

    pair_counts = _count_pairs(pairs, n_pairs, min_support)
    for side in "ab":
        pair_counts = pair_counts.join(
            frequent_items.select("item", "n").toDF(side, f"n_{side}"), side
        )
    return pair_counts.select("a", "b", "n_both", "n_a", "n_b")


def _basket_bitmask(baskets: list) -> Column:
    bit = lit(0)
    for index, basket in enumerate(baskets):
        bit = when(col("basket") == basket, 1 << index).otherwise(bit)
    return bit


def _count_pairs(pairs: DataFrame, n_pairs: float, min_support: int) -> DataFrame:
    n_salts = ceil(least("x.n", "y.n") / ROWS_PER_PIECE)
    salted = pairs.select(
        least("x.item", "y.item").alias("a"),
        greatest("x.item", "y.item").alias("b"),
        when(n_salts > 1, pmod(xxhash64("basket"), n_salts)).alias("piece"),
        bit_count(expr("x.mask & y.mask")).alias("n_masked"),
    )
    return (
        spread(salted, "a", "b", "piece", n_rows=n_pairs)
        .groupBy(*salted.columns)
        .count()
        .filter(
            col("piece").isNotNull() | (col("count") + col("n_masked") >= min_support)
        )
        .groupBy("a", "b")
        .agg((F.sum("count") + F.max("n_masked")).alias("n_both"))
        .filter(col("n_both") >= min_support)
    )


def _collect_entries(entries: DataFrame, n_pairs: float, *keys: str) -> DataFrame:
    by_key = spread(entries, *keys, n_rows=n_pairs).groupBy(*keys)
    return by_key.agg(collect_list("entry").alias("entries"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(
        "basket", "entries", posexplode("entries").alias("at", "x")
    )
    return exploded.select(
        "basket", "x", explode(F.slice("entries", 1, col("at"))).alias("y")
    )


def _pairs_by_block(
    entries: DataFrame, sizes: DataFrame, items_per_block: int, n_pairs: float
) -> DataFrame:
    n_blocks = coalesce(ceil(col("size") / items_per_block), lit(1))
    large_baskets = sizes.filter(col("size") > items_per_block)
    with_block_ids = lookup_join(
        entries, large_baskets, ["basket"], "left"
    ).withColumns({"block": pmod(xxhash64("entry"), n_blocks), "n_blocks": n_blocks})
    blocks = _collect_entries(with_block_ids, n_pairs, "basket", "block", "n_blocks")
    tile = sort_array(array("block", "partner"))
    tiles = (
        blocks.withColumn("partner", explode(sequence(lit(0), col("n_blocks") - 1)))
        .filter(col("partner") != col("block"))
        .select("basket", tile.alias("tile"), col("entries").alias("entry"))
    )
    cross_block_pairs = (
        _collect_entries(tiles, n_pairs, "basket", "tile")
        .withColumn("others", col("entries")[1])
        .select("basket", explode(col("entries")[0]).alias("x"), "others")
        .select("basket", "x", explode("others").alias("y"))
    )
    return union_all([_pairs_within_blocks(blocks), cross_block_pairs])
