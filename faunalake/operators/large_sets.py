"""Exact Jaccard similarity join for sets that are too large to collect into a single row."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from faunalake.functions.jaccard import min_overlap, meets_threshold
from faunalake.operators.ranking import cumulative_histogram
from faunalake.operators.skew import lookup_join, salted_join
from faunalake.scratch import materialize


def count_item_frequencies(members: DataFrame) -> DataFrame:
    """Count the owners of each item in distinct `owner, item` rows, returning `item, n_owners`."""
    return members.groupBy("item").agg(count("*").alias("n_owners"))


def find_similar_large_sets(
    members: DataFrame, threshold: Fraction, size_cutoff: int, rows_per_salt: int
) -> DataFrame:
    """Return `a, b, n_shared, n_either` for similar pairs with a set larger than `size_cutoff`.

    `members` must contain distinct `owner, item, size` rows. Prefix filtering limits candidates to
    sets that share one of their rarest items. Candidates are then verified with an item-level join.
    """
    members = materialize(
        lookup_join(members, count_item_frequencies(members), ["item"])
    )
    prefix_items = _select_prefix_items(members, threshold)
    sides = [prefix_items.toDF("item", side, f"size_{side}") for side in "ab"]
    size_a = col("size_a")
    size_b = col("size_b")
    n_shared = col("n_shared")
    candidates = (
        salted_join(*sides, ["item"], rows_per_piece=rows_per_salt)
        .filter((col("a") < col("b")) & (greatest(size_a, size_b) > size_cutoff))
        .filter(meets_threshold(threshold, least(size_a, size_b), size_a, size_b))
        .drop("item")
        .distinct()
    )
    items = members.select("owner", "item")
    return (
        lookup_join(items.toDF("a", "item"), candidates, ["a"])
        .join(items.toDF("b", "item"), ["b", "item"])
        .groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .filter(meets_threshold(threshold, n_shared, size_a, size_b))
        .select("a", "b", n_shared, (size_a + size_b - n_shared).alias("n_either"))
    )


def _select_prefix_items(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `item, owner, size` for the items in each set's prefix.

    The prefix holds enough of a set's rarest items that any similar set must contain at least one.
    """
    size = col("n_total")
    cutoffs = (
        cumulative_histogram(members, ["owner"], "n_owners")
        .filter(col("n_at_most") > size - min_overlap(threshold, size))
        .groupBy("owner")
        .agg(F.min("n_owners").alias("cutoff"))
    )
    with_cutoffs = lookup_join(members, cutoffs, ["owner"])
    return with_cutoffs.filter(col("n_owners") <= col("cutoff")).select(
        "item", "owner", "size"
    )
