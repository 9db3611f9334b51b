"""Exact Jaccard similarity between sets, without comparing all sets that share an item.

Items are sorted by ascending frequency. Two similar sets must share items in their prefixes, so
short combinations of prefix items serve as join keys (prefix filtering with longer prefixes: Wang,
Li and Feng, "Can we beat the prefix filtering?"). Frequent items sort last and rarely form a key.
Identical sets are deduplicated, and sets too large to pack into one row are compared in long form.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from faunalake.functions.jaccard import min_overlap, meets_threshold
from faunalake.operators.components import connected_components
from faunalake.operators.frames import spread, union_all
from faunalake.operators.large_sets import (
    count_item_frequencies,
    find_similar_large_sets,
)
from faunalake.operators.skew import lookup_join, salted_join
from faunalake.scratch import materialize, materialize_with_metrics

MAX_PACKED_SIZE = 10_000
HOT_KEY_THRESHOLD = 500

# Items per join key, by size of the smaller set. Wider keys are more selective but more numerous.
_KEY_WIDTHS = {12: 3, 32: 2}


class SimilarSets:
    """Find sets with a Jaccard similarity of at least `threshold` in distinct `owner, item` rows.

    Sets with fewer than `min_size` items never match. A join key shared by more than `crowd` sets
    is treated as a hot key and salted across tasks.
    """

    def __init__(
        self,
        members: DataFrame,
        threshold: Fraction,
        min_size: int = 1,
        max_packed_size: int = MAX_PACKED_SIZE,
        crowd: int = HOT_KEY_THRESHOLD,
    ):
        self.threshold = threshold
        self.min_size = min_size
        self.max_packed_size = max_packed_size
        self.crowd = crowd
        self.members = materialize(members.toDF("owner", "item"))
        self.sizes, metrics = materialize_with_metrics(
            self.members.groupBy("owner").agg(count("*").alias("size")),
            largest=F.max("size"),
        )
        self.has_giants = (metrics["largest"] or 0) > max_packed_size
        packed = materialize(self._pack())
        # Deduplicate identical sets, using the smallest owner as the set ID.
        self.sets = materialize(
            packed.groupBy("items").agg(
                F.min("owner").alias("set"), count("*").alias("n_owners")
            )
        )
        self.owners = packed.join(self.sets, "items").select("set", "owner", "n_owners")
        self.keys = self._join_keys()
        self.pivots, metrics = materialize_with_metrics(
            self._pivots_of_crowds(), n=count("*")
        )
        self.has_crowds = metrics["n"] > 0

    def pairs(self) -> DataFrame:
        """Return `a, b, n_shared, n_either` for every similar pair of owners, with `a < b`."""
        set_pairs = self._verify(
            self._candidates(self.keys.filter("as_smaller"), self.keys)
        )
        size = F.size("items").cast("long")
        self_pairs = self.sets.filter("n_owners > 1").select("set", "set", size, size)
        owners = materialize(self.owners.drop("n_owners"))
        with_owner_a = set_pairs.union(self_pairs).join(
            owners.toDF("a", "owner_a"), "a"
        )
        joined = salted_join(
            owners.toDF("b", "owner_b"), with_owner_a, ["b"], rows_per_piece=self.crowd
        )
        a, b = col("owner_a"), col("owner_b")
        owner_pairs = joined.filter((col("a") != col("b")) | (a < b)).select(
            least(a, b).alias("a"), greatest(a, b).alias("b"), "n_shared", "n_either"
        )
        return union_all([owner_pairs, *self._giant_pairs()])

    def groups(self) -> DataFrame:
        """Return `owner, group`, labelling every owner with the smallest in its connected component.

        Pairs already known to be connected are skipped, so a large cluster of duplicate or
        near-duplicate sets needs only one edge per set.
        """
        duplicates = self.owners.filter("n_owners > 1").toDF("a", "b", "n_owners")
        edge_dfs = [*self._spanning_links(), *self._giant_pairs(), duplicates]
        edges = union_all(df.select("a", "b") for df in edge_dfs)
        components = connected_components(edges).toDF("owner", "group")
        return self.sizes.join(components, "owner", "left").select(
            "owner", coalesce("group", "owner").alias("group")
        )

    def _pack(self) -> DataFrame:
        """Return `owner, items`, rarest item first, for sets small enough to fit in one row."""
        members = self.members
        if self.has_giants:
            oversized = self.sizes.filter(col("size") > self.max_packed_size)
            members = lookup_join(members, oversized, ["owner"], "left_anti")
        return (
            lookup_join(members, count_item_frequencies(self.members), ["item"])
            .repartition("owner")
            .groupBy("owner")
            .agg(
                sort_array(collect_list(struct("n_owners", "item")))["item"].alias(
                    "items"
                )
            )
            .filter(F.size("items") >= self.min_size)
        )

    def _key_width(self, smaller_size: Column) -> Column:
        width = lit(1)
        for max_size in sorted(_KEY_WIDTHS, reverse=True):
            width = when(smaller_size <= max_size, _KEY_WIDTHS[max_size]).otherwise(
                width
            )
        required_overlap = ceil(
            2 * self.min_size * self.threshold / (1 + self.threshold)
        )
        return least(width, lit(required_overlap))

    def _join_keys(self) -> DataFrame:
        """Return `key, set, size, reach, as_smaller` for every prefix join key of each set.

        `reach` is an upper bound on the overlap with another set if the key's items are the first
        they share. Only keys flagged `as_smaller` can match a set of equal or greater size.
        """
        size = col("size")
        width = col("width")
        pos = col("at")
        required_overlap = min_overlap(self.threshold, size).cast("int")
        widths = sequence(self._key_width(size), self._key_width(required_overlap))
        keys = (
            spread(self.sets, "set")
            .withColumns(
                {"size": F.size("items"), "at": lit(0), "key": lit(0).cast("long")}
            )
            .withColumn("width", explode(widths))
            .withColumn("spare", size - greatest(required_overlap, width))
            .filter(col("spare") >= 0)
        )
        for n_items in range(1, max(_KEY_WIDTHS.values()) + 1):
            next_positions = when(
                n_items <= width, sequence(pos + 1, col("spare") + n_items)
            )
            keys = keys.withColumn("at", explode(coalesce(next_positions, array(pos))))
            keys = keys.withColumn("key", xxhash64("key", element_at("items", pos)))
        max_overlap = width + size - pos
        as_smaller = (width == self._key_width(size)) & meets_threshold(
            self.threshold, max_overlap, size, size
        )
        return keys.select(
            "key",
            "set",
            "size",
            max_overlap.alias("reach"),
            as_smaller.alias("as_smaller"),
        )

    def _pivots_of_crowds(self) -> DataFrame:
        """Return `key, pivot` for each hot key, choosing one of its sets as the pivot by hash."""
        min_hash = F.min(xxhash64("set")).alias("draw")
        return (
            self.keys.filter("as_smaller")
            .groupBy("key")
            .agg(min_hash, count("*").alias("n"))
            .filter(col("n") > self.crowd)
            .join(self.sets.withColumn("draw", xxhash64("set")), "draw")
            .groupBy("key")
            .agg(F.min("set").alias("pivot"))
        )

    def _candidates(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Return candidate pairs `a, b` that share a join key and pass the positional filter."""
        columns = ("key", "set", "size", "reach")
        smaller = smaller.select(*columns).toDF("key", "a", "size_a", "reach_a")
        larger = larger.select(*columns).toDF("key", "b", "size_b", "reach_b")
        if self.has_crowds:
            joined = salted_join(smaller, larger, ["key"], rows_per_piece=self.crowd)
        else:
            # The planner underestimates the number of exploded keys and might broadcast them.
            joined = smaller.join(larger.hint("merge"), "key")
        size_a, size_b = col("size_a"), col("size_b")
        is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("a") < col("b")))
        can_match = meets_threshold(
            self.threshold, least("reach_a", "reach_b"), size_a, size_b
        )
        return joined.filter(can_match & is_ordered).select("a", "b")

    def _verify(self, candidates: DataFrame) -> DataFrame:
        size_a = F.size("items_a")
        size_b = F.size("items_b")
        n_shared = F.size(array_intersect("items_a", "items_b")).cast("long")
        sets = self.sets.select("set", "items")
        return (
            candidates.distinct()
            .join(sets.toDF("a", "items_a"), "a")
            .join(sets.toDF("b", "items_b"), "b")
            .filter(meets_threshold(self.threshold, n_shared, size_a, size_b))
            .select("a", "b", n_shared, size_a + size_b - n_shared)
            .toDF("a", "b", "n_shared", "n_either")
        )

    def _spanning_links(self) -> list[DataFrame]:
        """Return enough similar pairs of distinct sets to preserve the connected components.

        Sets that share a hot key are first compared with its pivot. Matching sets are connected
        through the pivot, so only pairs that include an unmatched set still need to be compared.
        """
        if not self.has_crowds:
            return [
                self._verify(
                    self._candidates(self.keys.filter("as_smaller"), self.keys)
                )
            ]
        keys = lookup_join(self.keys, self.pivots, ["key"], "left")
        pivot_pairs = materialize(
            self._verify(keys.select("pivot", "set").toDF("a", "b").dropna())
        )
        matches = pivot_pairs.select("a", "b", lit(True)).toDF(
            "pivot", "set", "matched"
        )
        keys = materialize(
            keys.join(matches, ["pivot", "set"], "left").fillna({"matched": False})
        )
        unmatched = keys.filter("pivot IS NOT NULL AND NOT matched")
        remaining = [
            self._candidates(keys.filter("as_smaller AND NOT matched"), keys),
            self._candidates(keys.filter("as_smaller AND matched"), unmatched),
        ]
        return [pivot_pairs, self._verify(union_all(remaining))]

    def _giant_pairs(self) -> list[DataFrame]:
        """Return similar pairs that include an oversized set, skipping sets too small to match."""
        min_match_size = max(self.min_size, ceil(self.max_packed_size * self.threshold))
        large_sets = self.sizes.filter(col("size") >= min_match_size)
        if not self.has_giants or large_sets.count() < 2:
            return []
        members = lookup_join(self.members, large_sets, ["owner"])
        return [
            find_similar_large_sets(
                members, self.threshold, self.max_packed_size, self.crowd
            )
        ]
