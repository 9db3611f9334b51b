"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within Hamming distance `d` are within `d // 2` in at least one of their halves.
Each half therefore keys a hash table, which a fingerprint probes with the small Hamming ball around
its own half. Oversized buckets are not scanned but re-indexed recursively on the halves of the
unmatched bits. The search is exact, and exact duplicates share one fingerprint throughout.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    min_by,
    xxhash64,
)

from faunalake.llm.corpus import (
    ROW_KEY,
    wrap_rows,
    read_documents,
    row_key,
    unwrap_rows,
)
from faunalake.llm.words import as_hex, ascii_lower, shingle_hashes, split_words
from faunalake.operators.components import connected_components
from faunalake.operators.frames import first_per_key, union_all
from faunalake.operators.kernels import releasing_memory, register_module_by_value
from faunalake.operators.skew import broadcast_if_small, lookup_join
from faunalake.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 256

_BUCKET_KEY = ["open_from", "key"]


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `doc_id`, row key and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. ASCII letters are
    lowercased first. Null text and text without words have fingerprint 0.
    """
    hashes = shingle_hashes(split_words(ascii_lower("text")), shingle_words)
    hashed = docs.select(col("doc_id").cast("long"), *row_key(), hashes.alias("hashes"))
    return hashed.mapInArrow(
        _fingerprint_batches, "doc_id long, id long, digest long, fingerprint long"
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs `a, b` of distinct `fingerprint` values within `max_distance` bits.

    A pair may appear more than once and in either order. No probe is compared with more than
    `max_bucket_size` fingerprints.
    """
    unsplit = fingerprints.select("fingerprint", lit(0).alias("open_from"))
    entries = unsplit
    probes = unsplit.withColumn("variant", col("fingerprint"))
    pair_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        entries = _with_bucket_key(
            _split_segments(entries, width), "fingerprint", width
        )
        probes = _with_bucket_key(
            _expand_hamming_balls(_split_segments(probes, width), width, max_distance),
            "variant",
            width,
        )
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized_buckets, metrics = materialize_with_metrics(
            bucket_sizes.filter(col("count") > max(max_bucket_size, 2)).drop("count"),
            n=count("*"),
        )
        if not metrics["n"]:
            pair_dfs.append(_verify_candidates(probes, entries, max_distance))
            break
        pair_dfs.append(
            _verify_candidates(
                probes,
                entries.join(oversized_buckets, _BUCKET_KEY, "left_anti"),
                max_distance,
            )
        )
        entries = materialize(
            entries.join(oversized_buckets, _BUCKET_KEY, "left_semi").drop("key")
        )
        probes = materialize(
            probes.join(oversized_buckets, _BUCKET_KEY, "left_semi").drop("key")
        )
    return union_all(pair_dfs)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates and return `doc_id, fingerprint, component_id` for every row.

    Groups are the connected components of fingerprints within `max_distance` bits of each other.
    `component_id` is the group's smallest id, or null if all its ids are null. Null and blank texts
    form one group, and duplicate rows share a group. The full text is hashed, other columns are
    ignored and empty input gives empty output.
    """
    labeled = _label_duplicate_groups(docs, shingle_words, max_distance)
    min_ids = (
        labeled.dropna(subset="label")
        .groupBy("label")
        .agg(F.min("doc_id").alias("smallest"))
    )
    return lookup_join(labeled, min_ids, ["label"], "left").select(
        "doc_id", "fingerprint", coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group in `near_duplicate_groups`, even if rows are identical.

    The row with the smallest id is kept, with nulls last and ties broken by a content hash. All
    columns are unchanged.
    """
    labeled = _label_duplicate_groups(docs, shingle_words, max_distance).dropna(
        subset="label"
    )
    members = labeled.groupBy("label", *ROW_KEY).agg(
        (count("doc_id") == 0).alias("nameless"), (count("*") > 1).alias("repeated")
    )
    representatives, metrics = materialize_with_metrics(
        first_per_key(members, ["label"], ["nameless", *ROW_KEY]),
        repeated=count_if("repeated"),
    )
    members_to_drop = members.join(
        representatives.filter(~col("repeated")), ROW_KEY, "left_anti"
    )
    wrapped = wrap_rows(docs, *row_key())
    deduplicated = wrapped.join(
        broadcast_if_small(members_to_drop.select(*ROW_KEY)), ROW_KEY, "left_anti"
    )
    if metrics["repeated"]:
        duplicate_keys = broadcast_if_small(
            representatives.filter("repeated").select(*ROW_KEY)
        )
        canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated = deduplicated.unionByName(
            wrapped.join(duplicate_keys, ROW_KEY).groupBy(*ROW_KEY).agg(canonical_row)
        )
    return unwrap_rows(deduplicated)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def _label_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and group `label` (null if it has no duplicates)."""
    simhashes = materialize(compute_simhashes(docs, shingle_words))
    fingerprint_counts = materialize(simhashes.groupBy("fingerprint").count())
    components = connected_components(
        find_hamming_pairs(fingerprint_counts, max_distance)
    )
    labels = (
        fingerprint_counts.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("count") > 1))
        .select("fingerprint", coalesce("component", "fingerprint").alias("label"))
    )
    return lookup_join(simhashes, labels, ["fingerprint"], "left")


def _split_segments(df: DataFrame, width: int) -> DataFrame:
    """Split the unmatched bits in two and emit one row per half, as the `segment` to match."""
    low = col("open_from")
    high = col("open_from") + width
    halves = df.withColumn("segment", explode(array(low, high)))
    return halves.withColumn("open_from", low + high - col("segment"))


def _expand_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Expand each probe's segment to the variants within half its remaining Hamming distance.

    In each pair, only the fingerprint with the first differing bit set probes for the other.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    flip_mask = col("flip")
    fingerprint = col("fingerprint")
    used_distance = _hamming_distance(fingerprint, col("variant"))
    has_first_bit = expr(
        "(shiftrightunsigned(fingerprint, segment) & flip & -flip) != 0"
    )
    return (
        probes.withColumn(
            "flip", explode(from_json(lit(str(flip_masks)), "array<bigint>"))
        )
        .filter(2 * bit_count(flip_mask) <= max_distance - used_distance)
        .filter((flip_mask == 0) | (used_distance > 0) | has_first_bit)
        .withColumn("variant", expr("variant ^ shiftleft(flip, segment)"))
        .drop("flip")
    )


def _with_bucket_key(df: DataFrame, column_name: str, width: int) -> DataFrame:
    key = expr(f"{column_name} & ~shiftleft({2**width - 1}L, open_from)")
    return df.withColumn("key", key).drop("segment")


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    a, b = col("fingerprint"), col("b")
    return (
        probes.join(entries.withColumnRenamed("fingerprint", "b"), _BUCKET_KEY)
        .filter(
            ((col("variant") != a) | (a < b))
            & (_hamming_distance(a, b) <= max_distance)
        )
        .select(a.alias("a"), b)
    )


def _hamming_distance(a: Column, b: Column) -> Column:
    return bit_count(a.bitwiseXOR(b))


@releasing_memory
def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = _majority_bits(batch["hashes"])
        yield batch.drop_columns("hashes").append_column("fingerprint", fingerprints)


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hashes = hash_lists.flatten().to_numpy()
    sizes = hash_lists.value_lengths().to_numpy().astype(np.int64)
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    fingerprints = np.zeros(len(hash_lists), np.int64)
    for shift in range(0, 64, 8):
        octets = (hashes >> shift).astype(np.uint8)
        for bit in range(8):
            bit_counts = np.add.reduceat((octets >> bit) & 1, starts, dtype=np.int32)
            fingerprints[non_empty] |= (bit_counts > sizes[non_empty] // 2).astype(
                np.int64
            ) << (shift + bit)
    return pa.array(fingerprints)


register_module_by_value(__name__)
