"""FracMinHash document sketches (Irber et al., 2022).

A sketch keeps every shingle hash in the lowest `1 / scale` of the hash range. Sketch size scales
with document size, so containment can be estimated for a short text within a long one, and the
sketch of several texts is the union of their sketches. Very short, empty and null texts may have
an empty sketch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    count,
    explode,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
)

from faunalake.llm.corpus import ROW_KEY, row_key
from faunalake.llm.words import as_hex, shingle_hashes, split_words
from faunalake.operators.skew import lookup_join
from faunalake.scratch import materialize

SCALE = 8
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct shingle hashes of the full text that fall below the threshold.

    Identical texts have identical sketches, and null or empty texts have an empty sketch. A text
    shorter than `shingle_words` is treated as one shingle. No other row or column is used.
    """
    hashes = shingle_hashes(split_words(text), shingle_words)
    return sort_array(array_distinct(rescale(hashes, scale)))


def rescale(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger `scale` without rereading the text."""
    if scale < 2:
        raise ValueError("scale must be at least 2")
    return F.filter(hashes, lambda value: value.between(0, 2**64 // scale - 1))


def merge(a: Column | str, b: Column | str) -> Column:
    """Return the union of two sketches. Both must have the same scale."""
    return sort_array(array_union(a, b))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`, from 0 to 1.

    An empty sketch gives no estimate: it scores 1 against another empty sketch and 0 otherwise.
    """
    fraction = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(fraction, (size(reference) == 0).cast("double"))


def serialize_sketch(hashes: Column | str, scale: int = SCALE) -> Column:
    """Serialize a sketch as its scale, a colon and 16 hex digits per hash."""
    return concat(lit(f"{scale}:"), array_join(transform(hashes, as_hex), ""))


def merge_sketches(docs: DataFrame, by: Column | str, scale: int = SCALE) -> DataFrame:
    """Merge the document sketches for each value of `by`, returning `collection, hash` rows.

    There is one row per hash, so collections can be any size. Null keys form their own collection.
    """
    hashes = docs.select(by, explode(sketch("text", scale)))
    return hashes.toDF("collection", "hash").distinct()


def containment_in_collections(
    docs: DataFrame, merged: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Return `doc_id, collection, containment` for each document and collection that overlap.

    `merged` is the output of `merge_sketches`. Duplicate rows are reported once, and rows with an
    empty sketch are omitted. Ids may be null. Skewed hashes are spread across several tasks.
    """
    sketches = docs.select(
        "doc_id", *row_key(), sketch("text", scale).alias("sketch")
    ).distinct()
    with_sizes = materialize(sketches.withColumn("n_hashes", size("sketch")))
    hashes = with_sizes.select(
        "doc_id", *ROW_KEY, "n_hashes", explode("sketch").alias("hash")
    )
    return (
        lookup_join(hashes, merged, ["hash"])
        .groupBy("doc_id", *ROW_KEY, "collection")
        .agg((count("*") / F.max("n_hashes")).alias("containment"))
        .drop(*ROW_KEY)
    )
