"""Fuzzy text lookup within edit distance 1, using equi-joins on single-character deletions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
)

from faunalake.operators.frames import spread, union_all
from faunalake.scratch import materialize

# Join key kinds. A substitution uses its 1-based character position as its kind.
_EQUAL = 0
_KNOWN_IS_SHORTER = -1
_KNOWN_IS_LONGER = -2


def nearest_within_one_edit(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Match each `text` in `queries` to the nearest `text, value` rows of `known` within one edit.

    Returns `text`, the `distance` (0 or 1), the number of matches at that distance (`n_nearest`)
    and their minimum `value`. An edit inserts, deletes or substitutes one code point.

    Two strings one edit apart share exactly one join key, and strings that share a key are at most
    one edit apart. Known strings can therefore be aggregated per key without generating pairs.
    """
    # Materialize the keys: the planner underestimates the explode and might broadcast them.
    texts = queries.select("text").distinct()
    query_keys = materialize(
        _with_deletion_keys(texts, _KNOWN_IS_LONGER, _KNOWN_IS_SHORTER)
    )
    matches_by_key = (
        _with_deletion_keys(known, _KNOWN_IS_SHORTER, _KNOWN_IS_LONGER)
        .join(query_keys, ["kind", "rest"], "left_semi")
        .groupBy("kind", "rest")
        .agg(count("*").alias("n"), F.min("value").alias("value"))
    )
    by_distance = (
        query_keys.join(matches_by_key, ["kind", "rest"])
        .groupBy("text", (col("kind") != _EQUAL).cast("int").alias("distance"))
        .agg(F.sum("n").alias("n_nearest"), F.min("value").alias("value"))
    )
    nearest = F.min(struct("distance", "n_nearest", "value")).alias("nearest")
    return by_distance.groupBy("text").agg(nearest).select("text", "nearest.*")


def _with_deletion_keys(
    df: DataFrame, original_kind: int, deletion_kind: int
) -> DataFrame:
    """Add `kind, rest` join keys for the original text and each single-character deletion."""
    df = spread(df, *df.columns)
    text = col("text")
    pos = col("at")
    originals = df.withColumn("kind", explode(lit([_EQUAL, original_kind]))).withColumn(
        "rest", text
    )

    # Every deletion in a run of repeated characters gives the same string, so count only the last.
    is_run_end = _char_at(text, pos) != _char_at(text, pos + 1)
    kinds = when(is_run_end, array(pos, lit(deletion_kind))).otherwise(array(pos))
    deletions = (
        df.filter(text != "")
        .withColumn("at", explode(sequence(lit(1), length(text))))
        .withColumn("rest", overlay(text, lit(""), pos, 1))
        .select(*df.columns, explode(kinds).alias("kind"), "rest")
    )
    return union_all([originals, deletions])


def _char_at(text: Column, position: Column) -> Column:
    return substring(text, position, 1)
