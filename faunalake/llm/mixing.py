"""Mix sources to target weights when a document may belong to several sources.

Document sizes are aggregated by membership pattern, and a min-cost flow (see `quotas`) allocates
each pattern's tokens to its sources. Within a pattern, documents are ordered by a seeded hash
(`draw`). That order repeats every epoch, and the sources take consecutive ranges of it. Only the
range cutoffs are computed, from a narrow projection; the full documents are never sorted.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    json_array_length,
    lit,
    min_by,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from faunalake.llm.corpus import wrap_rows, read_documents, unwrap_rows
from faunalake.llm.quotas import allocate_tokens, with_targets
from faunalake.llm.words import split_words
from faunalake.operators.frames import create_small_df
from faunalake.operators.ranking import with_row_index
from faunalake.operators.skew import lookup_join
from faunalake.scratch import materialize, materialize_with_metrics

MAX_RANKED = 100_000

_DRAW_BITS = 62
_BIN_BITS = 10


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for a weighted mix of sources.

    `weights` maps sources to weights, or is a function that adds a `weight` column to a DataFrame
    of `source` and `source_size`. Null is a valid source, and a missing weight defaults to 0.
    `sources` is each row's array of source names and defaults to its `source` alone. `size` is the
    row's token count and defaults to its word count.

    The total target, `budget` times the corpus size, is split by weight. Each source's target is
    capped at `max_epochs` times its size. No row is sampled more than `max_epochs` times, so
    overlapping sources may fall short of their targets.
    """

    weights: Mapping[str | None, float] | Callable[[DataFrame], DataFrame]
    sources: Column | None = None
    size: Column | None = None
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add `size`, `copies` (the number of times the row is sampled) and `shares` to every row.

    `shares` holds `source, source_size, target, copies` for each of the row's sources. Each source
    meets its allocation to within one document per pattern. Rows with the same id and text count as
    one document and are sampled together. Rows without a source or a size are never sampled.
    The result is deterministic for a given seed, regardless of row order or partitioning. Ids may
    be null, and existing columns with the added names are replaced.
    """
    added_columns = {name: col(name) for name in ("size", "copies", "shares")}
    return unwrap_rows(_sample_documents(docs, config), added_columns)


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its count from `with_copy_counts`, and shuffle to spread the copies."""
    repeated_draws = array_repeat("draw", col("copies").cast("int"))
    copies = _sample_documents(docs, config).select(
        "row", posexplode(repeated_draws).alias("copy", "draw")
    )
    keyed_copies = copies.select("row", xxhash64("copy", "draw").alias("place"))
    return unwrap_rows(keyed_copies.hint("rebalance", "place"))


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, 2, ... to the sources in code point order, nulls last."""
    ordered = with_row_index(sources, [asc_nulls_last("source")])
    return ordered.withColumn("weight", col("position") % 3 + 1)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target, using `cycling_weights`."""
    docs_with_counts = with_copy_counts(
        read_documents(spark, data_dir), MixConfig(cycling_weights)
    )
    source_share = get("shares", 0)
    return docs_with_counts.select(
        "doc_id",
        "size",
        source_share["source_size"].alias("source_size"),
        source_share["target"].alias("target"),
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the wrapped rows with their `draw, size, copies, shares` columns."""
    prepared = _with_sampling_columns(docs, config)
    units, metrics = materialize_with_metrics(prepared.drop("row"), total=F.sum("size"))
    plan = _resolve_cutoffs(
        units, materialize(_plan_allocations(units, metrics["total"] or 0, config))
    )

    def cumulative_copies(cut: Column) -> Column:
        in_partial_epoch = (col("draw") <= cut["last_draw"]) | (
            col("draw") == cut["filler"]
        )
        n_copies = cut["epochs"] + in_partial_epoch.cast("long")
        return coalesce(when(col("size") > 0, n_copies), lit(0))

    def build_share(cut: Column, index: Column) -> Column:
        copies = cumulative_copies(cut) - cumulative_copies(get("cuts", index - 1))
        source_fields = [
            cut[name].alias(name) for name in ("source", "source_size", "target")
        ]
        return struct(*source_fields, copies.alias("copies"))

    return lookup_join(prepared, plan, ["pattern"], "left").select(
        "row",
        "draw",
        "size",
        cumulative_copies(try_element_at("cuts", lit(-1))).alias("copies"),
        coalesce(transform("cuts", build_share), array()).alias("shares"),
    )


def _with_sampling_columns(docs: DataFrame, config: MixConfig) -> DataFrame:
    sources = (
        array(col("source").cast("string"))
        if config.sources is None
        else config.sources
    )
    size = F.size(split_words("text")) if config.size is None else config.size
    pattern = to_json(array_sort(array_distinct(sources)))
    draw = xxhash64(lit(config.seed), "doc_id", "text")
    return wrap_rows(
        docs,
        coalesce(pattern, lit("[]")).alias("pattern"),
        shiftrightunsigned(draw, 64 - _DRAW_BITS).alias("draw"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )


def _plan_allocations(
    units: DataFrame, corpus_size: int, config: MixConfig
) -> DataFrame:
    """Compute each source's cutoff in each pattern, as whole `epochs` plus a token `remainder`."""

    def add_targets(sources: DataFrame) -> DataFrame:
        if callable(config.weights):
            weighted = config.weights(sources)
        else:
            schema = StructType.fromDDL("weighted string, weight double")
            weights = create_small_df(
                sources.sparkSession, config.weights.items(), schema
            )
            weighted = sources.join(
                weights, col("source").eqNullSafe(col("weighted")), "left"
            )
        return with_targets(weighted, config.budget * corpus_size, config.max_epochs)

    supplies = units.groupBy("pattern").agg(F.sum("size").alias("supply"))
    pattern_window = Window.partitionBy("pattern").orderBy("drawn", "source")
    return (
        allocate_tokens(supplies, add_targets, config.max_epochs)
        .withColumns(
            {
                "turn": row_number().over(pattern_window) - 1,
                "end": F.sum("drawn").over(pattern_window),
            }
        )
        .withColumn("epochs", expr("`end` DIV greatest(supply, 1)"))
        .withColumn("remainder", col("end") - col("epochs") * col("supply"))
    )


def _locate_cuts(units: DataFrame, cuts: DataFrame) -> DataFrame:
    """Return the units in each cutoff's `draw` bin, with the `remainder` relative to that bin.

    The bin is located with a histogram. The histogram is refined while any such bin holds more than
    `MAX_RANKED` documents, so a source of any size is narrowed to what one task can rank.
    """
    size = col("size")
    remainder = col("remainder")
    bin_offset = col("before")
    bin_keys = ["pattern", "bin"]
    preceding_size = (
        F.sum(size).over(Window.partitionBy("pattern", "outer").orderBy("bin")) - size
    )
    n_to_rank = when(F.min("draw") < F.max("draw"), count("*"))
    cutoff_bins = cuts.withColumn("bin", lit(0).cast("long"))
    for shift in range(_DRAW_BITS - _BIN_BITS, 0, -_BIN_BITS):
        units = units.withColumn("bin", shiftright("draw", shift))
        parent_bins = cutoff_bins.select(
            "pattern", col("bin").alias("outer"), "turn", "remainder"
        )
        cutoff_bins, metrics = materialize_with_metrics(
            units.groupBy(*bin_keys)
            .agg(F.sum(size).alias("size"), n_to_rank.alias("n"))
            .withColumn("outer", shiftright("bin", _BIN_BITS))
            .withColumn("before", preceding_size)
            .join(parent_bins, ["pattern", "outer"])
            .filter((remainder > bin_offset) & (remainder <= bin_offset + size))
            .select(
                *bin_keys, "turn", "n", (remainder - bin_offset).alias("remainder")
            ),
            most=F.max("n"),
        )
        if (metrics["most"] or 0) <= MAX_RANKED:
            break
        units = materialize(
            lookup_join(units, cutoff_bins.select(*bin_keys), bin_keys, "left_semi")
        )
    return lookup_join(units, cutoff_bins, bin_keys).withColumn(
        "bin_start", shiftleft("bin", shift)
    )


def _resolve_cutoffs(units: DataFrame, cuts: DataFrame) -> DataFrame:
    """Return each pattern's ordered `cuts`, each with the `last_draw` covered by its remainder.

    Only the documents in a cutoff's bin are ranked. Cutoffs round down to a document boundary.
    The last cutoff's `filler` is the later document, if any, that best offsets the rounding error.
    """
    size = col("size")
    remainder = col("remainder")
    units = units.filter(size > 0)
    cumulative_size = F.sum(size).over(
        Window.partitionBy("pattern", "turn").orderBy("draw")
    )
    draw_before_bin = col("bin_start") - 1
    within_cutoff = col("reached") <= remainder
    boundaries = materialize(
        _locate_cuts(units, cuts)
        .groupBy("pattern", "turn", "bin_start", "remainder", "draw")
        .agg(F.sum(size).alias("size"))
        .withColumn("reached", cumulative_size)
        .groupBy("pattern", "turn")
        .agg(
            F.max(when(within_cutoff, col("draw")).otherwise(draw_before_bin)).alias(
                "last_draw"
            ),
            F.min(remainder - when(within_cutoff, col("reached")).otherwise(0)).alias(
                "gap"
            ),
        )
    )
    last_boundaries = boundaries.filter(col("turn") == json_array_length("pattern") - 1)
    fill_error = F.abs(size - col("gap"))
    fillers = (
        lookup_join(units, last_boundaries, ["pattern"])
        .filter((col("draw") > col("last_draw")) & (fill_error < col("gap")))
        .groupBy("pattern", "turn", "gap", "draw")
        .agg(F.sum(size).alias("size"))
        .filter(fill_error < col("gap"))
        .groupBy("pattern", "turn")
        .agg(min_by("draw", struct(fill_error, "draw")).alias("filler"))
    )
    join_keys = ["pattern", "turn"]
    resolved_cuts = (
        cuts.join(boundaries, join_keys, "left")
        .join(fillers, join_keys, "left")
        .fillna(-1)
    )
    cut = struct(
        "turn", "source", "source_size", "target", "epochs", "last_draw", "filler"
    )
    return resolved_cuts.groupBy("pattern").agg(
        sort_array(collect_list(cut)).alias("cuts")
    )
