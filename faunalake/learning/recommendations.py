"""Move recommendations by collaborative filtering over similar movesets.

MinHash LSH assigns each creature to a few buckets (the `circle` column) whose members tend to share
moves (Das et al., "Google News personalization", 2007). A move's score is the highest fraction of
members that know it in any of those buckets. Every learned move is used, there are no pairwise
comparisons, and the cost is linear in the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from faunalake.learning.results import store_with_evaluation
from faunalake.operators.frames import spread, union_all
from faunalake.operators.ranking import cumulative_histogram, with_row_index
from faunalake.operators.skew import ROWS_PER_PIECE, lookup_join, salted_join
from faunalake.plans.creatures import movesets
from faunalake.schemas import MOVES
from faunalake.scratch import materialize, materialize_with_metrics, short_lived_stages
from faunalake.sources.tables import read_table

N_SUGGESTIONS = 5
MIN_MOVES_FOR_HOLDOUT = 5
# Added to the bucket size so that a move known by one of only two members does not score highly.
SHRINKAGE = 3
# The MinHash seeds of each band. The empty first band puts all creatures in one global bucket.
LSH_BANDS = ((), (0,), (1,), (0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (5, 0))

_INTERACTION_KEY = ["creature_name", "move_id"]
_POSITIONS_PER_PAGE = 64
# Candidates for a creature with more moves than this are scored across multiple tasks.
_MAX_MOVES_TOGETHER = 10_000


@short_lived_stages()
def recommend_moves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend five moves per creature that it is likely to learn but is not listed for.

    One move is held out from each sufficiently large moveset. The number of held-out moves that
    are recommended is reported alongside the hits of a popularity baseline.
    """
    interactions = materialize(
        with_holdout_flag(movesets(read_table(spark, data_dir, MOVES)))
    )
    candidates = materialize(
        _candidates(
            interactions.filter("NOT hidden").select(*_INTERACTION_KEY), LSH_BANDS
        )
    )
    baseline = _select_top_suggestions(candidates, "popularity")
    return store_with_evaluation(
        _select_top_suggestions(candidates),
        lambda stored: count_hits(interactions, stored, baseline),
        output,
    )


def with_holdout_flag(
    interactions: DataFrame, max_sorted: int = ROWS_PER_PIECE
) -> DataFrame:
    """Flag one move as `hidden` per moveset of size n >= 5, at sorted index sum(move ids) mod n.

    A moveset of more than `max_sorted` moves is ranked across tasks instead of in one window.
    """
    id_sum = F.sum(col("move_id").cast("decimal(28)"))
    sizes = interactions.groupBy("creature_name").agg(
        count("*").alias("n"), id_sum.alias("id_sum")
    )
    hot_keys, metrics = materialize_with_metrics(
        sizes.filter(col("n") > max_sorted), n=count("*")
    )

    def flag_holdout(
        df: DataFrame, n: Column, total: Column, rank: Column
    ) -> DataFrame:
        is_held_out = (n >= MIN_MOVES_FOR_HOLDOUT) & (pmod(total, n) == rank - 1)
        return df.select(*_INTERACTION_KEY, is_held_out.alias("hidden"))

    parts = []
    if metrics["n"]:
        hot_rows = lookup_join(interactions, hot_keys, ["creature_name"])
        ranked = cumulative_histogram(hot_rows, ["creature_name", "id_sum"], "move_id")
        parts.append(
            flag_holdout(ranked, col("n_total"), col("id_sum"), col("n_at_most"))
        )
        interactions = lookup_join(
            interactions, hot_keys, ["creature_name"], "left_anti"
        )
    window = Window.partitionBy("creature_name")
    rank = row_number().over(window.orderBy("move_id"))
    parts.append(
        flag_holdout(interactions, count("*").over(window), id_sum.over(window), rank)
    )
    return union_all(parts)


def suggest(
    interactions: DataFrame, bands: Sequence[Sequence[int]] = LSH_BANDS
) -> DataFrame:
    """Return `creature_name, place, move_id` for the top five moves each creature does not know.

    Ties go to the smaller move id. With only the global bucket, this ranks by popularity.
    """
    return _select_top_suggestions(_candidates(interactions, bands))


def count_hits(
    interactions: DataFrame, suggestions: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Count the held-out moves in each set of suggestions, as `n_hidden, hits, baseline_hits`."""
    return (
        interactions.filter("hidden")
        .join(
            suggestions.withColumnRenamed("place", "suggested"),
            _INTERACTION_KEY,
            "left",
        )
        .join(baseline.withColumnRenamed("place", "popular"), _INTERACTION_KEY, "left")
        .agg(
            count("*").alias("n_hidden"),
            count("suggested").alias("hits"),
            count("popular").alias("baseline_hits"),
        )
    )


def _candidates(interactions: DataFrame, bands: Sequence[Sequence[int]]) -> DataFrame:
    """Return `creature_name, move_id, score, popularity` for a superset of the top five new moves.

    For a member with n moves, a bucket's top n + 5 include five that it does not know, and these
    outrank the rest of the bucket. Truncating there therefore does not change the suggestions.
    """
    assignments = materialize(_assign_buckets(interactions, bands))
    bucket_sizes = assignments.groupBy("circle").agg(count("*").alias("n_members"))
    members, metrics = materialize_with_metrics(
        lookup_join(assignments, bucket_sizes.filter("n_members > 1"), ["circle"]),
        n_offers=F.sum(col("n_moves") + N_SUGGESTIONS),
    )
    members = members.withColumn("giant", col("n_moves") > _MAX_MOVES_TOGETHER)
    n_offers = metrics["n_offers"] or 0
    bucket_moves = spread(interactions, "creature_name", n_rows=n_offers).join(
        members, "creature_name"
    )
    counts = bucket_moves.groupBy("circle", "move_id").agg(count("*").alias("n_know"))
    ranked = with_row_index(counts, ["circle", desc("n_know"), "move_id"])

    hot_keys = members.filter("giant").select("creature_name", "giant").distinct()
    known_moves = lookup_join(interactions, hot_keys, ["creature_name"], "left").select(
        "creature_name", "giant", array("move_id").alias("move_ids")
    )
    smoothed_share = col("n_know") / (col("n_members") + SHRINKAGE)
    window = Window.partitionBy("creature_name", "part")
    ranks = [
        row_number().over(window.orderBy(desc(score_col), "move_id"))
        for score_col in ("score", "popularity")
    ]
    return (
        union_all([_generate_candidates(members, ranked, n_offers), known_moves])
        .withColumn("part", when(col("giant"), col("move_ids")[0]))
        .transform(spread, "creature_name", "part", n_rows=n_offers)
        .select("*", posexplode("move_ids").alias("at", "move_id"))
        .withColumn("n_know", get("counts", col("at")))
        .groupBy(*_INTERACTION_KEY, "part")
        .agg(
            F.max(smoothed_share).alias("score"),
            F.max(when(col("of_all"), smoothed_share)).alias("popularity"),
            every(smoothed_share.isNotNull()).alias("unknown"),
        )
        .filter("unknown")
        .withColumn("place", least(*ranks))
        .filter(col("place") <= N_SUGGESTIONS)
        .select(*_INTERACTION_KEY, "score", "popularity")
    )


def _generate_candidates(
    members: DataFrame, ranked: DataFrame, n_offers: int
) -> DataFrame:
    """Return the top n + 5 moves of each member's bucket, as `move_ids` and `counts` arrays.

    The ranking is split into pages and each member slices the pages it needs, which avoids
    shuffling a row per member and move. Only hot keys (flagged `giant`) get one row per move.
    """
    entries = sort_array(collect_list(struct("position", "move_id", "n_know")))
    pages = (
        ranked.groupBy(expr(f"position DIV {_POSITIONS_PER_PAGE}").alias("page"))
        .agg(entries.alias("entries"))
        .select("page", "entries.move_id", "entries.n_know")
    )
    bucket_bounds = ranked.groupBy("circle").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    last_position = least("last", col("first") + col("n_moves") + N_SUGGESTIONS - 1)
    page_ids = expr(
        f"sequence(first DIV {_POSITIONS_PER_PAGE}, last DIV {_POSITIONS_PER_PAGE})"
    )
    member_pages = (
        lookup_join(members, bucket_bounds, ["circle"])
        .select(
            "creature_name",
            "n_members",
            "of_all",
            "giant",
            "first",
            last_position.alias("last"),
        )
        .withColumn("page", explode(page_ids))
    )
    page_start = col("page") * _POSITIONS_PER_PAGE
    first_offset = greatest(col("first") - page_start, lit(0))
    last_offset = least(col("last") - page_start, lit(_POSITIONS_PER_PAGE - 1))
    slice_length = when(col("giant"), 1).otherwise(last_offset - first_offset + 1)
    slices = salted_join(member_pages, pages, ["page"], n_rows=n_offers).withColumn(
        "start", explode(sequence(first_offset + 1, last_offset + 1, slice_length))
    )
    return slices.select(
        "creature_name",
        "n_members",
        "of_all",
        "giant",
        F.slice("move_id", "start", slice_length).alias("move_ids"),
        F.slice("n_know", "start", slice_length).alias("counts"),
    )


def _assign_buckets(
    interactions: DataFrame, bands: Sequence[Sequence[int]]
) -> DataFrame:
    def hash_band(seeds: Sequence[int]) -> Column:
        minhashes = [F.min(xxhash64(lit(seed), "move_id")) for seed in seeds]
        bucket_key = xxhash64(lit(len(seeds)), *minhashes)
        return struct(bucket_key.alias("circle"), lit(not seeds).alias("of_all"))

    signatures = interactions.groupBy("creature_name").agg(
        count("*").alias("n_moves"), array(*map(hash_band, bands)).alias("circles")
    )
    return signatures.select("creature_name", "n_moves", inline("circles"))


def _select_top_suggestions(
    candidates: DataFrame, score_col: str = "score"
) -> DataFrame:
    window = Window.partitionBy("creature_name").orderBy(desc(score_col), "move_id")
    rank = row_number().over(window).alias("place")
    ranked = candidates.select("creature_name", rank, "move_id")
    return ranked.filter(col("place") <= N_SUGGESTIONS)
