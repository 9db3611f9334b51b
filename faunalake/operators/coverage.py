"""Greedy maximum coverage."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from faunalake.scratch import materialize, materialize_with_metrics

SHORTLIST_SIZE = 2_000


class Pick(NamedTuple):
    """A selected set and its marginal gain (the number of newly covered items)."""

    owner: Any
    n_new: int


def greedy_cover(
    members: DataFrame, n_picks: int, shortlist_size: int = SHORTLIST_SIZE
) -> list[Pick]:
    """Greedily select up to `n_picks` sets by marginal gain from distinct `owner, item` rows.

    Ties are broken by smallest owner, and selection stops when no set covers a new item. A set's
    gain is bounded by its size, so only the largest sets are searched while their best gain exceeds
    the size of the smallest shortlisted set. After that, the search falls back to all sets.
    """
    members = materialize(members.toDF("owner", "item"))
    largest_sets, metrics = materialize_with_metrics(
        _rank_owners_by_size(members).limit(shortlist_size),
        n=count("*"),
        smallest=F.min("count"),
    )
    picks = []
    if metrics["n"] == shortlist_size:
        candidates = materialize(
            members.join(broadcast(largest_sets), "owner", "left_semi")
        )
        picks = _extend_picks_distributed(
            candidates, picks, n_picks, more_than=metrics["smallest"]
        )
    return _extend_picks_distributed(members, picks, n_picks, more_than=0)


def _extend_picks_distributed(
    members: DataFrame, picks: list[Pick], n_picks: int, more_than: int
) -> list[Pick]:
    """Extend `picks` using one distributed aggregation per pick, collecting only the top row."""
    while len(picks) < n_picks:
        covered = members.filter(col("owner").isin([pick.owner for pick in picks]))
        best = _rank_owners_by_size(
            members.join(covered.select("item"), "item", "left_anti")
        ).first()
        if best is None or best["count"] <= more_than:
            break
        picks = [*picks, Pick(*best)]
    return picks


def _rank_owners_by_size(members: DataFrame) -> DataFrame:
    return members.groupBy("owner").count().orderBy(desc("count"), "owner")
