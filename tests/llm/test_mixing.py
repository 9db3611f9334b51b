import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline_outer, lit, when

from faunalake.llm import mixing
from faunalake.llm.mixing import (
    MixConfig,
    cycling_weights,
    mix,
    mix_sources,
    with_copy_counts,
)
from faunalake.llm.quotas import STEPS_PER_EPOCH, min_cost_flow, with_targets
from faunalake.operators import skew
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import to_sorted_rows

PATTERNS = [("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")]


def test_redistributes_budget_above_epoch_cap(spark):
    rows = [("a", 5, 3), ("b", 20, 2), ("c", 450, 1), ("d", 0, 1), ("e", 25, None)]
    sources = spark.createDataFrame(rows, "source string, source_size long, weight int")
    targets = dict(
        with_targets(sources, 100, max_epochs=2).select("source", "target").collect()
    )
    assert targets == {"a": 10, "b": 40, "c": 50, "d": 0, "e": 0}


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = spark.createDataFrame(zip([None, "b", "B", "", "é"]), "source string")
    weights = dict(cycling_weights(sources).select("source", "weight").collect())
    assert weights == {"": 1, "B": 2, "b": 3, "é": 1, None: 2}


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from(PATTERNS), st.integers(1, 3), max_size=3),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 3))),
)
def test_min_cost_flow_matches_brute_force_optimum(supplies, quotas):
    arcs = [(pattern, source) for pattern in supplies for source in pattern]

    def score_flow(amounts):
        supply_used, quota_filled = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            supply_used[pattern] += amount
            quota_filled[source] += amount
        is_feasible = quota_filled <= Counter(quotas) and all(
            supply_used[p] <= 2 * supplies[p] for p in supplies
        )
        unit_costs = [
            -(-(n + 1) * STEPS_PER_EPOCH // supplies[p])
            for p in supply_used
            for n in range(supply_used[p])
        ]
        return is_feasible, supply_used.total(), -sum(unit_costs)

    flow = min_cost_flow(supplies, quotas, max_epochs=2)
    best_score = max(map(score_flow, product(range(4), repeat=len(arcs))))
    assert score_flow([flow[source][pattern] for pattern, source in arcs]) == best_score


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_allocates_shared_documents_to_undersupplied_source(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = spark.range(9_100).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        "CASE WHEN id < 6000 THEN array('web') WHEN id < 8000 THEN array('web', 'law', 'web') "
        "WHEN id < 9000 THEN array('law') END AS tags",
    )
    config = MixConfig({"web": 1, "law": 2}, sources=col("tags"), budget=9_000 / 9_100)
    copy_counts = with_copy_counts(docs, config)
    shares = copy_counts.select(
        array_size("tags").alias("n_tags"), inline_outer("shares")
    )
    allocations = (
        shares.groupBy("n_tags", "source")
        .agg(F.sum("copies"), F.max("copies"))
        .collect()
    )
    assert set(map(tuple, allocations)) == {
        (1, "web", 3_000, 1),
        (3, "web", 0, 0),
        (3, "law", 4_000, 2),
        (1, "law", 2_000, 2),
        (None, None, None, None),
    }


def test_sampling_depends_on_seed_and_not_partitioning(spark):
    rows = [(n, generate_text(n, random.Random(n).randint(1, 30))) for n in range(300)]

    def run_mix(partitions, seed):
        docs = corpus(spark, rows, partitions).withColumn("source", lit("only"))
        return to_sorted_rows(mix(docs, MixConfig({"only": 1}, budget=1.5, seed=seed)))

    baseline = run_mix(1, seed=0)
    assert baseline == run_mix(7, seed=0) != run_mix(1, seed=1)
    assert set(Counter(baseline).values()) == {1, 2} and len(set(baseline)) == len(rows)
    target_words = 1.5 * sum(len(words(text)) for _, text in rows)
    assert abs(sum(len(words(row[1])) for row in baseline) - target_words) <= 0.5


def test_narrowing_skewed_source_bounds_ranked_rows_and_preserves_sample(
    spark, monkeypatch
):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', id % 7) AS text",
        "if(id < 99, 'rare', 'hot') AS source",
    )
    config = MixConfig({"hot": 500, "rare": 1}, budget=0.6)
    original_locate_cuts = mixing._locate_cuts
    n_ranked = []

    def spy_locate_cuts(units, cuts):
        ranked = original_locate_cuts(units, cuts)
        n_ranked.append(ranked.count())
        return ranked

    monkeypatch.setattr(mixing, "_locate_cuts", spy_locate_cuts)
    baseline = to_sorted_rows(mix(docs, config))
    monkeypatch.setattr(mixing, "MAX_RANKED", 3)
    assert to_sorted_rows(mix(docs, config)) == baseline
    assert n_ranked[0] > 30 and n_ranked[1] <= 2 * 3


def test_handles_edge_case_rows_with_conflicting_columns(spark):
    source = when(col("doc_id") > 4, "late")
    docs = with_conflicting_columns(corpus(spark, edge_case_rows())).withColumn(
        "source", source
    )
    mixed = mix(docs, MixConfig(cycling_weights, budget=9))
    assert mixed.dtypes == docs.dtypes
    expected = Counter([row for row in edge_case_rows() if words(row[1])] * 3)
    assert Counter(map(tuple, mixed.select("doc_id", "text").collect())) == expected


def test_empty_and_blank_corpora_yield_zero_copies(spark):
    for rows in ([], [(1, None), (2, " ")]):
        docs = corpus(spark, rows).withColumn("source", lit("a"))
        copy_counts = with_copy_counts(docs, MixConfig(cycling_weights)).collect()
        assert [(row.copies, row.shares[0].target) for row in copy_counts] == [
            (0, 0.0)
        ] * len(rows)


def test_sample_sources_are_within_tolerance_of_targets(spark, sample_dir):
    rows = mix_sources(spark, sample_dir).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    for _, group in rows.groupby("source"):
        assert set(group.source_size) == {group["size"].sum()}
        assert (
            abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2 + 1
        )
    targets = rows.groupby("source").target.first()
    sampled_sizes = rows.groupby("source").taken.sum()
    assert targets.sum() == pytest.approx(rows["size"].sum())
    assert (sampled_sizes / targets - 1).abs().median() < 0.005
