"""Test operators against brute-force results, using low limits to trigger large-data code paths."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import combinations, groupby, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id
from pyspark.sql.types import StructType

from faunalake.operators import cooccurrence, frames, skew
from faunalake.operators.components import connected_components
from faunalake.operators.cooccurrence import frequent_pairs
from faunalake.operators.coverage import greedy_cover
from faunalake.operators.frames import create_small_df
from faunalake.operators.near_text import nearest_within_one_edit
from faunalake.operators.neighbours import nearest_neighbours
from faunalake.operators.pagerank import bipartite_pagerank
from faunalake.operators.ranking import (
    cumulative_histogram,
    top_with_ties,
    with_row_index,
)
from faunalake.operators.set_similarity import SimilarSets
from faunalake.operators.skew import lookup_join, salted_join
from faunalake.operators.skyline import skyline
from faunalake.operators.timelines import forward_asof_join, collapse_value_runs
from faunalake.operators.walks import walk_links
from tests.support import (
    to_sorted_rows,
    assert_rows_equal,
    max_tasks_per_stage,
    get_physical_plan,
)

START = datetime(1969, 12, 31, 23, 55, tzinfo=timezone.utc)


def make_df(spark, rows, schema_ddl):
    return create_small_df(spark, rows, StructType.fromDDL(schema_ddl)).repartition(5)


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(members)) for node, members in components.items()]


def to_membership_rows(sets):
    return [(owner, item) for owner, items in sets.items() for item in items]


@pytest.fixture(scope="module")
def varied_sets():
    """Clusters of similar sets of varying size, with many (near-)duplicates and one shared item."""
    rng = Random(3)
    sets = [{0, 1, 2, 3, 4, 500 + i % 25} for i in range(40)]
    for size in (1, 2, 3, 4, 5, 6, 8, 11, 12, 13, 19, 30, 33, 40, 52, 70):
        base_items = rng.sample(range(1, 120), size)
        for _ in range(7):
            retained_items = {item for item in base_items if rng.random() < 0.88}
            added_items = rng.sample(range(120), rng.randint(0, 1 + size // 8))
            sets.append({0, *retained_items, *added_items})
    return {f"set{i}": items for i, items in enumerate(sets)}


def brute_force_similar_pairs(sets, threshold, min_size):
    eligible = sorted(name for name in sets if len(sets[name]) >= min_size)
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible, 2)
    ]
    return [row for row in overlaps if Fraction(*row[2:]) >= threshold]


@pytest.mark.parametrize(
    ("threshold", "min_size", "max_packed_size"),
    [
        (Fraction(4, 5), 5, 1000),
        (Fraction(3, 5), 5, 35),
        (Fraction(1, 3), 1, 1000),
        (Fraction(2, 3), 2, 3),
    ],
)
def test_similar_pairs(spark, varied_sets, threshold, min_size, max_packed_size):
    members_df = make_df(
        spark, to_membership_rows(varied_sets), "owner string, item long"
    )
    result_df = SimilarSets(members_df, threshold, min_size, max_packed_size).pairs()
    assert_rows_equal(
        result_df, brute_force_similar_pairs(varied_sets, threshold, min_size)
    )


def test_similar_set_groups_preserve_connectivity_with_pivots(spark, varied_sets):
    members_df = make_df(
        spark, to_membership_rows(varied_sets), "owner string, item long"
    )
    edges = [
        row[:2] for row in brute_force_similar_pairs(varied_sets, Fraction(7, 10), 3)
    ]
    result_df = SimilarSets(
        members_df, Fraction(7, 10), 3, max_packed_size=45, crowd=2
    ).groups()
    assert_rows_equal(result_df, brute_force_components(varied_sets, edges))


@pytest.mark.parametrize(("min_baskets", "items_per_block"), [(1, 1000), (5, 9)])
def test_frequent_pairs(spark, varied_sets, min_baskets, items_per_block):
    baskets = varied_sets | {"everything": set(range(600))}
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    members_df = make_df(spark, to_membership_rows(baskets), "basket string, item long")
    assert_rows_equal(
        frequent_pairs(members_df, min_baskets, items_per_block), expected
    )


def test_connected_components_with_long_chain_and_hub_across_partitions(scattered):
    rng = Random(5)
    chain = rng.sample(range(-300, 300), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(900, 1200)],
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    nodes = {node for edge in edges for node in edge}
    result_df = connected_components(make_df(scattered, edges, "a long, b long"))
    assert_rows_equal(result_df, brute_force_components(nodes, edges))


def test_walk_links_handles_terminal_nodes_merging_paths_and_cycles(spark):
    links = {node: node + 1 for node in range(70)} | {70: 30, 100: 100, 101: 65}
    links |= {node: node + 1 for node in range(200, 215)}
    start_nodes = [0, 50, 100, 101, 200, 208, 999]
    expected = []
    for start in start_nodes:
        visited, node = [], start
        while node is not None and node not in visited:
            visited.append(node)
            node = links.get(node)
        expected += [(start, node, step) for step, node in enumerate(visited)]
    result_df = walk_links(
        make_df(spark, links.items(), "node long, target long"),
        make_df(spark, zip(start_nodes), "node long"),
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("iterations", [1, 4])
def test_pagerank_with_hubs_on_both_sides(spark, iterations):
    edges = {(f"n{n}", move) for n in range(30) for move in (0, n % 7, n * n % 11)}
    edges |= {("all", move) for move in range(25)} | {("alone", 99)}
    directed_edges = [*edges, *[(b, a) for a, b in edges]]
    degree = Counter(a for a, _ in directed_edges)
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(degree, 0.2 / len(degree))
        for a, b in directed_edges:
            scores[b] += 0.8 * previous_scores[a] / degree[a]
    result_dfs = bipartite_pagerank(
        make_df(spark, edges, "x string, y long"), iterations, 0.8, 6
    )
    assert_rows_equal(
        result_dfs["x"], [row for row in scores.items() if isinstance(row[0], str)]
    )
    assert_rows_equal(
        result_dfs["y"], [row for row in scores.items() if isinstance(row[0], int)]
    )


@pytest.mark.parametrize("shortlist", [1, 3, 100])
def test_greedy_cover_breaks_ties_by_name_and_stops_at_zero_gain(spark, shortlist):
    sets = {"b": {1, 2, 3}, "a": {3, 4, 5}, "e": {1, 2}, "aa": {6, 7}, "d": {8}}
    selected = greedy_cover(
        make_df(spark, to_membership_rows(sets), "owner string, item long"),
        6,
        shortlist,
    )
    assert selected == [("a", 3), ("aa", 2), ("b", 2), ("d", 1)]


def test_skyline_with_pareto_front_spanning_many_blocks(spark):
    rng = Random(7)
    points = [("cloud", *rng.choices(range(40), k=3)) for _ in range(900)]
    grid = product(range(12), repeat=2)
    points += [("plane", x, y, rng.choice([0, -2]) - x - y) for x, y in grid]
    points += [("equal", 1, 1, 1)] * 50

    def dominates(a, b):
        return a != b and a[0] == b[0] and all(x >= y for x, y in zip(a[1:], b[1:]))

    result_df = skyline(
        make_df(spark, points, "g string, x long, y long, z long"), "g", "xyz", 25
    )
    assert_rows_equal(
        result_df,
        {point for point in points if not any(dominates(p, point) for p in points)},
    )


def test_nearest_neighbours_across_blocks_with_many_duplicate_points(spark, scattered):
    points = np.random.default_rng(0).normal(70, 20, (3000, 6)).round().astype(int)
    points[:1000] = 50
    schema_ddl = "id long, " + ", ".join(f"{axis} long" for axis in "abcdef")
    rows = [(id, *point) for id, point in enumerate(points.tolist())]

    def find_neighbours(session):
        return to_sorted_rows(
            nearest_neighbours(make_df(session, rows, schema_ddl), "abcdef", 5, 6, 400)
        )

    actual, recall_hits = find_neighbours(spark), 0
    for id, neighbour_rows in groupby(actual, key=lambda row: row[0]):
        _, ranks, neighbour_ids, distances = zip(*neighbour_rows)
        exact_distances = np.linalg.norm(points - points[id], axis=1)
        assert ranks == (1, 2, 3, 4, 5) and len({id, *neighbour_ids}) == 6
        assert distances == pytest.approx(exact_distances[list(neighbour_ids)])
        assert list(zip(distances, neighbour_ids)) == sorted(
            zip(distances, neighbour_ids)
        )
        recall_hits += sum(
            distance <= np.sort(exact_distances)[5] for distance in distances
        )
    assert len(actual) == 5 * len(points) and recall_hits >= 0.95 * len(actual)
    assert find_neighbours(scattered) == actual


@pytest.mark.parametrize("n_points", [1, 3])
def test_nearest_neighbours_with_fewer_than_k_points(spark, n_points):
    points_df = make_df(
        spark, [(id, id * id) for id in range(n_points)], "id long, x long"
    )
    assert nearest_neighbours(points_df, ["x"], 5).count() == n_points * (n_points - 1)


def test_nearest_within_one_edit_on_all_short_strings(spark):
    def edit_distance(a, b):
        if not a or not b:
            return len(a + b)
        substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
        return min(
            substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
        )

    texts = ["".join(chars) for n in range(5) for chars in product("ab😀", repeat=n)]
    lookup_rows = [
        (text, i) for i, text in enumerate(Random(2).choices(texts, k=25) + [""])
    ]
    expected = []
    for text in texts:
        values_by_distance = defaultdict(list)
        for candidate, value in lookup_rows:
            values_by_distance[edit_distance(text, candidate)].append(value)
        min_distance, values = min(values_by_distance.items())
        expected += [(text, min_distance, len(values), min(values))] * (
            min_distance <= 1
        )
    result_df = nearest_within_one_edit(
        make_df(spark, zip(texts), "text string"),
        make_df(spark, lookup_rows, "text string, value long"),
    )
    assert_rows_equal(result_df, expected)


def test_collapse_value_runs_across_time_buckets(spark):
    rng = Random(4)
    events = [
        (
            key,
            START + timedelta(seconds=rng.randrange(0, 900, 5)),
            event_id,
            rng.choice(values),
        )
        for key, values in [(1, [None] * 12 + [1]), (2, [1, 2]), (3, [7])]
        for event_id in range(150)
    ]
    expected = []
    for key, key_events in groupby(sorted(events), key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[3])]
        start_times = [run[0][1] for run in runs] + [None]
        expected += [
            (key, n + 1, r[0][3], *start_times[n : n + 2], len(r))
            for n, r in enumerate(runs)
        ]
    events_df = make_df(
        spark, events, "key long, time timestamp, number long, value long"
    )
    assert_rows_equal(
        collapse_value_runs(events_df, "key", ["time", "number"], ["value"]), expected
    )


def test_forward_asof_join_with_skew_on_both_sides(spark):
    rng, tolerance = Random(6), timedelta(minutes=3)

    def generate_events(n):
        keys = rng.choices([1] * 8 + [2, 3], k=n)
        timestamps = [
            START + timedelta(seconds=rng.randrange(0, 2000, 20)) for _ in keys
        ]
        return list(zip(keys, timestamps, range(n)))

    left_rows = generate_events(300)
    right_rows = generate_events(60)
    expected = [
        (key, ts, id, *min(matches, default=(None, None)))
        for key, ts, id in left_rows
        for matches in [
            [r[1:] for r in right_rows if r[0] == key and ts <= r[1] <= ts + tolerance]
        ]
    ]
    result_df = forward_asof_join(
        make_df(spark, left_rows, "key long, asked timestamp, question long"),
        make_df(spark, right_rows, "key long, answered timestamp, answer long"),
        ["key"],
        "asked",
        ["answered", "answer"],
        tolerance,
    )
    assert_rows_equal(result_df, expected)


def test_ranking_with_extreme_and_tied_values(scattered):
    rng = Random(8)
    choices = [
        None,
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *range(-20, 20),
        *range(10**6, 10**6 + 20),
    ]
    rows = [(id, rng.choice("ab"), rng.choice(choices)) for id in range(300)]
    df = make_df(scattered, rows, "id long, g string, v long")
    non_null_rows = [row for row in rows if row[2] is not None]
    group_values = {g: [v for _, group, v in non_null_rows if group == g] for g in "ab"}

    counts = {
        (g, v, sum(x <= v for x in group_values[g]), len(group_values[g]))
        for _, g, v in non_null_rows
    }
    assert_rows_equal(cumulative_histogram(df, ["g"], "v"), counts)
    ranked_rows = [
        (id, g, v, 1 + sum(x > v for x in group_values[g]))
        for id, g, v in non_null_rows
    ]
    assert_rows_equal(
        top_with_ties(df, ["g"], "v", 7), [row for row in ranked_rows if row[3] <= 7]
    )
    sorted_rows = sorted(non_null_rows, key=lambda row: (-row[2], row[0]))
    indexed_df = with_row_index(df.dropna(), [desc("v"), "id"])
    assert_rows_equal(
        indexed_df, [(*row, index) for index, row in enumerate(sorted_rows)]
    )


SKEWED_ROWS = [(0 if i < 900 else i, i) for i in range(1000)] + [(None, -1)]
LOOKUP_ROWS = [(0, "x"), (0, "y"), (950, "z"), (None, "n"), (5000, "unmatched")]
EXPECTED_JOIN_ROWS = [
    (k, n, s)
    for k, n in SKEWED_ROWS
    for key, s in LOOKUP_ROWS
    if k == key and k is not None
]


def test_salted_join_distributes_hot_key_without_dropping_rows(scattered):
    skewed_df = make_df(scattered, SKEWED_ROWS, "k long, n long")
    lookup_df = make_df(scattered, LOOKUP_ROWS, "k long, s string")
    joined_df = salted_join(skewed_df, lookup_df, ["k"], rows_per_piece=20)
    assert_rows_equal(joined_df, EXPECTED_JOIN_ROWS)
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert (
        max(count for _, count in partition_counts_df.collect())
        < len(EXPECTED_JOIN_ROWS) / 3
    )


@pytest.mark.parametrize(
    "exceeded", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"]
)
def test_lookup_join_broadcasts_only_within_size_limits(spark, monkeypatch, exceeded):
    if exceeded:
        monkeypatch.setattr(skew, exceeded, 1)
    skewed_df = make_df(spark, SKEWED_ROWS, "k long, n long")
    joined_df = lookup_join(
        skewed_df, make_df(spark, LOOKUP_ROWS, "k long, s string"), ["k"], "left"
    )
    assert_rows_equal(
        joined_df,
        EXPECTED_JOIN_ROWS
        + [(k, n, None) for k, n in SKEWED_ROWS if k not in (0, 950)],
    )
    assert ("_piece" in get_physical_plan(joined_df)) == bool(exceeded)


def test_frequent_pairs_task_count_scales_with_pair_count(spark, monkeypatch):
    cores = max(spark.sparkContext.defaultParallelism, 8)
    baskets = {f"b{n}": {0, 1, *Random(n).sample(range(2, 40), 10)} for n in range(50)}
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 5
    ]
    monkeypatch.setattr(frames, "ROWS_PER_TASK", pair_counts.total() / (3 * cores))
    monkeypatch.setattr(cooccurrence, "ROWS_PER_PIECE", 12)
    members_df = make_df(spark, to_membership_rows(baskets), "basket string, item long")
    assert (
        max_tasks_per_stage(
            spark, lambda: assert_rows_equal(frequent_pairs(members_df, 5), expected)
        )
        > 2 * cores
    )
