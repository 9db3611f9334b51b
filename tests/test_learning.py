"""Models beat their baselines on held-out data and are independent of input partitioning."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from faunalake.crosscheck import expand_subqueries, load_sql
from faunalake.learning import kmeans, recommendations
from faunalake.learning.archetypes import approx_nearest_by_stats, cluster_stat_profiles
from faunalake.learning.classifiers import (
    fill_missing_habitats,
    held_out_accuracy,
    predict_creature_type,
)
from faunalake.learning.outliers import flag_implausible_creatures
from faunalake.learning.recommendations import recommend_moves, with_holdout_flag
from faunalake.plans.creatures import movesets
from faunalake.schemas import MOVES, STAT_NAMES
from faunalake.scratch import materialize
from faunalake.sources.tables import read_table
from faunalake.sources.versioned import VersionedTable
from tests.support import to_sorted_rows, assert_rows_equal, run_sql, write_data_dir

CLASSIFIERS = [
    (predict_creature_type, "SELECT * FROM {{creature_types}}", 0.30),
    (
        fill_missing_habitats,
        "SELECT creature_id, creature_habitat FROM {{stg_habitats}}",
        0.25,
    ),
]


def load_stat_profiles(data_dir):
    return {
        row[0]: row[1:7]
        for row in to_sorted_rows(run_sql(data_dir, load_sql("stat_profiles")))
    }


def make_stat_rows(profiles):
    return [
        (id, f"name{id}", stat, value)
        for id, profile in enumerate(profiles)
        for stat, value in zip(STAT_NAMES, profile)
    ]


def assert_labelled_and_split(predictions, data_dir, facts_sql):
    sql = f"""
        SELECT id, if(known IS NULL, 'unlabelled', if(id % 5 = 0, 'test', 'train')), known
        FROM (
            SELECT id, if(count(DISTINCT fact) = 1, min(fact), NULL) AS known
            FROM creature_info LEFT JOIN ({facts_sql}) AS facts (id, fact) USING (id)
            WHERE id IS NOT NULL GROUP BY ALL
        )"""
    assert [row[:3] for row in predictions] == to_sorted_rows(
        run_sql(data_dir, expand_subqueries(sql))
    )
    assert {row[3] for row in predictions} <= {
        row[2] for row in predictions if row[1] == "train"
    }


@pytest.mark.parametrize(("classifier", "facts_sql", "margin"), CLASSIFIERS)
def test_classifier_beats_majority_class_baseline(
    spark, sample_dir, classifier, facts_sql, margin
):
    predictions = classifier(spark, sample_dir)
    rows = to_sorted_rows(predictions)
    assert_labelled_and_split(rows, sample_dir, facts_sql)
    majority_label = Counter(row[2] for row in rows if row[1] == "train").most_common(
        1
    )[0][0]
    test_rows = [row for row in rows if row[1] == "test"]
    accuracy = np.mean([row[2] == row[3] for row in test_rows])
    baseline = np.mean([row[2] == majority_label for row in test_rows])
    assert accuracy >= baseline + margin
    assert_rows_equal(
        held_out_accuracy(predictions), [(len(test_rows), accuracy, baseline)]
    )


@pytest.mark.parametrize(
    ("classifier", "facts_sql"), [case[:2] for case in CLASSIFIERS]
)
def test_classifier_handles_missing_values_and_is_deterministic(
    spark, scattered, awkward_dir, classifier, facts_sql
):
    rows = to_sorted_rows(classifier(spark, awkward_dir))
    assert_labelled_and_split(rows, awkward_dir, facts_sql)
    assert to_sorted_rows(classifier(scattered, awkward_dir)) == rows


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    info = [(5, "a", 1, 1, "moss"), (6, "b", 1, 1, None)]
    data_dir = write_data_dir(tmp_path, creature_info=info)
    expected = [(5, "test", "moss", None), (6, "unlabelled", None, None)]
    assert_rows_equal(predict_creature_type(spark, data_dir), expected)


def test_classifier_handles_high_cardinality_labels(spark, tmp_path):
    info = [(id, f"name{id}", 1, 1, f"type{id // 5}") for id in range(3_000)]
    moves = [(f"name{id}", id // 5, None, None) for id in range(3_000)]
    data_dir = write_data_dir(tmp_path, creature_info=info, creature_moves=moves)
    assert held_out_accuracy(predict_creature_type(spark, data_dir)).first()[:2] == (
        600,
        1.0,
    )


def check_recommendations(spark, data_dir, output_dir=None):
    """Assert that suggested moves are eligible and return (suggestions, hits, baseline hits)."""
    train_moves = defaultdict(list)
    held_out = {}
    suggestions = defaultdict(list)
    for learner, move in sorted(
        to_sorted_rows(run_sql(data_dir, load_sql("movesets")))
    ):
        train_moves[learner].append(move)
    for learner, moves in train_moves.items():
        if len(moves) >= 5:
            held_out[learner] = moves.pop(sum(moves) % len(moves))
    learner_counts = Counter(move for moves in train_moves.values() for move in moves)
    moves_by_popularity = sorted(
        learner_counts, key=lambda move: (-learner_counts[move], move)
    )
    for learner, rank, move in to_sorted_rows(
        recommend_moves(spark, data_dir, output_dir)
    ):
        suggestions[learner].append(move)
        assert rank == len(suggestions[learner]) and learner in train_moves

    hits = baseline_hits = 0
    for learner, moves in train_moves.items():
        eligible = [move for move in moves_by_popularity if move not in moves]
        assert len(set(suggestions[learner]) & set(eligible)) == len(
            suggestions[learner]
        )
        assert len(suggestions[learner]) == min(5, len(eligible))
        hits += held_out.get(learner) in suggestions[learner]
        baseline_hits += held_out.get(learner) in eligible[:5]
    return suggestions, hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, sample_dir, tmp_path):
    _, hits, baseline_hits = check_recommendations(spark, sample_dir, str(tmp_path))
    assert hits >= 1.5 * baseline_hits
    metrics = VersionedTable(spark, f"{tmp_path}/evaluation").read()
    assert_rows_equal(metrics.select("hits", "baseline_hits"), [(hits, baseline_hits)])


def test_recommendations_are_deterministic(spark, scattered, awkward_dir):
    expected = check_recommendations(spark, awkward_dir)
    assert check_recommendations(scattered, awkward_dir) == expected


def test_suggestions_are_top_scoring_moves_across_lsh_buckets(spark, sample_dir):
    learned_moves = movesets(read_table(spark, sample_dir, MOVES))
    known_moves = defaultdict(set)
    buckets = defaultdict(list)
    scores = defaultdict(Counter)
    for name, move in learned_moves.collect():
        known_moves[name].add(move)
    for member in recommendations._assign_buckets(
        learned_moves, recommendations.LSH_BANDS
    ).collect():
        buckets[member.circle].append(member.creature_name)
    for names in buckets.values():
        counts = Counter(move for name in names for move in known_moves[name])
        bucket_scores = Counter(
            {move: n / (len(names) + 3) for move, n in counts.items()}
        )
        for name in names:
            scores[name] |= bucket_scores
    expected = [
        (name, rank, move)
        for name, move_scores in scores.items()
        for ranked in [
            sorted(
                move_scores.keys() - known_moves[name],
                key=lambda move: (-move_scores[move], move),
            )
        ]
        for rank, move in enumerate(ranked[:5], 1)
    ]
    assert_rows_equal(recommendations.suggest(learned_moves), expected)


def test_holdout_selection_is_independent_of_sort_threshold(spark, awkward_dir):
    learned_moves = movesets(read_table(spark, awkward_dir, MOVES))
    assert to_sorted_rows(
        with_holdout_flag(learned_moves, max_sorted=7)
    ) == to_sorted_rows(with_holdout_flag(learned_moves))


def test_recommends_all_eligible_moves_when_fewer_than_five_remain(spark, tmp_path):
    movesets = {
        "sage": range(300),
        "adept": range(3, 290),
        "novice": [0, 301],
        "mute": [302],
    }
    moves = [
        (name, move, None, None)
        for name, known_moves in movesets.items()
        for move in known_moves
    ]
    suggestions, _, _ = check_recommendations(
        spark, write_data_dir(tmp_path, creature_moves=moves)
    )
    assert len(suggestions["sage"]) == 3


def check_clusters(spark, data_dir, output_dir):
    """Check distances and stored centroids; return clusters by id and the sum of squared errors."""
    profiles = load_stat_profiles(data_dir)
    ids, clusters, distances = zip(
        *to_sorted_rows(cluster_stat_profiles(spark, data_dir, output_dir))
    )
    points, clusters = np.array([profiles[id] for id in ids]), np.array(clusters)
    assert sorted(ids) == sorted(profiles)
    assert set(clusters) == set(range(min(6, len(set(profiles.values())))))
    assert len({(profiles[id], cluster) for id, cluster in zip(ids, clusters)}) == len(
        set(profiles.values())
    )

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in sorted(set(clusters))]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), clusters])
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.95
    stored_centroids = VersionedTable(spark, output_dir).read()
    assert_rows_equal(
        stored_centroids,
        [(cluster, *centroid) for cluster, centroid in enumerate(centroids.tolist())],
    )
    return dict(zip(ids, clusters)), np.square(distances).sum()


def test_clustering_cost_is_close_to_best_of_random_restarts(
    spark, scattered, sample_dir, tmp_path
):
    points = np.array(list(load_stat_profiles(sample_dir).values()))
    costs = []
    for seed in range(20):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 6, replace=False
        )
        for _ in range(40):
            squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    clusters, cost = check_clusters(spark, sample_dir, str(tmp_path))
    assert cost <= 1.05 * min(costs)
    assert check_clusters(scattered, sample_dir, str(tmp_path))[0] == clusters


@pytest.mark.parametrize("n_different", [1, 4, 6])
def test_up_to_k_distinct_profiles_each_get_a_cluster(spark, tmp_path, n_different):
    profiles = [[9] * 6] * 50 + [[9] * 5 + [9 + 10**n] for n in range(n_different - 1)]
    data_dir = write_data_dir(tmp_path, creature_base_stats=make_stat_rows(profiles))
    assert check_clusters(spark, data_dir, f"{tmp_path}/means")[1] == 0


def test_single_outlier_gets_its_own_cluster(spark, tmp_path):
    profiles = np.random.default_rng(0).integers(1, 9, (20_000, 6)).tolist() + [
        [10**5] * 6
    ]
    data_dir = write_data_dir(tmp_path, creature_base_stats=make_stat_rows(profiles))
    clusters, _ = check_clusters(spark, data_dir, f"{tmp_path}/means")
    assert Counter(clusters.values())[clusters[20_000]] == 1


def test_clustering_handles_missing_values_and_duplicates(spark, awkward_dir, tmp_path):
    check_clusters(spark, awkward_dir, str(tmp_path))


def test_kmeans_reseeds_empty_clusters_and_converges(spark, monkeypatch, tmp_path):
    distant_centroids = np.arange(6.0)[:, None] * np.full(6, 10_000)
    monkeypatch.setattr(kmeans, "_starting_centres", lambda *_: distant_centroids)
    profiles = [[40 * (n % 6) + n % 7] * 6 for n in range(1, 200)]
    data_dir = write_data_dir(tmp_path, creature_base_stats=make_stat_rows(profiles))
    check_clusters(spark, data_dir, f"{tmp_path}/means")


@pytest.fixture
def many_profiles_dir(tmp_path):
    profiles = np.random.default_rng(0).normal(90, 25, (6_000, 6)).astype(int).tolist()
    return write_data_dir(
        tmp_path, creature_base_stats=make_stat_rows([*profiles, [10**9] * 6])
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "many_profiles_dir"])
def test_approx_nearest_neighbours_have_high_recall(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = load_stat_profiles(data_dir)
    points = np.array(list(profiles.values()))
    kth_distances = {
        id: np.sort(np.linalg.norm(points - profile, axis=1))[5]
        for id, profile in profiles.items()
    }
    rows = to_sorted_rows(approx_nearest_by_stats(spark, data_dir))
    assert len(rows) == 5 * len(profiles)
    assert (
        np.mean([distance <= kth_distances[id] for id, _, _, distance in rows]) >= 0.9
    )


def test_flags_only_injected_outliers(spark, tmp_path):
    rng, info, moves = Random(1), [], []
    for id in range(200):
        type_name, density, first_move = (
            ("stone", 50, 100) if id % 2 else ("gale", 1, 200)
        )
        height = rng.randint(5, 20)
        weight = int(density * height**2 * rng.uniform(0.8, 1.2))
        info.append([id, f"name{id}", height, weight, type_name])
        known_moves = (
            range(400)
            if id == 14
            else rng.sample(range(first_move, first_move + 12), 8)
        )
        known_moves = range(100, 108) if id == 16 else known_moves
        moves += [(f"name{id}", move, None, None) for move in known_moves]
    profiles = [[rng.randint(50, 70) for _ in STAT_NAMES] for _ in info]
    info[10][3] *= 50
    info[11][3] = 0
    profiles[12][0] = 1
    info += [
        [*info[13][:4], "gale"],
        [900, None, None, None, None],
        [None, "x", 1, 10**9, "gale"],
    ]
    data_dir = write_data_dir(
        tmp_path,
        creature_info=info,
        creature_moves=moves,
        creature_base_stats=make_stat_rows(profiles),
    )

    flags = flag_implausible_creatures(spark, data_dir)
    expected = [
        (10, "weight", "too_high"),
        (11, "weight", "not_positive"),
        (12, "stat:vigor", "too_low"),
        (14, "n_moves", "too_high"),
        (16, "move_fit", "too_low"),
    ]
    assert_rows_equal(flags.select("creature_id", "attribute", "reason"), expected)


def test_flags_outliers_with_rare_type_or_null_type_or_height(spark, tmp_path):
    type_names = ["moss"] * 100 + ["rare"] * 15 + [None] * 3
    info = [
        (n, "x", 5 + n % 9, (5 + n % 9) ** 2 + n % 4, type_name)
        for n, type_name in enumerate(type_names)
    ]
    info += [
        (200, "x", 10**6, None, "rare"),
        (201, "x", 9, 10**9, None),
        (202, "x", None, 10**9, "moss"),
        (203, "x", 10**6, None, "unique"),
        (204, "x", None, 80, "moss"),
    ]
    flags = flag_implausible_creatures(
        spark, write_data_dir(tmp_path, creature_info=info)
    )
    expected = [(200, "height"), (201, "weight"), (202, "weight"), (203, "height")]
    assert_rows_equal(flags.select("creature_id", "attribute"), expected)


def test_candidates_are_pruned_and_large_moveset_path_gives_same_results(
    spark, monkeypatch
):
    pairs = [
        (f"c{n}", move)
        for n in range(20)
        for move in Random(n).sample(range(200), 5 * n + 1)
    ]
    learned_moves = materialize(
        spark.createDataFrame(pairs, "creature_name string, move_id long")
    )
    candidates = materialize(
        recommendations._candidates(learned_moves, recommendations.LSH_BANDS)
    )
    assert max(Counter(row[0] for row in to_sorted_rows(candidates)).values()) <= 10
    monkeypatch.setattr(recommendations, "_MAX_MOVES_TOGETHER", 40)
    assert_rows_equal(
        recommendations.suggest(learned_moves),
        to_sorted_rows(recommendations._select_top_suggestions(candidates)),
    )
