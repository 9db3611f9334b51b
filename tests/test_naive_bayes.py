"""The Naive Bayes classifier keeps Spark task sizes bounded as its input grows."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from faunalake import session
from faunalake.learning import classifiers, naive_bayes
from faunalake.learning.classifiers import predict_creature_type
from faunalake.learning.naive_bayes import classify
from faunalake.operators import frames, skew
from faunalake.plans.creatures import movesets_by_id
from faunalake.schemas import INFO, MOVES
from faunalake.sources.tables import read_warehouse_tables
from tests.support import (
    to_sorted_rows,
    assert_rows_equal,
    max_tasks_per_stage,
    get_physical_plan,
    write_data_dir,
)


def test_scoring_task_count_scales_with_token_count(spark, monkeypatch):
    cores = max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200 / (3 * cores))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    ids = spark.range(100, numPartitions=1)
    class_id = col("id") % 3
    tokens = ids.select("id", when(col("id") == 98, -1).otherwise(class_id))
    labels = ids.filter("id < 61").select("id", class_id.cast("string"))
    expected = [(n, "0" if n == 98 else str(n % 3)) for n in range(100)]
    assert (
        max_tasks_per_stage(
            spark, lambda: assert_rows_equal(classify(tokens, labels), expected)
        )
        > 2 * cores
    )


def test_type_predictions_are_independent_of_task_count(
    spark, awkward_dir, monkeypatch
):
    def assert_predictions_match():
        assert_rows_equal(predict_creature_type(spark, awkward_dir), expected)

    expected = to_sorted_rows(predict_creature_type(spark, awkward_dir))
    n_tasks = 4 * max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(frames, "MAX_TASKS", n_tasks)
    assert max_tasks_per_stage(spark, assert_predictions_match) >= n_tasks


@pytest.mark.parametrize(("room", "n_broadcast"), [(0, 0), (3, 3), (40, 18)])
def test_only_the_most_frequent_weights_are_broadcast(
    scattered, monkeypatch, room, n_broadcast
):
    def spy_lookup_join(df, lookup, *args):
        broadcast_counts.append(sum(len(row.evidence) for row in lookup.collect()))
        return skew.lookup_join(df, lookup, *args)

    ids = scattered.range(120, numPartitions=2)
    broadcast_counts = []
    tokens = ids.selectExpr(
        "id", "explode(array(0, 1 + id % 5, 100 + id DIV 4, 1000 + id))"
    )
    labels = ids.filter("id % 4 > 0").selectExpr("id", "string(id DIV 4 % 3)")
    monkeypatch.setattr(naive_bayes, "MAX_BROADCAST_WEIGHTS", room)
    monkeypatch.setattr(naive_bayes, "lookup_join", spy_lookup_join)
    assert_rows_equal(
        classify(tokens, labels), [(n, str(n // 4 % 3)) for n in range(120)]
    )
    assert broadcast_counts == [n_broadcast]


def test_movesets_by_id_sizes_shuffle_partitions_by_row_count(
    scattered, tmp_path, monkeypatch
):
    names = [(1, "a"), (1, "b"), (2, "b"), (3, None), (None, "c")]
    info = [(id, name, 1, 1, None) for id, name in names]
    learned_moves = [("a", 7), ("b", 7), ("a", 8), ("c", 9), (None, 9)] * 10
    moves = [(name, move, None, None) for name, move in learned_moves]
    data_dir = write_data_dir(tmp_path, creature_info=info, creature_moves=moves)
    tables = read_warehouse_tables(scattered, data_dir)
    n_tasks = 2 * max(scattered.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", len(moves) / (n_tasks - 0.5))
    result = movesets_by_id(tables[MOVES], tables[INFO])
    partition_counts = re.findall(
        r"Exchange\nInput.*move_id.*\nArguments: .*, (\d+)\)", get_physical_plan(result)
    )
    assert set(map(int, partition_counts)) == {n_tasks}
    assert_rows_equal(result, [(1, 7), (1, 8), (2, 7)])


def test_materialized_tokens_are_read_in_small_partitions(spark, tmp_path, monkeypatch):
    def spy_classify(tokens, labels):
        partition_sizes.extend(
            n for _, n in tokens.groupBy(spark_partition_id()).count().collect()
        )
        return classify(tokens, labels)

    info = [(id, f"name{id}", 1, 1, "moss") for id in range(200)]
    partition_sizes = []
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "77m")
    monkeypatch.setattr(session, "ROWS_PER_FILE", 10)
    monkeypatch.setattr(session, "BYTES_PER_SCAN_TASK", 2**20)
    monkeypatch.setattr(classifiers, "classify", spy_classify)
    predictions = predict_creature_type(
        isolated_spark, write_data_dir(tmp_path, creature_info=info)
    )
    expected = [
        (id, "train" if id % 5 else "test", "moss", "moss") for id in range(200)
    ]
    assert_rows_equal(predictions, expected)
    assert max(partition_sizes) == 10
    assert isolated_spark.conf.get("spark.sql.files.maxPartitionBytes") == "77m"
    assert isolated_spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
