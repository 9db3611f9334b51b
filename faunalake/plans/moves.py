"""Reports on moves and the creatures that learn them."""

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    try_divide,
)

from faunalake.functions.values import nan_as_null
from faunalake.operators.cooccurrence import frequent_pairs
from faunalake.operators.coverage import greedy_cover
from faunalake.operators.frames import create_small_df, union_with_label
from faunalake.operators.pagerank import bipartite_pagerank
from faunalake.operators.set_similarity import SimilarSets
from faunalake.operators.skew import lookup_join
from faunalake.plans.creatures import count_learners_by_type, movesets, movesets_by_id
from faunalake.schemas import INFO, INT, LONG, MOVES, TEXT, make_struct
from faunalake.scratch import materialize
from faunalake.sources.tables import read_table

SIGNATURE_TOP_N = 5
MIN_COMMON_LEARNERS = 5
MIN_COMPARED_MOVES = 5
SIMILAR_MOVESET_THRESHOLD = Fraction(4, 5)
MOVESET_FAMILY_THRESHOLD = Fraction(3, 5)
PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85
TEAM_SIZE = 6


def move_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move's learner count, share of all learners and accuracy range."""
    moves = read_table(spark, data_dir, MOVES)
    accuracy = nan_as_null(col("move_accuracy"))
    n_learners = count_distinct("learned_by_creature")
    move_stats = moves.groupBy("move_id").agg(
        n_learners.alias("n_learners"),
        F.min(accuracy).alias("min_accuracy"),
        F.max(accuracy).alias("max_accuracy"),
    )
    # A string min would turn the large hash aggregate above into a sort aggregate.
    names = moves.groupBy("move_id").agg(F.min("move_name").alias("move_name"))
    return move_stats.join(names, "move_id").select(
        "move_id",
        "move_name",
        "n_learners",
        try_divide("n_learners", moves.select(n_learners).scalar()).alias("share"),
        "min_accuracy",
        "max_accuracy",
    )


def signature_moves_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's five most learned moves among those where most learners have that type."""
    info = read_table(spark, data_dir, INFO)
    learners = movesets_by_id(read_table(spark, data_dir, MOVES), info)
    # Spark keeps only five moves per type and partition before this window's shuffle.
    window = Window.partitionBy("type_name").orderBy(
        desc("n_of_type"), "n_learners", "move_id"
    )
    return (
        count_learners_by_type(learners, info)
        .filter(2 * col("n_of_type") > col("n_learners"))
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= SIGNATURE_TOP_N)
        .select("type_name", "move_id", "place", "n_of_type", "n_learners")
    )


def moves_learned_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find move pairs with at least five common learners and compute their lift."""
    creature_moves = materialize(_read_movesets(spark, data_dir))
    n_learners = creature_moves.select(count_distinct("creature_name")).scalar()
    support_product = col("n_a").cast("double") * col("n_b")
    return (
        frequent_pairs(creature_moves, MIN_COMMON_LEARNERS)
        .withColumnsRenamed({"a": "move_a", "b": "move_b"})
        .withColumn("lift", col("n_both").cast("double") * n_learners / support_product)
    )


def similar_movesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all creature pairs whose movesets have a Jaccard similarity of at least 0.8."""
    pairs = SimilarSets(
        _read_movesets(spark, data_dir), SIMILAR_MOVESET_THRESHOLD, MIN_COMPARED_MOVES
    ).pairs()
    name_pairs = pairs.withColumnsRenamed({"a": "name_a", "b": "name_b"})
    return name_pairs.withColumn("similarity", col("n_shared") / col("n_either"))


def moveset_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creatures into connected components linked by moveset Jaccard similarity >= 0.6."""
    groups = SimilarSets(
        _read_movesets(spark, data_dir), MOVESET_FAMILY_THRESHOLD, MIN_COMPARED_MOVES
    ).groups()
    members = materialize(groups.toDF("creature_name", "family_name"))
    sizes = members.groupBy("family_name").agg(count("*").alias("family_size"))
    return lookup_join(members, sizes, ["family_name"]).select(
        *members.columns, "family_size"
    )


def move_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every node in the bipartite creature-move graph."""
    scores = bipartite_pagerank(
        _read_movesets(spark, data_dir), PAGERANK_ITERATIONS, PAGERANK_DAMPING
    )
    move_scores = scores["move_id"].withColumn("node", col("node").cast("string"))
    return union_with_label(
        "node_kind", {"creature": scores["creature_name"], "move": move_scores}
    )


def widest_move_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select a team of up to six creatures, each adding the most uncovered moves."""
    candidates = read_table(spark, data_dir, INFO).select(
        col("name").alias("creature_name")
    )
    candidate_moves = lookup_join(
        _read_movesets(spark, data_dir), candidates.distinct(), ["creature_name"]
    )
    picks = greedy_cover(candidate_moves, TEAM_SIZE)
    running_totals = accumulate(pick.n_new for pick in picks)
    team = [
        (i, *pick, total)
        for i, (pick, total) in enumerate(zip(picks, running_totals), start=1)
    ]
    schema = make_struct(
        pick_no=INT, creature_name=TEXT, n_new_moves=LONG, n_covered=LONG
    )
    return create_small_df(spark, team, schema)


def _read_movesets(spark: SparkSession, data_dir: str) -> DataFrame:
    return movesets(read_table(spark, data_dir, MOVES))
