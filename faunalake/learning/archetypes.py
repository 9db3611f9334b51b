"""K-means clustering and nearest-neighbour search on creature base stats."""

from pyspark.sql import DataFrame, SparkSession

from faunalake.learning.kmeans import kmeans
from faunalake.operators.frames import create_small_df
from faunalake.operators.neighbours import nearest_neighbours
from faunalake.plans.creatures import stat_profiles
from faunalake.schemas import BASE_STATS, DOUBLE, INT, STAT_NAMES, make_struct
from faunalake.scratch import materialize, new_scratch_path
from faunalake.sources.tables import read_table
from faunalake.sources.versioned import VersionedTable

N_ARCHETYPES = 6
N_NEIGHBOURS = 5
CENTROIDS_SCHEMA = make_struct(cluster_no=INT, **dict.fromkeys(STAT_NAMES, DOUBLE))


def cluster_stat_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the creatures into six archetypes by base stats and persist the centroids."""
    profiles = materialize(stat_profiles(read_table(spark, data_dir, BASE_STATS)))
    clustered, centroids = kmeans(profiles, STAT_NAMES, N_ARCHETYPES)
    centroids_df = create_small_df(
        spark,
        [(i, *centroid) for i, centroid in enumerate(centroids.tolist())],
        CENTROIDS_SCHEMA,
    )
    centroids_table = VersionedTable(
        spark, output or new_scratch_path(spark, "archetypes")
    )
    centroids_table.replace(centroids_df.coalesce(1))
    return clustered.select("creature_id", "cluster_no", "distance")


def approx_nearest_by_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature's five approximate nearest neighbours by base stats."""
    profiles = stat_profiles(read_table(spark, data_dir, BASE_STATS))
    points = profiles.withColumnRenamed("creature_id", "id")
    neighbours = nearest_neighbours(points, STAT_NAMES, N_NEIGHBOURS)
    return neighbours.toDF("creature_id", "place", "neighbour_id", "distance")
