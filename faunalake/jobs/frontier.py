"""Build the crawl frontier: URLs linked from stored documents but missing from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from faunalake.jobs.archive import responses_among, summarize_url_history
from faunalake.schemas import RESPONSES
from faunalake.scratch import materialize, new_scratch_path, short_lived_stages
from faunalake.sources.documents import is_successful
from faunalake.sources.links import with_links
from faunalake.sources.tables import get_latest_crawl_date, read_table
from faunalake.sources.versioned import VersionedTable


@short_lived_stages()
def discover_linked_urls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the URLs that are linked from current documents but have no usable response.

    They are written with the latest crawl date so the table can be passed directly to `Api.fetch`.
    """
    responses = read_table(spark, data_dir, RESPONSES)
    url_history = materialize(summarize_url_history(responses))
    documents = responses_among(responses.filter(is_successful()), url_history).select(
        "url", "body"
    )
    frontier = (
        with_links(documents)
        .select(col("url").alias("source"), explode("links").alias("url"))
        .groupBy("url")
        .agg(count("*").alias("n_documents"), F.min("source").alias("first_source"))
        .join(url_history, "url", "left")
        .filter(col("response_id").isNull())
        .select("url", "n_documents", "first_source", "n_responses")
        .fillna({"n_responses": 0})
        .withColumn("crawl_date", lit(get_latest_crawl_date(responses)).cast("date"))
    )
    table = VersionedTable(spark, output or new_scratch_path(spark, "frontier"))
    return table.replace(frontier).drop("crawl_date")
