"""Flatten archived JSON into typed tables without a shuffle: scan, decode, explode."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    posexplode,
    sort_array,
    struct,
)

from faunalake.functions.addresses import id_from_url
from faunalake.operators.frames import last_per_key
from faunalake.schemas import (
    BASE_STATS,
    GENERATIONS,
    HABITATS,
    INFO,
    LISTINGS,
    MOVES,
    RESPONSES,
    TABLE_SCHEMAS,
)
from faunalake.scratch import materialize_with_metrics, new_scratch_path
from faunalake.sources.documents import (
    FETCH_ORDER,
    creature_documents,
    rejected_pages,
    usable_documents,
    with_documents,
    with_page_rejection_reason,
    with_pages,
    with_rejection_reason,
    clear_usable_bodies,
)
from faunalake.sources.tables import read_table
from faunalake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class FlattenSpec(NamedTuple):
    """A table's source resource, the array to explode into `member` and the columns to select."""

    resource: str
    explode: Callable[[str], Column]
    members: str
    columns: tuple[str, ...]


# For an empty array, explode_outer emits one row with a null and explode emits no rows.
FLATTEN_SPECS = {
    INFO: FlattenSpec(
        "creature",
        explode_outer,
        "creature.types.type.name",
        (
            "creature.id",
            "creature.name",
            "creature.height",
            "creature.weight",
            "member",
        ),
    ),
    GENERATIONS: FlattenSpec(
        "generation",
        explode_outer,
        "generation.creature_species.name",
        ("name", "member"),
    ),
    MOVES: FlattenSpec(
        "move",
        F.explode,
        "move.learned_by_creature.name",
        ("member", "url_id", "move.name", "move.accuracy"),
    ),
    HABITATS: FlattenSpec(
        "habitat",
        F.explode,
        "habitat.creature_species.name",
        ("habitat.name", "member"),
    ),
    BASE_STATS: FlattenSpec(
        "creature",
        F.explode,
        "creature.stats",
        ("creature.id", "creature.name", "member.stat.name", "member.base_stat"),
    ),
}


def flatten(decoded: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten decoded responses into the columns of `table`, followed by the `keep` columns.

    Rows are not deduplicated: duplicate responses and array elements produce duplicate rows.
    """
    resource, explode_fn, array_col, columns = FLATTEN_SPECS[table]
    return (
        decoded.filter((col("resource") == resource) & col(resource).isNotNull())
        .withColumn("url_id", id_from_url(col("url")))
        .withColumn("member", explode_fn(array_col))
        .select(*columns, *keep)
        .toDF(*TABLE_SCHEMAS[table].names, *keep)
    )


def extract(
    responses: DataFrame, table: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Flatten the usable responses of all crawls into one of the five tables.

    Unusable responses for the table's resource are quarantined in `output` with their rejection
    reason and raw body. With `strict` they fail the job instead; see `with_documents` for limits.
    """
    resource = FLATTEN_SPECS[table].resource
    decoded = with_documents(
        responses.filter(col("resource") == resource), [resource], strict
    )
    validated = with_rejection_reason(decoded).drop(
        "crawl_date", "fetched_at", "elapsed_ms"
    )
    return flatten(_quarantine_unusable(validated, output), table)


def extract_info(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract the body's id, name, height and weight, one row per creature document and type."""
    return extract(read_table(spark, data_dir, RESPONSES), INFO, output, strict)


def extract_generations(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract one row per generation document and species, using the listing's generation name."""
    return extract(read_table(spark, data_dir, RESPONSES), GENERATIONS, output, strict)


def extract_moves(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract one row per move document and learner, parsing the move id from the URL."""
    return extract(read_table(spark, data_dir, RESPONSES), MOVES, output, strict)


def extract_habitats(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract one row per habitat document and species, using the body's habitat name."""
    return extract(read_table(spark, data_dir, RESPONSES), HABITATS, output, strict)


def extract_base_stats(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract one row per creature document and base stat."""
    return extract(read_table(spark, data_dir, RESPONSES), BASE_STATS, output, strict)


def decode_creature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each usable creature response into one typed row, with types and stats as arrays."""
    documents = creature_documents(read_table(spark, data_dir, RESPONSES))
    return documents.drop("crawl_date", "fetched_at").distinct()


def scan_listing_entries(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return one row per entry of each usable listing page, with its position and URL id.

    Unusable pages are quarantined in `output` with URL, status and reason, or fail a `strict` job.
    """
    page_cols = ["listing_id", "crawl_date", "resource"]
    validated = with_page_rejection_reason(
        with_pages(read_table(spark, data_dir, LISTINGS), strict)
    )
    pages = _quarantine_unusable(validated, output).select(*page_cols, "results")
    entries = pages.distinct().select(
        *page_cols, posexplode("results").alias("index", "entry")
    )
    return entries.select(
        "listing_id",
        (col("index") + 1).alias("entry_no"),
        "crawl_date",
        "resource",
        "entry.name",
        "entry.url",
        id_from_url(col("entry.url")).alias("url_id"),
    )


def unusable_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's rejected listing pages with their URL, status and rejection reason."""
    rejected = rejected_pages(read_table(spark, data_dir, LISTINGS))
    return rejected.select(
        "listing_id", "crawl_date", "resource", "url", "status", "reason"
    )


def invert_move_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a learner-to-moves inverted index from the latest usable document per move URL."""
    documents = usable_documents(read_table(spark, data_dir, RESPONSES), ["move"])
    latest_documents = last_per_key(
        documents.select("url", *FETCH_ORDER, "resource", "move"), ["url"], FETCH_ORDER
    )
    moves = sort_array(collect_list(struct("move_id", "move_name", "move_accuracy")))
    by_learner = flatten(latest_documents, MOVES).groupBy("learned_by_creature")
    return by_learner.agg(count("*").alias("n_moves"), moves.alias("moves"))


def _quarantine_unusable(validated: DataFrame, output: str | None) -> DataFrame:
    """Write unusable rows to a quarantine table at `output` and return the usable rows.

    The input is materialized once, so no body is parsed twice. Only the quarantine table persists
    after the run.
    """
    spark = validated.sparkSession
    is_unusable = ~col("usable")
    staged, metrics = materialize_with_metrics(
        clear_usable_bodies(validated), n=count_if(is_unusable)
    )
    quarantine = VersionedTable(spark, output or new_scratch_path(spark, "quarantine"))
    quarantine.replace(staged.filter(is_unusable).drop("usable"))
    if metrics["n"]:
        log.warning(
            "%d unusable answers were set aside in %s", metrics["n"], quarantine.folder
        )
    return staged.filter("usable")
