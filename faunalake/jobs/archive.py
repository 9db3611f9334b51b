"""Response archive maintenance: importing dumps and building derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    max_by,
    struct,
    when,
)

from faunalake.operators.bloom import BloomFilter
from faunalake.operators.frames import union_all
from faunalake.operators.timelines import collapse_value_runs
from faunalake.schemas import RESPONSES, TEXT, make_struct
from faunalake.scratch import materialize, new_scratch_path, short_lived_stages
from faunalake.sources.documents import (
    FETCH_ORDER,
    creature_documents_with_id,
    is_successful,
    with_rejection_reason,
    with_usable_flag,
)
from faunalake.sources.dumps import read_dump
from faunalake.sources.tables import append_to_archive, read_table
from faunalake.sources.versioned import VersionedTable

TRACKED_FIELDS = ("name", "height", "weight")


@short_lived_stages()
def import_dump(spark: SparkSession, dump: str, archive: str) -> None:
    """Append valid records from a directory of JSON Lines files to the data directory `archive`.

    Malformed lines go to its `rejected_lines` table. Reimporting a dump only adds duplicates.
    """
    malformed_line = when(~col("sound"), col("line"))
    lines = materialize(read_dump(spark, dump).withColumn("line", malformed_line))
    rejected_lines(spark, archive).append(
        lines.filter("NOT sound").select("file", "line")
    )
    append_to_archive(lines.filter("sound").select("response.*"), archive, RESPONSES)


def rejected_lines(spark: SparkSession, archive: str) -> VersionedTable:
    """Return the table of lines rejected during imports, with their source file and raw text."""
    return VersionedTable(
        spark, f"{archive}/rejected_lines", make_struct(file=TEXT, line=TEXT)
    )


def summarize_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize the archive by crawl and resource, with an extra row counting rejected lines."""
    grouped = read_table(spark, archive, RESPONSES).groupBy("crawl_date", "resource")
    summary = grouped.agg(
        count("*").alias("n_rows"),
        count_if(col("body").isNull()).alias("n_null_bodies"),
        coalesce(F.sum(length("body")), lit(0)).alias("body_chars"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    rejected_summary = (
        rejected_lines(spark, archive).read().agg(count("*").alias("n_rows"))
    )
    return union_all([summary, rejected_summary])


@short_lived_stages()
def quarantine_bad_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the archive into `clean` and `quarantine` tables, and report the rejection reasons.

    Each response is written once to exactly one of the two tables, with its raw body.
    """
    output = output or new_scratch_path(spark, "validated")
    responses = read_table(spark, data_dir, RESPONSES)
    unusable_df = with_usable_flag(responses).filter("NOT usable").distinct()
    quarantine = VersionedTable(spark, f"{output}/quarantine").replace(
        with_rejection_reason(unusable_df).drop("usable")
    )
    # Exclude the few rejected ids to avoid reparsing every body for the clean table.
    VersionedTable(spark, f"{output}/clean").replace(
        responses_except(responses, quarantine)
    )
    return quarantine.select(
        "response_id", "resource", "url", "status", "reason", "missing_keys"
    )


def latest_document_per_url(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the latest usable response per URL, and return a summary of each URL's history.

    The latest response is selected on a narrow projection. Bodies are shuffled only for the snapshot.
    """
    responses = read_table(spark, data_dir, RESPONSES)
    report = materialize(summarize_url_history(responses))
    snapshot = responses_among(responses.filter(is_successful()), report)
    VersionedTable(spark, output or new_scratch_path(spark, "snapshot")).replace(
        snapshot
    )
    return report


def summarize_url_history(responses: DataFrame) -> DataFrame:
    """Return the latest usable response, response counts and latest status for each URL."""
    sort_key = struct(*FETCH_ORDER)
    latest_usable = F.max(when(col("usable"), sort_key)).alias("chosen")
    aggregations = {
        "n_responses": count("*"),
        "n_usable": count_if("usable"),
        "last_status": max_by("status", sort_key),
    }
    return (
        with_usable_flag(responses)
        .select("url", *FETCH_ORDER, "status", "usable")
        .distinct()
        .groupBy("url")
        .agg(latest_usable, *[expr.alias(name) for name, expr in aggregations.items()])
        .select("url", "chosen.response_id", "chosen.fetched_at", *aggregations)
    )


def responses_among(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return deduplicated responses whose `response_id` is in `chosen`.

    A Bloom filter drops most non-matching rows during the scan.
    """
    candidates, _ = BloomFilter(chosen.select("response_id")).split(responses)
    return _deduplicate_responses(candidates).join(chosen, "response_id", "left_semi")


def responses_except(responses: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return deduplicated responses whose `response_id` is not in `excluded`.

    Rows that a Bloom filter shows are neither duplicated nor excluded bypass the shuffle.
    """
    duplicate_ids = (
        responses.groupBy("response_id").count().filter("count > 1").drop("count")
    )
    candidates, passthrough_df = BloomFilter(
        duplicate_ids.union(excluded.select("response_id"))
    ).split(responses)
    return passthrough_df.unionByName(
        _deduplicate_responses(candidates).join(excluded, "response_id", "left_anti")
    )


@short_lived_stages()
def creature_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each creature's name, height and weight.

    Reverting to earlier values creates a new version. Failed fetches and missing records do not
    close a version.
    """
    creatures = creature_documents_with_id(read_table(spark, data_dir, RESPONSES))
    observations = creatures.select("id", *FETCH_ORDER, *TRACKED_FIELDS).distinct()
    history = collapse_value_runs(
        observations, "id", FETCH_ORDER, TRACKED_FIELDS
    ).select(
        "id",
        col("run_no").cast("int").alias("version_no"),
        *TRACKED_FIELDS,
        col("started_at").alias("valid_from"),
        col("next_started_at").alias("valid_to"),
        col("n_events").alias("n_responses"),
    )
    return VersionedTable(spark, output or new_scratch_path(spark, "history")).replace(
        history
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by id. A join on the id reuses the partitioning, so bodies are shuffled once."""
    return responses.dropDuplicates(["response_id"])
