"""Lossless, deduplicated response archive that stores each distinct body once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, min_by, sha2, struct, unhex
from pyspark.sql.types import BinaryType, StructType

from faunalake.jobs.archive import responses_among
from faunalake.operators.skew import lookup_join, salted_join
from faunalake.schemas import RESPONSES, TABLE_SCHEMAS, TEXT, extend_schema, make_struct
from faunalake.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    short_lived_stages,
)
from faunalake.sources.documents import FETCH_ORDER
from faunalake.sources.tables import list_crawl_dates, read_table
from faunalake.sources.versioned import VersionedTable

# A body can be as large as a megabyte, so limit how many copies each task restores.
RESTORED_PER_TASK = 1_000

_METADATA_SCHEMA = StructType(
    [field for field in TABLE_SCHEMAS[RESPONSES] if field.name != "body"]
)


class PackedArchive:
    """A `store` of bodies keyed by SHA-256, and a `log` of each response's remaining columns."""

    STORE = make_struct(body_hash=BinaryType(), body=TEXT)
    LOG = extend_schema(_METADATA_SCHEMA, body_hash=BinaryType())

    def __init__(self, spark: SparkSession, folder: str):
        self.store = VersionedTable(spark, f"{folder}/store", self.STORE)
        self.log = VersionedTable(spark, f"{folder}/log", self.LOG)

    @short_lived_stages()
    def add(self, responses: DataFrame) -> None:
        """Add the responses not yet in the log, one crawl at a time. Only new bodies are shuffled.

        Bodies are written before the log references them, so an interrupted run is safe to retry.
        """
        for crawl_date in list_crawl_dates(responses):
            in_crawl = col("crawl_date") == crawl_date
            hashed = responses.filter(in_crawl).withColumn(
                "body_hash", unhex(sha2("body", 256))
            )
            entries = hashed.select(*self.LOG.names).distinct()
            new_entries, metrics = materialize_with_metrics(
                entries.join(
                    self.log.read().filter(in_crawl), "response_id", "left_anti"
                ),
                n=count("*"),
            )
            if not metrics["n"]:
                continue
            new_body_refs = (
                new_entries.dropna(subset="body_hash")
                .groupBy("body_hash")
                .agg(F.min("response_id").alias("response_id"))
                .join(self.store.read(), "body_hash", "left_anti")
            )
            bodies = responses_among(hashed, materialize(new_body_refs))
            self.store.append(bodies.select(*self.STORE.names))
            self.log.append(new_entries)

    def restore(self) -> DataFrame:
        """Reconstruct the original archive, with one row per response.

        Log rows are too narrow for adaptive query execution to detect the skew from a frequently
        repeated body, so the join is salted. Responses without a body bypass the join.
        """
        log = self.log.read()
        has_body = col("body_hash").isNotNull()
        joined = salted_join(
            log.filter(has_body),
            self.store.read(),
            ["body_hash"],
            "left",
            RESTORED_PER_TASK,
        ).unionByName(log.filter(~has_body), allowMissingColumns=True)
        return joined.select(*TABLE_SCHEMAS[RESPONSES].names)


def pack_response_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pack the archive, and report how many responses share each body and which was the first."""
    packed = PackedArchive(spark, output or new_scratch_path(spark, "packed"))
    packed.add(read_table(spark, data_dir, RESPONSES))
    log = packed.log.read().select(
        "crawl_date", *FETCH_ORDER, "url", "status", "body_hash"
    )
    body_stats = log.groupBy("body_hash").agg(
        min_by("response_id", struct("crawl_date", *FETCH_ORDER)).alias(
            "first_response_id"
        ),
        count("*").alias("n_sharing"),
    )
    body_chars = length("body").cast("long").alias("body_chars")
    body_sizes = packed.store.read().select("body_hash", body_chars)
    return lookup_join(
        log, body_sizes.join(body_stats, "body_hash"), ["body_hash"], "left"
    ).select(
        "response_id",
        "crawl_date",
        "url",
        "status",
        "body_chars",
        "first_response_id",
        "n_sharing",
    )
