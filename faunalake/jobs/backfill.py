"""Backfill every archived crawl into the warehouse exactly once.

Each table is partitioned by crawl. A crawl's rows are first written as a table version numbered by
crawl date, and only then registered as a partition. Committed versions act as durable checkpoints:
a restart skips them, and partial output from an interrupted write is never visible.
Late-arriving rows create a new revision of their crawl, which replaces the old partition.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from faunalake.operators.frames import last_per_key, create_small_df, union_with_label
from faunalake.plans.extraction import flatten
from faunalake.schemas import (
    DATE,
    INT,
    NAME_COLUMNS,
    RESOURCES,
    RESPONSES,
    TABLE_SCHEMAS,
    TEXT,
    WAREHOUSE_TABLES,
    make_struct,
)
from faunalake.session import run_concurrently
from faunalake.sources.documents import FETCH_ORDER, usable_documents
from faunalake.sources.tables import (
    list_crawl_dates,
    get_crawl_fingerprints,
    read_table,
)
from faunalake.sources.versioned import VersionedTable, date_to_version
from faunalake.sources.warehouse import Warehouse

_REVISIONS_SCHEMA = make_struct(crawl_date=DATE, revision=INT, extent=TEXT)


def backfill(
    responses: DataFrame, warehouse: Warehouse, max_steps: int | None = None
) -> int:
    """Append each crawl's latest usable document per URL to the five tables, oldest crawl first.

    A step loads one table for one crawl. Completed steps are skipped, and `max_steps` ends the run
    early to fit a maintenance window. Pass all rows of a crawl: if they have changed since it was
    backfilled, its steps are rerun. Returns the number of steps executed.
    """
    spark = warehouse.spark
    for table in WAREHOUSE_TABLES:
        warehouse.create_by_crawl(table, TABLE_SCHEMAS[table])
    revisions = _update_revisions(responses, warehouse)
    committed_versions = {
        (version.number, table)
        for table in WAREHOUSE_TABLES
        for version in warehouse.crawls(table).values()
    }
    pending_steps = [
        (crawl_date, table)
        for crawl_date, revision in revisions.items()
        for table in WAREHOUSE_TABLES
        if (date_to_version(crawl_date, revision), table) not in committed_versions
    ][:max_steps]

    def checkpoint_batch(crawl_date: date) -> DataFrame:
        """Store a crawl's documents so the remaining tables get the same input after a restart."""
        documents = usable_documents(responses.filter(col("crawl_date") == crawl_date))
        decoded_df = documents.select(
            "url", *FETCH_ORDER, "resource", "name", *RESOURCES
        )
        latest_df = last_per_key(decoded_df, ["url"], FETCH_ORDER)
        version_number = date_to_version(crawl_date, revisions[crawl_date])
        return warehouse.storage("backfilled_documents").append(
            latest_df, version_number
        )

    def run_step(step: tuple[date, str]) -> None:
        crawl_date, table = step
        warehouse.add_crawl(
            table,
            crawl_date,
            flatten(batches[crawl_date], table),
            revisions[crawl_date],
        )

    batches = run_concurrently(
        spark, checkpoint_batch, sorted({crawl_date for crawl_date, _ in pending_steps})
    )
    for crawl_date in batches:
        run_concurrently(
            spark, run_step, [step for step in pending_steps if step[0] == crawl_date]
        )
    return len(pending_steps)


def backfill_crawls_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new warehouse with an interruption in the last crawl, a restart and a no-op rerun.

    Returns the row count and distinct name count per table and crawl, which match those of a
    single uninterrupted run.
    """
    responses = read_table(spark, data_dir, RESPONSES)
    steps = [
        (crawl_date, table)
        for crawl_date in list_crawl_dates(responses)
        for table in WAREHOUSE_TABLES
    ]
    warehouse = Warehouse.scratch(spark)
    backfill(
        responses, warehouse, max_steps=max(len(steps) - len(WAREHOUSE_TABLES), 0) + 2
    )
    backfill(responses, warehouse)
    backfill(responses, warehouse)

    names_by_table = {
        table: warehouse.read(table).select(
            "crawl_date", col(NAME_COLUMNS[table]).alias("name")
        )
        for table in WAREHOUSE_TABLES
    }
    expected_df = create_small_df(
        spark, steps, make_struct(crawl_date=DATE, table_name=TEXT)
    )
    counts = (
        union_with_label("table_name", names_by_table)
        .groupBy(*expected_df.columns)
        .agg(count("*").alias("n_rows"), count_distinct("name").alias("n_names"))
    )
    return expected_df.join(counts, expected_df.columns, "left").fillna(0)


def _update_revisions(responses: DataFrame, warehouse: Warehouse) -> dict[date, int]:
    """Record a revision for each new or changed crawl, and return all current ones in date order."""
    table = VersionedTable(
        warehouse.spark, warehouse.storage("crawl_revisions").folder, _REVISIONS_SCHEMA
    )
    stored_revisions = {
        row.crawl_date: row[1:] for row in sorted(table.read().collect())
    }
    revisions, new_rows = {}, []
    for crawl_date, fingerprint in get_crawl_fingerprints(responses).items():
        revision, stored_fingerprint = stored_revisions.get(crawl_date, (-1, None))
        if fingerprint != stored_fingerprint:
            new_rows.append((crawl_date, revision := revision + 1, fingerprint))
        revisions[crawl_date] = revision
    if new_rows:
        table.append(
            create_small_df(warehouse.spark, new_rows, _REVISIONS_SCHEMA).coalesce(1)
        )
    return revisions
