"""Partitioned sink tables for micro-batches. A batch's cost scales with the partitions it touches."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.types import StructType

from faunalake.functions.values import to_microseconds
from faunalake.operators.frames import last_per_key, create_small_df, union_all
from faunalake.operators.skew import lookup_join
from faunalake.schemas import BOOLEAN, LONG, extend_schema, make_struct
from faunalake.scratch import materialize, materialize_with_metrics
from faunalake.session import run_concurrently
from faunalake.sources import files
from faunalake.sources.versioned import Version, VersionedTable

BATCHES_PER_FOLD = 64
N_BUCKETS = 16


def bucket_partition(key: str) -> Column:
    """Return a hash-bucket partition expression, for tables whose keys are not time-ordered."""
    return pmod(xxhash64(key), N_BUCKETS)


def day_partition(timestamp_col: str) -> Column:
    """Return the UTC day since the epoch, for partitioning tables whose old rows rarely change."""
    return floor(unix_seconds(timestamp_col) / timedelta(days=1).total_seconds())


class BatchLog:
    """An append-only table partitioned by `part`, with one `VersionedTable` per partition.

    A partition that accumulates many batches is compacted to limit its file count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, part: Column
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.part = part.cast("string")

    def add(self, rows: DataFrame, number: int) -> None:
        """Append a micro-batch by staging it in a single write, then committing each partition."""
        staging_dir = f"{self.folder}/incoming-{uuid.uuid4().hex}"
        partitioned_df = rows.select(*self.schema.names, self.part.alias("part")).hint(
            "rebalance", "part"
        )
        partitioned_df.write.parquet(staging_dir, partitionBy="part")

        def commit_partition(part: str) -> None:
            table = self._table(part)
            table.adopt(f"{staging_dir}/part={part}", number)
            if len(table.current()) >= BATCHES_PER_FOLD:
                table.replace(self._folded(table.current(before=number + 1)), number)

        run_concurrently(self.spark, commit_partition, self._parts_in(staging_dir))
        fs, staging_path = files.get_fs_and_path(self.spark, staging_dir)
        fs.delete(staging_path, True)

    def rows(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batches before `before` and to keys in `matching`.

        The columns of `matching` must determine the partition. All other partitions are pruned.
        """
        parts = self._parts_in(self.folder)
        if matching is None or not parts:
            return self._folded(self.versions(parts, before))
        matching, metrics = materialize_with_metrics(
            matching.distinct(), parts=collect_set(self.part)
        )
        return self._folded(self.versions(metrics["parts"], before), matching)

    def versions(
        self, parts: Iterable[str], before: int | None = None
    ) -> list[Version]:
        """Return the versions that make up the given partitions."""
        by_partition = run_concurrently(
            self.spark, lambda part: self._table(part).current(before), parts
        )
        return [version for versions in by_partition.values() for version in versions]

    def _folded(
        self, versions: list[Version], matching: DataFrame | None = None
    ) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(
            *[version.path for version in versions]
        )
        if matching is not None:
            rows = lookup_join(rows, matching, matching.columns, "left_semi")
        return rows.select(*self.schema.names)

    def _table(self, part: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/part={part}", self.schema)

    def _parts_in(self, folder: str) -> list[str]:
        names = files.list_folder(self.spark, folder)
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]


class KeyedTable(BatchLog):
    """A merge-on-read table: batches write only changes, and reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        part: Column,
    ):
        super().__init__(
            spark, folder, extend_schema(schema, batch=LONG, live=BOOLEAN), part
        )
        self.keys = list(keys)

    def upsert(
        self, rows: DataFrame, number: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, and write tombstones for keys in `replacing` that are absent from `rows`."""
        changes = [rows.withColumn("live", lit(True))]
        if replacing is not None:
            deleted_keys = replacing.select(*self.keys).join(
                rows, self.keys, "left_anti"
            )
            changes.append(deleted_keys.withColumn("live", lit(False)))
        self.add(union_all(changes).withColumn("batch", lit(number).cast(LONG)), number)

    def rows(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        return super().rows(before, matching).drop("batch", "live")

    def _folded(
        self, versions: list[Version], matching: DataFrame | None = None
    ) -> DataFrame:
        changes = super()._folded(versions, matching)
        if len({version.number for version in versions}) > 1:
            changes = last_per_key(changes, self.keys, ["batch"])
        return changes.filter("live").select(*self.schema.names)


class MicroBatch:
    """A deduplicated, materialized micro-batch with its crawl dates and `fetched_at` range."""

    def __init__(
        self, batch: DataFrame, number: int, identity: list[str] | None = None
    ):
        micros = unix_micros("fetched_at")
        self.number = number
        self.rows, metrics = materialize_with_metrics(
            batch.dropDuplicates(identity),
            crawls=collect_set(col("crawl_date").cast("string")),
            first=coalesce(F.min(micros), lit(0)),
            last=coalesce(F.max(micros), lit(0)),
        )
        self.crawls = sorted(metrics["crawls"])
        self.first_micros = metrics["first"]
        self.last_micros = metrics["last"]


class CrawlLog(BatchLog):
    """A log partitioned by crawl date and queried by a micro-batch's crawls and time range.

    Timestamps are also stored as epoch microseconds, because Spark's default timestamp encoding
    does not support file skipping.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        super().__init__(
            spark, folder, extend_schema(schema, micros=LONG), col("crawl_date")
        )

    def around(
        self, micro_batch: MicroBatch, margin: timedelta = timedelta()
    ) -> DataFrame | None:
        """Return earlier batches' rows for this batch's crawls and time range, widened by `margin`.

        Return None if all of the crawls are new.
        """
        versions = self.versions(micro_batch.crawls, micro_batch.number)
        margin_micros = to_microseconds(margin)
        in_range = col("micros").between(
            micro_batch.first_micros - margin_micros,
            micro_batch.last_micros + margin_micros,
        )
        return (
            self._folded(versions).filter(in_range).drop("micros") if versions else None
        )

    def add(self, rows: DataFrame, number: int) -> None:
        super().add(rows.withColumn("micros", unix_micros("fetched_at")), number)


class ResponseLedger(CrawlLog):
    """Tracks processed response IDs so that duplicates are detected however late they arrive.

    This state grows with the archive, so it is kept in Parquet rather than in the state store.
    Duplicates share the original's crawl and `fetched_at`, so a batch reads only its own time range.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, make_struct(response_id=LONG))

    def admit(self, batch: DataFrame, number: int) -> DataFrame:
        """Deduplicate responses within and across batches, then record and return the new ones."""
        micro_batch = MicroBatch(batch, number, identity=["response_id"])
        new_df = micro_batch.rows
        seen_df = self.around(micro_batch)
        if seen_df is not None:
            new_df = materialize(new_df.join(seen_df, "response_id", "left_anti"))
        self.add(new_df, number)
        return new_df
