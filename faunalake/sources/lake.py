"""The data lake, which stores the latest crawl's tables as Snappy Parquet at fixed paths."""

import re
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faunalake.session import run_concurrently
from faunalake.sources import files

_SWAPPING, _SWAPPED = "_SWAPPING", "_SWAPPED"


class Lake:
    """A folder whose `data/<table>.snappy.parquet` objects any Parquet reader can open."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def root_of(object_path: str) -> str | None:
        """Return an object's lake root, or None if its parent directory is not named `data`."""
        match = re.fullmatch(r"(?:(.*)/)?data/[^/]+/?", object_path)
        return match and (match[1] or ".")

    def path(self, table: str) -> str:
        """Return the fixed object path for a table."""
        return f"{self.root}/data/{table}.snappy.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table using the schema stored in its Parquet metadata."""
        return self.spark.read.parquet(self.path(table))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the current objects with the given tables.

        All tables are fully staged before any is swapped in, so a failed write leaves `data/`
        unchanged. A marker file then tracks the swap until it completes. Replaced objects are kept
        under `previous/` so that a bad crawl can be rolled back.
        """
        run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{self.root}/incoming/{run_id}"
        run_concurrently(
            self.spark,
            lambda table: tables[table].write.parquet(
                f"{staging_dir}/{table}", compression="snappy"
            ),
            tables,
        )
        files.touch(self.spark, f"{staging_dir}/{_SWAPPING}")
        self.finish_swaps()

    def unfinished_swaps(self) -> list[str]:
        """Return the ids of runs with an incomplete swap, oldest first.

        These runs may have left a mix of old and new objects in `data/`.
        """
        return sorted(
            files.list_subfolders_with_file(
                self.spark, f"{self.root}/incoming", "", _SWAPPING
            )
        )

    def finish_swaps(self) -> None:
        """Complete each unfinished swap by moving its pending tables into `data/` concurrently."""
        for run_id in self.unfinished_swaps():
            staging_dir = f"{self.root}/incoming/{run_id}"
            pending_tables = set(files.list_folder(self.spark, staging_dir)) - {
                _SWAPPING
            }
            run_concurrently(self.spark, partial(self._swap, run_id), pending_tables)
            files.rename(
                self.spark, f"{staging_dir}/{_SWAPPING}", f"{staging_dir}/{_SWAPPED}"
            )

    def _swap(self, run_id: str, table: str) -> None:
        if files.exists(self.spark, self.path(table)):
            files.rename(
                self.spark, self.path(table), f"{self.root}/previous/{run_id}/{table}"
            )
        files.rename(
            self.spark, f"{self.root}/incoming/{run_id}/{table}", self.path(table)
        )
