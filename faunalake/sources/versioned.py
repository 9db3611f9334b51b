"""Versioned Parquet tables with atomic commits, so interrupted jobs never expose partial writes."""

import re
import uuid
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faunalake.operators.frames import create_small_df
from faunalake.sources import files

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_NAME_PATTERN = re.compile(r"(\d+)-(added|whole)-[0-9a-f]+")


class Version(NamedTuple):
    """A committed write: either a full snapshot (`whole`) or an append to earlier versions."""

    number: int
    whole: bool
    path: str


def date_to_version(crawl_date: date, revision: int = 0) -> int:
    """Encode a revision and date as a version number, for tables written once per crawl."""
    return int(f"{revision}{crawl_date.year:04d}{crawl_date:%m%d}")


def version_to_date(version_number: int) -> date:
    """Extract the date from a version number created by `date_to_version`."""
    return datetime.strptime(f"{version_number:08d}"[-8:], "%Y%m%d").date()


class VersionedTable:
    """A table stored as one plain Parquet subdirectory per write.

    A version is committed once Spark writes its `_SUCCESS` marker. Nothing is overwritten or
    deleted, so readers of older versions are unaffected and failed writes are never visible.
    Writes are idempotent: writing the same version number again is a no-op.
    Concurrent writers are not supported. If `schema` is omitted, the stored schema is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        **write_options,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.write_options = write_options | _SUCCESS_MARKER_OPTIONS

    def versions(self, version_number: int | None = None) -> list[Version]:
        """List committed versions, oldest first, optionally filtered by version number."""
        prefix = "" if version_number is None else f"{version_number:08d}-"
        dir_names = files.list_subfolders_with_file(
            self.spark, self.folder, prefix, "_SUCCESS"
        )
        return self._named(dir_names)

    def current(self, before: int | None = None) -> list[Version]:
        """Return the active versions, either now or as of just before version `before`.

        Superseded versions are not inspected.
        """
        active_versions = []
        for version in reversed(
            self._named(files.list_folder(self.spark, self.folder))
        ):
            in_range = before is None or version.number < before
            if in_range and files.exists(self.spark, f"{version.path}/_SUCCESS"):
                active_versions.append(version)
                if version.whole:
                    break
        return active_versions[::-1]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version `before`."""
        paths = [version.path for version in self.current(before)]
        if paths:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*paths)
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return create_small_df(self.spark, [], self.schema)

    def append(self, df: DataFrame, version_number: int | None = None) -> DataFrame:
        """Append `df` as the given version (by default the next) and return the stored rows."""
        return self._write(df, version_number, whole=False)

    def replace(self, df: DataFrame, version_number: int | None = None) -> DataFrame:
        """Write a full snapshot and return the stored rows. `df` may be derived from this table."""
        return self._write(df, version_number, whole=True)

    def adopt(self, source_path: str, version_number: int) -> None:
        """Move a complete Parquet directory in as an append, unless the version already exists."""
        if not self.versions(version_number):
            files.rename(
                self.spark,
                source_path,
                path := self._new_path(version_number, whole=False),
            )
            files.touch(self.spark, f"{path}/_SUCCESS")

    def _write(
        self, df: DataFrame, version_number: int | None, whole: bool
    ) -> DataFrame:
        if version_number is None:
            version_number, path = (
                max((v.number + 1 for v in self.current()), default=0),
                None,
            )
        else:
            path = next(
                (v.path for v in self.versions(version_number) if v.whole == whole),
                None,
            )
        if path is None:
            df.write.options(**self.write_options).parquet(
                path := self._new_path(version_number, whole)
            )
        return self.spark.read.schema(df.schema).parquet(path)

    def _new_path(self, version_number: int, whole: bool) -> str:
        return f"{self.folder}/{version_number:08d}-{'whole' if whole else 'added'}-{uuid.uuid4().hex[:12]}"

    def _named(self, dir_names: list[str]) -> list[Version]:
        return sorted(
            Version(int(match[1]), match[2] == "whole", f"{self.folder}/{match[0]}")
            for match in map(_VERSION_NAME_PATTERN.fullmatch, dir_names)
            if match
        )
