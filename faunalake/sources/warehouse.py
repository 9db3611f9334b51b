"""The warehouse: a catalog database of Parquet tables and the views over them."""

import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faunalake.errors import SchemaMismatchError
from faunalake.schemas import DATE, TABLE_SCHEMAS, WAREHOUSE_TABLES, extend_schema
from faunalake.scratch import new_scratch_path
from faunalake.sources import files
from faunalake.sources.tables import table_path
from faunalake.sources.versioned import (
    Version,
    VersionedTable,
    version_to_date,
    date_to_version,
)

_WRITE_OPTIONS = {"maxRecordsPerFile": "500000"}


class Warehouse:
    """A database whose tables are stored under `root`. It is created if it does not exist.

    Storage is the source of truth. Tables missing from a session's catalog are discovered in
    storage and registered again, so no external metastore is needed.
    """

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = _normalize_identifier(database)
        root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/{self.database}.db"
        # The catalog would resolve a relative location against its own directory.
        self.root = files.qualify_path(spark, root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_literal(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(
            spark, f"warehouse_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.database}`.`{_normalize_identifier(name)}`"

    def storage(self, table: str) -> VersionedTable:
        """Return the versioned storage backing a table."""
        return VersionedTable(
            self.spark, f"{self.root}/{_normalize_identifier(table)}", **_WRITE_OPTIONS
        )

    def open(self, table: str) -> bool:
        """Register a stored table in the catalog if needed, and return whether it exists."""
        if self.spark.catalog.tableExists(self.qualified(table)):
            return True
        versions = self.storage(table).current()
        if versions and versions[0].whole:
            self._register(table, versions[0].path)
        elif versions:
            self._register_by_crawl(
                table, self.spark.read.parquet(versions[0].path).schema
            )
        return bool(versions)

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        self.open(name)
        return self.spark.table(self.qualified(name))

    def register_sources(self, data_dir: str) -> None:
        """Register the five source tables in `data_dir` as external tables without copying data."""
        for table in WAREHOUSE_TABLES:
            if not self.open(table):
                location = files.qualify_path(self.spark, table_path(data_dir, table))
                self._register(table, location, TABLE_SCHEMAS[table])

    def append(self, table: str, df: DataFrame) -> None:
        """Append to a table, creating it if needed, with at most 500,000 rows per file.

        Schema mismatches are rejected because Spark would implicitly cast values on insert.
        """
        self.check_schema(table, df.schema)
        if self.open(table):
            self._switch_to_newest_folder(table)
            df.write.insertInto(self.qualified(table))
        else:
            self.replace(table, df)

    def check_schema(self, table: str, schema: StructType) -> None:
        """Raise if the table exists and its column names, types or order differ from `schema`."""
        if not self.open(table):
            return
        expected_schema = self.spark.table(self.qualified(table)).schema
        if expected_schema.simpleString() != schema.simpleString():
            raise SchemaMismatchError(
                f"{table} is {expected_schema.simpleString()}, not {schema.simpleString()}"
            )

    def replace(self, table: str, df: DataFrame) -> None:
        """Write a new snapshot, then point the table at it. A failed write keeps the old data."""
        if self.crawls(table):
            raise ValueError(
                f"{table} is partitioned by crawl and only takes whole crawls"
            )
        self.storage(table).replace(df)
        if self.spark.catalog.tableExists(self.qualified(table)):
            self._switch_to_newest_folder(table)
        else:
            self._register(table, self.storage(table).current()[0].path, df.schema)

    def create_by_crawl(self, table: str, schema: StructType) -> None:
        """Create a table with `schema`, partitioned by `crawl_date`, if it does not exist."""
        self.check_schema(table, extend_schema(schema, crawl_date=DATE))
        self._register_by_crawl(table, schema)

    def add_crawl(
        self, table: str, crawl_date: date, df: DataFrame, revision: int = 0
    ) -> None:
        """Write a crawl's partition, superseding any earlier revision.

        The data is committed as a date-numbered version before it is registered as a partition.
        The write is skipped if this revision already exists.
        """
        self.storage(table).append(df, date_to_version(crawl_date, revision))
        self._register_by_crawl(table, df.schema)

    def crawls(self, table: str) -> dict[date, Version]:
        """Return the latest committed revision of each crawl in a table, keyed by crawl date."""
        appends = [
            version for version in self.storage(table).versions() if not version.whole
        ]
        return {version_to_date(version.number): version for version in appends}

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. Its query is evaluated on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _switch_to_newest_folder(self, table: str) -> None:
        """Point the catalog table at its latest snapshot.

        Also required before an append, since another session may have rewritten the table.
        """
        versions = self.storage(table).current()
        if versions and versions[0].whole:
            location = _quote_sql_literal(versions[0].path)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET LOCATION {location}"
            )

    def _register(
        self, table: str, location: str, schema: StructType | None = None
    ) -> None:
        self.spark.catalog.createTable(
            self.qualified(table),
            path=location,
            source="parquet",
            schema=schema and schema.toNullable(),
            **_WRITE_OPTIONS,
        )

    def _register_by_crawl(self, table: str, schema: StructType) -> None:
        name = self.qualified(table)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({extend_schema(schema, crawl_date=DATE).toDDL()})
                USING parquet PARTITIONED BY (crawl_date)
                LOCATION {_quote_sql_literal(self.storage(table).folder)}"""
        )
        crawl_versions = self.crawls(table)
        partitions = " ".join(
            f"PARTITION (crawl_date = '{crawl_date}') LOCATION {_quote_sql_literal(version.path)}"
            for crawl_date, version in crawl_versions.items()
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        for crawl_date, version in crawl_versions.items():
            if version.number != date_to_version(crawl_date):
                partition = f"{name} PARTITION (crawl_date = '{crawl_date}')"
                self.spark.sql(
                    f"ALTER TABLE {partition} SET LOCATION {_quote_sql_literal(version.path)}"
                )


def _quote_sql_literal(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def _normalize_identifier(name: str) -> str:
    """Validate and lowercase a name, since the catalog is case-insensitive but paths are not."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name.lower()
