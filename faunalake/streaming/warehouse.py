"""Streaming jobs that load the warehouse: continuous flattening and a materialized moves view."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from faunalake.operators.frames import union_with_label
from faunalake.operators.skew import broadcast_if_small
from faunalake.plans.extraction import flatten
from faunalake.plans.staging import VIEWS
from faunalake.schemas import (
    DOUBLE,
    INFO,
    LONG,
    MOVES,
    NAME_COLUMNS,
    RESPONSES,
    TABLE_SCHEMAS,
    TEXT,
    WAREHOUSE_TABLES,
    extend_schema,
    make_struct,
)
from faunalake.scratch import materialize
from faunalake.session import run_concurrently
from faunalake.sources.documents import (
    with_documents,
    with_rejection_reason,
    clear_usable_bodies,
)
from faunalake.sources.tables import read_table
from faunalake.sources.versioned import VersionedTable
from faunalake.streaming.runner import StreamJob
from faunalake.streaming.tables import BatchLog, bucket_partition


class ExtractTables(StreamJob):
    """Appends each response's rows to the five tables once, tagged with its `response_id`."""

    QUARANTINE = extend_schema(TABLE_SCHEMAS[RESPONSES], reason=TEXT, missing_keys=TEXT)

    @cached_property
    def tables(self) -> dict[str, VersionedTable]:
        """The five warehouse tables and the `quarantine` table for unusable responses."""
        schemas = {
            name: extend_schema(TABLE_SCHEMAS[name], response_id=LONG)
            for name in WAREHOUSE_TABLES
        }
        return {
            name: VersionedTable(self.spark, f"{self.output}/{name}", schema)
            for name, schema in (schemas | {"quarantine": self.QUARANTINE}).items()
        }

    def stream(self) -> DataFrame:
        return clear_usable_bodies(with_documents(self.source(RESPONSES)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.new_responses(batch_df, batch_id)
        outputs = {
            name: flatten(new_df, name, keep=["response_id"])
            for name in WAREHOUSE_TABLES
        }
        outputs["quarantine"] = with_rejection_reason(
            new_df.filter("NOT usable")
        ).select(self.QUARANTINE.names)
        run_concurrently(
            self.spark,
            lambda name: self.tables[name].append(outputs[name], batch_id),
            outputs,
        )

    def result(self) -> DataFrame:
        names_by_table = {
            name: self.tables[name]
            .read()
            .select("response_id", col(column).alias("name"))
            for name, column in NAME_COLUMNS.items()
        }
        return (
            union_with_label("table_name", names_by_table)
            .groupBy("response_id", "table_name")
            .agg(count("*").alias("n_rows"), count_distinct("name").alias("n_names"))
        )


class StoredMovesView(StreamJob):
    """Incrementally materializes the moves view by appending rows that no earlier load produced.

    No separate state is needed: each batch is anti-joined against the stored rows for its creatures.
    The name-to-ID lookup is computed once, when the job starts.
    """

    VIEW = make_struct(
        creature_id=LONG, creature_name=TEXT, creature_move=TEXT, move_accuracy=DOUBLE
    )

    @cached_property
    def table(self) -> BatchLog:
        folder = f"{self.output}/stg_moves"
        return BatchLog(
            self.spark, folder, self.VIEW, bucket_partition("creature_name")
        )

    def stream(self) -> DataFrame:
        info_df = read_table(self.spark, self.data_dir, INFO)
        self.ids_by_name = materialize(info_df.select("id", "name").distinct())
        return self.source(MOVES).drop("move_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        names_df = batch_df.select(
            col("learned_by_creature").alias("creature_name")
        ).distinct()
        name_matches = col("creature_name") == col("name")
        info_df = (
            broadcast_if_small(names_df)
            .join(self.ids_by_name, name_matches)
            .select("id", "name")
        )
        view_df = VIEWS["stg_moves"].unordered({MOVES: batch_df, INFO: info_df})
        existing_df = self.table.rows(before=batch_id, matching=names_df)
        join_conditions = [
            view_df[name].eqNullSafe(existing_df[name]) for name in self.VIEW.names
        ]
        self.table.add(
            view_df.join(existing_df, join_conditions, "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.rows()


def stream_extract_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten incoming responses into the five tables and return counts per response and table."""
    return ExtractTables(spark, data_dir, output_dir).catch_up()


def stream_stg_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the materialized moves view as loads append to the moves table."""
    return StoredMovesView(spark, data_dir, output_dir).catch_up()
