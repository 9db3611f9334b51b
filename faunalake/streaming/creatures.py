"""Streaming jobs that track the latest state of each creature.

State is limited to one row per creature regardless of response volume. Partial aggregation reduces
a frequently polled creature to one row per task before the shuffle.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode_outer, lit
from pyspark.sql.types import ArrayType

from faunalake.operators.frames import last_per_key, union_all
from faunalake.plans.dashboard import with_share
from faunalake.schemas import TIMESTAMP, LONG, RESPONSES, TEXT, make_struct
from faunalake.scratch import materialize
from faunalake.sources.documents import FETCH_ORDER, creature_documents_with_id
from faunalake.sources.versioned import VersionedTable
from faunalake.streaming.runner import StreamJob
from faunalake.streaming.tables import KeyedTable, bucket_partition


class LatestCreatures(StreamJob):
    """Upserts each creature's latest name, height and weight into a table keyed by ID."""

    CREATURES = make_struct(
        id=LONG,
        name=TEXT,
        height=LONG,
        weight=LONG,
        response_id=LONG,
        fetched_at=TIMESTAMP,
    )

    @cached_property
    def table(self) -> KeyedTable:
        path = f"{self.output}/creatures"
        return KeyedTable(
            self.spark, path, self.CREATURES, ["id"], bucket_partition("id")
        )

    def stream(self) -> DataFrame:
        return _get_latest_creatures(
            self.source(RESPONSES), ["name", "height", "weight"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(_consume_batch(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.rows()


class TypeDistribution(StreamJob):
    """Maintains creature counts per type, retracting a creature's previous types on update."""

    @cached_property
    def types(self) -> KeyedTable:
        schema = make_struct(id=LONG, type_names=ArrayType(TEXT))
        return KeyedTable(
            self.spark, f"{self.output}/types", schema, ["id"], bucket_partition("id")
        )

    @cached_property
    def counts(self) -> VersionedTable:
        schema = make_struct(creature_types=TEXT, n=LONG)
        return VersionedTable(self.spark, f"{self.output}/counts", schema)

    def stream(self) -> DataFrame:
        return _get_latest_creatures(self.source(RESPONSES), ["type_names"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def to_deltas(creatures_df: DataFrame, delta: int) -> DataFrame:
            type_col = explode_outer(array_distinct("type_names")).alias(
                "creature_types"
            )
            return creatures_df.select(type_col, lit(delta).alias("n"))

        updates_df = _consume_batch(batch_df)
        existing_df = self.types.rows(before=batch_id, matching=updates_df.select("id"))
        combined_df = union_all(
            [
                self.counts.read(before=batch_id),
                to_deltas(updates_df, 1),
                to_deltas(existing_df, -1),
            ]
        )
        totals_df = combined_df.groupBy("creature_types").agg(F.sum("n").alias("n"))
        self.types.upsert(updates_df, batch_id)
        self.counts.replace(totals_df.filter(col("n") > 0), batch_id)

    def result(self) -> DataFrame:
        return with_share(self.counts.read())


def stream_latest_creatures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each creature's latest document. Late arrivals never overwrite newer records."""
    return LatestCreatures(spark, data_dir, output_dir).catch_up()


def stream_type_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the count and share of creatures per type as their documents change."""
    return TypeDistribution(spark, data_dir, output_dir).catch_up()


def _get_latest_creatures(responses_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    creatures_df = creature_documents_with_id(responses_df).select(
        "id", *FETCH_ORDER, *columns
    )
    return last_per_key(creatures_df, ["id"], FETCH_ORDER)


def _consume_batch(batch_df: DataFrame) -> DataFrame:
    """Materialize the batch. Spark commits state only after a full read, even on replay."""
    return materialize(batch_df)
