"""Model the warehouse as dimension and fact tables with stable integer surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from faunalake.functions.values import nan_as_null
from faunalake.operators.frames import union_all, union_with_label
from faunalake.operators.ranking import with_row_index
from faunalake.schemas import (
    BASE_STATS,
    BOOLEAN,
    DOUBLE,
    GENERATIONS,
    HABITATS,
    INFO,
    LONG,
    MOVES,
    NAME_COLUMNS,
    TEXT,
    make_struct,
)
from faunalake.scratch import materialize, new_scratch_path, short_lived_stages
from faunalake.session import run_concurrently
from faunalake.sources.tables import read_warehouse_tables
from faunalake.sources.versioned import VersionedTable

# Dimension name -> (source table, member column, measure column or None).
DIMENSIONS = {
    "type": (INFO, "types", None),
    "generation": (GENERATIONS, "generation_name", None),
    "habitat": (HABITATS, "habitat", None),
    "move": (MOVES, "move_id", "move_accuracy"),
    "stat": (BASE_STATS, "base_stat_name", "base_stat"),
}


class StarSchema:
    """A folder with `dim_creature`, and a `dim_` and a `fact_` table for each of `DIMENSIONS`.

    `dim_creature` includes names from all five tables, so unmatched names are not dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, **columns) -> VersionedTable:
            return VersionedTable(spark, f"{folder}/{name}", make_struct(**columns))

        self.spark = spark
        self.creatures = make_table(
            "dim_creature", creature_key=LONG, creature_name=TEXT, in_info=BOOLEAN
        )
        self.members = {
            name: make_table(f"dim_{name}", member_key=LONG, member=TEXT)
            for name in DIMENSIONS
        }
        self.facts = {
            name: make_table(
                f"fact_{name}", creature_key=LONG, member_key=LONG, amount=DOUBLE
            )
            for name in DIMENSIONS
        }

    @short_lived_stages()
    def build(self, tables: Mapping[str, DataFrame]) -> None:
        """Rebuild the facts, preserving existing surrogate keys and assigning new ones in order."""
        all_names = union_all(
            tables[table]
            .select(column, lit(table == INFO))
            .toDF("creature_name", "in_info")
            for table, column in NAME_COLUMNS.items()
        )
        names = (
            all_names.dropna()
            .groupBy("creature_name")
            .agg(F.max("in_info").alias("in_info"))
        )
        creatures = self.creatures.replace(
            _assign_surrogate_keys(self.creatures, names).fillna(False)
        )

        def build_dimension(name: str) -> None:
            table, member_column, measure_column = DIMENSIONS[name]
            source = tables[table].select(
                col(NAME_COLUMNS[table]).alias("creature_name"),
                col(member_column).cast(TEXT).alias("member"),
                nan_as_null(expr(measure_column or "NULL").cast(DOUBLE)).alias(
                    "amount"
                ),
            )
            incoming = source.select("member").dropna().distinct()
            members = self.members[name].replace(
                _assign_surrogate_keys(self.members[name], incoming)
            )
            pairs = source.groupBy("creature_name", "member").agg(
                F.max("amount").alias("amount")
            )
            keyed = pairs.join(creatures, "creature_name").join(members, "member")
            self.facts[name].replace(keyed.select(*self.facts[name].schema.names))

        run_concurrently(self.spark, build_dimension, DIMENSIONS)

    def labelled_facts(self) -> DataFrame:
        """Return all facts joined to their creature names and dimension members."""
        facts = {
            name: self.facts[name].read().join(self.members[name].read(), "member_key")
            for name in DIMENSIONS
        }
        joined = union_with_label("dimension", facts).join(
            self.creatures.read(), "creature_key"
        )
        keys = ["creature_key", "member_key"]
        return joined.select(
            "dimension", "creature_name", "member", *keys, "in_info", "amount"
        )


def build_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a star schema from the five tables and return the facts joined to their dimensions."""
    star = StarSchema(spark, output or new_scratch_path(spark, "star"))
    star.build(read_warehouse_tables(spark, data_dir))
    return star.labelled_facts()


def _assign_surrogate_keys(dimension: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Return existing and `incoming` dimension rows, giving new ones unused surrogate keys."""
    surrogate_key, natural_key, *_ = columns = dimension.schema.names
    existing = dimension.read().select(surrogate_key, natural_key)
    incoming = materialize(incoming)
    next_key = (existing.agg(F.max(surrogate_key)).first()[0] or 0) + 1
    new_rows = with_row_index(
        incoming.select(natural_key).join(existing, natural_key, "left_anti"),
        [natural_key],
    )
    keyed = existing.union(new_rows.select(col("position") + next_key, natural_key))
    return keyed.join(incoming, natural_key, "left").select(*columns)
