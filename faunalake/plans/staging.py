"""The six staging views: deduplicated warehouse tables, with creature ids joined on name.

Each view is defined once in Spark SQL and is available as both a DataFrame and a catalog view.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faunalake.schemas import WAREHOUSE_TABLES
from faunalake.sources.tables import read_table

PREVIEW_ROWS = 100


@dataclass(frozen=True)
class StagingView:
    """A query for distinct rows, with a `{table}` placeholder per source, and its sort order.

    The sort key includes every column. This makes a preview a deterministic prefix of the full
    view and lets the sort spread rows with the same id across partitions.
    """

    rows: str
    order: str

    @property
    def sources(self) -> list[str]:
        return [table for table in WAREHOUSE_TABLES if f"{{{table}}}" in self.rows]

    def sql(self, preview: bool) -> str:
        """Return the view's SQL with its `{table}` placeholders unresolved."""
        limit = f" LIMIT {PREVIEW_ROWS}" if preview else ""
        return f"SELECT * FROM ({self.rows}) ORDER BY {self.order}{limit}"

    def over(self, tables: Mapping[str, DataFrame], preview: bool = False) -> DataFrame:
        """Build the sorted view from the given source DataFrames."""
        return self._run(self.sql(preview), tables)

    def unordered(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the full view from the given source DataFrames, avoiding the cost of a sort."""
        return self._run(self.rows, tables)

    def _run(self, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
        sources = {table: tables[table] for table in self.sources}
        return tables[self.sources[0]].sparkSession.sql(query, **sources)


def _build_creature_join_sql(columns: str, members: str) -> str:
    """Build SQL that joins creature ids on name. Deduplicating both sides keeps the result distinct."""
    return f"""
        SELECT creature_id, {columns}
        FROM (SELECT DISTINCT {members})
        JOIN (SELECT DISTINCT id AS creature_id, name AS creature_name FROM {{creature_info}})
        USING (creature_name)"""


VIEWS = {
    "stg_types": StagingView(
        "SELECT DISTINCT id, name AS creature_name, types AS creature_types FROM {creature_info}",
        order="id, creature_name, creature_types",
    ),
    "stg_physical_stats": StagingView(
        """SELECT DISTINCT id, name AS creature_name,
                  height AS creature_height, weight AS creature_weight
           FROM {creature_info}""",
        order="id, creature_name, creature_height, creature_weight",
    ),
    "stg_generations": StagingView(
        _build_creature_join_sql(
            "generation_name AS creature_generation, creature_name",
            members="generation_name, creature_name FROM {creature_generations}",
        ),
        order="creature_id, creature_generation, creature_name",
    ),
    "stg_habitats": StagingView(
        _build_creature_join_sql(
            "habitat AS creature_habitat, creature_name",
            members="habitat, creature_name FROM {creature_habitats}",
        ),
        order="creature_id, creature_habitat, creature_name",
    ),
    "stg_moves": StagingView(
        _build_creature_join_sql(
            "creature_name, move_name AS creature_move, move_accuracy",
            members="""learned_by_creature AS creature_name, move_name, move_accuracy
                FROM {creature_moves}
                WHERE move_accuracy IS NOT NULL AND NOT isnan(move_accuracy)""",
        ),
        order="creature_id, move_accuracy, creature_name, creature_move",
    ),
    # The name column is misnamed creature_generation, but dashboards depend on that alias.
    "stg_stats": StagingView(
        _build_creature_join_sql(
            "creature_name AS creature_generation, base_stat_name, base_stat AS base_stat_value",
            members="creature_name, base_stat_name, base_stat FROM {creature_base_stats}",
        ),
        order="creature_id, creature_generation, base_stat_name, base_stat_value",
    ),
}


def read_view(
    spark: SparkSession, data_dir: str, name: str, preview: bool = False
) -> DataFrame:
    """Read one of the `VIEWS` from `data_dir`, limited to its first 100 rows if `preview` is set."""
    return VIEWS[name].over(_read_view_sources(spark, data_dir, name), preview)


def read_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full view unsorted, so Spark can merge its DISTINCT into a downstream aggregation."""
    return VIEWS[name].unordered(_read_view_sources(spark, data_dir, name))


def stg_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of creature id, name and type."""
    return read_view(spark, data_dir, "stg_types")


def stg_physical_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of creature id, name, height and weight."""
    return read_view(spark, data_dir, "stg_physical_stats")


def stg_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generation's species, joined to creature ids on an exact name match."""
    return read_view(spark, data_dir, "stg_generations")


def stg_habitats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each habitat's species, joined to creature ids on an exact name match."""
    return read_view(spark, data_dir, "stg_habitats")


def stg_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves each creature learns, excluding those with null or NaN accuracy."""
    return read_view(spark, data_dir, "stg_moves")


def stg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base stats in long format, joined to creature ids on name."""
    return read_view(spark, data_dir, "stg_stats")


def stg_moves_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of `stg_moves`, using a top-k instead of a full sort."""
    return read_view(spark, data_dir, "stg_moves", preview=True)


def _read_view_sources(
    spark: SparkSession, data_dir: str, name: str
) -> dict[str, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in VIEWS[name].sources}
