"""Declarative data quality tests for the staging views. Failing rows are persisted."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from faunalake.errors import DataTestError
from faunalake.operators.frames import create_small_df
from faunalake.plans.staging import VIEWS
from faunalake.schemas import (
    BOOLEAN,
    LONG,
    STAT_NAMES,
    TEXT,
    WAREHOUSE_TABLES,
    make_struct,
)
from faunalake.scratch import materialize, short_lived_stages
from faunalake.session import run_concurrently
from faunalake.sources.warehouse import Warehouse

REPORT_SCHEMA = make_struct(
    view_name=TEXT, test_name=TEXT, n_rows=LONG, n_failed=LONG, passed=BOOLEAN
)

Views = Mapping[str, DataFrame]


class DataTest(NamedTuple):
    """A named test of a view. `failing` takes all views and returns this view's failing rows."""

    view: str
    name: str
    failing: Callable[[Views], DataFrame]

    @property
    def table(self) -> str:
        """Name of the warehouse table holding the failing rows from the last run."""
        return f"failed_{self.view}_{self.name}"


def not_null(view: str, column: str, name: str = "not_null") -> DataTest:
    """Build a test that flags rows where `column` is null."""
    return DataTest(view, name, lambda views: views[view].filter(col(column).isNull()))


def unique(view: str, *grain: str, name: str = "unique") -> DataTest:
    """Build a test that flags every row with a duplicate `grain` key. Nulls compare as equal."""

    def find_failing_rows(views: Views) -> DataFrame:
        duplicates = views[view].groupBy(*grain).count().filter("count > 1")
        keys = duplicates.select(struct(*grain).alias("shared_grain"))
        return views[view].join(
            keys, struct(*grain) == col("shared_grain"), "left_semi"
        )

    return DataTest(view, name, find_failing_rows)


def accepted_values(
    view: str, column: str, values: Sequence, name: str = "accepted_values"
) -> DataTest:
    """Build a test that flags rows where `column` is neither null nor one of `values`."""

    def find_failing_rows(views: Views) -> DataFrame:
        return views[view].filter(col(column).isNotNull() & ~col(column).isin(*values))

    return DataTest(view, name, find_failing_rows)


def relationship(
    view: str,
    column: str,
    parent_view: str,
    parent_column: str,
    name: str = "relationship",
) -> DataTest:
    """Build a test that flags rows whose non-null `column` isn't in `parent_view.parent_column`."""

    def find_failing_rows(views: Views) -> DataFrame:
        keys = views[parent_view].select(col(parent_column).alias("parent_key"))
        non_null_df = views[view].filter(col(column).isNotNull())
        return non_null_df.join(
            keys.distinct(), col(column) == col("parent_key"), "left_anti"
        )

    return DataTest(view, name, find_failing_rows)


# The expected unique key of each view. The first column is the view's ID.
_GRAINS = {
    "stg_types": ("id", "creature_types"),
    "stg_physical_stats": ("id",),
    "stg_generations": ("creature_id",),
    "stg_habitats": ("creature_id",),
    "stg_moves": ("creature_id", "creature_move"),
    "stg_stats": ("creature_id", "base_stat_name"),
}
STANDARD_TESTS = (
    *[not_null(view, grain[0]) for view, grain in _GRAINS.items()],
    *[unique(view, *grain) for view, grain in _GRAINS.items()],
    accepted_values("stg_stats", "base_stat_name", STAT_NAMES),
    relationship("stg_physical_stats", "id", "stg_generations", "creature_id"),
)


@short_lived_stages()
def check_views(
    warehouse: Warehouse,
    tests: Sequence[DataTest] = STANDARD_TESTS,
    strict: bool = False,
) -> DataFrame:
    """Run all tests on the full views, regardless of what is published, and report each result.

    Each view is computed once. With `strict`, failures raise `DataTestError` after every test has
    persisted its failing rows.
    """
    if len({test.table.lower() for test in tests}) < len(tests):
        raise ValueError("the tests of one view need different names")
    spark = warehouse.spark
    tables = {table: warehouse.read(table) for table in WAREHOUSE_TABLES}
    views = run_concurrently(
        spark, lambda view: materialize(VIEWS[view].unordered(tables)), VIEWS
    )
    row_counts = run_concurrently(spark, lambda view: views[view].count(), VIEWS)

    def run_test(test: DataTest) -> tuple:
        warehouse.replace(test.table, test.failing(views))
        n_failed = warehouse.read(test.table).count()
        return test.view, test.name, row_counts[test.view], n_failed, not n_failed

    results = run_concurrently(spark, run_test, tests)
    failure_tables = [
        test.table for test, (*_, passed) in results.items() if not passed
    ]
    if strict and failure_tables:
        raise DataTestError(f"rows failed their tests; see {', '.join(failure_tables)}")
    return create_small_df(spark, results.values(), REPORT_SCHEMA)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the staging views over `data_dir` for null IDs, duplicate keys and invalid values."""
    warehouse = Warehouse.scratch(spark)
    warehouse.register_sources(data_dir)
    return check_views(warehouse)
