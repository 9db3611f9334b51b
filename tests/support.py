"""Helpers for comparing Spark results with DuckDB and writing small test datasets."""

import io
import math
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from faunalake.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(
        zip(*[column.to_pylist() for column in to_arrow_table(result).columns])
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors do not reorder them."""

    def sort_key(row: tuple):
        floats = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match, ignoring order and comparing floats within a tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, scalar types and rows match the DuckDB result of `sql`."""
    actual_table = to_arrow_table(actual)
    expected_table = run_sql(data_dir, sql)
    assert actual_table.column_names == expected_table.column_names
    for field, expected_field in zip(actual_table.schema, expected_table.schema):
        assert field.type == expected_field.type or pa.types.is_nested(
            field.type
        ), f"{field} != {expected_field}"
    assert_rows_equal(actual_table, to_sorted_rows(expected_table))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_tasks_per_stage(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    return max(stage.numTasks for stage in stages if stage)


def write_table(path: Path, table_name: str, rows) -> None:
    """Write tuples or dicts to a single Parquet file using the table's declared schema."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(folder: Path, **tables) -> str:
    """Write the given tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
