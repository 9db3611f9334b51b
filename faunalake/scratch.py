"""Intermediate tables (stages) materialized in the cluster's shared checkpoint directory.

Materializing truncates lineage, survives executor loss and gives the optimizer accurate sizes.
Each stage is written to its own directory, which is deleted when the application exits.
"""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from faunalake.sources.files import get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_stages: ContextVar[list | None] = ContextVar(
    "short_lived_stages", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage once and return a DataFrame that reads them back."""
    return materialize_sequentially([rows])


def materialize_sequentially(batches: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more DataFrames as one table, writing each before computing the next."""
    batches = iter(batches)
    first_df = next(batches)
    spark = first_df.sparkSession
    stage_dir = new_scratch_path(spark, "stage")
    first_df.write.parquet(stage_dir)
    fs, hadoop_path = get_fs_and_path(spark, stage_dir)
    if (stages := _temporary_stages.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        stages.append((fs, hadoop_path))
    for batch_df in batches:
        batch_df.write.mode("append").parquet(stage_dir)
    return spark.read.schema(first_df.schema).parquet(stage_dir)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete stages created in this context on exit. Use when results are persisted elsewhere."""
    stages = []
    token = _temporary_stages.set(stages)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for fs, hadoop_path in stages:
            fs.delete(hadoop_path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faunalake-"))
    return sc.getCheckpointDir()
