"""Helpers for reading a corpus and passing rows through operators with their columns preserved."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    format_string,
    lit,
    struct,
    xxhash64,
)

from faunalake.sources.files import escape_glob, stored_bytes
from faunalake.sources.tables import table_path

ROW_KEY = ["id", "digest"]
GROUPS_PER_TASK = 16
_SPLIT_BYTES = 128 * 2**20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return repartition_small_input(
        spark.read.parquet(table_path(data_dir, "documents"))
    )


def get_corpus_version(spark: SparkSession, data_dir: str) -> str:
    """Return a version string derived from the file metadata of `documents` and `labels`.

    The version changes when a file is added, removed or rewritten.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(table_path(escape_glob(data_dir), "{documents,labels}"))
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(
        format_string("edition-%016x", coalesce(digest, lit(0)))
    ).first()[0]


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a table made up of a few small files, which would leave most cores idle.

    Processing text costs far more than reading it. Larger tables are returned unchanged.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if 0 < len(docs.inputFiles()) < cores and stored_bytes(docs) < _SPLIT_BYTES:
        return docs.repartition(cores, "doc_id", "text")
    return docs


def row_key() -> list[Column]:
    """Return the non-null `ROW_KEY` columns, which match only for rows with equal id and text."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(doc_id, "text").alias("digest"),
    ]


def wrap_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a `row` struct alongside the working `columns` to avoid name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def unwrap_rows(
    df: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo `wrap_rows` and append `new_columns`, replacing original columns of the same name."""
    new_columns = new_columns or {}
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *[col("row").getField(name).alias(name) for name in names],
        *[column.alias(name) for name, column in new_columns.items()],
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_grouping(df: DataFrame, n_groups: int, *keys: str) -> DataFrame:
    """Repartition by `keys` if needed to limit each task to about `GROUPS_PER_TASK` groups.

    Adaptive query execution coalesces shuffle partitions but never adds any, so task size and the
    recomputation cost of a lost executor would otherwise grow with the corpus.
    """
    n_tasks = -(-n_groups // GROUPS_PER_TASK)
    if n_tasks > get_shuffle_partitions(df.sparkSession):
        return df.repartition(n_tasks, *keys)
    return df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so only one query's files are on disk."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)
