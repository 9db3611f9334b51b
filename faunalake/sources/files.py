"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, as Spark's readers and writers would resolve it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def list_subfolders_with_file(
    spark: SparkSession, folder: str, prefix: str, file_name: str
) -> list[str]:
    """List the names of subdirectories of `folder` that start with `prefix` and contain `file_name`."""
    fs, pattern = get_fs_and_path(spark, f"{escape_glob(folder)}/{prefix}*/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in `folder` with one listing call. Return an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def stored_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files."""
    fs_and_paths = (
        get_fs_and_path(df.sparkSession, unquote(file)) for file in df.inputFiles()
    )
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in fs_and_paths
    )


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
