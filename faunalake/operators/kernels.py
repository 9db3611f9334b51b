"""Utilities for operators that run Python on Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and the C allocator otherwise retain it for reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing_memory(kernel: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a kernel to call `release_memory` once its output is exhausted.

    Python workers are reused across tasks and would otherwise hold one job's peak memory
    throughout later jobs.
    """

    @wraps(kernel)
    def wrapper(*args) -> Iterator:
        yield from kernel(*args)
        release_memory()

    return wrapper


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables of about `n_rows`, regardless of partition size."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def to_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert non-null numeric columns to a 2D NumPy array with one row per record."""
    return np.column_stack([rows[name].to_numpy() for name in columns])


register_module_by_value(__name__)
