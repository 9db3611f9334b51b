"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece longer than `capacity / (k + 1)` and at most `capacity / k` has size class `k`, and a
sequence of that class holds exactly `k` pieces. No decision depends on other documents, so each
task tokenizes and packs its own partition, with one open sequence per class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faunalake.llm.corpus import ROW_KEY, read_documents, row_key
from faunalake.llm.encoders import encoder_factory
from faunalake.llm.words import null_as_empty
from faunalake.operators.kernels import releasing_memory, register_module_by_value

CAPACITY = 1024
MAX_SLACK = 32
END_OF_DOCUMENT = 0
MIXED_CLASS = 0

_ID_BYTES = 4
_SEQUENCE_BITS = 33
_ROWS_PER_BATCH = 2_000
_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INTEGER_COLUMNS], ("ids", pa.binary())]
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def harmonic_pack(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = CAPACITY,
    max_slack: int = MAX_SLACK,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are `doc_id, start, length, doc_tokens, sequence_id, offset, size_class, ids`.
    Each document is encoded as its token ids followed by `end_id`, so null or empty text is one
    token long. Very long documents fill whole sequences. Duplicate rows are each packed, null ids
    are preserved, other columns are ignored and empty input gives empty output. `ids` holds
    little-endian unsigned 32-bit integers.

    A piece that would leave more than `max_slack` tokens of its slot unused is split to fill a slot
    of the next class. That keeps padding near 1%; with `max_slack=capacity` only documents longer
    than a sequence are split. Sequences still open at the end of a partition are merged by first
    fit and have `size_class` 0. Sequence ids are unique but not consecutive.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    # Sort within partitions so that a retried task builds the same sequences.
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text", *row_key())
        .sortWithinPartitions(*reversed(ROW_KEY))
        .select("doc_id", make_valid_utf8(null_as_empty("text")).alias("text"))
    )
    pack = partial(
        _pack_partition, encoder_factory(vocabulary), capacity, max_slack, end_id
    )
    return sorted_docs.mapInArrow(pack, from_arrow_schema(_SCHEMA))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 checksum of each packed piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(*_INTEGER_COLUMNS[:3], checksum, *_INTEGER_COLUMNS[3:], "ids")


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Assemble packed pieces into training rows of `sequence_id, ids, doc_ids, lengths`.

    `ids` is padded to `capacity` tokens. `doc_ids` and `lengths` list the pieces in order, giving
    the document and padding boundaries for an attention mask. Empty input gives empty output.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, _ID_BYTES * capacity, padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return with_checksums(harmonic_pack(read_documents(spark, data_dir))).drop("ids")


@releasing_memory
def _pack_partition(
    new_encoder: Callable,
    capacity: int,
    max_slack: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_pieces() -> Iterator[_Piece]:
        encoder = new_encoder()
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.ids(batch["text"])
            ):
                ids = np.append(ids, end_id).astype("<u4")
                for start, end in _split_into_pieces(len(ids), capacity, max_slack):
                    yield _Piece(doc_id, start, len(ids), ids[start:end].copy())

    def iter_rows() -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for sequence_id, (size_class, sequence) in enumerate(
            _fill_sequences(iter_pieces(), capacity), first_id
        ):
            offset = 0
            for doc_id, start, doc_tokens, ids in sequence:
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, size_class, ids.tobytes()
                offset += len(ids)

    rows = iter_rows()
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_SCHEMA)


def _split_into_pieces(
    n_tokens: int, capacity: int, max_slack: int
) -> Iterator[tuple[int, int]]:
    start = 0
    while start < n_tokens:
        length = min(n_tokens - start, capacity)
        size_class = capacity // length
        if capacity // size_class - length > max_slack:
            length = capacity // (size_class + 1)
        yield start, start + length
        start += length


def _fill_sequences(
    pieces: Iterable[_Piece], capacity: int
) -> Iterator[tuple[int, list[_Piece]]]:
    """Yield `(size_class, sequence)` as each sequence fills, then pack the rest by first fit."""
    open_sequences = defaultdict(list)
    for piece in pieces:
        size_class = capacity // len(piece.ids)
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)
    remaining = [
        piece
        for size_class in sorted(open_sequences)
        for piece in open_sequences[size_class]
    ]
    while remaining:
        sequence = []
        overflow = []
        free_capacity = capacity
        for piece in remaining:
            if len(piece.ids) <= free_capacity:
                sequence.append(piece)
                free_capacity -= len(piece.ids)
            else:
                overflow.append(piece)
        yield MIXED_CLASS, sequence
        remaining = overflow


register_module_by_value(__name__)
