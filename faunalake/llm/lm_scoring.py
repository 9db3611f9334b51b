"""Stupid Backoff scoring (Brants et al., 2007) using corpus-wide n-gram counts.

Texts are tokenized once and stored as blocks of word hashes. The model stays distributed. For each
n-gram length:

1. document blocks are exploded into n-grams, which are counted per block and hash-partitioned;
2. each hash partition aggregates its shard of the count table and joins it to its input n-grams.

The joined counts are shuffled back to their blocks, where word scores are computed and summed per
document. Each n-gram is shuffled once per block regardless of frequency, which avoids skew. N-grams
are 64-bit hashes packed into one array per block and partition, half the size of one row each.
"""

from collections.abc import Iterator
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from faunalake.llm.corpus import (
    repartition_for_grouping,
    read_documents,
    releasing_shuffles,
    get_shuffle_partitions,
)
from faunalake.llm.words import null_as_empty
from faunalake.operators.frames import union_all
from faunalake.operators.kernels import register_module_by_value
from faunalake.scratch import materialize, materialize_with_metrics

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 6 * 2**20
NGRAMS_PER_PARTITION = 500_000

_ROW_OVERHEAD_BYTES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)


def stupid_backoff_scores(
    docs: DataFrame,
    counted: Column | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
) -> DataFrame:
    """Return `doc_id, n_words, n_backed_off, n_unseen, log_score, perplexity` for every row.

    Counts come from the rows where `counted` is true (all rows by default). Scoring is
    leave-one-out, since a row would otherwise match all of its own n-grams; duplicates in other
    rows still count.

    Texts are ASCII-lowercased and split on whitespace. A word's score is the count of the longest
    observed n-gram ending in it divided by the count of that n-gram's context, times `backoff` for
    each context word dropped. The unigram score is (count + 1) / (total words + 1). `log_score` is
    the sum of the natural logs. Null or blank texts get a `log_score` of 0 and a null perplexity.
    Long texts are never split across blocks. Ids may be null or duplicated, other columns are
    ignored, and empty input produces empty output.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"),
        (lit(True) if counted is None else counted.eqNullSafe(True)).alias("counted"),
        null_as_empty("text").alias("text"),
    )
    tokenized = texts.mapInArrow(
        _build_blocks, "n_words long, n_counted long, documents binary"
    )
    blocks, totals = materialize_with_metrics(
        tokenized.withColumn("block", monotonically_increasing_id()),
        n_blocks=count("*"),
        **{name: coalesce(F.sum(name), lit(0)) for name in ("n_words", "n_counted")},
    )
    n_parts = max(
        4 * get_shuffle_partitions(spark), totals["n_words"] // NGRAMS_PER_PARTITION
    )
    with releasing_shuffles(spark):
        counts = [
            materialize(_count_corpus_ngrams(blocks, n, n_parts))
            for n in range(order, 0, -1)
        ]

    def score(block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        return _score_block(block, ngram_counts, order, backoff, totals["n_counted"])

    grouped_blocks, grouped_counts = (
        repartition_for_grouping(df, totals["n_blocks"], "block").groupBy("block")
        for df in (blocks, union_all(counts))
    )
    scores = grouped_blocks.cogroup(grouped_counts).applyInArrow(
        score,
        "doc_id long, n_words long, n_backed_off long, n_unseen long, log_score double",
    )
    return scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return stupid_backoff_scores(read_documents(spark, data_dir))


def _count_corpus_ngrams(blocks: DataFrame, length: int, n_parts: int) -> DataFrame:
    """Return corpus-wide n-gram `counts` for each block and hash partition, ordered by hash."""
    exploded = blocks.select("block", "documents").mapInArrow(
        partial(_explode_ngrams, length, n_parts),
        "block long, part long, ngrams array<long>, counts array<int>",
    )
    joined = (
        repartition_for_grouping(exploded, n_parts, "part")
        .groupBy("part")
        .applyInArrow(_count_and_join, "block long, part long, counts array<long>")
    )
    return joined.withColumn("length", lit(length))


class _TokenizedBlock:
    """A deserialized block with flat arrays of each word's hash, document index and position."""

    def __init__(self, stored: pa.BinaryScalar):
        self.documents = pa.ipc.open_stream(stored.as_buffer()).read_next_batch()
        words = self.documents["words"]
        self.hashes = words.flatten().dictionary_decode().to_numpy()
        self.n_words = words.value_lengths().to_numpy().astype(np.int64)
        self.owner = np.repeat(np.arange(len(words), dtype=np.int32), self.n_words)
        self.place = np.arange(len(self.hashes)) - words.offsets.to_numpy()[self.owner]
        self.counted = self.documents["counted"].to_numpy(zero_copy_only=False)[
            self.owner
        ]

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and hash of each n-gram, sorted by hash and then position.

        Positions replace the low bits of the hashes in the sort key, since sorting plain integers
        is several times faster than an argsort.
        """
        hashes = self.hashes
        for lag in range(1, length):
            hashes = (
                hashes ^ (hashes >> _HALF_HASH_BITS)
            ) * _HASH_MULTIPLIER + np.roll(self.hashes, lag)
        ends = np.flatnonzero(self.place >= length - 1)
        low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
        ends = (
            np.sort(hashes[ends] & ~low_bits | ends.view(np.uint64)) & low_bits
        ).view(np.int64)
        return ends, hashes[ends]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, self.documents.num_rows).astype(
            np.float64
        )


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def _hash_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into a list of word hashes, encoded with one shared dictionary."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    cum_words = np.append(0, np.cumsum(is_word.to_numpy(zero_copy_only=False)))
    offsets = cum_words[tokens.offsets.to_numpy()].astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.DictionaryArray.from_arrays(words.indices, hashes)
    )


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of similar byte size, each tokenized into one compressed blob."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in filter(len, batches):
        cum_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        block_ids = (cum_bytes - 1) * -(-cum_bytes[-1] // BLOCK_BYTES) // cum_bytes[-1]
        for block_id in np.unique(block_ids):
            texts = batch.filter(block_ids == block_id)
            sink = pa.BufferOutputStream()
            words = _hash_words(texts["text"])
            documents = texts.drop_columns("text").append_column("words", words)
            with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
                writer.write_batch(documents)
            n_counted = pc.sum(
                words.value_lengths().filter(texts["counted"]), min_count=0
            )
            row = [
                [len(words.values)],
                [n_counted.as_py()],
                [sink.getvalue().to_pybytes()],
            ]
            yield pa.record_batch(row, ["n_words", "n_counted", "documents"])


def _explode_ngrams(
    length: int, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, serialized in zip(batch["block"], batch["documents"]):
            words = _TokenizedBlock(serialized)
            ends, hashes = words.ngrams(length)
            run_starts, _ = _find_runs(hashes)
            hashes = hashes[run_starts]
            counts = np.add.reduceat(words.counted[ends], run_starts, dtype=np.int32)
            part_ids = (
                (hashes >> _HALF_HASH_BITS) * np.uint64(n_parts) >> _HALF_HASH_BITS
            ).astype(np.int64)
            part_starts, _ = _find_runs(part_ids)
            offsets = np.append(part_starts, len(hashes)).astype(np.int32)
            columns = {
                "block": pa.repeat(block_id, len(part_starts)),
                "part": part_ids[part_starts],
                "ngrams": pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
            yield pa.record_batch(columns)


def _count_and_join(received: pa.Table) -> pa.Table:
    """Aggregate one partition of the count table and join the totals back to its input n-grams.

    The grouping key is also the join key, so one hash table serves both.
    """
    ngram_lists = received["ngrams"].combine_chunks()
    encoded = ngram_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals, indices, pc.list_flatten(received["counts"]).to_numpy().astype(np.int64)
    )
    counts = pa.ListArray.from_arrays(ngram_lists.offsets, totals[indices])
    return received.select(["block", "part"]).append_column("counts", counts)


def _score_block(
    block: pa.Table,
    ngram_counts: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
) -> pa.Table:
    words = _TokenizedBlock(block["documents"][0])
    ngram_counts = ngram_counts.sort_by("part")

    def get_leave_one_out_counts(length: int) -> np.ndarray:
        """Return how often the n-gram ending at each word occurs in other documents."""
        ends, hashes = words.ngrams(length)
        corpus_counts = pc.list_flatten(
            ngram_counts["counts"].filter(pc.equal(ngram_counts["length"], length))
        )
        _, block_counts = _find_runs(hashes)
        _, doc_counts = _find_runs(hashes, words.owner[ends])
        self_counts = np.repeat(doc_counts, doc_counts) * words.counted[ends]
        counts = np.zeros(len(words.owner), np.int64)
        counts[ends] = np.repeat(corpus_counts.to_numpy(), block_counts) - self_counts
        return counts

    lower_order_counts = get_leave_one_out_counts(1)
    unseen = lower_order_counts == 0
    backed_off = np.zeros(len(lower_order_counts), bool)
    n_other_words = n_corpus_words - words.n_words[words.owner] * words.counted
    scores = np.log((lower_order_counts + 1) / (n_other_words + 1))
    for length in range(2, order + 1):
        counts = get_leave_one_out_counts(length)
        observed = np.flatnonzero(counts)
        missing = (counts == 0) & (words.place >= length - 1)
        scores[observed] = np.log(counts[observed] / lower_order_counts[observed - 1])
        scores[missing] += log(backoff)
        backed_off |= missing
        lower_order_counts = counts
    columns = {
        "doc_id": words.documents["doc_id"],
        "n_words": words.n_words,
        "n_backed_off": words.per_document(backed_off).astype(np.int64),
        "n_unseen": words.per_document(unseen).astype(np.int64),
        "log_score": words.per_document(scores),
    }
    return pa.table(columns)


register_module_by_value(__name__)
