"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Each task extracts the anchored suffixes of its texts (see `anchors`), truncated to their
   anchored spans, and records local duplicates. It sorts the distinct suffixes into one
   front-coded run per bucket.
2. The runs are shuffled by bucket. A bucket is a hash range over a suffix's leading bytes (its
   core), so potential matches are co-located without computing range partition boundaries.
3. A loser tree merges a bucket's runs into its part of the sparse suffix array, along with the
   longest common prefix (LCP) lengths. Two suffixes match if their LCP plus the common suffix of
   their left contexts reaches the minimum length.

Hashes are only used for partitioning; matching always compares the actual bytes. The sorted
suffixes take about 3x the size of the text, compared with 400x for all suffixes.

Word-level deduplication uses the same sort, with lengths measured in words.
"""

import struct
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

from faunalake.functions.values import bind
from faunalake.llm.anchors import (
    BYTES,
    WORDS,
    Text,
    Unit,
    core_lengths,
    digest,
    iter_anchored_spans,
    iter_anchored_spans_at_level,
)
from faunalake.llm.corpus import (
    ROW_KEY,
    wrap_rows,
    repartition_for_grouping,
    read_documents,
    releasing_shuffles,
    row_key,
    get_shuffle_partitions,
    unwrap_rows,
)
from faunalake.llm.string_runs import (
    Entry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
    sort_entries,
)
from faunalake.llm.words import null_as_empty
from faunalake.operators.kernels import (
    release_memory,
    releasing_memory,
    register_module_by_value,
)
from faunalake.operators.skew import broadcast_if_small
from faunalake.scratch import materialize, short_lived_stages

MIN_BYTES = 400
MIN_WORDS = 51
BLOCK_BYTES = 32 * 2**20
TEXT_BYTES_PER_BUCKET = 4 * 2**20
MIN_HOT_STRETCHES = 512
MAX_HOT_CORES = 500_000
MAX_FAN_IN = 1_024

_SAMPLES_PER_HOT_CORE = 16
_ROWS_PER_BATCH = 50_000
_SETTLED = 0  # Sentinel core length for rows that hold resolved ranges instead of a sorted run.
_LOCATION_FORMAT = "<qqq"  # Row key and anchor offset.
_LOCATION_BYTES = struct.calcsize(_LOCATION_FORMAT)
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Add `spans`: the maximal repeated byte ranges `[start, end)` of the UTF-8 text.

    A byte is repeated if it is part of a substring of `min_bytes` that also occurs elsewhere, in
    the same or another document. Every occurrence is marked, so duplicate rows are both fully
    covered. Null, empty and shorter texts have no spans; very long texts are sorted in multiple
    blocks. Each input row is returned exactly once, regardless of its id. An existing `spans`
    column is replaced and all other columns are preserved.

    If `min_words` is set, a second sort adds `word_spans`: the word offset ranges of repeated
    passages of at least that many words, regardless of byte length and whitespace.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    joined = wrap_rows(docs, *row_key())
    span_columns = ["spans"]
    if min_words:
        with releasing_shuffles(docs.sparkSession):
            word_spans = broadcast_if_small(
                _merge_ranges(_find_repeated_ranges(docs, min_words, WORDS))
            )
        joined = joined.join(
            word_spans.withColumnRenamed("spans", "word_spans"), ROW_KEY, "left"
        )
        span_columns.append("word_spans")
    spans = broadcast_if_small(
        _merge_ranges(_find_repeated_ranges(docs, min_bytes, BYTES))
    )
    joined = joined.join(spans, ROW_KEY, "left")
    return unwrap_rows(
        joined,
        {name: coalesce(name, array().cast(_SPANS_TYPE)) for name in span_columns},
    )


def remove_spans(text: Column | str, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` with `spans` removed. The spans must be sorted."""

    def extract_gaps(data: Column, ranges: Column) -> Column:
        starts = array_prepend(ranges["end"], lit(0).cast("long"))
        ends = array_append(ranges["start"], length(data).cast("long"))
        return zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )

    segments = bind(
        _encode_utf8(text),
        lambda data: bind(spans, lambda ranges: extract_gaps(data, ranges)),
    )
    return array_join(segments, "").cast("binary")


def cut_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated spans from `text` and drop rows that become blank as a result.

    A character is removed entirely if any of its bytes is in a span. Rows without spans are
    unchanged.
    """
    with_spans = with_repeated_spans(wrap_rows(docs, "doc_id", "text"), min_bytes)
    spans = bind(
        _encode_utf8("row.text"),
        lambda data: _align_to_char_boundaries(data, col("spans")),
    )
    is_unchanged = size("spans") == 0
    remaining_text = remove_spans("row.text", spans).cast("string")
    deduped = with_spans.select(
        "row",
        is_unchanged.alias("untouched"),
        explode(array(remaining_text)).alias("rest"),
    )
    text = when(col("untouched"), col("row.text")).otherwise(col("rest"))
    filtered = deduped.filter(col("untouched") | col("rest").rlike(r"\S"))
    return unwrap_rows(filtered.select(col("row").withField("text", text).alias("row")))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for repeats of 400+ bytes and a hash of the remaining text.

    Fifty words are usually under 400 bytes, so a duplicated paragraph may be retained. `n_passages`
    and `n_passage_words` therefore count repeated passages of over 50 words, removed or not.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_repeated_spans(docs, min_words=MIN_WORDS).select(
        "doc_id",
        length(_encode_utf8("text")).cast("long").alias("n_bytes"),
        _total_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(remove_spans("text", col("spans")), 256).alias("kept_sha256"),
        size("word_spans").cast("long").alias("n_passages"),
        _total_length("word_spans").alias("n_passage_words"),
    )


def _total_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def _find_repeated_ranges(docs: DataFrame, width: int, unit: Unit) -> DataFrame:
    """Return row keys with possibly overlapping `start, end` ranges that cover all repeats."""
    texts = docs.select(*row_key(), _encode_utf8("text").alias("text"))
    texts = texts.filter(length("text") >= width)
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = max(
        4 * get_shuffle_partitions(docs.sparkSession), n_bytes // TEXT_BYTES_PER_BUCKET
    )
    spans_per_bucket = n_bytes // (width * unit.usual_bytes) // n_buckets
    hot = _find_hot_cores(texts, width, max(MIN_HOT_STRETCHES, spans_per_bucket), unit)
    # Sort for determinism, so a retried task deduplicates and emits the same suffixes.
    runs = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        lambda batches: _sort_into_runs(width, n_buckets, hot, batches, unit),
        "core_bytes long, bucket long, run binary",
    )

    def merge(
        key: tuple[pa.Scalar, ...], run_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoded_runs = (run.as_py() for batch in run_batches for run in batch["run"])
        for packed_ranges in _merge_bucket(encoded_runs, width, key[0].as_py(), unit):
            columns = np.frombuffer(packed_ranges, "<i8").reshape(-1, 4).T
            yield pa.record_batch(list(columns), [*ROW_KEY, "start", "end"])
        release_memory()

    bucket_keys = "core_bytes", "bucket"
    by_bucket = repartition_for_grouping(runs, n_buckets, *bucket_keys).groupBy(
        *bucket_keys
    )
    return by_bucket.applyInArrow(merge, "id long, digest long, start long, end long")


@short_lived_stages()
def _find_hot_cores(
    texts: DataFrame, width: int, max_stretches: int, unit: Unit = BYTES
) -> frozenset[int]:
    """Estimate from a sample which cores have more than `max_stretches` distinct anchored spans.

    Hot cores are only used to reduce bucket skew, so missing one does not affect correctness. The
    sample is materialized so that the corpus is scanned only once across all levels.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_CORE / max_stretches)
    sample = materialize(texts.select("text").sample(fraction, seed=0))
    levels, hot = core_lengths(width), frozenset()
    for depth in range(1, len(levels)):
        hot_rows = (
            sample.mapInArrow(
                partial(_emit_cores, width, unit, levels[:depth], hot),
                "core long, stretch long",
            )
            .groupBy("core")
            .agg(count_distinct("stretch").alias("n"))
            .filter(col("n") > min(max_stretches, _SAMPLES_PER_HOT_CORE))
            .orderBy(desc("n"), "core")
            .take(MAX_HOT_CORES)
        )
        if not hot_rows:
            break
        hot |= {row.core for row in hot_rows}
    return hot


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges for each row key.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    grouped = ranges.groupBy(*ROW_KEY).agg(
        collect_set(F.struct("start", "end")).alias("ranges")
    )

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    spans = bind(
        sort_array("ranges.start"),
        lambda starts: bind(
            sort_array("ranges.end"), lambda ends: merge_intervals(starts, ends)
        ),
    )
    return grouped.select(*ROW_KEY, spans.alias("spans"))


def _encode_utf8(text: Column | str) -> Column:
    return null_as_empty(text).cast("binary")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = [offset + direction * step for step in range(4)]
        continuation_range = lit(b"\x80"), lit(b"\xbf")
        is_continuation = [
            substring(data, p + 1, 1).between(*continuation_range) for p in candidates
        ]
        return coalesce(
            *[when(~flag, p) for flag, p in zip(is_continuation, candidates)], offset
        )

    aligned = transform(
        spans, lambda s: F.struct(find_boundary(s.start, -1), find_boundary(s.end, 1))
    )
    return aligned.cast(_SPANS_TYPE)


class _RepeatCollector:
    """Accumulates the repeated ranges found by a task."""

    def __init__(self, unit: Unit):
        self.length, self.ranges = unit.length, []

    def add(self, location: bytes, n_before: int, n_after: int) -> None:
        row_id, row_digest, anchor = struct.unpack_from(_LOCATION_FORMAT, location)
        start, end = anchor - n_before, anchor + n_after
        last = self.ranges[-4:]
        if last[:2] == [row_id, row_digest] and start <= last[3] and last[2] <= end:
            self.ranges[-2:] = min(start, last[2]), max(end, last[3])
        else:
            self.ranges += row_id, row_digest, start, end

    def settles(
        self, seen: dict, before: bytes, suffix: bytes, location: bytes
    ) -> bool:
        """Track a span in `seen`. If it is a duplicate, record both occurrences and return True."""
        if (before, suffix) not in seen:
            seen[before, suffix] = location
            return False
        lengths = self.length(before), self.length(suffix)
        if first_location := seen[before, suffix]:
            self.add(first_location, *lengths)
            seen[before, suffix] = None
        self.add(location, *lengths)
        return True

    def drain(self) -> bytes:
        ranges, self.ranges = self.ranges, []
        return np.array(ranges, "<i8").tobytes()


class _SortBuffer:
    """Buffers distinct anchored spans by bucket until they are flushed as sorted runs."""

    def __init__(self, width: int, n_buckets: int, hot: frozenset[int], unit: Unit):
        self.width = width
        self.n_buckets = n_buckets
        self.hot = hot
        self.levels = core_lengths(width)
        self.seen = [{} for _ in self.levels]
        self.buckets = defaultdict(list)
        self.found = _RepeatCollector(unit)
        self.n_bytes = 0

    def add(
        self, key: tuple[int, int], text: Text, span: tuple, level: int = 0
    ) -> None:
        start, anchor, end, core = span
        before = text[start:anchor]
        suffix = text[anchor:end]
        location = struct.pack(_LOCATION_FORMAT, *key, anchor)
        self.n_bytes += len(before) + len(suffix)
        if self.found.settles(self.seen[level], before, suffix, location):
            return
        if core in self.hot and level + 1 < len(self.levels):
            for subspan in iter_anchored_spans(
                text, start, end, self.width, self.levels[level + 1]
            ):
                self.add(key, text, subspan, level + 1)
        else:
            bucket = self.levels[level], core * self.n_buckets >> 63
            self.buckets[bucket].append((suffix, location, before))

    def runs(self) -> pa.RecordBatch:
        resolved_ranges = self.found.drain()
        rows = [(_SETTLED, digest(resolved_ranges), resolved_ranges)]
        for bucket, members in self.buckets.items():
            entries = sort_entries(
                (suffix, location + before) for suffix, location, before in members
            )
            rows.append((*bucket, encode_run(entries)))
        return pa.record_batch(
            list(map(list, zip(*rows))), ["core_bytes", "bucket", "run"]
        )


def _emit_cores(
    width: int,
    unit: Unit,
    levels: list[int],
    hot: frozenset[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    texts = (unit.read(text.as_py()) for batch in batches for text in batch["text"])
    cores = (
        (core, digest(text[start:end]))
        for text in texts
        for start, _, end, core in iter_anchored_spans_at_level(
            text, width, levels, hot
        )
    )
    while chunk := set(islice(cores, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), ["core", "stretch"])


@releasing_memory
def _sort_into_runs(
    width: int,
    n_buckets: int,
    hot: frozenset[int],
    batches: Iterator[pa.RecordBatch],
    unit: Unit = BYTES,
) -> Iterator[pa.RecordBatch]:
    buffer = _SortBuffer(width, n_buckets, hot, unit)
    for batch in batches:
        for key, value in zip(
            zip(*[batch[name].to_pylist() for name in ROW_KEY]), batch["text"]
        ):
            text = unit.read(value.as_py())
            for span in iter_anchored_spans(
                text, 0, len(text), width, buffer.levels[0]
            ):
                buffer.add(key, text, span)
                if buffer.n_bytes >= BLOCK_BYTES:
                    yield buffer.runs()
                    buffer = _SortBuffer(width, n_buckets, hot, unit)
    if buffer.n_bytes:
        yield buffer.runs()


def _merge_bucket(
    runs: Iterable[bytes], width: int, core_length: int, unit: Unit = BYTES
) -> Iterator[bytes]:
    """Merge a bucket's runs and yield its repeated ranges, in two passes above `MAX_FAN_IN`."""
    if core_length == _SETTLED:
        yield from runs
        return
    collector = _RepeatCollector(unit)
    merged_runs = []
    pending_runs = []
    for run in runs:
        if len(pending_runs) == MAX_FAN_IN:
            merged_runs.append(encode_run(_merge_distinct(pending_runs, collector)))
            pending_runs = []
            yield collector.drain()
        pending_runs.append(run)
    core_group = []
    for lcp, suffix, payload in _merge_distinct(merged_runs + pending_runs, collector):
        entry = unit.length(suffix[:lcp]), suffix, payload
        if entry[0] < core_length:
            _match_suffixes(core_group, width, collector)
            core_group = []
        core_group.append(entry)
    _match_suffixes(core_group, width, collector)
    yield collector.drain()


def _merge_distinct(runs: list[bytes], found: _RepeatCollector) -> Iterator[Entry]:
    seen = {}
    for entry in merge_runs(list(map(decode_run, runs))):
        lcp, suffix, payload = entry
        if lcp < len(suffix):
            seen.clear()
        if not found.settles(seen, payload[_LOCATION_BYTES:], suffix, payload):
            yield entry


def _match_suffixes(entries: list[Entry], width: int, found: _RepeatCollector) -> None:
    """Extend matches between sorted suffixes in both directions and record those reaching `width`.

    Adjacent groups are merged in descending LCP order, and each is kept sorted by reversed left
    context. A suffix's best match at any depth is adjacent to it in that order, so only new
    neighbours are compared. The smaller group is always merged into the larger one.
    """
    if len(entries) < 2:
        return
    stack = []
    for lcp, _, payload in [*entries, (0, b"", b"")]:
        while len(stack) > 1 and stack[-1][0] >= lcp:
            (n_after, top_group), (prev_lcp, prev_group) = stack.pop(), stack.pop()
            smaller, larger = sorted((top_group, prev_group), key=len)
            for member in smaller:
                index = bisect(larger, member)
                for neighbour in larger[max(index - 1, 0) : index + 1]:
                    n_before = found.length(
                        member[0][: common_prefix(member[0], neighbour[0])]
                    )
                    if n_before + n_after >= width:
                        found.add(member[1], n_before, n_after)
                        found.add(neighbour[1], n_before, n_after)
                larger.insert(index, member)
            stack.append((prev_lcp, larger))
        stack.append(
            (lcp, [(payload[_LOCATION_BYTES:][::-1], payload[:_LOCATION_BYTES])])
        )


register_module_by_value(__name__)
