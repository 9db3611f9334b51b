import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faunalake.llm import anchors, string_runs, suffix_dedup
from faunalake.llm.string_runs import decode_run, encode_run, merge_runs, sort_entries
from faunalake.llm.suffix_dedup import (
    cut_repeats,
    remove_repeated_passages,
    with_repeated_spans,
)
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_rows_equal

STRINGS = st.text("ab\0", max_size=40).map(str.encode)
PHRASES = st.lists(
    st.sampled_from(["a ", "b ", "ab ", "a", "\0", "\n", "\u00a0", "\x1c"]), max_size=30
).map("".join)


def spans_of(covered: bytearray) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\1+", covered)]


def brute_force_spans(
    texts: list[bytes], min_bytes: int
) -> list[list[tuple[int, int]]]:
    def hash_windows(text):
        return (hash(text[i : i + min_bytes]) for i in range(len(text) - min_bytes + 1))

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for i, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                mask[i : i + min_bytes] = b"\1" * min_bytes
    return list(map(spans_of, masks))


def assert_byte_spans_match(docs, rows, min_bytes):
    expected = brute_force_spans([(text or "").encode() for _, text in rows], min_bytes)
    assert_rows_equal(
        with_repeated_spans(docs, min_bytes).select("doc_id", "text", "spans"),
        [
            (*row, [{"start": a, "end": b} for a, b in spans])
            for row, spans in zip(rows, expected)
        ],
    )


def brute_force_word_spans(texts, min_words):
    return brute_force_spans([tuple(words(text)) for text in texts], min_words)


def assert_word_spans_match(docs, rows, min_words):
    expected = brute_force_word_spans([text for _, text in rows], min_words)
    assert_rows_equal(
        with_repeated_spans(docs, min_words=min_words).select(
            "doc_id", "text", "word_spans"
        ),
        [
            (*row, [{"start": a, "end": b} for a, b in spans])
            for row, spans in zip(rows, expected)
        ],
    )


@given(st.lists(st.lists(STRINGS, max_size=8), max_size=9))
def test_merge_yields_sorted_entries_with_common_prefix_lengths(runs):
    encoded = [encode_run(sort_entries((s, s[::-1]) for s in run)) for run in runs]
    merged = list(merge_runs(list(map(decode_run, encoded))))
    sorted_keys = sorted(s for run in runs for s in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_keys], sorted_keys)
    ]
    assert merged == [(n, s, s[::-1]) for n, s in zip(prefix_lengths, sorted_keys)]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    strings = [b"x" * 500 + b"%04d" % i for i in range(800)]
    runs = [iter(list(sort_entries((s, b"") for s in strings[k::8]))) for k in range(8)]
    bytes_compared = []
    original_common_prefix = string_runs.common_prefix

    def common_prefix_spy(a, b, known_length):
        bytes_compared.append(original_common_prefix(a, b, known_length) - known_length)
        return bytes_compared[-1] + known_length

    monkeypatch.setattr(string_runs, "common_prefix", common_prefix_spy)
    assert [s for _, s, _ in merge_runs(runs)] == strings
    assert sum(bytes_compared) <= 8 * 500 + 4 * len(strings)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(STRINGS, min_size=1, max_size=5).flatmap(
        lambda parts: st.lists(
            st.lists(st.sampled_from(parts), max_size=6).map(b"".join), max_size=6
        )
    ),
    st.integers(1, 60),
    st.integers(1, 4),
)
def test_byte_spans_match_brute_force_for_any_hot_cores(texts, min_bytes, hot_modulus):
    hot_cores = frozenset(
        core
        for text in texts
        for length in anchors.core_lengths(min_bytes)
        for *_, core in anchors.iter_anchored_spans(
            text, 0, len(text), min_bytes, length
        )
        if core % hot_modulus == 0
    )
    buckets = {}
    masks = [bytearray(len(text)) for text in texts]
    for doc_id, text in enumerate(texts):
        batch = pa.record_batch({"id": [doc_id], "digest": [0], "text": [text]})
        for runs in suffix_dedup._sort_into_runs(min_bytes, 2, hot_cores, [batch]):
            for row in runs.to_pylist():
                buckets.setdefault((row["core_bytes"], row["bucket"]), []).append(
                    row["run"]
                )
    for (core_bytes, _), runs in buckets.items():
        span_buffer = memoryview(
            b"".join(suffix_dedup._merge_bucket(runs, min_bytes, core_bytes))
        )
        for doc_id, _, start, end in zip(
            *[iter(span_buffer.cast("q") if span_buffer else [])] * 4
        ):
            masks[doc_id][start:end] = b"\1" * (end - start)
    assert list(map(spans_of, masks)) == brute_force_spans(texts, min_bytes)


def test_byte_spans_on_edge_cases_with_conflicting_columns(spark):
    assert_byte_spans_match(
        with_conflicting_columns(corpus(spark, edge_case_rows())), edge_case_rows(), 400
    )


def test_default_min_repeat_length_is_400_bytes(spark):
    long, short = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    rows = [
        (1, f"A{long[:400]}B{short[:399]}C"),
        (2, f"DD{short[:399]}E{long[:400]}"),
        (3, "x" * 400),
        (4, "y" * 401),
        (5, "z" * 100_000),
    ]
    actual = {
        row.doc_id: row.spans
        for row in with_repeated_spans(corpus(spark, rows)).collect()
    }
    assert actual == {
        1: [(1, 401)],
        2: [(402, 802)],
        3: [],
        4: [(0, 401)],
        5: [(0, 100_000)],
    }


def test_byte_spans_with_skew_small_blocks_and_two_merge_passes(scattered, monkeypatch):
    for name, value in {
        "BLOCK_BYTES": 9_000,
        "MAX_FAN_IN": 3,
        "MIN_HOT_STRETCHES": 20,
    }.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    passage = generate_text(0, 70)
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {passage[rng.randrange(90) :]} {generate_text(n + 999, 9)}",
        )
        for n in range(600)
    ]
    docs = corpus(scattered, rows)
    assert suffix_dedup._find_hot_cores(docs.select(docs.text.cast("binary")), 380, 20)
    assert_byte_spans_match(docs, rows, 380)


def test_find_hot_cores_scans_corpus_once(spark):
    passage = generate_text(0, 70)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = corpus(
        spark,
        [
            (n, f"{generate_text(n, 9)} {passage} {generate_text(-n, 9)}")
            for n in range(200)
        ],
    )
    texts_df = docs.select(docs.text.cast("binary")).mapInArrow(
        count_rows, "text binary"
    )
    assert suffix_dedup._find_hot_cores(texts_df, 380, 20)
    assert rows_read.value == 200


def test_byte_spans_with_more_tasks_than_session_partitions(spark, monkeypatch):
    monkeypatch.setattr("faunalake.llm.corpus.GROUPS_PER_TASK", 2)
    rows = [
        (n, f"{generate_text(n, 30)} {generate_text(99 + n % 25, 90)}")
        for n in range(40)
    ]
    assert_byte_spans_match(corpus(spark, rows), rows, 400)


def test_cut_repeats_preserves_valid_utf8_and_unaffected_rows(spark):
    rows = [
        (1, "aé0123456789äb"),
        (2, "cĩ0123456789öd"),
        (3, "0123456789 "),
        (4, ""),
        (5, None),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    deduplicated_df = cut_repeats(docs, min_bytes=10)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "ab"), (2, "cd"), (4, ""), (5, None)],
    )


@pytest.mark.parametrize("operator", [with_repeated_spans, cut_repeats])
def test_empty_table(spark, operator):
    assert operator(corpus(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = [text.encode() for text in table["text"]]
    expected = []
    for doc_id, text, spans in zip(
        table["doc_id"], texts, brute_force_spans(texts, 400)
    ):
        offsets = [0, *[offset for span in spans for offset in span], len(text)]
        remaining_text = b"".join(
            text[a:b] for a, b in zip(offsets[::2], offsets[1::2])
        )
        digest = hashlib.sha256(remaining_text).hexdigest()
        expected.append(
            (doc_id, len(text), len(text) - len(remaining_text), len(spans), digest)
        )
    expected = [
        (*row, len(word_spans), sum(end - start for start, end in word_spans))
        for row, word_spans in zip(expected, brute_force_word_spans(table["text"], 51))
    ]
    assert_rows_equal(remove_repeated_passages(spark, sample_dir), expected)


def test_51_repeated_words_are_reported_even_if_too_short_to_remove(spark, tmp_path):
    passage = generate_text(1, 51)
    fifty_words = generate_text(2, 50)
    letters = " ".join("abc" * 17)
    texts = [
        f"one {passage} two",
        passage.replace(" ", "\r\n"),
        f"xa {fifty_words} ax",
        f"ya {fifty_words} ay",
        letters,
        f"{letters} and {passage}",
        None,
    ]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    report = sorted(remove_repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in report] == [0] * len(texts)
    assert [row.n_passages for row in report] == [1, 1, 0, 0, 1, 2, 0]
    assert [row.n_passage_words for row in report] == [51, 51, 0, 0, 51, 102, 0]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(PHRASES, min_size=1, max_size=5).flatmap(
        lambda parts: st.lists(
            st.lists(st.sampled_from(parts), max_size=6).map("".join), max_size=6
        )
    ),
    st.integers(1, 55),
    st.integers(1, 4),
)
def test_word_spans_match_brute_force_for_any_hot_cores(texts, min_words, hot_modulus):
    unit = anchors.WORDS
    hot_cores = frozenset(
        core
        for text in map(unit.read, map(str.encode, texts))
        for length in anchors.core_lengths(min_words)
        for *_, core in anchors.iter_anchored_spans(
            text, 0, len(text), min_words, length
        )
        if core % hot_modulus == 0
    )
    buckets = {}
    masks = [bytearray(len(words(text))) for text in texts]
    for doc_id, text in enumerate(texts):
        batch = pa.record_batch(
            {"id": [doc_id], "digest": [0], "text": [text.encode()]}
        )
        for runs in suffix_dedup._sort_into_runs(
            min_words, 2, hot_cores, [batch], unit
        ):
            for row in runs.to_pylist():
                buckets.setdefault((row["core_bytes"], row["bucket"]), []).append(
                    row["run"]
                )
    for (length, _), runs in buckets.items():
        span_buffer = memoryview(
            b"".join(suffix_dedup._merge_bucket(runs, min_words, length, unit))
        )
        for doc_id, _, start, end in zip(
            *[iter(span_buffer.cast("q") if span_buffer else [])] * 4
        ):
            masks[doc_id][start:end] = b"\1" * (end - start)
    assert list(map(spans_of, masks)) == brute_force_word_spans(texts, min_words)


def test_word_spans_on_edge_cases_with_conflicting_columns(spark):
    assert_word_spans_match(
        with_conflicting_columns(corpus(spark, edge_case_rows())), edge_case_rows(), 51
    )


def test_word_spans_with_skew_small_blocks_and_no_broadcast(scattered, monkeypatch):
    for name, value in {
        "BLOCK_BYTES": 9_000,
        "MAX_FAN_IN": 3,
        "MIN_HOT_STRETCHES": 20,
    }.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    monkeypatch.setattr("faunalake.operators.skew.MAX_BROADCAST_ROWS", 0)
    passage = generate_text(0, 70)
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {passage[rng.randrange(150) :]} {generate_text(n + 999, 9)}",
        )
        for n in range(600)
    ]
    assert_word_spans_match(corpus(scattered, rows), rows, 51)
