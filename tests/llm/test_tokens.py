"""Test token counting and sequence packing against reference tokenizers run on unchunked text."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, desc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faunalake.llm import encoders
from faunalake.llm.packing import assemble_sequences, harmonic_pack, pack_documents
from faunalake.llm.token_counts import count_tokens, token_count
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_rows, assert_rows_equal, get_physical_plan

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(FOLDER / encoders.DEFAULT_VOCABULARY))
ENCODER = encoders.encoder_factory()()
SENTENCEPIECE_PROCESSOR = SentencePieceProcessor(
    model_file=str(FOLDER / "piece_bpe_32k.model")
)
SENTENCEPIECE_ENCODER = encoders.encoder_factory(str(FOLDER / "piece_bpe_32k.model"))()
SPACES = " \n\t\r\x0b\x1c\0\x85\xa0 ᠎   　"
FRAGMENTS = [*SPACES, *"'a7.é語😀", "  ", "'s", " the"]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def sample(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return {
        doc_id: (text, ids_of(text))
        for doc_id, text in zip(table["doc_id"], table["text"])
    }


def assert_valid_packing(pieces, capacity) -> int:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.length > 0 and piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        if size_class := sequence[0].size_class:
            assert [capacity // piece.length for piece in sequence] == [
                size_class
            ] * size_class
    return len(sequences)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        max_size=5,
    ),
    st.integers(1, 50),
)
def test_chunking_at_safe_boundaries_preserves_tokens(texts, batch_bytes):
    ENCODER.batch_bytes = batch_bytes
    column = pa.array(["sliced off", *texts])[1:]
    assert [ids.tolist() for ids in ENCODER.ids(column)] == list(map(ids_of, texts))
    assert ENCODER.lengths(column).tolist() == [len(ids_of(text)) for text in texts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "▁", "<s>", "a 語"])).map("".join),
        max_size=5,
    ),
    st.integers(1, 20),
)
def test_chunking_at_word_boundaries_preserves_sentencepiece_tokens(texts, batch_bytes):
    SENTENCEPIECE_ENCODER.batch_bytes = batch_bytes
    column = pa.array(texts, pa.string())
    expected = list(map(SENTENCEPIECE_PROCESSOR.encode, texts))
    assert [ids.tolist() for ids in SENTENCEPIECE_ENCODER.ids(column)] == expected
    assert SENTENCEPIECE_ENCODER.lengths(column).tolist() == list(map(len, expected))


def test_sentencepiece_encodes_long_text_in_chunks():
    SENTENCEPIECE_ENCODER.batch_bytes, text = 1_000, generate_text(0, 5_000)
    assert max(map(len, SENTENCEPIECE_ENCODER.chunks(text))) < 1_010
    assert SENTENCEPIECE_ENCODER.ids(pa.array([text]))[
        0
    ].tolist() == SENTENCEPIECE_PROCESSOR.encode(text)


def test_encoder_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(encoders, "_MEMO_BYTES", 500)
    encoder = encoders.SegmentEncoder(TOKENIZER, batch_bytes=200)
    text = generate_text(0, 2_000)
    assert encoder.ids(pa.array([text]))[0].tolist() == ids_of(text)
    assert len(encoder.known) < 100


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_on_edge_cases(spark, name):
    path = str(FOLDER / name)
    texts = [text or "" for _, text in edge_case_rows()]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    counts_df = with_conflicting_columns(corpus(spark, edge_case_rows())).select(
        "doc_id", token_count("text", path)
    )
    assert_rows_equal(
        counts_df, [(row[0], len(ids)) for row, ids in zip(edge_case_rows(), encoded)]
    )


def test_token_counts_on_sample_data(spark, sample_dir, sample):
    sizes = [
        (doc_id, len(text.encode()), len(ids)) for doc_id, (text, ids) in sample.items()
    ]
    expected = [(*row, row[2] > 512) for row in sizes]
    assert_rows_equal(count_tokens(spark, sample_dir), expected)


@pytest.mark.parametrize("capacity, max_slack", [(1024, 32), (1024, 1024), (50, 0)])
def test_each_token_is_packed_exactly_once_on_edge_cases(spark, capacity, max_slack):
    docs = with_conflicting_columns(corpus(spark, edge_case_rows()))
    pieces = harmonic_pack(docs, capacity=capacity, max_slack=max_slack).collect()
    assert_valid_packing(pieces, capacity)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    tokenized_docs = [(doc_id, [*ids_of(text), 0]) for doc_id, text in edge_case_rows()]
    assert packed_tokens == Counter(
        (k, len(ids), *entry) for k, ids in tokenized_docs for entry in enumerate(ids)
    )
    if max_slack == capacity:
        assert all(piece.start % capacity == 0 for piece in pieces)


def test_sequences_contain_ordered_pieces_followed_by_padding(spark):
    pieces_df = harmonic_pack(corpus(spark, edge_case_rows()), capacity=256)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 256, 70_000).collect()
    }
    expected = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        expected[piece.sequence_id].append(piece)
    assert sequences.keys() == expected.keys()
    for sequence_id, sequence_pieces in expected.items():
        _, padded_ids, doc_ids, lengths = sequences[sequence_id]
        ids = np.frombuffer(
            b"".join(piece.ids for piece in sequence_pieces), "<u4"
        ).tolist()
        assert np.frombuffer(padded_ids, "<u4").tolist() == ids + [70_000] * (
            256 - len(ids)
        )
        assert list(zip(doc_ids, lengths)) == [
            (piece.doc_id, piece.length) for piece in sequence_pieces
        ]


def test_sample_data_is_packed_with_low_padding_overhead(spark, sample_dir, sample):
    pieces = pack_documents(spark, sample_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.array([*sample[piece.doc_id][1], 0], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start :][: piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(ids) + 1 for doc_id, (_, ids) in sample.items()
    }
    assert packed_counts.total() / (1024 * assert_valid_packing(pieces, 1024)) > 0.97


def test_packing_ignores_row_order_within_partition_and_avoids_shuffle(spark):
    docs = corpus(spark, [(n, generate_text(n, n)) for n in range(200)], partitions=1)
    sort_orders = asc("doc_id"), desc("doc_id")
    packed_dfs = [
        harmonic_pack(docs.sortWithinPartitions(order)) for order in sort_orders
    ]
    assert to_sorted_rows(packed_dfs[0]) == to_sorted_rows(packed_dfs[1])
    assert "Exchange" not in get_physical_plan(
        harmonic_pack(spark.sql("SELECT 1 AS doc_id, 'a' AS text"))
    )


def test_empty_table(spark):
    assert harmonic_pack(corpus(spark, [])).collect() == []
    assert assemble_sequences(harmonic_pack(corpus(spark, []))).collect() == []
    assert corpus(spark, []).select(token_count("text")).collect() == []
