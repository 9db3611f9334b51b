"""Running a tokenizer over an Arrow column of texts, in batches of about equal bytes."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faunalake.operators.kernels import register_module_by_value

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 4 * 2**20
_MEMO_BYTES = 24 * 2**20
_CHUNK_BATCH_BYTES = 2**18
_SEGMENTS_PER_LINE = 64
_LINES_PER_CALL = 64
_WORD_GAP = re.compile(r"(?<=\w) (?=\w)")
_SPACE_MARK = "▁"

# The second-to-last bytes of the white space characters beyond ASCII, in UTF-8.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def encoder_factory(
    path: str | None = None,
) -> Callable[[], "SegmentEncoder | ChunkEncoder"]:
    """A function that builds a vocabulary file's encoder inside a task.

    The file, `.json` for tokenizers or `.model` for sentencepiece, travels with the function, so
    executors need no copy. The default is `DEFAULT_VOCABULARY` in the folder `$TOKENIZER_DIR`.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    content = file.read_bytes()
    if file.suffix == ".model":
        return partial(_build_sentencepiece_encoder, content)
    if _has_safe_boundaries(json.loads(content)):
        return lambda: SegmentEncoder(_load_tokenizer(content))
    return lambda: ChunkEncoder(partial(_encode_batch, _load_tokenizer(content)))


class SegmentEncoder:
    """Byte-level BPE over texts cut at safe boundaries: before white space that follows none.

    No token spans such a boundary and neither side's tokens depend on the other. So a batch may
    end in the middle of a long text, and a segment that recurs is encoded once and remembered.
    """

    def __init__(self, tokenizer: Tokenizer, batch_bytes: int = BATCH_BYTES):
        self.tokenizer = tokenizer
        self.batch_bytes = batch_bytes
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each non-null text."""
        lengths = np.zeros(len(texts), np.int64)
        for owners, codes in self._batches(texts):
            np.add.at(lengths, owners, self.known_ids.value_lengths().to_numpy()[codes])
        return lengths

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each non-null text."""
        parts = [[np.empty(0, np.uint32)] for _ in range(len(texts))]
        for owners, codes in self._batches(texts):
            encoded = self.known_ids.take(codes)
            firsts = np.flatnonzero(np.diff(owners, prepend=-1))
            per_text = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[firsts[1:]]
            )
            for owner, ids in zip(owners[firsts], per_text):
                parts[owner].append(ids)
        return [own[-1] if len(own) <= 2 else np.concatenate(own) for own in parts]

    def _batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each segment of a batch, the number of its text and its place in the memo."""
        data, offsets = _strings_to_buffers(texts)
        done = 0
        for low in range(0, len(data), self.batch_bytes):
            high = low + self.batch_bytes
            spaces = np.flatnonzero(data[low + 1 : high + 1] <= 0x20) + low + 1
            is_cut = np.zeros(self.batch_bytes + 1, bool)
            is_cut[spaces[_is_safe_boundary(data, spaces)] - low] = True
            is_cut[offsets[(offsets > low) & (offsets <= high)] - low] = True
            cuts = np.append(done, np.flatnonzero(is_cut) + low)
            if len(cuts) > 1:
                owners = np.searchsorted(offsets, cuts[:-1], side="right") - 1
                yield owners, self._remember(_strings_from_buffers(data, cuts))
                done = cuts[-1]

    def _remember(self, segments: pa.Array) -> np.ndarray:
        if self.known.nbytes > _MEMO_BYTES:
            self._forget()
        n_known = len(self.known)
        coded = pa.concat_arrays([self.known, segments]).dictionary_encode()
        self.known = coded.dictionary
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._encode(self.known[n_known:])]
        )
        return coded.indices.to_numpy()[n_known:]

    def _encode(self, segments: pa.Array) -> pa.Array:
        """Encode segments as a few longer lines, joined only where the seam is safe again."""
        data, offsets = _strings_to_buffers(segments)
        starts_line = ~_is_safe_boundary(data, offsets[:-1])
        starts_line[::_SEGMENTS_PER_LINE] = True
        lines = _strings_from_buffers(
            data, offsets[np.append(starts_line, True)]
        ).to_pylist()
        encoded = chain.from_iterable(
            _encode_batch(self.tokenizer, lines[at : at + _LINES_PER_CALL])
            for at in range(0, len(lines), _LINES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        bounds = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(bounds, ids)

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))


class ChunkEncoder:
    """Any other tokenizer, over chunks of text that fill batches of about equal bytes.

    A long text is cut at a space between two letters or digits, if `is_safe` says of these two that
    the tokens stay the same with the space left out. Without that function no text is cut.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        is_safe: Callable[[str, str], bool] | None = None,
        batch_bytes: int = _CHUNK_BATCH_BYTES,
    ):
        self.encode = encode
        self.is_safe = is_safe
        self.batch_bytes = batch_bytes

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each non-null text."""
        lengths = np.zeros(len(texts), np.int64)
        for owner, ids in self._encoded(texts):
            lengths[owner] += len(ids)
        return lengths

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each non-null text."""
        parts = [[] for _ in range(len(texts))]
        for owner, ids in self._encoded(texts):
            parts[owner].append(np.array(ids, np.uint32))
        return list(map(np.concatenate, parts))

    def chunks(self, text: str) -> Iterator[str]:
        """The parts of a text that are encoded apart: at least one, even if the text is empty."""
        start = at = 0
        while self.is_safe and (
            gap := _WORD_GAP.search(text, max(at, start + self.batch_bytes))
        ):
            at = gap.end()
            if self.is_safe(text[at - 2], text[at]):
                yield text[start : at - 1]
                start = at
        yield text[start:]

    def _encoded(self, texts: pa.Array) -> Iterator[tuple[int, list[int]]]:
        owners, batch, n_bytes = [], [], 0
        for owner, text in enumerate(texts):
            for chunk in self.chunks(text.as_py()):
                owners.append(owner)
                batch.append(chunk)
                if (n_bytes := n_bytes + len(chunk.encode())) >= self.batch_bytes:
                    yield from zip(owners, self.encode(batch))
                    owners, batch, n_bytes = [], [], 0
        if batch:
            yield from zip(owners, self.encode(batch))


def _build_sentencepiece_encoder(content: bytes) -> ChunkEncoder:
    """Such a model marks the start of a text like a space, so a cut can stand in for one.

    That holds if no piece reaches from one word into the next.
    """
    model = SentencePieceProcessor(model_proto=content)

    def is_safe(last: str, first: str) -> bool:
        left, right, both = map(model.normalize, (last, first, f"{last} {first}"))
        at_mark = left[-1:] not in ("", _SPACE_MARK) and right.startswith(_SPACE_MARK)
        return at_mark and left + right == both

    pieces = map(model.id_to_piece, range(len(model)))
    spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
    return ChunkEncoder(
        partial(model.encode, num_threads=1), None if spans_words else is_safe
    )


def _has_safe_boundaries(spec: dict) -> bool:
    """Whether this is plain byte-level BPE, whose tokens spell out exactly the bytes of a text."""
    splitter = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    affixes = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        not spec.get("normalizer")
        and (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(model.get(option) for option in affixes)
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in spec.get("added_tokens", [])
        )
    )


def _is_safe_boundary(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether ASCII white space starts at each position, after what is surely not white space."""
    here, last, second_last = (data.take(at - back, mode="clip") for back in range(3))
    is_space = (here == 0x20) | ((here >= 0x09) & (here <= 0x0D))
    maybe_wide_space = (last >= 0x80) & np.isin(second_last, _WIDE_SPACE_BYTES)
    return is_space & (last > 0x20) & ~maybe_wide_space


def _load_tokenizer(content: bytes) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # A task has one core.
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        found.ids
        for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and where each starts and the last ends."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )


register_module_by_value(__name__)
