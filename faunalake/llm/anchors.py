"""Minimizer sampling of a small set of suffixes that is sufficient to find all repeated windows.

Every window of `width` bytes or words is anchored at its minimizer, or core: its short substring
with the smallest hash. The choice depends only on the window's content, so identical windows get
the same one. Consecutive windows usually share an anchor and are merged into one span.

A minimizer inside boilerplate can occur in a very large number of contexts, making it a hot key.
Its windows are re-anchored with progressively longer minimizers, up to the whole window.
"""

from collections.abc import Callable, Container, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from faunalake.operators.kernels import register_module_by_value

_MIN_CORE_PERCENT = 8
_NARROWING_FACTOR = 8
_WINDOWS_PER_BATCH = 2**15
_HASH_MULTIPLIER = 0x9E3779B1


class WordIndexedText:
    """Text sliceable by word index. A slice has one space before, between and after its words."""

    def __init__(self, text: bytes):
        self.spaced = b" ".join([b"", *text.split(), b""])
        data = np.frombuffer(self.spaced, np.uint8)
        self.spaces = np.flatnonzero(data == ord(" "))
        byte_pairs = data[:-1].astype(np.uint32) << np.uint32(8) | data[1:]
        self.hashes = np.add.reduceat(
            byte_pairs * byte_pairs, self.spaces[:-1], dtype=np.uint32
        )

    def __len__(self) -> int:
        return len(self.hashes)

    def __getitem__(self, key: slice) -> bytes:
        return self.spaced[self.spaces.item(key.start) : self.spaces.item(key.stop) + 1]


Text = bytes | WordIndexedText


class Unit(NamedTuple):
    """The unit of positions and lengths. `length` measures a slice, or its prefix or suffix."""

    read: Callable[[bytes], Text]
    length: Callable[[bytes], int]
    usual_bytes: int


BYTES = Unit(bytes, len, 1)
WORDS = Unit(WordIndexedText, lambda part: part.count(b" ", 1), 6)


def core_lengths(width: int) -> list[int]:
    """Return the minimizer length per level. Each level has 8x fewer candidates per window."""
    candidate_counts = [width - max(1, width * _MIN_CORE_PERCENT // 100) + 1]
    while candidate_counts[-1] > 1:
        candidate_counts.append(-(-candidate_counts[-1] // _NARROWING_FACTOR))
    return [width - n + 1 for n in candidate_counts]


def iter_anchored_spans(
    text: Text, start: int, end: int, width: int, minimizer_length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield `start, anchor, end` and the minimizer hash for each span of `text[start:end]`."""
    symbols = (
        np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text.hashes
    )[:end]
    for offset in range(start, len(symbols) - width + 1, _WINDOWS_PER_BATCH):
        anchors = _find_minimizers(
            symbols[offset : offset + _WINDOWS_PER_BATCH + width - 1],
            width,
            minimizer_length,
        )
        boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
        for run_start, run_end in zip([0, *boundaries], [*boundaries, len(anchors)]):
            anchor = offset + anchors.item(run_start)
            minimizer_hash = digest(text[anchor : anchor + minimizer_length])
            yield offset + run_start, anchor, offset + run_end - 1 + width, minimizer_hash


def iter_anchored_spans_at_level(
    text: Text, width: int, levels: Sequence[int], hot_keys: Container[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield spans at the last of `levels` for windows with a hot key at every previous level."""
    *previous_levels, minimizer_length = levels
    if not previous_levels:
        yield from iter_anchored_spans(text, 0, len(text), width, minimizer_length)
        return
    for start, _, end, minimizer_hash in iter_anchored_spans_at_level(
        text, width, previous_levels, hot_keys
    ):
        if minimizer_hash in hot_keys:
            yield from iter_anchored_spans(text, start, end, width, minimizer_length)


def digest(data: bytes) -> int:
    """Return a 63-bit hash that is stable across processes."""
    return xxhash.xxh3_64_intdigest(data) >> 1


def _find_minimizers(data: np.ndarray, width: int, minimizer_length: int) -> np.ndarray:
    """Return the position of each window's minimizer, taking the leftmost on ties."""
    hashes = data.astype(np.uint32) + np.uint32(1)
    for i, step in enumerate(_doubling_steps(minimizer_length)):
        hashes = (
            hashes[:-step] * np.uint32(pow(_HASH_MULTIPLIER, 2**i, 2**32))
            + hashes[step:]
        )
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(_HASH_MULTIPLIER)
    sort_keys = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(width - minimizer_length + 1):
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
    return sort_keys.astype(np.uint32)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from one element to `width` by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


register_module_by_value(__name__)
