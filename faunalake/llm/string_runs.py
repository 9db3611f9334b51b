"""Front-coded runs of sorted strings, merged with an LCP-aware loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). An entry is
`(lcp, string, payload)`, where `lcp` is the length of the longest common prefix (LCP) of the string
and its predecessor.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from faunalake.operators.kernels import register_module_by_value

Entry = tuple[int, bytes, bytes]

_EXHAUSTED = (-1, b"", b"")
_PREFIX_PROBE_BYTES = 16


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming that the first `known` bytes match."""
    limit = min(len(a), len(b))
    for end in (min(known + _PREFIX_PROBE_BYTES, limit), limit):
        if difference := int.from_bytes(a[known:end], "big") ^ int.from_bytes(
            b[known:end], "big"
        ):
            return end - (difference.bit_length() + 7) // 8
        known = end
    return limit


def sort_entries(items: Iterable[tuple[bytes, bytes]]) -> Iterator[Entry]:
    """Sort `(string, payload)` pairs and yield them as entries with LCP lengths."""
    previous = b""
    for string, payload in sorted(items):
        yield common_prefix(previous, string), string, payload
        previous = string


def encode_run(entries: Iterable[Entry]) -> bytes:
    """Serialize and compress sorted entries, storing each string without its common prefix."""
    lengths, parts = [], []
    for lcp, string, payload in entries:
        lengths += lcp, len(string) - lcp, len(payload)
        parts += string[lcp:], payload
    header = np.array([len(lengths), *lengths], "<u4").tobytes()
    return zstandard.compress(b"".join([header, *parts]))


def decode_run(run: bytes) -> Iterator[Entry]:
    """Decompress an encoded run and yield its entries."""
    data = zstandard.decompress(run)
    lengths = np.frombuffer(data, "<u4", int.from_bytes(data[:4], "little"), offset=4)
    offset, string = 4 + lengths.nbytes, b""
    for lcp, suffix_len, payload_len in lengths.reshape(-1, 3).tolist():
        string = string[:lcp] + data[offset : offset + suffix_len]
        offset += suffix_len + payload_len
        yield lcp, string, data[offset - payload_len : offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one sorted stream, with LCP lengths relative to the merged order.

    Each tree node stores the run that lost there, and each run stores the LCP of its head with the
    winning string. Any two heads being compared both lost to the last output, so the one with the
    longer LCP wins without a string comparison. On a tie, the comparison starts at that offset.
    """
    n_runs = len(runs)
    losers = [None] * n_runs
    lcps, strings, payloads = ([default] * n_runs for default in _EXHAUSTED)

    def advance(run: int) -> int | None:
        """Propagate a run's next entry up the tree and return the winning run.

        During initialization, stop at the first empty node and return None.
        """
        lcps[run], strings[run], payloads[run] = next(runs[run], _EXHAUSTED)
        node, winner_lcp = (run + n_runs) // 2, lcps[run]
        while node:
            other_run = losers[node]
            if other_run is None:
                losers[node] = run
                return None
            if lcps[other_run] > winner_lcp:
                losers[node], run, winner_lcp = run, other_run, lcps[other_run]
            elif lcps[other_run] == winner_lcp >= 0:
                lcp = common_prefix(strings[run], strings[other_run], winner_lcp)
                if strings[other_run][lcp : lcp + 1] < strings[run][lcp : lcp + 1]:
                    losers[node], run = run, other_run
                lcps[losers[node]] = lcp
            node //= 2
        return run

    winner = None
    for run in range(n_runs):
        winner = advance(run)
    while winner is not None and lcps[winner] >= 0:
        yield lcps[winner], strings[winner], payloads[winner]
        winner = advance(winner)


register_module_by_value(__name__)
