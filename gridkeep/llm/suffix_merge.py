"""Merging sorted, front-coded runs of byte strings without comparing a known prefix again.

In a front-coded run each string says how many bytes it shares with the one
before, and stores only the rest.  The loser tree keeps, for every waiting
string, how much it shares with the last winner.  Two strings that share
different amounts are in order already; only equal amounts call for a look at
the bytes, and that begins behind the shared part.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

_ENTRY = struct.Struct("<HHI")  # bytes shared with the string before, bytes that follow, bytes of the payload


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:  # the first difference lies in [low, high)
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_coded(entries: Sequence[tuple[bytes, bytes]]) -> bytes:
    """A run of sorted (string, payload) entries; strings have at most 65,535 bytes."""
    out, before = [], b""
    for string, payload in entries:
        same = shared(before, string)
        out += [_ENTRY.pack(same, len(string) - same, len(payload)), string[same:], payload]
        before = string
    return b"".join(out)


def read_run(run: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """(bytes shared with the string before, string, payload) of each entry."""
    at, string = 0, b""
    while at < len(run):
        same, rest, extra = _ENTRY.unpack_from(run, at)
        at += _ENTRY.size
        string = string[:same] + run[at : at + rest]
        yield same, string, run[at + rest : at + rest + extra]
        at += rest + extra


def merge_runs(runs: Iterable[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
    """All entries of the runs in order, each with the bytes that it shares with the one before."""
    readers = [read_run(run) for run in runs]
    width = 1 << max(0, len(readers) - 1).bit_length()
    heads: list[tuple[bytes, bytes] | None] = [None] * width
    known = [0] * width  # bytes that each waiting head shares with the last winner

    def advance(i: int) -> None:
        entry = next(readers[i], None) if i < len(readers) else None
        heads[i], known[i] = (entry[1:], entry[0]) if entry else (None, -1)

    def winner(i: int, j: int) -> tuple[int, int]:
        """The smaller head first; the other one now knows what it shares with it."""
        if known[i] != known[j]:
            return (i, j) if known[i] > known[j] else (j, i)
        if heads[i] is None:
            return i, j
        a, b = heads[i][0], heads[j][0]
        same = shared(a, b, known[i])
        first, second = (i, j) if a[same : same + 1] <= b[same : same + 1] else (j, i)
        known[second] = same
        return first, second

    for i in range(width):
        advance(i)
        known[i] = 0 if heads[i] else -1
    losers, level = [0] * width, list(range(width))
    node = width
    while len(level) > 1:
        node //= 2
        pairs = [winner(level[k], level[k + 1]) for k in range(0, len(level), 2)]
        for k, (_, loser) in enumerate(pairs):
            losers[node + k] = loser
        level = [first for first, _ in pairs]
    best = level[0]
    while heads[best]:
        yield known[best], *heads[best]
        advance(best)
        node, now = (best + width) // 2, best
        while node:
            now, losers[node] = winner(now, losers[node])
            node //= 2
        best = now
