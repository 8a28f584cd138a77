"""Polynomial hashes of byte strings, and a suffix mergesort that compares by them.

Everything works on whole numpy arrays of positions.  Two suffixes are compared
in a logarithmic number of steps: a binary search over equal prefix hashes
finds how far they agree, and the next byte decides.
"""

from __future__ import annotations

from functools import cache

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of 64-bit numbers whose order tells nothing about theirs."""
    x = (x ^ (x >> U(29))) * U(0xBF58476D1CE4E5B9)
    return x ^ (x >> U(32))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2**64."""
    out = []
    for factor in (BASE, _INVERSE):
        powers = np.full(n, factor, U)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class Hashes:
    """Prefix hashes of a byte string: the hash of any substring takes a subtraction and a product."""

    def __init__(self, data: bytes) -> None:
        self.data = np.frombuffer(data, np.uint8)
        n = len(self.data)
        powers, self.inverse = _powers(1 << max(16, n.bit_length()))
        codes = scrambled(np.arange(1, 257, dtype=U) * U(BASE))
        self.prefix = np.zeros(n + 1, U)
        np.cumsum(codes[self.data] * powers[:n], out=self.prefix[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes the suffixes at `a` and `b` have in common, up to `most`."""
        low = np.where(self.of(a, most) == self.of(b, most), most, 0)
        high = np.where(low == most, most, most - 1)
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def less(self, a: np.ndarray, b: np.ndarray, most: int, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffix at `a` comes before that at `b`, judged by their first `most` bytes."""
        common = self.common(a, b, most)
        equal, next_ = common == most, np.minimum(common, most - 1)
        return np.where(equal, or_equal, self.data[a + next_] < self.data[b + next_])

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether `length` bytes are equal: by hash, then byte for byte, so colliding hashes do no harm."""
        same = self.of(a, length) == self.of(b, length)
        at = np.flatnonzero(same)
        words = np.lib.stride_tricks.as_strided(self.data, (max(len(self.data) - 7, 0), 8), (1, 1), writeable=False)
        for offset in (*range(0, length - 7, 8), length - 8):
            at = at[(words[a[at] + offset] == words[b[at] + offset]).all(axis=1)]
        out = np.zeros(len(a), bool)
        out[at] = True
        return out


def suffix_order(hashes: Hashes, starts: np.ndarray, segment: np.ndarray, most: int) -> np.ndarray:
    """The order of `starts` by segment and, within a segment, by the suffixes' first `most` bytes.

    A bottom-up mergesort that merges all pairs of runs of one length at once:
    an element's new place is its place in its own run plus the number of
    elements before it in the other run, found by binary search.
    """
    order = np.argsort(segment, kind="stable")
    grouped = segment[order]
    first = np.concatenate(([True], grouped[1:] != grouped[:-1])) if len(order) else np.zeros(0, bool)
    heads = np.flatnonzero(first)
    begin = heads[np.cumsum(first) - 1] if len(order) else heads
    end = np.append(heads[1:], len(order))[np.cumsum(first) - 1] if len(order) else heads
    place, width = np.arange(len(order)) - begin, 1
    while (active := np.flatnonzero(end - begin > width)).size:
        run = place[active] // width
        other = begin[active] + np.where(run % 2, run - 1, run + 1) * width
        low, high = np.minimum(other, end[active]), np.minimum(other + width, end[active])
        from_, ties = low.copy(), run % 2 == 1  # equal suffixes keep their order
        own = starts[order[active]]
        while (searching := np.flatnonzero(low < high)).size:
            middle = (low[searching] + high[searching]) // 2
            before = hashes.less(starts[order[middle]], own[searching], most, ties[searching])
            low[searching] = np.where(before, middle + 1, low[searching])
            high[searching] = np.where(before, high[searching], middle)
        new = begin[active] + (run - run % 2) * width + place[active] % width + low - from_
        order[new] = order[active]
        width *= 2
    return order
