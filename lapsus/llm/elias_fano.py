"""Elias-Fano coding of ascending numbers, with vectorised successor search."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: Position of the k-th zero in a byte [byte, k], and the zeros of each byte.
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1) == 0
ZEROS = _BITS.sum(1).astype(np.uint8)
ZERO_AT = np.argsort(~_BITS, axis=1, kind="stable").astype(np.uint8)


@dataclass
class EliasFano:
    """Ascending numbers as low bytes, and high parts in unary: a one for each number, a zero ends each part.

    `zeros` counts the zeros before every eighth byte of `high`. All arrays may be memory-mapped.
    """

    low: np.ndarray  #: [number, byte], most significant first
    high: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Code ascending uint64 values."""
        return cls.of_chunks([values], len(values), int(values[-1]) if len(values) else 0)

    @classmethod
    def of_chunks(cls, chunks: Iterable[np.ndarray], n: int, last: int) -> EliasFano:
        """Code n ascending uint64 values up to `last` that come in chunks, holding one chunk at a time.

        About two bits of each value, and at most seven unused ones, are overhead.
        """
        width = min(7, -(-(last // max(1, n)).bit_length() // 8))
        low = np.empty((n, width), np.uint8)
        high = np.zeros(-(-(n + (last >> 8 * width) + 65) // 64) * 8, np.uint8)
        done = 0
        for values in chunks:
            low[done : done + len(values)] = values[:, None].astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]
            at = (values >> np.uint64(8 * width)).astype(np.int64) + np.arange(done, done + len(values))
            np.bitwise_or.at(high, at >> 3, (1 << (at & 7)).astype(np.uint8))
            done += len(values)
        counts = ZEROS[high].reshape(-1, 8).sum(1, dtype=np.int64)
        return cls(low, high, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))

    def before(self, part: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part."""
        wanted = np.clip(part - 1, 0, self.zeros[-1] - 1)
        block = np.searchsorted(self.zeros, wanted, "right") - 1
        rest, byte = wanted - self.zeros[block], block * 8
        for _ in range(7):
            here = ZEROS.take(self.high.take(byte, mode="clip"), mode="clip")
            step = rest >= here
            rest, byte = rest - here * step, byte + step
        position = byte * 8 + ZERO_AT[self.high[byte], np.clip(rest, 0, 7)]
        return np.where(part > 0, np.minimum(position - wanted, len(self.low)), 0)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first number not under each value, and whether it equals the value."""
        width = self.low.shape[1]
        part = (values >> np.uint64(8 * width)).astype(np.int64)
        sought = values & np.uint64((1 << 8 * width) - 1)
        first, last = self.before(part), self.before(part + 1)
        end, open_ = last.copy(), np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) >> 1
            under = self.lows(middle) < sought[open_]
            first[open_[under]] = middle[under] + 1
            last[open_[~under]] = middle[~under]
            open_ = open_[first[open_] < last[open_]]
        equal = np.zeros(len(values), bool)
        inside = np.flatnonzero(first < end)
        equal[inside] = self.lows(first[inside]) == sought[inside]
        return first, equal

    def lows(self, index: np.ndarray) -> np.ndarray:
        out = np.zeros(len(index), np.uint64)
        for k in range(self.low.shape[1]):
            out = (out << np.uint64(8)) | self.low[index, k]
        return out
