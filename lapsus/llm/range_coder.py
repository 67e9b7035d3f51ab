"""A range asymmetric numeral coder: symbols cost about as many bits as their frequency is worth.

Many states take the symbols of a block in turn and advance together in numpy. They share one stream
of 32-bit words, which the decoder reads in the order in which the states run low.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The frequencies of all symbols sum to 2 ** BITS.
BITS = 20
#: A block has a state for this many symbols, so that states stay a small part of it, and at most `LANES`.
SYMBOLS_PER_LANE, LANES = 256, 2048
#: A state is at least this, and under 2 ** 32 times as much.
LOW = np.uint64(1 << 31)
WORD, SHIFT = np.uint64(32), np.uint64(BITS)
#: A state of this times the symbol's frequency, or more, first gives a word away.
ROOM = np.uint64(31 - BITS + 32)


@dataclass
class Frequencies:
    """The table that coder and decoder share: by symbol, its frequency and the sum of those before it."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray  #: the symbol of each of the 2 ** BITS slots

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        """From the count of each symbol. One that occurs gets 1 at least, however rare it is."""
        occurs, upto = counts > 0, np.cumsum(counts, dtype=float)
        total, spare = max(float(upto[-1]), 1.0), (1 << BITS) - int(occurs.sum())
        if spare < 0:
            raise ValueError(f"more than {1 << BITS} symbols")
        ends = np.floor(upto / total * spare).astype(np.int64) + np.cumsum(occurs)
        frequency = np.diff(ends, prepend=0)
        return cls(frequency.astype(np.uint64), (ends - frequency).astype(np.uint64), np.repeat(np.arange(len(counts), dtype=np.uint32), frequency))


def lanes(n: int) -> int:
    """The number of states for a block of n symbols."""
    return min(n // SYMBOLS_PER_LANE + 1, LANES)


def encode(symbols: np.ndarray, table: Frequencies) -> bytes:
    """The final states, then the words."""
    frequency, start = table.frequency[symbols], table.start[symbols]
    width = lanes(len(symbols))
    state, words = np.full(width, LOW), []
    for at in range((len(symbols) - 1) // width * width, -1, -width):
        f = frequency[at : at + width]
        x = state[: len(f)]
        full = x >= f << ROOM
        words.append(x[full].astype(np.uint32))
        quotient, rest = np.divmod(np.where(full, x >> WORD, x), f)
        state[: len(f)] = (quotient << SHIFT) + rest + start[at : at + width]
    return state.astype("<u8").tobytes() + np.concatenate([np.zeros(0, np.uint32), *words[::-1]]).astype("<u4").tobytes()


def decode(data: bytes, n: int, table: Frequencies) -> np.ndarray:
    """The `n` symbols that `encode` was given."""
    width = lanes(n)
    state = np.frombuffer(data, "<u8", width).astype(np.uint64)
    words, read = np.frombuffer(data, "<u4", offset=8 * width).astype(np.uint64), 0
    symbols = np.empty(n, np.uint32)
    for at in range(0, n, width):
        part = symbols[at : at + width]
        x = state[: len(part)]
        slot = x & np.uint64((1 << BITS) - 1)
        part[:] = table.symbol[slot]
        x = table.frequency[part] * (x >> SHIFT) + slot - table.start[part]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << WORD | words[read : read + len(low)]
        state[: len(part)], read = x, read + len(low)
    return symbols
