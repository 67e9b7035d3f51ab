"""Words of many texts at once, found and hashed on the raw UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space and \\t-\\r. Every word gets a 64-bit hash that depends on
its bytes alone, so hashes agree between tasks. All work is vectorised over slices of a few MB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: A random value per byte; the seed is part of the hash's definition.
VALUES = np.random.Generator(np.random.PCG64(20240115)).integers(1, 2**64, 256, np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64, for i under n."""
    steps = np.full(n, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


#: A power of BASE is the product of one of these and one of BASE ** STEP, so that no table is as long as a text.
STEP = 1 << 14
INVERSE = pow(BASE, -1, 2**64)
LOW, LOW_INVERSE = powers(BASE, STEP), powers(INVERSE, STEP)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + ((data - 65) < 26) * np.uint8(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return (x ^ (x >> np.uint64(29))) * MIX


class SpanHasher:
    """Hashes of any byte spans of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        blocks = len(data) // STEP + 1
        self.inverse = powers(pow(INVERSE, STEP, 2**64), blocks)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for k, power in enumerate(powers(pow(BASE, STEP, 2**64), blocks)):
            part = data[k * STEP : (k + 1) * STEP]
            self.sums[k * STEP + 1 :][: len(part)] = VALUES.take(part, mode="clip") * LOW[: len(part)] * power
        np.cumsum(self.sums, out=self.sums)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * LOW_INVERSE[start & (STEP - 1)] * self.inverse[start // STEP])


@dataclass
class Words:
    """The words of the texts first..first+n-1 of a batch; offsets are bytes in `data`."""

    first: int
    data: np.ndarray
    texts: np.ndarray  #: n + 1 offsets of the texts
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    ptr: np.ndarray  #: n + 1 word positions: text i has the words ptr[i]..ptr[i + 1] - 1
    hasher: SpanHasher

    @property
    def text(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.ptr) - 1), np.diff(self.ptr))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, offsets) of consecutive whole texts, about `size` bytes at a time; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        part = offsets[first : last + 1]
        yield first, data[part[0] : part[-1]], part - part[0]
        first = last


def words(column: pa.Array, lower: bool = True, size: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every text of a string column, slice by slice. `lower` folds A-Z only."""
    for first, data, texts in text_slices(column, size):
        if lower:
            data = lower_case(data)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (data != 32) & ((data - 9) > 4)
        cut = np.zeros(len(data) + 1, bool)
        cut[texts] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        hasher = SpanHasher(data)
        yield Words(first, data, texts, start, end, hasher(start, end), np.searchsorted(start, texts), hasher)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values: the number of each item, and the first item of each number."""
    codes, unique = pd.factorize(hashes)
    first = np.empty(len(unique), int)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, first


def per_text(values: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    """Sums of consecutive values between the positions in `ptr`; 0 where there are none."""
    sums = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[ptr[1:]] - sums[ptr[:-1]]


def map_batches(docs: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply a generator of Arrow batches to each Arrow batch of `docs`."""

    def run(batches):
        for batch in batches:
            yield from function(batch)

    return docs.mapInArrow(run, schema)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from its id alone: crc32 of the id as text, modulo `folds`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
