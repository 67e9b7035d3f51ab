"""Hashed character n-grams of many words at once."""

from __future__ import annotations

import numpy as np

from lapsus.llm.words import SpanHasher, Words

EDGE = 32  #: the byte that stands for both ends of a word


def gram_buckets(w: Words, chosen: np.ndarray, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams (in bytes, word ends included) of the chosen words, and where each word's begin.

    A word of fewer than n - 1 bytes has itself as its only n-gram, so every word has one of each size
    at least. `buckets` is a power of two.
    """
    start, length = w.start[chosen], (w.end - w.start)[chosen]
    room = length + 2
    at = np.zeros(len(room) + 1, int)
    np.cumsum(room, out=at[1:])
    joined = np.full(at[-1], EDGE, np.uint8)
    inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    joined[np.repeat(at[:-1] + 1, length) + inner] = w.data[np.repeat(start, length) + inner]
    hasher = SpanHasher(joined)
    counts = np.stack([np.maximum(room - n + 1, 1) for n in sizes], 1) if len(room) else np.zeros((0, len(sizes)), int)
    ptr = np.zeros(counts.size + 1, int)
    np.cumsum(counts.ravel(), out=ptr[1:])
    out = np.empty(ptr[-1], np.int64)
    shift = np.uint64(64 - int(buckets).bit_length() + 1)
    for k, n in enumerate(sizes):
        c = counts[:, k]
        inner = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
        begin = np.repeat(at[:-1], c) + inner
        end = np.minimum(begin + n, np.repeat(at[1:], c))
        out[np.repeat(ptr[:-1].reshape(-1, len(sizes))[:, k], c) + inner] = hasher(begin, end) >> shift
    return out, ptr[:: len(sizes)]
