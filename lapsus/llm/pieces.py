"""SentencePiece encoding and decoding, batched in numpy.

A text is split where no piece can reach across. The distinct parts of half a MB of text then advance
together, byte by byte: hashes of all their substrings are looked up among the sorted hashes of the pieces,
and a Viterbi pass keeps the best-scoring way to each byte. The vocabulary is read, never trained.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.llm.words import SpanHasher, distinct, map_batches, text_slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
SLICE_BYTES = 1 << 19
#: Score of a byte that no piece covers: worse than any piece.
BYTE_SCORE = -100.0
FILTER_BITS = 22
#: Cost of each piece in log frequency, so that fewer and longer pieces are preferred.
PIECE_COST = 5.0
#: Parts whose pieces a task remembers.
REMEMBERED = 400_000


@dataclass
class Vocabulary:
    """Pieces by sorted hash, their bytes by id, and the ids of the 256 single bytes."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray  #: piece lengths in bytes that occur, ascending
    offsets: np.ndarray
    data: np.ndarray
    byte_ids: np.ndarray
    breaks: np.ndarray  #: bytes that are in no longer piece


def load(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    The pieces of a BPE model are ranked, not scored: rank r counts as the frequency 1 / (r + 2) of Zipf's
    law. Their best-scoring pieces are not always those that merging by rank would give.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    if np.all(scores == np.round(scores)):
        scores = -np.log(2 - scores) - PIECE_COST
    texts, byte_ids, usable = [], np.full(256, model.unk_id()), []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([int(piece[3:5], 16)]))
            byte_ids[texts[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(SPACE_MARK, " ").encode())
            usable.append(i)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    data, usable = np.frombuffer(b"".join(texts), np.uint8), np.array(usable)
    lengths = np.diff(offsets)[usable]
    keys = SpanHasher(data)(offsets[usable], offsets[usable + 1])
    order = np.argsort(keys)
    longer = np.concatenate([data[offsets[i] : offsets[i + 1]] for i in usable[lengths > 1]])
    return Vocabulary(keys[order], usable[order], scores[usable][order], np.unique(lengths), offsets, data, byte_ids, ~np.isin(np.arange(256), longer))


def parts(data: np.ndarray, texts: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where the parts begin: at texts, at the last space before a word, and around bytes no piece reaches across."""
    space, alone = data == 32, breaks[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[texts] = True
    begins[1:-1] |= (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
    return np.flatnonzero(begins[:-1])


def segment(v: Vocabulary, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best pieces of every part, and where each part's begin."""
    known = np.zeros(1 << FILTER_BITS, bool)
    shift = np.uint64(64 - FILTER_BITS)
    known[(v.keys >> shift).astype(np.int64)] = True
    at = np.concatenate([[0], np.cumsum(length)])
    joined = data[np.repeat(start - at[:-1], length) + np.arange(at[-1])]
    place = np.arange(at[-1]) - np.repeat(at[:-1], length)
    left = np.repeat(length, length) - place
    hasher, found = SpanHasher(joined), []
    for n in v.lengths:
        begin = np.flatnonzero(left >= n)
        key = hasher(begin, begin + n)
        likely = known.take((key >> shift).astype(np.int64), mode="clip")
        begin, key = begin[likely], key[likely]
        row = np.minimum(np.searchsorted(v.keys, key), len(v.keys) - 1)
        hit = v.keys[row] == key
        found.append((begin[hit], np.full(hit.sum(), n), row[hit]))
    begin, n, row = (np.concatenate(x) for x in zip(*found, strict=True))
    step = (place[begin] + n) * (int(v.lengths[-1]) + 1) + n
    order = np.argsort(step.astype(np.min_scalar_type(int(step.max(initial=0)))), kind="stable")
    begin, n, row, step = begin[order], n[order], row[order], step[order]
    # Node k of part p is at[p] + p + k; node 0 is the part's start.
    part = np.repeat(np.arange(len(length)), length)
    node, score = begin + part[begin], v.scores[row]
    best, back, piece = np.full(at[-1] + len(length), -np.inf), np.ones(at[-1] + len(length), np.int64), np.full(at[-1] + len(length), -1)
    first = at[:-1] + np.arange(len(length))
    best[first] = 0
    longest_first = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[longest_first], -np.arange(int(length.max(initial=0)) + 1), "right")
    cuts = np.append(np.flatnonzero(np.diff(step, prepend=-1)), len(step))
    reached = 0
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        width = int(n[a])
        position = int(step[a]) // (int(v.lengths[-1]) + 1)
        while reached < position:  # a single byte leads to every node
            reached += 1
            to = first[longest_first[: active[reached]]] + reached
            best[to] = best[to - 1] + BYTE_SCORE
        origin = node[a:b]
        value = best[origin] + score[a:b]
        better = value > best[origin + width]
        to = origin[better] + width
        best[to], back[to], piece[to] = value[better], width, row[a:b][better]
    ends, counts, out = first + length, np.zeros(len(length), np.int64), []
    live, cursor = np.arange(len(length)), ends.copy()
    while len(live):
        here = cursor[live]
        ids = np.where(piece[here] >= 0, v.ids[piece[here]], v.byte_ids[joined[here - live - 1]])
        out.append((live, counts[live].copy(), ids))
        counts[live] += 1
        cursor[live] -= back[here]
        live = live[cursor[live] > first[live]]
    ptr = np.concatenate([[0], np.cumsum(counts)])
    result = np.empty(ptr[-1], np.int32)
    for who, k, ids in out:
        result[ptr[who + 1] - 1 - k] = ids
    return result, ptr


@dataclass
class Known:
    """Pieces of the parts that a task has met, by sorted hash of the part."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    start: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    count: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))

    def pieces(self, v: Vocabulary, data: np.ndarray, start: np.ndarray, length: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of each of the distinct parts are in `ids`, and their number."""
        if len(self.keys) > REMEMBERED:
            self.__init__()
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, 0)[at] != keys
        new |= at == len(self.keys)
        if new.any():
            ids, ptr = segment(v, data, start[new], length[new])
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.start = np.concatenate([self.start, ptr[:-1] + len(self.ids)])[order]
            self.count = np.concatenate([self.count, np.diff(ptr)])[order]
            self.keys, self.ids = merged[order], np.concatenate([self.ids, ids])
            at = np.searchsorted(self.keys, keys)
        return self.start[at], self.count[at]


def encode_texts(v: Vocabulary, column: pa.Array, known: Known | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, ids, offsets) slice by slice; every text that isn't empty is led by a space."""
    known = known or Known()
    for first, data, texts in text_slices(column, SLICE_BYTES):
        filled = np.diff(texts) > 0
        data = np.insert(data, texts[:-1][filled], 32)
        texts = texts + np.concatenate([[0], np.cumsum(filled)])
        start = parts(data, texts, v.breaks)
        length = np.diff(np.append(start, len(data)))
        keys = SpanHasher(data)(start, start + length)
        codes, one = distinct(keys)
        begin, count = known.pieces(v, data, start[one], length[one], keys[one])
        n = count[codes]
        ends = np.concatenate([[0], np.cumsum(n)])
        every = known.ids[np.repeat(begin[codes] - ends[:-1], n) + np.arange(ends[-1])]
        yield first, every, ends[np.searchsorted(start, texts)]


def decode_ids(v: Vocabulary, lists: pa.Array) -> pa.Array:
    """Texts of lists of ids; null stays null. Bytes that are not UTF-8 are decoded as replacement characters."""
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    n = np.diff(v.offsets)[ids]
    ends = np.concatenate([[0], np.cumsum(n)])
    data = v.data[np.repeat(v.offsets[ids] - ends[:-1], n) + np.arange(ends[-1])]
    ptr = ends[np.concatenate([[0], np.cumsum(counts)])]
    led = np.flatnonzero((np.diff(ptr) > 0) & (np.append(data, 0)[ptr[:-1]] == 32))
    data, ptr = np.delete(data, ptr[:-1][led]), ptr - np.concatenate([[0], np.cumsum(np.isin(np.arange(len(counts)), led))])
    raw = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ptr.astype(np.int64)), pa.py_buffer(data.tobytes())])
    try:
        texts = raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.large_string())
    return pc.if_else(lists.is_null(), None, texts).cast(pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary, check: bool = False) -> DataFrame:
    """(doc_id, ids) for every document, and on request whether its ids decode to its text.

    Null texts have null ids, and empty ones none. Repeated rows are encoded alike; other columns are not read.
    """

    known = Known()

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        column = batch.column("text")
        for first, ids, ptr in encode_texts(vocabulary, column, known):
            texts = column.slice(first, len(ptr) - 1)
            lists = pa.ListArray.from_arrays(pa.array(ptr, pa.int32()), pa.array(ids), mask=texts.is_null())
            columns = [batch.column("doc_id").slice(first, len(texts)), lists]
            if check:
                columns.append(pc.equal(decode_ids(vocabulary, lists), texts.cast(pa.string())))
            yield pa.record_batch(columns, ["doc_id", "ids", "round_trip"][: len(columns)])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids array<int>" + ", round_trip boolean" * check)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text) of (doc_id, ids)."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            yield pa.record_batch([part.column("doc_id"), decode_ids(vocabulary, part.column("ids"))], ["doc_id", "text"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, text string")


def encoding_report(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The pieces of every document, their number, and whether they decode to its text."""
    vocabulary = load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    found = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary, check=True)
    return found.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_pieces"), "ids", "round_trip")
