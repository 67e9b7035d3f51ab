"""N-gram language-model scores from a trie in Elias-Fano coding.

Level 1 holds the hash of every word of the training texts, level 2 the words seen after each word.
Both are counted by Spark over all training texts and written to the shared folder. Spark hands these
files to the executors, which turn them once into compact levels that their tasks map into memory: the
successors of all words form one ascending sequence, in which a pair is found by a search relative to its
first word's pointer. Probabilities are smoothed by absolute discounting and quantised to eight bits.
"""

from __future__ import annotations

import fcntl
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.llm.elias_fano import EliasFano
from lapsus.llm.words import Words, fold, map_batches, mix, per_text, words
from lapsus.sources.tables import new_work_dir

#: Stands for the end of a text, which is counted and scored as a word.
END = mix(np.array([1], np.uint64))
DISCOUNT = 0.75
#: Word pairs, repeats included, that one task merges.
PAIRS_PER_TASK = 3_000_000
#: Different pairs that a task counts before it hands them on.
PAIRS_HELD = 2_000_000


def tokens(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, each text followed by END, and where each text's begin."""
    ptr = w.ptr + np.arange(len(w.ptr))
    out = np.full(ptr[-1], END[0])
    out[np.arange(len(w.hash)) + w.text] = w.hash
    return out, ptr


def pack(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending keys as differences and counts, byte by byte of all numbers, so that they compress well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return tuple(np.ascontiguousarray(x.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes() for x in (steps, counts))


def unpack(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = (np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view("<u8")[:, 0] for x in (keys, counts))
    return np.cumsum(steps, dtype=np.uint64), counts.astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


@dataclass
class Trie:
    """The levels in their mapped files, or only the first while the second is being counted."""

    hashes: EliasFano
    counts: np.ndarray
    pairs: EliasFano | None = None
    pointers: np.ndarray | None = None
    scores: np.ndarray | None = None
    backoff: np.ndarray | None = None
    scale: np.ndarray | None = None

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in level 1, or that level's size for an unknown one."""
        unique, back = np.unique(hashes, return_inverse=True)
        at, found = self.hashes.successor(unique)
        return np.where(found, at, len(self.counts))[back]

    def log10_pairs(self, before: np.ndarray, after: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """log10 probability of each word after the one before it, given the log10 probability of its own."""
        n = len(self.counts)
        known = np.flatnonzero((before <= n) & (after < n))
        base, end = (self.pointers[before[known] + k].astype(np.uint64) for k in (0, 1))
        value = base + after[known].astype(np.uint64)
        at, found = self.pairs.successor(value)
        found &= value < end  # a larger number belongs to the next word's successors
        out = alone + np.where(before <= n, self.backoff[np.minimum(before, n)], 0)
        hit = known[found]
        out[hit] = self.scale[0] + self.scale[1] * self.scores[at[found]]
        return out


def word_level(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The arrays of level 1 from sorted word hashes."""
    coded = EliasFano.of(hashes)
    return [coded.low, coded.high, coded.zeros, counts.astype(np.min_scalar_type(counts.max()))]


def pair_level(hashes: np.ndarray, counts: np.ndarray, pairs: Callable[[], Iterator[tuple[np.ndarray, np.ndarray]]]) -> list[np.ndarray]:
    """The arrays of level 2 from sorted word hashes and from pairs: first word * (words + 1) + second.

    A text's start is a first word of its own, after all others. The pairs are read twice, part by part.
    """
    n, total, size = len(hashes), counts.sum(), 0
    seen = np.append(counts, counts[np.searchsorted(hashes, END[0])]).astype(float)  # as many texts start as end
    last, left = np.zeros(n + 1, np.int64), np.ones(n + 1)

    def read() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for keys, often in pairs():
            before = (keys // np.uint64(n + 1)).astype(np.int64)
            yield before, (keys % np.uint64(n + 1)).astype(np.int64), (often - DISCOUNT) / seen[before]

    for before, after, kept in read():
        np.maximum.at(last, before, after + 1)
        np.subtract.at(left, before, kept)
        size += len(before)
    left, pointers = np.clip(left, 1e-6, 1), np.concatenate([[0], np.cumsum(last)])
    low = float(np.log10((1 - DISCOUNT) / seen.max()))
    scores, done = np.empty(size, np.uint8), 0

    def places() -> Iterator[np.ndarray]:
        nonlocal done
        for before, after, kept in read():
            whole = np.log10(kept + left[before] * (counts[after] + 0.5) / (total + 0.5 * (n + 1)))
            scores[done : done + len(before)] = np.clip(np.round((whole - low) / (-low / 255)), 0, 255)
            done += len(before)
            yield (pointers[before] + after).astype(np.uint64)

    coded = EliasFano.of_chunks(places(), size, int(pointers[-1]))
    return [coded.low, coded.high, coded.zeros, pointers, scores, np.log10(left).astype(np.float32), np.array([low, -low / 255])]


def read_words(files: list[str]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.concat_tables([pq.read_table(f) for f in files])
    hashes, counts = table["hash"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def read_pairs(files: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of each part; the files hold the parts in order."""
    for file in sorted(files):
        for row in pq.read_table(file).to_pylist():
            yield unpack(row["keys"], row["counts"])


@dataclass
class Files:
    """Names of the counted levels among the files that Spark has handed to every executor."""

    words: list[str]
    pairs: list[str] | None = None

    def open(self) -> Trie:
        """Map the levels; the first task of an executor that needs one builds its file."""
        root = SparkFiles.getRootDirectory()
        counted, pairs = ([os.path.join(root, f) for f in files or ()] for files in (self.words, self.pairs))
        first = mapped(f"{counted[0]}.levels", lambda: word_level(*read_words(counted)))
        second = mapped(f"{pairs[0]}.levels", lambda: pair_level(*read_words(counted), lambda: read_pairs(pairs))) if pairs else None
        return Trie(EliasFano(*first[:3]), first[3], *((EliasFano(*second[:3]), *second[3:]) if second else ()))


def mapped(path: str, build: Callable[[], list[np.ndarray]]) -> list[np.ndarray]:
    """Arrays mapped from a file, which is built if it isn't there."""
    with open(path + ".lock", "w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not os.path.exists(path):
            with pa.OSFile(path + ".new", "wb") as out:
                for array in build():
                    np.lib.format.write_array(out, array)
            os.replace(path + ".new", path)
    found, at, size = [], 0, os.path.getsize(path)
    with open(path, "rb") as file:
        while at < size:
            file.seek(at)
            version = np.lib.format.read_magic(file)
            shape, fortran, dtype = np.lib.format.read_array_header_1_0(file) if version == (1, 0) else np.lib.format.read_array_header_2_0(file)
            start = file.tell()
            empty = 0 in shape
            found.append(np.zeros(shape, dtype) if empty else np.memmap(path, dtype, "r", start, shape, "F" if fortran else "C"))
            at = start + int(np.prod(shape)) * dtype.itemsize
    return found


def share(table: DataFrame, path: str) -> list[str]:
    """Write a table to the shared folder and have Spark hand its files to every executor."""
    spark = table.sparkSession
    table.write.option("compression", "zstd").parquet(path)
    files = spark.read.schema(table.schema).parquet(path).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return [os.path.basename(f) for f in files]


def count_words(docs: DataFrame) -> DataFrame:
    """(hash, n) of every word and of END."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = [np.unique(tokens(w)[0], return_counts=True) for w in words(batch.column("text"))]
        keys, counts = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["hash", "n"])

    return map_batches(docs.select("text"), count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, files: Files, total: int) -> DataFrame:
    """(part, keys, counts): word pairs and how often they were seen, packed, in ascending parts.

    Parts are cut so that each holds about as many pairs as the others if words followed each other by
    chance; the successors of a very common word are spread over many parts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            if trie is None:
                trie = files.open()
                n, upto = len(trie.counts), np.concatenate([[0], np.cumsum(trie.counts, dtype=float)])
                upto = np.append(upto, upto[-1])
            parts, held = [], 0
            for w in words(batch.column("text")):
                hashes, ptr = tokens(w)
                after = trie.ids(hashes)
                before = np.concatenate([[n], after[:-1]])
                before[ptr[:-1]] = n
                parts.append(np.unique(before.astype(np.uint64) * np.uint64(n + 1) + after.astype(np.uint64), return_counts=True))
                held += len(parts[-1][0])
                if held > PAIRS_HELD or w.first + len(ptr) - 1 == batch.num_rows:
                    yield cut(trie, upto, *summed(*(np.concatenate(x) for x in zip(*parts, strict=True))))
                    parts, held = [], 0

    def cut(trie: Trie, upto: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        n = len(trie.counts)
        before, after = (keys // np.uint64(n + 1)).astype(np.int64), (keys % np.uint64(n + 1)).astype(np.int64)
        starts = np.append(trie.counts, trie.counts[trie.ids(END)[0]])
        part = ((upto[before] + starts[before] * (upto[after] / upto[n])) / PAIRS_PER_TASK).astype(np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        rows = [(int(part[a]), *pack(keys[a:b], counts[a:b])) for a, b in zip(cuts, [*cuts[1:], len(part)], strict=True)]
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["part", "keys", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpack(r["keys"], r["counts"]) for r in table.select(["keys", "counts"]).to_pylist()]
        keys, counts = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        packed = pack(keys, counts)
        return pa.table({"part": table["part"][:1], "keys": pa.array([packed[0]], pa.binary()), "counts": pa.array([packed[1]], pa.binary())})

    schema = "part long, keys binary, counts binary"
    counted = docs.select("text").mapInArrow(count, schema)
    tasks = max(1, total // PAIRS_PER_TASK + 1)
    merged = counted.repartition(tasks, "part").groupBy("part").applyInArrow(merge, schema)
    return merged.repartitionByRange(tasks, "part").sortWithinPartitions("part")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every document of `docs` by a model of the texts of `training`.

    (doc_id, n_tokens, n_known, train_tokens, base_score, score): log10 probabilities by single words, and by
    each word's predecessor. Null texts are empty, and an empty text is its end alone. Repeated rows score
    alike; other columns are not read. Without training texts, every word is unknown.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language_model")
    counted = f"{folder}/words"
    files = Files(share(count_words(training), counted))
    size, total = spark.read.schema("hash long, n long").parquet(counted).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if size:
        files = Files(files.words, share(count_pairs(training, files, total), f"{folder}/pairs"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            trie = trie or (files.open() if size else None)
            for w in words(batch.column("text")):
                hashes, ptr = tokens(w)
                after = trie.ids(hashes) if trie else np.zeros(len(hashes), np.int64)
                seen = np.append(trie.counts, 0)[after] if trie else np.zeros(len(hashes))
                alone = np.log10((seen + 0.5) / (total + 0.5 * (size + 1)))
                before = np.concatenate([[0], after[:-1]])
                before = np.where(before == size, size + 1, before)  # an unknown word tells nothing
                before[ptr[:-1]] = size
                whole = trie.log10_pairs(before, after, alone) if trie else alone
                n = len(ptr) - 1
                columns = [pa.array(np.diff(ptr)), pa.array(per_text(seen > 0, ptr)), pa.array(np.full(n, total, np.int64))]
                sums = [pa.array(np.add.reduceat(x, ptr[:-1])) for x in (alone, whole)]
                yield pa.record_batch([batch.column("doc_id").slice(w.first, n), *columns, *sums], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
