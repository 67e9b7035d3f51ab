"""Token ids of a corpus as compact files that can be decoded in parallel.

A folder of token files holds `blocks` and `frequencies`, both Parquet, so that any storage that Spark
writes to will do. A block is some whole documents' ids, entropy-coded on its own with the frequencies of
the whole corpus. Beside its bytes it keeps its checksum, and the number of ids before it in its shard, so
that a reader can begin at any block. Shards, and blocks and documents within them, ascend by doc_id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from lapsus.llm.range_coder import Frequencies, decode, encode
from lapsus.llm.words import SPACE, SpanHasher, distinct, lower_case, per_text, text_slices
from lapsus.sources.tables import new_work_dir, write_snapshot

TOKENIZER_FILE = "word_bpe_49k.json"
#: Enough for the ids of that tokenizer, which has fewer than 2 ** 16.
SHORT_IDS = "<u2"
#: The id that ends a document.
END_ID = 2
#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 19
#: Parts of words whose ids a worker remembers.
REMEMBERED = 2_000_000
SLICE_BYTES = 4 << 20
#: A character that is a token of its own between spaces; it tells where the ids of a part end.
MARK = "\x01"

#: What the last token of every letter run, digit or run of other characters ends with.
LAST = "</w>"

#: A digit is tokenized alone, and no token reaches from a letter to one of these marks or back. The apostrophe and the characters of special tokens are left out.
LETTER, DIGIT, PUNCTUATION = np.zeros((3, 256), bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
DIGIT[48:58] = True
PUNCTUATION[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True
#: Each byte's kind: 0 for others, 1 to 3 for the above; and whether a word is cut between two kinds, at 4 * first + second.
KIND = (LETTER + 2 * DIGIT + 3 * PUNCTUATION).astype(np.uint8)
CUT = np.zeros(16, bool)
CUT[[4 * 1 + 2, 4 * 1 + 3, 4 * 2 + 1, 4 * 2 + 2, 4 * 2 + 3, 4 * 3 + 1, 4 * 3 + 2]] = True


def parts(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of words begin and end: words are cut between ASCII letters and punctuation, and on both sides of a digit."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    kind = KIND[data]
    cut[1:-1] = CUT[kind[:-1] * np.uint8(4) + kind[1:]]
    cut[texts] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


class WordTokenizer:
    """Token ids of texts, for a tokenizer that ignores case and for which white space only ends words.

    Each distinct part of a word is tokenized once while it is remembered.
    """

    def __init__(self, description: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(description)
        self.plain = Tokenizer.from_str(description)  # lower-case letters need no normalization, and a run of them is never split
        self.plain.normalizer, self.plain.pre_tokenizer = None, WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(LAST)]] = True
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.keys, self.start, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        marked = [MARK in text for text in texts]
        joined = [" ".join(f"{'' if odd else text} {MARK}" for text, odd in zip(texts[i : i + 500], marked[i : i + 500], strict=True)) for i in range(0, len(texts), 500)]
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        ends = np.flatnonzero(ids == self.mark)
        size, ids = np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)
        for i in np.flatnonzero(marked):
            own = self.tokenizer.encode(texts[i], add_special_tokens=False).ids
            ids, size[i] = np.insert(ids, size[:i].sum(), own), len(own)
        return ids, size

    def encode_letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As `encode`, for texts of one or more ASCII letters each, lower-case or not."""
        joined = [" ".join(texts[i : i + 1000]).lower() for i in range(0, len(texts), 1000)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in self.plain.encode_batch_fast(joined, add_special_tokens=False))])
        return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)

    def remember(self, keys: np.ndarray, texts: list[str]) -> None:
        letters = np.array([text.isascii() and text.isalpha() for text in texts], bool)
        found = [code([text for text, wanted in zip(texts, chosen, strict=True) if wanted]) for code, chosen in ((self.encode_letters, letters), (self.encode, ~letters))]
        keys = np.concatenate([keys[letters], keys[~letters]])
        ids, size = (np.concatenate(x) for x in zip(*found, strict=True))
        start = np.cumsum(size) - size + len(self.ids)
        keys, order = np.unique(np.concatenate([self.keys, keys]), return_index=True)
        self.start, self.size = np.concatenate([self.start, start])[order], np.concatenate([self.size, size])[order]
        self.keys, self.ids = keys, np.concatenate([self.ids, ids])

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, ids, ids of each text) of consecutive texts; null is empty."""
        for first_text, data, texts in text_slices(column, SLICE_BYTES):
            # Letters before a byte of a longer character keep their case: the two may be one accented letter.
            data = np.where(np.append(data[1:], 0) < 128, lower_case(data), data) if b"<|" not in data.tobytes() else data
            start, end = parts(data, texts)
            hashes = SpanHasher(data)(start, end)
            codes, first = distinct(hashes)
            keys = hashes[first]
            if len(self.keys) > REMEMBERED:
                self.forget()
            at = np.searchsorted(self.keys, keys)
            new = first[np.append(self.keys, 0)[at] != keys] if len(self.keys) else first
            self.remember(hashes[new], [data[i:j].tobytes().decode() for i, j in zip(start[new], end[new], strict=True)])
            row = np.searchsorted(self.keys, keys)[codes]
            n = self.size[row]
            ids = self.ids[np.repeat(self.start[row] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            yield first_text, ids, per_text(n, np.searchsorted(start, texts))


@cache
def word_tokenizer(description: str) -> WordTokenizer:
    """A tokenizer that a worker keeps for its next tasks."""
    return WordTokenizer(description)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, id_type: str = "<u4") -> DataFrame:
    """(doc_id, ids): every text's token ids and `end_id`, as numbers of `id_type`. A null text has only the end."""
    id_bytes = np.dtype(id_type).itemsize
    with open(tokenizer_file, encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(description.value)
        for batch in batches:
            for first, ids, n in tokenizer(batch["text"]):
                ends = np.concatenate([[0], np.cumsum(n)])
                data = np.insert(ids, ends[1:], end_id).astype(id_type)
                offsets = (id_bytes * (ends + np.arange(len(ends)))).astype(np.int64)
                column = pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.record_batch([batch["doc_id"][first : first + len(n)], column.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def id_counts(tokens: DataFrame, id_type: str = "<u4") -> DataFrame:
    """(id, n): how often each id occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts = np.bincount(np.frombuffer(ids.as_buffer(), id_type), minlength=len(total))
                counts[: len(total)] += total
                total = counts
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def frequency_table(counts: DataFrame) -> Frequencies:
    """The coder's table from (id, n); it has a row per id of the vocabulary at most."""
    rows = counts.toPandas()
    table = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    table[rows["id"].to_numpy(np.int64)] = rows["n"]
    return Frequencies.of(table)


def write_tokens(tokens: DataFrame, path: str, id_type: str = "<u4") -> None:
    """Write (doc_id, ids), with ids of `id_type`, as token files to the new folder `path`. A null doc_id comes first; equal ones are all kept."""
    spark = tokens.sparkSession
    table = spark.sparkContext.broadcast(frequency_table(write_snapshot(id_counts(tokens, id_type), os.path.join(path, "frequencies"))))
    key_type = tokens.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, doc_ids, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            data = encode(np.concatenate(parts), table.value)
            names = ["shard", "start", "n_ids", "doc_ids", "lengths", "crc32", "data"]
            lengths = [len(p) for p in parts]
            return pa.record_batch(
                [[shard], [start], [size], pa.array([doc_ids], pa.list_(id_column.type)), [lengths], [zlib.crc32(data)], [data]], names
            )

        for batch in batches:
            id_column = batch["doc_id"]
            for doc_id, ids in zip(id_column.to_pylist(), batch["ids"], strict=True):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids.as_buffer(), id_type))
                size += len(parts[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, parts, size = start + size, [], [], 0
        if parts:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    schema = f"shard long, start long, n_ids long, doc_ids array<{key_type}>, lengths array<long>, crc32 long, data binary"
    ordered.mapInArrow(run, schema).write.parquet(os.path.join(path, "blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) from token files; start is the number of ids of all documents before.

    Every block is decoded on its own, and one whose bytes have changed stops the job.
    """
    table = spark.sparkContext.broadcast(frequency_table(spark.read.parquet(os.path.join(path, "frequencies"))))
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("before"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (start, n_ids, crc32) in enumerate(zip(*(batch[c].to_pylist() for c in ("start", "n_ids", "crc32")), strict=True)):
                data = batch["data"][i].as_buffer()
                if zlib.crc32(data) != crc32:
                    raise ValueError(f"the block of ids from {start} on is damaged")
                ids = decode(data, n_ids, table.value).astype("<u4").tobytes()
                ends = np.cumsum(batch["lengths"][i].values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                each = [ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)]
                yield pa.record_batch([batch["doc_ids"][i].values, pa.array(starts + start), pa.array(each, pa.binary())], ["doc_id", "start", "ids"])

    key_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.select("start", "n_ids", "doc_ids", "lengths", "crc32", "data").mapInArrow(run, f"doc_id {key_type}, start long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and tell from these where each one begins, its length and its ids' checksum."""
    docs, work = spark.read.parquet(f"{data_dir}/documents.parquet"), new_work_dir(spark, "token_files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokens = write_snapshot(tokenize(docs, tokenizer_file, id_type=SHORT_IDS), os.path.join(work, "tokens"))
    write_tokens(tokens, os.path.join(work, "files"), SHORT_IDS)
    read = read_tokens(spark, os.path.join(work, "files"))
    n_tokens = F.octet_length("ids").cast("long") / 4
    return read.select("doc_id", "start", n_tokens.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
