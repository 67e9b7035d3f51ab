"""Phrase mining: the word sequences of each language that are used far more often than their parts suggest.

Phrases grow word by word from the left. One that begins with a prefix p scores at most 1000 * words / f(p),
so prefixes are expanded best bound first, and growth ends for a language once no unexpanded prefix can
reach its last place, ties included. Each pass over the words expands the chosen prefixes of all lengths and
languages at once, and looks up the counts of phrase parts that are needed but lie outside the grown tree.

The texts are read once and kept as 64-bit hashes of their words, which also name the language, with a 0
after every piece. A phrase is the bytes of its words' hashes, so that any part of it is a substring.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsus.llm.words import SpanHasher, distinct, lower_case, mix, text_slices
from lapsus.operators.lineage import checkpointed
from lapsus.sources.tables import new_work_dir, write_snapshot

LEAST_COUNT = 100
TOP = 2000
LONGEST = 5
#: The first pass expands words that occur up to this many times the least count; the next ones widen that by as much.
WIDEN = 16
#: Sets of phrases are sent to the tasks as this many bits, whatever their size. A wrong hit only adds a count.
FILTER_BITS = 24
#: What a phrase is in a set for. One set serves several uses.
MEMBER, FIRST_WORD, PREFIX, LOOKUP = (np.uint64(k * 0xA24BAED4963EE407 % 2**64) for k in range(4))
STEP = np.uint64(0x9E3779B97F4A7C15)
HASH = 8  #: bytes of a word's hash
#: Words handled at once.
SLICE_WORDS = 1 << 21

BREAK, GAP = np.zeros(256, bool), np.zeros(256, bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True  # a phrase doesn't reach across these
GAP[list(b" \t")] = True
GAP |= BREAK


def language_keys(langs: pa.Array) -> np.ndarray:
    """A 64-bit number for each language name."""
    encoded = langs.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in encoded.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[encoded.indices.to_numpy(zero_copy_only=False)]


def text_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For slices of texts (lang, text): first text, bytes, offsets of the texts, and each word's start, end and hash."""
    languages = language_keys(batch["lang"])
    for first, data, texts in text_slices(batch["text"]):
        data = lower_case(data)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~GAP[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[texts] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        language = np.repeat(languages[first : first + len(texts) - 1], np.diff(np.searchsorted(start, texts)))
        yield first, data, texts, start, end, np.maximum(mix(SpanHasher(data)(start, end) ^ language), np.uint64(1))


def word_hashes(texts: DataFrame) -> DataFrame:
    """(lang, words) of texts (lang, text): the hashes of the words in order, and a 0 after each piece."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets, start, _, hashes in text_words(batch):
                pieces = np.concatenate([[0], np.cumsum(BREAK[data])])[start] + np.searchsorted(offsets, start, "right")
                last = np.append(np.diff(pieces) > 0, True)[: len(start)]
                ptr = np.concatenate([[0], np.cumsum(1 + last)])[np.searchsorted(start, offsets)]
                words = np.insert(hashes, np.flatnonzero(last) + 1, 0).astype("<u8")
                column = pa.Array.from_buffers(pa.large_binary(), len(ptr) - 1, [None, pa.py_buffer(HASH * ptr), pa.py_buffer(words)])
                yield pa.record_batch([batch["lang"][first : first + len(ptr) - 1], column.cast(pa.binary())], ["lang", "words"])

    return texts.mapInArrow(run, "lang string, words binary")


def spellings(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """(word, text) of the words of `texts` that are in the set `words`, or look as if they were."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, _, start, end, hashes in text_words(batch):
                at = np.flatnonzero(contains(shared.value, hashes, MEMBER))
                at = at[distinct(hashes[at])[1]]
                found = [data[i:j].tobytes().decode() for i, j in zip(start[at], end[at], strict=True)]
                yield pa.record_batch([pa.array(phrase_bytes(hashes, at, 1), pa.binary()), pa.array(found, pa.string())], ["word", "text"])

    return texts.mapInArrow(run, "word binary, text string").groupBy("word").agg(F.min("text").alias("text"))


def phrase_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each word on; the last `size` - 1 words have none."""
    n = max(len(words) - size + 1, 0)
    keys = words[:n]
    for i in range(1, size):
        keys = mix(keys * STEP + words[i : i + n])
    return keys


def phrase_bytes(words: np.ndarray, at: np.ndarray, size: int) -> list[bytes]:
    joined = np.lib.stride_tricks.sliding_window_view(words, size)[at].astype("<u8").tobytes() if len(at) else b""
    return [joined[i : i + HASH * size] for i in range(0, len(joined), HASH * size)]


def slots(keys: np.ndarray, use: np.uint64) -> np.ndarray:
    return ((keys ^ use) * STEP >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def contains(bits: np.ndarray, keys: np.ndarray, use: np.uint64) -> np.ndarray:
    """Whether each key is in the set for this use, or looks as if it were."""
    slot = slots(keys, use)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & np.uint8(1)).astype(bool)


def key_filter(phrases: DataFrame) -> np.ndarray:
    """The set of the given phrases, for `contains`; its size doesn't depend on their number.

    With a column `lookup`, each one is a LOOKUP where that is true, else a PREFIX, and its first word is a
    FIRST_WORD. Without one, all are a MEMBER.
    """
    uses = "lookup" in phrases.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple, list[bytes]] = {}
            for phrase, lookup in zip(batch["phrase"].to_pylist(), batch["lookup"].to_pylist(), strict=True):
                groups.setdefault((len(phrase) // HASH, lookup), []).append(phrase)
            for (size, lookup), found in groups.items():
                words = np.frombuffer(b"".join(found), "<u8")
                found = slots(phrase_keys(words, size)[::size], (LOOKUP if lookup else PREFIX) if uses else MEMBER)
                yield pa.record_batch([np.unique([found, slots(words[::size], FIRST_WORD)] if uses else found)], ["slot"])

    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    rows = phrases.select("phrase", "lookup" if uses else F.lit(False).alias("lookup")).mapInArrow(run, "slot long")
    rows = rows.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint8)


def word_slices(column: pa.Array) -> Iterator[np.ndarray]:
    """The words of whole texts, with a 0 at both ends, about SLICE_WORDS at a time."""
    parts, size = [np.zeros(1, np.uint64)], 0
    for text in column:
        parts.append(np.frombuffer(text.as_buffer(), "<u8"))
        size += len(parts[-1])
        if size >= SLICE_WORDS:
            yield np.concatenate(parts)
            parts, size = parts[:1], 0
    yield np.concatenate(parts)


def word_counts(hashed: DataFrame) -> DataFrame:
    """(lang, phrase, n) of all single words, and the number of all words of a language under the empty phrase."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            codes = langs.indices.to_numpy(zero_copy_only=False)
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                for words in word_slices(batch["words"].filter(pa.array(codes == code))):
                    words = words[words > 0]
                    numbers, first = distinct(words)
                    n = [*np.bincount(numbers, minlength=len(first)).tolist(), len(words)]
                    yield pa.record_batch([[lang] * len(n), pa.array([*phrase_bytes(words, first, 1), b""], pa.binary()), n], ["lang", "phrase", "n"])

    return hashed.mapInArrow(run, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def grown(hashed: DataFrame, frequent: np.ndarray, wanted: np.ndarray, longest: int) -> DataFrame:
    """(phrase, n, inside): each PREFIX in `wanted` with one more frequent word, and each LOOKUP.

    `inside` tells whether the same word always stands before the phrase, or after it, in its piece.
    """
    shared = hashed.sparkSession.sparkContext.broadcast((frequent, wanted))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, wanted = shared.value
        for batch in batches:
            for words in word_slices(batch["words"]):
                at = np.flatnonzero(contains(wanted, words, FIRST_WORD) & (words > 0))
                keys = words[at]
                for size in range(2, longest + 1):
                    chosen, word = contains(wanted, keys, PREFIX), words[at + size - 1]  # there is always a 0 behind
                    more = contains(frequent, word, MEMBER) & (word > 0)
                    at, chosen, keys = at[more], chosen[more], mix(keys[more] * STEP + word[more])
                    if size < longest:
                        chosen |= contains(wanted, keys, LOOKUP)
                    codes, first = distinct(keys[chosen])
                    begin = at[chosen]

                    def always(near: np.ndarray) -> np.ndarray:
                        differs = np.bincount(codes, near != near[first][codes], len(first)) > 0
                        return np.where(differs, np.uint64(0), near[first]).view(np.int64)

                    n = np.bincount(codes, minlength=len(first))
                    phrases = pa.array(phrase_bytes(words, begin[first], size), pa.binary())
                    yield pa.record_batch([phrases, n, always(words[begin - 1]), always(words[begin + size])], ["phrase", "n", "before", "after"])

    same = [(F.min(c) == F.max(c)) & (F.min(c) != 0) for c in ("before", "after")]
    counts = hashed.select("words").mapInArrow(run, "phrase binary, n long, before long, after long").groupBy("phrase")
    return counts.agg(F.sum("n").alias("n"), (same[0] | same[1]).alias("inside")).withColumn("inside", F.col("inside") & (size_of("phrase") < longest))


def size_of(phrase: str) -> Column:
    """The number of words of a phrase."""
    return (F.octet_length(phrase) / HASH).cast("int")


def exact(c: str) -> Column:
    return F.col(c).cast("decimal(15,0)")


def cut_scores(known: DataFrame) -> DataFrame:
    """Every cut of the known phrases that no longer one replaces: its parts, their counts l and r where known, and its score."""
    end, cut = F.octet_length("phrase"), F.col("cut") * HASH
    cuts = known.where(f"octet_length(phrase) > {HASH} AND NOT inside").select(
        "lang", "phrase", "n", "total", F.explode(F.sequence(F.lit(1), size_of("phrase") - 1)).alias("cut")
    )
    cuts = cuts.withColumn("left_part", F.substring("phrase", F.lit(1), cut)).withColumn("right_part", F.substring("phrase", cut + 1, end))
    for name, count in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(known.select(F.col("phrase").alias(name), F.col("n").alias(count)), name, "left")
    return cuts.withColumns({"over": F.lit(1000).cast("decimal(4,0)") * exact("n") * exact("total"), "under": exact("l") * exact("r")}).select(
        "lang", "phrase", "n", "total", "cut", "left_part", "right_part", "l", "r", F.expr("over div under").alias("score")
    )


def bound(count: str) -> Column:
    """The most that a phrase can score if a part of it occurs `count` times; never too low."""
    return F.ceil(F.col("total") * 1000.0 / F.col(count) * (1 + 1e-9))


def best_phrases(hashed: DataFrame, top: int, least: int, longest: int) -> DataFrame:
    """The phrases of each language whose score is at least that of its `top`-th best: lang, phrase, n, total, l, r, score."""
    words = checkpointed(word_counts(hashed).where((F.col("n") >= least) | (F.octet_length("phrase") == 0)))
    total = words.where("octet_length(phrase) = 0").select("lang", F.col("n").alias("total"))
    words = words.where("octet_length(phrase) > 0").join(total, "lang")
    first = checkpointed(words.select("lang", "total", F.col("phrase").alias("first"), F.col("n").alias("first_n")))
    columns = ["lang", "phrase", "n", "inside", "total", "first_n", "expanded"]
    known = first.withColumns({"phrase": F.col("first"), "n": F.col("first_n"), "inside": F.lit(False), "expanded": F.lit(False)}).select(columns)
    frequent, limit = key_filter(known), least
    while True:
        cuts = checkpointed(cut_scores(known))
        lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
        most, unknown = F.min(F.least(bound("l"), bound("r"))).alias("most"), F.count_if(F.col("score").isNull()).alias("unknown")
        found = cuts.groupBy("lang", "phrase", "n", "total").agg(lowest, most, unknown).select("lang", "phrase", "n", "total", "lowest.*", "most", "unknown")
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        last = found.where("unknown = 0").withColumn("rank", rank).where(F.col("rank") <= top).where(F.col("rank") == top)
        last = checkpointed(last.select("lang", F.col("score").alias("last")))

        needed = found.where("unknown > 0").join(last, "lang", "left").where("last IS NULL OR most >= last")
        parts = F.explode(F.array(F.when(F.col("l").isNull(), F.col("left_part")), F.when(F.col("r").isNull(), F.col("right_part"))))
        lookups = cuts.where("score IS NULL").join(needed.select("phrase"), "phrase", "left_semi").select(parts.alias("phrase"), F.lit(True).alias("lookup"))
        frontier = ~F.col("expanded") & (size_of("phrase") < longest) & (F.col("last").isNull() | (bound("first_n") >= F.col("last")))
        known = known.join(last, "lang", "left").withColumn("frontier", frontier).drop("last")
        limit = max(limit, known.where("frontier").agg(F.min("first_n")).first()[0] or 0) * WIDEN
        chosen = F.col("frontier") & (F.col("first_n") <= limit)
        wanted = key_filter(known.where(chosen).select("phrase", F.lit(False).alias("lookup")).unionByName(lookups.where("phrase IS NOT NULL")))
        if not wanted.any():
            return found.where("unknown = 0").join(last, "lang", "left").where("last IS NULL OR score >= last")
        new = grown(hashed, frequent, wanted, longest).where(F.col("n") >= least)
        new = new.join(known.select("phrase"), "phrase", "left_anti").withColumn("first", F.substring("phrase", 1, HASH))
        new = new.join(first, "first").withColumn("expanded", F.lit(False)).select(columns)
        known = checkpointed(known.withColumn("expanded", F.col("expanded") | chosen).select(columns).unionByName(new))


def mine_phrases(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """The best `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to `longest` words of one piece of a text and occurs a >= `least` times. Cut in two parts
    that occur l and r times, among the n words of its language, it scores floor(1000 * a * n / (l * r)); its
    lowest-scoring cut counts, the first of equals. A phrase that only ever occurs inside the same longer one
    is left out. Ranks go by score, then a, both descending, then the phrase.

    A null text is empty, a null language `und`. Equal rows all count. An empty table gives no phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    hashed = write_snapshot(word_hashes(texts), os.path.join(new_work_dir(docs.sparkSession, "phrases"), "words"))
    best = checkpointed(best_phrases(hashed, top, least, longest).withColumn("id", F.monotonically_increasing_id()))
    places = best.select("id", F.explode(F.sequence(F.lit(0), size_of("phrase") - 1)).alias("place"), "phrase")
    places = checkpointed(places.select("id", "place", F.substring("phrase", F.col("place") * HASH + 1, F.lit(HASH)).alias("word")))
    spelled = places.join(spellings(texts, key_filter(places.select(F.col("word").alias("phrase")))), "word")
    ordered = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    spelled = spelled.groupBy("id").agg(F.array_join(ordered, " ").alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "text")).cast("long")
    ranked = best.join(spelled, "id").withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
