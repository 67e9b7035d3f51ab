"""Quality rules: repetition counts, and how far a text's histograms are from those of its language.

Every language gets two reference histograms, counted over all documents labelled with it: shares of
character classes, and shares of its most common words. A text is compared with each reference by
Jensen-Shannon distance (base 2, 0 to 1) and judged by the nearest language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsus.llm.words import SPACE, Words, lower_case, map_batches, mix, per_text, words

COMMON_WORDS = 32
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A text nearer than this to a language, by each histogram, reads like that language.
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.5
#: Below this many words, shares of single words are mostly chance and are not judged.
MIN_WORDS_FOR_COMMON = 100

#: Classes of a character's first byte; continuation bytes have none.
CLASSES = ("lower", "upper", "digit", "space", "newline", "sentence", "symbol", "other letter", "control")
NONE = len(CLASSES)
CLASS = np.full(256, CLASSES.index("symbol"), np.uint8)
CLASS[:32] = CLASS[127] = CLASSES.index("control")
CLASS[97:123], CLASS[65:91], CLASS[48:58] = 0, 1, 2
CLASS[[32, 9]], CLASS[[10, 13]] = CLASSES.index("space"), CLASSES.index("newline")
CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = CLASSES.index("sentence")
CLASS[128:192], CLASS[192:] = NONE, CLASSES.index("other letter")
SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def class_counts(w: Words) -> np.ndarray:
    """Characters of each class, per text."""
    text = np.repeat(np.arange(len(w.ptr) - 1), np.diff(w.texts))
    width = NONE + 1
    return np.bincount(text * width + CLASS[w.data], minlength=(len(w.ptr) - 1) * width).reshape(-1, width)[:, :NONE]


def repeated_lines(w: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, per text."""
    breaks = np.flatnonzero(w.data == 10)
    start = np.union1d(breaks + 1, w.texts[:-1][np.diff(w.texts) > 0])
    start = start[start < len(w.data)]
    if not len(start):
        return np.zeros(len(w.ptr) - 1, np.int64)
    end = np.append(start[1:], len(w.data))
    end -= w.data[end - 1] == 10
    text = np.searchsorted(w.texts, start, "right") - 1
    filled = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    key = w.hasher(start, end) ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(key, return_index=True)
    n = len(w.ptr) - 1
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def repeated_words(w: Words) -> np.ndarray:
    """Words inside three-word windows that occur twice or more in their text, per text."""
    marked = np.zeros(len(w.hash) + 2, bool)
    if len(w.hash) > 2:
        text = w.text
        at = np.flatnonzero(text[2:] == text[:-2])
        h = w.hash
        key = mix(mix(mix(h[at] + text[at].astype(np.uint64)) + h[at + 1]) + h[at + 2])
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = at[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
        for k in range(3):
            marked[again + k] = True
    return per_text(marked[: len(h)] if len(w.hash) else marked[:0], w.ptr)


def count_references(docs: DataFrame) -> DataFrame:
    """(lang, kind, key, n): characters by class and words by hash, over all labelled documents.

    Texts that mostly repeat themselves are no example of a language and are left out. Every word is counted.
    """

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for w in words(batch.column("text"), lower=False):
            of, chars, text = langs[w.first : w.first + len(w.ptr) - 1], class_counts(w), w.text
            sound = 100 * repeated_words(w) <= MAX_REPEATED_PERCENT * np.diff(w.ptr)
            folded = type(w.hasher)(lower_case(w.data))(w.start, w.end)
            for lang in set(of) - {None}:
                mine = (of == lang) & sound
                key, n = np.unique(folded[mine[text]], return_counts=True)
                rows = [np.arange(NONE), key.view(np.int64)], [chars[mine].sum(0), n]
                for kind in (0, 1):
                    k = len(rows[0][kind])
                    yield pa.record_batch([pa.array([lang] * k, pa.string()), pa.array([kind] * k, pa.int32()), pa.array(rows[0][kind], pa.int64()), pa.array(rows[1][kind], pa.int64())], ["lang", "kind", "key", "n"])
                k = int(n.sum())
                yield pa.record_batch([pa.array([lang]), pa.array([2], pa.int32()), pa.array([0], pa.int64()), pa.array([k], pa.int64())], ["lang", "kind", "key", "n"])

    counted = map_batches(docs.select("lang", "text"), count, "lang string, kind int, key long, n long")
    return counted.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))


def references(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character shares [language, class], common words' hashes, and word shares [language, word or rest].

    A few dozen rows a language come to the driver.
    """
    order = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key")
    rows = count_references(docs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON_WORDS).collect()
    langs = sorted({r.lang for r in rows})
    common = np.unique(np.array([r.key for r in rows if r.kind == 1], np.int64).view(np.uint64))
    chars, shares = np.zeros((len(langs), NONE)), np.zeros((len(langs), len(common) + 1))
    for r in rows:
        i = langs.index(r.lang)
        if r.kind == 0:
            chars[i, r.key] = r.n
        elif r.kind == 1:
            shares[i, np.searchsorted(common, np.array([r.key], np.int64).view(np.uint64)[0])] = r.n
        else:
            shares[i, -1] += r.n
    shares[:, -1] -= shares[:, :-1].sum(1)
    some = (chars.sum(1) > 0) & (shares.sum(1) > 0)
    chars, shares = chars[some], shares[some]
    return chars / chars.sum(1, keepdims=True), common, shares / shares.sum(1, keepdims=True)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distances [row of p, row of q] between histograms of shares; a row of zeros is far from all."""

    def entropy(x):
        return -np.sum(x * np.log2(np.where(x > 0, x, 1)), axis=-1)

    out = np.stack([entropy((p + r) / 2) - (entropy(p) + entropy(r)) / 2 for r in q], 1) if len(q) else np.zeros((len(p), 0))
    out[p.sum(1) == 0] = 1
    return np.sqrt(np.clip(out, 0, 1))


def quality_rules(
    docs: DataFrame,
    max_character_distance: float = MAX_CHARACTER_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """Measures, distances and verdict for every document, by `text` and the languages in `lang`.

    Null and empty texts have zero measures and fail. Repeated rows are judged alike; other columns are
    not read. Without any labelled document there is no reference, and the base rules alone decide.
    """
    chars, common, shares = references(docs)

    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_id = batch.column("doc_id")
        for w in words(batch.column("text"), lower=False):
            n = len(w.ptr) - 1
            n_words, classes = np.diff(w.ptr), class_counts(w)
            letters = per_text(((w.data & 0xC0) != 0x80) & ~SPACE[w.data], w.texts)
            symbols = per_text(SYMBOL[w.data], w.texts)
            lines, repeats = repeated_lines(w), repeated_words(w)
            if len(shares):
                folded = type(w.hasher)(lower_case(w.data))(w.start, w.end)
                at = np.minimum(np.searchsorted(common, folded), len(common) - 1)
                at = np.where(common[at] == folded, at, len(common))
                found = np.bincount(w.text * (len(common) + 1) + at, minlength=n * (len(common) + 1)).reshape(n, -1)
                far = jensen_shannon(classes / np.maximum(classes.sum(1, keepdims=True), 1), chars)
                off = jensen_shannon(found / np.maximum(n_words[:, None], 1), shares)
                near = (np.arange(n), np.argmin(far + off, 1))
                far, off = far[near], off[near]
            else:
                far = off = np.zeros(n)
            failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
            kept = ~failed & (far <= max_character_distance) & ((off <= max_word_distance) | (n_words < MIN_WORDS_FOR_COMMON))
            yield pa.record_batch(
                [doc_id.slice(w.first, n), *(pa.array(x, pa.int64()) for x in (n_words, letters, symbols, lines, repeats)), pa.array(far), pa.array(off), pa.array(failed), pa.array(kept)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance", "base_failed", "kept"],
            )

    schema = f"doc_id long, {MEASURES}, character_distance double, word_distance double, base_failed boolean, kept boolean"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), judge, schema)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
