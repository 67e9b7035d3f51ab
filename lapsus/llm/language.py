"""Language identification of mixed texts.

The script of a word's letters narrows its candidate languages, hashed character n-grams score the word
for each, and a Viterbi pass with a penalty for switching labels spans of one language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsus.llm.grams import gram_buckets
from lapsus.llm.words import Words, distinct, fold, map_batches, words

UNDETERMINED = "und"
#: Documents per language that the n-gram model is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 500
BUCKETS = 1 << 16
SIZES = (1, 2, 3, 4)
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that this share of its training words is written in.
SCRIPT_SHARE = 0.01
#: Scores held at a time before their spans are labelled.
HELD = 8_000_000

#: First and last code point of each script's letters.
SCRIPTS = {
    "latin": [(0x41, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F)],
    "indic": [(0x900, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
#: Scripts above that letters outside these ranges are named after.
NAMED = {"cjk": "han", "hiragana": "kana", "katakana": "kana"}


def letter_scripts() -> np.ndarray:
    """Script number (from 1) of each code point; 0 for none.

    Letters outside the ranges of SCRIPTS belong to the script that their Unicode name begins with, and
    variants such as wide or ligated letters to that of the plain letter.
    """
    out = np.zeros(0x40000, np.uint16)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            out[first & ~63 : (last | 63) + 1] = number
    numbers = {name: number for number, name in enumerate(SCRIPTS, 1)}
    for code in (np.flatnonzero(out[0x100:] == 0) + 0x100).tolist():
        if unicodedata.category(chr(code)) in ("Lu", "Ll", "Lt", "Lo"):
            plain = unicodedata.normalize("NFKC", chr(code))[0]
            name = unicodedata.name(plain, "").split(" ")[0].lower()
            if name:
                out[code] = out[ord(plain)] or numbers.setdefault(NAMED.get(name, name), len(numbers) + 1)
    return out


SCRIPT = letter_scripts()


def word_scripts(w: Words) -> np.ndarray:
    """Script number of each word: the highest among its letters, 0 without letters."""
    d = w.data
    script = np.zeros(len(d) + 1, np.uint16)
    script[:-1] = ((d | 32) >= 97) & ((d | 32) <= 122)
    lead = np.flatnonzero(d >= 0xC3)
    first = d[lead].astype(int)
    second, third, fourth = (d[np.minimum(lead + k, len(d) - 1)].astype(int) & 63 for k in (1, 2, 3))
    two, three = (first & 31) << 6 | second, (first & 15) << 12 | second << 6 | third
    four = (first & 7) << 18 | second << 12 | third << 6 | fourth
    script[lead] = SCRIPT[np.minimum(np.where(first < 0xE0, two, np.where(first < 0xF0, three, four)), len(SCRIPT) - 1)]
    return np.maximum.reduceat(script, w.start) if len(w.start) else script[:0]


@dataclass
class LanguageModel:
    """Log probabilities of n-gram buckets [bucket, language] and the languages of each script."""

    langs: list[str]
    weights: np.ndarray
    allowed: np.ndarray  #: [script number, language]

    def known(self, w: Words) -> np.ndarray:
        """Whether each word has letters of a script that a language was learned in."""
        return self.allowed.any(1)[word_scripts(w)]

    def score(self, w: Words) -> np.ndarray:
        """Log-odds [word, language]; zero for words without letters or of unknown script."""
        codes, first = distinct(w.hash)
        buckets, ptr = gram_buckets(w, first, SIZES, BUCKETS)
        scores = np.add.reduceat(self.weights[buckets], ptr[:-1], axis=0) if len(first) else np.zeros((0, len(self.langs)), np.float32)
        scores /= len(SIZES)
        allowed = self.allowed[word_scripts(w)[first]] if len(first) else np.zeros((0, len(self.langs)), bool)
        scores -= np.max(np.where(allowed, scores, -np.inf), axis=1, keepdims=True, initial=-1e9)
        scores = np.where(allowed, scores, -4 * SWITCH_PENALTY)
        scores[~allowed.any(1)] = 0
        return np.maximum(scores, -4 * SWITCH_PENALTY).astype(np.float32)[codes]


def fit(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on up to `documents` labelled documents a language; only those come to the driver."""
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    ids = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= documents).select("doc_id")
    rows = labelled.join(F.broadcast(ids), "doc_id", "left_semi").select("lang", "text").toPandas()
    langs = sorted(rows.lang.unique())
    counts, scripts = np.full((BUCKETS, len(langs)), 0.5), np.zeros((int(SCRIPT.max()) + 1, len(langs)))
    for i, lang in enumerate(langs):
        for w in words(pa.array(rows.text[rows.lang == lang], pa.string())):
            kinds = word_scripts(w)
            lettered = np.flatnonzero(kinds)
            counts[:, i] += np.bincount(gram_buckets(w, lettered, SIZES, BUCKETS)[0], minlength=BUCKETS)
            scripts[:, i] += np.bincount(kinds, minlength=len(scripts))
    scripts[0] = 0
    share = scripts / np.maximum(scripts.sum(0), 1)
    return LanguageModel(langs, np.log(counts / counts.sum(0)).astype(np.float32), share >= SCRIPT_SHARE)


def viterbi(scores: np.ndarray, ptr: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of each word when every change of label costs `penalty`; texts advance together."""
    lengths = np.diff(ptr)
    order = np.argsort(-lengths, kind="stable")
    start, ordered = ptr[:-1][order], lengths[order]
    longest = int(ordered[0]) if len(ordered) else 0
    active = np.searchsorted(-ordered, -np.arange(longest), "left")
    n_labels = scores.shape[1]
    label_type = np.min_scalar_type(n_labels)
    state, labels = np.zeros((len(order), n_labels), np.float32), np.arange(n_labels, dtype=label_type)
    back, out = np.empty(scores.shape, label_type), np.empty(len(scores), label_type)
    rows = np.arange(len(order))
    for t in range(longest):
        k = active[t]
        at, s = start[:k] + t, state[:k]
        top = s.argmax(1)
        switched = (s[rows[:k], top] - penalty)[:, None]
        back[at] = np.where(s >= switched, labels, top[:, None])
        state[:k] = np.maximum(s, switched) + scores[at]
    label = state.argmax(1) if n_labels else np.zeros(len(order), int)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at = start[:k] + t
        out[at] = label[:k]
        label[:k] = back[at, label[:k]]
    return out


def identifier(model: LanguageModel, spans: bool = False) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """A function from batches with doc_id and text to (doc_id, lang_pred, score) and, on request, spans."""
    penalty = SWITCH_PENALTY

    def label(doc_id, texts, held) -> pa.RecordBatch:
        scores, ptr, lettered = np.concatenate([h[0] for h in held]), [np.zeros(1, int)], np.concatenate([h[2] for h in held])
        for h in held:
            ptr.append(h[1][1:] + ptr[-1][-1])
        ptr = np.concatenate(ptr)
        labels, n, k = viterbi(scores, ptr, penalty), len(ptr) - 1, len(model.langs)
        text = np.repeat(np.arange(n), np.diff(ptr))
        known = np.concatenate([h[5] for h in held])
        votes = np.bincount(text[known] * k + labels[known], minlength=n * k).reshape(n, k)
        total = np.bincount(text[lettered], minlength=n)
        best = votes.argmax(1)
        found = [model.langs[b] if t else None for b, t in zip(best, total, strict=True)]
        score = np.where(total > 0, votes[np.arange(n), best] / np.maximum(total, 1), 0.0)
        for i in np.flatnonzero([f is None or s.isascii() is False for f, s in zip(found, texts, strict=True)]):
            if not any(map(str.isalpha, texts[i])):
                found[i], score[i] = UNDETERMINED, 0.0
            elif found[i] is None:
                found[i] = model.langs[0]
        columns = [doc_id, pa.array(found, pa.string()), pa.array(score)]
        if spans:
            start, end = np.concatenate([h[3] for h in held]), np.concatenate([h[4] for h in held])
            cut = np.flatnonzero(np.diff(labels, prepend=-1).astype(bool) | np.diff(text, prepend=-1).astype(bool))
            last = np.append(cut[1:], len(labels)) - 1
            each = pa.StructArray.from_arrays([pa.array(np.array(model.langs, object)[labels[cut]], pa.string()), pa.array(start[cut], pa.int64()), pa.array(end[last], pa.int64())], ["lang", "start", "end"])
            columns.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text[cut], np.arange(n + 1)), pa.int32()), each))
        return pa.record_batch(columns, ["doc_id", "lang_pred", "score", "spans"][: len(columns)])

    def identify(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        column, held, first = batch.column("text"), [], 0
        for w in words(column):
            n = len(w.ptr) - 1
            offset = w.texts[:-1][w.text]
            held.append((model.score(w), w.ptr, word_scripts(w) > 0, w.start - offset, w.end - offset, model.known(w)))
            done = w.first + n
            if done == len(column) or sum(h[0].size for h in held) > HELD:
                part = slice(first, done)
                yield label(batch.column("doc_id")[part], [x or "" for x in column[part].to_pylist()], held)
                held, first = [], done

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel, spans: bool = False) -> DataFrame:
    """The main language of every document, and on request the spans of each language.

    `lang_pred` is the language of most of the text's words with letters, ties to the first by name;
    `score` is their share. Words in a script that no language was learned in count for none, so a text of
    such words only gets the first language with score 0. Null texts, texts without a letter and, without any language to choose from,
    all texts get `und` and 0. `spans` are (language, first byte, end byte) in the text's UTF-8 bytes.
    Repeated rows get equal answers; other columns are not read.
    """
    ids = docs.select(F.col("doc_id").cast("long"), "text")
    if not model.langs:
        none = ids.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
        return none.withColumn("spans", F.expr("CAST(array() AS array<struct<lang:string,start:long,end:long>>)")) if spans else none
    schema = "doc_id long, lang_pred string, score double" + ", spans array<struct<lang:string,start:long,end:long>>" * spans
    return map_batches(ids, identifier(model, spans), schema)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float) -> DataFrame:
    """The rows of `docs` whose text has a main language with that share of its words; all without any language to choose from."""
    if not model.langs:
        return docs
    identify = identifier(model)

    def keep(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(identify(batch)) if batch.num_rows else None
        if found:
            known = pc.and_(pc.not_equal(found["lang_pred"], UNDETERMINED), pc.greater_equal(found["score"], min_score))
            yield batch.filter(known.combine_chunks())

    return map_batches(docs, keep, docs.schema)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
