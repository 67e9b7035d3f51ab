"""Personal data, and the terms that give it away.

Patterns find the protected entities: e-mail and IP addresses, payment cards and phone numbers. How much a
term reveals about one entity, or about a kind of entity, is estimated from the corpus: their pointwise
mutual information, as a share of the information that a text holds that entity, or one of that kind, at
all. Terms that reveal more than one threshold are replaced by a general mark, and those above a second one
are removed: wherever they occur if they reveal one entity, as a name does, else next to entities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.llm.patterns import Span, personal_spans, replaced
from lapsus.llm.secrets import SPANS, span_digest
from lapsus.llm.words import Words, distinct, map_batches, words
from lapsus.operators.lineage import checkpointed

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("general", "removed")
#: Words before and after an entity that may reveal it.
NEAR = 5
#: Shares of an entity's information from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Different entities that a term must stand next to; copies of one text count once.
LEAST_ENTITIES = 5
#: Different texts in which a term must stand next to one entity to be its name.
LEAST_TEXTS = 5
#: Marks that don't belong to a word at its ends, up to EDGE_MARKS at each.
EDGE = "\"'(),.:;<>!?[]{}*_"
EDGE_MARKS = 3
IS_EDGE = np.zeros(256, bool)
IS_EDGE[list(EDGE.encode())] = True
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: The terms worth counting are known to all tasks as bits of this many numbers.
FILTER_BITS = 22

ENTITY = pa.struct([("kind", pa.string()), ("entity", pa.int64()), ("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def word_core(text: str, start: int, end: int) -> tuple[int, int]:
    """A word's start and end without the marks around it; one character always stays."""
    for _ in range(EDGE_MARKS):
        end -= end - start > 1 and text[end - 1] in EDGE
    for _ in range(EDGE_MARKS):
        start += end - start > 1 and text[start] in EDGE
    return start, end


def near_words(text: str, spans: list[Span]) -> list[tuple[str, str, str, int, int]]:
    """(kind, entity, word, start, end) of the words around each span that touch no span."""
    if not spans:
        return []
    found = np.array([m.span() for m in WORD.finditer(text)]).reshape(-1, 2)
    start, end = np.array(sorted((a, b) for _, a, b in spans)).T
    # Of the spans that begin before a word's end, the one that reaches furthest must end before the word.
    reach = np.concatenate([[-1], np.maximum.accumulate(end)])[np.searchsorted(start, found[:, 1])]
    free = found[:, 0] >= reach
    out = []
    for kind, a, b in spans:
        first, last = np.searchsorted(found[:, 1], a, "right"), np.searchsorted(found[:, 0], b)
        for k in (*range(max(0, first - NEAR), first), *range(last, min(last + NEAR, len(found)))):
            if free[k]:
                c, d = word_core(text, *found[k].tolist())
                out.append((kind, text[a:b], text[c:d], c, d))
    return out


def hashes(strings: list[str]) -> np.ndarray:
    """The hash of each word as in `words`."""
    found = [w.hash for w in words(pa.array(strings, pa.string()))]
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def word_cores(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of all words as `word_core` cuts them."""
    start, end = w.start.copy(), w.end.copy()
    for _ in range(EDGE_MARKS):
        end -= (end - start > 1) & IS_EDGE[w.data[end - 1]]
    for _ in range(EDGE_MARKS):
        start += (end - start > 1) & IS_EDGE[w.data[start]]
    return start, end, w.hasher(start, end)


def find_entities(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans, near) of every document; equal texts have equal keys."""

    def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, near, owners = [], [], []
        for i, value in enumerate(batch.column("text")):
            text = value.as_py() or ""
            found.append(personal_spans(text))
            new = near_words(text, found[-1])
            near += new
            owners += [i] * len(new)
        terms = hashes([n[2] for n in near])
        entities = hashes([WORD.sub(lambda m: m[0], n[1]).replace(" ", "") for n in near])
        columns = [pa.array([n[0] for n in near], pa.string()), pa.array(entities), pa.array(terms), *(pa.array([n[k] for n in near], pa.int64()) for k in (3, 4))]
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(len(found) + 1)), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(ENTITY)))
        spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found], SPANS)
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), spans, lists], ["doc_id", "text_key", "spans", "near"])

    schema = "doc_id long, text_key long, spans array<struct<kind:string,start:long,end:long>>, near array<struct<kind:string,entity:long,term:long,start:long,end:long>>"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")), find, schema)


def term_filter(terms: DataFrame) -> np.ndarray:
    """Which of 2 ** FILTER_BITS numbers belong to one of `terms`; at most that many bits come to the driver."""
    rows = terms.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).cast("int").alias("bit")).distinct()
    packed = rows.groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, bit & 7)")).alias("bits")).toPandas()
    known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    known[packed.byte.to_numpy(int)] = packed.bits.to_numpy(int)
    return known


def likely(known: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The places of the hashes in `found` that `known` may hold."""
    bit = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return np.flatnonzero(known[bit >> 3] >> (bit & 7).astype(np.uint8) & np.uint8(1))


def document_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, texts): the number of texts with each of `terms`, and of a few others that share their bits."""
    known = term_filter(terms)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for w in words(batch.column("text")):
            found = word_cores(w)[2]
            at = likely(known, found)
            codes, first = distinct(found[at])
            pairs = np.unique(w.text[at] * max(1, len(first)) + codes)
            n = np.bincount(pairs % max(1, len(first)), minlength=len(first))
            yield pa.record_batch([pa.array(found[at][first].view(np.int64)), pa.array(n)], ["term", "texts"])

    return map_batches(docs.select("text"), count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))


def share_revealed(both: Column, texts: Column, holding: Column, total: float) -> Column:
    """How much of the information that a text is one of `holding` a term gives away that is in `texts`, `both` of them together."""
    information = -F.log2(holding / total)
    return F.when(information > 0, F.log2(both * total / (texts * holding)) / information).otherwise(0.0)


def revealing_terms(docs: DataFrame, entities: DataFrame, generalise: float, remove: float) -> tuple[DataFrame, DataFrame]:
    """(kind, term, action) of the terms that reveal an entity of that kind, and (term, action) of those that reveal one entity."""
    near = entities.select("doc_id", "text_key", F.explode("near").alias("near")).select("doc_id", "text_key", "near.kind", "near.entity", "near.term").distinct()
    joint = near.groupBy("kind", "term").agg(F.count_distinct("doc_id").alias("both"), F.count_distinct("entity").alias("entities"))
    joint = checkpointed(joint.where(F.col("entities") >= LEAST_ENTITIES))
    single = near.groupBy("kind", "entity", "term").agg(F.count("*").alias("both"), F.count_distinct("text_key").alias("different"))
    single = checkpointed(single.where(F.col("different") >= LEAST_TEXTS))
    each = near.select("doc_id", "kind", "entity").distinct().groupBy("kind", "entity").agg(F.count("*").alias("holding"))
    kinds = entities.select(F.explode(F.array_distinct(F.transform("spans", lambda s: s.kind))).alias("kind")).groupBy("kind").agg(F.count("*").alias("holding"))
    total = float(max(1, entities.count()))
    frequencies = checkpointed(document_frequencies(docs, joint.select("term").unionAll(single.select("term"))))
    share = share_revealed(F.col("both"), F.col("texts"), F.col("holding"), total)
    action = F.when(share >= remove, "removed").when(share >= generalise, "general").alias("action")
    of_kind = joint.join(frequencies, "term").join(kinds, "kind").select("kind", "term", action).where("action IS NOT NULL")
    of_one = single.join(frequencies, "term").join(each, ["kind", "entity"]).select("term", action).where("action IS NOT NULL")
    return of_kind, checkpointed(of_one.groupBy("term").agg(F.max("action").alias("action")))


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, term, start, end) of `terms`, and of a few others that share their bits, in code points."""
    known = term_filter(terms)

    def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for w in words(batch.column("text")):
            start, end, found = word_cores(w)
            at = likely(known, found)
            points = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
            text = w.text[at]
            before = points[w.texts[text]]
            ids = batch.column("doc_id").take(pa.array(w.first + text))
            yield pa.record_batch([ids, found[at].view(np.int64), points[start[at]] - before, points[end[at]] - before], ["doc_id", "term", "start", "end"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), find, "doc_id long, term long, start long, end long")


def find_personal_data(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """(doc_id, spans) of every document: entities, and the words that reveal them.

    Spans are (kind, start, end) in code points. Null and empty texts have none. Words are compared in lower
    case, without marks around them. Rows with equal ids are one document when texts are counted, and copies
    of a text don't make a name; other columns are not read.
    """
    entities = checkpointed(find_entities(docs))
    of_kind, of_one = revealing_terms(docs, entities, generalise, remove)
    near = entities.where(F.size("near") > 0).select("doc_id", F.explode("near").alias("near")).select("doc_id", "near.*")
    found = near.join(of_kind, ["kind", "term"]).select("doc_id", "start", "end", "action")
    names = occurrences(docs, of_one).join(of_one, "term").select("doc_id", "start", "end", "action")
    found = found.unionByName(names).groupBy("doc_id", "start", "end").agg(F.max("action").alias("kind"))
    more = found.groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    spans = F.concat("spans", F.coalesce("more", F.expr("CAST(array() AS array<struct<kind:string,start:long,end:long>>)")))
    return entities.select("doc_id", "spans").join(more, "doc_id", "left").select("doc_id", spans.alias("spans"))


def sanitise(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """(doc_id, text) with entities and general terms as their kind in angle brackets, and removed terms gone."""
    found = find_personal_data(docs, generalise, remove)

    def clean(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            marked = replaced(text or "", [(s["kind"], s["start"], s["end"]) for s in spans or ()]).replace("<removed>", "")
            texts.append(None if text is None else marked)
        yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text").join(found, "doc_id"), clean, "doc_id long, text string")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, the entities' digest, and all spans."""
    return span_digest(find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet")), KINDS, MORE_KINDS)
