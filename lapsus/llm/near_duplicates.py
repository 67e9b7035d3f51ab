"""Near-duplicate classes by consistent weighted sampling of TF-IDF weighted word shingles.

1. Texts with the same words are one text from here on.
2. Every text draws 56 samples from its weighted shingles (improved consistent weighted sampling: two
   texts draw the same sample with a probability equal to their weighted Jaccard similarity).
3. Texts that agree in a band of four samples are candidates; links whose samples agree too rarely fall.
4. Inside each group of linked candidates, whole texts are compared by weighted Jaccard similarity. A group
   too large for one task is compared in parts, and then across them wherever texts agree in a band.
5. Samples miss a link now and then. Two texts of the demanded similarity always share one of their rarest
   shingles, so texts of different classes that do are compared as well, and no link is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsus.llm.components import components
from lapsus.llm.words import Words, distinct, map_batches, mix, per_text, words
from lapsus.operators.lineage import checkpointed

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 4
#: Share of equal samples below which a candidate link is dropped: over five deviations under 0.8.
LEAST_AGREEMENT = 0.5
#: How much more a rare shingle weighs than one in every text. All shingles of a large group of copies are
#: frequent; a larger spread would let its members' few own shingles push them apart.
IDF_SPREAD = 0.1
#: Shingles in this share of the texts or more have their own document frequency; rarer ones count as rare.
FREQUENT = 0.001
#: Bins in which shingles are first counted, a power of two.
BINS = 1 << 22
#: Least texts of a task that counts bins, on average.
TASK_TEXTS = 5000
#: Texts compared in one task, and texts of a larger group that every one of its tasks holds.
GROUP, ANCHORS = 2000, 64
DRAWS = 1 << 15
#: Share of its weight that a text must have in common with others among its rarest shingles to be compared.
MARGIN = 0.05
#: Shingles that a task packs at once for others.
PACKED = 1 << 19
#: Up to this many rows are sent to every task, so that whole texts need not be shuffled.
FEW = 1_000_000

#: Weight of a rare shingle that a text has once, as most are.
PLAIN = np.float32(1 + IDF_SPREAD)

_draws: list[np.ndarray] = []


def draws() -> list[np.ndarray]:
    """Random r, beta and ln c of each sample [sample, draw], and the rank they give a shingle of the weight PLAIN.

    A shingle's hash chooses its draw.
    """
    if not _draws:
        r = np.random.Generator(np.random.PCG64(11))
        shape = (BANDS * ROWS, DRAWS)
        found = [x.astype(np.float32) for x in (r.gamma(2, 1, shape), r.random(shape), np.log(r.gamma(2, 1, shape)))]
        _draws.extend([*found, ranks(np.log(PLAIN), *found)])
    return _draws


def ranks(log_weight: np.ndarray, r: np.ndarray, beta: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The rank of shingles in a sample; a text's lowest one is sampled."""
    rank = c - r * (np.floor(log_weight / r + beta) - beta + 1)
    return np.maximum(rank + 200, 0).view(np.uint32)


def word_runs(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of each text in order, repeats included: hash and text. Short texts are one shingle."""
    n, text = np.diff(w.ptr), w.text
    keep = np.zeros(len(w.hash), bool)
    keep[w.ptr[:-1][n > 0]] = True
    if len(text) >= SHINGLE:
        keep[: 1 - SHINGLE] |= text[SHINGLE - 1 :] == text[: 1 - SHINGLE]
    at = np.flatnonzero(keep)
    padded, owner = np.append(w.hash, np.zeros(SHINGLE, np.uint64)), np.append(text, np.full(SHINGLE, -1))
    key = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        key = mix(key + np.where(owner[at + k] == text[at], padded[at + k], np.uint64(0)))
    return key, text[at]


def distinct_in_text(key: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct shingles of each text: the number of each item, and the first item of each number."""
    return distinct(key ^ mix(text.astype(np.uint64) + np.uint64(1)))


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, count, and where each text's begin."""
    key, text = word_runs(w)
    codes, first = distinct_in_text(key, text)
    return key[first], np.bincount(codes, minlength=len(first)), np.searchsorted(text[first], np.arange(len(w.ptr)))


def full_bins(docs: DataFrame, total: int) -> np.ndarray:
    """Which bins of shingles may hold one that is in 0.1% of the `total` texts or more.

    Such a shingle is in 0.1% of some task's texts at least, so each task marks the bins that are as full as that.
    In a task of few texts nearly every bin is, so small partitions are read together.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(BINS, np.int32), 0
        for batch in batches:
            for w in words(batch.column("text")):
                np.add.at(counts, bins(word_runs(w)[0]), np.int32(1))  # of the counts' own type, which is much faster
                n += len(w.ptr) - 1
        full = np.packbits((counts > 0) & (counts > 0.999 * FREQUENT * n), bitorder="little").view(np.int64)
        place = np.flatnonzero(full)
        yield pa.record_batch([pa.array(place), pa.array(full[place])], ["place", "full"])

    texts = docs.select("text").coalesce(max(1, total // TASK_TEXTS))
    rows = texts.mapInArrow(fill, "place long, full long").groupBy("place").agg(F.bit_or("full").alias("full")).toPandas()
    full = np.zeros(BINS // 64, np.int64)
    full[rows.place.to_numpy(int)] = rows.full.to_numpy(np.int64)
    return np.unpackbits(full.view(np.uint8), bitorder="little").astype(bool)


def bins(keys: np.ndarray) -> np.ndarray:
    """The bin of each shingle."""
    return (keys % np.uint64(BINS)).astype(np.int64)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and relative document frequencies of the shingles in 0.1% of the texts or more, and in two at least.

    Frequencies are exact: all shingles of the bins that may hold a frequent one are counted in every text. The
    result has at most 1,000 times a mean text's shingles.
    """
    total = docs.count()
    full = full_bins(docs, total)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for w in words(batch.column("text")):
            keys, text = word_runs(w)
            some = full[bins(keys)]
            keys = keys[some][distinct_in_text(keys[some], text[some])[1]]
            codes, first = distinct(keys)
            yield pa.record_batch([pa.array(keys[first].view(np.int64)), pa.array(np.bincount(codes, minlength=len(first)))], ["key", "n"])

    counted = map_batches(docs.select("text"), count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= max(2, FREQUENT * total)).toPandas()
    keys = rows.key.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows.n.to_numpy(float)[order] / max(1, total)


def weights(keys: np.ndarray, counts: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """TF-IDF weight of each shingle, with the inverse frequency scaled to lie within IDF_SPREAD."""
    known, share = frequent
    rarity = np.ones(len(keys), np.float32)
    if len(known):
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        rarity = np.where(known[at] == keys, np.log(share[at]) / np.log(FREQUENT), 1).clip(0, 1)
    return (counts * (1 + IDF_SPREAD * rarity)).astype(np.float32)


def samples(keys: np.ndarray, weight: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    """Consistent weighted samples [sample, text] as 32-bit hashes; every text has a shingle."""
    draw, log_weight, place = (keys >> np.uint64(40)).astype(np.int64) % DRAWS, np.log(weight), np.arange(len(keys), dtype=np.uint64)
    other = np.flatnonzero(weight != PLAIN)
    out = np.empty((BANDS * ROWS, len(ptr) - 1), np.int32)
    for k, (r, beta, c, plain) in enumerate(zip(*draws(), strict=True)):
        rank = plain.take(draw, mode="clip")
        rank[other] = ranks(log_weight[other], *(x.take(draw[other], mode="clip") for x in (r, beta, c)))
        rank = rank.astype(np.uint64)
        rank <<= np.uint64(32)
        rank |= place
        best = (np.minimum.reduceat(rank, ptr[:-1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        step = np.floor(log_weight[best] / r[draw[best]] + beta[draw[best]])
        out[k] = (mix(keys[best] + step.astype(np.int64).view(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def sign(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, words_a, words_b, samples) of every text with a word; the middle two identify its words."""

    def signed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch.column("doc_id")
        for w in words(batch.column("text")):
            some = np.flatnonzero(np.diff(w.ptr))
            if not len(some):
                continue
            keys, counts, ptr = shingles(w)
            found = samples(keys, weights(keys, counts, frequent), np.append(ptr[some], len(keys)))
            place = mix((np.arange(len(w.hash)) - w.ptr[w.text]).astype(np.uint64))
            whole = [per_text(mix(w.hash ^ (place + np.uint64(salt))).view(np.int64), w.ptr)[some] for salt in (1, 2)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * len(found)), pa.array(found.T.ravel()))
            yield pa.record_batch([ids.take(pa.array(some + w.first)), *map(pa.array, whole), lists], ["doc_id", "words_a", "words_b", "samples"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), signed, "doc_id long, words_a long, words_b long, samples array<int>")


def buckets(texts: DataFrame) -> DataFrame:
    """(node, bucket) for every band of the texts (node, samples); texts that agree in a band share its bucket."""
    bands = F.array(*[F.xxhash64(F.lit(b), F.slice("samples", b * ROWS + 1, ROWS)) for b in range(BANDS)])
    return texts.select("node", F.explode(bands).alias("bucket"))


def meetings(rows: DataFrame) -> DataFrame:
    """(node, bucket, one, two) from (node, bucket, low): texts of a bucket that differ in `low` meet in a task.

    A bucket's texts are cut into blocks, and each task (bucket, one, two) holds two of them. Blocks of the
    bucket's largest set of texts with the same `low` do not meet each other.
    """
    sets = rows.groupBy("bucket", "low").agg(F.count("*").alias("n")).groupBy("bucket")
    sets = sets.agg(F.max(F.struct("n", "low")).alias("largest"), F.sum("n").alias("n")).where("n > largest.n")
    blocks = lambda n: F.ceil(n * 2 / GROUP).cast("int")
    sets = sets.select("bucket", F.col("largest.low").alias("main"), blocks(F.col("largest.n")).alias("mains"), blocks(F.col("n") - F.col("largest.n")).alias("others"))
    main, place = F.col("low") == F.col("main"), F.xxhash64("node")
    block = F.when(main, F.col("others") + F.pmod(place, F.col("mains"))).otherwise(F.pmod(place, F.col("others"))).cast("int")
    partners = F.sequence(F.lit(0), F.col("others") - 1 + F.when(main, 0).otherwise(F.col("mains")))
    met = rows.join(sets, "bucket").select("node", "bucket", block.alias("block"), F.explode(partners).alias("partner")).where("block != partner")
    return met.select("node", "bucket", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two"))


def candidate_links(texts: DataFrame) -> DataFrame:
    """(node, low, shared): texts (node, samples) that agree in a band with the smallest text of its bucket.

    `shared` is the number of texts in the buckets that gave the link. These links gather most classes cheaply;
    `missed_links` finds those between texts that no link here leads to.
    """
    rows = buckets(texts)
    shared = rows.groupBy("bucket").agg(F.min("node").alias("low"), F.count("*").alias("shared")).where("shared > 1")
    links = rows.join(shared, "bucket").groupBy("node", "low").agg(F.sum("shared").alias("shared")).where("node > low")
    equal = F.aggregate(F.zip_with("samples", "of_low", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    of_low = texts.select(F.col("node").alias("low"), F.col("samples").alias("of_low"))
    return links.join(texts, "node").join(of_low, "low").where(equal >= LEAST_AGREEMENT * BANDS * ROWS).select("node", "low", "shared")


def linked(keys: np.ndarray, weight: np.ndarray, ptr: np.ndarray, similarity: float) -> np.ndarray:
    """Component of each text (its first text) under links of the given weighted Jaccard similarity.

    A text is compared with those that are in no component yet and share a shingle with it, all at once.
    """
    codes, first = distinct(keys)
    n = len(ptr) - 1
    total = np.add.reduceat(weight.astype(float), ptr[:-1])
    out, order, size = np.full(n, -1), np.argsort(codes, kind="stable"), n
    free = codes[order], weight[order], np.repeat(np.arange(n), np.diff(ptr))[order]
    begin = np.searchsorted(free[0], np.arange(len(first) + 1))
    for start in range(n):
        if out[start] >= 0:
            continue
        out[start], found = start, [start]
        while found:
            text = found.pop()
            mine = slice(ptr[text], ptr[text + 1])
            length = begin[codes[mine] + 1] - begin[codes[mine]]
            at = np.repeat(begin[codes[mine]] - np.cumsum(length) + length, length) + np.arange(length.sum())
            both = np.bincount(free[2][at], np.minimum(free[1][at], np.repeat(weight[mine], length)), n)
            near = np.flatnonzero((out < 0) & (both >= similarity * (total + total[text] - both) - 1e-6))
            out[near] = start
            found += near.tolist()
            if 2 * np.count_nonzero(out < 0) < size:
                left, size = out[free[2]] < 0, np.count_nonzero(out < 0)
                free = tuple(x[left] for x in free)
                begin = np.searchsorted(free[0], np.arange(len(first) + 1))
    return out


def linked_texts(texts: pa.ChunkedArray, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> np.ndarray:
    """Component of each text (its first text) under links between whole texts; every text has a word."""
    found = []
    for w in words(texts):
        keys, counts, ptr = shingles(w)
        found.append((keys, weights(keys, counts, frequent), np.diff(ptr)))
    keys, weight, n = (np.concatenate(x) for x in zip(*found, strict=True))
    return linked(keys, weight, np.concatenate([[0], np.cumsum(n)]), similarity)


def verified_links(docs: DataFrame, groups: DataFrame, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> DataFrame:
    """(node, low, group, loose) for every text of `groups` (node, group, shared): what it is linked with.

    Groups over GROUP texts are split among tasks, each of which also holds the group's ANCHORS texts that
    share the most buckets. `loose` texts were linked to no anchor. Other links between parts are not found.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    sized = groups.join(sizes, "group")
    central = Window.partitionBy("group").orderBy(F.desc("shared"), "node")
    anchors = sized.where("parts > 1").withColumn("rank", F.row_number().over(central)).where(F.col("rank") <= ANCHORS)
    every = anchors.select("node", "group", "parts", F.lit(True).alias("anchor"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    parts = sized.select("node", "group", "parts", F.lit(False).alias("anchor"), part.alias("part")).unionAll(every)
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(sent_if_few(checkpointed(parts)), "node")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchor", "descending"), ("node", "ascending")])
        node = table["node"].to_numpy()
        table = table.take(np.sort(np.unique(node, return_index=True)[1]))
        node, to = table["node"].to_numpy(), linked_texts(table["text"], frequent, similarity)
        anchored = np.isin(to, to[table["anchor"].to_numpy()])
        loose = ~anchored & (table["parts"].to_numpy() > 1)
        return pa.table({"node": node, "low": node[to], "group": table["group"], "loose": loose})

    return texts.groupBy("group", "part").applyInArrow(link, "node long, low long, group long, loose boolean")


def links_between_parts(docs: DataFrame, texts: DataFrame, known: DataFrame, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> DataFrame:
    """(node, low): links of whole texts between the components of each split group.

    `known` has (node, group, low) of the groups' texts. Any two texts of a group that agree in a band and are in
    different components are compared.
    """
    rows = buckets(texts.join(known, "node", "left_semi")).join(known, "node")
    met = meetings(rows.select("node", F.xxhash64("group", "bucket").alias("bucket"), "low"))
    return links_of_meetings(docs, met, frequent, similarity)


def sent_if_few(rows: DataFrame) -> DataFrame:
    """`rows`, marked to be sent to every task of a join if they are few."""
    return F.broadcast(rows) if rows.count() <= FEW else rows


def links_of_meetings(docs: DataFrame, met: DataFrame, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> DataFrame:
    """(node, low): links of whole texts that meet in a task (bucket, one, two) of `met`."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node = table["node"].to_numpy()
        low = node[linked_texts(table["text"], frequent, similarity)]
        return pa.table({"node": node[node > low], "low": low[node > low]})

    whole = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(sent_if_few(checkpointed(met)), "node")
    return whole.groupBy("bucket", "one", "two").applyInArrow(link, "node long, low long")


def weighted_texts(batch: pa.RecordBatch, frequent: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts with a word of a batch, slice by slice: row, shingles, their weights, and where each text's begin."""
    for w in words(batch.column("text")):
        some = np.flatnonzero(np.diff(w.ptr))
        if len(some):
            keys, counts, ptr = shingles(w)
            yield some + w.first, keys, weights(keys, counts, frequent).astype(float), np.append(ptr[some], len(keys))


def rarest(frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Finds (node, low, keys, needed) of texts with a word: their rarest shingles, and how many of them a near text has too.

    All texts order their shingles alike, frequent ones last. Of two texts with the given similarity, neither has
    over 1 - similarity of its weight outside the other, nor less than `similarity` of the other's weight. The rarest
    shingles hold this weight and MARGIN more. Those of the text whose rarest shingles end first therefore share
    MARGIN of its weight with the rarest ones of the other, which is at least MARGIN * similarity of the other's.
    """
    known, share = frequent
    place = np.empty(len(known), np.uint64)
    place[np.argsort(share, kind="stable")] = np.arange(len(known), dtype=np.uint64)

    def first_ones(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, keys, weight, ptr in weighted_texts(batch, frequent):
            text = np.repeat(np.arange(len(row)), np.diff(ptr))
            rank = keys >> np.uint64(1)
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                rank = np.where(known[at] == keys, place[at] | np.uint64(1 << 63), rank)
            order = np.lexsort((rank, text))
            total, heaviest = np.add.reduceat(weight, ptr[:-1]), np.maximum.reduceat(weight, ptr[:-1])
            before = np.cumsum(weight[order]) - weight[order]
            before -= before[ptr[:-1]][text]
            first = before <= (1 - similarity + MARGIN) * total[text] + 0.01
            needed = np.maximum(1, np.ceil((MARGIN * similarity * total - 0.01) / heaviest)).astype(np.int32)
            ends = np.append(0, np.cumsum(np.bincount(text[first], minlength=len(row)))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order][first].view(np.int64)))
            yield pa.record_batch([*(batch.column(name).take(pa.array(row)) for name in ("node", "low")), lists, pa.array(needed)], ["node", "low", "keys", "needed"])

    return first_ones


def weighted_shingles(batch: pa.RecordBatch, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> Iterator[pa.RecordBatch]:
    """(node, low, keys, weight, total, needed): the shingles of each text with their weights, the sum of these, and how much of it a near text has too."""
    for row, keys, weight, ptr in weighted_texts(batch, frequent):
        lists = [pa.ListArray.from_arrays(pa.array(ptr.astype(np.int32)), pa.array(x)) for x in (keys.view(np.int64), weight)]
        total = np.add.reduceat(weight, ptr[:-1])
        columns = [batch.column(name).take(pa.array(row)) for name in ("node", "low")]
        yield pa.record_batch([*columns, *lists, pa.array(total), pa.array(similarity * total - 0.01)], ["node", "low", "keys", "weight", "total", "needed"])


def near_other_classes(texts: DataFrame, shingled: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], total: int) -> DataFrame:
    """(node, low) of the texts (node, low, text) that have `needed` or more in common with texts of other classes.

    `shingled` finds (node, low, keys, needed) of a batch of texts, and perhaps the `weight` of each key, else 1. A task
    gets all keys with one remainder, for about GROUP of `total` texts. They are packed in one row for many texts, since
    a row for each key would take several times the space. Of the keys 32 more bits are compared; chance matches are
    rare and only let a text through.
    """
    parts = max(1, total // GROUP)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in shingled(batch):
                held.append(found)
                size += len(found.column("keys").values)
                if size >= PACKED:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(batches)
        keys = batch.column("keys").flatten().to_numpy().view(np.uint64)
        row = np.repeat(np.arange(batch.num_rows), batch.column("keys").value_lengths().to_numpy())
        share = (1 / batch.column("needed").to_numpy())[row]
        if "weight" in batch.schema.names:
            share *= batch.column("weight").flatten().to_numpy()
        part = (keys % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        node, low = (batch.column(name).to_numpy()[row[order]] for name in ("node", "low"))
        values = (keys[order] // np.uint64(parts)).astype(np.uint32).view(np.int32), node, node - low, share[order].astype(np.float32)
        some, first = np.unique(part[order], return_index=True)
        ends = pa.array(np.append(first, len(order)).astype(np.int32))
        return pa.record_batch([pa.array(some), *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in values)], ["part", "key", "node", "above", "share"])

    def find(table: pa.Table) -> pa.Table:
        key, node, above, share = (table[name].combine_chunks().flatten().to_numpy() for name in ("key", "node", "above", "share"))
        codes, first = distinct(key)
        low, several = node - above, np.zeros(len(first), bool)
        several[codes[low != low[first][codes]]] = True
        common = several[codes]
        node, low, share = node[common], low[common], share[common]
        codes, first = distinct(node)
        return pa.table({"node": node[first], "low": low[first], "share": np.bincount(codes, share, len(first)).astype(float)})

    dealt = texts.mapInArrow(deal, "part int, key array<int>, node array<long>, above array<long>, share array<float>")
    found = dealt.groupBy("part").applyInArrow(find, "node long, low long, share double").groupBy("node", "low").agg(F.sum("share").alias("share"))
    return found.where("share > 0.9999").select("node", "low")


def of_several_classes(rows: DataFrame) -> DataFrame:
    """The rows (bucket, low) of the buckets with texts of more than one class, and the number of `texts` there."""
    bucket = Window.partitionBy("bucket")
    rows = rows.withColumn("least", F.min("low").over(bucket)).withColumn("most", F.max("low").over(bucket))
    return rows.withColumn("texts", F.count("*").over(bucket)).where("least < most").drop("least", "most")


def missed_links(docs: DataFrame, classes: DataFrame, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> DataFrame:
    """(node, low): the links between texts of different classes; `classes` has (node, low) of every text.

    1. Texts fall whose rarest shingles have too little in common with texts of other classes.
    2. Of the others, those fall that have under `similarity` of their whole weight in common with other classes.
    3. Texts that are left are grouped if they share one of the shingles that are rarest among these texts. Passages
       that many texts have in common come last in this order, so they group only texts that have little else.
    4. The whole texts of each group are compared across its classes. Pairs are never listed.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    weighted, total = lambda batch: weighted_shingles(batch, frequent, similarity), classes.count()
    near = checkpointed(near_other_classes(docs.join(sent_if_few(classes), "node"), rarest(frequent, similarity), total))
    near = checkpointed(near_other_classes(docs.join(sent_if_few(near), "node"), weighted, total))
    # Fewer texts have less in common, so those that are left are compared once more.
    rows = map_batches(docs.join(sent_if_few(near), "node"), weighted, "node long, low long, keys array<long>, weight array<double>, total double, needed double")
    rows = rows.select("node", "low", "total", F.explode(F.arrays_zip("keys", "weight")).alias("key"))
    rows = rows.select("node", "low", F.col("key.keys").alias("bucket"), F.col("key.weight").alias("weight"), "total")
    rows = checkpointed(of_several_classes(rows))
    common = rows.groupBy("node").agg(F.sum("weight").alias("common"), F.min("total").alias("total"))
    common = checkpointed(common.where(F.col("common") >= similarity * F.col("total") - 0.01).select("node", "common"))
    rows = rows.join(sent_if_few(common), "node")
    before = F.sum("weight").over(Window.partitionBy("node").orderBy("texts", "bucket")) - F.col("weight")
    rows = rows.withColumn("outside", before + F.col("total") - F.col("common")).where(F.col("outside") <= (1 - similarity) * F.col("total") + 0.01)
    # What two near texts have in common weighs `both` times the sum of their weights at least, so the lighter one has
    # at most 1 - 2 * both of its weight outside the other.
    both, bucket = similarity / (1 + similarity), Window.partitionBy("bucket")
    lightest = F.min(F.when(F.col("outside") <= (1 - 2 * both) * F.col("total") + 0.01, F.col("total"))).over(bucket)
    rows = rows.withColumn("lightest", lightest).where(F.col("common") >= both * (F.col("total") + F.col("lightest")) - 0.02)
    rows = of_several_classes(rows.select("node", "low", "bucket"))
    near = components(rows.select("node", F.min("node").over(bucket).alias("low")))
    groups = near.select("node", F.col("low").alias("bucket")).unionAll(near.select("low", "low").distinct())
    return links_of_meetings(docs.withColumnRenamed("node", "doc_id"), meetings(groups.join(classes, "node")), frequent, similarity)


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id): the smallest id among the documents that each one is linked with.

    Words are compared in lower case. Texts under five words are one shingle, so only their copies are near.
    Null texts and texts without a word are alone in their class. Of rows with one id, the texts are taken
    for copies of one document. Other columns are not read.
    """
    frequent = frequent_shingles(docs)
    signed = checkpointed(sign(docs, frequent))
    same = signed.groupBy("words_a", "words_b").agg(F.min("doc_id").alias("node"), F.first("samples").alias("samples"))
    texts = checkpointed(same.select("node", "samples"))
    links = checkpointed(candidate_links(texts))
    tentative = components(links)
    lows = tentative.select("low").distinct()
    shared = links.groupBy("node").agg(F.sum("shared").alias("shared"))
    shared = shared.unionAll(links.groupBy(F.col("low").alias("node")).agg(F.sum("shared"))).groupBy("node").agg(F.sum("shared").alias("shared"))
    groups = tentative.select("node", F.col("low").alias("group")).unionAll(lows.select("low", "low")).join(shared, "node")
    found = checkpointed(verified_links(docs, groups, frequent, similarity))
    every, before = found, float("inf")
    # Rounds that settle few texts are not worth their price: the comparison across parts finds all links left.
    while 0 < (left := (loose := found.where("loose").select("node", "group").distinct()).count()) < 0.9 * before:
        found, before = checkpointed(verified_links(docs, loose.join(shared, "node"), frequent, similarity)), left
        every = every.unionAll(found)
    classes = components(every.select("node", "low"))
    split = groups.groupBy("group").count().where(F.col("count") > GROUP).select("group")
    known = checkpointed(groups.join(split, "group", "left_semi").join(classes, "node", "left").select("node", "group", F.coalesce("low", "node").alias("low")))
    if not known.isEmpty():
        classes = components(classes.unionAll(links_between_parts(docs, texts, known, frequent, similarity)))
    known = checkpointed(texts.select("node").distinct().join(classes, "node", "left").select("node", F.coalesce("low", "node").alias("low")))
    missed = checkpointed(missed_links(docs, known, frequent, similarity))
    if not missed.isEmpty():
        classes = components(classes.unionAll(missed))
    of = same.select("words_a", "words_b", "node").join(classes, "node", "left")
    of = of.select("words_a", "words_b", F.coalesce("low", "node").alias("class_id"))
    known = signed.select("doc_id", "words_a", "words_b").join(of, ["words_a", "words_b"]).select("doc_id", "class_id")
    wordless = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select(F.col("doc_id").cast("long"))
    return known.unionAll(wordless.select("doc_id", F.col("doc_id").alias("class_id")))


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of `docs` that have the smallest id of their near-duplicate class, one for each id."""
    kept = duplicate_classes(docs, similarity).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
