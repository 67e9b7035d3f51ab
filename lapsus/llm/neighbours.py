"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then filed in one leaf of each. A query walks all
trees through one priority queue, always entering the subtree whose dividing planes it is least far beyond,
until the leaves it has reached hold enough vectors. Those candidates are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsus.llm.words import map_batches
from lapsus.operators.lineage import checkpointed

#: Vectors that the trees are fitted on, on average, and those of them in one leaf at most.
SAMPLE, SAMPLE_LEAF = 20_000, 64
TREES = 8
#: Share of the sample that the leaves searched for a query must hold, over all trees, and the least number.
SEARCHED_SHARE, SEARCHED = 1.0, 2000
#: Vectors of a leaf that are compared in one task.
CELL = 20_000
NEIGHBOURS = 5


@dataclass
class Tree:
    """Planes by node; children are node numbers, and leaf k is -1 - k."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    sizes: np.ndarray  #: sampled vectors in each leaf

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        node = np.zeros(len(vectors), int) if len(self.planes) else np.full(len(vectors), -1)
        while len(inner := np.flatnonzero(node >= 0)):
            at = node[inner]
            side = np.einsum("nd,nd->n", vectors[inner], self.planes[at]) > self.offsets[at]
            node[inner] = self.children[at, side.astype(int)]
        return -1 - node


def grow(vectors: np.ndarray, r: np.random.Generator, leaf: int = SAMPLE_LEAF) -> Tree:
    """Split at the median along the line between two random vectors until leaves are small or all alike."""
    planes, offsets, children, sizes = [], [], [], []
    waiting = [(np.arange(len(vectors)), None)]
    while waiting:
        rows, parent = waiting.pop()
        number = None
        if len(rows) > leaf:
            a, b = vectors[r.choice(rows, 2, replace=False)]
            along = vectors[rows] @ (a - b)
            middle = np.median(along)
            side = along > middle
            if side.any():
                number = len(planes)
                planes.append(a - b)
                offsets.append(middle)
                children.append([0, 0])
                waiting += [(rows[~side], (number, 0)), (rows[side], (number, 1))]
        if number is None:
            number = -1 - len(sizes)
            sizes.append(len(rows))
        if parent:
            children[parent[0]][parent[1]] = number
    width = vectors.shape[1] if vectors.ndim == 2 else 0
    return Tree(np.array(planes).reshape(-1, width), np.array(offsets), np.array(children, int).reshape(-1, 2), np.array(sizes))


def search(forest: list[Tree], query: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """(tree, leaf) pairs in the order of the shared queue until they hold `wanted` sampled vectors."""
    sides = [t.planes @ query - t.offsets for t in forest]
    queue, found, held = [(0.0, k, 0 if len(t.planes) else -1) for k, t in enumerate(forest)], [], 0
    while queue and held < wanted:
        beyond, tree, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[tree][node]
            near, far = forest[tree].children[node, [int(side > 0), int(side <= 0)]]
            heapq.heappush(queue, (max(beyond, abs(side)), tree, int(far)))
            node = int(near)
        found.append((tree, -1 - node))
        held += forest[tree].sizes[-1 - node]
    return found


def vectors_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(rows: DataFrame) -> DataFrame:
    """(vec_id, embedding) with finite vectors other than zero, in the most common number of dimensions."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(finite & F.exists("embedding", lambda x: x != 0))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common.n if common else 0))


def nearest(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, trees: int = TREES, seed: int = 9) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows found nearest to each query by cosine, its own row left out.

    `rows` and `queries` have vec_id and embedding; queries are rows too. Null and zero vectors, and those
    with null or non-finite components, take no part. Ties go to the smaller vec_id; with k other rows or
    fewer, all are found. Equal vectors are compared once, by their smallest ids, of which k + 1 are enough.
    """
    rows = usable(rows)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    few = rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    classes = checkpointed(few.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>"))
    asked = asked.join(classes.select("embedding", F.element_at("ids", 1).alias("class")), "embedding").select("query_id", "class")
    total = classes.count()
    share = min(1.0, SAMPLE / max(1, total))
    drawn = classes.where(F.pmod(F.xxhash64("ids"), F.lit(1 << 20)) < int(share * (1 << 20))).orderBy(F.element_at("ids", 1))
    sample = drawn.select("embedding").toArrow()["embedding"].combine_chunks()
    sample = unit(vectors_of(sample)) if len(sample) else np.zeros((0, 1))
    r = np.random.default_rng(seed)
    forest = [grow(sample, r) for _ in range(trees)]
    wanted = max(int(SEARCHED_SHARE * len(sample)), int(SEARCHED * share) + 1)
    n_leaves = max(len(t.sizes) for t in forest)

    def file(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = unit(vectors_of(batch.column("embedding")))
        for number, tree in enumerate(forest):
            yield pa.record_batch([pa.array(tree.leaves(vectors) + number * n_leaves), batch.column("ids"), batch.column("embedding")], ["leaf", "ids", "embedding"])

    def visit(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for k, query in enumerate(unit(vectors_of(batch.column("embedding")))):
            found = search(forest, query, wanted)
            at = pa.array(np.full(len(found), k))
            yield pa.record_batch([pa.array([tree * n_leaves + leaf for tree, leaf in found]), batch.column("class").take(at), batch.column("embedding").take(at)], ["leaf", "class", "embedding"])

    members = map_batches(classes, file, "leaf long, ids array<long>, embedding array<double>")
    cells = members.groupBy("leaf").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    classed = classes.select(F.element_at("ids", 1).alias("class"), "embedding").join(asked.select("class").distinct(), "class")
    visits = map_batches(classed, visit, "leaf long, class long, embedding array<double>").join(cells, "leaf")
    visits = visits.select("leaf", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), "class", "embedding")
    members = members.join(cells, "leaf").select("leaf", F.pmod(F.xxhash64("ids"), "cells").cast("int").alias("cell"), "ids", "embedding")

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = {"class": [], "ids": [], "score": []}
        if asking.num_rows and held.num_rows:
            a, b = (vectors_of(t["embedding"].combine_chunks()) for t in (asking, held))
            ids, first = held["ids"], np.array([i[0] for i in held["ids"].to_pylist()])
            scores = np.clip(unit(a) @ unit(b).T, -1, 1)
            for name, score in zip(asking["class"].to_pylist(), scores, strict=True):
                near = np.flatnonzero(score >= np.partition(score, -k - 1)[-k - 1]) if len(score) > k + 1 else np.arange(len(score))
                near = near[np.lexsort((first[near], -score[near]))[: k + 1]]
                out["class"] += [name] * len(near)
                out["ids"] += ids.take(pa.array(near)).to_pylist()
                out["score"] += score[near].tolist()
        return pa.table([pa.array(out["class"], pa.int64()), pa.array(out["ids"], pa.list_(pa.int64())), pa.array(out["score"], pa.float64())], list(out))

    compared = visits.groupBy("leaf", "cell").cogroup(members.groupBy("leaf", "cell")).applyInArrow(compare, "class long, ids array<long>, score double")
    found = compared.select("class", "score", F.explode("ids").alias("vec_id")).groupBy("class", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("class").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    lists = top.groupBy("class").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, k)
    ranked = asked.join(lists, "class").select("query_id", F.posexplode(others).alias("rank", "of"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "of.vec_id", "of.score")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 50 = 0"))
