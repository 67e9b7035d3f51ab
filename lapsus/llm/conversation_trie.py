"""The prefix trie of conversations: who shares which first turns, and what storing those once would save.

Conversations are sorted by their turns and dealt over shards by range. A node of the trie covers a run of
neighbours, so it lies in one shard unless it leads to a place where two shards meet. The nodes of those
places form the skeleton, a small trie that every task gets. Each shard finishes all its other nodes in one
pass; for the skeleton's it gives partial sums, which are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsus.operators.lineage import checkpointed

#: Bytes of a turn in a path: a hash of its role and text, and the length of its text.
HASH, WIDTH = 16, 20
#: Conversation ids that are joined into one piece of text at most.
ID_BLOCK = 1000
BATCH_ROWS = 10_000

PATHS = "path binary, conv_id long, n_convs long, ends_sha256 string"
TOTALS = "n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
NODES = f"conv_id long, depth long, parent_conv_id long, {TOTALS}"


def turn_lists(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as keys of `WIDTH` bytes.

    A null role or text counts as empty. Turns without a number come first; turns with equal numbers are
    ordered by role and text. Turns without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    key = F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 2 * (WIDTH - HASH), "0")))
    place = F.struct(F.col("turn").isNotNull(), "turn", role, F.substring(text, 1, 32), key.alias("key"))
    grouped = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(place)).alias("places"))
    return grouped.select("conv_id", F.col("places.key").alias("turns"))


def distinct_paths(lists: DataFrame) -> DataFrame:
    """One row per distinct conversation: its path, smallest id, number of copies, and the hash of their ids.

    The ids are joined block by block first, so that the task that hashes those of a very common
    conversation reads few rows, one after the other.
    """
    path = F.unhex(F.array_join(F.transform("turns", F.hex), ""))
    blocks = (
        lists.select(path.alias("path"), "conv_id", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
        .groupBy("path", "block")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
    )
    joined = F.array_join(F.transform("ids", lambda x: x.cast("string")), ",")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, low, n, sha = None, 0, 0, None
        for batch in batches:
            done = []
            for next_path, conv_id, more, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if next_path == path:
                    n += more
                    sha.update(f",{ids}".encode())
                    continue
                if sha:
                    done.append((path, low, n, sha.hexdigest()))
                path, low, n, sha = next_path, conv_id, more, hashlib.sha256(ids.encode())
            yield record_batch(done, PATHS_SCHEMA)
        if sha:
            yield record_batch([(path, low, n, sha.hexdigest())], PATHS_SCHEMA)

    ordered = blocks.repartition("path").sortWithinPartitions("path", "block")
    return ordered.select("path", "conv_id", "n", joined.alias("ids")).mapInArrow(hashed, PATHS)


PATHS_SCHEMA = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
SHARD_SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("shared", "under", "size", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")]
    + [("ends_sha256", pa.string())]
)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of first turns that two paths have in common."""
    n, most = 0, min(len(a), len(b))
    while n < most and a[n : n + WIDTH] == b[n : n + WIDTH]:
        n += WIDTH
    return n // WIDTH


@dataclass
class Skeleton:
    """The trie of the paths at which shards meet. Nodes are numbered from the root, parents first."""

    parent: list[int | None] = field(default_factory=list)
    #: For each shard, the paths that it shares with the one before and the one after, and their nodes by depth.
    borders: dict[int, list[tuple[bytes, list[int]]]] = field(default_factory=dict)

    @classmethod
    def of(cls, shards: Iterable[tuple[int, bytes, bytes]]) -> Skeleton:
        """From (number, first path, last path) of the shards that have rows, in order."""
        trie, path, nodes, before = cls(), b"", [], None
        for shard, first, last in shards:
            trie.borders[shard] = []
            if before:
                common = first[: WIDTH * shared_turns(before[1], first)]
                nodes = nodes[: shared_turns(path, common) + 1]
                while len(nodes) <= len(common) // WIDTH:
                    trie.parent.append(nodes[-1] if nodes else None)
                    nodes = [*nodes, len(trie.parent) - 1]
                path = common
                for side in (before[0], shard):
                    trie.borders[side].append((path, nodes))
            before = shard, last
        return trie


@dataclass(slots=True)
class Node:
    """An open node of a shard: the sums of what has been read below it."""

    depth: int
    size: int
    shared: int | None
    low: int
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    waiting: list[tuple] = field(default_factory=list)  #: finished children, for which `low` isn't settled yet


def shard_nodes(rows: Iterable[tuple[int, bytes, int, int, str]], borders: dict[int, list[tuple[bytes, list[int]]]]) -> Iterator[tuple]:
    """The nodes of one shard, from its sorted (shard, path, conv_id, n_convs, ends_sha256).

    Only the nodes on the current path are open, with their children's results. A node of the skeleton has
    its number in `shared`, and what it gives are the shard's part of its sums, without those of its
    children in the skeleton. A child of such a node has that node's number in `under`.
    """
    stack: list[Node] = []

    def close(node: Node) -> Iterator[tuple]:
        above = stack[-1] if stack else None
        if node.shared is None:
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.size
            yield from ((None, None, None, *child[:2], node.low, *child[2:]) for child in node.waiting)
        sums = node.n, node.children, node.leaves, node.saved, node.ends
        if node.shared is not None:
            yield node.shared, None, node.size, node.low, node.depth, None, *sums
        elif above is None or above.shared is not None:
            yield None, above and above.shared, None, node.low, node.depth, None, *sums
        else:
            above.waiting.append((node.low, node.depth, *sums))
        if above:
            above.n, above.low = above.n + node.n, min(above.low, node.low)
            if node.shared is None:
                above.children, above.leaves, above.saved = above.children + 1, above.leaves + node.leaves, above.saved + node.saved

    last = b""
    for shard, path, conv_id, n, ends in rows:
        keep = shared_turns(last, path) + 1
        while len(stack) > keep:
            yield from close(stack.pop())
        sides = [(min(shared_turns(path, border), len(nodes) - 1), nodes) for border, nodes in borders[shard]]
        for depth in range(len(stack), len(path) // WIDTH + 1):
            size = int.from_bytes(path[depth * WIDTH - WIDTH + HASH : depth * WIDTH]) if depth else 0
            stack.append(Node(depth, size, next((nodes[depth] for deep, nodes in sides if depth <= deep), None), conv_id))
        top = stack[-1]
        top.n, top.low, top.ends, last = top.n + n, min(top.low, conv_id), ends, path
    while stack:
        yield from close(stack.pop())


def prefix_trie(lists: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns of the conversations in `lists` (conv_id, turns), as one node.

    Columns: conv_id, the smallest id of the conversations that begin so; depth, the number of turns;
    parent_conv_id, the parent's conv_id; n_convs, their number; n_children; n_leaves, the childless nodes
    below it or itself; saved_bytes, what storing the last text of each node below it or itself once would
    save; ends_sha256, the hash of the ids, in order and joined by commas, of those with no further turn.

    A conversation without turns ends at the root. An empty table gives no node. Only the skeleton comes to
    the driver: for each place where two shards meet, the turns that the conversations on both sides share.
    """
    spark = lists.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = distinct_paths(lists).repartitionByRange(shards, "path").sortWithinPartitions("path")
    ranged = checkpointed(ranged.select(F.spark_partition_id().alias("shard"), "path", "conv_id", "n_convs", "ends_sha256"))
    ends = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard")
    skeleton = Skeleton.of(ends.toLocalIterator())
    borders = spark.sparkContext.broadcast(skeleton.borders)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        done = []
        for node in shard_nodes(rows, borders.value):
            done.append(node)
            if len(done) == BATCH_ROWS:
                yield record_batch(done, SHARD_SCHEMA)
                done = []
        yield record_batch(done, SHARD_SCHEMA)

    nodes = checkpointed(ranged.mapInArrow(finish, f"shared long, under long, size long, {NODES}"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    parts = nodes.where("shared IS NOT NULL").groupBy("shared", "size", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends"))
    found = {row["shared"]: row.asDict() for row in parts.collect()}
    for number in sorted(found, reverse=True):  # children before their parents
        node, parent = found[number], found.get(skeleton.parent[number])
        node["saved_bytes"] += (node["n_convs"] - 1) * node["size"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_bytes"] += node["saved_bytes"]
    rows = [
        (number, x["conv_id"], x["depth"], found[skeleton.parent[number]]["conv_id"] if x["depth"] else None, x["n_convs"], x["n_children"], x["n_leaves"], x["saved_bytes"], x["ends"])
        for number, x in found.items()
    ]
    upper = spark.createDataFrame(rows, f"shared long, {NODES}")
    above = upper.select(F.col("shared").alias("under"), F.col("conv_id").alias("above"))
    lower = nodes.where("shared IS NULL").join(F.broadcast(above), "under", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [c for c in upper.columns if c != "shared"]
    no_ends = hashlib.sha256().hexdigest()
    return lower.select(columns).unionByName(upper.select(columns)).fillna(no_ends, ["ends_sha256"])
