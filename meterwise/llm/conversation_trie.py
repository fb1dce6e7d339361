"""Trie of the openings that conversations share, with totals for every subtree.

A node is a distinct sequence of first turns.  Totals travel from the deepest
nodes to the root: within a shard of conversations, nodes are sorted by falling
depth, and each sends its totals to its parent through a priority queue that
spills to disk.  A parent is reached only after all its children, so one pass is
enough however deep the trie is.  Nodes that several shards hold then add up
what each shard found.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.columns import cut_lineage

SHARD_ROWS = 500_000  # turns of one shard
MESSAGES_HELD = 100_000  # messages a queue keeps in memory
IDS_JOINED = 10_000  # conversation ids put into one text
ROOT = bytes(16)

PATHS = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("chars", pa.int64()), ("ends", pa.int64())]
)
TOTALS = pa.schema([(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")])
ID_TEXTS = pa.schema([("node", pa.binary()), ("first_id", pa.int64()), ("ids", pa.string())])
DIGESTS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


def ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of bounded size."""
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch, strict=True), schema, strict=True)], schema=schema)
            batch = []
    if batch:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch, strict=True), schema, strict=True)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


class MessageQueue:
    """Messages in order of their key; those that don't fit into memory wait in sorted temporary files."""

    def __init__(self, held: int = MESSAGES_HELD):
        self.held, self.heap, self.runs, self.number = held, [], [], count()

    def push(self, key: tuple, message: tuple) -> None:
        heapq.heappush(self.heap, (key, next(self.number), message))
        if len(self.heap) > self.held:
            run = tempfile.TemporaryFile()
            for entry in sorted(self.heap):
                pickle.dump(entry, run)
            run.seek(0)
            self.heap = []
            self._next_of(run)

    def _next_of(self, run) -> None:
        try:
            heapq.heappush(self.runs, (*pickle.load(run), run))
        except EOFError:
            run.close()

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and return the messages with this key, the smallest left."""
        while self.heap and self.heap[0][0] == key:
            yield heapq.heappop(self.heap)[2]
        while self.runs and self.runs[0][0] == key:
            *_, message, run = heapq.heappop(self.runs)
            self._next_of(run)
            yield message


def trace_paths(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes on each conversation's way from the root, for turns sorted by conversation and order."""
    last = None
    for conv_id, _, digest, chars in turns:
        if last is None or last[0] != conv_id:
            if last:
                yield (*last, 1)
            last = (conv_id, 0, ROOT, None, 0)
        if digest is not None:
            yield (*last, 0)
            node = hashlib.blake2b(last[2] + digest, digest_size=16).digest()
            last = (conv_id, last[1] + 1, node, last[2], chars)
    if last:
        yield (*last, 1)


def send_totals(nodes: Iterator[tuple], queue: MessageQueue) -> Iterator[tuple]:
    """Subtree totals of nodes sorted by shard, falling depth and node.

    A node travels to its parent as a message and is returned there, where its
    parent's conv_id is known.
    """
    for shard, depth, node, parent, conv_id, n_convs, owned, leaves, saved in nodes:
        children = 0
        for child, child_owned in queue.take((shard, -depth, node)):
            children += child_owned
            leaves, saved = leaves + child[4], saved + child[5]
            yield (*child[:2], conv_id, *child[2:])
        message = (conv_id, depth, n_convs, children, leaves, saved)
        if depth:
            queue.push((shard, 1 - depth, parent), (message, owned))
        else:
            yield (*message[:2], None, *message[2:])


def join_ids(ends: Iterator[tuple]) -> Iterator[tuple]:
    """Sorted ids of the conversations that end at each node, joined into texts of bounded length."""
    last, ids = None, []
    for node, conv_id in ends:
        if ids and (node != last or len(ids) == IDS_JOINED):
            yield last, ids[0], ",".join(map(str, ids))
            ids = []
        last = node
        ids.append(conv_id)
    if ids:
        yield last, ids[0], ",".join(map(str, ids))


def hash_ids(texts: Iterator[tuple]) -> Iterator[tuple]:
    last, digest = None, None
    for node, _, ids in texts:
        if node == last:
            digest.update(b",")
        else:
            if last is not None:
                yield last, digest.hexdigest()
            last, digest = node, hashlib.sha256()
        digest.update(ids.encode())
    if last is not None:
        yield last, digest.hexdigest()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening (role and text of the first turns) of ``turns``.

    ``turns`` has conv_id, turn, role and text; a conversation is ordered by turn,
    NULL first, and by a digest of role and text where turns repeat.  A NULL role or
    text is an empty one; rows without a conv_id belong to no conversation.
    ``conversations`` (conv_id) may add conversations without turns, which end at
    the root.  No conversations give no rows.

    Returns conv_id (smallest conversation with the opening), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (openings in the subtree that
    nothing follows), saved_tokens (characters a prefix cache saves in the
    subtree) and ends_sha256 (digest of the ids of conversations that end here).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    steps = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in steps.dtypes[1:]]
        steps = steps.union(conversations.select(F.col("conv_id").cast("long"), *nothing))
    # Dealt by a hash: Spark drops a repartition by the column itself where it takes the union's parts to be
    # dealt by it already, and adaptive execution may since have put a conversation's turns into two tasks.
    steps = steps.where("conv_id is not null").repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "turn", "digest")
    paths = cut_lineage(steps.mapInArrow(lambda batches: in_batches(trace_paths(rows_of(batches)), PATHS), ddl(PATHS)))

    nodes = paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends")
    )
    nodes = cut_lineage(nodes)
    # One row a shard and node, so that openings shared by many meet their totals in few rows.
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(-(-paths.count() // SHARD_ROWS) or 1))
    held = paths.groupBy(shard.alias("shard"), "node", "parent").agg(F.min("conv_id").alias("least"), F.max("chars").alias("chars"))
    owned = (F.col("least") == F.col("conv_id")).cast("long")
    held = held.join(nodes, "node").select(
        *["shard", "depth", "node", "parent", "conv_id", "n_convs"],
        owned.alias("owned"),
        (owned * (F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaves"),
        (owned * (F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    held = held.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    parts = held.mapInArrow(lambda batches: in_batches(send_totals(rows_of(batches), MessageQueue()), TOTALS), ddl(TOTALS))
    totals = parts.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")],
    )

    ends = paths.where("ends = 1").select("node", "conv_id")
    ends = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    texts = ends.mapInArrow(lambda batches: in_batches(join_ids(rows_of(batches)), ID_TEXTS, 100), ddl(ID_TEXTS))
    texts = texts.repartition("node").sortWithinPartitions("node", "first_id")
    digests = texts.mapInArrow(lambda batches: in_batches(hash_ids(rows_of(batches)), DIGESTS), ddl(DIGESTS))
    digests = nodes.select("node", "conv_id", "depth").join(digests, "node", "left").drop("node")
    nobody = F.sha2(F.lit(""), 256)
    return totals.join(digests, ["conv_id", "depth"]).withColumn("ends_sha256", F.coalesce("ends_sha256", nobody))
