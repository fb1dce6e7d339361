"""Approximate nearest neighbours by cosine over balanced posting lists.

Vectors are grouped around centroids fitted on a bounded sample with a penalty
on full lists.  A vector near a boundary goes into several lists.  A query walks
a graph of the centroids and reads the lists whose centroid is not much further
than the nearest one: few in a dense region, many where all are alike.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterwise.llm.columns import cut_lineage

LIST_ROWS = 500  # vectors a list should hold
MOST_LISTS = 2048
SAMPLE_ROWS = 20_000
COPIES = 4  # lists that one vector may be in
BOUNDARY = 1.1  # a vector joins lists up to this many times as far as its nearest
REACH = 1.18  # a query reads lists up to this many times as far as its nearest
BLOCK_ROWS = 4096  # vectors, and queries, compared at a time
LINKS = 16  # neighbours of each centroid in the graph


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * a @ b.T, 0))


@dataclass
class Centroids:
    """Centres of the posting lists and the graph that connects near ones."""

    centres: np.ndarray
    graph: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 12) -> Centroids:
        """Balanced k-means: a list that is fuller than average looks further away in the next round."""
        sample, lists = unit(sample), min(lists, len(sample))
        centres = sample[np.random.default_rng(0).choice(len(sample), lists, replace=False)]
        penalty = np.zeros(lists)
        for _ in range(rounds):
            nearest = np.argmin(distances(sample, centres) + penalty, axis=1)
            sizes = np.bincount(nearest, minlength=lists)
            penalty += 0.02 * (sizes * lists / len(sample) - 1).clip(-1, 3)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, sample)
            filled = np.linalg.norm(sums, axis=1) > 1e-9
            centres[filled] = unit(sums[filled])
        order = np.argsort(distances(centres, centres), axis=1, kind="stable")[:, 1 : LINKS + 1]
        ring = (np.arange(lists)[:, None] + 1) % lists  # keeps the graph in one piece
        return cls(centres, np.hstack([order, ring]))

    def lists_of(self, vectors: np.ndarray) -> list[list[int]]:
        """The nearest list of each vector, and those near whose boundary it lies."""
        away = distances(unit(vectors), self.centres)
        nearest = np.argsort(away, axis=1, kind="stable")[:, :COPIES]
        ranked = np.take_along_axis(away, nearest, axis=1)
        return [row[: max(1, n)].tolist() for row, n in zip(nearest, (ranked <= BOUNDARY * ranked[:, :1]).sum(1), strict=True)]

    def search(self, query: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
        """Lists to read for a unit vector, nearest first: all within reach, and more until they hold ``enough``."""
        away = lambda nodes: np.sqrt(np.maximum(2 - 2 * self.centres[nodes] @ query, 0)).tolist()
        seen = set(range(0, len(self.centres), max(1, len(self.centres) // 16)))
        waiting = [*zip(away(sorted(seen)), sorted(seen), strict=True)]
        heapq.heapify(waiting)
        found, nearest, held = [], waiting[0][0], 0
        while waiting:
            distance, node = heapq.heappop(waiting)
            nearest = min(nearest, distance)
            if distance > REACH * nearest + 1e-6 and held >= enough:
                break
            found.append((distance, node))
            held += sizes[node]
            fresh = [n for n in dict.fromkeys(self.graph[node].tolist()) if n not in seen]
            seen.update(fresh)
            for entry in zip(away(fresh), fresh, strict=True) if fresh else ():
                heapq.heappush(waiting, entry)
        # What was read on the way to the nearest region and lies out of reach is not needed.
        found.sort()
        needed = np.cumsum([0, *(sizes[node] for _, node in found[:-1])]) < enough
        return [node for (distance, node), more in zip(found, needed, strict=True) if more or distance <= REACH * nearest + 1e-6]


def nearest_in_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of a block's vectors for each of its queries, ties to the smaller id."""
    asks = block.is_query.to_numpy(dtype=bool)
    ids = block.vec_id.to_numpy()
    vectors = np.array(block.embedding.tolist(), dtype=np.float64).reshape(len(block), -1)
    queries, others, query_ids, other_ids = vectors[asks], vectors[~asks], ids[asks], ids[~asks]
    rows = []
    if len(queries) and len(others):
        lengths = np.sqrt((others * others).sum(axis=1))
        cosines = unit(queries) @ unit(others).T
        cosines[query_ids[:, None] == other_ids] = -2
        for query, query_id, cosine in zip(queries, query_ids, cosines, strict=True):
            bound = np.partition(cosine, -k)[-k] if len(cosine) > k else -1.5
            near = np.flatnonzero((cosine >= bound - 1e-9) & (cosine > -1.5))
            # Matrix products round by place; this sum gives equal vectors equal scores.
            score = (others[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
            best = np.lexsort([other_ids[near], -score])[:k]
            rows += zip([query_id] * len(best), other_ids[near][best], score[best], strict=True)
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries_every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of every row whose vec_id is divisible by ``queries_every``.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank, vec_id and
    score (cosine), nearest first, ties to the smaller vec_id, never the query
    itself.  Rows without an id, and vectors that are NULL, zero, hold NULL or
    non-finite values or differ in length from most, take no part.  Of rows that
    repeat an id, the one with the smallest vector counts.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    sound = vectors.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    sound = cut_lineage(sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    sizes = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    sound = sound.where(F.size("embedding") == sizes["size"]).select("vec_id", "embedding")
    sample = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas().embedding.tolist()
    lists = min(MOST_LISTS, -(-sizes["count"] // LIST_ROWS))
    centroids = Centroids.fit(np.array(sample, dtype=np.float64), lists)

    def place(batches):
        for batch in batches:
            if len(batch):
                found = centroids.lists_of(np.array(batch.embedding.tolist(), dtype=np.float64))
                yield batch.assign(list=found)

    placed = sound.mapInPandas(place, "vec_id bigint, embedding array<float>, list array<int>")
    postings = cut_lineage(placed.withColumn("list", F.explode("list")))
    held = np.zeros(len(centroids.centres), dtype=np.int64)
    for row in postings.groupBy("list").count().collect():  # one row for each of the bounded number of lists
        held[row["list"]] = row["count"]

    def ask(batches):
        for batch in batches:
            if len(batch):
                units = unit(np.array(batch.embedding.tolist(), dtype=np.float64))
                yield batch.assign(list=[centroids.search(query, held, COPIES * (k + 1)) for query in units])

    asking = sound.where(F.col("vec_id") % queries_every == 0).mapInPandas(ask, placed.schema)
    asking = cut_lineage(asking.withColumn("list", F.explode("list")))
    asked = {row["list"]: row["count"] for row in asking.groupBy("list").count().collect()}

    # Full lists are cut into blocks; every block of a list's queries meets every block of its vectors.
    blocks = spark.createDataFrame(
        [(i, -(-int(n) // BLOCK_ROWS), -(-asked[i] // BLOCK_ROWS)) for i, n in enumerate(held) if n and i in asked],
        "list int, vector_blocks int, query_blocks int",
    )
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    sides = [
        postings.join(F.broadcast(blocks), "list").select(
            "list", dealt(F.col("vector_blocks")).alias("v"), every("query_blocks").alias("q"), F.lit(False).alias("is_query"), "vec_id", "embedding"
        ),
        asking.join(F.broadcast(blocks), "list").select(
            "list", every("vector_blocks").alias("v"), dealt(F.col("query_blocks")).alias("q"), F.lit(True).alias("is_query"), "vec_id", "embedding"
        ),
    ]
    found = (
        sides[0]
        .union(sides[1])
        .groupBy("list", "v", "q")
        .applyInPandas(lambda block: nearest_in_block(block, k), "query_id bigint, vec_id bigint, score double")
    )
    distinct = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return distinct.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"))
