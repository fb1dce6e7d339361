"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scores are whole-number inner products of scaled components.  Every block of
vectors keeps one sorted list for each dimension.  An anchor reads all lists
from the end that its sign favours, scores each vector it meets for the first
time, and stops once no vector further down can reach what it has: the lists'
current values bound the score of everything unread (Fagin's threshold
algorithm).  Blocks are searched apart and their few best rows ranked together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.columns import cut_lineage

BLOCK_ROWS = 8192  # vectors, and anchors, compared at a time
FIRST_READ = 16  # rows read from each sorted list before the first stop test; doubles every time
LARGEST = 2**20  # scaled components up to this size keep all sums exact in double precision
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
LOWEST = -(2.0**62)


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and codes (components times ``scale``, rounded down) of the rows that take part."""
    sound = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) * scale < LARGEST), F.lit(False))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(F.forall("embedding", sound))
    rows = rows.select("vec_id", F.struct("label", codes.alias("codes")).alias("row"))
    rows = cut_lineage(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.codes"))
    usual = rows.groupBy(F.size("codes").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("codes") == (usual["n"] if usual else 0))


class SortedLists:
    """A block of vectors with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.values = np.take_along_axis(codes, self.order, axis=0)

    def search(self, anchor: np.ndarray, unwanted: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``k`` wanted rows in each window of scores (low, high), both ends included."""
        n = len(self.ids)
        seen, rows, scores = unwanted.copy(), np.empty(0, dtype=np.int64), np.empty(0)
        upward, dimensions = anchor < 0, np.arange(len(anchor))
        depth, read = 0, FIRST_READ
        while depth < n:
            reach = min(n, depth + read)
            steps = np.arange(depth, reach)[:, None]
            met = self.order[np.where(upward, steps, n - 1 - steps), dimensions]
            fresh = np.unique(met[~seen[met]])
            seen[fresh] = True
            rows, scores = np.concatenate([rows, fresh]), np.concatenate([scores, self.codes[fresh] @ anchor])
            depth, read = reach, 2 * read
            # No unread row can score above this.
            threshold = self.values[np.where(upward, depth - 1, n - depth), dimensions] @ anchor
            if seen.all() or all(threshold < self.worst_kept(scores, low, high, k) for low, high in windows):
                break
        best = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort([self.ids[rows[inside]], -scores[inside]])[:k]]
            best.append((self.ids[rows[first]], scores[first]))
        return best

    @staticmethod
    def worst_kept(scores: np.ndarray, low: float, high: float, k: int) -> float:
        """The k-th best score in a window so far, or its lower end while it holds fewer."""
        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, -k)[-k] if len(inside) >= k else low


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def search_blocks(anchors: DataFrame, vectors: DataFrame, by_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of every block for each anchor and window; columns FOUND.

    ``anchors`` has vec_id, label, codes and windows (positive_id, positive_score,
    low, high).  With ``by_label`` only vectors of the anchor's label count, else
    only those of other labels.  Every block of vectors meets every block of anchors.
    """
    n_blocks = F.ceil(F.count("*") / BLOCK_ROWS)
    if by_label:
        sizes = lambda rows, name: rows.groupBy("label").agg(n_blocks.alias(name))
        blocks = cut_lineage(sizes(vectors, "vector_blocks").join(sizes(anchors, "anchor_blocks"), "label"))
        counted = lambda rows: rows.join(blocks, "label").withColumn("part", F.col("label"))
    else:
        numbers = {name: F.lit(rows.agg(n_blocks).first()[0]) for name, rows in [("vector_blocks", vectors), ("anchor_blocks", anchors)]}
        counted = lambda rows: rows.where(numbers["anchor_blocks"] > 0).withColumns({**numbers, "part": F.lit(0)})
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["vec_id", "label", "codes", "windows"]
    plain = vectors.withColumn("windows", F.lit(None).cast(anchors.schema["windows"].dataType))
    sides = [
        counted(plain).select("part", dealt("vector_blocks").alias("v"), every("anchor_blocks").alias("a"), *columns),
        counted(anchors).select("part", every("vector_blocks").alias("v"), dealt("anchor_blocks").alias("a"), *columns),
    ]
    return sides[0].union(sides[1]).groupBy("part", "v", "a").applyInArrow(block_search(by_label, k), FOUND)


def block_search(same_label: bool, k: int) -> Callable[[pa.Table], pa.Table]:
    def search(table: pa.Table) -> pa.Table:
        asks = table.column("windows").is_valid()
        anchors, vectors = table.filter(asks), table.filter(pa.compute.invert(asks))
        found: list[tuple] = []
        if len(anchors) and len(vectors):
            lists = SortedLists(vectors.column("vec_id").to_numpy(), matrix(vectors.column("codes")))
            labels = vectors.column("label").to_numpy()
            questions = zip(*(anchors.column(c).to_pylist() for c in ("vec_id", "label", "windows")), matrix(anchors.column("codes")), strict=True)
            for anchor_id, label, windows, codes in questions:
                unwanted = (labels != label) | (lists.ids == anchor_id) if same_label else labels == label
                bounds = np.array([(w["low"], w["high"]) for w in windows])
                for window, (ids, scores) in zip(windows, lists.search(codes, unwanted, bounds, k), strict=True):
                    for vec_id, score in zip(ids.tolist(), scores.tolist(), strict=True):
                        found.append((anchor_id, window["positive_id"], window["positive_score"], vec_id, int(score)))
        names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=names)

    return search


def first_ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors_every: int = 100, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256
) -> DataFrame:
    """Hard negatives for each anchor and each of its best ``positives``.

    ``vectors`` has vec_id, label and embedding; anchors are the rows whose vec_id
    is divisible by ``anchors_every``.  A positive is another row of the anchor's
    label, a negative one of another label whose score lies between ``least`` and
    ``most`` percent of the positive's, ends included.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; higher
    scores come first, then smaller ids.

    Rows without an id or label, and vectors that are NULL or empty, hold NULL or
    non-finite values or differ in length from most, take no part, nor do those with a scaled
    component of ``LARGEST`` or more, whose sums would not be exact.  Of rows that
    repeat an id, the one with the smallest label and vector counts.
    """
    rows = scaled_vectors(vectors, scale)
    anchors = rows.where(F.col("vec_id") % anchors_every == 0)
    nothing = F.lit(None).cast("bigint")
    window = lambda positive, score, low, high: F.struct(
        positive.alias("positive_id"), score.alias("positive_score"), low.cast("double").alias("low"), high.cast("double").alias("high")
    )
    everything = F.array(window(nothing, nothing, F.lit(LOWEST), F.lit(-LOWEST)))
    near = search_blocks(anchors.withColumn("windows", everything), rows, by_label=True, k=positives)
    near = first_ranked(near, ["anchor_id"], positives)

    # A whole score lies in the window if it lies between these; a negative positive_score leaves none.
    score = F.col("score")
    windows = F.collect_list(window(F.col("vec_id"), score, F.ceil(score * least / 100), F.floor(score * most / 100)))
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(windows.alias("windows"))
    found = search_blocks(cut_lineage(anchors.join(wanted, "vec_id")), rows, by_label=False, k=negatives)
    return first_ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
