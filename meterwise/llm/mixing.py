"""Mix the sources of a corpus to target weights by balanced sampling.

A source's target is a share of all words, so its documents are wanted some
whole number of times and, beyond that, with one fractional chance each.  The
cube method turns the chances into decisions: it moves those of three documents
at a time along the one direction that leaves the expected words and the
expected documents as they are, until one of the three is decided.  Blocks of
a source are decided side by side; the few documents that each leaves open, of
different sizes, meet in larger blocks, until one small landing problem a source
remains, solved by trying every outcome.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterwise.llm.columns import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 5_000  # documents of one source decided in one go
BLOCKS_JOINED = 64  # blocks whose open documents meet in the next round
LANDING = 14  # documents kept for the landing, each about half as long as the next, beside two open ones
UNIT = "doc_id bigint, size bigint, source_id int, block bigint, chance double"


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source: source, source_id, n_docs, source_size and target.

    ``share`` times all words are dealt by weight; no source gives more than
    ``most`` times its words, and what it can't give is dealt to the others.
    Sources without a weight give nothing.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    named = weights.groupBy(F.col("source").alias("named")).agg(F.max("weight").cast("double").alias("weight"))
    sources = sources.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    sources = sources.withColumns({"weight": F.coalesce("weight", F.lit(0.0)), "ceiling": most * F.col("source_size")})
    # Sources reach their ceilings in this order.  One that can take its part of what those before it
    # leave over doesn't reach it, and neither does any after it.  One row a source: a small table.
    reached = F.when(F.col("weight") > 0, F.col("ceiling") / F.col("weight"))
    before = W.orderBy(F.col("reached").asc_nulls_last(), "source").rowsBetween(W.unboundedPreceding, -1)
    rest = W.orderBy(F.col("reached").asc_nulls_last(), "source").rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left_over = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    level = F.when(F.col("weight") > 0, left_over / F.sum("weight").over(rest))
    sources = sources.withColumn("reached", reached).withColumn("level", level)
    short = F.when(F.col("level") < F.col("reached"), F.struct("reached", "source"))
    common = F.min_by("level", short).over(everything)
    target = F.when(F.col("weight") > 0, F.least("ceiling", F.coalesce(common * F.col("weight"), "ceiling"))).otherwise(0.0)
    return sources.select(
        "source", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())).alias("source_id"), "n_docs", "source_size", target.alias("target")
    )


def step(units: list[list], draw: float) -> None:
    """Move the chances of two or three documents so that one is decided and both totals stay.

    A unit is [doc_id, size, chance].  Sizes that are all equal need only keep
    the number of documents, which two of them do.
    """
    sizes = [unit[1] for unit in units]
    if len(units) == 3 and len(set(sizes)) > 1:
        way = [sizes[1] - sizes[2], sizes[2] - sizes[0], sizes[0] - sizes[1]]
    else:
        way = [1, -1, 0][: len(units)]
    up = min((1 - u[2]) / w if w > 0 else u[2] / -w for u, w in zip(units, way, strict=True) if w)
    down = min(u[2] / w if w > 0 else (1 - u[2]) / -w for u, w in zip(units, way, strict=True) if w)
    far = up if draw * (up + down) < down else -down
    for unit, w in zip(units, way, strict=True):
        chance = unit[2] + far * w
        unit[2] = 0.0 if chance < 1e-9 else 1.0 if chance > 1 - 1e-9 else chance


def land(units: list[list]) -> None:
    """Decide the last documents of a source: the outcome nearest in words, then in documents."""
    chances = np.array([unit[2] for unit in units])
    outcomes = np.array(list(itertools.product([0.0, 1.0], repeat=len(units))))
    words = np.abs((outcomes - chances) @ np.array([unit[1] for unit in units], dtype=float))
    best = np.lexsort([np.abs((outcomes - chances).sum(axis=1)), words.round(6)])[0]
    for unit, chance in zip(units, outcomes[best].tolist(), strict=True):
        unit[2] = chance


def decide(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Decide documents that arrive sorted by source, block and falling size; few are held at a time."""
    key, kept, held = None, {}, []
    done: list[tuple] = []

    def meet(unit: list, draw: float) -> None:
        held.append(unit)
        if len(held) == 3:
            step(held, draw)
            done.extend((*u[:2], *key, u[2]) for u in held if u[2] in (0.0, 1.0))
            held[:] = [u for u in held if u[2] not in (0.0, 1.0)]

    def close() -> None:
        held.extend(unit for unit, _ in kept.values())
        kept.clear()
        if last and held:
            land(held)
        done.extend((*u[:2], *key, u[2]) for u in held)
        held.clear()

    for batch in batches:
        for doc_id, size, source_id, block, chance, draw in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (source_id, block) != key:
                close()
                key = (source_id, block)
            # The last document of each order of size waits for the landing.
            order = size.bit_length()
            if order in kept:
                meet(*kept.pop(order))
            elif len(kept) == LANDING:
                meet(*kept.pop(max(kept)))
            kept[order] = ([doc_id, size, chance], draw)
        if done:
            yield decided_rows(done)
            done.clear()
    close()
    if done:
        yield decided_rows(done)


def decided_rows(done: list[tuple]) -> pa.RecordBatch:
    doc_id, size, source_id, block, chance = zip(*done, strict=True)
    arrays = [pa.array(doc_id, pa.int64()), pa.array(size, pa.int64()), pa.array(source_id, pa.int32()), pa.array(block, pa.int64())]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(chance, pa.float64())], ["doc_id", "size", "source_id", "block", "chance"])


def sample_balanced(units: DataFrame, blocks: int) -> DataFrame:
    """``units`` with every chance moved to 0 or 1; each source keeps its expected words and documents.

    ``blocks`` is the number of blocks of the largest source.
    """
    open_units, settled, rounds = units, [], itertools.count()
    while True:
        last, salt = blocks <= 1, next(rounds)
        # Whichever documents meet, a document's draw in a round is the same in every run.
        draw = F.pmod(F.xxhash64("doc_id", "size", F.lit(salt)), F.lit(2**40)) / F.lit(float(2**40))
        sorted_units = (
            open_units.withColumn("draw", draw)
            .repartition("source_id", "block")
            .sortWithinPartitions("source_id", "block", F.desc("size"), "doc_id", "chance")
        )
        decided = cut_lineage(sorted_units.mapInArrow(lambda batches, last=last: decide(batches, last), UNIT))
        settled.append(decided.where("chance in (0, 1)"))
        if last:
            break
        blocks = -(-blocks // BLOCKS_JOINED)
        open_units = decided.where("chance not in (0, 1)").withColumn("block", F.floor(F.col("block") / BLOCKS_JOINED))
    result = settled[0]
    for rows in settled[1:]:
        result = result.union(rows)
    return result


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """How often a mix takes each document so that sources come near their targets.

    ``weights`` has source and weight; see :func:`source_targets` for ``share``
    and ``most``.  Returns one row a document: doc_id, size (words), source,
    source_size, target (both of its source), copies and taken (words, copies
    counted).  A NULL text has no words; NULL is a source like any other; rows
    that repeat a doc_id are documents of their own.  Every run on the same rows
    gives the same mix.
    """
    sizes = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = cut_lineage(sizes)
    targets = cut_lineage(source_targets(sizes, weights, share, most))
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = targets.withColumn("whole", F.floor(times + 1e-12)).withColumn("chance", F.greatest(times - F.col("whole"), F.lit(0.0)))
    blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS)
    units = sizes.join(whole.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "size", "source_id", F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block"), "chance"
    )
    chosen = sample_balanced(units, -(-largest // BLOCK_ROWS))
    copies = (F.col("whole") + F.col("chosen")).cast("int")
    return chosen.select("doc_id", "size", "source_id", F.col("chance").alias("chosen")).join(whole, "source_id").select(
        "doc_id", "size", "source", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents whose sources, in order of name, weigh 3, 1, 2 and so on."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place % 3 + 1).cast("int"))
    weights = documents.select("source").distinct().withColumn("weight", weight)
    return mix_sources(documents, weights).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
