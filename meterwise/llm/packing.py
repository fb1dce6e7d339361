"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt by hash into shards of bounded size and each shard is packed
on its own, longest pieces first.  A piece goes into the open sequence that it
fills best.  If none has room, the permitted length is opened whose cost per
token is least, given what the pieces still to come could fill it with.  In the
end each sequence shrinks to the smallest permitted length that holds it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.columns import cut_lineage

LENGTHS = (512, 1024, 2048, 4096)
SHARD_ROWS = 50_000
PLACED = "doc_id bigint, start bigint, length bigint, sequence_id bigint, position bigint, sequence_length bigint"


def cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers, and attention that grows with the square."""
    return length * (1 + length / 16_384)


def could_fill(space: int, waiting: int, counts: np.ndarray) -> int:
    """Tokens that the largest waiting pieces that fit would add; bit n of ``waiting`` marks length n."""
    filled = 0
    while space and (length := (waiting & ((2 << space) - 1)).bit_length() - 1) > 0:
        taken = min(int(counts[length]), space // length) * length
        filled, space = filled + taken, min(space - taken, length - 1)
    return filled


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces given longest first: each one's sequence and position, and the sequences' final lengths."""
    counts = np.bincount(np.asarray(sizes, dtype=np.int64), minlength=max(lengths) + 1)
    waiting = sum(1 << int(n) for n in np.flatnonzero(counts))
    with_space: dict[int, list[int]] = defaultdict(list)
    spaces, used, placed, positions = 0, [], [], []
    for size in sizes:
        counts[size] -= 1
        if not counts[size]:
            waiting &= ~(1 << size)
        if fits := spaces >> size:
            space = size + (fits & -fits).bit_length() - 1
            chosen = with_space[space].pop()
            if not with_space[space]:
                spaces &= ~(1 << space)
        else:
            allowed = [n for n in lengths if n >= size]
            space = min(allowed, key=lambda n: (cost(n) / (size + could_fill(n - size, waiting, counts)), n))
            chosen = len(used)
            used.append(0)
        placed.append(chosen)
        positions.append(used[chosen])
        used[chosen] += size
        if space > size:
            with_space[space - size].append(chosen)
            spaces |= 1 << (space - size)
    return placed, positions, [min(n for n in lengths if n >= total) for total in used]


def pack(pieces: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place each row of ``pieces`` (doc_id, n_tokens) in training sequences.

    Documents longer than the longest permitted length are cut into pieces of
    that length and a rest; those without tokens take no place and have no row.
    Returns doc_id, start and length of the piece in its document, sequence_id,
    position in the sequence and sequence_length.  Rows are placed one by one,
    repeated or without a doc_id alike.
    """
    lengths = tuple(sorted(lengths))
    longest = F.lit(lengths[-1]).cast("bigint")
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_tokens") - 1, longest)).alias("start")
    cut = pieces.where("n_tokens > 0").select("doc_id", "n_tokens", starts)
    cut = cut_lineage(cut.select("doc_id", "start", F.least(F.col("n_tokens") - F.col("start"), longest).alias("length")))
    shards = -(-cut.count() // SHARD_ROWS) or 1

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
        placed, positions, final = best_fit(shard.length.tolist(), lengths)
        return shard.assign(
            sequence_id=(int(shard.shard[0]) << 32) + np.array(placed),
            position=positions,
            sequence_length=np.array(final)[placed],
        )[["doc_id", "start", "length", "sequence_id", "position", "sequence_length"]]

    # Row numbers of the stored pieces don't change, so a repeated task packs the same way.
    numbered = cut.withColumn("row", F.monotonically_increasing_id())
    sharded = numbered.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    return sharded.groupBy("shard").applyInPandas(pack_shard, PLACED)


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Pack ``docs`` (doc_id, text), one token for each word and one for the end of each document."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    return pack(docs.select("doc_id", (F.size(words) + 1).cast("bigint").alias("n_tokens")), lengths)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
