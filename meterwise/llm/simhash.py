"""Near-duplicate groups by SimHash fingerprints, candidates filtered by segment chains.

A fingerprint is cut into segments laid out on a ring.  If two fingerprints
differ in at most ``bits`` places, then from some segment on, the differences
of every run of consecutive segments stay within the run's share of ``bits``.
The first segments of such a chain have a share below one and so must be equal:
they are the key under which candidates meet.  The rest of the chain prunes
candidates before the full comparison.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.columns import cut_lineage, text_function
from meterwise.llm.components import connected_components

WIDTH = 64
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at a time

#: Fingerprints in one candidate group up to which pairs are fewer than one-bit neighbours.
PAIRED_GROUP = WIDTH + 1


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; zero if it has no words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    counts, n = np.zeros(WIDTH, dtype=np.int64), len(words) - size + 1
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + size - 1]
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words), SEED)
            for words in zip(*(part[i:] for i in range(size)), strict=False)
        ]
        octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def signed(mask: int) -> int:
    return mask - (1 << WIDTH) if mask >> (WIDTH - 1) else mask


def segment_masks(segments: int) -> list[int]:
    """Bit masks that cut a fingerprint into ``segments`` parts of nearly equal width."""
    ends = [WIDTH * i // segments for i in range(segments + 1)]
    return [(1 << end) - (1 << start) for start, end in zip(ends, ends[1:], strict=False)]


def chain_holds(difference: Column, start: int, masks: list[int], bits: int) -> Column:
    """True where every run of segments from ``start`` stays within its share of ``bits``."""
    ring = [masks[(start + i) % len(masks)] for i in range(len(masks))]
    runs = accumulate(ring, lambda a, b: a | b)
    holds = F.lit(True)
    for length, mask in enumerate(runs, 1):
        within = F.bit_count(difference.bitwiseAND(F.lit(signed(mask)))) <= length * bits // len(masks)
        holds = holds & within
    return holds


def linked_pairs(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints with chains of near ones between them.

    ``prints`` has distinct longs in ``fp``.  Small candidate groups are compared
    pair by pair.  In larger ones each fingerprint names all values half the
    distance away, and those that share a value are linked: that finds the same
    groups with work in proportion to the fingerprints, however many are alike.
    """
    masks = segment_masks(2 * bits + 1)
    same = (len(masks) - 1) // bits if bits else len(masks)
    keys = []
    for start in range(len(masks) if bits else 1):
        key = 0
        for i in range(same):
            key |= masks[(start + i) % len(masks)]
        keys.append(F.struct(F.lit(start).alias("start"), F.col("fp").bitwiseAND(F.lit(signed(key))).alias("key")))
    keyed = cut_lineage(prints.select("fp", F.inline(F.array(*keys))))
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = cut_lineage(keyed.join(sizes, ["start", "key"]))

    few = met.where(F.col("n") <= PAIRED_GROUP)
    pairs = few.select("start", "key", F.col("fp").alias("a")).join(
        few.select("start", "key", F.col("fp").alias("b")), ["start", "key"]
    )
    difference = F.col("a").bitwiseXOR(F.col("b"))
    chained = F.lit(False)
    for start in range(len(masks)):
        chained = chained | ((F.col("start") == start) & chain_holds(difference, start, masks, bits))
    pairs = pairs.where(F.col("a") < F.col("b")).where(chained).where(F.bit_count(difference) <= bits)

    far, near = (bits + 1) // 2, bits // 2
    flips = [
        F.struct(F.lit(signed(sum(1 << i for i in places))).alias("flip"), F.lit(n <= near).alias("near"))
        for n in range(far + 1)
        for places in combinations(range(WIDTH), n)
    ]
    many = met.where(F.col("n") > PAIRED_GROUP).select("fp").distinct()
    middles = many.select("fp", F.inline(F.array(*flips))).groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    # A middle has at most one fingerprint for each flip, so these lists are short.
    shared = middles.agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("a"), F.collect_list("fp").alias("others"))
    shared = shared.where(F.size("others") > 1).select("a", F.explode("others").alias("b"))
    return pairs.select("a", "b").union(shared.where("a <> b")).distinct()


def grouped_rows(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """doc_id, fp, text_key (a hash of the text), and the root and smallest doc_id of each row's group."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    hashed = text_function("bigint", lambda: lambda text: fingerprint(text, shingle))
    prints = cut_lineage(docs.select("doc_id", hashed(text).alias("fp"), F.xxhash64("text").alias("text_key")))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(linked_pairs(distinct.select("fp"), bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that can be reached over fingerprints differing in at most
    ``bits`` places.  Texts without words, NULL ones included, have fingerprint
    zero and are linked like any other.  Repeated rows each get their row; rows
    without a doc_id get one too but never name a group.
    """
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return grouped_rows(docs, shingle, bits).select("doc_id", digits, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Documents are told apart by doc_id and text, so a repeated doc_id with another
    text is another document; exact repeats are reduced to one.  Rows without a doc_id stay.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    rows = cut_lineage(grouped_rows(named, shingle, bits).groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("n")))
    kept = rows.groupBy("root").agg(F.min(F.struct("doc_id", "text_key", "n")).alias("row")).select(
        F.col("row.doc_id").alias("kept_id"), F.col("row.text_key").alias("kept_text"), "row.n"
    )
    found = named.join(kept, (named.doc_id == kept.kept_id) & (F.xxhash64(named.text) == kept.kept_text), "left_semi")
    if not kept.where("n > 1").isEmpty():
        found = found.dropDuplicates(["doc_id", "text"])
    return found.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
