"""Mixes come near their targets, whatever the blocks, and targets share out the excess."""

import random

import pytest
from pyspark.sql import functions as F

from meterwise.llm import mixing

DOCS = "doc_id bigint, text string, source string, size int, target string, weight int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, source, 7, "x", 1) for i, text, source in rows], DOCS)


def weights(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def level_targets(sizes, weight, share, most):
    """Deal the words by weight and what is over a ceiling again, until nothing is."""
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and left * weight[s] / rest > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else left * weight[s] / rest for s in sizes}
        full |= over


@pytest.mark.parametrize("block_rows", [50, 20_000])
def test_sources_come_near_their_targets(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    draw = random.Random(3)
    rows = [(i, "w " * int(draw.paretovariate(0.9) % 3000), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    docs, weight = documents(spark, rows), {"a": 1.0, "b": 3.0, "c": 2.0, None: 1.0}
    mix = mixing.mix_sources(docs, weights(spark, list(weight.items())))
    got = {r.doc_id: r for r in mix.collect()}
    assert len(got) == 1500 and all(r.taken == r.copies * r.size <= 2 * r.size and r.size == rows[i][1].count("w") for i, r in got.items())
    sizes = {s: sum(r.size for r in got.values() if r.source == s) for s in weight}
    for source, target in level_targets(sizes, weight, 1.5, 2).items():
        of = [r for r in got.values() if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in of)
        assert sum(r.taken for r in of) == pytest.approx(target, rel=0.002)
        # Documents are balanced too: their number is as near as the few of the landing allow.
        assert sum(r.copies for r in of) == pytest.approx(len(of) * target / sizes[source], abs=18)
    assert {i: r.copies for i, r in got.items()} == {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(7), weights(spark, list(weight.items()))).collect()}


def test_every_size_has_its_chance(spark):
    # Over many draws long documents are neither favoured nor left out.
    rows = [(i, "w " * (1 + i % 40), "a") for i in range(4000)]
    mix = mixing.mix_sources(documents(spark, rows), weights(spark, [("a", 1.0)]), share=0.25, most=1)
    by_half = mix.groupBy((F.col("size") > 20).alias("long")).agg(F.avg("copies").alias("share")).collect()
    assert all(abs(r.share - 0.25) < 0.03 for r in by_half)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "x y", None), (None, "x y", None), (2**60 + 1, "z " * 50_000, "b"), (5, "q", "unnamed")]
    mix = mixing.mix_sources(documents(spark, rows), weights(spark, [("a", 1.0), ("b", 1.0), (None, 1.0), ("b", 1.0)]))
    got = sorted(((r.doc_id or 0, r.size, r.taken) for r in mix.collect()))
    assert [(i, s) for i, s, _ in got] == [(0, 2), (0, 2), (1, 0), (2, 0), (5, 1), (2**60 + 1, 50_000)]
    assert got[4][2] == 0  # a source without a weight gives nothing
    assert mixing.mix_sources(documents(spark, []), weights(spark, [("a", 1.0)])).count() == 0
