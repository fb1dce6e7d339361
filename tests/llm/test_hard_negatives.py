"""Hard negatives against a full search, with ties, repeated rows and odd vectors."""

import math
import random

import pytest

from meterwise.llm import hard_negatives as hn

VECTORS = "vec_id bigint, label int, embedding array<float>, score string, codes int"


def full_search(rows, every):
    """Negatives found by scoring all pairs; rows are (vec_id, label, codes)."""
    found = set()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    for anchor, label, codes in rows:
        if anchor % every:
            continue
        ranked = sorted((-dot(codes, other[2]), other[0], other[1]) for other in rows if other[0] != anchor)
        for positive in [r for r in ranked if r[2] == label][:5]:
            high = -positive[0]
            fits = [r for r in ranked if r[2] != label and 80 * high <= -100 * r[0] <= 100 * high]
            found |= {(anchor, positive[1], i + 1, r[1], high, -r[0]) for i, r in enumerate(fits[:5])}
    return found


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_negatives_equal_a_full_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    draw = random.Random(4)
    # Few different values, so that many scores tie.
    rows = [(i, draw.choice([0, 0, 1, 2]), [draw.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)]) for i in range(300)]
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows + rows[:20]], VECTORS)
    got = [tuple(r) for r in hn.hard_negatives(vectors, anchors_every=10).collect()]
    scaled = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows]
    assert len(got) == len(set(got)) and set(got) == full_search(scaled, 10) and got


def test_odd_vectors_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (2, 2, [1.0, 0.4]), (3, 2, [1.0, None]), (4, 2, [nan, 1.0]), (5, None, [1.0, 0.4])]
    rows += [(6, 2, None), (7, 2, []), (8, 2, [inf, 1.0]), (9, 2, [1.0, 0.4, 0.0]), (None, 2, [1.0, 0.4]), (10, 2, [1e30, 1.0])]
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows], VECTORS)
    got = [tuple(r) for r in hn.hard_negatives(vectors, anchors_every=100).collect()]
    assert got == [(0, 1, 1, 2, 256 * 256 + 256 * 128, 256 * 256 + 256 * 102)]
    assert hn.hard_negatives(vectors.limit(0)).count() == 0


def test_search_stops_before_it_has_read_everything():
    import numpy as np

    codes = np.arange(5000.0)[:, None] * np.ones(3)
    lists = hn.SortedLists(np.arange(5000), codes)
    scored = []
    lists.codes = type("Counted", (), {"__getitem__": lambda self, rows: scored.extend(rows) or codes[rows]})()
    (ids, scores), = lists.search(np.ones(3), np.zeros(5000, dtype=bool), np.array([[-1e9, 1e9]]), 5)
    assert ids.tolist() == [4999, 4998, 4997, 4996, 4995] and scores[0] == 14997 and len(scored) < 100
