"""The set-based batch outcome equals loading the batches one by one."""

import datetime as dt
import random

import pytest

from meterwise.operators.batches import batch_outcomes

COLUMNS = "batch_id bigint, loaded_at timestamp_ntz, reason string, transaction_id bigint, " \
          "transaction_datetime timestamp_ntz, mo_key int, amount_fits boolean"


def one_by_one(rows):
    """Sequential model: walk batches in arrival order, keeping the keys of completed ones."""
    batches = {}
    for r in rows:
        batches.setdefault(r[0], []).append(r)
    order = sorted(batches, key=lambda b: (min(r[1] for r in batches[b]), b))
    stored, status = set(), {}
    for b in order:
        facts = [r for r in batches[b] if r[2] is None]
        keys = [(r[3], r[5]) for r in facts if r[4] is not None]
        bad = any(r[4] is None or r[6] is False for r in facts)
        bad = bad or len(keys) != len(set(keys)) or any(k in stored for k in keys)
        status[b] = "Failed" if bad else "Completed"
        if not bad:
            stored.update(keys)
    return status


def scenario(seed):
    rng = random.Random(seed)
    rows = []
    for b in range(rng.randint(3, 9)):
        loaded = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.choice([b, b, 0]))
        for _ in range(rng.randint(1, 6)):
            tid = rng.randint(1, 12)
            month = rng.choice([1, 1, 2])
            ts = dt.datetime(2024, month, 1 + rng.randint(0, 3))
            if rng.random() < 0.04:
                ts = None
            reason = "user" if rng.random() < 0.15 else None
            fits = rng.random() > 0.03
            mo = None if ts is None else 202400 + month
            rows.append((b, loaded, reason, tid, ts, mo, fits))
    # Exact repeats are collapsed before a load, as staging does.
    return list(dict.fromkeys(rows))


@pytest.mark.parametrize("seed", range(12))
def test_chains_resolve_like_sequential_loads(spark, seed):
    rows = scenario(seed)
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r["batch_id"]: r["status"] for r in batch_outcomes(df).collect()}
    assert got == one_by_one(rows)


def test_stored_keys_count_as_facts_of_their_batch(spark):
    # Made-up keys: batch 1 repeats a key of the earlier stored batch 0, and batch 2 one of the later stored batch 9.
    rows = [(1, dt.datetime(2024, 2, 1), None, 5, dt.datetime(2024, 1, 3), 202401, True),
            (2, dt.datetime(2024, 2, 2), None, 6, dt.datetime(2024, 1, 3), 202401, True),
            (3, dt.datetime(2024, 2, 3), None, 8, dt.datetime(2024, 1, 3), 202401, True)]
    stored = [(5, 202401, 0, dt.datetime(2024, 1, 5)), (6, 202401, 9, dt.datetime(2024, 3, 5)),
              (7, 202401, 4, dt.datetime(2024, 1, 5)), (8, 202401, 3, dt.datetime(2024, 2, 3))]
    keys = spark.createDataFrame(stored, "transaction_id bigint, mo_key int, batch_id bigint, loaded_at timestamp_ntz")
    got = {r["batch_id"]: r["status"] for r in batch_outcomes(spark.createDataFrame(rows, COLUMNS), keys).collect()}
    assert got == {0: "Completed", 1: "Failed", 2: "Completed", 9: "Failed", 3: "Failed"}
