"""Second attempts at storing usage, and the retention features built on facts."""

import datetime as dt
import random

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from meterwise.config import new_run_folder
from meterwise.operators.churn import churn_risk
from meterwise.operators.recovery import storage_outcomes
from meterwise.plans import jobs, recovery
from meterwise.sources.tables import read_dimensions, read_table
from meterwise.sources.warehouse import Warehouse

COLUMNS = "row int, batch_id bigint, loaded_at timestamp_ntz, reason string, transaction_id bigint, " \
          "transaction_datetime timestamp_ntz, mo_key int, amount_fits boolean"


def one_by_one(rows, stored):
    """Sequential model: retry the batches in order of arrival, row by row."""
    stored, found = set(stored), {}
    for batch in sorted({(r[2], r[1]) for r in rows}):
        mine = [r for r in rows if (r[2], r[1]) == batch]
        added = set()
        for r in mine:
            key = (r[4], r[6])
            others = [o for o in mine if o is not r and o[3] is None and o[5] is not None and (o[4], o[6]) == key]
            found[r[0]] = (
                r[3] or ("undated" if r[5] is None else None) or ("overflow" if r[7] is False else None)
                or ("repeated" if others or key in stored else "stored")
            )
            if found[r[0]] == "stored":
                added.add(key)
        stored |= added
    return found


@pytest.mark.parametrize("seed", range(6))
def test_outcomes_equal_retrying_row_by_row(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(60):
        batch, month = rng.randint(1, 6), rng.choice([1, 1, 2])
        time = dt.datetime(2024, month, rng.randint(1, 9)) if rng.random() > 0.1 else None
        rows.append((i, batch, dt.datetime(2024, 3, 1 + batch // 2), rng.choice(["user", None, None, None, None]),
                     rng.randint(1, 25), time, time and 202400 + month, rng.choice([None, True, True, True, False])))
    stored = [(1, 202401), (2, 202402)]
    keys = spark.createDataFrame(stored, "transaction_id bigint, mo_key int")
    got = storage_outcomes(spark.createDataFrame(rows, COLUMNS), keys, within=["batch_id"])
    assert {r["row"]: r["outcome"] for r in got.collect()} == one_by_one(rows, stored)


def test_second_attempts_add_their_rows_once(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, new_run_folder(spark, "recovery-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    jobs.stage(wh, read_table(spark, folder, "usage_staged"))
    jobs.load_batch(wh)
    facts, rejects = wh.facts().count(), wh.rejects().count()

    retried = dict(map(tuple, recovery.retry_failed_batches(wh).groupBy("outcome").count().collect()))
    facts, rejects = facts + retried["stored"], rejects + retried["rejected"]
    assert (wh.facts().count(), wh.rejects().count()) == (facts, rejects)
    assert wh.quarantine().count() == sum(retried.values()) - retried["stored"] - retried["rejected"]
    assert recovery.retry_failed_batches(wh).count() == 0 and wh.staging().count() == 0

    stored = recovery.reprocess_rejects(wh).where("outcome = 'stored'").count()
    assert stored > 0
    assert (wh.facts().count(), wh.rejects().count()) == (facts + stored, rejects - stored)
    assert recovery.reprocess_rejects(wh).where("outcome = 'stored'").count() == 0
    assert wh.facts().count() == facts + stored

    # The added facts are taken in by the next update, and only by that one.
    assert jobs.update_warehouse(wh).count() == facts + stored
    counted = wh.linked_facts().groupBy("report_id").agg(F.count("*").alias("linked"))
    assert wh.summary().join(counted, "report_id", "left").where("not linked <=> total_transactions").count() == 0
    assert jobs.update_warehouse(wh).count() == 0


def test_churn_risk_follows_habits_and_ignores_later_batches(spark):
    quarter, day = dt.date(2025, 4, 1), dt.timedelta(days=1)
    rows = []
    for user in range(120):
        # Made-up subscribers: a third of them use the service rarely and then stop, in changing quarters.
        stops = dt.date(2024, 10, 1) if user % 9 == 0 else dt.date(2025, 1, 1) if user % 9 == 3 else quarter
        date = dt.date(2024, 7, 1) + day * (user % 5)
        while date < dt.date(2025, 7, 1) and (user % 3 or date < stops):
            fading = user % 3 == 0 and (stops - date).days < 90
            rows.append((user, date, dt.datetime.combine(date + day, dt.time())))
            date += day * (40 if fading else 6)
    facts = spark.createDataFrame(rows, "user_id bigint, transaction_date date, loaded_at timestamp_ntz")
    subscribers = spark.range(120).select("id", F.lit(None).cast("date").alias("end_date"))
    scored = churn_risk(facts, subscribers, quarter).collect()
    gone, there = ([r["score"] for r in scored if r["stopped"] == kind] for kind in (True, False))
    assert gone and there and min(gone) > max(there)
    earlier = facts.where("loaded_at < timestamp_ntz'2025-04-01'")
    again = {r["user_id"]: r["score"] for r in churn_risk(earlier, subscribers, quarter).collect()}
    assert again == pytest.approx({r["user_id"]: r["score"] for r in scored})
