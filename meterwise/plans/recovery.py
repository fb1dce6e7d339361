"""Jobs that give usage a second chance: late rows, failed batches row by row, rejects after corrections.

The last two only append to the warehouse, and what they append counts once their run
is committed.  Running them again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.config import ScratchSpace
from meterwise.operators.batches import COMPLETED, FAILED
from meterwise.operators.lookup import classify, rejects_from_classified
from meterwise.operators.profiles import near_miss_keys
from meterwise.operators.recovery import STORED, correct_near_misses, storage_outcomes
from meterwise.plans import jobs
from meterwise.sources.warehouse import BATCH_RUNS, Warehouse

REPROCESS_JOB = "reject_reprocess"


def _stored_amount() -> F.Column:
    return F.when(F.col("outcome") == STORED, F.col("amount_exact")).cast(schemas.MONEY).alias("amount")


def retry_failed_batches(wh: Warehouse, clock: jobs.Clock = jobs.system_clock) -> DataFrame:
    """Load the staged batches that failed, setting aside only their faulty rows.

    Rows that fail a lookup go to the rejects; undated, overflowing and repeated
    ones go to the quarantine; the rest become facts.  Returns one row per
    distinct staged row with its outcome and, if stored, its amount.
    """
    start, deliveries = clock(), wh.deliveries()
    scratch = ScratchSpace(wh.spark, "retry")
    failed = scratch(wh.batch_outcomes().where(F.col("status") == FAILED).select("batch_id"))
    staged = wh.staging(deliveries).join(failed, "batch_id", "left_semi").distinct()
    rows = scratch(classify(staged, wh.dimensions()), "classified")
    stored_keys = wh.fact_keys(jobs.staged_months(rows))
    rows = scratch(storage_outcomes(rows, stored_keys, within=["batch_id"]), "judged")
    stored, rejected = F.col("outcome") == STORED, F.col("reason").isNotNull()
    batches = rows.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.lit(COMPLETED).alias("status"),
        F.count_if(stored).alias("records_processed"),
        F.count_if(~stored).alias("errors_logged"),
    )

    def write(load_id: F.Column) -> None:
        jobs.append_facts(wh, rows.where(stored), load_id)
        jobs.append_rows(wh, "rejects", rejects_from_classified(rows.where(rejected)), load_id)
        faulty = rows.where(~stored & ~rejected).select(*schemas.QUARANTINE.fieldNames())
        jobs.append_rows(wh, "quarantine", faulty, load_id)

    jobs.record_load(wh, batches, write, start, clock)
    others = wh.staging(deliveries).join(failed, "batch_id", "left_anti").select(*schemas.USAGE_STAGED.fieldNames())
    if not others.isEmpty():  # delivered since the last load, which has yet to take them in
        jobs.stage(wh, others)
    jobs.drain_staging(wh, deliveries)
    outcome = F.when(rejected, "rejected").otherwise(F.col("outcome")).alias("outcome")
    return rows.select("transaction_id", "batch_id", "transaction_datetime", outcome, _stored_amount())


def reprocess_rejects(wh: Warehouse, clock: jobs.Clock = jobs.system_clock) -> DataFrame:
    """Correct subscribers' near-miss plans and cities, then store the rejects that now resolve.

    Stored rows leave the rejects; the others stay as they are.  Returns one row
    per reject with its original reason, its outcome and, if stored, its amount.
    """
    run = jobs.open_run(wh, REPROCESS_JOB, clock())
    scratch = ScratchSpace(wh.spark, "reprocess")
    try:
        dims = wh.dimensions()
        near_misses = near_miss_keys(dims.subscribers, dims.plans, dims.cities)
        # Stored aside first, since it is read from the folder about to be overwritten.
        corrected = scratch(correct_near_misses(dims.subscribers, near_misses), "subscribers")
        corrected.write.mode("overwrite").parquet(wh.path("dimensions", "subscribers"))

        arrivals = wh.batch_runs().groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"))
        rejects = wh.stored_rejects().withColumnsRenamed(
            {"amount": "usage_amount", "reason": "first_reason", "load_id": "reject_load"}
        )
        rejects = rejects.drop("mo_key", "error_description").join(arrivals, "batch_id")
        rows = scratch(classify(rejects, wh.dimensions()), "classified")
        stored_keys = wh.fact_keys(jobs.staged_months(rows))
        rows = scratch(storage_outcomes(rows, stored_keys), "judged")

        stored, load_id = rows.where(F.col("outcome") == STORED), F.lit(run.first()["job_id"])
        n_stored = jobs.append_facts(wh, stored, load_id)
        resolved = stored.select("batch_id", load_id.alias("load_id"), "reject_load", "error_id")
        resolved.write.mode("append").parquet(wh.path("resolved_rejects"))
        commit = stored.groupBy(load_id.alias("job_id"), "batch_id").agg(
            F.min("loaded_at").alias("loaded_at"),
            F.lit(COMPLETED).alias("status"),
            F.count("*").alias("records_processed"),
            F.lit(0).cast("bigint").alias("errors_logged"),
        )
        commit.select(*BATCH_RUNS.fieldNames()).write.mode("append").parquet(wh.path("ledger", "batch_runs"))
    except Exception:
        jobs.close_run(wh, run, clock(), FAILED, None, None)
        raise
    jobs.close_run(wh, run, clock(), COMPLETED, n_stored, rows.count() - n_stored)
    return rows.select(
        "transaction_id", "batch_id", "transaction_datetime", F.col("first_reason").alias("reason"), "outcome", _stored_amount()
    )


def take_late_rows(wh: Warehouse, late: DataFrame, clock: jobs.Clock = jobs.system_clock) -> DataFrame:
    """Load rows that reached their batch after it was loaded; return what became of each.

    ``late`` has the staging columns, with the arrival of the row as loaded_at.  One
    row per distinct row but for that time: 'repeated' if its batch had it already,
    'failed' if the batch now fails, 'rejected' or 'stored', with the stored amount.
    """
    columns = [name for name in schemas.USAGE_STAGED.fieldNames() if name != "loaded_at"]
    scratch = ScratchSpace(wh.spark, "late-rows")
    rows = scratch(late.select(*columns).distinct())
    had = jobs.held_like(wh, rows, scratch).unionByName(wh.staging().select(*columns))
    had = had.select([F.col(name).alias(f"had_{name}") for name in columns])
    repeated = scratch(rows.join(had, [rows[name].eqNullSafe(had[f"had_{name}"]) for name in columns], "left_semi"))

    jobs.stage(wh, late)
    jobs.load_batch(wh, clock)
    status = wh.batch_outcomes().select("batch_id", "status")
    fresh = classify(rows.exceptAll(repeated), wh.dimensions()).join(status, "batch_id")
    outcome = F.when(F.col("status") == FAILED, "failed").when(F.col("reason").isNotNull(), "rejected").otherwise(STORED)
    shown = ["transaction_id", "batch_id", "transaction_datetime", "outcome"]
    fresh = fresh.withColumn("outcome", outcome).select(*shown, _stored_amount())
    return fresh.unionByName(repeated.withColumn("outcome", F.lit("repeated")).select(*shown, F.lit(None).cast(schemas.MONEY).alias("amount")))
