"""Jobs that write the warehouse: dimensions, staging, batch load, summary refresh.

Every job appends its runs to the ledger (``runs`` and ``run_logs``) with a
real start and end time from an injectable clock, and failed runs stay in the
ledger.  Writes are idempotent per unit of work: a batch owns its
``batch_id`` folders in facts and rejects, a refresh owns the months it
touches in the summary, so a retry after a lost executor or a crash rewrites
the same folders instead of adding rows.  One writer per table is assumed; a
reader may see a batch half-written while its load runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.config import ScratchSpace, delete_path
from meterwise.functions.columns import month_key, rtrim_blanks
from meterwise.operators import audit
from meterwise.operators.batches import COMPLETED, FAILED
from meterwise.operators.lookup import facts_from_classified
from meterwise.operators.quality import dimension_checks
from meterwise.operators.summary import (
    SUMMARY_COLUMNS,
    daily_summary,
    daily_summary_all_dates,
    link_facts_to_summary,
)
from meterwise.plans.loading import LoadEvaluation, evaluate_load
from meterwise.sources.calendar import calendar_dimension
from meterwise.sources.tables import Dimensions, stage_transactions
from meterwise.sources.warehouse import (
    BATCH_RUNS,
    FACT_SOURCE,
    REFRESH_RANGES,
    REFRESHED_LOADS,
    REJECTS_REPLACED,
    WITHDRAWN,
    Warehouse,
)

#: Deliveries of this name hold failed batches, which only a new delivery or a retry can change.
WAITING = "waiting-"

Clock = Callable[[], dt.datetime | F.Column]


def system_clock() -> dt.datetime:
    """The current UTC time without a zone, the default clock of every job."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


# ---------------------------------------------------------------- ledger


def _job_id(name: str, token: str, extra: F.Column | None = None) -> F.Column:
    """A 63-bit run id hashed from the job name, a per-invocation token and ``extra``."""
    parts = [F.lit(name), F.lit(token)] + ([extra] if extra is not None else [])
    return F.abs(F.xxhash64(*parts) % F.lit(2**62))


def append_runs(wh: Warehouse, runs: DataFrame, event: str = "finish") -> None:
    """Append run events to the ledger, and closing messages for finished runs.

    ``runs`` has the job_control columns.  A finish event of a run not
    marked Running gets one log message, whose log_id reuses the job_id.
    """
    runs = runs.select(*schemas.JOB_CONTROL.fieldNames())
    runs.withColumn("event", F.lit(event)).write.mode("append").parquet(wh.path("ledger", "runs"))
    if event != "finish":
        return
    logs = audit.run_log_messages(runs, "end_time").select(
        F.col("job_id").alias("log_id"),
        "job_id",
        F.coalesce("end_time", F.localtimestamp().cast("timestamp_ntz")).alias("log_timestamp"),
        "message",
    )
    logs.write.mode("append").parquet(wh.path("ledger", "run_logs"))


def close_runs(wh: Warehouse, runs: DataFrame) -> None:
    """Record finished runs with their closing messages, then drop ledger records over 30 days old."""
    append_runs(wh, runs)
    now = runs.agg(F.max("end_time")).first()[0]
    if now is None:
        return
    old = F.lit(now - audit.RETENTION).cast("timestamp_ntz")
    stale = [wh.runs().where(F.col("start_time") < old), wh.run_logs().where(F.col("log_timestamp") < old)]
    if not all(records.isEmpty() for records in stale):
        apply_retention(wh, now)


def _run_row(wh: Warehouse, name: str, start: dt.datetime) -> DataFrame:
    token = uuid.uuid4().hex
    return wh.spark.range(1).select(
        _job_id(name, token).alias("job_id"),
        F.lit(name).alias("job_name"),
        F.lit(start).cast("timestamp_ntz").alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("end_time"),
        F.lit(audit.RUNNING).alias("status"),
        F.lit(None).cast("long").alias("records_processed"),
        F.lit(None).cast("long").alias("errors_logged"),
    )


def open_run(wh: Warehouse, name: str, start: dt.datetime) -> DataFrame:
    """Record the start of a run; returns its one-row record."""
    row = _run_row(wh, name, start)
    append_runs(wh, row, event="start")
    return row


def close_run(wh: Warehouse, row: DataFrame, end: dt.datetime, status: str,
               processed: int | None, errors: int | None) -> int:
    close_runs(wh, row.select(
        "job_id",
        "job_name",
        "start_time",
        F.lit(end).cast("timestamp_ntz").alias("end_time"),
        F.lit(status).alias("status"),
        F.lit(processed).cast("long").alias("records_processed"),
        F.lit(errors).cast("long").alias("errors_logged"),
    ))
    return int(row.first()["job_id"])


def import_ledger(wh: Warehouse, runs: DataFrame, logs: DataFrame) -> None:
    """Append an existing run ledger (job_control and job_logs rows) to the warehouse's."""
    runs.select(*schemas.JOB_CONTROL.fieldNames(), F.lit("finish").alias("event")).write.mode(
        "append"
    ).parquet(wh.path("ledger", "runs"))
    logs.select(*schemas.JOB_LOGS.fieldNames()).write.mode("append").parquet(wh.path("ledger", "run_logs"))


def apply_retention(wh: Warehouse, now: dt.datetime) -> None:
    """Rewrite the ledger keeping runs and messages not older than 30 days at ``now``.

    The kept rows are written to a scratch table first, since they are read
    from the folders about to be overwritten.
    """
    runs, logs = audit.retained(wh.runs(), wh.run_logs(), now)
    with ScratchSpace(wh.spark, "retention") as scratch:
        runs, logs = scratch(runs, "runs"), scratch(logs, "logs")
        # Runs are rewritten folded, one finish event each (an open run keeps status Running).
        runs.withColumn("event", F.lit("finish")).write.mode("overwrite").parquet(wh.path("ledger", "runs"))
        logs.write.mode("overwrite").parquet(wh.path("ledger", "run_logs"))


# ---------------------------------------------------------------- dimensions


def load_dimensions(wh: Warehouse, dims: Dimensions) -> DataFrame:
    """Write the four dimensions with declared schemas; return their violations.

    Trailing blanks are removed from city codes; no row is dropped.
    """
    cities = dims.cities.withColumn("code", rtrim_blanks("code"))
    subscribers = dims.subscribers.withColumn("city_code", rtrim_blanks("city_code"))
    for name, df, schema in [
        ("cities", cities, schemas.CITIES),
        ("plans", dims.plans, schemas.PLANS),
        ("services", dims.services, schemas.SERVICES),
        ("subscribers", subscribers, schemas.SUBSCRIBERS),
    ]:
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
            "overwrite"
        ).parquet(wh.path("dimensions", name))
    return dimension_checks(dims)


def write_calendar(wh: Warehouse, start: dt.date | None = None, end: dt.date | None = None) -> None:
    """Write the calendar dimension (2024-2025 unless other bounds are given)."""
    kwargs = {k: v for k, v in {"start": start, "end": end}.items() if v is not None}
    calendar_dimension(wh.spark, **kwargs).coalesce(1).write.mode("overwrite").parquet(
        wh.path("calendar")
    )


def stage(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Write a delivered feed into the staging table as one new delivery folder."""
    delivery = uuid.uuid4().hex[:16]
    stage_transactions(raw).write.parquet(wh.path("staging", f"delivery={delivery}"))
    wh.staged_deliveries.append(delivery)
    return wh.staging()


# ---------------------------------------------------------------- batch load


@dataclass
class LoadResult:
    """What a load run decided, one row per batch that it looked at."""

    outcome: DataFrame


def load_batch(wh: Warehouse, clock: Clock = system_clock) -> LoadResult:
    """Load whatever is staged, so that facts, rejects and outcomes are those of one load of all rows ever delivered.

    Rows failing a lookup go to rejects, the rest are priced into facts
    partitioned by mo_key; a batch with an undated fact, an overflowing
    amount or a repeated fact key writes nothing and waits in staging.

    Rows may reach a batch that is loaded already.  Those it holds are dropped,
    others are added to it.  If they make it fail, its facts and rejects are
    withdrawn and all its rows wait in staging.  Stored batches that share a fact
    key with staged rows are decided again, in order of arrival.

    Each batch whose state changes appends one run and one log message; the run
    records commit all changes at once.  Staging is drained after that.  Without new
    deliveries nothing is read and nothing changes.  For a replay, ``clock`` may give
    a column of the batches, such as their ``loaded_at``, instead of a time.
    """
    start, deliveries = clock(), wh.deliveries()
    scratch = ScratchSpace(wh.spark, "outcome")
    if all(name.startswith(WAITING) for name in deliveries):
        return LoadResult(wh.spark.createDataFrame([], "batch_id bigint, loaded_at timestamp_ntz, status string"))
    before = scratch(wh.batch_outcomes()).withColumnRenamed("status", "status_before")
    with ScratchSpace(wh.spark, "staged") as work:
        staged, stored = wh.staging(deliveries), before.where(F.col("status_before") == COMPLETED)
        first = before.isEmpty()
        if not first:
            staged = work(add_to_batches(wh, staged, before.select("batch_id", "loaded_at"), stored.select("batch_id"), work))
        ev = evaluate_load(staged, wh.dimensions(), None if first else wh.fact_keys(staged_months(staged)))

        # Stored batches met only through a fact key have no staged rows; they change only if they fail.
        present = ev.classified.select("batch_id").distinct().withColumn("staged", F.lit(True))
        outcome = ev.outcome.join(before.select("batch_id", "status_before"), "batch_id", "left").join(present, "batch_id", "left")
        completes = (F.col("status") == COMPLETED) & F.col("staged")
        changed = completes | (F.col("status") != F.coalesce("status_before", F.lit("")))
        outcome = scratch(outcome.withColumn("changed", F.coalesce(changed, F.lit(False))))

        failed = outcome.where(F.col("status") == FAILED)
        waiting = ev.classified.join(failed, "batch_id", "left_semi").select(*schemas.USAGE_STAGED.fieldNames())
        undone = None
        if not first:
            again = outcome.where("changed").join(stored.select("batch_id"), "batch_id", "left_semi")
            undone = work(undone_loads(wh, again))
            withdrawn = again.where(F.col("status") == FAILED).select("batch_id", "loaded_at")
            if not withdrawn.isEmpty():
                back = wh.delivered_rows().join(withdrawn, "batch_id").select(*waiting.columns)
                waiting = waiting.unionByName(back).distinct()
        # Kept before the commit: rows that a crash leaves staged twice count once.
        waits = f"{WAITING}{uuid.uuid4().hex[:12]}"
        waiting.write.parquet(wh.path("staging", f"delivery={waits}"))
        runs = outcome.where("changed")
        if not runs.isEmpty():
            record_load(wh, runs, lambda load_id: _write_load(wh, ev, load_id), start, clock, undone)
        ev.scratch.remove()
    drain_staging(wh, deliveries)
    return LoadResult(outcome)


def staged_months(staged: DataFrame) -> list[int | None]:
    """Month keys of the staged rows, a short list."""
    return [row[0] for row in staged.select(month_key("transaction_datetime")).distinct().collect()]


def add_to_batches(wh: Warehouse, staged: DataFrame, known: DataFrame, stored: DataFrame, work: ScratchSpace) -> DataFrame:
    """Staged rows as a load has to judge them, given what their batches hold already.

    A batch keeps the arrival time of its first rows.  Rows that a stored batch
    holds are left out.  A stored batch that gets new rows brings back its rejects,
    since they are numbered together with the new ones.
    """
    arrivals = staged.groupBy("batch_id").agg(F.min("loaded_at").alias("staged_at"))
    arrivals = arrivals.join(known, "batch_id", "left").select("batch_id", F.coalesce("loaded_at", "staged_at").alias("loaded_at"))
    columns = [name for name in staged.columns if name != "loaded_at"]
    rows = staged.select(*columns).distinct()
    late = rows.join(stored, "batch_id", "left_semi")
    held = held_like(wh, late, work).select([F.col(name).alias(f"held_{name}") for name in columns])
    # Equal in every column, NULLs included; rows without a batch_id or id don't occur.
    same = [rows[name].eqNullSafe(held[f"held_{name}"]) for name in columns]
    new = rows.join(held, same, "left_anti")
    grown = new.join(stored, "batch_id", "left_semi").select("batch_id").distinct()
    back = wh.stored_rejects().withColumnRenamed("amount", "usage_amount").join(grown, "batch_id", "left_semi").select(*columns)
    return new.unionByName(back).join(arrivals, "batch_id").select(*staged.columns)


def held_like(wh: Warehouse, rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Rows of stored batches that share month and id with some of ``rows``."""
    # Stored aside, so that Spark knows how few ids there are before it shuffles all stored rows.
    ids = scratch(rows.select(F.col("transaction_id").alias("wanted_id")).distinct(), "ids")
    held = wh.delivered_rows(staged_months(rows))
    return held.join(ids, held.transaction_id.eqNullSafe(ids.wanted_id), "left_semi")


def undone_loads(wh: Warehouse, again: DataFrame) -> DataFrame:
    """Ledger records that take back earlier loads of the batches in ``again``, decided anew.

    All of a failing batch's loads are withdrawn; one that completes keeps its
    facts, and its new load holds all its rejects.
    """
    loads = wh.loads().where("completed and not withdrawn").select("batch_id", "load_id")
    record = F.when(F.col("status") == FAILED, WITHDRAWN).otherwise(REJECTS_REPLACED)
    return loads.join(again, "batch_id").select(
        F.col("load_id").alias("job_id"),
        "batch_id",
        "loaded_at",
        record.alias("status"),
        F.lit(None).cast("long").alias("records_processed"),
        F.lit(None).cast("long").alias("errors_logged"),
    )


def record_load(
    wh: Warehouse,
    outcome: DataFrame,
    write: Callable[[F.Column], None],
    start: dt.datetime | F.Column,
    clock: Clock,
    undone: DataFrame | None = None,
) -> None:
    """Run ``write`` as one ledger run for each batch of ``outcome``.

    ``write`` gets the column that tags a batch's rows with its run.  They count
    as stored once the run is committed, after all is written; what ``undone``
    records about earlier loads takes effect at the same moment.
    """
    load_id = _job_id(audit.LOAD_JOB, uuid.uuid4().hex, F.col("batch_id"))
    scratch = ScratchSpace(wh.spark, "load-runs")
    started = scratch(
        outcome.select(
            load_id.alias("job_id"),
            F.lit(audit.LOAD_JOB).alias("job_name"),
            F.lit(start).cast("timestamp_ntz").alias("start_time"),
            F.lit(None).cast("timestamp_ntz").alias("end_time"),
            F.lit(audit.RUNNING).alias("status"),
            F.lit(None).cast("long").alias("records_processed"),
            F.lit(None).cast("long").alias("errors_logged"),
            "batch_id",
            "loaded_at",
            F.col("status").alias("outcome"),
            F.col("records_processed").alias("n_facts"),
            F.col("errors_logged").alias("n_rejects"),
        )
    )
    append_runs(wh, started, event="start")

    def ended() -> DataFrame:
        return started.withColumn("end_time", F.lit(clock()).cast("timestamp_ntz"))

    try:
        write(load_id)
    except Exception:
        close_runs(wh, ended().withColumn("status", F.lit(FAILED)))
        raise
    runs = ended().withColumns(
        {"status": F.col("outcome"), "records_processed": F.col("n_facts"), "errors_logged": F.col("n_rejects")}
    )
    # This append, of one file, commits the rows written above; a run closes only after it.
    commit = runs.select(*BATCH_RUNS.fieldNames())
    commit = commit if undone is None else commit.unionByName(undone)
    commit.coalesce(1).write.mode("append").parquet(wh.path("ledger", "batch_runs"))
    close_runs(wh, runs)
    scratch.remove()


def append_rows(wh: Warehouse, name: str, rows: DataFrame, load_id: F.Column) -> int:
    """Append ``rows`` to a monthly table, tagged with their load id; return how many were written.

    Rows are written where they are read, not shuffled by month first, so each task
    adds a file to every month it holds.
    """
    # The row count is observed on the write itself, not by a second pass.
    seen = Observation(f"{name}_written")
    rows.withColumn("load_id", load_id).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(
        "mo_key"
    ).parquet(wh.path(name))
    return seen.get["rows"]


def append_facts(wh: Warehouse, classified: DataFrame, load_id: F.Column) -> int:
    """Append the facts of classified rows; return how many were written."""
    facts = facts_from_classified(classified, *FACT_SOURCE).drop("transaction_time")
    return append_rows(wh, "facts", facts, load_id)


def _write_load(wh: Warehouse, ev: LoadEvaluation, load_id: F.Column) -> None:
    """Append facts and rejects tagged with their load id; check the written counts."""
    written = {
        "facts": append_facts(wh, ev.kept, load_id),
        "rejects": append_rows(wh, "rejects", ev.rejects, load_id),
    }
    expected = ev.outcome.agg(
        F.coalesce(F.sum("records_processed"), F.lit(0)).alias("facts"),
        F.coalesce(F.sum("errors_logged"), F.lit(0)).alias("rejects"),
    ).first()
    if (written["facts"], written["rejects"]) != (expected["facts"], expected["rejects"]):
        raise RuntimeError(
            f"load wrote {written} rows but the batch outcome counts {expected.asDict()}; "
            "nothing is committed"
        )


def drain_staging(wh: Warehouse, deliveries: list[str]) -> None:
    """Empty the named deliveries, whose rows are stored or wait in a newer one.

    Those of this process are removed with their folder, others are overwritten
    with an empty table.
    """
    for delivery in deliveries:
        path = wh.path("staging", f"delivery={delivery}")
        if delivery in wh.staged_deliveries:
            delete_path(wh.spark, path)
            wh.staged_deliveries.remove(delivery)
        else:
            wh.spark.createDataFrame([], schemas.USAGE_STAGED).coalesce(1).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- summary


def months_between(start: dt.date, end: dt.date) -> list[int]:
    """Month keys from the month of ``start`` to that of ``end`` inclusive."""
    keys = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        keys.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return keys


def replace_days(wh: Warehouse, fresh: DataFrame, in_scope: F.Column, months: list[int]) -> None:
    """Replace the summary rows selected by ``in_scope`` with ``fresh``.

    Only the listed months are rewritten: their rows outside the scope are
    carried over, written to a scratch table first because they are read from
    the folders about to be overwritten.  A month left with no rows is overwritten
    with an empty file.
    """
    if not months:
        return
    with ScratchSpace(wh.spark, "summary-replace") as scratch:
        kept = wh.summary().where(F.col("mo_key").isin(months) & ~in_scope)
        merged = scratch(kept.unionByName(fresh.select(*SUMMARY_COLUMNS)), "merged")
        present = {r["mo_key"] for r in merged.select("mo_key").distinct().toLocalIterator()}
        merged.hint("rebalance", "mo_key").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("mo_key").parquet(wh.path("summary"))
        for mo in months:
            if mo not in present:
                merged.limit(0).drop("mo_key").write.mode("overwrite").parquet(wh.path("summary", f"mo_key={mo}"))


def replace_date_range(wh: Warehouse, fresh: DataFrame, start: dt.date, end: dt.date) -> None:
    """Replace the summary days in [start, end] with ``fresh`` (rows of those days)."""
    if start > end:
        return
    lo, hi = start.strftime("%Y%m%d"), end.strftime("%Y%m%d")
    replace_days(wh, fresh, F.col("day_key").between(lo, hi), months_between(start, end))


def refresh_summary(
    wh: Warehouse, start: str | dt.date, end: str | dt.date, clock: Clock = system_clock
) -> DataFrame:
    """Rebuild the summary for [start, end] from stored facts; return the range's rows.

    A reversed range changes nothing.  The run (or its failure) is recorded in
    the ledger, and the range in ``ledger/refresh_ranges``.
    """
    start, end = _as_date(start), _as_date(end)
    run = open_run(wh, audit.SUMMARY_JOB, clock())
    lo, hi = start.strftime("%Y%m%d"), end.strftime("%Y%m%d")
    try:
        if start <= end:
            with ScratchSpace(wh.spark, "summary-fresh") as scratch:
                fresh = scratch(daily_summary(wh.facts(), wh.dimensions(), start, end))
                replace_date_range(wh, fresh, start, end)
                written = fresh.count()
        else:
            written = 0
    except Exception:
        close_run(wh, run, clock(), FAILED, None, None)
        raise
    job_id = close_run(wh, run, clock(), COMPLETED, written, None)
    wh.spark.createDataFrame([(job_id, start, end, COMPLETED)], REFRESH_RANGES).write.mode(
        "append"
    ).parquet(wh.path("ledger", "refresh_ranges"))
    return wh.summary().where(
        F.col("mo_key").between(start.year * 100 + start.month, end.year * 100 + end.month)
        & F.col("day_key").between(lo, hi)
    )


def refresh_late_days(
    wh: Warehouse,
    loaded_from: dt.datetime,
    loaded_to: dt.datetime,
    clock: Clock = system_clock,
) -> DataFrame:
    """Recompute the summary days touched by batches loaded in [loaded_from, loaded_to).

    The touched days are the transaction dates of those batches' facts,
    however late they arrived; each is recomputed whole from all facts of
    batches loaded before ``loaded_to``, so ids stay consistent within the day.
    """
    arrivals = _batch_arrivals(wh)
    new_batches = arrivals.where(
        (F.col("loaded_at") >= F.lit(loaded_from).cast("timestamp_ntz"))
        & (F.col("loaded_at") < F.lit(loaded_to).cast("timestamp_ntz"))
    ).select("batch_id")
    eligible = arrivals.where(F.col("loaded_at") < F.lit(loaded_to).cast("timestamp_ntz")).select(
        "batch_id"
    )
    facts = wh.facts()
    touched = facts.join(new_batches, "batch_id", "left_semi")
    return refresh_days(
        wh, touched, facts.join(eligible, "batch_id", "left_semi"), clock
    )


def refresh_days(
    wh: Warehouse,
    touched: DataFrame,
    facts: DataFrame | None = None,
    clock: Clock = system_clock,
) -> DataFrame:
    """Recompute whole summary days: those of the transaction dates in ``touched``.

    Each day is rebuilt from every fact of that day in ``facts`` (default: all
    stored facts), replaced in the summary, and the rows of the touched days
    are returned.  Only the months holding those days are rewritten.
    """
    run = open_run(wh, audit.SUMMARY_JOB, clock())
    try:
        facts = wh.facts() if facts is None else facts
        with ScratchSpace(wh.spark, "touched-days") as scratch:
            days = scratch(touched.select("transaction_date", "mo_key").distinct(), "touched")
            pairs = [(r["transaction_date"], r["mo_key"]) for r in days.toLocalIterator()]
            months = sorted({mo for _, mo in pairs})
            day_keys = sorted({d.strftime("%Y%m%d") for d, _ in pairs})
            scope = days.select("transaction_date")
            recompute = facts.where(F.col("mo_key").isin(months)).join(scope, "transaction_date", "left_semi")
            fresh = scratch(daily_summary_all_dates(recompute, wh.dimensions()), "fresh")
            replace_days(wh, fresh, F.col("day_key").isin(day_keys), months)
            written = fresh.count()
    except Exception:
        close_run(wh, run, clock(), FAILED, None, None)
        raise
    close_run(wh, run, clock(), COMPLETED, written, None)
    return wh.summary().where(F.col("mo_key").isin(months) & F.col("day_key").isin(day_keys))


def refresh_new_days(wh: Warehouse, clock: Clock = system_clock) -> DataFrame:
    """Recompute the summary days of all loads and withdrawals since the last such refresh; return their rows."""
    with ScratchSpace(wh.spark, "loads-to-refresh") as scratch:
        loads = scratch(wh.loads_to_refresh())
        if loads.isEmpty():
            return wh.summary().where("false")
        rows = refresh_days(wh, wh.facts_of(loads), clock=clock)
        loads.select(*REFRESHED_LOADS.fieldNames()).write.mode("append").parquet(wh.path("ledger", "refreshed_loads", "summary"))
    return rows


def refresh_months(wh: Warehouse, table: str, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep a monthly table derived from facts up to date; return it.

    ``compute`` gets the facts of whole months and gives their rows, with mo_key.
    Only months whose facts changed since the last call are read and written.
    """
    with ScratchSpace(wh.spark, f"{table}-refresh") as scratch:
        loads = scratch(wh.loads_to_refresh(table))
        months = [] if loads.isEmpty() else [row[0] for row in wh.facts_of(loads).select("mo_key").distinct().collect()]
        fresh = compute(wh.facts().where(F.col("mo_key").isin(months)))
        if months:
            fresh = scratch(fresh)
            fresh.hint("rebalance", "mo_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "mo_key"
            ).parquet(wh.path(table))
            left = {row[0] for row in fresh.select("mo_key").distinct().collect()}
            for month in set(months) - left:
                fresh.limit(0).drop("mo_key").write.mode("overwrite").parquet(wh.path(table, f"mo_key={month}"))
            loads.select(*REFRESHED_LOADS.fieldNames()).write.mode("append").parquet(wh.path("ledger", "refreshed_loads", table))
    return wh.read_or_empty(fresh.schema, table)


def update_warehouse(wh: Warehouse, clock: Clock = system_clock) -> DataFrame:
    """Load whatever is staged, refresh the days it touches, link those days' facts.

    Returns transaction_id, mo_key, batch_id and report_id of every stored fact on
    a touched day.  Days of loads that an interrupted update left unrefreshed are
    caught up too; without new deliveries nothing changes.
    """
    load_batch(wh, clock)
    fresh = ScratchSpace(wh.spark, "touched-summary")(refresh_new_days(wh, clock))
    day = F.date_format("transaction_date", "yyyyMMdd")
    months = [row.mo_key for row in fresh.select("mo_key").distinct().collect()]
    facts = wh.facts().where(F.col("mo_key").isin(months)).withColumn("day_key", day)
    facts = facts.join(fresh.select("day_key").distinct(), "day_key", "left_semi").drop("day_key")
    return link_facts_to_summary(facts, fresh, wh.dimensions())


def _batch_arrivals(wh: Warehouse) -> DataFrame:
    """batch_id and loaded_at of every completed batch in the ledger."""
    return wh.batch_outcomes().where(F.col("status") == COMPLETED).select("batch_id", "loaded_at")


def backfill_summary(
    wh: Warehouse, start: str | dt.date, end: str | dt.date, clock: Clock = system_clock
) -> DataFrame:
    """Refresh the summary one calendar month at a time, resuming after a stop.

    Months whose exact sub-range was refreshed after facts last changed, by
    whatever job, are skipped, so a restart continues from the first month not done and facts
    loaded since are never left out.
    """
    start, end = _as_date(start), _as_date(end)
    done = set()
    if wh.exists("ledger", "refresh_ranges"):
        loads = wh.runs().join(wh.batch_runs().select("job_id"), "job_id", "left_semi")
        last_load = loads.agg(F.max("end_time")).first()[0] or dt.datetime.min
        refreshes = wh.refresh_ranges().where(F.col("status") == COMPLETED)
        fresh = refreshes.join(wh.runs().where(F.col("start_time") >= F.lit(last_load)).select("job_id"), "job_id")
        done = {(r["range_start"], r["range_end"]) for r in fresh.toLocalIterator()}
    for lo, hi in month_slices(start, end):
        if (lo, hi) not in done:
            refresh_summary(wh, lo, hi, clock)
    return wh.summary().where(
        F.col("day_key").between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d"))
    )


def month_slices(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """[start, end] cut at month boundaries."""
    out = []
    lo = start
    while lo <= end:
        nxt = dt.date(lo.year + (lo.month == 12), lo.month % 12 + 1, 1)
        hi = min(end, nxt - dt.timedelta(days=1))
        out.append((lo, hi))
        lo = nxt
    return out


# ---------------------------------------------------------------- end to end

SUMMARY_RANGE = (dt.date(2024, 1, 1), dt.date(2025, 1, 1))


def build_warehouse(
    wh: Warehouse,
    dims: Dimensions,
    raw_usage: DataFrame,
    summary_range: tuple[dt.date, dt.date] = SUMMARY_RANGE,
    clock: Clock = system_clock,
) -> DataFrame:
    """Dimensions, calendar, staging, load of every batch and one summary refresh.

    Returns one row of control totals.
    """
    load_dimensions(wh, dims)
    write_calendar(wh)
    stage(wh, raw_usage)
    staged_rows = wh.spark.read.parquet(wh.path("staging", f"delivery={wh.staged_deliveries[-1]}")).count()
    load_batch(wh, clock)
    refresh_summary(wh, summary_range[0], summary_range[1], clock)
    links = wh.linked_facts().agg(F.count("*").alias("facts"), F.count("report_id").alias("linked_facts")).first()
    summary = wh.summary()
    spark = wh.spark
    totals = summary.agg(
        F.count("*").alias("summary_rows"),
        F.sum("total_spent").cast("decimal(38,2)").alias("total_spent"),
    ).first()
    row = {
        "staged_rows": staged_rows,
        "facts": links["facts"],
        "rejects": wh.rejects().count(),
        "failed_batches": wh.batch_outcomes().where(F.col("status") == FAILED).count(),
        "summary_rows": totals["summary_rows"],
        "total_spent": totals["total_spent"],
        "linked_facts": links["linked_facts"],
    }
    return spark.createDataFrame(
        [row],
        "staged_rows bigint, facts bigint, rejects bigint, failed_batches bigint, "
        "summary_rows bigint, total_spent decimal(38,2), linked_facts bigint",
    )
