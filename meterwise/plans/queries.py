"""One entry function per warehouse query: ``f(spark, folder) -> DataFrame``.

``folder`` holds the raw tables as ``<name>.parquet``.  Read-only queries
derive what they need from the raw tables; queries about stored tables run
the real jobs into a fresh warehouse under the session's shared folder and
read the result back.  Fixed parameters (date ranges, clocks) are the ones the
warehouse's standard runs use and are stated next to each function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.config import ScratchSpace, configure, new_run_folder
from meterwise.operators import analytics, audit, churn, lookup, profiles, quality, recommendations, summary
from meterwise.plans import billing, jobs, layout, recovery
from meterwise.plans.loading import evaluate_load
from meterwise.sources import generator, sinks
from meterwise.sources.calendar import calendar_dimension
from meterwise.sources.tables import read_dimensions, read_staged, read_table
from meterwise.sources.warehouse import Warehouse

# The summary range of the warehouse's standard refresh: both ends inclusive.
SUMMARY_START = dt.date(2024, 1, 1)
SUMMARY_END = dt.date(2025, 1, 1)
# Clock readings used by ledger views.
LEDGER_NOW = dt.datetime(2025, 7, 2)
RETENTION_NOW = dt.datetime(2025, 7, 1)


def _setup(spark: SparkSession, folder: str):
    configure(spark)
    return read_dimensions(spark, folder), read_staged(spark, folder)


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    dims, staged = _setup(spark, folder)
    return evaluate_load(staged, dims).facts


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    dims, staged = _setup(spark, folder)
    facts = evaluate_load(staged, dims).facts
    return summary.daily_summary(facts, dims, SUMMARY_START, SUMMARY_END)


def _raw_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    configure(spark)
    return {n: read_table(spark, folder, n) for n in names}


def _loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A fresh warehouse with dimensions and calendar written and every batch loaded."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    jobs.write_calendar(wh)
    jobs.stage(wh, read_table(spark, folder, "usage_staged"))
    jobs.load_batch(wh)
    return wh


# ---------------------------------------------------------------- staging and lookups


def stage_transactions(spark, folder):
    """The staging table as written and read back: distinct, typed, defaults for absent columns."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "staging"))
    return jobs.stage(wh, read_table(spark, folder, "usage_staged"))


def lookup_dimensions(spark, folder):
    """Each distinct staged row with subscriber, plan, city and service attributes and its first failing lookup."""
    dims, staged = _setup(spark, folder)
    return lookup.lookup_dimensions(staged, dims)


def valid_transactions(spark, folder):
    """Distinct staged rows whose four lookups all succeed, with their attributes."""
    dims, staged = _setup(spark, folder)
    return lookup.valid_transactions(lookup.lookup_dimensions(staged, dims))


def reject_transactions(spark, folder):
    """Every staged row failing a lookup, whatever its batch's outcome."""
    dims, staged = _setup(spark, folder)
    return lookup.reject_transactions(staged, dims)


def rejects_excluding_plan(spark, folder):
    """Every reject except those rejected only for a missing plan."""
    dims, staged = _setup(spark, folder)
    return lookup.rejects_excluding_plan(lookup.reject_transactions(staged, dims))


def price_transactions(spark, folder):
    """Valid staged rows priced into facts; amounts that overflow the fact column are left out."""
    dims, staged = _setup(spark, folder)
    return lookup.price_transactions(staged, dims)


def derive_time_keys(spark, folder):
    """Date, time-of-day text and month key of every distinct staged row."""
    _, staged = _setup(spark, folder)
    return lookup.derive_time_keys(staged)


def reject_reason_summary(spark, folder):
    """Rejects written by completed batches, by month and reason."""
    dims, staged = _setup(spark, folder)
    rejects = evaluate_load(staged, dims).rejects
    return rejects.groupBy("mo_key", "reason").agg(
        F.count("*").alias("rejects"),
        F.sum("amount").cast("decimal(20,2)").alias("usage_total"),
        F.countDistinct("user_id").alias("distinct_users"),
    )


def assign_surrogate_keys(spark, folder):
    """The repeatable error_id of every reject written by a completed batch."""
    dims, staged = _setup(spark, folder)
    return evaluate_load(staged, dims).rejects.select(
        "batch_id", "transaction_id", "transaction_datetime", "error_id"
    )


# ---------------------------------------------------------------- load jobs


def load_dimensions(spark, folder):
    """Write the four dimensions with declared schemas and report their constraint violations."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "dimensions"))
    return jobs.load_dimensions(wh, read_dimensions(spark, folder))


def load_batch(spark, folder):
    """Outcome of loading every batch of the feed into a fresh warehouse."""
    wh = _loaded_warehouse(spark, folder)
    return wh.batch_outcomes()


def retry_failed_batches(spark, folder):
    """Load every batch, then those that failed without their faulty rows; the outcome of each such row."""
    return recovery.retry_failed_batches(_loaded_warehouse(spark, folder))


def reprocess_rejects(spark, folder):
    """Load every batch, correct near-miss plans and cities, and store the rejects that then resolve."""
    return recovery.reprocess_rejects(_loaded_warehouse(spark, folder))


def late_batch_rows(spark, folder):
    """Load every batch, then the rows that reached their batch later; what became of each of those."""
    wh, late = _loaded_warehouse(spark, folder), read_table(spark, folder, "usage_late")
    return recovery.take_late_rows(wh, late.withColumnRenamed("arrived_at", "loaded_at"))


def drain_staging(spark, folder):
    """What still waits in staging after every batch was loaded: the rows of failed batches."""
    return _loaded_warehouse(spark, folder).staging()


def issue_bills(spark, folder):
    """Each subscriber's monthly bills, with usage that came too late for its own month carried over."""
    return billing.issue_bills(_loaded_warehouse(spark, folder))


def optimize_facts(spark, folder):
    """Load every batch, rewrite the facts for look-ups, and report the share of files each kind has to read."""
    wh = _loaded_warehouse(spark, folder)
    layout.optimize_facts(wh)
    return layout.lookup_cost(wh)


# Batches that arrived from here on are the new ones of the incremental update.
UPDATE_FROM = dt.datetime(2025, 6, 1)


def update_warehouse(spark, folder):
    """Bring a warehouse of all batches before June 2025 up to date; facts of touched days with their links."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    raw, new = read_table(spark, folder, "usage_staged"), F.col("loaded_at") >= F.lit(UPDATE_FROM).cast("timestamp_ntz")
    jobs.stage(wh, raw.where(~new))
    jobs.update_warehouse(wh)
    jobs.stage(wh, raw.where(new))
    return jobs.update_warehouse(wh)


def close_runs(spark, folder):
    """Ledger runs left after every batch was loaded at the time it arrived, with their batch and messages."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    jobs.import_ledger(wh, read_table(spark, folder, "job_control"), read_table(spark, folder, "job_logs"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    jobs.stage(wh, read_table(spark, folder, "usage_staged"))
    jobs.load_batch(wh, clock=lambda: F.col("loaded_at"))
    runs = audit.run_history(wh.runs(), wh.run_logs())
    return runs.join(wh.batch_runs().select("job_id", "batch_id"), "job_id", "left").select(
        "batch_id", "job_name", "start_time", "end_time", "status", "records_processed", "errors_logged", "messages"
    )


def failed_batch_report(spark, folder):
    """Failed delivery batches with the counts behind the failure and the first rule broken."""
    from meterwise.operators.batches import failed_batch_report as report

    dims, staged = _setup(spark, folder)
    ev = evaluate_load(staged, dims)
    return report(ev.classified, ev.outcome)


def run_metrics(spark, folder):
    """Facts and rejects each completed batch wrote, counted on the stored rows."""
    wh = _loaded_warehouse(spark, folder)
    done = wh.batch_runs().where(F.col("status") == "Completed").select("batch_id")
    facts = wh.facts().groupBy("batch_id").agg(F.count("*").alias("records_processed"))
    rejects = wh.rejects().groupBy("batch_id").agg(F.count("*").alias("errors_logged"))
    return (
        done.join(facts, "batch_id", "left")
        .join(rejects, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("records_processed", F.lit(0)).cast("long").alias("records_processed"),
            F.coalesce("errors_logged", F.lit(0)).cast("long").alias("errors_logged"),
        )
    )


def filter_date_range(spark, folder):
    """Stored facts dated 2024-01-01 to 2025-01-01; only those months are read."""
    wh = _loaded_warehouse(spark, folder)
    return summary.filter_date_range(wh.facts(), SUMMARY_START, SUMMARY_END).select(
        *lookup.FACT_COLUMNS
    )


def write_by_month(spark, folder):
    """Write facts one folder per month and count the rows read back from each."""
    configure(spark)
    path = new_run_folder(spark, "facts-by-month")
    sinks.write_by_month(_facts(spark, folder), path)
    return sinks.read_facts(spark, path).groupBy("mo_key").agg(F.count("*").alias("rows"))


def write_clustered(spark, folder):
    """Write facts ordered by user_id, date and id within each month, and read them back."""
    configure(spark)
    path = new_run_folder(spark, "facts-clustered")
    sinks.write_clustered(_facts(spark, folder), path)
    return sinks.read_facts(spark, path).select(
        "transaction_id", "mo_key", "user_id", "transaction_date", "amount"
    )


# ---------------------------------------------------------------- summary


def daily_summary(spark, folder):
    """Daily summary of the facts dated 2024-01-01 to 2025-01-01."""
    return _summary(spark, folder)


def daily_summary_all_dates(spark, folder):
    """Daily summary of all facts, whatever their date."""
    dims, staged = _setup(spark, folder)
    return summary.daily_summary_all_dates(evaluate_load(staged, dims).facts, dims)


def daily_summary_by_currency(spark, folder):
    """Daily summary with the currency label in the grain, 2024-01-01 to 2025-01-01."""
    dims, staged = _setup(spark, folder)
    facts = evaluate_load(staged, dims).facts
    return summary.daily_summary_by_currency(facts, dims, SUMMARY_START, SUMMARY_END)


def refresh_summary(spark, folder):
    """Refresh the stored summary for 2024-01-01 to 2025-01-01 and return the range's rows."""
    wh = _loaded_warehouse(spark, folder)
    return jobs.refresh_summary(wh, SUMMARY_START, SUMMARY_END)


# Batches whose arrival counts as "new" for the late-day refresh.
LATE_FROM = dt.datetime(2025, 1, 1)
LATE_TO = dt.datetime(2025, 7, 2)


def refresh_late_days(spark, folder):
    """Recompute the summary days touched by batches that arrived in the first half of 2025."""
    wh = _loaded_warehouse(spark, folder)
    return jobs.refresh_late_days(wh, LATE_FROM, LATE_TO)


BACKFILL_START = dt.date(2024, 1, 1)
BACKFILL_END = dt.date(2025, 6, 30)


def backfill_summary(spark, folder):
    """Backfill the summary month by month from 2024-01-01 to 2025-06-30."""
    wh = _loaded_warehouse(spark, folder)
    return jobs.backfill_summary(wh, BACKFILL_START, BACKFILL_END)


def build_warehouse(spark, folder):
    """Build the warehouse end to end and return its control totals."""
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    return jobs.build_warehouse(
        wh, read_dimensions(spark, folder), read_table(spark, folder, "usage_staged")
    )


# The stored summary is first built from batches that arrived before this time,
# then one range is replaced with rows computed over all facts.
REPLACE_LOADED_BEFORE = dt.datetime(2024, 7, 1)
REPLACE_START = dt.date(2024, 6, 10)
REPLACE_END = dt.date(2024, 6, 20)


def replace_date_range(spark, folder):
    """Replace 2024-06-10 to 2024-06-20 in a summary built from batches loaded before July 2024."""
    dims, staged = _setup(spark, folder)
    ev = evaluate_load(staged, dims)
    early = ev.outcome.where(
        F.col("loaded_at") < F.lit(REPLACE_LOADED_BEFORE).cast("timestamp_ntz")
    ).select("batch_id")
    old = summary.daily_summary(
        ev.facts.join(early, "batch_id", "left_semi"), dims, SUMMARY_START, SUMMARY_END
    )
    wh = Warehouse(spark, new_run_folder(spark, "summary"))
    old.write.partitionBy("mo_key").parquet(wh.path("summary"))
    fresh = summary.daily_summary(ev.facts, dims, REPLACE_START, REPLACE_END)
    jobs.replace_date_range(wh, fresh, REPLACE_START, REPLACE_END)
    return wh.summary()


def link_facts_to_summary(spark, folder):
    """Each fact with the id of the summary row it is counted in."""
    dims, staged = _setup(spark, folder)
    facts = evaluate_load(staged, dims).facts
    s = summary.daily_summary(facts, dims, SUMMARY_START, SUMMARY_END)
    return summary.link_facts_to_summary(facts, s, dims)


def link_candidates(spark, folder):
    """Every summary row matching a fact on day, plan and service name only."""
    dims, staged = _setup(spark, folder)
    facts = evaluate_load(staged, dims).facts
    s = summary.daily_summary(facts, dims, SUMMARY_START, SUMMARY_END)
    return summary.link_candidates(facts, s, dims)


def summary_link_check(spark, folder):
    """Per summary row, its transaction count against the facts linked to it."""
    dims, staged = _setup(spark, folder)
    facts = evaluate_load(staged, dims).facts
    # Links and check both read the summary, so it is computed once.
    s = ScratchSpace(spark, "summary-to-check")(summary.daily_summary(facts, dims, SUMMARY_START, SUMMARY_END))
    return summary.summary_link_check(s, summary.link_facts_to_summary(facts, s, dims))


def summary_reconciliation(spark, folder):
    """Fact totals against summary totals per month for the summary range."""
    dims, staged = _setup(spark, folder)
    facts = evaluate_load(staged, dims).facts
    s = summary.daily_summary(facts, dims, SUMMARY_START, SUMMARY_END)
    return summary.summary_reconciliation(
        summary.filter_date_range(facts, SUMMARY_START, SUMMARY_END), s
    )


# ---------------------------------------------------------------- reports


def subscriber_monthly_spend(spark, folder):
    """Each subscriber's monthly bill: spend, transactions and distinct services."""
    return analytics.subscriber_monthly_spend(_facts(spark, folder))


def top_subscribers_by_month(spark, folder):
    """The ten highest-spending subscribers of each month."""
    return analytics.top_subscribers_by_month(
        analytics.subscriber_monthly_spend(_facts(spark, folder))
    )


def subscriber_running_spend(spark, folder):
    """Each subscriber's daily spend and cumulative spend."""
    return analytics.subscriber_running_spend(_facts(spark, folder))


def subscriber_cohorts(spark, folder):
    """How many subscribers of each sign-up month use a service in each later month."""
    dims, staged = _setup(spark, folder)
    return churn.subscriber_cohorts(evaluate_load(staged, dims).facts, dims.subscribers)


# The quarter whose churn is predicted from what was known when it began.
CHURN_QUARTER = dt.date(2025, 4, 1)


def churn_risk(spark, folder):
    """Risk of each subscriber active in early 2025 to use no service in the second quarter."""
    dims, staged = _setup(spark, folder)
    ev = evaluate_load(staged, dims)
    facts = ev.facts.join(ev.outcome.select("batch_id", "loaded_at"), "batch_id")
    return churn.churn_risk(facts, dims.subscribers, CHURN_QUARTER)


# Services are recommended from what was known at the start of this quarter.
OFFER_QUARTER = dt.date(2025, 4, 1)


def recommend_services(spark, folder):
    """The five services each subscriber is most likely to start using in the second quarter of 2025."""
    dims, staged = _setup(spark, folder)
    # Later batches can't change the outcome of earlier ones.
    known = staged.where(F.col("loaded_at") < F.lit(dt.datetime.combine(OFFER_QUARTER, dt.time())).cast("timestamp_ntz"))
    ev = evaluate_load(known, dims)
    facts = ev.facts.join(ev.outcome.select("batch_id", "loaded_at"), "batch_id")
    return recommendations.recommend_services(facts, dims.subscribers, dims.services, OFFER_QUARTER)


def approx_distinct_subscribers(spark, folder):
    """Facts and estimated active subscribers per month and plan."""
    dims, staged = _setup(spark, folder)
    return analytics.approx_distinct_subscribers(evaluate_load(staged, dims).facts, dims)


def amount_quantiles(spark, folder):
    """Approximate median and 95th percentile of amounts per month and service name."""
    dims, staged = _setup(spark, folder)
    return analytics.amount_quantiles(evaluate_load(staged, dims).facts, dims)


def usage_anomaly_flags(spark, folder):
    """Subscriber-days whose usage departs strongly from the subscriber's recent days."""
    dims, staged = _setup(spark, folder)
    # The load has looked up every row already; those it keeps are the rows of completed batches.
    return analytics.usage_anomaly_flags(lookup.valid_transactions(evaluate_load(staged, dims).kept))


def spend_forecast(spark, folder):
    """Forecast, from complete months, of the month in which the feed's last batch arrived."""
    dims, staged = _setup(spark, folder)
    facts = evaluate_load(staged, dims).facts
    grouped = summary.summarize(facts, dims)
    last_arrival = staged.agg(F.max("loaded_at")).first()[0] or dt.date.today()
    return analytics.spend_forecast(grouped, last_arrival)


# ---------------------------------------------------------------- quality and profiles

CHECK_TABLES = ["usage_staged", "subscribers", "cities", "plans", "services"]


def check_not_null(spark, folder):
    """NULL counts of the columns each table requires."""
    return quality.check_not_null(_raw_tables(spark, folder, CHECK_TABLES))


def check_primary_key(spark, folder):
    """Staged key values held by more than one distinct row, under the staging and fact keys."""
    _, staged = _setup(spark, folder)
    return quality.check_primary_key(staged)


def check_foreign_keys(spark, folder):
    """References that point to no parent row, with the rows holding each."""
    return quality.check_foreign_keys(
        _raw_tables(spark, folder, CHECK_TABLES + ["job_control", "job_logs"])
    )


def check_type_bounds(spark, folder):
    """Text values over their declared width and priced amounts overflowing the fact column."""
    dims, staged = _setup(spark, folder)
    tables = _raw_tables(spark, folder, CHECK_TABLES)
    return quality.check_type_bounds(tables, lookup.classify(staged, dims))


def check_date_window(spark, folder):
    """Distinct staged rows dated outside 2024-01 to 2025-12."""
    _, staged = _setup(spark, folder)
    return quality.check_date_window(staged)


def duplicate_transactions(spark, folder):
    """Transaction ids delivered more than once, classified by kind of repeat."""
    raw = _raw_tables(spark, folder, ["usage_staged"])["usage_staged"]
    return profiles.duplicate_transactions(raw)


def late_arrival_profile(spark, folder):
    """Per delivery batch: rows, dated rows, late rows, worst lateness and earliest day."""
    _, staged = _setup(spark, folder)
    return profiles.late_arrival_profile(staged)


def near_miss_keys(spark, folder):
    """Plan and city values that match a key only when case and blanks are ignored."""
    dims, _ = _setup(spark, folder)
    return profiles.near_miss_keys(dims.subscribers, dims.plans, dims.cities)


def currency_label_profile(spark, folder):
    """Rows, valid rows, usage and share of each currency label as sent."""
    dims, staged = _setup(spark, folder)
    return profiles.currency_label_profile(lookup.lookup_dimensions(staged, dims))


def heavy_subscribers(spark, folder):
    """Subscribers holding at least 1% of the distinct staged rows."""
    _, staged = _setup(spark, folder)
    return profiles.heavy_subscribers(staged)


def usage_outside_subscription(spark, folder):
    """Valid usage dated outside its subscriber's subscription period."""
    dims, staged = _setup(spark, folder)
    valid = lookup.valid_transactions(lookup.lookup_dimensions(staged, dims))
    return profiles.usage_outside_subscription(valid, dims.subscribers)


# ---------------------------------------------------------------- ledger


def run_history(spark, folder):
    """Each ledger run with duration, message count and latest message time."""
    t = _raw_tables(spark, folder, ["job_control", "job_logs"])
    return audit.run_history(t["job_control"], t["job_logs"])


def open_runs(spark, folder):
    """Runs still marked Running on 2025-07-02, with their age in hours."""
    t = _raw_tables(spark, folder, ["job_control"])
    return audit.open_runs(t["job_control"], LEDGER_NOW)


def run_log_messages(spark, folder):
    """Closing messages, appended to a log table and read back."""
    t = _raw_tables(spark, folder, ["job_control"])
    wh = Warehouse(spark, new_run_folder(spark, "run-logs"))
    jobs.append_runs(wh, t["job_control"])
    return wh.run_logs().select("job_id", "message")


def apply_retention(spark, folder):
    """Ledger records kept after rewriting the ledger with a 30-day retention at 2025-07-01."""
    t = _raw_tables(spark, folder, ["job_control", "job_logs"])
    wh = Warehouse(spark, new_run_folder(spark, "ledger"))
    jobs.import_ledger(wh, t["job_control"], t["job_logs"])
    jobs.apply_retention(wh, RETENTION_NOW)
    kept_runs = wh.runs().select(
        F.lit("job_control").alias("table_name"), F.col("job_id").alias("record_id")
    )
    kept_logs = wh.run_logs().select(
        F.lit("job_logs").alias("table_name"), F.col("log_id").alias("record_id")
    )
    return kept_runs.unionByName(kept_logs)


def job_daily_stats(spark, folder):
    """Runs, outcomes, rows and mean duration per job name and day."""
    t = _raw_tables(spark, folder, ["job_control"])
    return audit.job_daily_stats(t["job_control"])


# ---------------------------------------------------------------- generator

GENERATED_ROWS = 1_000_000
SAMPLED_ROWS = 100_000


def generate_transactions(spark, folder):
    """1,000,000 generated usage rows (seed 0), written as a table and read back."""
    dims, _ = _setup(spark, folder)
    path = new_run_folder(spark, "generated")
    generator.generate_transactions(
        spark, dims.subscribers, dims.services, GENERATED_ROWS, seed=0
    ).write.parquet(path)
    return spark.read.parquet(path)


def sample_dimension_keys(spark, folder):
    """100,000 rows each with a uniformly drawn subscriber (seed 0)."""
    dims, _ = _setup(spark, folder)
    return generator.sample_dimension_keys(spark, dims.subscribers, SAMPLED_ROWS, seed=0)
