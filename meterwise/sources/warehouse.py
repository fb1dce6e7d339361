"""Layout of a warehouse folder and typed readers for its tables.

::

    <root>/dimensions/<cities|plans|services|subscribers>
    <root>/calendar
    <root>/staging        one folder per delivered feed (delivery=<id>); waiting-<id> holds failed batches
    <root>/facts          partitioned by mo_key; rows carry batch_id and load_id
    <root>/rejects        partitioned by mo_key; rows carry batch_id and load_id
    <root>/summary        partitioned by mo_key
    <root>/ledger/runs    append-only run events (start, finish)
    <root>/ledger/run_logs
    <root>/ledger/batch_runs       which run loaded which batch
    <root>/ledger/refresh_ranges   which run refreshed which date range
    <root>/ledger/refreshed_loads  whose facts each derived table has taken in
    <root>/bills, <root>/ledger/billed_loads, <root>/ledger/bill_runs
    <root>/resolved_rejects        rejects since stored as facts
    <root>/quarantine     partitioned by mo_key; faulty rows of retried batches

Facts and rejects are append-only.  Every row carries the ``load_id`` of the
run that wrote it, and a row is visible only while the ledger records that run
as a Completed load of its batch: the ledger append is the commit.  An
attempt that crashed before its ledger append stays invisible, and its retry
writes under a new load_id, so a retry never doubles rows and never has to
overwrite or delete another attempt's files.

A batch may be loaded in several parts, each a load of its own.  Should rows that
arrive later make the batch fail, the ledger withdraws all its loads; should they
bring rejects, it replaces those of the earlier loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from meterwise import schemas
from meterwise.config import configure, list_dir, path_exists
from meterwise.functions.columns import time_text
from meterwise.sources.tables import Dimensions

REFRESH_RANGES = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "job_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "range_start", "type": "date", "nullable": True, "metadata": {}},
            {"name": "range_end", "type": "date", "nullable": True, "metadata": {}},
            {"name": "status", "type": "string", "nullable": True, "metadata": {}},
        ],
    }
)

# Which run loaded which delivery batch, with the batch's outcome.
BATCH_RUNS = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}}
            for n, t in [
                ("job_id", "long"),
                ("batch_id", "long"),
                ("loaded_at", "timestamp_ntz"),
                ("status", "string"),
                ("records_processed", "long"),
                ("errors_logged", "long"),
            ]
        ],
    }
)


def _with_load_id(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("load_id", LongType(), True)])


def _as_facts(stored: DataFrame) -> DataFrame:
    """Stored facts with the columns of facts, the time of day included."""
    return stored.withColumn("transaction_time", time_text("transaction_datetime")).select(*schemas.FACTS.fieldNames())


# Facts also keep the delivered values they were derived from, so that a batch can go back to staging.
# Their time of day, a long text, is worked out from these on reading.
FACT_SOURCE = ["transaction_datetime", "usage_amount"]
STORED_FACTS = _with_load_id(
    StructType(
        [field for field in schemas.FACTS.fields if field.name != "transaction_time"]
        + [schemas.USAGE_STAGED[name] for name in FACT_SOURCE]
    )
)
STORED_REJECTS = _with_load_id(schemas.REJECTS)
STORED_QUARANTINE = _with_load_id(schemas.QUARANTINE)
LOAD_KEY = StructType([StructField("batch_id", LongType(), True), StructField("load_id", LongType(), True)])
RESOLVED_REJECTS = StructType([*LOAD_KEY.fields, StructField("reject_load", LongType(), True), StructField("error_id", LongType(), True)])
REFRESHED_LOADS = StructType([*LOAD_KEY.fields, StructField("withdrawn", BooleanType(), True)])

# What the ledger records about an earlier load, beside the outcomes Completed and Failed.
WITHDRAWN = "Withdrawn"
REJECTS_REPLACED = "Rejects replaced"


# Ledger runs are stored as events: 'start' when a run begins, 'finish' when it ends.
RUN_EVENTS = StructType(schemas.JOB_CONTROL.fields + [StructField("event", StringType(), True)])


class Warehouse:
    """Paths and readers of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        # Delivery folders staged through this object, removable once loaded.
        self.staged_deliveries: list[str] = []

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, *parts: str) -> bool:
        return path_exists(self.spark, self.path(*parts))

    def read_or_empty(self, schema: StructType, *parts: str) -> DataFrame:
        """The warehouse table at ``parts``, or no rows where none was written yet."""
        path = self.path(*parts)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", path)
            .parquet(path)
            .select(*schema.fieldNames())
        )

    def dimensions(self) -> Dimensions:
        return Dimensions(
            cities=self.read_or_empty(schemas.CITIES, "dimensions", "cities"),
            plans=self.read_or_empty(schemas.PLANS, "dimensions", "plans"),
            services=self.read_or_empty(schemas.SERVICES, "dimensions", "services"),
            subscribers=self.read_or_empty(schemas.SUBSCRIBERS, "dimensions", "subscribers"),
        )

    def calendar(self) -> DataFrame:
        return self.read_or_empty(schemas.CALENDAR, "calendar")

    def deliveries(self) -> list[str]:
        """Names of the staged deliveries, those that only wait for a retry included."""
        return sorted(name.removeprefix("delivery=") for name in list_dir(self.spark, self.path("staging")) if name.startswith("delivery="))

    def staging(self, deliveries: list[str] | None = None) -> DataFrame:
        """Distinct staged rows, of all deliveries or those named."""
        names = self.deliveries() if deliveries is None else deliveries
        if not names:
            return self.spark.createDataFrame([], schemas.USAGE_STAGED)
        rows = self.spark.read.schema(schemas.USAGE_STAGED).parquet(*[self.path("staging", f"delivery={name}") for name in names])
        # Each delivery is distinct already.
        return rows if len(names) == 1 else rows.distinct()

    def loads(self) -> DataFrame:
        """One row per load of a batch: what it wrote and whether that still counts."""
        is_ = lambda status: F.bool_or(F.col("status") == status)
        return self.batch_runs().groupBy("batch_id", F.col("job_id").alias("load_id")).agg(
            F.min("loaded_at").alias("loaded_at"),
            is_("Completed").alias("completed"),
            is_(WITHDRAWN).alias("withdrawn"),
            is_(REJECTS_REPLACED).alias("rejects_replaced"),
            F.max("records_processed").alias("records_processed"),
            F.max("errors_logged").alias("errors_logged"),
        )

    def committed_batches(self) -> DataFrame:
        """(batch_id, load_id) of every Completed load that was not withdrawn: the commit marker."""
        return self.loads().where("completed and not withdrawn").select("batch_id", "load_id")

    def batch_outcomes(self) -> DataFrame:
        """One row per batch tried so far, with the facts and rejects stored for it."""
        live, zero = F.col("completed") & ~F.col("withdrawn"), F.lit(0)
        return self.loads().groupBy("batch_id").agg(
            F.min("loaded_at").alias("loaded_at"),
            F.when(F.bool_or(live), "Completed").otherwise("Failed").alias("status"),
            F.coalesce(F.sum(F.when(live, F.col("records_processed"))), zero).cast("long").alias("records_processed"),
            F.coalesce(F.sum(F.when(live & ~F.col("rejects_replaced"), F.col("errors_logged"))), zero).cast("long").alias("errors_logged"),
        )

    def _committed(self, raw: DataFrame, schema: StructType) -> DataFrame:
        marker = self.committed_batches()
        return raw.join(marker, ["batch_id", "load_id"], "left_semi").select(*schema.fieldNames())

    def facts(self) -> DataFrame:
        """Stored facts of committed batches.

        Folders of an attempt that never reached the ledger (a crash between
        the write and the ledger append) stay invisible, and a retry of that
        batch overwrites them.
        """
        return _as_facts(self.stored_facts())

    def stored_facts(self) -> DataFrame:
        """The facts with the load that wrote each and the delivered values it came from."""
        return self._committed(self.read_or_empty(STORED_FACTS, "facts"), STORED_FACTS)

    def linked_facts(self) -> DataFrame:
        """Stored facts with the report_id of the stored summary row that counts them.

        The link is worked out on reading, so it is right after every refresh.
        """
        from meterwise.operators.summary import link_facts_to_summary

        return link_facts_to_summary(self.facts(), self.summary(), self.dimensions())

    def loads_to_refresh(self, table: str = "summary") -> DataFrame:
        """Loads that a derived table has not taken in yet, and withdrawn ones that it still counts."""
        taken = self.read_or_empty(REFRESHED_LOADS, "ledger", "refreshed_loads", table).groupBy("batch_id", "load_id")
        taken = taken.agg(F.bool_or(F.coalesce("withdrawn", F.lit(False))).alias("taken_out"))
        loads = self.loads().where("completed").select("batch_id", "load_id", "withdrawn")
        due = (~F.col("withdrawn") & F.col("taken_out").isNull()) | (F.col("withdrawn") & ~F.col("taken_out"))
        return loads.join(taken, ["batch_id", "load_id"], "left").where(due).drop("taken_out")

    def facts_of(self, loads: DataFrame) -> DataFrame:
        """Facts that the given loads (batch_id, load_id) wrote, whether they count or not."""
        return _as_facts(self.read_or_empty(STORED_FACTS, "facts").join(loads, ["batch_id", "load_id"], "left_semi"))

    def rejects(self) -> DataFrame:
        """Quarantined rows of committed batches, without those since stored as facts."""
        return self.stored_rejects().select(*schemas.REJECTS.fieldNames())

    def stored_rejects(self) -> DataFrame:
        """The rejects with the load that wrote each."""
        marker = self.loads().where("completed and not withdrawn and not rejects_replaced")
        rejects = self.read_or_empty(STORED_REJECTS, "rejects").join(marker, ["batch_id", "load_id"], "left_semi")
        rejects = rejects.select(*STORED_REJECTS.fieldNames())
        if not self.exists("resolved_rejects"):
            return rejects
        resolved = self._committed(self.read_or_empty(RESOLVED_REJECTS, "resolved_rejects"), RESOLVED_REJECTS)
        resolved = resolved.drop("load_id").withColumnRenamed("reject_load", "load_id")
        return rejects.join(resolved, ["batch_id", "load_id", "error_id"], "left_anti").select(*rejects.columns)

    def delivered_rows(self, months: list[int | None] | None = None) -> DataFrame:
        """The rows of committed batches as they were delivered: facts, rejects and quarantined ones.

        Columns are those of staging but for loaded_at.  ``months`` leaves out rows of other months.
        """
        columns = [name for name in schemas.USAGE_STAGED.fieldNames() if name != "loaded_at"]
        tables = [
            self.stored_facts(),
            self.stored_rejects().withColumnRenamed("amount", "usage_amount"),
            self.quarantine(),
        ]
        if months is not None:
            known = [month for month in months if month is not None]
            tables = [rows.where(F.col("mo_key").isin(known) | F.col("mo_key").isNull()) for rows in tables]
        facts, rejects, quarantine = (rows.select(*columns) for rows in tables)
        return facts.unionByName(rejects).unionByName(quarantine)

    def quarantine(self) -> DataFrame:
        """Rows of retried batches that could not be stored, with the reason as outcome."""
        return self._committed(self.read_or_empty(STORED_QUARANTINE, "quarantine"), schemas.QUARANTINE)

    def summary(self) -> DataFrame:
        return self.read_or_empty(schemas.SUMMARY, "summary")

    def runs(self) -> DataFrame:
        """One row per run: the ledger's start and finish events folded together.

        A run with a start event and no finish event is still Running.
        """
        events = self.read_or_empty(RUN_EVENTS, "ledger", "runs")
        finished = F.when(F.col("event") == "finish", 1).otherwise(0)
        return events.groupBy("job_id").agg(
            F.max("job_name").alias("job_name"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.max_by("status", finished).alias("status"),
            F.max_by("records_processed", finished).alias("records_processed"),
            F.max_by("errors_logged", finished).alias("errors_logged"),
        )

    def run_logs(self) -> DataFrame:
        return self.read_or_empty(schemas.JOB_LOGS, "ledger", "run_logs")

    def batch_runs(self) -> DataFrame:
        return self.read_or_empty(BATCH_RUNS, "ledger", "batch_runs")

    def refresh_ranges(self) -> DataFrame:
        return self.read_or_empty(REFRESH_RANGES, "ledger", "refresh_ranges")

    def fact_keys(self, months: list[int | None]) -> DataFrame:
        """Stored fact keys of the given months, with their batch and when it arrived."""
        facts = self.facts().where(F.col("mo_key").isin([month for month in months if month is not None]))
        arrivals = self.batch_outcomes().select("batch_id", "loaded_at")
        return facts.select("transaction_id", "mo_key", "batch_id").join(arrivals, "batch_id")
