"""Monthly bills: issued once, with usage that came too late for its own month carried over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from meterwise.config import ScratchSpace
from meterwise.functions.columns import month_key
from meterwise.sources.warehouse import LOAD_KEY, Warehouse

BILLS = "user_id bigint, current_amount decimal(20,2), carried_amount decimal(20,2), total decimal(20,2), transactions bigint, bill_month int"
BILLED_LOADS = StructType([*LOAD_KEY.fields, StructField("open_from", IntegerType(), True)])
BILL_RUNS = StructType([StructField("issued_to", IntegerType(), True)])


def month_after(month: int) -> int:
    return month + 89 if month % 100 == 12 else month + 1


def month_before(month: int) -> int:
    return month - 89 if month % 100 == 1 else month - 1


def bills(billed: DataFrame) -> DataFrame:
    """Bills of facts whose ``bill_month`` is given: usage of the month itself and what earlier months left."""
    amount = lambda which: F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("decimal(20,2)")
    totals = billed.groupBy("user_id", "bill_month").agg(
        amount(F.col("mo_key") == F.col("bill_month")).alias("current_amount"),
        amount(F.col("mo_key") < F.col("bill_month")).alias("carried_amount"),
        F.count("*").alias("transactions"),
    )
    total = (F.col("current_amount") + F.col("carried_amount")).cast("decimal(20,2)")
    return totals.withColumn("total", total).select("user_id", "current_amount", "carried_amount", "total", "transactions", "bill_month")


def issue_bills(wh: Warehouse) -> DataFrame:
    """Bring the stored bills up to date; return all of them.

    A month's bills are issued on the 2nd of the next month.  Each fact is billed in
    the first month, not before its own, whose bills were still open when its batch
    arrived, and never in one that is issued.  Issued months are neither read
    nor written again, so facts withdrawn later stay billed; open months are
    computed anew.
    """
    issued = wh.read_or_empty(BILL_RUNS, "ledger", "bill_runs").agg(F.max("issued_to")).first()[0]
    known = wh.read_or_empty(BILLED_LOADS, "ledger", "billed_loads")
    with ScratchSpace(wh.spark, "bills") as scratch:
        live = wh.loads().where("completed and not withdrawn").select("batch_id", "load_id", "loaded_at")
        # Loads first seen now can't be in an issued bill, whenever their batch arrived.
        first_open = F.lit(month_after(issued) if issued else None).cast("int")
        loads = live.join(known.withColumn("seen", F.lit(True)), ["batch_id", "load_id"], "left")
        loads = scratch(loads.withColumn("open_from", F.when(F.col("seen"), F.col("open_from")).otherwise(first_open)))
        arrived_in = month_key(F.col("loaded_at") - F.expr("interval 1 day"))
        due = F.greatest("mo_key", arrived_in, "open_from")
        facts = wh.stored_facts().join(loads, ["batch_id", "load_id"]).withColumn("bill_month", due)
        open_months = facts if issued is None else facts.where(F.col("bill_month") > issued)
        bills(open_months).hint("rebalance", "bill_month").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("bill_month").parquet(wh.path("bills"))

        newest = loads.agg(F.max(arrived_in)).first()[0]
        loads.where("seen is null").select(*BILLED_LOADS.fieldNames()).write.mode("append").parquet(wh.path("ledger", "billed_loads"))
        if newest and month_before(newest) > (issued or 0):
            run = wh.spark.createDataFrame([(month_before(newest),)], BILL_RUNS)
            run.write.mode("append").parquet(wh.path("ledger", "bill_runs"))
    return wh.spark.read.schema(BILLS).parquet(wh.path("bills")).select(
        "user_id", "bill_month", "current_amount", "carried_amount", "total", "transactions"
    )
