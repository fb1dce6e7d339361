"""Decide which delivery batches load and which fail, without running them one by one.

A batch loads in order of ``loaded_at`` then ``batch_id``.  It fails, writing
nothing, when one of its facts has no timestamp, prices beyond
``decimal(10,2)``, or repeats a fact key ``(transaction_id, mo_key)`` of its own
facts or of an earlier batch that completed.

Everything but the last rule is a per-batch aggregate.  The last rule chains
batches: whether a batch completes depends on whether the earlier batches it
shares keys with completed.  Only keys present in two or more batches can
matter, so the chain is resolved over that (normally tiny) set of shared keys
by a fixed-point loop: each round decides every batch whose earlier sharers
are all decided, so the round count is the length of the longest chain, not
the number of batches.  Fact-sized data is aggregated once, with map-side
combining, and never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.config import ScratchSpace

COMPLETED = "Completed"
FAILED = "Failed"



def _load_order():
    """Batches load in order of loaded_at, then batch_id; structs compare field by field."""
    return F.struct(F.col("loaded_at"), F.col("batch_id"))


def batch_outcomes(
    classified: DataFrame,
    stored_keys: DataFrame | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """One row per batch: batch_id, loaded_at, status, records_processed, errors_logged.

    ``classified`` holds the distinct staged rows as produced by
    :func:`meterwise.operators.lookup.classify`.  ``stored_keys`` optionally
    holds the fact keys that are already stored, with their batch:
    transaction_id, mo_key, batch_id and loaded_at.  They count as facts of that
    batch, so a batch that arrived later and shares one now fails: such batches
    are in the result too, with no rows of their own processed.  The result is
    small (one row per batch), read from small tables written to the shared folder.
    """
    keep = scratch or ScratchSpace(classified.sparkSession, "batch-outcome")
    is_fact = F.col("reason").isNull()
    bad_fact = is_fact & (
        F.col("transaction_datetime").isNull() | ~F.coalesce(F.col("amount_fits"), F.lit(True))
    )
    per_batch = classified.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count_if(is_fact).alias("n_facts"),
        F.count_if(~is_fact).alias("n_rejects"),
        F.count_if(bad_fact).alias("n_bad"),
    )

    held = classified.where(is_fact & F.col("transaction_datetime").isNotNull()).select("transaction_id", "mo_key", "batch_id")
    if stored_keys is not None:
        met = keep(stored_keys.join(held.select("transaction_id", "mo_key"), ["transaction_id", "mo_key"], "left_semi"))
        held = held.unionByName(met.select(*held.columns))
        others = met.groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"))
        others = others.join(per_batch, "batch_id", "left_anti")
        none = {name: F.lit(0).cast("long") for name in ("n_facts", "n_rejects", "n_bad")}
        per_batch = per_batch.unionByName(others.withColumns(none))
    # Only keys held by two or more facts can matter; all fact keys are shuffled once, to find those.
    repeated = held.groupBy("transaction_id", "mo_key").agg(F.count("*").alias("n")).where(F.col("n") > 1).drop("n")
    keys = held.join(keep(repeated), ["transaction_id", "mo_key"], "left_semi")
    keys = keep(keys.groupBy("transaction_id", "mo_key", "batch_id").agg(F.count("*").alias("n")))
    dup_batches = keys.where(F.col("n") > 1).select("batch_id").distinct().withColumn(
        "dup_in_batch", F.lit(True)
    )
    intrinsic = per_batch.join(dup_batches, "batch_id", "left").withColumn(
        "intrinsic_ok",
        (F.col("n_bad") == 0) & F.col("dup_in_batch").isNull(),
    ).select("batch_id", "loaded_at", "n_facts", "n_rejects", "intrinsic_ok")
    intrinsic = keep(intrinsic)

    # Keys held by two or more batches that could still complete.
    candidates = keys.select("transaction_id", "mo_key", "batch_id").join(
        intrinsic.where("intrinsic_ok").select("batch_id", "loaded_at"), "batch_id"
    )
    shared_keys = (
        candidates.groupBy("transaction_id", "mo_key")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
        .drop("holders")
    )
    edges = keep(
        candidates.join(shared_keys, ["transaction_id", "mo_key"], "left_semi").withColumn(
            "ord", _load_order()
        )
    )
    conflicted = _resolve_chains(edges, keep)

    status = (
        F.when(F.col("intrinsic_ok") & F.coalesce(F.col("chain_ok"), F.lit(True)), F.lit(COMPLETED))
        .otherwise(F.lit(FAILED))
    )
    done = status == COMPLETED
    outcome = intrinsic.join(conflicted, "batch_id", "left").select(
        "batch_id",
        "loaded_at",
        status.alias("status"),
        F.when(done, F.col("n_facts")).otherwise(F.lit(0)).cast("long").alias("records_processed"),
        F.when(done, F.col("n_rejects")).otherwise(F.lit(0)).cast("long").alias("errors_logged"),
    )
    return outcome


def _resolve_chains(edges: DataFrame, keep) -> DataFrame:
    """Settle batches linked by shared fact keys; returns (batch_id, chain_ok).

    ``edges`` holds (transaction_id, mo_key, batch_id, ord) for shared keys of
    batches that pass every per-batch check.  State per batch is U
    (undecided), C (completes) or F (fails).  A U batch fails once an earlier
    C batch shares one of its keys, and completes once no earlier batch that
    could still complete shares any of its keys.
    """
    if edges.isEmpty():
        return edges.select("batch_id", F.lit(True).alias("chain_ok"))
    state = keep(edges.select("batch_id").distinct().withColumn("state", F.lit("U")))
    while True:
        e = edges.join(state, "batch_id")
        live = e.where(F.col("state") != "F")
        per_key = live.groupBy("transaction_id", "mo_key").agg(
            F.min("ord").alias("first_live"),
            F.min(F.when(F.col("state") == "C", F.col("ord"))).alias("first_done"),
        )
        decision = (
            e.where(F.col("state") == "U")
            .join(per_key, ["transaction_id", "mo_key"])
            .groupBy("batch_id")
            .agg(
                F.max((F.col("first_done") < F.col("ord")).cast("int")).alias("loses"),
                F.max((F.col("first_live") < F.col("ord")).cast("int")).alias("waits"),
            )
        )
        new_state = (
            state.join(decision, "batch_id", "left")
            .select(
                "batch_id",
                F.when(F.col("state") != "U", F.col("state"))
                .when(F.col("loses") == 1, F.lit("F"))
                .when(F.col("waits") == 0, F.lit("C"))
                .otherwise(F.lit("U"))
                .alias("state"),
            )
        )
        state = keep(new_state)
        if state.where(F.col("state") == "U").isEmpty():
            break
    return state.select("batch_id", (F.col("state") == "C").alias("chain_ok"))


def completed_batches(outcome: DataFrame) -> DataFrame:
    """Ids of the batches whose load completed."""
    return outcome.where(F.col("status") == COMPLETED).select("batch_id")


def failed_batch_report(classified: DataFrame, outcome: DataFrame) -> DataFrame:
    """Each failed batch with the counts behind its failure and the first rule it broke.

    rule is the first of 'undated_fact', 'overflow', 'repeated_key' (a fact
    key twice among the batch's own facts) and 'earlier_batch' (a fact key
    already written by an earlier completed batch).
    """
    is_fact = F.col("reason").isNull()
    dated = is_fact & F.col("transaction_datetime").isNotNull()
    per_batch = classified.groupBy("batch_id").agg(
        F.count_if(is_fact & F.col("transaction_datetime").isNull()).alias("undated_facts"),
        F.count_if(is_fact & (F.col("amount_fits") == F.lit(False))).alias("overflow_facts"),
    )
    repeated = (
        classified.where(dated)
        .groupBy("batch_id", "transaction_id", "mo_key")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .groupBy("batch_id")
        .agg(F.count("*").alias("repeated_keys"))
    )
    rule = (
        F.when(F.col("undated_facts") > 0, "undated_fact")
        .when(F.col("overflow_facts") > 0, "overflow")
        .when(F.col("repeated_keys") > 0, "repeated_key")
        .otherwise("earlier_batch")
    )
    return (
        outcome.where(F.col("status") == FAILED)
        .select("batch_id", "loaded_at")
        .join(per_batch, "batch_id", "left")
        .join(repeated, "batch_id", "left")
        .select(
            "batch_id",
            "loaded_at",
            F.coalesce("undated_facts", F.lit(0)).cast("long").alias("undated_facts"),
            F.coalesce("overflow_facts", F.lit(0)).cast("long").alias("overflow_facts"),
            F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
        )
        .withColumn("rule", rule)
    )
