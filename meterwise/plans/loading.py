"""Evaluate a load of staged usage: classification, batch outcome, facts, rejects.

This is the read-only core of the batch load.  The job in
:mod:`meterwise.plans.jobs` runs the same evaluation and writes its results;
reports that only need "the facts a load writes" use it directly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.config import ScratchSpace
from meterwise.operators.batches import batch_outcomes, completed_batches
from meterwise.operators.lookup import classify, facts_from_classified, rejects_from_classified, with_time_keys
from meterwise.sources.tables import Dimensions


#: Attributes that only pricing needs; they are not stored with the classified rows.
PRICING_COLUMNS = ["city_name", "discount", "price", "service_name", "category"]
#: Worked out again on reading, which costs less than storing them.
TIME_KEYS = ["transaction_date", "transaction_time", "mo_key"]


@dataclass
class LoadEvaluation:
    """What a load writes: classified rows, per-batch outcome, facts and rejects.

    ``rejects`` is built on first use, since numbering them runs a job of its
    own that queries about facts do not need.
    """

    classified: DataFrame
    outcome: DataFrame
    facts: DataFrame
    kept: DataFrame
    scratch: ScratchSpace

    @cached_property
    def rejects(self) -> DataFrame:
        return rejects_from_classified(self.kept, self.scratch)


def evaluate_load(
    staged: DataFrame,
    dims: Dimensions,
    stored_keys: DataFrame | None = None,
    discount_divisor: int = 1,
) -> LoadEvaluation:
    """Classify distinct staged rows once and derive what a load would write.

    The classified rows are written once to the shared folder and every later
    step reads them back with column pruning, so the distinct, the lookups
    and the pricing run a single time however many outputs are derived.
    """
    scratch = ScratchSpace(staged.sparkSession, "load")
    rows = classify(staged, dims, discount_divisor).drop(*PRICING_COLUMNS, *TIME_KEYS)
    # An amount too wide for the fact column is never stored; amount_fits tells it from a missing one.
    rows = rows.withColumn("amount_exact", F.col("amount_exact").try_cast(schemas.MONEY))
    # Only the message of a reject names its city or plan.
    named = {"city_code": "city", "account_type": "plan"}
    rows = rows.withColumns({name: F.when(F.col("reason") == reason, F.col(name)) for name, reason in named.items()})
    classified = with_time_keys(scratch(rows, "classified"))
    outcome = batch_outcomes(classified, stored_keys, scratch)
    done = completed_batches(outcome)
    kept = classified.join(done, "batch_id", "left_semi")
    return LoadEvaluation(
        classified=classified,
        outcome=outcome,
        facts=facts_from_classified(kept),
        kept=kept,
        scratch=scratch,
    )


__all__ = ["LoadEvaluation", "evaluate_load"]
