"""Column functions over texts, and cutting the lineage of narrow intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from meterwise.config import shared_root

#: A word is a run of characters other than ASCII white space.
SPACE = " \t\n\x0b\f\r"


def text_function(returns: str, start: Callable[[], Callable]) -> Callable[[Column], Column]:
    """A column function applied to whole texts in Arrow batches.

    ``start`` runs once per task and returns the function of one text; a NULL
    text is passed as an empty one.  ``returns`` is a Spark type in DDL form;
    for a struct the function returns a tuple.
    """
    spark_type = T.DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = start()
        for texts in batches:
            found = [read("" if text is None else text) for text in texts.to_pylist()]
            yield pa.array(found, type=arrow_type)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Marked as not deterministic so that a filter on the result never runs the function twice.
    return F.arrow_udf(run, returnType=spark_type).asNondeterministic()


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` stored once in the shared checkpoint folder, so lost executors cost a reread."""
    shared_root(df.sparkSession)
    return df.checkpoint()
