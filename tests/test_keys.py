"""Spread ranking equals a plain row_number, however the rows are split."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwise.operators.keys import spread_ranked_id


def test_spread_rank_matches_row_number(spark):
    rng = random.Random(3)
    # Made-up rows: one group holds most of them, NULLs in the order columns.
    rows = [(1 if rng.random() < 0.7 else rng.randint(2, 5), rng.choice([None, 1, 2, 3]),
             rng.choice([None, "a", "b", "c"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, d long, a string, i long").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = spread_ranked_id(df, F.coalesce("d", F.lit(0)), ["g"], ["a", "i"], "rid")
        got = {r["i"]: r["rid"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("g", "day").orderBy(F.col("a").asc_nulls_last(), F.col("i").asc_nulls_last())
    want = df.withColumn("day", F.coalesce("d", F.lit(0))).withColumn(
        "rid", F.col("day") * 10**8 + F.row_number().over(w)
    )
    assert got == {r["i"]: r["rid"] for r in want.collect()}
