"""First-delivery dedup against a direct computation; clustered files are sorted."""

import glob
import os

import pyarrow.parquet as pq
from frames import data_dir

from meterwise.config import new_run_folder
from meterwise.plans import queries, streaming_queries
from meterwise.sources import sinks
from meterwise.sources.tables import read_table


def test_stream_dedup_keeps_earliest_batch(spark):
    folder = data_dir("odd")
    got = streaming_queries.stream_dedup_transactions(spark, folder).toPandas()
    raw = read_table(spark, folder, "usage_staged").toPandas().drop_duplicates()
    raw["ts_key"] = raw["transaction_datetime"].astype(str)
    first = raw.sort_values(["loaded_at", "batch_id"]).groupby(["transaction_id", "ts_key"], dropna=False).head(1)
    assert len(got) == len(first)
    got["ts_key"] = got["transaction_datetime"].astype(str)
    merged = got.merge(first, on=["transaction_id", "ts_key"], suffixes=("", "_want"))
    assert len(merged) == len(first)
    # The kept row comes from the earliest batch holding the pair.
    assert (merged["loaded_at"] == merged["loaded_at_want"]).all()
    assert (merged["batch_id"] == merged["batch_id_want"]).all()


def test_clustered_files_are_sorted_by_subscriber(spark):
    folder = data_dir("sf0.001")
    path = new_run_folder(spark, "clustered-test")
    facts = queries._facts(spark, folder)
    sinks.write_clustered(facts, path)
    local = path[len("file:"):] if path.startswith("file:") else path
    files = glob.glob(os.path.join(local, "mo_key=*", "*.parquet"))
    assert files
    for f in files:
        t = pq.read_table(f, columns=["user_id", "transaction_date", "transaction_id"]).to_pylist()
        keys = [(r["user_id"], r["transaction_date"], r["transaction_id"]) for r in t]
        assert keys == sorted(keys)
    assert sinks.read_facts(spark, path).count() == facts.count()
