"""Prepares a document corpus for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes the documents that the one
before kept and returns those to go on with, in the same columns; the last
returns the places of the documents in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.config import new_run_folder
from meterwise.llm import packing, quality_classifier, secrets, simhash, toxicity


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on these documents, accepts."""
    return docs.where(quality_classifier.quality(quality_classifier.train(docs), F.col("text")) >= 0.5)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, finds clean."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, bits=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document goes in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near duplicates", drop_copies),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; what each returns is stored before the next begins."""
    docs, stored = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{i}")
        docs = spark.read.parquet(f"{stored}/{i}")
    return docs
