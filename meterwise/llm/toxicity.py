"""Toxicity: averaged subword embeddings under a linear softmax, trained jointly.

A word is the average of its character n-grams' vectors, so an unseen spelling
shares most of them with the words it imitates.  Words are averaged over every
run of a few neighbours, so that harmless words can make an insult together, and
a text takes its most toxic run's score: one insult counts as much in a long text
as in a short one.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.columns import text_function

WORD = re.compile(r"\w+(?:[^\w\s]++\w+)*")  # marks inside a word belong to it, as in "st*pid"
BUCKETS = 1 << 16
WINDOW = 3  # neighbouring words averaged at a time; longer windows dilute a single insult
FOCUS = 4.0  # how closely the last training steps look at a text's most toxic window alone
CACHED_WORDS = 300_000


def subwords(word: str) -> list[int]:
    """Hash buckets of the character 3- to 5-grams of a word with its ends marked."""
    marked = f"<{word}>"
    grams = (marked[i : i + n] for n in (3, 4, 5) for i in range(max(1, len(marked) - n + 1)))
    return sorted({crc32(gram.encode("utf-8", "replace")) % BUCKETS for gram in grams})


def windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every window over texts of so many words laid end to end, and each text's first window.

    A text of fewer words than a window is one window.
    """
    counts = np.maximum(n_words - WINDOW + 1, 1)
    first = np.cumsum(counts) - counts
    shift = np.cumsum(n_words) - n_words - first
    start = np.arange(counts.sum()) + np.repeat(shift, counts)
    return start, start + np.repeat(np.minimum(n_words, WINDOW), counts), first


def window_means(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mean of the values in each window."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[end] - sums[start]) / (end - start)


@dataclass
class SubwordModel:
    """The difference of the two classes' logits that each subword adds, and where none speaks."""

    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a whole text to the probability that it is toxic."""
        weight, bias, seen = self.weights.tolist(), self.bias, {}

        def score(text: str) -> float:
            words, best = WORD.findall(text.lower()), 0.0
            for word in set(words):
                if word not in seen:
                    buckets = subwords(word)
                    seen[word] = sum([weight[bucket] for bucket in buckets]) / len(buckets)
            if words:
                start, end, _ = windows(np.array([len(words)]))
                best = window_means(np.array([seen[word] for word in words]), start, end).max()
            if len(seen) > CACHED_WORDS:
                seen.clear()
            return float(1 / (1 + np.exp(-np.clip(best + bias, -30, 30))))

        return score


def fit(
    sample: pd.DataFrame, dim: int = 8, steps: int = 100, rate: float = 0.5, common: int = 10
) -> SubwordModel:
    """Train on rows of text, toxic (0 or 1) and weight.

    Embeddings and softmax learn together by gradient steps with momentum over
    the whole sample.  A text's windows share its error, at first evenly and in the
    end by how toxic they now look, so that early guesses don't settle which words
    are to blame.  Steps are scaled by the largest slope, so what few texts
    share moves little, and subwords in fewer than ``common`` texts carry
    nothing: both keep the model from learning texts by heart.  Without both
    labels in the sample the model scores every text alike, by the share of
    toxic rows.
    """
    sample = sample[sample.text.fillna("").str.contains(r"\w")] if len(sample) else sample
    label = sample.toxic.to_numpy(dtype=float) if len(sample) else np.zeros(0)
    if len(set(label)) < 2:
        return SubwordModel(np.zeros(BUCKETS), 30.0 if label.any() else -30.0)
    index: dict[str, int] = {}
    words = [
        np.array([index.setdefault(word, len(index)) for word in WORD.findall(text.lower())], dtype=np.int32)
        for text in sample.text
    ]
    word, in_text = np.concatenate(words), np.array([len(found) for found in words])
    start, end, first_window = windows(in_text)
    text_of = np.repeat(np.arange(len(label)), np.diff([*first_window, len(start)]))
    buckets, ends = array("i"), []
    for known_word in index:
        buckets.extend(subwords(known_word))
        ends.append(len(buckets))
    bucket, size = np.frombuffer(buckets, dtype=np.int32), np.diff([0, *ends])
    first = np.array(ends) - size
    texts_with_word = np.bincount(np.concatenate([np.unique(found) for found in words]), minlength=len(size))
    known = np.bincount(bucket, weights=np.repeat(texts_with_word, size), minlength=BUCKETS) >= min(common, len(label) / 4)
    weight = sample.weight.to_numpy(dtype=float) / sample.weight.sum()

    rng = np.random.default_rng(0)
    share = float(weight @ label)
    # Fixed at the labels' shares, so that words never seen speak for neither side.
    bias = float(np.log(share / (1 - share)))
    values = [rng.normal(0, 0.1, (BUCKETS, dim)) * known[:, None], rng.normal(0, 0.5, (dim, 2))]
    moments = [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        embedding, softmax = values
        direction = softmax[:, 1] - softmax[:, 0]
        of_word = np.add.reduceat((embedding @ direction)[bucket], first) / size
        logit = window_means(of_word[word], start, end)
        top = np.maximum.reduceat(logit, first_window)
        error = weight * (1 / (1 + np.exp(-np.clip(top + bias, -30, 30))) - label)
        blame = np.exp((logit - top[text_of]) * FOCUS * step / steps)
        blame *= (error / np.add.reduceat(blame, first_window))[text_of] / (end - start)
        # Each word bears the blame of all windows over it.
        borne = np.bincount(start, blame, len(word) + 1) - np.bincount(end, blame, len(word) + 1)
        by_word = np.bincount(word, weights=np.cumsum(borne)[:-1], minlength=len(size)) / size
        by_bucket = np.bincount(bucket, weights=np.repeat(by_word, size), minlength=BUCKETS) * known
        toward = by_bucket @ embedding
        slopes = [
            np.outer(by_bucket, direction),
            np.stack([-toward, toward], axis=1),
        ]
        for value, slope, mean in zip(values, slopes, moments, strict=True):
            mean *= 0.8
            mean += slope
            value -= rate * (1 - (step - 1) / steps) * mean / (np.abs(mean).max() + 1e-12)
    embedding, softmax = values
    return SubwordModel(embedding @ (softmax[:, 1] - softmax[:, 0]), bias)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int, longest: int) -> pd.DataFrame:
    """At most ``rows`` labelled texts of each class, chosen by a hash of their id.

    Texts over ``longest`` characters are not trained on.  Weights restore the
    classes' shares among all labels.  Only this bounded sample reaches the
    Spark driver.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("toxic") == kind).orderBy(*order).limit(rows) for kind in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    # One text an id, however often it is repeated, keeps the sample bounded.
    sample = sample.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toPandas()
    sample = sample.sort_values(["doc_id", "text"], ignore_index=True)
    found = sample.toxic.value_counts()
    return sample.assign(weight=[total[kind] / found[kind] for kind in sample.toxic])


def train(docs: DataFrame, labels: DataFrame, rows: int = 3000, longest: int = 15_000) -> SubwordModel:
    """A model fitted on a bounded sample of the labelled documents outside the held-out fifth."""
    return fit(training_sample(docs, labels, rows, longest))


def toxicity(model: SubwordModel, text: Column) -> Column:
    """Probability that a whole text is toxic; NULL and wordless texts get the share of toxic labels."""
    return text_function("double", model.scorer)(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each row of ``docs`` (doc_id, text), learnt from ``labels`` (doc_id, toxic).

    Returns doc_id, held_out (its label was kept from training), score (0 to 1)
    and predicted (1 from a score of 0.5 on).  One row per input row; rows
    without an id or a text are scored too; labels other than 0 and 1 are ignored.
    """
    scored = docs.select("doc_id", toxicity(train(docs, labels), F.col("text")).alias("score"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]
    return score_toxicity(*tables)
