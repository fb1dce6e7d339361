"""Quality classifier trained without hand-made labels.

Simple heuristics each vote that a text is good, bad, or abstain.  Expectation
maximisation over the votes of all texts estimates how often each heuristic is
right about good and about bad texts, and with that how likely each text is
good.  A linear scorer over hashed word shapes then learns from these
probabilities on a bounded sample and judges every text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.columns import cut_lineage, text_function

BUCKETS = 1 << 14
CACHED_WORDS = 300_000
FALSE_ALARMS = 0.002  # largest share of good texts that a heuristic may call bad


def shape(word: str) -> str:
    """A word's case pattern and marks: ``Word,`` gives ``Aa,`` and ``TEXT!!`` gives ``B!!``."""
    marks = []
    for char in word:
        kind = ("A" if char.isupper() else "a") if char.isalpha() else "0" if char.isdigit() else char
        if len(marks) < 2 or marks[-1] != kind or marks[-2] != kind:
            marks.append(kind)
    return "".join(marks).replace("aa", "a")[:12]


def vote(share: float, good: float, bad: float) -> int:
    """1 (good) up to the share ``good``, 0 (bad) from ``bad`` on, -1 (abstains) between."""
    return 1 if share <= good else 0 if share >= bad else -1


def votes(text: str) -> list[int]:
    """What each heuristic says about a text; a text without words gets bad votes only."""
    words = text.split()
    if not words:
        return [0] * 7
    n, letters = len(words), sum(map(str.isalpha, text))
    lines = [line for line in text.split("\n") if line.strip()]
    symbols = sum(map(text.count, "#*$%&|<>{}^~"))
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    wordless = sum(not any(map(str.isalpha, word)) for word in words)
    shouted = sum(word.endswith(("!!", "??")) for word in words)
    return [
        vote(symbols / len(text), 0.005, 0.02),
        vote(sum(map(str.isupper, text)) / max(letters, 1), 0.15, 0.4),
        vote(repeats / n, 0.03, 0.2),
        vote(wordless / n, 0.05, 0.2),
        vote(shouted / n, 0.02, 0.2),
        vote(1 - len(set(lines)) / len(lines), 0.1, 0.3) if len(lines) > 3 else -1,
        vote(1 - len(set(words)) / n, 0.75, 0.9) if n >= 50 else -1,
    ]


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text is good for each row of votes, by expectation maximisation.

    ``patterns`` holds distinct rows of votes and ``counts`` how many texts have
    each.  Heuristics are taken as independent given the true class; each has
    its own rate of bad votes for good and for bad texts.  The first is held
    below ``FALSE_ALARMS``: thresholds for bad votes are set where good texts
    don't go, and without that bound one kind of bad texts could pass as good.
    """
    bad, spoke = (patterns == 0).astype(float), (patterns >= 0).astype(float)
    rates, share = np.array([np.full(patterns.shape[1], FALSE_ALARMS), np.full(patterns.shape[1], 0.4)]), 0.9
    for _ in range(rounds):
        logs = [bad @ np.log(rate) + (spoke - bad) @ np.log(1 - rate) for rate in rates]
        odds = logs[0] - logs[1] + np.log(share / (1 - share))
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        for kind, belief in enumerate((good, 1 - good)):
            weight = counts * belief
            rates[kind] = (weight @ bad + (0.2, 4)[kind]) / (weight @ spoke + 10)
        rates[0] = np.minimum(rates[0], FALSE_ALARMS)
        share = (counts @ good + 9) / (counts.sum() + 10)
    return good


def features():
    """A function from a text to its hashed features: shares of word shapes and of pairs of them."""
    shapes: dict[str, str] = {}

    def read(text: str) -> dict[int, float]:
        words = text.split()
        if len(shapes) > CACHED_WORDS:
            shapes.clear()
        for word in set(words).difference(shapes):
            shapes[word] = shape(word)
        kinds = [shapes[word] for word in words]
        pairs = Counter(zip(kinds, ["=" if a == b else k for a, b, k in zip(words, words[1:], kinds[1:], strict=False)], strict=False))
        found: dict[int, float] = {}
        for key, count in [*Counter(kinds).items(), *pairs.items(), ("repeated", len(words) - len(set(words)))]:
            bucket = crc32(repr(key).encode("utf-8", "replace")) % BUCKETS
            found[bucket] = found.get(bucket, 0.0) + count / max(len(words), 1)
        return found

    return read


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a whole text to the probability that it is good."""
        read, weights, bias = features(), self.weights.tolist(), self.bias

        def score(text: str) -> float:
            logit = bias + sum(weights[bucket] * share for bucket, share in read(text).items())
            return float(1 / (1 + np.exp(-np.clip(logit, -30, 30)))) if text.strip() else 0.0

        return score


def fit(sample: pd.DataFrame, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> QualityModel:
    """Logistic regression on rows of text, good (the probability to learn) and weight."""
    if not len(sample):
        return QualityModel(np.zeros(BUCKETS), 0.0)
    rows = list(map(features(), sample.text))
    size = [len(row) for row in rows]
    row, bucket = np.repeat(np.arange(len(rows)), size), np.concatenate([list(r) for r in rows]).astype(np.int64)
    share, good = np.concatenate([list(r.values()) for r in rows]), sample.good.to_numpy(dtype=float)
    weight = sample.weight.to_numpy(dtype=float) / sample.weight.sum()
    values = np.zeros(BUCKETS + 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        logit = np.bincount(row, weights=share * values[bucket], minlength=len(rows)) + values[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - good)
        slope = np.append(np.bincount(bucket, weights=share * error[row], minlength=BUCKETS), error.sum())
        slope[:-1] += decay * values[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        values -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(values[:-1], float(values[-1]))


def train(docs: DataFrame, rows: int = 4000, longest: int = 20_000) -> QualityModel:
    """A model for ``docs`` (doc_id, text): votes of all texts, then a scorer fitted on a sample.

    The sample has at most ``rows`` texts of each side, likely good and likely
    bad, chosen by a hash, none over ``longest`` characters; weights restore the
    sides' shares among all texts.  Only the sample and the counts of distinct
    vote rows reach the Spark driver.
    """
    voted = text_function("array<int>", lambda: votes)(F.col("text"))
    spoken = cut_lineage(docs.select(F.xxhash64("text").alias("text_hash"), voted.alias("votes")))
    patterns = spoken.groupBy("votes").count().orderBy("votes").toPandas()
    if not len(patterns):
        return fit(pd.DataFrame({"text": [], "good": []}))
    good = estimate_accuracies(np.array(patterns.votes.tolist()), patterns["count"].to_numpy(dtype=float))
    belief = docs.sparkSession.createDataFrame(patterns[["votes"]].assign(good=good), "votes array<int>, good double")
    judged = spoken.join(F.broadcast(belief), "votes").select("text_hash", "good").distinct()
    sides = [judged.where(side).orderBy("text_hash").limit(rows) for side in (F.col("good") >= 0.5, F.col("good") < 0.5)]
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).where(F.length("text") <= longest)
    picked = texts.join(F.broadcast(sides[0].union(sides[1])), "text_hash").groupBy("text_hash")
    sample = picked.agg(F.first("text").alias("text"), F.first("good").alias("good")).toPandas()
    sample = sample.sort_values("text_hash", ignore_index=True)
    likely, total = sample.good >= 0.5, patterns.groupby(good >= 0.5)["count"].sum()
    return fit(sample.assign(weight=[total[side] / (likely == side).sum() for side in likely]))


def quality(model: QualityModel, text: Column) -> Column:
    """Probability that a whole text is good; zero for NULL texts and those without words."""
    return text_function("double", model.scorer)(text)


def score_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Quality of each row of ``docs`` (doc_id, text).

    Returns doc_id, score (probability that the text is good) and kept (the
    score reaches ``threshold``).  One row per input row; NULL texts and texts
    without words are not kept.
    """
    scored = docs.select("doc_id", quality(train(docs), F.col("text")).alias("score"))
    return scored.withColumn("kept", F.col("score") >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"))
