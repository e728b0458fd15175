"""Toxicity grades by cumulative-link ordinal regression.

Grades are ordered: 0 is harmless, and each further grade is worse.  One weighted
sum of a text's features is compared with a threshold per grade: the probability of
at least grade k is ``sigmoid(sum - threshold[k])``.  All grades share the weights.
The expected severity is the sum of these probabilities.

Features are words and word beginnings, so that inflected forms count together.  Only those
that labelled toxic texts have significantly more often get a weight.  All others
are silent, so a text does not turn toxic by being long.

The model is fitted on a bounded sample of labelled documents, at most
``MAX_LABELLED``; every document is scored over its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm import words
from tideflow.sinks.fs import stage
from tideflow.sources.tables import read_table

#: Most labelled documents that the model is fitted on.
MAX_LABELLED = 20_000
#: Least log-likelihood ratio of a feature's counts in toxic and other texts.
LEAST_RATIO = 25.0
#: Occurrences of weighted words from which on a toxic text has the higher grade.
MANY = 4
#: Bytes of the word beginnings that count as features, besides whole words.
BEGINNINGS = (4, 5)

_FILTER_BITS = 20


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Feature hashes: one array for whole words, one for each length of beginnings (0 for shorter words)."""
    found = [words.hash_words(data, starts, ends)]
    for size in BEGINNINGS:
        cut = words.hash_words(data, starts, np.minimum(ends, starts + size))
        found.append(np.where(ends - starts >= size, words.mix(cut + np.uint64(size)), np.uint64(0)))
    return found


def _own_features(texts: pa.Array) -> pa.Array:
    """The distinct features of each text."""
    out = []
    for data, offsets in words.batches(texts):
        starts, ends, first = words.find_words(words.LOWER[data], offsets, words.ALPHANUMERIC)
        found = np.stack(_features(words.LOWER[data], starts, ends))
        for a, b in zip(first[:-1], first[1:]):
            own = np.unique(found[:, a:b])
            out.append(own[own != 0].view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


@dataclass
class Counter:
    """Counts chosen features in texts."""

    features: np.ndarray  # sorted hashes

    def __post_init__(self):
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slot(self.features)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, feature and count, for all features that occur."""
        data = words.LOWER[data]
        starts, ends, first = words.find_words(data, offsets, words.ALPHANUMERIC)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        pairs = []
        for found in _features(data, starts, ends):
            at = np.flatnonzero(self.maybe[self._slot(found)])
            place = np.minimum(np.searchsorted(self.features, found[at]), len(self.features) - 1)
            same = self.features[place] == found[at] if len(at) else np.zeros(0, bool)
            pairs.append(text[at[same]] * len(self.features) + place[same])
        pair, count = np.unique(np.concatenate(pairs), return_counts=True)
        return pair // max(len(self.features), 1), pair % max(len(self.features), 1), count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    """Shared weights and one rising threshold for each grade from 1 on."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, row, column, value, grades: np.ndarray, n_columns: int, steps: int = 1500, rate: float = 0.05, shrink: float = 1e-5):
        """Maximum likelihood by Adam over all rows; ``row``, ``column`` and ``value`` are the features' entries."""
        n, top = len(grades), int(grades.max())
        share = np.array([(grades >= k).mean() for k in range(1, top + 1)])
        first = np.log((1 - share[0]) / share[0])
        # Thresholds are the first one plus positive steps, so they stay in order.
        gaps = np.log(np.maximum(np.diff(np.log((1 - share) / share)), 0.1))
        x = np.concatenate([np.zeros(n_columns), [first], gaps])
        moment, square = np.zeros_like(x), np.zeros_like(x)
        for step in range(1, steps + 1):
            weights, thresholds = x[:n_columns], cls._thresholds(x[n_columns:])
            total = np.bincount(row, weights[column] * value, n)
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            low, high = _sigmoid(total - edges[grades]), _sigmoid(total - edges[grades + 1])
            likely = np.maximum(low - high, 1e-12)
            slope_low, slope_high = low * (1 - low) / likely, high * (1 - high) / likely
            by_weight = np.bincount(column, (slope_high - slope_low)[row] * value, n_columns) / n + shrink * weights
            by_edge = np.bincount(grades, slope_low, top + 2) - np.bincount(grades + 1, slope_high, top + 2)
            by_edge = by_edge[1:-1] / n
            later = np.cumsum(by_edge[::-1])[::-1]
            gradient = np.concatenate([by_weight, [later[0]], later[1:] * np.exp(x[n_columns + 1 :])])
            moment = 0.9 * moment + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient**2
            x = x - rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-10)
        return cls(x[:n_columns], cls._thresholds(x[n_columns:]))

    @staticmethod
    def _thresholds(x: np.ndarray) -> np.ndarray:
        return np.concatenate([x[:1], x[0] + np.cumsum(np.exp(x[1:]))])

    def at_least(self, total: np.ndarray) -> np.ndarray:
        """For each row the probability of at least grade 1, 2, ..."""
        return _sigmoid(total[:, None] - self.thresholds)


@dataclass
class Grader:
    """A fitted model with its features."""

    counter: Counter
    model: OrdinalModel

    def grade(self, texts: pa.Array) -> pa.Array:
        severity, grade = [], []
        for data, offsets in words.batches(texts):
            text, feature, count = self.counter.count(data, offsets)
            total = np.bincount(text, self.model.weights[feature] * _value(count), len(offsets) - 1)
            likely = self.model.at_least(total)
            severity.append(likely.sum(axis=1))
            speaks = np.bincount(text, minlength=len(offsets) - 1) > 0
            grade.append((likely >= 0.5).sum(axis=1) * speaks)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*severity, np.zeros(0)])), pa.array(np.concatenate([*grade, np.zeros(0, int)]).astype(np.int32))],
            names=["severity", "grade"],
        )


def _value(count: np.ndarray) -> np.ndarray:
    return 1 + np.log(count)


def fit_grader(labelled: DataFrame) -> Grader | None:
    """A grader from ``labelled`` rows of text and toxic (0 or 1), or None if one of the two kinds is missing.

    Labels only tell toxic texts from others.  A toxic text with at least ``MANY``
    occurrences of weighted words has grade 2, other toxic texts have grade 1.
    """
    rows = stage(labelled.select("toxic", F.arrow_udf(_own_features, "array<bigint>")("text").alias("own")), "labelled")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    toxic, other = float(sizes[1]), float(sizes[0])

    counts = rows.select("toxic", F.explode("own").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b")
    )
    part = lambda n, of: F.when(n > 0, n * F.log(n / ((F.col("a") + F.col("b")) * of / (toxic + other)))).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), toxic) + part(F.col("b"), other))
    chosen = (
        counts.where(F.col("a") / toxic > 2 * F.col("b") / other)
        .withColumn("ratio", ratio)
        .where(F.col("ratio") >= LEAST_RATIO)
    )
    features = np.sort(np.array([r["feature"] for r in chosen.select("feature").collect()], np.int64).view(np.uint64))
    counter = Counter(features)

    def entries(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in words.batches(texts):
            text, feature, count = counter.count(data, offsets)
            bounds = np.searchsorted(text, np.arange(len(offsets)))
            pairs = np.stack([feature, count], axis=1)
            out.extend(pairs[a:b].reshape(-1) for a, b in zip(bounds[:-1], bounds[1:]))
        return pa.array(out, pa.list_(pa.int64()))

    sample = labelled.select("toxic", F.arrow_udf(entries, "array<bigint>")("text").alias("entries")).collect()
    found = [np.array(r["entries"], np.int64).reshape(-1, 2) for r in sample]
    row = np.repeat(np.arange(len(found)), [len(x) for x in found])
    column, count = np.concatenate(found).T
    grades = np.array([r["toxic"] for r in sample])
    grades = grades + (grades > 0) * (np.bincount(row, count, len(grades)) >= MANY)
    return Grader(counter, OrdinalModel.fit(row, column, _value(count), grades, len(features)))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Text and label of at most ``MAX_LABELLED`` documents, picked by a hash of their key; unlabelled rows are left out."""
    labels = labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1)).groupBy(key).agg(F.max("toxic").alias("toxic"))
    picked = labels.orderBy(F.xxhash64(key), key).limit(MAX_LABELLED).withColumnRenamed(key, "_labelled")
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(picked), F.col("_key") == F.col("_labelled")).select("text", "toxic")


def grade_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs``), ``severity`` (expected grade) and ``grade`` for every row of ``docs``.

    A text's grade is the highest one that is at least as likely as not.  Texts without
    any weighted feature, null and empty ones among them, have grade 0.  Without labels of both kinds every text gets severity and grade 0.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    grader = fit_grader(stage(labelled_sample(docs, labels, key, text), "labelled-texts"))
    if grader is None:
        return rows.select("row", F.lit(0.0).alias("severity"), F.lit(0).alias("grade"))
    shared = docs.sparkSession.sparkContext.broadcast(grader)

    def grade(texts: pa.Array) -> pa.Array:
        return shared.value.grade(texts)

    graded = F.arrow_udf(grade, "struct<severity: double, grade: int>")("text")
    return rows.select("row", graded.alias("own")).select("row", "own.*")


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity and grade of every document, and whether it is toxic at all."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    graded = grade_toxicity(docs, read_table(spark, folder, "labels"))
    return graded.select("row.doc_id", "severity", "grade", (F.col("grade") > 0).alias("toxic"))
