"""Document scores by masked pseudo-likelihood.

A small network predicts every word from the two words before it and the two
after it.  The sum of the log-probabilities over all words scores the document.

The corpus gives the vocabulary first: a table with the count of every word in all
documents.  The most frequent words are classes of their own, the others are classed by their
ending, and a larger vocabulary has more classes.  The network predicts the class; the word's share of its
class comes from the counts.

The table of counts may be larger than any task's memory.  So documents are scored in packs, and each
pack gets the counts of its own words by a join.  Words go by 64-bit hashes; among a
hundred million words, any two share one with a probability of 0.0003.

Training runs where the data lies.  All tasks start from the same weights, go
over all their documents once, and return their weights, which are averaged by
numbers of words.  The common start is trained on a few documents beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tideflow.llm import words
from tideflow.sinks.fs import stage
from tideflow.sources.tables import read_table

#: Least number of frequent words with a class of their own, and of classes of endings.
LEAST_CLASSES = 64
#: Words on either side, and hidden units.
REACH, HIDDEN = 2, 32
#: Bytes of text whose words are counted or looked up together; a longer text is handled alone.
PACK_BYTES = 8 << 20
#: Documents that the common start is trained on.
START = 500
#: Weights that are averaged together in one task.
FAN_IN = 64

_BATCH = 4096
_COUNTS = "word bigint, ending int, count bigint"
_WEIGHTS = "part bigint, words double, weights array<float>"


def _hashed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending (the last two bytes) of every word, and the number of words before each text."""
    data = words.LOWER[data]
    starts, ends, first = words.find_words(data, offsets, words.NOT_SPACE)
    endings = data[ends - 1] + 256 * np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int32)
    return words.hash_words(data, starts, ends).view(np.int64), endings, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct words of each pack of texts."""
    for batch in batches:
        for data, offsets in words.batches(batch.column(0), PACK_BYTES):
            hashes, endings, _ = _hashed(data, offsets)
            found, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(endings[at]), pa.array(counts)], names=["word", "ending", "count"])


def half_of_classes(n_words: int) -> int:
    """Number of frequent words with their own class, and of classes of endings, for so many different words."""
    return max(LEAST_CLASSES, round(n_words ** (1 / 3) / 2))


@dataclass
class Vocabulary:
    """The classes of words."""

    frequent: np.ndarray  # hashes in order
    own_class: np.ndarray  # of each frequent word
    ending_class: np.ndarray  # of each ending
    log_size: np.ndarray  # log of the number of words in each class of endings

    @property
    def classes(self) -> int:
        return 2 * len(self.frequent)

    @classmethod
    def build(cls, counts: DataFrame) -> Vocabulary:
        by_ending = counts.groupBy("ending").agg(F.count(F.lit(1)).alias("words"), F.sum("count").alias("count")).toArrow()
        half = half_of_classes(sum(by_ending.column("words").to_pylist()))
        top = counts.orderBy(F.desc("count"), "word").limit(half).toArrow()
        # Places that a small vocabulary leaves free never match a word.
        frequent = np.full(half, np.iinfo(np.int64).max)
        frequent[: len(top)] = top.column("word").to_numpy()
        order = np.argsort(frequent, kind="stable")
        endings = (words.mix(np.arange(1, (1 << 16) + 1, dtype=np.uint64)) % np.uint64(half)).astype(np.int64)
        size = np.zeros(half, np.int64)
        np.add.at(size, endings[by_ending.column("ending").to_numpy()], by_ending.column("count").to_numpy())
        np.subtract.at(size, endings[top.column("ending").to_numpy()], top.column("count").to_numpy())
        return cls(frequent[order], order, half + endings, np.log(np.maximum(size, 1)))

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, class and context classes of every word, and the number of words before each text."""
        hashes, endings, first = _hashed(data, offsets)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        classes = np.where(self.frequent[at] == hashes, self.own_class[at], self.ending_class[endings])
        # Texts are kept apart by gaps of a class that stands for "no word".
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        place = np.arange(len(classes)) + REACH * (text + 1)
        laid = np.full(len(classes) + REACH * len(offsets), self.classes)
        laid[place] = classes
        context = np.stack([laid[place + d] for d in range(-REACH, REACH + 1) if d])
        return hashes, classes, context, first


@dataclass
class Network:
    """Context classes to hidden units to class probabilities."""

    inputs: np.ndarray  # (context place, class, hidden)
    outputs: np.ndarray  # (hidden, class)
    bias: np.ndarray

    @classmethod
    def fresh(cls, classes: int) -> Network:
        draw = np.random.default_rng(11).standard_normal
        scaled = lambda *shape: (0.1 * draw(shape)).astype(np.float32)
        return cls(scaled(2 * REACH, classes + 1, HIDDEN), scaled(HIDDEN, classes), np.zeros(classes, np.float32))

    @classmethod
    def unpack(cls, flat: np.ndarray, classes: int) -> Network:
        net, at = cls.fresh(classes), 0
        for part in (net.inputs, net.outputs, net.bias):
            part[...] = flat[at : at + part.size].reshape(part.shape)
            at += part.size
        return net

    def pack(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.outputs.ravel(), self.bias])

    def run(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden units, and the probability of every class."""
        hidden = self.inputs[0][context[0]]
        for place in range(1, 2 * REACH):
            hidden += self.inputs[place][context[place]]
        np.tanh(hidden, out=hidden)
        likely = hidden @ self.outputs + self.bias
        likely -= likely.max(axis=1, keepdims=True)
        np.exp(likely, out=likely)
        likely /= likely.sum(axis=1, keepdims=True)
        return hidden, likely

    def learn(self, classes: np.ndarray, context: np.ndarray, rate: float) -> None:
        """One step down the gradient of the mean log-loss."""
        hidden, error = self.run(context)
        error[np.arange(len(classes)), classes] -= 1
        error *= rate / len(classes)
        back = (error @ self.outputs.T) * (1 - hidden * hidden)
        self.outputs -= hidden.T @ error
        self.bias -= error.sum(axis=0)
        for place, own in enumerate(context):
            order = np.argsort(own.astype(np.int16), kind="stable")
            first = np.flatnonzero(np.diff(own[order], prepend=-1))
            self.inputs[place][own[order[first]]] -= np.add.reduceat(back[order], first, axis=0)

    def train(self, vocabulary: Vocabulary, texts: Iterator[pa.Array], rate: float) -> int:
        """Go over all ``texts`` once; returns their number of words."""
        seen = 0
        for own in texts:
            for data, offsets in words.batches(own):
                _, classes, context, _ = vocabulary.read(data, offsets)
                # Words in mixed order, so that a step doesn't see a single text.
                order = np.random.default_rng(len(classes)).permutation(len(classes))
                for at in range(0, len(order), _BATCH):
                    part = order[at : at + _BATCH]
                    self.learn(classes[part], context[:, part], rate * len(part) / _BATCH)
                seen += len(classes)
        return seen


@dataclass
class Scorer:
    """``counts`` has a row for every word of the corpus."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: Network


def _score(texts: pa.Array, known: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary, network: Network) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and summed log-probability of each text; words that aren't ``known`` count once."""
    order = np.argsort(known)
    known, log_counts = np.append(known[order], 0), np.append(np.log(counts[order]), 0)
    log_size = np.concatenate([np.zeros(len(vocabulary.frequent)), vocabulary.log_size])
    sizes, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
    for data, offsets in words.batches(texts):
        hashes, classes, context, first = vocabulary.read(data, offsets)
        at = np.searchsorted(known[:-1], hashes)
        own = np.where(known[at] == hashes, log_counts[at], 0)
        logs = np.where(classes < len(vocabulary.frequent), 0, own - log_size[classes])
        for start in range(0, len(classes), _BATCH):
            part = slice(start, start + _BATCH)
            likely = network.run(context[:, part])[1]
            logs[part] += np.log(np.maximum(likely[np.arange(len(likely)), classes[part]], 1e-30))
        total = np.concatenate([[0], np.cumsum(logs, dtype=np.float64)])
        sizes.append(np.diff(first))
        sums.append(total[first[1:]] - total[first[:-1]])
    return np.concatenate(sizes), np.concatenate(sums)


def _average(rows: pa.Table) -> pa.Table:
    sizes, weights = rows.column("words").to_numpy(), rows.column("weights").combine_chunks()
    mean = np.average(weights.flatten().to_numpy().reshape(len(sizes), -1), axis=0, weights=sizes).astype(np.float32)
    return pa.table({"part": [rows.column("part")[0].as_py() // FAN_IN], "words": [float(sizes.sum())], "weights": pa.array([mean], pa.list_(pa.float32()))})


def fit_scorer(docs: DataFrame, text: str = "text", rate: float = 1.0) -> Scorer:
    """Count and train over all of ``docs``."""
    texts = docs.select(F.col(text).alias("text"))
    counts = stage(texts.mapInArrow(_count, _COUNTS).groupBy("word", "ending").agg(F.sum("count").alias("count")), "word-counts")
    vocabulary = Vocabulary.build(counts)

    first = texts.where(F.length("text") > 0).select(F.substring("text", 1, 1 << 16).alias("text")).limit(START).toArrow().column("text")
    network = Network.fresh(vocabulary.classes)
    network.train(vocabulary, iter([first]), rate)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network.pack()))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, start = shared.value
        own = Network.unpack(start, vocabulary.classes)
        seen = own.train(vocabulary, (batch.column(0) for batch in batches), rate)
        if seen:
            part = pa.array([0], pa.int64())
            yield pa.RecordBatch.from_arrays([part, pa.array([float(seen)]), pa.array([own.pack()], pa.list_(pa.float32()))], names=["part", "words", "weights"])

    trained = stage(texts.mapInArrow(train, _WEIGHTS).withColumn("part", F.spark_partition_id().cast("bigint")), "weights")
    while (left := trained.count()) > 1:
        trained = trained.withColumn("part", F.floor(F.col("part") / FAN_IN) * FAN_IN)
        trained = stage(trained.groupBy("part").applyInArrow(_average, _WEIGHTS), "weights")
    if left:
        network = Network.unpack(np.array(trained.first()["weights"], np.float32), vocabulary.classes)
    return Scorer(counts, vocabulary, network)


def _packs(texts: pa.Array, at: pa.Array) -> pa.Array:
    """The pack of each text, named by the number of its first row."""
    numbers = at.to_numpy()
    packs = numbers.copy()
    for a, b in words.slices(words.utf8(texts)[1], PACK_BYTES):
        packs[a:b] = numbers[a]
    return pa.array(packs)


def _pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each pack; a pack that comes in several batches may repeat some."""
    for batch in batches:
        packs = batch.column("pack").to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(packs)) + 1).tolist(), len(packs)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            if a < b:
                found = np.unique(_hashed(*words.utf8(batch.column("text").slice(a, b - a)))[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), packs[a])), pa.array(found)], names=["pack", "word"])


def score_texts(docs: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs``), ``n_words``, ``log_likelihood`` and its mean by word for every row.

    Null, empty and blank texts have no words, a sum of 0 and no mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast((scorer.vocabulary, scorer.network))
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"))
    # Written once: numbers given anew in a later scan could differ after the loss of an executor.
    rows = stage(rows.select("row", F.arrow_udf(_packs, "bigint")(F.col(f"row.{text}"), "at").alias("pack")), "packs")
    own = rows.select("pack", F.col(f"row.{text}").alias("text")).mapInArrow(_pack_words, "pack bigint, word bigint")
    # A word without a match counts once.
    found = own.join(scorer.counts.where("count > 1"), "word").select("pack", "word", "count")

    def score(pack: pa.Table, found: pa.Table) -> pa.Table:
        own = pack.column("row").combine_chunks()
        own = own.chunk(0) if isinstance(own, pa.ChunkedArray) else own
        n_words, sums = _score(own.field(text), found.column("word").to_numpy(), found.column("count").to_numpy(), *shared.value)
        return pa.table({"row": own, "n_words": n_words, "log_likelihood": sums})

    schema = StructType([rows.schema["row"], StructField("n_words", LongType()), StructField("log_likelihood", DoubleType())])
    # Every pack in ``found`` is also in ``rows``.
    scored = rows.groupBy("pack").cogroup(found.groupBy("pack")).applyInArrow(score, schema)
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, fit_scorer(docs)).select("row.doc_id", "n_words", "log_likelihood", "mean_log_likelihood")
