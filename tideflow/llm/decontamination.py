"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Test strings are all windows of ``WINDOW`` consecutive words of the benchmark
items; an item with fewer words is one shorter string.  For each string length
a shift table tells, from the last three words under the cursor, how many
positions can hold no string's end and are skipped.  Where the shift is zero, the
hash of these words selects a bucket of strings, and direct comparison of the
words confirms an occurrence.  Strings that several places or items share are kept once.  Many cursors move through a batch of texts side by side,
so each step is one array operation.

The benchmark is cut into blocks of a bounded size.  Each block is sent to
the executors and reads on from the hits of the blocks before, all within one
pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm import words
from tideflow.sources.tables import read_table

#: Words in a test string.
WINDOW = 13
#: Bytes of benchmark text in a block.
BLOCK_BYTES = 4 << 20
#: A document is contaminated if at least one in so many of its words is hit.
HIT_SHARE = 20

#: Words that a shift depends on, entries of a shift table, and words that one cursor covers.
_SUFFIX, _SLOTS, _REACH = 3, 1 << 18, 2048
_FOUND = "struct<n_words: bigint, hits: array<bigint>, items: array<string>>"


def _combined(hashes: np.ndarray, n: int) -> np.ndarray:
    """For each word the hash of the ``n`` words that end there (the first n - 1 entries are unusable)."""
    out = hashes.copy()
    for k in range(1, n):
        out[k:] = words.mix(out[k:] + hashes[:-k] * np.uint64(2 * k + 1))
    return out


def _ending_at(hashes: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """``_combined`` at the places ``ends`` alone."""
    out = hashes[ends]
    for k in range(1, n):
        out = words.mix(out + hashes[ends - k] * np.uint64(2 * k + 1))
    return out


@dataclass
class TestStrings:
    """The different test strings of one length, as ranges of the benchmark's words."""

    length: int
    shifts: np.ndarray
    suffixes: np.ndarray  # sorted hashes of the last words: the buckets
    wholes: np.ndarray  # sorted hashes of all words of each string
    firsts: np.ndarray  # first word of each string, in the order of wholes
    items: list[list[int]]  # the items that hold each string, in the same order

    @classmethod
    def build(cls, hashes: np.ndarray, strings: dict[bytes, tuple[int, dict[int, None]]], length: int) -> TestStrings:
        firsts = np.array([first for first, _ in strings.values()], np.int64)
        block = min(_SUFFIX, length)
        ends = _combined(hashes, block)
        shifts = np.full(_SLOTS, length - block + 1, np.int64)
        for at in range(block - 1, length):
            np.minimum.at(shifts, (ends[firsts + at] % np.uint64(_SLOTS)).astype(np.int64), length - 1 - at)
        wholes = _ending_at(hashes, firsts + length - 1, length)
        order = np.argsort(wholes, kind="stable")
        items = [list(own) for _, own in strings.values()]
        return cls(length, shifts, np.unique(ends[firsts + length - 1]), wholes[order], firsts[order], [items[i] for i in order.tolist()])

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words under which a string may end, with the number of that string."""
        n = len(hashes)
        if n < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        suffixes = _combined(hashes, min(_SUFFIX, self.length))
        shift = self.shifts[(suffixes % np.uint64(_SLOTS)).astype(np.int64)]
        at = np.arange(self.length - 1, n, _REACH)
        stop = np.minimum(at + _REACH, n)
        found = []
        while len(at):
            step = shift[at]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        ends = np.sort(np.concatenate(found))
        bucket = np.minimum(np.searchsorted(self.suffixes, suffixes[ends]), len(self.suffixes) - 1)
        ends = ends[self.suffixes[bucket] == suffixes[ends]]
        # Within a bucket only strings whose words all have the same hashes are compared.
        wholes = _ending_at(hashes, ends, self.length)
        low, high = (np.searchsorted(self.wholes, wholes, side) for side in ("left", "right"))
        size = high - low
        number = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        return np.repeat(ends, size), number


class Block:
    """A bounded part of the benchmark, ready to be searched for."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        data, offsets = words.utf8(pa.array(texts, pa.string()))
        self.data, self.ids = words.LOWER[data], ids
        self.starts, self.ends, first = words.find_words(self.data, offsets, words.ALPHANUMERIC)
        self.hashes = words.hash_words(self.data, self.starts, self.ends)
        own = self.data.tobytes()
        spelled = [own[a:b] for a, b in zip(self.starts.tolist(), self.ends.tolist())]
        # Equal strings are kept once, with all their items: texts may repeat a string any number of times.
        by_length: dict[int, dict[bytes, tuple[int, dict[int, None]]]] = {}
        for item, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            length = min(WINDOW, b - a)
            for at in range(a, b - length + 1) if length else ():
                _, items = by_length.setdefault(length, {}).setdefault(b" ".join(spelled[at : at + length]), (at, {}))
                items[item] = None
        self.strings = [TestStrings.build(self.hashes, strings, length) for length, strings in sorted(by_length.items())]

    def occurrences(self, data, starts, ends, hashes, document) -> Iterator[tuple[int, int, list[int]]]:
        """Every confirmed occurrence in the words of a batch: first word, length, and items not yet named for its document."""
        text, own = data.tobytes(), self.data.tobytes()
        for strings in self.strings:
            length = strings.length
            last, number = strings.candidates(hashes)
            first, mine = last - length + 1, strings.firsts[number]
            same = document[first] == document[last]
            for k in range(length):  # most candidates differ early
                first, mine, number = first[same], mine[same], number[same]
                same = hashes[first + k] == self.hashes[mine + k]
            first, mine, number = first[same], mine[same], number[same]
            named = set()
            for a, b, string, doc in zip(first.tolist(), mine.tolist(), number.tolist(), document[first].tolist()):
                if all(
                    text[starts[a + k] : ends[a + k]] == own[self.starts[b + k] : self.ends[b + k]] for k in range(length)
                ):
                    yield a, length, [] if (doc, string) in named else strings.items[string]
                    named.add((doc, string))

    def search(self, texts: pa.Array, earlier: pa.Array) -> pa.Array:
        """For each text its number of words, the hit words as [start, end, ...] and the items found."""
        earlier = earlier.to_pylist()
        counts, hits, items, done = [], [], [], 0
        for data, offsets in words.batches(texts):
            data = words.LOWER[data]
            starts, ends, first = words.find_words(data, offsets, words.ALPHANUMERIC)
            n_words = np.diff(first)
            document = np.repeat(np.arange(len(n_words)), n_words)
            edges = np.zeros(len(starts) + 1, np.int64)
            named: dict[int, set[str]] = {}
            for at, length, own in self.occurrences(data, starts, ends, words.hash_words(data, starts, ends), document):
                edges[at] += 1
                edges[at + length] -= 1
                if own:
                    named.setdefault(int(document[at]), set()).update(self.ids[i] for i in own if self.ids[i] is not None)
            before = earlier[done : done + len(n_words)]
            for i, found in enumerate(before):
                if found and found["hits"]:
                    bounds = np.array(found["hits"]) + first[i]
                    np.add.at(edges, bounds[::2], 1)
                    np.add.at(edges, bounds[1::2], -1)
                    named.setdefault(i, set()).update(found["items"])
            hit = np.cumsum(edges)[:-1] > 0
            for i in np.unique(document[hit]).tolist():
                inside = np.concatenate([[False], hit[first[i] : first[i + 1]], [False]])
                named.setdefault(i, set())
                named[i] = (np.flatnonzero(inside[1:] != inside[:-1]).tolist(), sorted(named[i]))
            counts.extend(n_words.tolist())
            for i in range(len(n_words)):
                bounds, ids = named.get(i, ((), ()))
                hits.append(bounds)
                items.append(ids)
            done += len(n_words)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
            names=["n_words", "hits", "items"],
        )


def find_test_strings(benchmark: DataFrame, text: Column, item: str = "item_id", item_text: str = "text") -> Column:
    """A column of (n_words, hits, items) for each value of ``text``."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    n_blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    found = None
    for number in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == number).distinct().collect()
        search = _searching(spark.sparkContext.broadcast(Block([r["id"] for r in rows], [r["text"] for r in rows])))
        found = search(text, F.lit(None).cast(_FOUND) if found is None else found)
    return found


def _searching(block: Broadcast):
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return block.value.search(texts, earlier)

    return search


def measure(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` (ids, sorted as strings) and ``contaminated`` to every row of ``docs``.

    A word is hit if it lies in any occurrence of a test string.  A document is
    contaminated if it has hits and they make up at least 1 in ``HIT_SHARE`` of
    its words.  Null and empty texts have no words and are clean; an item without
    an id still marks words but is not listed; repeated items count once; an empty
    benchmark leaves all documents clean.
    """
    found = docs.withColumn("_found", find_test_strings(benchmark, F.col(text)))
    length = F.aggregate(
        F.col("_found.hits"), F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("sign")),
        lambda acc, x: F.struct((acc["sum"] + x * acc["sign"]).alias("sum"), (-acc["sign"]).alias("sign")),
        lambda acc: acc["sum"],
    )
    return (
        found.withColumns({"n_words": F.col("_found.n_words"), "n_hit": length, "items": F.col("_found.items")})
        .withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))
        .drop("_found")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they were."""
    packed = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    return measure(packed, benchmark, "_text").where(~F.col("contaminated")).select("_row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark's test strings."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return measure(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
