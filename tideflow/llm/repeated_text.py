"""Removal of repeated passages by prefix-free parsing.

A byte is removed if it lies in any string of ``LENGTH`` bytes that also starts
somewhere else in the corpus.  A corpus-wide suffix array would put equal strings
side by side, but it is as large as the corpus several times over.  Prefix-free parsing
gets the same order from two smaller parts:

* *Triggers.*  A rolling hash runs over all ``GRAM``-byte strings.  The least hash
  among those inside a ``LENGTH``-byte string is its trigger.  The
  trigger depends on the string's content alone, so equal strings have equal triggers in
  equal places.  Consecutive strings with one trigger form a phrase.
* *Parse.*  Phrases whose trigger occurs once in the corpus repeat nothing.
  Phrases that are equal as a whole repeat in all their strings.
* *Dictionary.*  What is left are different phrases with one trigger: places where a
  repeat begins or ends.  Each of these is taken once, so copies cost nothing
  here, and cut into runs of ``RUN`` strings.  The strings of a run share a
  core.  Only runs whose core occurs twice are put in order string by string.

Equality is judged by hashes: 128 bits for phrases and for single strings.  All counts are
combined before the shuffle, so a passage in a third of all documents is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm import words
from tideflow.sinks.fs import remove, stage, stage_at
from tideflow.sources.tables import read_table

#: Bytes of a string that counts as repeated.
LENGTH = 200
#: Bytes that a trigger's hash covers.
GRAM = 32
#: Strings that are looked at together where a repeat begins or ends.
RUN = 32
#: Bytes read at once; longer texts are read in parts that overlap.
PART_BYTES = 2 << 20

_ID = "doc bigint, mark int"
_PHRASES = f"{_ID}, low int, high int, trigger int, gram bigint, phrase bigint, copies int"
_RUNS = f"{_ID}, low int, core bigint, strings array<bigint>, copies int, open boolean"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = np.uint64((1 << 24) - 1)
_powers: list[np.ndarray] = []


def _tables(n: int) -> list[np.ndarray]:
    """The base's powers and their inverses, modulo 2 ** 64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, PART_BYTES * 2)
        _powers[:] = [np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b))]) for b in (_BASE, _INVERSE)]
    return _powers


class Hashed:
    """Polynomial hashes of any substring of ``data``."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return words.mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def of_length(self, n: int) -> np.ndarray:
        """For every start in order."""
        return words.mix((self.sums[n:] - self.sums[:-n]) * self.inverse[: len(self.sums) - n])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the texts: bytes, bounds of the texts in them, numbers of the texts, and how far into its text each begins."""
    for a, b in words.slices(offsets, PART_BYTES):
        start, end = int(offsets[a]), int(offsets[b])
        if end - start <= PART_BYTES:
            yield data[start:end], offsets[a : b + 1] - start, np.arange(a, b), np.zeros(b - a, np.int64)
            continue
        for at in range(start, end, PART_BYTES):
            piece = data[at : min(at + PART_BYTES + LENGTH - 1, end)]
            yield piece, np.array([0, len(piece)]), np.array([a]), np.array([at - start])


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of texts that lie in a row: text, first and last string start, place of the trigger, hashes of trigger and phrase."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashed = Hashed(data)
    grams = hashed.of_length(GRAM)
    order = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    trigger = (_sliding_least(order, LENGTH - GRAM + 1) & _PLACE).astype(np.int32)
    whole = np.zeros(len(trigger) + 2, bool)  # strings that lie in one text
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    whole[1:-1] = text[: len(trigger)] == text[LENGTH - 1 :]
    new = np.ones(len(trigger) + 1, bool)
    new[1:-1] = trigger[1:] != trigger[:-1]
    low = np.flatnonzero(whole[1:-1] & (new[:-1] | ~whole[:-2]))
    high = np.flatnonzero(whole[1:-1] & (new[1:] | ~whole[2:]))
    at = trigger[low]
    shape = ((high - low) * 256 + (at - low)).astype(np.uint64)
    return text[low], low, high, at, grams[at], words.mix(hashed.of(low, high + LENGTH) + shape * _BASE)


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of every text; those that repeat an earlier one of the same part have no hashes, as their fate is known."""
    for batch in batches:
        doc, mark = batch.column("doc"), batch.column("mark")
        for data, offsets, numbers, skipped in _parts(*words.utf8(batch.column("text"))):
            text, low, high, trigger, gram, phrase = phrases(data, offsets)
            order = np.lexsort((gram, phrase))
            first = np.ones(len(order), bool)
            first[1:] = (phrase[order[1:]] != phrase[order[:-1]]) | (gram[order[1:]] != gram[order[:-1]])
            copies = np.zeros(len(order), np.int32)
            copies[order[first]] = np.diff(np.append(np.flatnonzero(first), len(order)))
            known = copies == 0
            joined = np.zeros(len(order), bool)  # known phrases that go on from a known one
            joined[1:] = known[1:] & known[:-1] & (low[1:] == high[:-1] + 1)
            begins = np.flatnonzero(~joined)
            ends = np.append(begins[1:], len(order)) - 1 if len(begins) else begins
            text, low, high, trigger, known = text[begins], low[begins], high[ends], trigger[begins], known[begins]
            shift = skipped[text] - offsets[text]
            rows = pa.array(numbers[text])
            yield pa.RecordBatch.from_arrays(
                [
                    doc.take(rows),
                    mark.take(rows),
                    pa.array((low + shift).astype(np.int32)),
                    pa.array((high + shift).astype(np.int32)),
                    pa.array((trigger + shift).astype(np.int32)),
                    pa.array(gram[begins].view(np.int64), mask=known),
                    pa.array(phrase[begins].view(np.int64), mask=known),
                    pa.array(copies[begins]),
                ],
                names=["doc", "mark", "low", "high", "trigger", "gram", "phrase", "copies"],
            )


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of the phrases asked for, with the hash of every string in them."""
    for batch in batches:
        data, offsets = words.utf8(batch.column("text"))
        asked = batch.column("asked")
        bounds = asked.offsets.to_numpy() - asked.offsets[0].as_py()
        asked = asked.flatten()
        fields = [asked.field(n).to_numpy(zero_copy_only=False) for n in ("low", "high", "trigger", "gram", "copies", "open")]
        for row in range(len(batch)):
            low, high, trigger, gram, copies, is_open = (x[bounds[row] : bounds[row + 1]] for x in fields)
            low, high, trigger = (x.astype(np.int64) for x in (low, high, trigger))
            base = int(low.min())
            hashed = Hashed(data[offsets[row] + base : min(offsets[row] + int(high.max()) + LENGTH, offsets[row + 1])])

            # Runs are counted from the trigger, so that equal strings are in equal runs.
            nearest = (trigger - high) // RUN
            runs = (trigger - low) // RUN - nearest + 1
            of = np.repeat(np.arange(len(low)), runs)
            number = np.arange(len(of)) - np.repeat(np.cumsum(runs) - runs, runs) + nearest[of]
            last = trigger[of] - number * RUN
            core = hashed.of(last - base, last - base + LENGTH - RUN + 1) + gram[of].view(np.uint64) * _BASE + number.astype(np.uint64)
            first, last = np.maximum(last - RUN + 1, low[of]), np.minimum(last, high[of])

            size = last - first + 1
            total = np.concatenate([[0], np.cumsum(size)])
            at = np.arange(total[-1]) + np.repeat(first - base - total[:-1], size)
            rows = pa.array(np.full(len(of), row))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(rows),
                    batch.column("mark").take(rows),
                    pa.array(first.astype(np.int32)),
                    pa.array(words.mix(core).view(np.int64)),
                    words.lists(hashed.of(at, at + LENGTH).view(np.int64), total),
                    pa.array(copies[of].astype(np.int32)),
                    pa.array(is_open[of].astype(bool)),
                ],
                names=["doc", "mark", "low", "core", "strings", "copies", "open"],
            )


def _removed(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs that strings starting in the given spans cover."""
    order = np.argsort(low, kind="stable")
    start, end = low[order], np.maximum.accumulate(high[order] + LENGTH)
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    first = np.flatnonzero(new)
    return start[first], end[np.append(first[1:], len(start)) - 1]


def _whole_characters(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs without the characters that they hold only in part."""
    padded = np.append(text, np.uint8(0))
    for _ in range(3):
        start = start + ((padded[start] & 0xC0) == 0x80)
        end = end - ((padded[end] & 0xC0) == 0x80)
    return start[start < end], end[start < end]


def _cut(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    """What is left of each text, with the number of removed bytes and runs."""
    kept, removed, runs = [], [], []
    data, offsets = words.utf8(texts)
    for row, own in enumerate(spans):
        text = data[offsets[row] : offsets[row + 1]]
        start = end = np.zeros(0, np.int64)
        if own.is_valid:
            start, end = _removed(*(own.values.field(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("low", "high")))
        if whole_characters:
            start, end = _whole_characters(text, start, end)
        kept.append(b"".join(text[a:b].tobytes() for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)])))
        removed.append(int((end - start).sum()))
        runs.append(len(start))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], names=["kept", "n_removed", "n_spans"]
    )


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Where repeated strings start: ``spans`` of first and last start for each ``doc`` and ``mark`` that has any.

    ``texts`` has the columns doc, mark and text.  Every table is deleted as soon as the next one is written.
    """
    spark, place = texts.sparkSession, ("doc", "mark", "low", "high")
    rows, rows_path = stage_at(texts.mapInArrow(_parse, _PHRASES), "phrases")
    known = stage(rows.where("gram is null").select(*place), "known-spans")
    parsed = rows.where("gram is not null")
    shared = parsed.groupBy("gram").agg(F.sum("copies").alias("n")).where("n > 1").select("gram")
    parsed, parsed_path = stage_at(parsed.join(shared, "gram"), "shared-phrases")
    remove(spark, rows_path)

    forms, forms_path = stage_at(
        parsed.groupBy("gram", "phrase").agg(F.sum("copies").cast("int").alias("n"), F.min(F.struct(*place, "trigger")).alias("sample")),
        "dictionary",
    )
    alike = stage(parsed.join(forms.where("n > 1").select("gram", "phrase"), ["gram", "phrase"]).select(*place), "alike-spans")
    remove(spark, parsed_path)

    several = forms.groupBy("gram").agg(F.count(F.lit(1)).alias("forms")).where("forms > 1").select("gram")
    asked = (
        forms.join(several, "gram")
        .select("sample.*", "gram", F.col("n").alias("copies"), (F.col("n") == 1).alias("open"))
        .groupBy("doc", "mark")
        .agg(F.collect_list(F.struct("low", "high", "trigger", "gram", "copies", "open")).alias("asked"))
    )
    runs, runs_path = stage_at(_matched(texts, asked).mapInArrow(_spell, _RUNS), "runs")
    remove(spark, forms_path)
    cores = runs.groupBy("core").agg(F.sum("copies").alias("n"), F.bool_or("open").alias("any")).where("n > 1 and any").select("core")
    strings, strings_path = stage_at(
        runs.join(cores, "core")
        .select("doc", "mark", "low", "core", "copies", "open", F.posexplode("strings").alias("place", "string"))
        .select("doc", "mark", (F.col("low") + F.col("place")).alias("low"), "core", "string", "copies", "open"),
        "strings",
    )
    remove(spark, runs_path)
    twice = strings.groupBy("core", "string").agg(F.sum("copies").alias("n")).where("n > 1").select("core", "string")
    single = strings.where("open").join(twice, ["core", "string"]).select("doc", "mark", "low", F.col("low").alias("high"))
    found = known.union(alike).union(single)
    spans = stage(found.groupBy("doc", "mark").agg(F.collect_list(F.struct("low", "high")).alias("spans")), "spans")
    remove(spark, strings_path)
    return spans


def _matched(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with what was ``found`` for them, by document (which may be null) and mark."""
    found = found.withColumnsRenamed({"doc": "_doc", "mark": "_mark"})
    same = F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("mark") == F.col("_mark"))
    return texts.join(found, same, how).drop("_doc", "_mark")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """``row`` (the columns of ``docs``), ``kept`` (binary), ``n_removed`` and ``n_spans`` for every row of ``docs``.

    Strings are judged on the texts as given, and matches never cross texts.
    Null texts count as empty; texts under ``LENGTH`` bytes stay as they are;
    repeated rows count as copies, so all of them lose their text.  With
    ``whole_characters`` a character that is covered only in part stays.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(key).cast("bigint").alias("doc"),
        F.hash(text).alias("mark"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    spans = repeated_strings(rows.select("doc", "mark", "text"))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _cut(texts, spans, whole_characters)

    cut = F.arrow_udf(cut, "struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    return _matched(rows, spans, "left").select("row", cut("text", "spans").alias("own")).select("row", "own.*")


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the fingerprint of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
