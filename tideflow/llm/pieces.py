"""SentencePiece encoding and decoding by suffix-array matching.

Pieces never reach over the start of a word (a run of spaces and what follows), so each
different word is encoded once.  The text of a batch's new words is indexed by a suffix array, and a
binary search finds every place of every piece.  These occurrences are the edges of a
graph over text positions, and relaxing them in order of their ends finds the encoding.

Byte-pair encoding has one right result for each text, and so for each beginning of it:
the last piece of a beginning is the one that, with the last piece before it,
is itself the encoding of their joined text.  An edge is therefore taken if the piece
and its predecessor would not have merged otherwise.  The ids are those of the
SentencePiece library.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm import words
from tideflow.sources.tables import read_table

#: Bytes of text that are encoded together.
TOGETHER = 1 << 19
#: Remembered words, and pairs of pieces; each memory is emptied beyond this.
MOST_WORDS, MOST_PAIRS = 500_000, 500_000

#: Size of the table of pairs met lately.
_SLOT_BITS = 20
#: How models write a space; here a plain space stands for it.
_SPACE = "▁"
#: Between words in the indexed text; no UTF-8 text holds this byte.
_END = b"\xfe"


@dataclass
class KnownWords:
    """Words encoded before, by hash; all are forgotten when there are more than ``MOST_WORDS``."""

    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # sorted
    starts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, -1)

    def add(self, hashes: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.starts = np.concatenate([self.starts, bounds[:-1] + len(self.ids)])[order]
        self.sizes = np.concatenate([self.sizes, np.diff(bounds)])[order]
        self.ids = np.concatenate([self.ids, ids])

    def trim(self) -> None:
        if len(self.hashes) > MOST_WORDS:
            self.__init__()


@dataclass
class Pieces:
    """A byte-pair model: the pieces with their scores, and the ids of single bytes."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int] | np.ndarray
    spelled: list[bytes]  # the bytes that each id stands for
    pairs: dict[tuple[int, int], bool] = field(default_factory=dict)
    known: KnownWords = field(default_factory=KnownWords)

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        scores, ids, byte_ids, spelled = {}, {}, [0] * 256, []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                spelled.append(b"")
            else:
                text = piece.replace(_SPACE, " ")
                scores[text], ids[text] = model.get_score(i), i
                spelled.append(text.encode())
        return cls(scores, ids, byte_ids, spelled)

    def __post_init__(self):
        self.byte_ids = np.array(self.byte_ids)
        self.letters = np.frombuffer(b"".join(self.spelled), np.uint8)
        self.sizes = np.array([len(text) for text in self.spelled])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.met = np.full(1 << _SLOT_BITS, -1, np.int64)
        # Pieces that merging never builds can't be part of an encoding.
        usable = sorted((text.encode(), i) for text, i in self.ids.items() if self.merged(text) == [text])
        self.texts = np.array([text for text, _ in usable])
        self.numbers = np.array([i for _, i in usable])
        self.lengths = np.array([len(text) for text, _ in usable])

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: join the best pair, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand after ``left``; -1 is a character without a piece, which merges with nothing."""
        if left < 0 or right < 0:
            return True
        a, b = self.spelled[left].decode(), self.spelled[right].decode()
        return self.merged(a + b) == [a, b]

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece's occurrences in ``text``."""
        width = self.texts.dtype.itemsize
        padded = np.concatenate([text, np.zeros(width, np.uint8)])
        suffixes = np.ndarray((len(text),), dtype=f"S{width}", buffer=padded, strides=(1,))
        order = _suffix_array(padded, len(text), width)
        ranked = suffixes[order]
        low = np.searchsorted(ranked, self.texts)
        size = np.searchsorted(ranked, np.char.add(self.texts, b"\xff")) - low
        start = order[np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)]
        end, number = start + np.repeat(self.lengths, size), np.repeat(self.numbers, size)

        # Characters that are no piece of their own.
        first = np.flatnonzero(((text & 0xC0) != 0x80) & (text != 0xFE))
        width = 1 + (text[first] >= 0xC0).astype(int) + (text[first] >= 0xE0) + (text[first] >= 0xF0)
        shortest = np.full(len(text), len(text))
        np.minimum.at(shortest, start, end - start)
        lone = shortest[first] > width
        start = np.concatenate([start, first[lone]])
        end = np.concatenate([end, first[lone] + width[lone]])
        number = np.concatenate([number, np.full(lone.sum(), -1)])
        return start, end, number

    def fitting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``follows`` for many pairs; a table answers for pairs that were met before."""
        key = (left.astype(np.int64) + 2) << 32 | (right.astype(np.int64) + 2)
        slot = (words.mix(key.view(np.uint64)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        new = np.flatnonzero(self.met[slot] >> 1 != key)
        for k, i in zip(*np.unique(key[new], return_index=True)):
            a, b = int(left[new[i]]), int(right[new[i]])
            fits = self.pairs.get((a, b))
            self.pairs[a, b] = self.follows(a, b) if fits is None else fits
        fits = (self.met[slot] & 1).astype(bool)
        fits[new] = [self.pairs[pair] for pair in zip(left[new].tolist(), right[new].tolist())]
        self.met[slot[new]] = key[new] << 1 | fits[new]
        if len(self.pairs) > MOST_PAIRS:
            self.pairs.clear()
        return fits

    def encode_words(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in ``text``, one word after another, and the number of ids before each word."""
        start, end, number = self.edges(text)
        word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(text))))
        reach = end - starts[word[start]]
        order = np.argsort(reach, kind="stable")
        start, end, number, reach = start[order], end[order], number[order], reach[order]

        # All words at once: first the edges that end after one byte, then those after two, ...
        last, before = np.full(len(text), -2, np.int32), np.zeros(len(text), np.int32)
        last[starts] = -1
        steps = np.flatnonzero(np.diff(reach, prepend=-1, append=-1))
        for a, b in zip(steps[:-1], steps[1:]):
            left = last[start[a:b]]
            fits = (left > -2) & self.fitting(left, number[a:b])
            taken = a + np.flatnonzero(fits)
            last[end[taken]], before[end[taken]] = number[taken], start[taken]

        at, open_words = np.append(starts[1:], len(text)) - 1, np.arange(len(starts))
        found = []
        while len(open_words):
            piece, back = last[at], before[at]
            known = piece >= 0
            found.append((open_words[known], at[known], piece[known]))
            for byte in range(4):  # characters without a piece become their bytes
                own = ~known & (back + byte < at)
                found.append((open_words[own], back[own] + byte + 1, self.byte_ids[text[back[own] + byte]]))
            more = back > starts[open_words]
            at, open_words = back[more], open_words[more]
        words_, place, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return ids[np.argsort(place)].astype(np.int32), np.concatenate([[0], np.cumsum(np.bincount(words_, minlength=len(starts)))])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text."""
        ids, counts = [np.zeros(0, np.int32)], [0]
        for data, offsets in words.batches(texts, TOGETHER):
            data, offsets = _spaced(data, offsets)
            space = data == 32
            new = space.copy()
            new[1:] &= ~space[:-1]
            new[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(data))
            different, first, word = np.unique(words.hash_words(data, starts, ends), return_index=True, return_inverse=True)
            place = self.known.find(different)
            new = place < 0
            if new.any():
                first = first[new]
                text = np.frombuffer(b"".join(data[a:b].tobytes() + _END for a, b in zip(starts[first], ends[first])), np.uint8)
                sizes = ends[first] - starts[first] + 1
                self.known.add(different[new], *self.encode_words(text, np.cumsum(sizes) - sizes))
                place = self.known.find(different)
            size, from_ = self.known.sizes[place][word], self.known.starts[place][word]
            total = np.concatenate([[0], np.cumsum(size)])
            ids.append(self.known.ids[np.arange(total[-1]) + np.repeat(from_ - total[:-1], size)])
            self.known.trim()
            counts.extend((total[np.searchsorted(starts, offsets[1:])] + counts[-1]).tolist() if len(starts) else [counts[-1]] * (len(offsets) - 1))
        return words.lists(np.concatenate(ids), np.array(counts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that form no character become U+FFFD."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type)) if ids.null_count else ids
        bounds = ids.offsets.to_numpy().astype(np.int64)
        parts = [self._decode(ids.slice(a, b - a)) for a, b in words.slices(bounds - bounds[0], TOGETHER // 4)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    def _decode(self, ids: pa.Array) -> pa.Array:
        bounds, flat = ids.offsets.to_numpy().astype(np.int64), ids.flatten().to_numpy()
        own = self.sizes[flat]
        total = np.concatenate([[0], np.cumsum(own)])
        data = self.letters[np.arange(total[-1]) + np.repeat(self.places[flat] - total[:-1], own)]
        offsets = total[bounds - bounds[0]]
        # The space before each text isn't part of it.
        first = offsets[:-1][np.diff(offsets) > 0]
        first = first[data[first] == 32]
        data = np.delete(data, first)
        offsets = offsets - np.searchsorted(first, offsets)
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.string())


def _suffix_array(padded: np.ndarray, n: int, width: int) -> np.ndarray:
    """Order of the ``n`` suffixes by their first ``width`` bytes at least, doubling the compared length each round."""
    eight = np.ndarray((n,), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    length = 8
    while True:
        order = np.argsort(eight)
        ranked = eight[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append([False], ranked[1:] != ranked[:-1])[:n])
        if length >= width:
            return order
        later = np.zeros(n, np.uint64)
        later[: max(n - length, 0)] = rank[length:] + np.uint64(1)
        eight, length = rank << np.uint64(32) | later, 2 * length


def _spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a space before each that isn't empty, and with spaces for the models' own sign of a space."""
    sign = _SPACE.encode()
    if sign in data.tobytes():
        own = [data[a:b].tobytes().replace(sign, b" ") for a, b in zip(offsets[:-1], offsets[1:])]
        data = np.frombuffer(b"".join(own), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in own])])
    filled = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][filled], 32), offsets + np.concatenate([[0], np.cumsum(filled)])


def encoder(spark: SparkSession, model: str | None = None) -> tuple:
    """Functions that encode a text column into ids and decode ids into text.

    ``model`` is a byte-pair model file with byte fallback that leaves texts as they are; without
    it ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.  The file is
    read here and its pieces are sent to the executors.  Null and empty texts have no ids.
    """
    pieces = spark.sparkContext.broadcast(Pieces.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))

    def encode(texts: pa.Array) -> pa.Array:
        return pieces.value.encode(texts)

    def decode(ids: pa.Array) -> pa.Array:
        return pieces.value.decode(ids)

    return F.arrow_udf(encode, "array<int>"), F.arrow_udf(decode, "string")


def encode_texts(docs: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """``row`` (the columns of ``docs``), ``ids`` and ``lossless`` (whether the ids decode to the same text) for every row."""
    encode, decode = encoder(docs.sparkSession, model)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    coded = rows.withColumn("ids", encode("text"))
    return coded.select("row", "ids", (decode("ids") == F.col("text")).alias("lossless"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, with their number and whether they decode to the same text."""
    coded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    return coded.select("row.doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "lossless")
