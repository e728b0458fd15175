"""Hard negatives for training embeddings, found by segment summaries.

An anchor's positives are its nearest rows of the same label.  Its hard negatives are rows of
other labels that score nearly as high as a positive, but not so high that they may be
mislabelled.

Each vector is cut into segments, and each segment's mean and deviation are stored.  The product of two segments
is their length times the product of the means, give or take the product of the
deviations.  Summed over all segments this bounds a score from both sides.  Pairs that a few long
segments can't rule out are bounded again by more and shorter ones.  Only what
is left is scored in full.

Rows are packed into blocks in the order of their labels, so the search for positives only meets blocks that share a label.
Each pair of blocks is a task of its own and returns a few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideflow.llm.vectors import is_finite, matrix, whole_vectors, widest
from tideflow.sinks import fs

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Vectors and anchors in a block, and vectors compared at once.
BLOCK, ANCHORS, SLICE = 8192, 1024, 1024
#: Segments of a vector, level by level.
SEGMENTS = (1, 4, 16)

_EXACT = float(1 << 53)
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level the segments' means and deviations, each times the root of the segment's length."""
    levels = []
    for count in SEGMENTS:
        parts = np.array_split(vectors, min(count, vectors.shape[1]), axis=1)
        root = np.sqrt([p.shape[1] for p in parts])
        levels.append((np.column_stack([p.mean(axis=1) for p in parts]) * root, np.column_stack([p.std(axis=1) for p in parts]) * root))
    return levels


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products as 64-bit integers; those outside their range become the nearest one inside."""
    longest = [np.sqrt((x * x).sum(axis=1).max(initial=0)) for x in (left, right)]
    if longest[0] * longest[1] < _EXACT:
        return (left @ right.T).astype(np.int64)
    whole = [np.array([[int(c) for c in row] for row in x], object) for x in (left, right)]
    return np.clip(whole[0] @ whole[1].T, _LEAST, _MOST).astype(np.int64)


def possible(anchors: list, vectors: list, allowed: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The ``allowed`` pairs whose score may lie between each anchor's ``low`` and ``high``, judged by ever shorter segments."""
    allowed = allowed.copy()
    for (mean, spread), (means, spreads) in zip(anchors, vectors):
        left = np.flatnonzero(allowed.any(axis=0))
        middle, margin = mean @ means[left].T, spread @ spreads[left].T
        margin += 1e-9 * (np.abs(middle) + margin) + 1e-6  # rounding
        allowed[:, left] &= (middle + margin >= low[:, None]) & (middle - margin <= high[:, None])
    return allowed


def highest(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores; small ids first among equals."""
    ranks = ~np.where(allowed, scores, _LEAST)  # falling
    if ranks.shape[1] > k:
        allowed = allowed & (ranks <= np.partition(ranks, k - 1, axis=1)[:, k - 1 : k])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], ranks[row, column], row))
    row, column = row[order], column[order]
    best = np.arange(len(row)) - np.searchsorted(row, row, "left") < k
    return row[best], column[best]


class Best:
    """The ``k`` highest scores of each anchor so far."""

    def __init__(self, anchors: int, k: int):
        self.k = k
        self.ids, self.scores = np.zeros((anchors, k), np.int64), np.full((anchors, k), _LEAST)
        self.filled = np.zeros((anchors, k), bool)

    @property
    def to_beat(self) -> np.ndarray:
        """The score that a row needs to get in."""
        return np.where(self.filled[:, -1], self.scores[:, -1], _LEAST)

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        row, column = highest(scores, ids, allowed & (scores >= self.to_beat[:, None]), self.k)
        if not len(row):
            return
        place = np.arange(len(row)) - np.searchsorted(row, row, "left")
        new = [np.zeros_like(x) for x in (self.ids, self.scores, self.filled)]
        for table, values in zip(new, (ids[column], scores[row, column], True)):
            table[row, place] = values
        ids, scores, filled = (np.concatenate(x, axis=1) for x in zip((self.ids, self.scores, self.filled), new))
        order = np.lexsort((ids, ~scores, ~filled), axis=1)[:, : self.k]
        self.ids, self.scores, self.filled = (np.take_along_axis(x, order, axis=1) for x in (ids, scores, filled))


def nearest_alike(anchors: dict, vectors: dict, k: int) -> Iterator[tuple]:
    """Anchor, row and score of each anchor's ``k`` best other rows of its own label."""
    best = Best(len(anchors["ids"]), k)
    for part in _slices(vectors):
        allowed = (anchors["labels"][:, None] == part["labels"]) & (anchors["ids"][:, None] != part["ids"])
        allowed = possible(anchors["levels"], part["levels"], allowed, best.to_beat, np.full(len(allowed), np.inf))
        columns = np.flatnonzero(allowed.any(axis=0))
        if len(columns):
            best.add(products(anchors["vectors"], part["vectors"][columns]), part["ids"][columns], allowed[:, columns])
    row, place = np.nonzero(best.filled)
    yield anchors["ids"][row], best.ids[row, place], best.scores[row, place]


def nearest_unlike(anchors: dict, vectors: dict, k: int, low: int, high: int) -> Iterator[tuple]:
    """Anchor, positive, row, the positive's and the row's score: ``k`` rows of other labels for each positive.

    They score ``low`` to ``high`` percent of the positive.
    """
    positives = anchors["positives"]
    bands = []
    for place in range(positives.shape[1]):
        score, known = positives[:, place, 1], positives[:, place, 2] > 0
        # Exact for all 64-bit scores: the remainder is scaled apart from the hundreds.
        hundreds, rest = np.divmod(score, 100)
        least, most = hundreds * low - (-rest * low) // 100, hundreds * high + rest * high // 100
        bands.append((np.where(known, least, _MOST), np.where(known, most, _LEAST), Best(len(score), k)))
    for part in _slices(vectors):
        allowed = anchors["labels"][:, None] != part["labels"]
        floor = np.min([np.maximum(least, best.to_beat) for least, _, best in bands], axis=0)
        allowed = possible(anchors["levels"], part["levels"], allowed, floor, np.max([most for _, most, _ in bands], axis=0))
        columns = np.flatnonzero(allowed.any(axis=0))
        if not len(columns):
            continue
        scores = products(anchors["vectors"], part["vectors"][columns])
        for least, most, best in bands:
            best.add(scores, part["ids"][columns], allowed[:, columns] & (scores >= least[:, None]) & (scores <= most[:, None]))
    for place, (_, _, best) in enumerate(bands):
        row, rank = np.nonzero(best.filled)
        yield anchors["ids"][row], positives[row, place, 0], best.ids[row, rank], positives[row, place, 1], best.scores[row, rank]


def _slices(block: dict) -> Iterator[dict]:
    for at in range(0, len(block["ids"]), SLICE):
        part = {name: block[name][at : at + SLICE] for name in ("ids", "labels", "vectors")}
        yield part | {"levels": [(means[at : at + SLICE], spreads[at : at + SLICE]) for means, spreads in block["levels"]]}


_PACKED = "first bigint, last bigint, ids binary, labels binary, vectors binary, levels array<binary>, positives binary"


def _packed(rows: DataFrame, size: int, width: int, name: str) -> tuple[DataFrame, str]:
    """Blocks of ``size`` rows in the order of their labels, with the summaries of all segments."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []

        def block(own: list[dict]) -> pa.RecordBatch:
            vectors = matrix([r["vector"] for r in own], width)
            levels = [half.tobytes() for level in summaries(vectors) for half in level]
            ids, labels = (np.array([r[n] for r in own], np.int64).tobytes() for n in ("id", "label"))
            packed = [own[0]["label"], own[-1]["label"], ids, labels, vectors.tobytes(), levels, b"".join(r["positives"] for r in own)]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, packed))], schema)

        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= size:
                yield block(waiting[:size])
                waiting = waiting[size:]
        if waiting:
            yield block(waiting)

    whole, raw = pa.int64(), pa.binary()
    schema = pa.schema(list(zip(("first", "last", "ids", "labels", "vectors", "levels", "positives"), (whole, whole, raw, raw, raw, pa.list_(raw), raw))))
    parts = max(1, -(-rows.count() // size))
    order = ["label", "id", "vector"]
    blocks = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(pack, _PACKED)
    return fs.stage_at(blocks.withColumn("block", F.monotonically_increasing_id()), name)


def _opened(block: dict, width: int, positives: int) -> dict:
    ids = np.frombuffer(block["ids"], np.int64)
    halves = [np.frombuffer(x).reshape(len(ids), -1) for x in block["levels"]]
    return {
        "ids": ids,
        "labels": np.frombuffer(block["labels"], np.int64),
        "vectors": np.frombuffer(block["vectors"]).reshape(-1, width),
        "levels": list(zip(halves[::2], halves[1::2])),
        "positives": np.frombuffer(block["positives"], np.int64).reshape(-1, positives, 3) if block["positives"] else None,
    }


def _search(anchors: DataFrame, blocks: DataFrame, alike: bool, find: Callable, names: list[str], width: int, positives: int) -> DataFrame:
    """``find`` on each pair of an anchor block and a vector block that can hold results."""
    columns = ["ids", "labels", "vectors", "levels", "positives"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own, others = ({c: batch.column(start + c)[row].as_py() for c in columns} for start in ("a_", "v_"))
                for found in find(_opened(own, width, positives), _opened(others, width, positives)):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=names)

    asked = anchors.select(F.col("block").alias("a_block"), "first", "last")
    # Labels and number of each block: 24 bytes for BLOCK vectors.
    listed = blocks.select("block", F.col("first").alias("v_first"), F.col("last").alias("v_last"))
    meet = (F.col("first") <= F.col("v_last")) & (F.col("v_first") <= F.col("last"))
    one_label = (F.col("first") == F.col("last")) & (F.col("v_first") == F.col("v_last")) & (F.col("first") == F.col("v_first"))
    pairs = asked.join(F.broadcast(listed), meet if alike else ~one_label).select("a_block", "block")
    pairs = pairs.join(anchors.select(F.col("block").alias("a_block"), *[F.col(c).alias(f"a_{c}") for c in columns]), "a_block")
    pairs = pairs.join(blocks.select("block", *[F.col(c).alias(f"v_{c}") for c in columns]), "block")
    tasks = max(1, blocks.count())
    return pairs.drop("a_block", "block").repartition(tasks).mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def _ranked(rows: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each of ``anchors`` and each of its ``positives`` best other rows of the same label: the ``negatives`` best rows of
    other labels that score ``low`` to ``high`` percent of the positive.  Scores are inner
    products of whole components, exact in the range of 64-bit integers.  Ties go to the smaller key.

    Null keys, null labels, null vectors and vectors that hold a null or a non-finite component
    take no part; rows with the anchor's own key are no positives; fully repeated rows count once; shorter
    vectors count as if they ended in zeros.  Labels and keys are whole numbers.
    """
    spark = vectors.sparkSession

    def clean(rows: DataFrame) -> tuple[DataFrame, str]:
        known = F.col(key).isNotNull() & F.col(label).isNotNull() & is_finite(vector)
        rows = rows.where(known).select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"))
        return fs.stage_at(whole_vectors(rows, "vector", SCALE).distinct(), "labelled-vectors")

    nothing = F.lit(b"")
    (rows, rows_folder), (asked, asked_folder) = clean(vectors), clean(anchors)
    width = max(widest(rows, "vector"), widest(asked, "vector"))
    blocks, blocks_folder = _packed(rows.withColumn("positives", nothing), BLOCK, width, "vector-blocks")
    own, own_folder = _packed(asked.withColumn("positives", nothing), ANCHORS, width, "anchor-blocks")

    alike = _search(own, blocks, True, lambda a, v: nearest_alike(a, v, positives), ["id", "positive_id", "score"], width, positives)
    chosen = _ranked(alike, ["id"], "score", "positive_id", positives)

    @F.arrow_udf("binary")
    def three_each(found: pa.Array) -> pa.Array:
        """Key, score and a one for each positive, filled up with zeros."""
        return pa.array([np.array([[f["positive_id"], f["score"], 1] for f in own] + [[0, 0, 0]] * (positives - len(own)), np.int64).tobytes() for own in found.to_pylist()], pa.binary())

    lists = chosen.groupBy("id").agg(F.collect_list(F.struct("positive_id", "score")).alias("found"))
    paired, paired_folder = _packed(asked.join(lists.select("id", three_each("found").alias("positives")), "id"), ANCHORS, width, "anchor-blocks")
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    unlike = _search(paired, blocks, False, lambda a, v: nearest_unlike(a, v, negatives, low, high), names, width, positives)
    found = _ranked(unlike, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    result = fs.stage(found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives")
    for folder in (rows_folder, asked_folder, blocks_folder, own_folder, paired_folder):
        fs.remove(spark, folder)
    return result
