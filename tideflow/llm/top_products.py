"""Exact top-k search by inner product, over vectors sorted by length.

Vectors are packed into blocks by descending length.  A query needs no block whose longest
vector, times the query's own length, stays under the query's k-th best score so far.
Inside a block a rotation (from a singular value decomposition of a sample) moves most of the
weight into the first few components.  Their partial sum plus the product of both
remaining lengths bounds the score from above (Cauchy-Schwarz).  Only pairs
whose bound reaches the k-th best score are computed in full.

The first scores to beat come from the longest vectors.  Blocks of queries then meet
blocks of vectors, each pair in a task of its own, and each pair returns at most k rows a query.
Components are whole numbers, so scores are exact up to the range of a 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.sinks.fs import stage
from tideflow.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Vectors in a block, and queries in a block.
BLOCK, QUERIES = 8192, 1024
#: Vectors that the rotation is fitted on.
SAMPLE = 10_000
#: Components in the partial sum, as a share of all.
HEAD = 4

_PACKED = "longest double, ids binary, vectors binary"
_SCORES = "query_id bigint, vec_id bigint, score bigint"
_EXACT = float(1 << 53)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled whole components (as doubles, which hold them exactly), with their length."""
    for batch in batches:
        vectors = [np.floor(SCALE * np.array(v.as_py(), np.float64)) for v in batch.column("vector")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([float(np.sqrt(v @ v)) for v in vectors], pa.float64()), pa.array([v.tobytes() for v in vectors], pa.binary())],
            names=["id", "length", "vector"],
        )


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        own = np.frombuffer(vector)
        out[row, : len(own)] = own
    return out


def _packing(size: int, width: int):
    """Packs sorted rows into blocks of ``size``, leaving out rows that repeat the one before."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, vectors, last = [], [], [], None

        def block() -> pa.RecordBatch:
            row = [[lengths[0]], [np.array(ids, np.int64).tobytes()], [_matrix(vectors, width).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(row[0]), pa.array(row[1], pa.binary()), pa.array(row[2], pa.binary())], names=["longest", "ids", "vectors"])

        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("id", "length", "vector"))):
                if row == last:
                    continue
                last = row
                for out, value in zip((ids, lengths, vectors), row):
                    out.append(value)
                if len(ids) == size:
                    yield block()
                    ids, lengths, vectors = [], [], []
        if ids:
            yield block()

    return pack


def _packed(rows: DataFrame, size: int, width: int) -> DataFrame:
    n = max(1, -(-rows.count() // size))
    order = [F.desc("length"), F.asc("id"), F.asc("vector")]
    blocks = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(_packing(size, width), _PACKED)
    return stage(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row-wise inner products as 64-bit integers; scores outside their range become the nearest one inside."""
    lengths = np.sqrt((left * left).sum(axis=1).max(initial=0)) * np.sqrt((right * right).sum(axis=1).max(initial=0))
    if lengths < _EXACT:
        return np.einsum("ij,ij->i", left, right).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(x, y)) for x, y in zip(left, right)]
    return np.array([min(max(s, -(1 << 63)), (1 << 63) - 1) for s in exact], np.int64)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best rows: high scores first, then small ids."""
    order = np.lexsort((ids, ~score, query))
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < k]


def search_block(queries, own_ids, to_beat, vectors, ids, rotation, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector id and score of each query's best ``k`` vectors of a block sorted by length.

    Only scores of at least ``to_beat`` matter.
    """
    to_beat = to_beat.copy()
    head = max(1, vectors.shape[1] // HEAD)
    turned, length = queries @ rotation, np.sqrt((queries * queries).sum(axis=1))
    rest = np.sqrt((turned[:, head:] ** 2).sum(axis=1))
    found = [np.zeros(0, np.int64) for _ in range(3)]
    for at in range(0, len(ids), 1024):
        part, part_ids = vectors[at : at + 1024], ids[at : at + 1024]
        longest = np.sqrt(part[0] @ part[0])
        slack = 1e-9 * length * longest + 1e-6  # rounding of the rotated sums
        live = np.flatnonzero(length * longest + slack >= to_beat)
        if not len(live):
            break  # all later vectors are shorter
        spun = part @ rotation
        bound = turned[live, :head] @ spun[:, :head].T
        bound += np.outer(rest[live], np.sqrt((spun[:, head:] ** 2).sum(axis=1)))
        query, vector = np.nonzero((bound >= (to_beat - slack)[live, None]) & (own_ids[live, None] != part_ids))
        query = live[query]
        score = np.concatenate(
            [_products(queries[query[i : i + 65536]], part[vector[i : i + 65536]]) for i in range(0, len(query), 65536)] or [np.zeros(0, np.int64)]
        )
        good = score >= to_beat[query]
        found = [np.concatenate(x) for x in zip(found, (query[good], part_ids[vector[good]], score[good]))]
        best = _best(*found, k)
        found = [x[best] for x in found]
        counts = np.bincount(found[0], minlength=len(queries))
        full = np.flatnonzero(counts >= k)
        to_beat[full] = np.maximum(to_beat[full], found[2][np.cumsum(counts)[full] - 1])
    return tuple(found)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` highest inner products of each query.

    Both tables have ``key`` and ``vector``; a query never finds rows with its own
    key.  Ties go to the smaller key.  Null keys, null vectors and vectors that
    hold a null or a non-finite component take no part; repeated rows count
    once; shorter vectors count as if they ended in zeros.
    """
    spark = vectors.sparkSession
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = lambda df: df.where(F.col(key).isNotNull() & fine).select(F.col(key).alias("id"), F.col(vector).alias("vector")).mapInArrow(
        _whole, "id bigint, length double, vector binary"
    )
    vectors, queries = clean(vectors), clean(queries)
    width = (vectors.union(queries).agg(F.max(F.octet_length("vector"))).first()[0] or 8) // 8
    blocks, asked = _packed(vectors, BLOCK, width), _packed(queries, QUERIES, width)

    sample = _matrix([r["vector"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()], width)
    sample = sample / max(np.abs(sample).max(initial=0), 1)
    rotation = np.linalg.svd(sample.T @ sample)[0]
    longest = blocks.orderBy(F.desc("longest"), "block").limit(1).collect()
    first = spark.sparkContext.broadcast((rotation, *((longest[0]["vectors"], longest[0]["ids"]) if longest else (b"", b""))))

    def open_block(data: bytes, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(data).reshape(-1, width), np.frombuffer(ids, np.int64)

    def set_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k-th best score of each query among the longest vectors."""
        rotation, block, block_ids = first.value
        for batch in batches:
            marks = []
            for data, ids in zip(batch.column("queries").to_pylist(), batch.column("query_ids").to_pylist()):
                queries, ids = open_block(data, ids)
                to_beat = np.full(len(ids), -np.inf)
                query, _, score = search_block(queries, ids, to_beat, *open_block(block, block_ids), rotation, k)
                counts = np.bincount(query, minlength=len(ids))
                full = np.flatnonzero(counts >= k)
                to_beat[full] = score[np.cumsum(counts)[full] - 1]
                marks.append(to_beat.tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("queries", "query_ids")), pa.array(marks, pa.binary())], names=["queries", "query_ids", "marks"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = first.value[0]
        for batch in batches:
            for row in range(len(batch)):
                get = lambda n: batch.column(n)[row].as_py()
                queries, ids = open_block(get("queries"), get("query_ids"))
                found = search_block(queries, ids, np.frombuffer(get("marks")), *open_block(get("vectors"), get("ids")), rotation, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[found[0]], *found[1:])], names=["query_id", "vec_id", "score"])

    asked = asked.select(F.col("vectors").alias("queries"), F.col("ids").alias("query_ids")).mapInArrow(
        set_marks, "queries binary, query_ids binary, marks binary"
    )
    # Every block of queries goes to every block of vectors.  The list of blocks takes 12 bytes for BLOCK vectors.
    numbered = blocks.select("block").withColumn("all", F.lit(0))
    pairs = stage(asked, "query-blocks").withColumn("all", F.lit(0)).join(F.broadcast(numbered), "all").join(blocks, "block")
    scores = pairs.select("queries", "query_ids", "marks", "ids", "vectors").repartition(max(1, blocks.count())).mapInArrow(search, _SCORES)
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
