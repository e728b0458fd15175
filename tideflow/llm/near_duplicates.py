"""MinHash near-duplicate detection with odd sketches.

1. Every document becomes the set of its shingles, its runs of ``width`` words; a
   shorter document has one shingle.  Documents with equal sets form one class and go on as one.
2. ``HASHES`` MinHash values of the set make the keys of ``BANDS`` bands.
   They also fold into an odd sketch, a bitmap that each value flips one bit of.  Sets
   that agree in any band are candidates.
3. Two sketches' XOR holds the parity of the values in which they differ, so its
   population count estimates how alike the sets are.  It weeds out candidates
   that are far below the threshold.
4. What is left is confirmed on the full sets.

A band's bucket may hold any share of the corpus, so its pairs are never listed.
Every member is first compared with one hub, the member that shares most
buckets with others (in a group of edited copies, the original).  The
confirmed links give components.  Members that are then still apart from their hub's
component are strays.  They are compared with that component and with its other
strays in tiles of bounded size, which return one link for each component found.
That gives the components of all links between sets that share a band; at a similarity of 0.8 a
link escapes all bands with a probability of 5e-8.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm import words
from tideflow.operators.components import connected_components
from tideflow.sinks.fs import stage
from tideflow.sources.tables import read_table

#: Words of a shingle.
WIDTH = 5
#: Percentage of shared shingles from which on two documents are linked.
PERCENT = 80
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Bits of an odd sketch.
SKETCH_BITS = 512
#: Shingles on either side of a tile, unless one set has more.
TILE = 400_000


def _most_bits() -> int:
    """Bits by which the sketches of a linked pair may differ: six standard deviations above the mean."""
    unlike = 1 - PERCENT / 100
    values = HASHES * unlike + 6 * math.sqrt(HASHES * unlike * (1 - unlike))
    return math.ceil(min(2 * values, SKETCH_BITS))


_MULTIPLIERS = np.random.default_rng(5).integers(1 << 31, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_ORDINALS = np.arange(HASHES, dtype=np.uint64) << np.uint64(32)
_SKETCH = "struct<n: bigint, node: binary, bands: array<bigint>, sketch: array<bigint>>"


def shingle_sets(texts: pa.Array, width: int = WIDTH):
    """The sorted distinct hashes of each text's shingles, one array after another."""
    for data, offsets in words.batches(texts):
        data = words.LOWER[data]
        starts, ends, first = words.find_words(data, offsets, words.NOT_SPACE)
        single = words.hash_words(data, starts, ends)
        runs = [single]  # of one word, of two words, and so on
        for more in range(1, width):
            runs.append(words.mix(runs[-1][:-1] * np.uint64(3) + single[more:]))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            own = min(b - a, width)
            yield np.unique(runs[own - 1][a : b - own + 1]) if own else single[a:b]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``HASHES`` hash functions over the set, a few thousand shingles at a time."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32)
    for at in range(0, len(short), 4096):
        spread = _MULTIPLIERS[:, None] * short[None, at : at + 4096]
        spread ^= spread >> np.uint32(15)
        np.minimum(low, spread.min(axis=1), out=low)
    return low


def _sketched(texts: pa.Array, width: int) -> pa.Array:
    sizes, nodes, signatures = [], [], []
    for shingles in shingle_sets(texts, width):
        sizes.append(len(shingles))
        nodes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        signatures.append(_signature(shingles))
    values = np.array(signatures, np.uint64).reshape(-1, HASHES)
    keys = np.zeros((len(values), BANDS), np.uint64)
    for row in range(ROWS):
        keys = words.mix(keys * np.uint64(5) + values[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
    bits = (words.mix(values + _ORDINALS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.zeros((len(values), SKETCH_BITS), np.uint8)
    np.add.at(flips, (np.arange(len(values))[:, None], bits), 1)
    sketches = np.packbits(flips & 1, axis=1).view(np.int64)
    every = lambda a: words.lists(a.reshape(-1).view(np.int64), np.arange(len(a) + 1) * a.shape[1])
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), every(keys), every(sketches)],
        names=["n", "node", "bands", "sketch"],
    )


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The full set of each node, from one document that has it."""
    for batch in batches:
        for node, shingles in zip(batch.column("node").to_pylist(), shingle_sets(batch.column("text"), width)):
            if xxhash.xxh3_128_digest(shingles.tobytes()) == node:
                yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([shingles.tobytes()], pa.binary())], names=["node", "shingles"])


def _linked(shared: np.ndarray | int, sizes: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets with so many ``shared`` shingles and ``sizes`` together are linked."""
    return 100 * shared >= PERCENT * (sizes - shared)


def _alike(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right):
        both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)]), kind="stable")
        out.append(_linked(int(np.count_nonzero(both[1:] == both[:-1])), len(both)))
    return pa.array(out, pa.bool_())


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that are alike, by sketch and then by full sets."""
    sketches = nodes.select("node", "sketch")
    differing = F.aggregate(
        F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda acc, x: acc + x
    )
    near = (
        pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .where(differing <= _most_bits())
        .select("a", "b")
    )
    return (
        near.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(F.arrow_udf(_alike, "boolean")("set_a", "set_b"))
        .select("a", "b")
    )


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Links from strays to the tile's other sets, one for each stray and component."""
    asks = tile.column("asks").to_numpy()
    nodes, components = tile.column("node").to_pylist(), tile.column("component").to_pylist()
    sets = [np.frombuffer(x, np.uint64) for x in tile.column("shingles").to_pylist()]
    strays, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    found = []
    if len(strays) and len(others):
        sizes = np.array([len(sets[i]) for i in others])
        starts = np.cumsum(sizes) - sizes
        known, place = np.unique(np.concatenate([sets[i] for i in others]), return_inverse=True)
        for stray in strays.tolist():
            own = np.zeros(len(known) + 1, np.int32)
            at = np.searchsorted(known, sets[stray])
            at = at[known[np.minimum(at, len(known) - 1)] == sets[stray]]
            own[at] = 1
            shared = np.add.reduceat(own[place], starts)
            links = {components[i]: nodes[i] for i in others[_linked(shared, sizes + len(sets[stray]))].tolist()}
            links.pop(components[stray], None)
            found.extend((nodes[stray], node) for node in links.values())
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _stray_links(members: DataFrame, hubs: DataFrame, labels: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between strays and the components and strays that they share a hub with."""
    at_hub = hubs.join(labels.withColumnRenamed("node", "hub"), "hub", "left").select("bucket", F.coalesce("component", "hub").alias("main"))
    own = nodes.join(members.select("node").distinct(), "node").join(labels, "node", "left")
    own = stage(own.select("node", "n", F.coalesce("component", "node").alias("component")), "near-labels")
    strays = members.join(at_hub, "bucket").join(own, "node").where("component <> main").select("main", "node", "n", "component").distinct()
    strays = stage(strays, "near-strays")
    core = own.withColumn("main", F.col("component")).select(strays.columns)
    sides = strays.withColumn("asks", F.lit(True)).union(strays.withColumn("asks", F.lit(False))).union(core.withColumn("asks", F.lit(False)))

    blocks = lambda asks: F.ceil(F.sum(F.when(F.col("asks") == asks, F.col("n"))) / TILE).cast("int")
    sizes = sides.groupBy("main").agg(blocks(True).alias("rows"), blocks(False).alias("columns"), F.count(F.lit(1)).alias("sides"))
    # One stray (there on both sides) and one node at its hub have been compared already.
    sizes = sizes.where("rows > 0 and sides > 3")
    spread = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    tiles = (
        sides.join(sizes, "main")
        .withColumn("row", F.explode(F.when(F.col("asks"), F.array(spread("rows"))).otherwise(every("rows"))))
        .withColumn("column", F.explode(F.when(F.col("asks"), every("columns")).otherwise(F.array(spread("columns")))))
    )
    return (
        tiles.join(sets, "node")
        .select("main", "row", "column", "asks", "node", "component", "shingles")
        .groupBy("main", "row", "column")
        .applyInArrow(_compare_tile, "a binary, b binary")
    )


def near_duplicates(docs: DataFrame, key: Column | str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """``key``, ``n_shingles``, ``component`` (the least key reachable over links) and ``kept`` for every row of ``docs``.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with equal keys and texts get equal results.  Null keys are passed
    over as the least key of a component unless it has no other; then one of its rows is kept.
    """

    def sketched(texts: pa.Array) -> pa.Array:
        return _sketched(texts, width)

    docs = docs.select((F.col(key) if isinstance(key, str) else key).alias("key"), F.col(text).alias("text"))
    # Rows without a key are found again by their text.
    unnamed = F.when(F.col("key").isNull(), F.xxhash64("text")).alias("unnamed")
    own = docs.select("key", unnamed, F.monotonically_increasing_id().alias("at"), F.arrow_udf(sketched, _SKETCH)("text").alias("own"))
    rows = stage(own.select("key", "unnamed", "at", "own.*"), "sketches")
    nodes = stage(
        rows.where("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.min("unnamed").alias("unnamed"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "near-nodes",
    )

    # Only buckets with several nodes matter.
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stage(members.join(shared, "bucket"), "near-buckets")
    wanted = members.select("node").distinct().join(nodes, "node").select("node", "key", "unnamed")
    full = lambda found: found.select("node", "text").mapInArrow(lambda batches: _full_sets(batches, width), "node binary, shingles binary")
    without = docs.where("key is null").select("text", F.xxhash64("text").alias("unnamed")).join(wanted.where("key is null").drop("key"), "unnamed")
    sets = stage(full(docs.join(wanted, "key")).union(full(without).dropDuplicates(["node"])), "near-sets")

    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    ranked = members.join(central, "node").select("bucket", F.struct("weight", "node").alias("rank"))
    hubs = stage(ranked.groupBy("bucket").agg(F.max("rank")["node"].alias("hub")), "near-hubs")
    first = members.join(hubs, "bucket").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = stage(_confirmed(first, nodes, sets), "near-links")
    links = links.union(_stray_links(members, hubs, connected_components(links), nodes, sets))
    labels = connected_components(links)

    alone = F.col("n") == 0
    labelled = rows.join(labels, "node", "left").select(
        "key", "at", "n", F.when(alone, F.md5(F.concat_ws(" ", F.lit("alone"), "at")).cast("binary")).otherwise(F.coalesce("component", "node")).alias("component")
    )
    least = labelled.groupBy("component").agg(F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "at")).alias("least"))
    first = F.when(F.col("key").isNull(), F.col("least.unnamed") & (F.col("at") == F.col("least.at"))).otherwise(F.col("key").eqNullSafe(F.col("least.key")))
    return labelled.join(least, "component").select(
        "key",
        F.col("n").alias("n_shingles"),
        F.when(alone, F.col("key")).otherwise(F.col("least.key")).alias("component"),
        (alone | first).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """One row of each group of near duplicates, the one with the least ``key``, with its columns as they were.

    Documents without words all stay.  Repeated rows count as copies.
    """
    # Written once: numbers given anew in a later scan could differ after the loss of an executor.
    rows = stage(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "numbered")
    named = rows.select(F.struct(F.col(f"row.{key}").isNull().alias("unnamed"), f"row.{key}", "at").alias("name"), F.col(f"row.{text}").alias("text"))
    kept = near_duplicates(named, "name", width=width).where("kept").select(F.col("key.at").alias("at"))
    return rows.join(kept, "at", "left_semi").select("row.*")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count, near-duplicate component and whether it stays, for every document, by pairs of words."""
    found = near_duplicates(read_table(spark, folder, "documents"), width=2)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
