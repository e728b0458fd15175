"""Tracks with far fewer points, whose drawn line stays close to the whole one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideflow.operators.nearest import distances

#: How far a dropped point may lie from the line, in km.
TOLERANCE_KM = 0.02
#: Points of a track that are looked at together.
PIECE = 1000

_COLUMNS = ["car_id", "receive_time", "track_start", "longitude", "latitude"]


def _farthest(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each segment that joins points ``a`` and ``b``: how far off the points between them are at most, and the first so far off."""
    sizes = b - a - 1
    begins = np.cumsum(sizes) - sizes
    points = np.arange(sizes.sum()) + np.repeat(a + 1 - begins, sizes)
    segments = np.repeat(np.stack([x[a], y[a], x[b], y[b]], axis=1), sizes, axis=0)
    off = distances(x[points], y[points], segments[:, :, None])[:, 0]
    most = np.maximum.reduceat(off, begins)
    as_far = np.flatnonzero(off == np.repeat(most, sizes))
    return most, points[as_far[np.searchsorted(as_far, begins)]]


def kept_points(x: np.ndarray, y: np.ndarray, bounds: np.ndarray, tolerance: float = TOLERANCE_KM) -> np.ndarray:
    """Which points to keep of the lines that begin at ``bounds``: the ends, and no other that could be dropped alone.

    Each line is split at the point that is furthest off until all are close enough.  Later splits can make earlier
    ones needless, so points are then dropped as long as the line stays close.  All lines are worked on together.
    """
    ends = np.zeros(len(x), bool)
    ends[bounds[:-1]] = ends[bounds[1:] - 1] = True
    kept, a, b = ends.copy(), bounds[:-1], bounds[1:] - 1
    while (wide := b - a > 1).any():
        a, b = a[wide], b[wide]
        most, middle = _farthest(x, y, a, b)
        a, b, middle = (v[most > tolerance] for v in (a, b, middle))
        kept[middle] = True
        a, b = np.concatenate([a, middle]), np.concatenate([middle, b])

    asked = np.flatnonzero(kept & ~ends)
    while len(asked):
        own = np.flatnonzero(kept)
        at = np.searchsorted(own, asked)
        needless = at[_farthest(x, y, own[at - 1], own[at + 1])[0] <= tolerance]
        done, changed = -1, []
        for i in needless.tolist():
            if i <= done:
                continue
            # Without this point the next one may be needless too.
            before, done = own[i - 1], i
            while True:
                kept[own[done]] = False
                done += 1
                if ends[own[done]] or _farthest(x, y, own[i - 1 : i], own[done + 1 : done + 2])[0][0] > tolerance:
                    break
            changed += [before, own[done]]
        # Only points with a new neighbour can have become needless.
        asked = np.unique(np.array(changed, np.int64))
        asked = asked[kept[asked] & ~ends[asked]]
    return np.flatnonzero(kept)


def _simplified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Simplify piece after piece of rows that are sorted by piece."""

    def pieces(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece of the table begins, and the end."""
        keys = [table.column(c).to_numpy() for c in ("car_id", "start", "piece")]
        new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        return np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])

    def simplify(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        x, y, piece = (table.column(c).to_numpy() for c in ("longitude", "latitude", "piece"))
        if len(bounds) > 1:
            # The piece before has the first point too.
            shared = bounds[:-1][piece[bounds[:-1]] > 0]
            rows = np.setdiff1d(kept_points(x[: bounds[-1]], y[: bounds[-1]], bounds), shared)
            yield from table.select(_COLUMNS).take(rows).to_batches()

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting is not None else table
        if table.num_rows:
            bounds = pieces(table)
            yield from simplify(table, bounds[:-1])
            waiting = table.slice(bounds[-2])  # the last piece may go on in the next batch
    if waiting is not None:
        yield from simplify(waiting, np.array([0, waiting.num_rows]))


def simplified_tracks(points: DataFrame) -> DataFrame:
    """The points of ``tracks.clean_tracks`` that a map needs to draw each track within ``TOLERANCE_KM``.

    Long tracks are cut into pieces of ``PIECE`` points.  Neighbouring pieces share a point, which always stays, so a device
    that never stops sending is spread over many tasks.
    """
    # Number of each point in its track, from counts per hour and the order within it.
    hour = ["car_id", "track_start", "hour"]
    counts = points.groupBy(*hour).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("car_id", "track_start").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*hour, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = points.withColumn("_row", F.row_number().over(Window.partitionBy(*hour).orderBy("receive_time"))).join(counts, hour)
    at = F.col("before") + F.col("_row") - 1
    # A point on a bound ends one piece and begins the next.
    piece = F.floor(at / PIECE)
    both = F.when((at % PIECE == 0) & (at > 0), F.array(piece - 1, piece)).otherwise(F.array(piece))
    start = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("track_start")).alias("start")
    pieces = numbered.select(*_COLUMNS, start, F.explode(both).alias("piece"))
    keys = ["car_id", "start", "piece"]
    return pieces.repartition(*keys).sortWithinPartitions(*keys, "receive_time").mapInArrow(_simplified, points.select(*_COLUMNS).schema)
