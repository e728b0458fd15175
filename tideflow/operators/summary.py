"""One aggregate of the tagged pings that feeds every per-slot product.

The half-hour products need four groupings of the same tagged pings:

- per (day, slot, car, district, centre): earliest and latest whole second,
  for the first and last districts of each taxi (OD flows, tide);
- per (day, slot, district id): pings, for the district counts;
- per (day, slot, 0.01-degree cell) and per (day, slot, 0.02-degree cell):
  pings, for the two grid products (and the slot totals).

``slot_summary`` computes all four with one ``GROUPING SETS`` aggregate:
one scan, one spatial join, a map-side partial aggregate, one shuffle.  Every
product reads its own grouping back by ``gid``.  Within one lazy plan Catalyst
pushes each product's ``gid`` filter below the aggregate and prunes the
aggregates it does not read, so products built on the lazy summary do not
share its exchange; a plan that reads several groupings writes the summary
once and reads it back (``CityFlow.store_summary``, or the persisted
intermediates of the whole-day run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.functions import geo, times

PLACE = ["day", "slot", "car_id", "district_id", "cx", "cy"]
DISTRICT = ["day", "slot", "district_id"]
# Grid sizes of the map products and the key columns of their cells.
GRIDS = {
    0.01: ("g1x", "g1y"),
    0.02: ("g2x", "g2y"),
}
_COLUMNS = PLACE + [c for cols in GRIDS.values() for c in cols]


def _gid(keys: list[str]) -> int:
    """Spark's grouping id of a grouping set: one bit per column not grouped, first column highest."""
    n = len(_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_COLUMNS) if c not in keys)


def _grid_keys(size: float) -> list[str]:
    return ["day", "slot", *GRIDS[size]]


def slot_summary(tagged: DataFrame) -> DataFrame:
    """All per-slot groupings of the tagged pings in one aggregate.

    Columns: the grouping columns (NULL where a grouping does not use them),
    ``gid``, ``first_sec``, ``last_sec`` and ``n`` (tagged rows).
    """
    sec = times.epoch_second(F.col("receive_time")).alias("sec")
    cells = []
    for size, (gx, gy) in GRIDS.items():
        cells += [geo.cell_index(F.col("longitude"), size).alias(gx), geo.cell_index(F.col("latitude"), size).alias(gy)]
    base = tagged.select(*PLACE, sec, *cells)
    sets = [PLACE, DISTRICT, *[_grid_keys(size) for size in GRIDS]]
    return base.groupingSets(sets, *_COLUMNS).agg(
        F.grouping_id().alias("gid"),
        F.min("sec").alias("first_sec"),
        F.max("sec").alias("last_sec"),
        F.count(F.lit(1)).alias("n"),
    )


def per_place(summary: DataFrame) -> DataFrame:
    """(day, slot, car_id, district_id, cx, cy, first_sec, last_sec) for rows with a car."""
    return summary.filter((F.col("gid") == _gid(PLACE)) & F.col("car_id").isNotNull()).select(
        *PLACE, "first_sec", "last_sec"
    )


def per_district_id(summary: DataFrame) -> DataFrame:
    """(day, slot, district_id, n) for non-null district ids."""
    return summary.filter((F.col("gid") == _gid(DISTRICT)) & F.col("district_id").isNotNull()).select(
        *DISTRICT, "n"
    )


def per_cell(summary: DataFrame, size: float) -> DataFrame:
    """(day, slot, gx, gy, n) for the cells of one of the ``GRIDS`` sizes."""
    gx, gy = GRIDS[size]
    return summary.filter(F.col("gid") == _gid(_grid_keys(size))).select(
        "day", "slot", F.col(gx).alias("gx"), F.col(gy).alias("gy"), "n"
    )


def per_slot(summary: DataFrame) -> DataFrame:
    """(day, slot, n): tagged rows per slot, the sum over any one grid's cells."""
    return per_cell(summary, next(iter(GRIDS))).groupBy("day", "slot").agg(F.sum("n").alias("n"))
