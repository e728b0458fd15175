"""Ping counts per district, per grid cell and per slot, and legend value ranges.

Counts are taken per (day, slot, district id) on the tagged pings first (a
map-side-combined aggregate), and only those few rows are joined to the small
district table: the ping-sized data never meets a polygon again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.functions import geo

_SLOT = ["day", "slot"]

# Product labels of the legend ranges.
PRODUCT_LABELS = ("STOD", "STTP", "STAGG", "AGG1", "AGG2")


def pings_per_district_id(tagged: DataFrame) -> DataFrame:
    """(day, slot, district_id, n) for non-null district ids."""
    return (
        tagged.filter(F.col("district_id").isNotNull())
        .groupBy(*_SLOT, "district_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _paired_with_rows(per_id: DataFrame, districts: DataFrame) -> DataFrame:
    """Pair per-id counts with every district row carrying that id."""
    rows = districts.filter(F.col("district_id").isNotNull()).select("district_id", "objectid", "shape_key")
    return per_id.join(rows, "district_id")


def district_ping_count_keys(per_id: DataFrame, districts: DataFrame) -> DataFrame:
    """(day, slot, shape_key, c): pings per polygon, summed over the rows sharing it.

    ``per_id`` holds (day, slot, district_id, n), see ``pings_per_district_id``.
    """
    return (
        _paired_with_rows(per_id, districts)
        .groupBy(*_SLOT, "shape_key")
        .agg(F.sum("n").cast("double").alias("c"))
    )


def district_ping_count_by_id(per_id: DataFrame, districts: DataFrame) -> DataFrame:
    """(day, slot, i = objectid as given, c) from per-id counts."""
    return (
        _paired_with_rows(per_id, districts)
        .groupBy(*_SLOT, "objectid")
        .agg(F.sum("n").cast("double").alias("c"))
        .select(*_SLOT, F.col("objectid").alias("i"), "c")
    )


def cells_of(tagged: DataFrame, size: float) -> DataFrame:
    """(day, slot, gx, gy, n): tagged pings per square cell of ``size`` degrees anchored at (0, 0)."""
    s = float(size)
    return (
        tagged.select(
            *_SLOT,
            geo.cell_index(F.col("longitude"), s).alias("gx"),
            geo.cell_index(F.col("latitude"), s).alias("gy"),
        )
        .groupBy(*_SLOT, "gx", "gy")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def grid_from_cells(cells: DataFrame, size: float) -> DataFrame:
    """Cell rectangles and counts from (day, slot, gx, gy, n) rows."""
    s = float(size)
    gx = F.col("gx")
    gy = F.col("gy")
    return cells.select(
        *_SLOT,
        (gx * F.lit(s)).alias("xmin"),
        (gy * F.lit(s)).alias("ymin"),
        ((gx + 1) * F.lit(s)).alias("xmax"),
        ((gy + 1) * F.lit(s)).alias("ymax"),
        F.col("n").cast("double").alias("c"),
    )


def grid_count(tagged: DataFrame, size: float) -> DataFrame:
    """Tagged pings per square cell of ``size`` degrees anchored at (0, 0)."""
    return grid_from_cells(cells_of(tagged, size), size)


def slot_counts(per_slot: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tagged pings per slot of the calendar, 0 for empty slots.

    ``per_slot`` holds (day, slot, n) for the slots that have tagged pings.
    """
    return calendar.select(*_SLOT).join(per_slot, _SLOT, "left").select(
        *_SLOT, F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("c")
    )


def value_range(products: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Min and max of ``c`` per product label, day and slot; NULLs for empty slots.

    ``products`` maps a label to a DataFrame with (day, slot, c).  All products
    are unioned and aggregated in one pass, then right-joined to the calendar
    so every slot of every day has a row.
    """
    parts = [df.select(F.lit(label).alias("p"), *_SLOT, F.col("c").cast("double").alias("c")) for label, df in products.items()]
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    ranges = values.groupBy("p", *_SLOT).agg(F.min("c").alias("n"), F.max("c").alias("x"))
    labels = F.array(*[F.lit(label) for label in products])
    grid = calendar.select(F.explode(labels).alias("p"), *_SLOT)
    return grid.join(ranges, ["p", *_SLOT], "left").select("p", *_SLOT, "n", "x")
