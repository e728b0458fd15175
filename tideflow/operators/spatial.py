"""Spatial join of pings to district polygons.

Spark has no spatial join, and a containment predicate with no equality key
plans as a nested-loop join.  Instead every district is cut into the square
grid cells its bounding box covers, and each (district, cell) row keeps only
the polygon edges that can decide containment inside that cell.  Pings get
their cell with two ``floor`` calls, the join is an equi-join on the cell, and
an exact even-odd test over the few kept edges refines the candidates.

The cell table is built from the district map, so its size depends on the map,
not on the pings.  Its size is measured before the join: under the limit it is
broadcast (no shuffle of the pings at all); over it, the join shuffles both
sides on the cell, where adaptive execution splits skewed cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.functions import geo

# About a tenth of a district's width: most candidate cells then lie wholly
# inside one district and skip the edge test, while the index stays a few
# tens of thousands of rows (measured: 61k cells, 76k edges, ~13 MB).
DEFAULT_CELL_SIZE = 0.0025
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Rough in-memory bytes per cell row and per kept edge, for the broadcast decision.
_BYTES_PER_CELL = 160
_BYTES_PER_EDGE = 48
# ... and per district row of the attribute table (ids, name, centre, polygon key).
_BYTES_PER_DISTRICT = 256
# Upper bound on the tasks that cut the map into cells (the map, not the pings, sets the work).
_MAX_CUT_TASKS = 256

DISTRICT_ATTRIBUTES = ["drow", "objectid", "district_id", "name", "cx", "cy", "shape_key"]


@dataclass
class DistrictIndex:
    """District polygons cut into grid cells, ready to be joined with points."""

    cells: DataFrame
    attributes: DataFrame
    cell_size: float
    bbox: tuple | None
    cell_rows: int
    edge_count: int
    district_rows: int
    broadcast: bool = False
    broadcast_attributes: bool = False

    @property
    def estimated_bytes(self) -> int:
        return self.cell_rows * _BYTES_PER_CELL + self.edge_count * _BYTES_PER_EDGE

    @property
    def attribute_bytes(self) -> int:
        return self.district_rows * _BYTES_PER_DISTRICT

    def release(self) -> None:
        """Drop the persisted cell rows once no more joins will use the index."""
        self.cells.unpersist()


def build_index(
    districts: DataFrame,
    cell_size: float = DEFAULT_CELL_SIZE,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DistrictIndex:
    """Cut prepared districts (see ``sources.districts.prepared``) into grid cells.

    Works in two steps so a district with thousands of vertices stays cheap:
    first per latitude band of the district (keeping the edges that meet the
    band), then per cell of the band (keeping the band edges that can decide
    a point there).  The cell table is persisted, and one small aggregate over
    it learns its size and bounding box; the join then reuses the persisted
    rows.  Its size depends on the map and the cell size, never on the pings.
    """
    g = float(cell_size)
    eps = g * 1e-6
    xs = F.transform(geo.all_points("rings"), lambda p: p[0])
    ys = F.transform(geo.all_points("rings"), lambda p: p[1])
    base = districts.select(
        "drow",
        geo.ring_edges("rings").alias("edges"),
        F.array_min(ys).alias("min_y"),
        F.array_max(ys).alias("max_y"),
    )
    # A band no edge meets has no point inside (a ray from it crosses nothing).
    bands = (
        base.withColumn("gy", F.explode(F.sequence(geo.cell_index(F.col("min_y"), g), geo.cell_index(F.col("max_y"), g))))
        .withColumn("edges", geo.band_edges("edges", "gy", g))
        .filter(F.size("edges") > 0)
        # Cutting bands into cells is the costly step and a map has few rows:
        # spread the bands over the cluster instead of the few tasks that read it.
        .repartition(_cut_tasks(districts), "drow", "gy")
    )
    # Left of every band edge or right of all of them is outside too, so the
    # band's cells only span its edges' longitudes.
    band_xs = F.flatten(F.transform("edges", lambda e: F.array(e["x1"], e["x2"])))
    covered = (
        bands.withColumn(
            "gx", F.explode(F.sequence(geo.cell_index(F.array_min(band_xs), g), geo.cell_index(F.array_max(band_xs), g)))
        )
        .withColumn("edges", geo.cell_edges("edges", "gx", "gy", g))
        .filter(F.size("edges") > 0)
        .withColumn("touched", geo.cell_touched("edges", "gx", "gy", g))
        .withColumn("cx0", (F.col("gx") + 0.5) * F.lit(g))
        .withColumn("cy0", (F.col("gy") + 0.5) * F.lit(g))
    )
    # A cell no edge passes through is wholly inside or wholly outside: keep the
    # inside ones flagged ``whole`` (their points need no test), drop the others.
    whole = ~F.col("touched") & geo.contains("edges", "cx0", "cy0")
    kept = covered.filter(F.col("touched") | whole).select(
        "gx",
        "gy",
        "drow",
        whole.alias("whole"),
        F.when(whole, F.array().cast(covered.schema["edges"].dataType)).otherwise(F.col("edges")).alias("edges"),
    )
    cells = kept.persist(StorageLevel.MEMORY_AND_DISK)
    # One small job measures the table and the area it covers (a district with
    # no kept cell contains no point, so the box of the kept cells suffices).
    stats = cells.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.size("edges")), F.lit(0)).alias("edges"),
        F.min("gx"),
        F.min("gy"),
        F.max("gx"),
        F.max("gy"),
        F.count_distinct("drow").alias("districts"),
    ).first()
    bbox = None
    if stats[2] is not None:
        bbox = (stats[2] * g - eps, stats[3] * g - eps, (stats[4] + 1) * g + eps, (stats[5] + 1) * g + eps)
    # Only district rows that own a cell can ever be joined back to a hit.
    attributes = districts.select(*DISTRICT_ATTRIBUTES).join(cells.select("drow").distinct(), "drow", "left_semi")
    index = DistrictIndex(
        cells, attributes, g, bbox, int(stats["rows"]), int(stats["edges"]), int(stats["districts"])
    )
    index.broadcast = index.estimated_bytes <= broadcast_limit_bytes
    index.broadcast_attributes = index.attribute_bytes <= broadcast_limit_bytes
    return index


def _cut_tasks(districts: DataFrame) -> int:
    """Tasks for cutting bands into cells: the cluster's cores, at most a few hundred."""
    return max(1, min(_MAX_CUT_TASKS, districts.sparkSession.sparkContext.defaultParallelism))


def tag(points: DataFrame, index: DistrictIndex, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Attach every district row whose polygon strictly contains the point.

    One output row per (point row, containing district row): overlapping
    districts give several rows, no district gives none, NULL positions match
    nothing.  Adds the district attributes ``drow, objectid, district_id, name,
    cx, cy, shape_key`` (``cx``/``cy`` are the district's centre).
    """
    if index.bbox is None:
        return _empty_tag(points, index)
    minx, miny, maxx, maxy = index.bbox
    px, py = F.col(x), F.col(y)
    # A range filter on the raw position reaches the parquet scan.
    candidates = points.filter(px.between(minx, maxx) & py.between(miny, maxy)).select(
        "*",
        geo.cell_index(px, index.cell_size).alias("gx"),
        geo.cell_index(py, index.cell_size).alias("gy"),
    )
    cells = F.broadcast(index.cells) if index.broadcast else index.cells
    # The cell table carries only the row id, so rejected candidates copy
    # nothing else; the district attributes join the survivors by row id.
    hits = candidates.join(cells, ["gx", "gy"]).filter(F.col("whole") | geo.contains("edges", x, y))
    hits = hits.drop("gx", "gy", "edges", "whole")
    attributes = F.broadcast(index.attributes) if index.broadcast_attributes else index.attributes
    return hits.join(attributes, "drow").select(*points.columns, *DISTRICT_ATTRIBUTES)


def outside(points: DataFrame, index: DistrictIndex, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """The point rows no district polygon contains (NULL positions included), unchanged.

    A left anti join with the containment test in its join condition: each
    point row comes out at most once, with no per-district fan-out to
    deduplicate afterwards and no shuffle of the points when the cell table is
    broadcast.
    """
    if index.bbox is None:
        return points
    px, py = F.col(x), F.col(y)
    candidates = points.select(
        "*",
        geo.cell_index(px, index.cell_size).alias("_gx"),
        geo.cell_index(py, index.cell_size).alias("_gy"),
    )
    cells = index.cells.select(F.col("gx").alias("_cgx"), F.col("gy").alias("_cgy"), "whole", "edges")
    cells = F.broadcast(cells) if index.broadcast else cells
    inside = (F.col("_gx") == F.col("_cgx")) & (F.col("_gy") == F.col("_cgy")) & (F.col("whole") | geo.contains("edges", x, y))
    return candidates.join(cells, inside, "left_anti").drop("_gx", "_gy")


# The district rows of a cell that contain point (x, y).
_CONTAINING_SQL = "filter(_near, d -> d.whole OR {parity} % 2 = 1)"


def with_districts(points: DataFrame, index: DistrictIndex, name: str, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Every point row once, with the array ``name`` of the district rows (``drow, objectid, district_id``) that contain it.

    The districts of a cell stand in one row, so a left join on the cell neither repeats nor drops a point and needs no
    aggregate afterwards.  Points in no district, or without a position, get an empty array.
    """
    ids = ["drow", "objectid", "district_id"]
    near = index.cells.join(index.attributes.select(*ids), "drow").groupBy(F.col("gx").alias("_gx"), F.col("gy").alias("_gy"))
    near = near.agg(F.collect_list(F.struct(*ids, "whole", "edges")).alias("_near"))
    near = F.broadcast(near) if index.broadcast else near
    inside = F.expr(_CONTAINING_SQL.format(parity=geo.PARITY_SQL.format(edges="d.edges", x=f"`{x}`", y=f"`{y}`")))
    found = F.transform(inside, lambda d: F.struct(*[d[c].alias(c) for c in ids]))
    located = points.withColumns({"_gx": geo.cell_index(F.col(x), index.cell_size), "_gy": geo.cell_index(F.col(y), index.cell_size)})
    located = located.join(near, ["_gx", "_gy"], "left").withColumn(name, F.when(F.col("_near").isNull(), F.array()).otherwise(found))
    return located.drop("_gx", "_gy", "_near")


def smallest_id(districts: str) -> Column:
    """The smallest non-null district id in an array that ``with_districts`` added, NULL if there is none."""
    return F.array_min(F.transform(districts, lambda d: d["district_id"]))


def known_ids(districts: str) -> Column:
    """The different non-null district ids in an array that ``with_districts`` added, in order."""
    return F.array_sort(F.array_distinct(F.array_compact(F.transform(districts, lambda d: d["district_id"]))))


def _empty_tag(points: DataFrame, index: DistrictIndex) -> DataFrame:
    """No polygon at all: no point is contained; keep the output schema."""
    types = {f.name: f.dataType for f in index.attributes.schema.fields}
    nulls = [F.lit(None).cast(types[c]).alias(c) for c in DISTRICT_ATTRIBUTES]
    return points.filter(F.lit(False)).select("*", *nulls)
