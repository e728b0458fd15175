"""Geometry as Spark column expressions.

A district polygon is ``rings: array<array<array<double>>>`` (rings -> points ->
[x, y]).  Everything below is a built-in (higher-order) SQL expression, so the
geometry never leaves the JVM and no Python UDF is involved.

Containment follows the even-odd rule over the edges of all rings together
(holes are outside, detached parts inside); a point lying on any edge,
vertices included, is not contained.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edges of every ring: point k to point k+1, and the last point back to the first
# (a zero-length edge when the ring is already closed; it changes no crossing count).
EDGES_SQL = """
flatten(transform(
  filter({rings}, r -> r IS NOT NULL AND size(r) > 0),
  r -> transform(sequence(0, size(r) - 1), k -> named_struct(
         'x1', r[k][0], 'y1', r[k][1],
         'x2', r[(k + 1) % size(r)][0], 'y2', r[(k + 1) % size(r)][1]))))
"""

# Even-odd count over the edges; -1 as soon as the point lies on an edge.
# The division only runs when the edge straddles the point's latitude, so a
# horizontal edge never divides by zero.
PARITY_SQL = """
aggregate({edges}, 0, (acc, e) ->
  CASE
    WHEN acc < 0 THEN acc
    WHEN {y} >= least(e.y1, e.y2) AND {y} <= greatest(e.y1, e.y2)
     AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2)
     AND (e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1) = 0 THEN -1
    WHEN (e.y1 > {y}) <> (e.y2 > {y}) THEN
      IF({x} < (e.x2 - e.x1) * ({y} - e.y1) / (e.y2 - e.y1) + e.x1, acc + 1, acc)
    ELSE acc
  END)
"""

# Edges whose latitude range meets the band of grid row gy (widened by eps).
BAND_EDGES_SQL = """
filter({edges}, e ->
  greatest(e.y1, e.y2) >= {gy} * {g} - {eps}
  AND least(e.y1, e.y2) <= ({gy} + 1) * {g} + {eps})
"""

# Keep the edges that can matter for a point of grid cell (gx, gy): those whose
# latitude range meets the cell's band and that reach the cell's left side.
CELL_EDGES_SQL = """
filter({edges}, e ->
  greatest(e.y1, e.y2) >= {gy} * {g} - {eps}
  AND least(e.y1, e.y2) <= ({gy} + 1) * {g} + {eps}
  AND greatest(e.x1, e.x2) >= {gx} * {g} - {eps})
"""


def ring_edges(rings: str = "rings") -> Column:
    """Array of edge structs (x1, y1, x2, y2) over all rings of a polygon column."""
    return F.expr(EDGES_SQL.format(rings=rings))


def all_points(rings: str = "rings") -> Column:
    """Flat array of [x, y] points over all rings."""
    return F.expr(f"flatten(filter({rings}, r -> r IS NOT NULL))")


def contains(edges: str, x: str, y: str) -> Column:
    """True when point (x, y) is strictly inside the polygon given by its edge array."""
    # An on-edge point gives -1, and -1 % 2 is -1 in Spark, so one test covers both rules.
    parity = F.expr(PARITY_SQL.format(edges=edges, x=x, y=y))
    return parity % 2 == 1


def band_edges(edges: str, gy: str, size: float) -> Column:
    """Edges of a polygon that meet the latitude band of grid row gy."""
    eps = size * 1e-6
    return F.expr(BAND_EDGES_SQL.format(edges=edges, gy=gy, g=f"{size!r}D", eps=f"{eps!r}D"))


def cell_edges(edges: str, gx: str, gy: str, size: float) -> Column:
    """Edges of a polygon that can decide containment of points in cell (gx, gy)."""
    eps = size * 1e-6
    return F.expr(CELL_EDGES_SQL.format(edges=edges, gx=gx, gy=gy, g=f"{size!r}D", eps=f"{eps!r}D"))


# True when some edge's bounding box meets cell (gx, gy), widened by eps.  When
# false, no edge crosses the cell, so every point of it is inside or every one
# is outside, like the cell's centre.
CELL_TOUCHED_SQL = """
exists({edges}, e ->
  greatest(e.x1, e.x2) >= {gx} * {g} - {eps} AND least(e.x1, e.x2) <= ({gx} + 1) * {g} + {eps}
  AND greatest(e.y1, e.y2) >= {gy} * {g} - {eps} AND least(e.y1, e.y2) <= ({gy} + 1) * {g} + {eps})
"""


def cell_touched(edges: str, gx: str, gy: str, size: float) -> Column:
    """True when some polygon edge may pass through cell (gx, gy)."""
    eps = size * 1e-6
    return F.expr(CELL_TOUCHED_SQL.format(edges=edges, gx=gx, gy=gy, g=f"{size!r}D", eps=f"{eps!r}D"))


def cell_index(coord: Column, size: float) -> Column:
    """Grid index of a coordinate for square cells of ``size`` degrees anchored at 0."""
    return F.floor(coord / F.lit(size))


def round_rings(rings: str, places: int) -> Column:
    """Round every coordinate of every point of every ring; structure unchanged."""
    return F.expr(
        f"transform({rings}, r -> transform(r, p -> transform(p, v -> round(v, {places}))))"
    )


def shape_key(rings: Column) -> Column:
    """Compact equality key of a polygon: SHA-256 over its JSON text.

    Equal rings give equal keys; the key is carried through joins and shuffles
    instead of the (possibly thousands of points long) polygon itself.
    """
    return F.sha2(F.to_json(rings), 256)


def rectangle_rings(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """A closed clockwise rectangle as a one-ring polygon."""
    return F.array(
        F.array(
            F.array(xmin, ymin),
            F.array(xmin, ymax),
            F.array(xmax, ymax),
            F.array(xmax, ymin),
            F.array(xmin, ymin),
        )
    )
