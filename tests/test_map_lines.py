"""Nearest districts and thinned-out tracks against plain geometry."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from tideflow.operators import simplify


def away(x, y, ax, ay, bx, by):
    """Km from a point to a segment."""
    kx, ky = 111.195 * math.cos(math.radians(y)), 111.195
    ax, ay, bx, by = (ax - x) * kx, (ay - y) * ky, (bx - x) * kx, (by - y) * ky
    dx, dy = bx - ax, by - ay
    t = min(1, max(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    return math.hypot(ax + t * dx, ay + t * dy)


def check_line(whole, kept, pieces):
    """Every dropped point is near the line, and hardly any kept one is needless."""
    places = [i for i, p in enumerate(whole) if p[0] in kept]
    assert len(places) == len(kept) and places[0] == 0 and places[-1] == len(whole) - 1
    fits = lambda a, b: all(away(*whole[i][1:], *whole[a][1:], *whole[b][1:]) <= 0.02 + 1e-6 for i in range(a + 1, b))
    assert all(fits(a, b) for a, b in zip(places, places[1:]))
    assert sum(fits(a, b) for a, b in zip(places, places[2:])) <= pieces


def test_a_long_track_is_cut_into_pieces(spark):
    draw = np.random.default_rng(6)
    start = dt.datetime(2015, 4, 1)
    x, y = (c + np.cumsum(draw.normal(0, 5e-5, 3500)) for c in (121.4, 31.2))
    whole = [(start + dt.timedelta(seconds=10 * i), float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    rows = [(1.0, t, start, a, b, t.replace(minute=0, second=0)) for t, a, b in whole]
    df = spark.createDataFrame(rows, "car_id double, receive_time timestamp_ntz, track_start timestamp_ntz, longitude double, latitude double, hour timestamp_ntz")
    kept = [r.receive_time for r in simplify.simplified_tracks(df.repartition(7)).collect()]
    assert len(kept) == len(set(kept)) < 1500
    check_line(whole, set(kept), 7)
    assert simplify.simplified_tracks(df.limit(0)).count() == 0


def test_lines_simplified_together_keep_what_each_keeps_alone():
    random = np.random.default_rng(5)
    sizes = [1, 2, 3, 400, 1, 1000, 50]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    x, y = 114 + np.cumsum(random.normal(0, 2e-4, bounds[-1])), 22.5 + np.cumsum(random.normal(0, 2e-4, bounds[-1]))
    together = simplify.kept_points(x, y, bounds)
    alone = [a + simplify.kept_points(x[a:b], y[a:b], np.array([0, b - a])) for a, b in zip(bounds[:-1], bounds[1:])]
    assert together.tolist() == np.concatenate(alone).tolist() and len(sizes) < len(together) < len(x)
