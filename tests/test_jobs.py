"""Whole runs, refresh, graph analytics, approximations and file sources."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideflow.operators import graph, rollups, slots
from tideflow.operators.components import connected_components
from tideflow.plans import queries, refresh
from tideflow.plans.cityflow import CityFlow
from tideflow.sources import districts as district_src
from tideflow.sources import feed
from tideflow.sources.tables import read_districts, read_pings


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _mtimes(root, day):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*/day={day}/**/*", recursive=True) if os.path.isfile(p)}


def test_refresh_merges_once_and_only_touched_slots(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    pings, districts = read_pings(spark, folder), read_districts(spark, folder)
    ts = F.col("receive_time")
    early, late = pings.filter(F.hour(ts) < 12), pings.filter((F.hour(ts) >= 12) | ts.isNull())
    store = os.path.join(tmp_out, "store")
    refresh.merge_batch(spark, store, refresh.batch_counts(early, districts), "early")
    untouched = {p: os.path.getmtime(p) for p in glob.glob(f"{store}/day=*/slot=0*/*.parquet")}
    refresh.refresh_slots(spark, store, late, districts, "late")
    once = refresh.read_store(spark, store)
    assert _same(once, queries.district_ping_count_by_id(spark, folder))
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{store}/day=*/slot=0*/*.parquet")} == untouched
    twice = refresh.refresh_slots(spark, store, late, districts, "late")
    assert _same(twice, once)


def _power_iteration(nodes, edges, d=0.85, steps=2000):
    idx = {v: k for k, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, t in edges:
        w[idx[u], idx[v]] += t
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(steps):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += r[u] * w[u] / out[u]
        r = (1 - d) / n + d * (flow + dangling / n)
    return {v: r[idx[v]] for v in nodes}


def test_flow_rank_and_components_against_brute_force(spark):
    day = dt.date(2015, 4, 1)
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 3, 4.0), (5, 6, 1.0), (7, None, 2.0), (None, 8, 1.0)]
    matrix = spark.createDataFrame(
        [(day, o, d, t, 1) for o, d, t in edges] + [(day, 9, 9, 1.0, 1)],
        "day date, o_id int, d_id int, trips double, slots int",
    )
    expected = _power_iteration([1, 2, 3, 5, 6, 7, 8, 9], [e for e in edges if None not in e[:2]] + [(9, 9, 1.0)])
    exact = {r.district_id: r.rank for r in graph.district_flow_rank(matrix).collect()}
    for k, v in expected.items():
        assert math.isclose(exact[k], v, rel_tol=1e-9)
    assert math.isclose(sum(exact.values()), 1.0)

    want = {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2), 7: (7, 1), 8: (8, 1), 9: (9, 1)}
    got = {r.district_id: (r.component, r.size) for r in graph.district_flow_components(matrix).collect()}
    assert got == want


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    hub = spark.range(1000, 3000).selectExpr("id as a", "5000L as b")
    found = connected_components(chain.union(hub)).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in found} == {(0, 200), (1000, 2000)}


def test_samples_do_not_depend_on_how_the_table_is_cut(spark, data_dir):
    pings = read_pings(spark, os.path.join(data_dir, "sf0.01"))
    once = slots.sample_pings(pings)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        again = slots.sample_pings(read_pings(spark, os.path.join(data_dir, "sf0.01")))
        assert _same(once, again)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    n, k = pings.count(), once.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def _position_scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan" in line and "longitude" in line.split("Batched")[0] for line in plan.splitlines())


@pytest.mark.parametrize("name", ["od_flow", "od_net_by_id", "district_tide_by_id", "daily_district_tide_by_id"])
def test_flows_and_tide_read_positions_once(spark, data_dir, name):
    assert _position_scans(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001"))) == 1


def test_approximations_stay_within_their_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {(r.day, r.slot, r.district_id): r.cars for r in queries.distinct_cars_per_district(spark, folder).collect()}
    est = {(r.day, r.slot, r.district_id): r.cars_est for r in queries.approx_distinct_cars_per_district(spark, folder).collect()}
    assert set(exact) == set(est)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (0.05 * n if n >= 100 else 5)

    by_id = queries.district_ping_count_by_id(spark, folder)
    values = {}
    for r in by_id.collect():
        values.setdefault((r.day, r.slot), []).append(r.c)
    for r in rollups.approx_count_quantiles(by_id).collect():
        cs = sorted(values[(r.day, r.slot)])
        n = len(cs)
        tol = max(1, int(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [k + 1 for k, v in enumerate(cs) if v == got]
            assert any(abs(k - target) <= tol for k in ranks)


def test_sample_is_a_stable_bernoulli_subset(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    slotted = slots.slot_pings(read_pings(spark, folder))
    sample = queries.slot_ping_sample(spark, folder)
    assert sample.exceptAll(slotted).count() == 0
    assert _same(sample, queries.slot_ping_sample(spark, folder))
    n = slotted.groupBy("day", "slot").count()
    k = sample.groupBy("day", "slot").agg(F.count(F.lit(1)).alias("k"))
    joined = n.join(k, ["day", "slot"], "left").fillna(0, ["k"]).collect()
    for r in joined:
        assert abs(r.k - 0.01 * r["count"]) <= 4 * math.sqrt(0.0099 * r["count"]) + 1


def test_read_blocks_matches_attribute_names_without_case(spark, tmp_out):
    doc = {"features": [{"attributes": {"OBJECTID": 12, "Name": "A", "cx": 1.5, "cy": 2}, "geometry": {"rings": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}}]}
    with open(os.path.join(tmp_out, "blocks.json"), "w") as f:
        json.dump(doc, f)
    r = district_src.read_blocks(spark, tmp_out).first()
    assert (r.objectid, r.name, r.cx, r.cy) == ("12", "A", 1.5, 2.0)
    assert r.rings == [[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]


def test_stored_summary_scans_pings_once_and_agrees(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    lazy = CityFlow.from_folder(spark, folder)
    stored = CityFlow.from_folder(spark, folder).store_summary()
    assert _same(stored.product_value_range(), lazy.product_value_range())
    assert _same(stored.od_flow, lazy.od_flow)
    assert _same(stored.grid_count(0.02), lazy.grid_count(0.02))
    # The products read the written summary; only the calendar still scans the pings (one column).
    plan = stored.product_value_range()._jdf.queryExecution().executedPlan().toString()
    ping_scans = [line.split("Batched")[0] for line in plan.splitlines() if "FileScan" in line and "gps_pings" in line]
    assert ping_scans and not any("longitude" in columns for columns in ping_scans)
