"""Small hand-built tables, one per tricky rule of the half-hour products."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tideflow.operators import counts, flows, slots, spatial
from tideflow.plans.cityflow import CityFlow
from tideflow.sources import districts as district_src
from tideflow.sources import feed
from tideflow.sources.tables import DISTRICT_SCHEMA, LINE_SCHEMA, PING_SCHEMA

DAY = dt.date(2015, 4, 1)


def ts(h, m, s, us=0, day=DAY):
    return dt.datetime(day.year, day.month, day.day, h, m, s, us)


def make_pings(spark, rows):
    """rows: (car_id, receive_time, longitude, latitude)."""
    full = [(car, None, None, None, None, None, t, None, x, y, None, None, None) for car, t, x, y in rows]
    return spark.createDataFrame(full, PING_SCHEMA)


def square(x0, y0, size):
    return [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]


def make_districts(spark, rows):
    """rows: (objectid, name, cx, cy, rings)."""
    return spark.createDataFrame(rows, DISTRICT_SCHEMA)


def city(spark, pings, districts, **kw):
    return CityFlow(make_pings(spark, pings), make_districts(spark, districts), **kw)


# Two unit squares side by side: A = [10,11]x[10,11], B = [11,12]x[10,11].
AB = [("1", "A", 10.5, 10.5, [square(10.0, 10.0, 1.0)]), ("2", "B", 11.5, 10.5, [square(11.0, 10.0, 1.0)])]
IN_A = (10.5, 10.5)
IN_B = (11.5, 10.5)


def test_open_slot_bounds_drop_pings_on_bounds(spark):
    times = [ts(0, 0, 0), ts(0, 0, 1), ts(0, 29, 59), ts(0, 30, 0), ts(23, 30, 1), ts(23, 59, 59, 500000),
             ts(0, 0, 0, day=dt.date(2015, 4, 2)), ts(0, 30, 0, 1)]
    df = slots.slot_pings(make_pings(spark, [(1.0, t, 1.0, 1.0) for t in times] + [(1.0, None, 1.0, 1.0)]))
    got = sorted((str(r.day), r.slot, r.receive_time) for r in df.collect())
    assert got == [
        ("2015-04-01", "000", ts(0, 0, 1)),
        ("2015-04-01", "000", ts(0, 29, 59)),
        ("2015-04-01", "005", ts(0, 30, 0, 1)),
        ("2015-04-01", "235", ts(23, 30, 1)),
        ("2015-04-01", "235", ts(23, 59, 59, 500000)),
    ]


def test_half_open_slots_keep_every_timed_ping(spark):
    times = [ts(0, 0, 0), ts(0, 30, 0), ts(0, 0, 0, day=dt.date(2015, 4, 2))]
    df = slots.slot_pings(make_pings(spark, [(1.0, t, 1.0, 1.0) for t in times]), "half_open")
    assert sorted((str(r.day), r.slot) for r in df.collect()) == [
        ("2015-04-01", "000"), ("2015-04-01", "005"), ("2015-04-02", "000")]


def test_calendar_has_48_slots_and_last_ends_at_midnight(spark):
    cal = slots.slot_calendar(make_pings(spark, [(1.0, ts(5, 0, 1), 1.0, 1.0)]))
    rows = cal.orderBy("slot").collect()
    assert len(rows) == 48
    assert rows[1].slot == "005" and rows[-1].slot == "235"
    assert rows[-1].slot_end == dt.datetime(2015, 4, 2, 0, 0, 0)


def test_ties_at_first_and_last_second_keep_every_district(spark):
    c = city(spark, [(1.0, ts(10, 0, 1), *IN_A), (1.0, ts(10, 0, 1), *IN_B),
                     (1.0, ts(10, 10, 0), *IN_A), (1.0, ts(10, 10, 0), *IN_B)], AB)
    assert sorted(r.district_id for r in c.first_seen().collect()) == [1, 2]
    od = sorted((r.o_id, r.d_id, r["count"]) for r in c.od_counts.collect())
    assert od == [(1, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0), (2, 2, 1.0)]


def test_whole_seconds_decide_first_and_last(spark):
    c = city(spark, [(1.0, ts(10, 0, 1, 200000), *IN_A), (1.0, ts(10, 0, 1, 800000), *IN_B)], AB)
    assert sorted(r.district_id for r in c.first_seen().collect()) == [1, 2]
    assert sorted(r.district_id for r in c.last_seen().collect()) == [1, 2]


def _od(spark, rows):
    schema = "day date, slot string, o_id int, o_cx double, o_cy double, d_id int, d_cx double, d_cy double, count double"
    return spark.createDataFrame([(DAY, "100", o, 0.0, 0.0, d, 1.0, 1.0, float(n)) for o, d, n in rows], schema)


def test_net_flow_drops_pairs_without_reverse_and_keeps_zero(spark):
    od = _od(spark, [(1, 2, 3), (2, 1, 1), (1, 3, 2), (1, 1, 5), (2, 3, 1), (3, 2, 1), (None, 1, 4), (1, None, 4)])
    net = sorted((r.o_id, r.d_id, r.c) for r in flows.od_net(od).collect())
    assert net == [(1, 1, 0.0), (1, 2, 2.0), (2, 1, -2.0), (2, 3, 0.0), (3, 2, 0.0)]
    flow = [(r.c,) for r in flows.od_flow(flows.od_net(od)).collect()]
    assert flow == [(2.0,)]


def test_tide_drops_districts_missing_one_side(spark):
    od = _od(spark, [(1, 3, 2), (3, 2, 1)])
    d = district_src.prepared(make_districts(spark, [
        ("1", "A", 0.0, 0.0, [square(0.0, 0.0, 1.0)]),
        ("2", "B", 0.0, 0.0, [square(1.0, 0.0, 1.0)]),
        ("3", "C", 0.0, 0.0, [square(2.0, 0.0, 1.0)]),
    ]))
    keys = flows.district_tide_keys(od, d)
    by_id = flows.by_shape_rows(keys, d, "objectid", "i").collect()
    assert [(r.i, r.c) for r in by_id] == [("3", -1.0)]


def test_overlapping_districts_tag_a_ping_twice_and_grid_counts_both(spark):
    districts = [("1", "A", 0.0, 0.0, [square(10.0, 10.0, 1.0)]), ("2", "B", 0.0, 0.0, [square(10.5, 10.0, 1.0)])]
    c = city(spark, [(1.0, ts(10, 0, 1), 10.75, 10.5)], districts)
    assert sorted(r.district_id for r in c.tagged.collect()) == [1, 2]
    assert [r.c for r in c.grid_count(0.01).collect()] == [2.0]


def test_shared_polygon_merges_in_polygon_products_and_fans_out_by_id(spark):
    shape = [square(10.0, 10.0, 1.0)]
    districts = [("1", "A", 0.0, 0.0, shape), ("2", "B", 0.0, 0.0, shape)]
    c = city(spark, [(1.0, ts(10, 0, 1), *IN_A)], districts)
    assert [r.c for r in c.district_ping_count().collect()] == [2.0]
    assert sorted((r.i, r.c) for r in c.district_ping_count_by_id.collect()) == [("1", 1.0), ("2", 1.0)]
    assert sorted((r.name, r.c) for r in c.district_ping_count_by_name().collect()) == [("A", 2.0), ("B", 2.0)]


def test_duplicate_id_counts_twice_and_splits_totals_by_centre(spark):
    districts = [("7", "A", 1.0, 1.0, [square(10.0, 10.0, 1.0)]), ("7", "A2", 2.0, 2.0, [square(11.0, 10.0, 1.0)])]
    c = city(spark, [(1.0, ts(10, 0, 1), *IN_A), (2.0, ts(10, 0, 1), *IN_B)], districts)
    assert [(r.i, r.c) for r in c.district_ping_count_by_id.collect()] == [("7", 4.0)]
    assert sorted(r["count"] for r in c.origin_totals.collect()) == [1.0, 1.0]


def test_nulls_car_time_position_and_bad_id(spark):
    districts = [("N/A-3", "X", 0.0, 0.0, [square(10.0, 10.0, 1.0)]), (" 2 ", "B", 0.0, 0.0, [square(11.0, 10.0, 1.0)])]
    pings = [(None, ts(10, 0, 1), *IN_A), (1.0, None, *IN_A), (1.0, ts(10, 0, 2), None, 10.5),
             (3.0, ts(10, 0, 3), *IN_A), (3.0, ts(10, 0, 9), *IN_B)]
    c = city(spark, pings, districts)
    tagged = c.tagged.collect()
    assert sorted(((r.car_id, r.district_id) for r in tagged), key=repr) == [(3.0, 2), (3.0, None), (None, None)]
    assert [(r.o_id, r.d_id) for r in c.od_counts.collect()] == [(None, 2)]
    assert c.od_net.count() == 0
    # A NULL id matches no district row in the per-district products.
    assert [(r.i, r.c) for r in c.district_ping_count_by_id.collect()] == [(" 2 ", 1.0)]


def test_empty_slots_have_null_ranges_and_zero_counts(spark):
    c = city(spark, [(1.0, ts(10, 0, 1), *IN_A)], AB)
    counts_rows = {r.slot: r.c for r in c.slot_tagged_counts.collect()}
    assert len(counts_rows) == 48 and counts_rows["100"] == 1.0 and counts_rows["000"] == 0.0
    ranges = {(r.p, r.slot): (r.n, r.x) for r in c.product_value_range().collect()}
    assert len(ranges) == 5 * 48
    assert ranges[("STAGG", "100")] == (1.0, 1.0) and ranges[("STAGG", "000")] == (None, None)
    assert ranges[("STOD", "100")] == (None, None)


def test_polygon_borders_holes_and_second_parts(spark):
    outer = square(0.0, 0.0, 4.0)
    hole = square(1.0, 1.0, 1.0)
    part = square(10.0, 0.0, 1.0)
    d = district_src.prepared(make_districts(spark, [("1", "A", 0.0, 0.0, [outer, hole, part])]))
    index = spatial.build_index(d, cell_size=0.5)
    pts = [(0.0, 2.0), (0.0, 0.0), (1.5, 1.5), (10.5, 0.5), (3.0, 3.0), (1.0, 1.5), (4.0, 4.0), (5.0, 5.0)]
    df = spark.createDataFrame([(k, x, y) for k, (x, y) in enumerate(pts)], "k int, longitude double, latitude double")
    inside = sorted(r.k for r in spatial.tag(df, index).collect())
    # edge, corner, hole, second part, interior, hole edge, far corner, outside
    assert inside == [3, 4]
    # The anti join keeps exactly the others, each once, and NULL positions too.
    nulls = spark.createDataFrame([(8, None, 1.0), (9, 0.5, None)], "k int, longitude double, latitude double")
    missed = sorted(r.k for r in spatial.outside(df.unionByName(nulls), index).collect())
    assert missed == [0, 1, 2, 5, 6, 7, 8, 9]


def test_outside_keeps_each_point_once_under_overlapping_districts(spark):
    d = district_src.prepared(make_districts(spark, [
        ("1", "A", 0.0, 0.0, [square(0.0, 0.0, 2.0)]),
        ("2", "B", 0.0, 0.0, [square(1.0, 1.0, 2.0)]),
        ("3", "C", 0.0, 0.0, [square(0.0, 0.0, 2.0)]),
    ]))
    index = spatial.build_index(d, cell_size=0.5)
    pts = [(1.5, 1.5), (0.5, 0.5), (2.5, 2.5), (5.0, 5.0), (5.0, 5.0), (2.0, 2.5)]
    df = spark.createDataFrame([(k, x, y) for k, (x, y) in enumerate(pts)], "k int, longitude double, latitude double")
    assert sorted(r.k for r in spatial.outside(df, index).collect()) == [3, 4]
    assert sorted(r.k for r in spatial.tag(df, index).collect()) == [0, 0, 0, 1, 1, 2, 5]


def test_grid_cells_use_floor_so_borders_go_up_and_right(spark):
    districts = [("1", "A", 0.0, 0.0, [square(-1.0, -1.0, 2.0)])]
    c = city(spark, [(1.0, ts(10, 0, 1), 0.5, 0.5), (1.0, ts(10, 0, 2), -0.005, -0.015)], districts)
    cells = sorted((r.xmin, r.ymin, r.xmax, r.ymax, r.c) for r in c.grid_count(0.01).collect())
    assert len(cells) == 2
    assert cells[0][0] == pytest.approx(-0.01) and cells[0][1] == pytest.approx(-0.02)
    assert cells[1][0] == pytest.approx(0.5) and cells[1][2] == pytest.approx(0.51)


def test_rounding_to_five_places_half_away_from_zero(spark):
    d = make_districts(spark, [("1", "A", 121.123455, -121.123455, [[[121.1234567, 1.000005], [0.0, 0.0]]])])
    r = district_src.round_coords(d).first()
    assert (r.cx, r.cy) == (121.12346, -121.12346)
    assert r.rings == [[[121.12346, 1.00001], [0.0, 0.0]]]
    again = district_src.round_coords(district_src.round_coords(d)).first()
    assert again.rings == r.rings


def test_feed_cleaning_keeps_fields_byte_for_byte(spark):
    raw = [
        ("f", 1, "1|X|0|1|0|0|0|SER|2015-04-01 00:00:01|2015-04-01 00:00:00|121.5|31.2|10|90|5"),
        ("f", 2, "1|X|0|1|0|0|0|SER|t|g|1,5|31.2||||"),
        ("f", 3, ""),
        ("f", 4, "only"),
        ("f", 5, "a|b\r"),
    ]
    out = {r.line_no: r.line for r in feed.clean_feed_lines(spark.createDataFrame(raw, LINE_SCHEMA)).collect()}
    assert out[1] == "1,0,1,0,0,0,2015-04-01 00:00:01,2015-04-01 00:00:00,121.5,31.2,10,90,5"
    assert out[2] == "1,0,1,0,0,0,t,g,1,5,31.2,,,,"
    assert out[3] == "" and out[4] == "only" and out[5] == "a"


def test_loader_skips_first_line_of_each_file_and_parses_strictly(spark):
    lines = [
        ("a", 1, "carId,isAlarm"),
        ("a", 2, "7, 1 ,abc,NaN,1e400,-,2015-04-01 10:00:00.5,g,121.5,31.2,,1e2"),
        ("a", 3, "7,0,0,0,0,0,2015-04-01 24:00:00,g,121.5,31.2,1,2,3,extra"),
        ("b", 1, "8,0,0,0,0,0,2015-04-01 10:00:00,g,121.5,31.2,1,2,3"),
        ("b", 2, ""),
    ]
    rows = {(r.source_file, r.line_no): r for r in feed.load_ping_csv(spark.createDataFrame(lines, LINE_SCHEMA)).collect()}
    assert set(rows) == {("a", 2), ("a", 3), ("b", 2)}
    r = rows[("a", 2)]
    assert (r.car_id, r.is_alarm, r.is_empty, r.top_light, r.elevated, r.is_brake) == (7.0, 1.0, None, None, None, None)
    assert r.receive_time == ts(10, 0, 0, 500000) and r.gps_time == "g" and r.speed is None and r.direction == 100.0
    assert rows[("a", 3)].receive_time is None and rows[("a", 3)].satellite == 3.0
    assert all(v is None for v in rows[("b", 2)][2:])


def test_feed_line_audit_statuses(spark):
    good = "1|X|0|1|0|0|0|SER|2015-04-01 00:00:01|2015-04-01 00:00:00|121.5|31.2|10|90|5"
    lines = [("f", 1, good), ("f", 2, good + "\r"), ("f", 3, "  "), ("f", 4, good + "|"),
             ("f", 5, good.replace("121.5", "NaN")), ("f", 6, good.replace("00:00:01|", "24:00:01|"))]
    got = {r.line_no: (r.fields, r.status) for r in feed.feed_line_audit(spark.createDataFrame(lines, LINE_SCHEMA)).collect()}
    assert got == {1: (15, "ok"), 2: (15, "ok"), 3: (1, "blank"), 4: (16, "bad_count"), 5: (15, "bad_value"), 6: (15, "bad_value")}


def test_laws_on_sample_tables(spark, data_dir):
    c = CityFlow.from_folder(spark, f"{data_dir}/sf0.001")
    tagged = c.tagged.count()
    assert c.slot_tagged_counts.agg(F.sum("c")).first()[0] == tagged
    assert c.grid_count(0.01).agg(F.sum("c")).first()[0] == tagged
    od_sum = c.od_counts.agg(F.sum("count")).first()[0]
    assert c.origin_totals.agg(F.sum("count")).first()[0] == od_sum
    assert c.destination_totals.agg(F.sum("count")).first()[0] == od_sum
    net = c.od_net.select("day", "slot", "o_id", "o_cx", "o_cy", "d_id", "d_cx", "d_cy", "c")
    mirrored = net.select(
        "day", "slot", F.col("d_id").alias("o_id"), F.col("d_cx").alias("o_cx"), F.col("d_cy").alias("o_cy"),
        F.col("o_id").alias("d_id"), F.col("o_cx").alias("d_cx"), F.col("o_cy").alias("d_cy"), (-F.col("c")).alias("c"),
    )
    assert net.exceptAll(mirrored).count() == 0


def test_counts_are_computed_before_meeting_polygons(spark, data_dir):
    """The per-district counts join the district table only after aggregating."""
    c = CityFlow.from_folder(spark, f"{data_dir}/sf0.001")
    plan = c.district_ping_count_by_id._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.rindex("Join")
    assert counts.PRODUCT_LABELS == ("STOD", "STTP", "STAGG", "AGG1", "AGG2")
