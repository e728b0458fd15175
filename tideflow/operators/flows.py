"""Origin-destination flows and district tide (net outflow) per half-hour slot.

A taxi's origin in a slot is the district (or tied districts) where it was
seen at its earliest whole second in the slot, its destination the district(s)
at its latest second.  Ties keep every district, and NULL district ids are
ordinary values.

Scale note: the raw tagged pings are first reduced to one row per
(day, slot, car, district, centre) with the earliest and latest second there.
That aggregate combines on the map side, so a runaway device that sends a
large share of all pings costs a partial-aggregation pass, not one huge task.
Only the reduced rows (at most one per district a taxi visits in a slot) are
gathered per taxi, and origins and destinations come from that one gathered
row, so the tagged pings are read and aggregated once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.functions import times

_SLOT = ["day", "slot"]
_ENDPOINT = ["district_id", "cx", "cy"]


def _tagged_cars(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("car_id").isNotNull())


def endpoints(tagged: DataFrame) -> DataFrame:
    """Per (day, slot, car): its first and last second and the districts seen at each.

    Two aggregates: first per (day, slot, car, district, centre) with the
    earliest and latest second there (map-side combined, so a runaway device
    costs a partial aggregate), then per (day, slot, car) gathering those few
    rows (at most one per district of the map) to pick the ones at the car's
    first and last second.  ``origins`` and ``destinations`` are arrays of
    (district_id, cx, cy); ties keep every district.
    """
    per_place = (
        _tagged_cars(tagged)
        .select(*_SLOT, "car_id", *_ENDPOINT, times.epoch_second(F.col("receive_time")).alias("sec"))
        .groupBy(*_SLOT, "car_id", *_ENDPOINT)
        .agg(F.min("sec").alias("first_sec"), F.max("sec").alias("last_sec"))
    )
    return per_car_endpoints(per_place)


def per_car_endpoints(per_place: DataFrame) -> DataFrame:
    """From (day, slot, car, district, centre, first_sec, last_sec) rows to per-car endpoints."""
    per_car = per_place.groupBy(*_SLOT, "car_id").agg(
        F.min("first_sec").alias("first_sec"),
        F.max("last_sec").alias("last_sec"),
        F.collect_list(F.struct(*_ENDPOINT, F.col("first_sec").alias("f"), F.col("last_sec").alias("l"))).alias("places"),
    )
    return per_car.select(
        *_SLOT,
        "car_id",
        "first_sec",
        "last_sec",
        F.transform(F.filter("places", lambda p: p["f"] == F.col("first_sec")), _place).alias("origins"),
        F.transform(F.filter("places", lambda p: p["l"] == F.col("last_sec")), _place).alias("destinations"),
    )


def _place(p):
    """(district_id, cx, cy) of a gathered place."""
    return F.struct(*[p[c].alias(c) for c in _ENDPOINT])


def _seen(ep: DataFrame, places: str, sec: str) -> DataFrame:
    return ep.select(*_SLOT, "car_id", F.explode(places).alias("p"), F.col(sec).alias("sec")).select(
        *_SLOT, "car_id", *[F.col("p")[c].alias(c) for c in _ENDPOINT], "sec"
    )


def first_seen_of(ep: DataFrame) -> DataFrame:
    """District(s) where each car was first seen in each slot, from ``endpoints`` rows."""
    return _seen(ep, "origins", "first_sec")


def last_seen_of(ep: DataFrame) -> DataFrame:
    """District(s) where each car was last seen in each slot, from ``endpoints`` rows."""
    return _seen(ep, "destinations", "last_sec")


def first_seen(tagged: DataFrame) -> DataFrame:
    """District(s) where each car was first seen in each slot."""
    return first_seen_of(endpoints(tagged))


def last_seen(tagged: DataFrame) -> DataFrame:
    """District(s) where each car was last seen in each slot."""
    return last_seen_of(endpoints(tagged))


def pairs_from_endpoints(ep: DataFrame) -> DataFrame:
    """Explode each car's origins against its destinations (tied districts give several pairs)."""
    o = ep.select(*_SLOT, "car_id", F.explode("origins").alias("o"), "destinations")
    d = o.select(*_SLOT, "car_id", "o", F.explode("destinations").alias("d"))
    return d.select(
        *_SLOT,
        "car_id",
        F.col("o.district_id").alias("o_id"),
        F.col("o.cx").alias("o_cx"),
        F.col("o.cy").alias("o_cy"),
        F.col("d.district_id").alias("d_id"),
        F.col("d.cx").alias("d_cx"),
        F.col("d.cy").alias("d_cy"),
    )


OD_KEYS = ["o_id", "o_cx", "o_cy", "d_id", "d_cx", "d_cy"]


def od_counts(pairs: DataFrame) -> DataFrame:
    """Cars per (day, slot, origin with centre, destination with centre)."""
    return pairs.groupBy(*_SLOT, *OD_KEYS).agg(F.count(F.lit(1)).cast("double").alias("count"))


def od_counts_by_id(pairs: DataFrame) -> DataFrame:
    """Cars per (day, slot, origin id, destination id); a car counts once per pair."""
    return (
        pairs.select(*_SLOT, "car_id", "o_id", "d_id")
        .distinct()
        .groupBy(*_SLOT, "o_id", "d_id")
        .agg(F.count(F.lit(1)).cast("double").alias("count"))
    )


def _net(od: DataFrame, keys: list[str]) -> DataFrame:
    """count(A->B) - count(B->A) for every pair that has a reverse row (NULL ids never match).

    Both directions of a pair meet in one group: at most a few rows (one per
    centre of either district), so the OD counts are read once, without a self-join.
    """
    both = od.filter(F.col("o_id").isNotNull() & F.col("d_id").isNotNull())
    ends = [F.least("o_id", "d_id").alias("low"), F.greatest("o_id", "d_id").alias("high")]
    rows = both.groupBy(*_SLOT, *ends).agg(F.collect_list(F.struct(*keys, "count")).alias("rows"))
    row = rows.select(*_SLOT, F.explode("rows").alias("a"), "rows")
    reverse = F.filter("rows", lambda b: (b["o_id"] == F.col("a.d_id")) & (b["d_id"] == F.col("a.o_id")))
    return row.select(*_SLOT, "a", F.explode(reverse).alias("b")).select(
        *_SLOT, *[F.col(f"a.{k}") for k in keys], (F.col("a.count") - F.col("b.count")).alias("c")
    )


def od_net(od: DataFrame) -> DataFrame:
    """Net flow per pair and slot, with centres; a pair without a reverse vanishes."""
    return _net(od, OD_KEYS)


def od_net_by_id(od_by_id: DataFrame) -> DataFrame:
    """Net flow per id pair and slot; zero and negative values kept."""
    return _net(od_by_id, ["o_id", "d_id"])


def od_flow(net: DataFrame) -> DataFrame:
    """Positive net flows as centre-to-centre lines: x, y (origin), i, j (destination), c."""
    return net.filter(F.col("c") > 0).select(
        *_SLOT,
        F.col("o_cx").alias("x"),
        F.col("o_cy").alias("y"),
        F.col("d_cx").alias("i"),
        F.col("d_cy").alias("j"),
        "c",
    )


def origin_totals(od: DataFrame) -> DataFrame:
    """Cars leaving each district per slot; the centre is part of the group, not the output."""
    return od.groupBy(*_SLOT, "o_id", "o_cx", "o_cy").agg(F.sum("count").alias("count")).select(
        *_SLOT, F.col("o_id").alias("id"), "count"
    )


def destination_totals(od: DataFrame) -> DataFrame:
    """Cars arriving in each district per slot."""
    return od.groupBy(*_SLOT, "d_id", "d_cx", "d_cy").agg(F.sum("count").alias("count")).select(
        *_SLOT, F.col("d_id").alias("id"), "count"
    )


def tide_by_district_id(od: DataFrame) -> DataFrame:
    """(day, slot, id, c = leaving - arriving) for ids that have both sides.

    Each OD row counts once for its origin and once for its destination, so one
    aggregate gives both totals.  An id with several centres pairs each centre's
    leaving total with each centre's arriving total.
    """
    side = lambda end, leaving: F.struct(
        F.col(f"{end}_id").alias("id"), F.col(f"{end}_cx").alias("cx"), F.col(f"{end}_cy").alias("cy"), F.lit(leaving).alias("leaving")
    )
    ends = od.select(*_SLOT, "count", F.explode(F.array(side("o", True), side("d", False))).alias("end"))
    totals = ends.filter(F.col("end.id").isNotNull()).groupBy(*_SLOT, "end").agg(F.sum("count").alias("count"))
    total = lambda leaving: F.collect_list(F.when(F.col("end.leaving") == leaving, F.col("count")))
    per_id = totals.groupBy(*_SLOT, F.col("end.id").alias("id")).agg(total(True).alias("left"), total(False).alias("arrived"))
    return per_id.select(*_SLOT, "id", F.explode("left").alias("left"), "arrived").select(
        *_SLOT, "id", "left", F.explode("arrived").alias("arrived")
    ).select(*_SLOT, "id", (F.col("left") - F.col("arrived")).alias("c"))


def district_tide_keys(od: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct (day, slot, polygon key, c) of the tide, one polygon per district row of the id."""
    t = tide_by_district_id(od)
    shapes = districts.select("district_id", "shape_key")
    return t.join(shapes, t["id"] == shapes["district_id"]).select(*_SLOT, "shape_key", "c").distinct()


def with_rings(keyed: DataFrame, districts: DataFrame) -> DataFrame:
    """Replace ``shape_key`` by the polygon it stands for."""
    shapes = districts.select("shape_key", "rings").dropDuplicates(["shape_key"])
    cols = [c for c in keyed.columns if c != "shape_key"]
    out = keyed.join(shapes, "shape_key")
    ordered = []
    for c in cols:
        if c == "c":
            ordered.append("rings")
        ordered.append(c)
    return out.select(*ordered)


def by_shape_rows(keyed: DataFrame, districts: DataFrame, label: str, alias: str) -> DataFrame:
    """One row per (product row, district row with the same polygon), labelled by ``label``."""
    rows = districts.select("shape_key", F.col(label).alias(alias))
    return keyed.join(rows, "shape_key").select(*_SLOT, alias, "c")
