"""Data-quality operators for the ping table and the district map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideflow.functions import times
from tideflow.operators import spatial
from tideflow.functions.parsing import strict_timestamp, strip_ws
from tideflow.sources.districts import district_id
from tideflow.sources.tables import PING_COLUMNS

# Checks of a usable ping, in the order they are applied; the first failing one is the reason.
QUARANTINE_REASONS = ("null_car", "null_time", "null_position", "zero_position", "out_of_range")
LATE_AFTER_SECONDS = 5 * 60


def quarantine_reason():
    """First failing check of a ping row, NULL for a usable row."""
    lon, lat = F.col("longitude"), F.col("latitude")
    return (
        F.when(F.col("car_id").isNull(), F.lit("null_car"))
        .when(F.col("receive_time").isNull(), F.lit("null_time"))
        .when(lon.isNull() | lat.isNull(), F.lit("null_position"))
        .when((lon == 0) & (lat == 0), F.lit("zero_position"))
        .when(~lon.between(-180, 180) | ~lat.between(-90, 90), F.lit("out_of_range"))
    )


def with_quarantine_reason(pings: DataFrame) -> DataFrame:
    return pings.withColumn("reason", quarantine_reason())


def quarantined(pings: DataFrame) -> DataFrame:
    """Rows failing a check, with all 13 columns and the reason."""
    return with_quarantine_reason(pings).filter(F.col("reason").isNotNull())


def usable(pings: DataFrame) -> DataFrame:
    """Rows passing every check, unchanged."""
    return with_quarantine_reason(pings).filter(F.col("reason").isNull()).drop("reason")


def dedup_pings(pings: DataFrame) -> DataFrame:
    """Distinct rows over all 13 columns (NULLs equal to NULLs)."""
    return pings.select(*PING_COLUMNS).distinct()


def ping_quality_report(pings: DataFrame) -> DataFrame:
    """Daily counts of rows, NULL cars and positions, zero positions, repeats, slot-bound pings, cars.

    The table is reduced to distinct rows with their multiplicity first; every
    per-row flag is a function of the row, so all counts follow from that one
    aggregate (repeats = rows - distinct rows).
    """
    ts = F.col("receive_time")
    distinct_rows = pings.groupBy(*PING_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    k = F.col("k")
    lon, lat = F.col("longitude"), F.col("latitude")

    def weighted(cond):
        return F.sum(F.when(cond, k).otherwise(0))

    return (
        distinct_rows.withColumn("day", times.day_of(ts))
        .groupBy("day")
        .agg(
            F.sum(k).alias("rows"),
            weighted(F.col("car_id").isNull()).alias("null_car"),
            weighted(lon.isNull() | lat.isNull()).alias("null_position"),
            weighted((lon == 0) & (lat == 0)).alias("zero_position"),
            (F.sum(k) - F.count(F.lit(1))).alias("repeated"),
            weighted(F.coalesce(times.on_slot_bound(ts), F.lit(False))).alias("on_bound"),
            F.countDistinct("car_id").alias("cars"),
        )
        .select(
            "day",
            *[F.col(c).cast("long").alias(c) for c in ["rows", "null_car", "null_position", "zero_position", "repeated", "on_bound", "cars"]],
        )
    )


def gps_instant():
    """Device clock read strictly as 'yyyy-MM-dd HH:mm:ss'; NULL when unreadable."""
    return strict_timestamp(F.col("gps_time"), allow_fraction=False)


def late_ping_report(pings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per day: rows, unreadable device clocks, late rows, late rows from an earlier date, max delay."""
    ts = F.col("receive_time")
    gps = gps_instant()
    delay = times.epoch_second(ts) - times.epoch_second(gps)
    rows = pings.filter(ts.isNotNull()).select(
        times.day_of(ts).alias("day"),
        gps.isNull().alias("unreadable"),
        delay.alias("delay"),
        (gps.isNotNull() & (ts > gps + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(late_after_seconds)))).alias("late"),
        (F.to_date(gps) < times.day_of(ts)).alias("earlier_day"),
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("unreadable"), 1)).alias("unreadable"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.count(F.when(F.col("late") & F.col("earlier_day"), 1)).alias("other_day"),
        F.max("delay").alias("max_delay_s"),
    )


def car_daily_activity(pings: DataFrame) -> DataFrame:
    """Per taxi and day: pings, distinct seconds, active half-hours and share of the day's rows.

    Reduced to one row per (day, car, second, half-hour) before counting, so a
    runaway device's rows collapse in the map-side aggregate.
    """
    ts = F.col("receive_time")
    base = pings.filter(F.col("car_id").isNotNull() & ts.isNotNull()).select(
        times.day_of(ts).alias("day"),
        "car_id",
        times.epoch_second(ts).alias("sec"),
        (F.hour(ts) * 2 + (F.minute(ts) >= 30).cast("int")).alias("half"),
    )
    per_second = base.groupBy("day", "car_id", "sec", "half").agg(F.count(F.lit(1)).alias("n"))
    per_car = per_second.groupBy("day", "car_id").agg(
        F.sum("n").alias("pings"),
        F.count(F.lit(1)).alias("distinct_seconds"),
        F.countDistinct("half").cast("int").alias("active_slots"),
    )
    # Day totals are joined back instead of windowing a whole day in one task;
    # at one row per day, adaptive execution broadcasts them on their measured size.
    day_total = per_car.groupBy("day").agg(F.sum("pings").alias("day_pings"))
    return per_car.join(day_total, "day").select(
        "day",
        "car_id",
        F.col("pings").cast("long").alias("pings"),
        F.col("distinct_seconds").cast("long").alias("distinct_seconds"),
        "active_slots",
        (F.col("pings") / F.col("day_pings")).alias("share_of_day"),
    )


def car_slot_presence(located: DataFrame) -> DataFrame:
    """Per taxi and slot: pings, first and last whole second, distinct districts touched.

    ``located`` holds slotted pings with the array ``inside`` of their districts (``spatial.with_districts``).
    The sets of districts seen are bounded by the map.
    """
    sec = times.epoch_second(F.col("receive_time"))
    touched = F.array_distinct(F.flatten(F.collect_set(spatial.known_ids("inside"))))
    return (
        located.filter(F.col("car_id").isNotNull())
        .groupBy("day", "slot", "car_id")
        .agg(F.count(F.lit(1)).alias("pings"), F.min(sec).alias("first_sec"), F.max(sec).alias("last_sec"), F.size(touched).alias("districts"))
    )


def distinct_cars_per_district(tagged: DataFrame) -> DataFrame:
    """Distinct taxis and pings per (day, slot, district id)."""
    keys = ["day", "slot", "district_id"]
    per_car = (
        tagged.filter(F.col("car_id").isNotNull() & F.col("district_id").isNotNull())
        .groupBy(*keys, "car_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_car.groupBy(*keys).agg(F.count(F.lit(1)).alias("cars"), F.sum("n").alias("pings"))


def untagged_share(calendar: DataFrame, located: DataFrame) -> DataFrame:
    """Per calendar slot: slotted pings, pings in no district, and their share.

    ``located`` holds slotted pings with the array ``inside`` of their districts (``spatial.with_districts``),
    so pings are counted where they are read and only sums are shuffled.
    """
    per_slot = located.groupBy("day", "slot").agg(
        F.count(F.lit(1)).alias("pings"), F.count(F.when(F.size("inside") == 0, 1)).alias("untagged")
    )
    out = calendar.select("day", "slot").join(per_slot, ["day", "slot"], "left")
    pings, untagged = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("pings", "untagged"))
    return out.select(
        "day", "slot", pings.alias("pings"), untagged.alias("untagged"), F.when(pings > 0, untagged / pings).alias("share")
    )


# -- district map checks --------------------------------------------------------


def district_validation(districts: DataFrame) -> DataFrame:
    """One row per district row and problem it has."""
    oid = F.col("objectid")
    trimmed = strip_ws(oid)
    same_id = Window.partitionBy(trimmed)
    ring_ok = F.expr("exists(rings, r -> size(r) > 0 AND NOT (r[0] <=> r[size(r) - 1]))")
    short = F.expr("exists(rings, r -> size(r) < 4)")
    counted = districts.withColumn("_same_id", F.count(F.lit(1)).over(same_id))
    problems = F.array(
        F.when(~F.coalesce(trimmed.rlike(r"^[+-]?[0-9]+$"), F.lit(False)), F.lit("bad_id")),
        F.when(trimmed != oid, F.lit("padded_id")),
        F.when(F.col("_same_id") > 1, F.lit("dup_id")),
        F.when(F.col("cx").isNull() | F.col("cy").isNull(), F.lit("null_centre")),
        F.when(F.col("name").isNull(), F.lit("null_name")),
        F.when(F.coalesce(ring_ok, F.lit(False)), F.lit("open_ring")),
        F.when(F.coalesce(short, F.lit(False)), F.lit("short_ring")),
    )
    return counted.select(
        "objectid", "name", "cx", "cy", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")
    )


def duplicate_district_ids(districts: DataFrame) -> DataFrame:
    """District rows whose numeric id occurs on two or more rows, with the copy count."""
    did = district_id(F.col("objectid"))
    rows = districts.select(did.alias("district_id"), "objectid", "name", "cx", "cy").filter(F.col("district_id").isNotNull())
    copies = F.count(F.lit(1)).over(Window.partitionBy("district_id"))
    return rows.withColumn("copies", copies.cast("int")).filter(F.col("copies") >= 2)


def shared_shape_districts(prepared: DataFrame) -> DataFrame:
    """District rows whose (rounded) polygon is identical to another row's."""
    same = Window.partitionBy("shape_key")
    return (
        prepared.select(
            "objectid",
            "name",
            F.count(F.lit(1)).over(same).cast("int").alias("group_size"),
            F.min("objectid").over(same).alias("first_objectid"),
        )
        .filter(F.col("group_size") >= 2)
    )


def district_overlap_pairs(located: DataFrame) -> DataFrame:
    """Pairs of district rows that both contain the same ping rows.

    ``located`` holds pings with the array ``inside`` of their districts (``spatial.with_districts``).  Pings are counted for each
    combination of two or more districts, and only these few combinations are paired.
    A pair is reported per pair of district *rows*, ordered by objectid.
    """
    rows = F.array_sort(F.transform("inside", lambda d: F.struct(d["objectid"].alias("objectid"), d["drow"].alias("drow"))))
    per_position = located.filter(F.size("inside") >= 2).groupBy(rows.alias("rows")).agg(F.count(F.lit(1)).alias("n"))
    pairs = per_position.select(
        "n",
        F.explode(
            F.expr(
                """flatten(transform(sequence(0, size(rows) - 1), a ->
                   transform(filter(sequence(0, size(rows) - 1), b -> b > a), b ->
                     named_struct('a', rows[a].objectid, 'b', rows[b].objectid,
                                  'ra', rows[a].drow, 'rb', rows[b].drow))))"""
            )
        ).alias("pair"),
    )
    return (
        pairs.groupBy("pair.ra", "pair.rb", "pair.a", "pair.b")
        .agg(F.sum("n").cast("long").alias("shared"))
        .select(F.col("a").alias("objectid_a"), F.col("b").alias("objectid_b"), "shared")
    )
