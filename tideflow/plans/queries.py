"""Named jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``.  Every job reads whole
tables and builds one lazy plan; nothing is collected to the driver except the
few summary numbers the spatial index and the iterative graph jobs need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators import graph, quality, rollups, slots, spatial, trips
from tideflow.plans.cityflow import CityFlow
from tideflow.sinks import fs
from tideflow.sources import districts as district_src
from tideflow.sources import feed
from tideflow.sources.tables import PING_COLUMNS, read_districts, read_pings, read_table


def _city(spark: SparkSession, folder: str, **kwargs) -> CityFlow:
    return CityFlow.from_folder(spark, folder, **kwargs)


# -- ingest ---------------------------------------------------------------------


def _write_ping_table(rows: DataFrame, out: str | None, name: str) -> DataFrame:
    """Write typed pings partitioned by the day they were received, and read them back."""
    spark, out = rows.sparkSession, out or fs.shared_work_dir(rows.sparkSession, name)
    table = rows.withColumn("day", F.to_date("receive_time"))
    table.write.mode("overwrite").partitionBy("day").parquet(out)
    return spark.read.schema(table.schema).parquet(out).select(*rows.columns)


def load_ping_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed pings of the comma-separated files, written as a table by day."""
    return _write_ping_table(feed.load_ping_csv(read_table(spark, folder, "ping_csv_lines")), out, "ping_table")


def feed_line_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Status of every raw line; lines that aren't ok are also written, with their status, to a quarantine folder."""
    lines = read_table(spark, folder, "ping_lines")
    n, status = feed.feed_line_status(F.col("line"))
    bad = lines.withColumn("status", status).filter("status <> 'ok'")
    bad.write.mode("overwrite").parquet(out or fs.shared_work_dir(spark, "feed_quarantine"))
    return feed.feed_line_audit(lines)


def load_districts(spark: SparkSession, folder: str) -> DataFrame:
    return district_src.load_districts(read_districts(spark, folder))


def round_district_coords(spark: SparkSession, folder: str) -> DataFrame:
    return district_src.round_coords(read_districts(spark, folder))


# -- quality --------------------------------------------------------------------


def ping_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ping_quality_report(read_pings(spark, folder))


def quarantine_bad_pings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write usable pings to ``out``/clean and the others with their reason to ``out``/quarantine; return the latter."""
    pings, out = read_pings(spark, folder), out or fs.shared_work_dir(spark, "checked_pings")
    quality.usable(pings).write.mode("overwrite").parquet(f"{out}/clean")
    bad = quality.quarantined(pings).select(*PING_COLUMNS, "reason")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(bad.schema).parquet(f"{out}/quarantine")


def dedup_pings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedup_pings(read_pings(spark, folder))


def late_ping_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_ping_report(read_pings(spark, folder))


def car_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.car_daily_activity(read_pings(spark, folder))


def district_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.district_validation(read_districts(spark, folder))


def duplicate_district_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_district_ids(read_districts(spark, folder))


def shared_shape_districts(spark: SparkSession, folder: str) -> DataFrame:
    prepared = district_src.prepared(read_districts(spark, folder))
    return quality.shared_shape_districts(prepared)


def district_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    city = _city(spark, folder)
    return quality.district_overlap_pairs(spatial.with_districts(city.pings.select("longitude", "latitude"), city.index, "inside"))


# -- slots and tagging ------------------------------------------------------------


def slot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return slots.slot_calendar(read_pings(spark, folder))


def slot_pings(spark: SparkSession, folder: str) -> DataFrame:
    return slots.slot_pings(read_pings(spark, folder), "open")


def slot_pings_half_open(spark: SparkSession, folder: str) -> DataFrame:
    return slots.slot_pings(read_pings(spark, folder), "half_open")


def slot_ping_sample(spark: SparkSession, folder: str) -> DataFrame:
    return slots.slot_pings(slots.sample_pings(read_pings(spark, folder)), "open")


def tag_pings(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).tag_pings()


def untagged_ping_share(spark: SparkSession, folder: str) -> DataFrame:
    city = _city(spark, folder)
    return quality.untagged_share(city.calendar, city.located)


def car_slot_presence(spark: SparkSession, folder: str) -> DataFrame:
    return quality.car_slot_presence(_city(spark, folder).located)


def distinct_cars_per_district(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_cars_per_district(_city(spark, folder).tagged)


def approx_distinct_cars_per_district(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.approx_distinct_cars(_city(spark, folder).tagged)


# -- flows ------------------------------------------------------------------------


def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).first_seen()


def last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).last_seen()


def od_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).od_counts


def od_counts_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).od_counts_by_id


def od_net(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).od_net


def od_net_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).od_net_by_id()


def od_flow(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).od_flow


def origin_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).origin_totals


def destination_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).destination_totals


def district_tide(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).district_tide()


def district_tide_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).district_tide_by_id


def district_tide_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).district_tide_by_name()


# -- counts -----------------------------------------------------------------------


def district_ping_count(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).district_ping_count()


def district_ping_count_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).district_ping_count_by_id


def district_ping_count_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).district_ping_count_by_name()


def grid_count_001(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).grid_count(0.01)


def grid_count_002(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).grid_count(0.02)


def slot_tagged_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _city(spark, folder).slot_tagged_counts


def product_value_range(spark: SparkSession, folder: str) -> DataFrame:
    # Five products read four groupings of the summary: compute it once.
    return _city(spark, folder).store_summary().product_value_range()


def approx_district_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.approx_count_quantiles(_city(spark, folder).district_ping_count_by_id)


# -- day-level rollups ------------------------------------------------------------


def daily_od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_od_matrix(_city(spark, folder).od_counts_by_id)


def daily_district_ping_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_district_ping_totals(_city(spark, folder).district_ping_count_by_id)


def daily_district_tide_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_district_tide_by_id(_city(spark, folder).district_tide_by_id)


def slot_profile_across_days(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.slot_profile_across_days(_city(spark, folder).slot_tagged_counts)


def top_tide_districts(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.top_tide_districts(_city(spark, folder).district_tide_by_id)


def busiest_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.busiest_grid_cells(_city(spark, folder).grid_count(0.01))


def district_flow_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.district_flow_components(rollups.daily_od_matrix(_city(spark, folder).od_counts_by_id))


def district_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.district_flow_rank(rollups.daily_od_matrix(_city(spark, folder).od_counts_by_id))


# -- trips ------------------------------------------------------------------------


def occupied_od_counts(spark: SparkSession, folder: str) -> DataFrame:
    """OD taxi counts per slot by district id, from the pings sent with a passenger aboard."""
    occupied = CityFlow(trips.occupied(read_pings(spark, folder)), read_districts(spark, folder))
    return occupied.od_counts_by_id


def district_dwell_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return trips.district_dwell(_city(spark, folder).located)


def hub_share_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    city = _city(spark, folder)
    # The day's hubs and the shares both read the counts: compute them once.
    return trips.hub_share(fs.stage(city.od_counts_by_id, "od_counts"), city.calendar)


def od_trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    return trips.od_durations(_city(spark, folder).endpoints)


# -- tracks -----------------------------------------------------------------------
