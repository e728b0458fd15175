"""Streaming products: several micro-batches, restarts and replays equal the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideflow.operators import quality
from tideflow.plans import queries
from tideflow.plans.cityflow import CityFlow
from tideflow.sources.tables import PING_SCHEMA, read_districts, read_pings, read_table
from tideflow.streaming import jobs


def _split_into_files(df, folder, parts, order_col):
    """Write the table as ``parts`` files, in order, to stream them one per batch."""
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        ranked.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{k}"))
    return [os.path.join(folder, f"part{k}") for k in range(1, parts + 1)]


def _stage(spark, src_parts, dest, upto):
    """Copy the first ``upto`` parts into the streamed folder (files appear over time)."""
    for k, part in enumerate(src_parts[:upto], start=1):
        target = os.path.join(dest, f"p{k}.parquet")
        if os.path.exists(target):
            continue
        files = [f for f in os.listdir(part) if f.endswith(".parquet")]
        os.link(os.path.join(part, files[0]), target)


def _same(a, b):
    assert a.schema.simpleString() == b.schema.simpleString(), (a.schema.simpleString(), b.schema.simpleString())
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_with_restart_equal_batch(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    pings = read_pings(spark, folder)
    districts = read_districts(spark, folder)
    parts = _split_into_files(pings, os.path.join(tmp_out, "parts"), 3, "receive_time")
    src = os.path.join(tmp_out, "incoming")
    os.makedirs(src)
    out = {name: os.path.join(tmp_out, name) for name in ("slots", "ids", "grid", "flow", "clean", "quar")}
    ck = {name: os.path.join(tmp_out, "_ck_" + name) for name in out}

    def stream():
        return jobs.file_stream(spark, src, PING_SCHEMA, max_files_per_trigger=1)

    def run_all():
        jobs.slot_counts_stream(stream(), districts, out["slots"], ck["slots"])
        jobs.district_counts_stream(stream(), districts, out["ids"], ck["ids"])
        jobs.grid_counts_stream(stream(), districts, out["grid"], ck["grid"], 0.01)
        jobs.od_flow_stream(stream(), districts, out["flow"], ck["flow"])
        jobs.quarantine_stream(stream(), out["clean"], out["quar"], ck["clean"])

    _stage(spark, parts, src, 2)
    run_all()  # first two files, then stop
    _stage(spark, parts, src, 3)
    run_all()  # restart from the checkpoints: only the third file is new
    run_all()  # nothing new: a no-op

    city = CityFlow(pings, districts)
    slots_cols = ["day", "slot", "c"]
    assert _same(jobs.read_result(spark, out["slots"], jobs.SLOT_COUNTS_SCHEMA, slots_cols), city.slot_tagged_counts.filter("c > 0"))
    ids_cols = ["day", "slot", "i", "c"]
    assert _same(jobs.read_result(spark, out["ids"], jobs.DISTRICT_COUNTS_SCHEMA, ids_cols), city.district_ping_count_by_id)
    grid_cols = ["day", "slot", "xmin", "ymin", "xmax", "ymax", "c"]
    assert _same(jobs.read_result(spark, out["grid"], jobs.GRID_COUNTS_SCHEMA, grid_cols), city.grid_count(0.01))
    assert _same(jobs.read_flow_table(spark, out["flow"]), city.od_flow)
    quarantined = queries.quarantine_bad_pings(spark, folder)
    assert _same(spark.read.parquet(out["quar"]).drop("batch_id"), quarantined)
    clean = spark.read.parquet(out["clean"]).drop("batch_id")
    assert clean.schema.simpleString() == pings.schema.simpleString()
    assert clean.count() + quarantined.count() == pings.count()


def test_a_stream_without_bad_pings_returns_no_rows(spark, data_dir, tmp_out):
    good = quality.usable(read_pings(spark, os.path.join(data_dir, "sf0.001")))
    good.write.parquet(os.path.join(tmp_out, "gps_pings.parquet"))
    assert jobs.stream_ping_quarantine(spark, tmp_out).count() == 0


def test_the_number_of_batches_follows_the_size_of_files_not_their_number(spark, data_dir, tmp_out, monkeypatch):
    path = os.path.join(tmp_out, "gps_pings.parquet")
    read_pings(spark, os.path.join(data_dir, "sf0.001")).repartition(9).write.parquet(path)

    def batches(name):
        taken = []
        stream = jobs._ping_source(spark, tmp_out)
        jobs._run(stream.writeStream.foreachBatch(lambda batch, _: taken.append(batch.count())), os.path.join(tmp_out, name))
        return taken

    assert len(batches("_all")) == 1
    largest = max(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet"))
    monkeypatch.setattr(jobs, "BATCH_BYTES", 3 * largest)
    assert 3 <= len(batches("_some")) <= 5


def test_a_replayed_batch_leaves_the_flows_as_they_were(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    out, ck = os.path.join(tmp_out, "flow"), os.path.join(tmp_out, "_ck")
    run = lambda: jobs.od_flow_stream(jobs._ping_source(spark, folder), read_districts(spark, folder), out, ck)
    run()
    for name in os.listdir(os.path.join(ck, "commits")):
        os.remove(os.path.join(ck, "commits", name))
    run()
    assert _same(jobs.read_flow_table(spark, out), CityFlow.from_folder(spark, folder).od_flow)
