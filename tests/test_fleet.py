"""Live positions don't depend on order, batches, repeats or restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tideflow.plans.cityflow import CityFlow
from tideflow.sources.tables import PING_SCHEMA, read_districts, read_pings
from tideflow.streaming import jobs


def latest(spark, folder):
    """Each taxi's latest row, picked from all its rows in order."""
    index = CityFlow.from_folder(spark, folder).index
    best = {}
    for p in read_pings(spark, folder).collect():
        if None in (p.car_id, p.receive_time, p.longitude, p.latitude) or (p.longitude, p.latitude) == (0, 0) or abs(p.longitude) > 180 or abs(p.latitude) > 90:
            continue
        last = lambda x: (x is None, x or 0)
        rank = (-p.receive_time.timestamp(), p.longitude, p.latitude, last(p.is_empty), last(p.speed))
        if p.car_id not in best or rank < best[p.car_id][0]:
            best[p.car_id] = (rank, (p.car_id, p.receive_time, p.longitude, p.latitude, p.is_empty, p.speed))
    return {row for _, row in best.values()}, index


def test_any_order_and_batch_size_gives_the_same_table(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "odd")
    want, _ = latest(spark, folder)
    pings, source, out = read_pings(spark, folder), os.path.join(tmp_out, "source"), os.path.join(tmp_out, "out")
    pings.union(pings.limit(3000)).withColumn("o", F.rand(3)).orderBy("o").drop("o").repartition(6).write.parquet(source)
    run = lambda: jobs.fleet_positions_stream(
        jobs.file_stream(spark, source, PING_SCHEMA, max_files_per_trigger=2), read_districts(spark, folder), out, os.path.join(tmp_out, "ck")
    )
    run()
    table = lambda: jobs.read_result(spark, out, jobs.FLEET_SCHEMA, jobs.FLEET_COLUMNS)
    assert {tuple(r)[:6] for r in table().collect()} == want and table().count() == len(want)
    # A restart reads only what is new: an earlier row changes nothing, a later one moves its taxi.
    car = next(iter(want))[0]
    moved = pings.where(F.col("car_id") == car).limit(1).withColumns({"receive_time": F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"), "longitude": F.lit(1.0), "latitude": F.lit(2.0)})
    moved.union(pings.limit(50)).write.mode("append").parquet(source)
    run()
    after = {tuple(r) for r in table().collect()}
    assert {r[:6] for r in after if r[0] != car} == {r for r in want if r[0] != car}
    assert [r[2:4] + r[6:] for r in after if r[0] == car] == [(1.0, 2.0, None)]
