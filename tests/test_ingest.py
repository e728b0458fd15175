"""The ingest jobs write what they promise, and nothing gets lost on the way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tideflow.functions.parsing import strict_timestamp
from tideflow.plans import queries
from tideflow.sources.tables import read_pings, read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job,table", [("load_ping_csv", "")])
def test_typed_pings_are_partitioned_by_day(spark, folder, tmp_out, job, table):
    rows = getattr(queries, job)(spark, folder, f"{tmp_out}/{job}")
    written = spark.read.parquet(f"{tmp_out}/{job}{table}")
    assert written.filter(~F.col("day").eqNullSafe(F.to_date("receive_time"))).count() == 0
    assert same(written.select(*rows.columns), rows)


def test_bad_lines_go_to_quarantine(spark, folder, tmp_out):
    audit = queries.feed_line_audit(spark, folder, f"{tmp_out}/bad")
    bad = spark.read.parquet(f"{tmp_out}/bad")
    assert same(bad.select("source_file", "line_no", "status"), audit.filter("status <> 'ok'").drop("fields"))
    assert audit.count() == read_table(spark, folder, "ping_lines").count()


def test_clean_and_quarantined_pings_are_the_input(spark, folder, tmp_out):
    bad = queries.quarantine_bad_pings(spark, folder, tmp_out)
    clean = spark.read.parquet(f"{tmp_out}/clean")
    assert bad.count() > 0 and same(clean.unionByName(bad.drop("reason")), read_pings(spark, folder))


def test_times_that_end_in_a_line_break_are_unreadable(spark):
    times = ["2015-04-01 10:00:00", "2015-04-01 10:00:00\r", "2015-04-01 10:00:00\n", "2015-04-01 10:00:00.5\n", "2015-04-01 24:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(strict_timestamp(F.col("t")).isNotNull())
    assert [r[0] for r in rows.collect()] == [True, False, False, False, False]
