"""Every named query against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

import compare
from tideflow.plans import oracle_sql, queries

# The small copy with nulls, repeated rows and repeated keys.
ODD_CHECKED = [
    "tag_pings", "od_counts", "od_flow", "district_tide_by_id", "district_ping_count",
    "product_value_range", "load_ping_csv", "feed_line_audit", "ping_quality_report",
    "district_validation", "district_overlap_pairs", "untagged_ping_share",
    "occupied_od_counts", "district_dwell_minutes", "hub_share_by_slot", "od_trip_durations",
]


def _check(spark, folder, name):
    df = getattr(queries, name)(spark, folder)
    sql = getattr(oracle_sql, name.upper() + "_SQL")
    missing, extra, some_missing, some_extra = compare.diff(df, folder, sql)
    assert (missing, extra) == (0, 0), (some_missing, some_extra)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_sql_odd_rows(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "odd"), name)
