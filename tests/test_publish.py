"""Published files read back to exactly the rows of their products."""

from __future__ import annotations

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from tideflow.plans import publish
from tideflow.plans.cityflow import CityFlow
from tideflow.sources.tables import read_districts, read_pings


def test_files_hold_their_products(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    # Names made up to hold everything that a table's text could trip over.
    odd = F.create_map(*[F.lit(x) for pair in enumerate(["", 'say "hi", you', "two\nlines", "\\", " padded ", "null", "'\r\n\""]) for x in pair])
    named = read_districts(spark, folder).withColumn("name", F.try_element_at(odd, (F.pmod(F.hash("objectid"), F.lit(8))).cast("int")))
    city = CityFlow(read_pings(spark, folder), named)
    out = os.path.join(tmp_out, "files")
    files = publish.publish(city, out).collect()
    assert len(files) == len({(f.p, f.day, f.slot) for f in files}) == city.calendar.count() * 9 + city.calendar.select("day").distinct().count()
    on_disk = [name for _, _, names in os.walk(out) for name in names if name.startswith("part-")]
    assert len(on_disk) == len(files)

    def read(label, kind):
        """Rows of a product's files, read from its folders by day and half-hour."""
        found, count = Counter(), 0
        for f in (f for f in files if f.p == label):
            path = os.path.join(out, f"p={label}", f"day={f.day}", f"slot={f.slot}")
            if kind == "json":
                rows = json.loads("".join(r.value for r in spark.read.option("wholetext", True).text(path).collect()))
                rows = [json.dumps(r, sort_keys=True) for r in rows]
            elif f.records:
                rows = [tuple(r) for r in spark.read.schema(kind).option("multiLine", True).options(escape='"', nullValue="\0").csv(path).collect()]
            else:
                rows = []
            assert len(rows) == f.records
            found.update((f.day, f.slot, r) for r in rows)
            count += len(rows)
            if count > 60:  # each folder is a Spark job of its own
                return found, {(day, slot) for day, slot, _ in found}
        return found, {(day, slot) for day, slot, _ in found}

    for label, rows, kind in (
        ("staggp", city.district_ping_count_by_name(), "name string, c double"),
        ("stodp", city.od_counts_by_id, "o_id int, d_id int, count double"),
    ):
        got, seen = read(label, kind)
        want = Counter((r.day, r.slot, tuple(r)[2:]) for r in rows.collect())
        assert got and got == Counter({k: n for k, n in want.items() if k[:2] in seen})
    for label, rows, fields in (("staggn", city.district_ping_count_by_id, ["i", "c"]), ("sttpn", city.district_tide_by_id, ["i", "c"])):
        got, seen = read(label, "json")
        want = Counter((r.day, r.slot, json.dumps({f: r[f] for f in fields}, sort_keys=True)) for r in rows.collect())
        assert got and got == Counter({k: n for k, n in want.items() if k[:2] in seen})
    ranges = [json.loads(f.document) for f in files if f.p == "value"]
    assert sum(map(len, ranges)) == city.product_value_range().count()
    assert all(set(r) == {"p", "m", "n", "x"} for day in ranges for r in day)
    cells = [c for f in files if f.p == "agg1" for c in json.loads(f.document)]
    assert len(cells) == city.grid_count(0.01).count() and all(len(c["geometry"]["rings"][0]) == 5 for c in cells)
