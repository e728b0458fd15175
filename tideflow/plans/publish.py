"""Published files: every finished product as the JSON documents the map reads and the CSV tables for reports.

Each product has one file per day and half-hour, also where it is empty, and the legend ranges have one per day.
Files read back to exactly the rows of their product.  In JSON every field is present, null or not.  In CSV an
empty field is a null, while text always stands in quotes (doubled inside), so empty text is ``""`` and
names keep quotes, commas and line breaks.  To read the tables with Spark, set the options ``multiLine``, ``escape``
to a quote, and ``nullValue`` to a character that no text holds (as "\\0"); else empty text becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.plans.cityflow import CityFlow
from tideflow.sinks import fs, writers

_KEYS = ["p", "day", "slot"]
WHOLE_DAY = "all"


def csv_line(df: DataFrame, fields: list[str]) -> Column:
    """One line without its end: text in quotes, nulls as empty fields."""
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    quoted = lambda c: F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.concat_ws(",", *[F.coalesce(quoted(c) if kinds[c] == "string" else F.col(c).cast("string"), F.lit("")) for c in fields])


def json_object(*fields: str | Column) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def product_lines(city: CityFlow) -> dict[str, tuple[str, DataFrame]]:
    """For each label the format and the rows (``day``, ``slot``, ``line``) of a half-hourly product."""
    by_slot = lambda rows, line: rows.select("day", "slot", line.alias("line"))
    lines = {
        "stod": ("json", by_slot(city.od_flow, json_object("x", "y", "i", "j", "c"))),
        "sttpn": ("json", by_slot(city.district_tide_by_id, json_object("i", "c"))),
        "staggn": ("json", by_slot(city.district_ping_count_by_id, json_object("i", "c"))),
    }
    for label, size in (("agg1", 0.01), ("agg2", 0.02)):
        cells = city.grid_count(size)
        lines[label] = ("json", by_slot(cells, writers.geometry_feature(writers.grid_rings(cells), c=F.col("c"))))
    tables = {
        "stodp": (city.od_counts_by_id, ["o_id", "d_id", "count"]),
        "stodf": (city.od_net_by_id(), ["o_id", "d_id", "c"]),
        "sttpp": (city.district_tide_by_name(), ["name", "c"]),
        "staggp": (city.district_ping_count_by_name(), ["name", "c"]),
    }
    return lines | {label: ("csv", by_slot(rows, csv_line(rows, fields))) for label, (rows, fields) in tables.items()}


def _documents(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row for each of ``files`` (``p``, ``form``, ``day``, ``slot``), with its number of lines and its text.

    A file holds one product's rows of a half-hour, so its size is bounded by the map.
    """
    own = lines.groupBy(*_KEYS).agg(F.array_sort(F.collect_list("line")).alias("lines"))
    rows = F.coalesce("lines", F.array().cast("array<string>"))
    text = F.when(F.col("form") == "json", F.concat(F.lit("["), F.array_join(rows, ",\n"), F.lit("]"))).otherwise(F.array_join(rows, "\n"))
    return files.join(own, _KEYS, "left").select(F.size(rows).cast("bigint").alias("records"), text.alias("document"), *_KEYS)


def publish(city: CityFlow, out: str) -> DataFrame:
    """Write all files under ``out``/p=/day=/slot=/ and return one row for each: ``p, day, slot, records, document``."""
    spark = city.pings.sparkSession
    city.store_summary()
    lines, forms = None, {}
    for label, (form, rows) in product_lines(city).items():
        forms[label], rows = form, rows.withColumn("p", F.lit(label))
        lines = rows if lines is None else lines.unionByName(rows)
    ranges = city.product_value_range().select("day", F.lit(WHOLE_DAY).alias("slot"), json_object("p", F.col("slot").alias("m"), "n", "x").alias("line"), F.lit("value").alias("p"))
    labels = F.explode(F.array(*[F.struct(F.lit(label).alias("p"), F.lit(form).alias("form")) for label, form in forms.items()]))
    calendar = city.calendar.select("day", "slot", labels.alias("file")).select("file.*", "day", "slot")
    days = city.calendar.select(F.lit("value").alias("p"), F.lit("json").alias("form"), "day", F.lit(WHOLE_DAY).alias("slot")).distinct()

    files = fs.stage(_documents(lines.unionByName(ranges), calendar.unionByName(days)), "published")
    # All rows of a folder are one row, so each folder gets one file.
    files.select(F.col("document").alias("value"), *_KEYS).write.mode("overwrite").partitionBy(*_KEYS).text(out)
    return files.select(*_KEYS, "records", "document")


def publish_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every product of every day of ``folder``'s tables.

    Without ``out`` the files go to a new folder under the session's checkpoint directory.
    """
    return publish(CityFlow.from_folder(spark, folder), out or fs.shared_work_dir(spark, "publish_products"))
