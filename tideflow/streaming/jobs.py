"""Streaming versions of the half-hour products.

Pings arrive as a file stream.  Each job keeps the running aggregate in
Spark's state store (exactly-once through the query checkpoint) with output
mode ``update``, so every micro-batch emits the new absolute values of the
keys it changed; ``foreachBatch`` upserts those into a parquet result table
partitioned by day.  No watermark is set: late pings (hours, even days
late) must still count, so state is kept for every key seen.  The state is
per (day, slot, district or cell), bounded by the map and the calendar.  The
origin-destination stream needs rows per taxi; as earliest and latest times can be
merged twice without harm, it keeps them in a table instead of the state store.

A stream plans its batches without adaptive execution.  So each batch is written
once, and the session that started the stream merges it into the result table.

The district index (cells with polygon edges) is static and joined to the
stream by broadcast, exactly as in the batch products.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tideflow.functions import geo, times
from tideflow.operators import flows, quality, slots, spatial
from tideflow.sinks import fs, writers
from tideflow.sources import districts as district_src
from tideflow.sources import feed
from tideflow.sources.tables import LINE_SCHEMA, PING_COLUMNS, PING_SCHEMA, read_districts, table_path
from tideflow.streaming import sinks

_SLOT = ["day", "slot"]

#: Waiting files are taken in batches of about this size, so the number of batches doesn't depend on the number of files.
BATCH_BYTES = 256 * 1024 * 1024

# Tables of counts are partitioned by day: a day's counts are few, and a batch then writes few files.
# Flows are partitioned by (day, slot); they are always read with their declared
# schema, since partition discovery would read slot '005' as the number 5.
_DAY = ["day"]
SLOT_COUNTS_SCHEMA = "slot string, c double, day date"
DISTRICT_COUNTS_SCHEMA = "slot string, i string, c double, day date"
GRID_COUNTS_SCHEMA = "slot string, xmin double, ymin double, xmax double, ymax double, c double, day date"
FLOW_SCHEMA = "x double, y double, i double, j double, c double, _marker boolean, day date, slot string"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet file stream over a folder, or over a single file, in batches of so many files or of ``BATCH_BYTES``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if fs.exists(spark, path) and not _is_dir(spark, path):
        # A one-file source: a glob that matches exactly that file.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def _run(query_builder, checkpoint: str, once: bool = True):
    """Start a streaming query; with ``once`` process everything available and stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _static_districts(districts: DataFrame) -> DataFrame:
    """Prepared districts, the static side of every stream-static join."""
    return district_src.prepared(districts)


def _tagged_stream(pings: DataFrame, districts: DataFrame) -> DataFrame:
    index = spatial.build_index(_static_districts(districts))
    return spatial.tag(slots.slot_pings(pings, "open"), index)


# -- per-slot counts -----------------------------------------------------------------


def slot_counts_stream(pings: DataFrame, districts: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Tagged pings per (day, slot), upserted into ``out``."""
    counts = _tagged_stream(pings, districts).groupBy(*_SLOT).agg(F.count(F.lit(1)).cast("double").alias("c"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_partitions(batch, out, _SLOT, _DAY, spark=pings.sparkSession)

    return _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, once)


def district_counts_stream(pings: DataFrame, districts: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Pings per (day, slot, objectid), upserted into ``out``.

    State is kept per district id; each batch turns the changed ids' absolute
    counts into per-objectid rows (an id on k rows of the map pairs with each).
    """
    prepared = _static_districts(districts)
    per_id = (
        _tagged_stream(pings, districts)
        .filter(F.col("district_id").isNotNull())
        .groupBy(*_SLOT, "district_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = prepared.filter(F.col("district_id").isNotNull()).select("district_id", "objectid")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        by_id = (
            batch.join(rows, "district_id")
            .groupBy(*_SLOT, "district_id", F.col("objectid").alias("i"))
            .agg(F.sum("n").cast("double").alias("c"))
            .select(*_SLOT, "i", "c")
        )
        sinks.upsert_partitions(by_id, out, [*_SLOT, "i"], _DAY, spark=pings.sparkSession)

    return _run(per_id.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, once)


def grid_counts_stream(pings: DataFrame, districts: DataFrame, out: str, checkpoint: str, size: float = 0.01, once: bool = True):
    """Tagged pings per (day, slot, grid cell), upserted into ``out``."""
    counted = (
        _tagged_stream(pings, districts)
        .select(*_SLOT, geo.cell_index(F.col("longitude"), size).alias("gx"), geo.cell_index(F.col("latitude"), size).alias("gy"))
        .groupBy(*_SLOT, "gx", "gy")
        .agg(F.count(F.lit(1)).cast("double").alias("c"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cells = batch.select(
            *_SLOT,
            (F.col("gx") * F.lit(size)).alias("xmin"),
            (F.col("gy") * F.lit(size)).alias("ymin"),
            ((F.col("gx") + 1) * F.lit(size)).alias("xmax"),
            ((F.col("gy") + 1) * F.lit(size)).alias("ymax"),
            "c",
        )
        sinks.upsert_partitions(cells, out, [*_SLOT, "xmin", "ymin"], _DAY, spark=pings.sparkSession)

    return _run(counted.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, once)


# -- origin-destination flows --------------------------------------------------------


def od_flow_stream(pings: DataFrame, districts: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Positive net OD flows per slot, revised as pings arrive.

    State: earliest and latest second per (day, slot, car, district, centre), in
    the endpoint table ``out`` + ``_endpoints``.  Each batch merges its own into
    the slots it touches, recomputes their flows and replaces their partitions of
    the flow table.  Merging a batch again changes nothing, so a replay is harmless.
    """
    spark = pings.sparkSession
    endpoints_path = out.rstrip("/") + "_endpoints"
    keys = [*_SLOT, "car_id", "district_id", "cx", "cy"]
    second = times.epoch_second(F.col("receive_time"))
    tagged = _tagged_stream(pings, districts).filter(F.col("car_id").isNotNull())
    seen = tagged.select(*keys, second.alias("first_sec"), second.alias("last_sec"))
    extremes = lambda rows: rows.groupBy(*keys).agg(F.min("first_sec").alias("first_sec"), F.max("last_sec").alias("last_sec"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch, stage = fs.stage_at(extremes(batch), "endpoint_batch", reader=spark)
        touched = batch.select(*_SLOT).distinct().collect()
        if touched:
            stored = sinks.in_partitions(sinks.read_table(spark, endpoints_path, batch.schema), touched)
            merged, merged_stage = fs.stage_at(extremes(stored.unionByName(batch)).hint("rebalance", *_SLOT), "endpoints")
            sinks.overwrite_partitions(merged, endpoints_path)
            flow = flows.od_flow(flows.od_net(flows.od_counts(_pairs_from_extremes(merged))))
            sinks.replace_partitions(flow.select(*_SLOT, "x", "y", "i", "j", "c"), merged.select(*_SLOT).distinct(), out)
            fs.remove(spark, merged_stage)
        fs.remove(spark, stage)

    return _run(seen.writeStream.foreachBatch(merge), checkpoint, once)


def _pairs_from_extremes(extremes: DataFrame) -> DataFrame:
    """OD pairs from stored (day, slot, car, district, centre, first_sec, last_sec) rows."""
    return flows.pairs_from_endpoints(flows.per_car_endpoints(extremes))


def read_flow_table(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_table(spark, path, FLOW_SCHEMA).filter(~F.col("_marker")).select(*_SLOT, "x", "y", "i", "j", "c")


def read_result(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    """A result table with its declared schema."""
    return sinks.read_table(spark, path, schema).select(*columns)


# -- live positions ------------------------------------------------------------------

FLEET_COLUMNS = ["car_id", "receive_time", "longitude", "latitude", "is_empty", "speed", "district_id"]
FLEET_SCHEMA = "car_id double, receive_time timestamp_ntz, longitude double, latitude double, is_empty double, speed double, district_id int, part int"
#: Parts of the table of positions; a batch rewrites only the parts of its taxis.
FLEET_PARTS = 64


def fleet_positions_stream(pings: DataFrame, districts: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Each taxi's latest usable ping by the time it was received, with its district, upserted into ``out``.

    The state is one row a taxi.  Of pings received at the same moment the one with the smallest position, state and speed counts
    (NULLs last), so neither the order nor the size of batches matters.
    """
    index = spatial.build_index(_static_districts(districts))
    age = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("receive_time"))
    nulls_last = [c for name in ("is_empty", "speed") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    latest = F.min(F.struct(age.alias("age"), "longitude", "latitude", *nulls_last, "receive_time"))
    state = quality.usable(pings).groupBy("car_id").agg(latest.alias("p"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = pings.sparkSession
        batch, stage = fs.stage_at(batch.select("car_id", "p.*"), "fleet_batch", reader=spark)
        located = spatial.with_districts(batch, index, "inside").withColumn("district_id", spatial.smallest_id("inside"))
        part = F.pmod(F.xxhash64("car_id"), F.lit(FLEET_PARTS)).cast("int")
        sinks.upsert_partitions(located.select(*FLEET_COLUMNS, part.alias("part")), out, ["car_id"], ["part"])
        fs.remove(spark, stage)

    return _run(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, once)


# -- row routing -------------------------------------------------------------------------


def quarantine_stream(pings: DataFrame, clean_out: str, quarantine_out: str, checkpoint: str, once: bool = True):
    """Route every arriving ping to the clean table or to quarantine with its reason."""
    checked = quality.with_quarantine_reason(pings)

    def route(batch: DataFrame, batch_id: int) -> None:
        # Two filters on the source files are cheaper than a stored copy of the batch.
        sinks.append_batch(batch.filter(F.col("reason").isNull()).drop("reason"), clean_out, batch_id)
        sinks.append_batch(batch.filter(F.col("reason").isNotNull()), quarantine_out, batch_id)

    return _run(checked.writeStream.foreachBatch(route), checkpoint, once)


def feed_cleaning_stream(lines: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Clean raw feed lines as they arrive: text files by batch and source file, and a table with line numbers.

    The text goes to ``out``/text, the table to ``out``/lines.  A replayed batch
    replaces its own files only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        writers.write_text_lines(batch, f"{out}/text/batch_id={batch_id}")
        sinks.append_batch(batch, f"{out}/lines", batch_id)

    return _run(feed.clean_feed_lines(lines).writeStream.foreachBatch(write), checkpoint, once)


# -- named jobs over a table folder ------------------------------------------------------


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fs.shared_work_dir(spark, name)
    return os.path.join(root, "result"), os.path.join(root, "_checkpoint")


def _ping_source(spark: SparkSession, folder: str) -> DataFrame:
    return file_stream(spark, table_path(folder, "gps_pings"), PING_SCHEMA)


def stream_slot_tagged_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _work(spark, "stream_slot_tagged_counts")
    slot_counts_stream(_ping_source(spark, folder), read_districts(spark, folder), out, ck)
    return read_result(spark, out, SLOT_COUNTS_SCHEMA, [*_SLOT, "c"])


def stream_district_ping_count_by_id(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _work(spark, "stream_district_ping_count_by_id")
    district_counts_stream(_ping_source(spark, folder), read_districts(spark, folder), out, ck)
    return read_result(spark, out, DISTRICT_COUNTS_SCHEMA, [*_SLOT, "i", "c"])


def stream_grid_count_001(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _work(spark, "stream_grid_count_001")
    grid_counts_stream(_ping_source(spark, folder), read_districts(spark, folder), out, ck, 0.01)
    return read_result(spark, out, GRID_COUNTS_SCHEMA, [*_SLOT, "xmin", "ymin", "xmax", "ymax", "c"])


def stream_od_flow(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _work(spark, "stream_od_flow")
    od_flow_stream(_ping_source(spark, folder), read_districts(spark, folder), out, ck)
    return read_flow_table(spark, out)


def stream_fleet_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each taxi was last, and with or without a passenger."""
    out, ck = _work(spark, "stream_fleet_positions")
    fleet_positions_stream(_ping_source(spark, folder), read_districts(spark, folder), out, ck)
    return read_result(spark, out, FLEET_SCHEMA, FLEET_COLUMNS)


def stream_ping_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _work(spark, "stream_ping_quarantine")
    clean_out, quarantine_out = out + "_clean", out + "_quarantine"
    quarantine_stream(_ping_source(spark, folder), clean_out, quarantine_out, ck)
    schema = StructType([*PING_SCHEMA.fields, StructField("reason", StringType())])
    return sinks.read_table(spark, quarantine_out, schema).select(*PING_COLUMNS, "reason")


def stream_feed_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _work(spark, "stream_feed_cleaning")
    source = file_stream(spark, table_path(folder, "ping_lines"), LINE_SCHEMA)
    feed_cleaning_stream(source, out, ck)
    return sinks.read_table(spark, f"{out}/lines", LINE_SCHEMA).select(*LINE_SCHEMA.names)
