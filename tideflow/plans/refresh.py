"""Incremental refresh of stored per-slot district counts with a batch of late pings.

The store is a parquet table of ``district_ping_count_by_id`` rows partitioned
by (day, slot), each row also carrying ``applied``: the names of the batches
already merged into its partition (the same list on every row of a partition).

Merging a batch counts only the batch's pings, then rewrites only the
partitions the batch touches: stored counts plus batch counts, summed per
objectid.  A partition whose ``applied`` list already names the batch is left
alone, so merging the same batch twice changes nothing; the counts and the
list are replaced together by one partition overwrite, so a failed merge can
simply be run again.  Untouched partitions keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideflow.plans.cityflow import CityFlow
from tideflow.sinks import fs
from tideflow.streaming import sinks

_SLOT = ["day", "slot"]

STORE_SCHEMA = T.StructType(
    [
        T.StructField("i", T.StringType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("applied", T.ArrayType(T.StringType())),
        T.StructField("day", T.DateType()),
        T.StructField("slot", T.StringType()),
    ]
)


def batch_counts(pings: DataFrame, districts: DataFrame) -> DataFrame:
    """(day, slot, i, c) for a batch of pings."""
    return CityFlow(pings, districts).district_ping_count_by_id


def _write(rows: DataFrame, path: str) -> None:
    (
        rows.select("i", "c", "applied", *_SLOT)
        .repartition(*_SLOT)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_SLOT)
        .parquet(path)
    )


def read_store_rows(spark: SparkSession, path: str) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts: (day, slot, i, c)."""
    return read_store_rows(spark, path).select(*_SLOT, "i", "c")


def merge_batch(spark: SparkSession, path: str, counts: DataFrame, batch: str) -> None:
    """Merge a batch's (day, slot, i, c) counts into the store at ``path``.

    The batch counts are read twice below (the slots they touch, the sums), so
    they are staged once in the shared checkpoint folder: the batch's pings
    are scanned and tagged once.
    """
    name = F.lit(batch)
    counts, batch_stage = fs.stage_at(counts.select(*_SLOT, "i", "c"), "refresh_batch")
    touched = counts.select(*_SLOT).distinct()
    partitions = touched.collect()  # bounded by the calendar
    if not partitions:
        fs.remove(spark, batch_stage)
        return
    # The days and slots stand in the filter, so other partitions of the store aren't read.
    existing = sinks.in_partitions(read_store_rows(spark, path), partitions, _SLOT)
    done = existing.filter(F.array_contains("applied", name)).select(*_SLOT).distinct()
    todo = touched.join(done, _SLOT, "left_anti")
    old = existing.join(todo, _SLOT, "left_semi")
    applied = old.groupBy(*_SLOT).agg(F.first("applied").alias("applied"))
    summed = (
        old.select(*_SLOT, "i", "c")
        .unionByName(counts.join(todo, _SLOT, "left_semi").select(*_SLOT, "i", "c"))
        .groupBy(*_SLOT, "i")
        .agg(F.sum("c").alias("c"))
    )
    merged = summed.join(applied, _SLOT, "left").select(
        *_SLOT,
        "i",
        "c",
        F.array_union(F.coalesce(F.col("applied"), F.array().cast("array<string>")), F.array(name)).alias("applied"),
    )
    # The partitions are read above and overwritten below: stage the merged
    # rows once in the shared checkpoint folder, then replace the partitions.
    staged, merged_stage = fs.stage_at(merged, "refresh_merged")
    _write(staged, path)
    for folder in (batch_stage, merged_stage):
        fs.remove(spark, folder)


def refresh_slots(
    spark: SparkSession, path: str, late_pings: DataFrame, districts: DataFrame, batch: str
) -> DataFrame:
    """Merge a batch of late pings into the store; return the stored counts."""
    merge_batch(spark, path, batch_counts(late_pings, districts), batch)
    return read_store(spark, path)
