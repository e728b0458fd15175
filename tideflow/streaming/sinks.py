"""Idempotent micro-batch sinks for Structured Streaming.

Parquet tables have no MERGE, so an upsert rewrites only the
partitions a micro-batch touches: existing rows of those partitions whose key
is not in the batch, plus the batch rows, are staged once in the shared
checkpoint folder (the partitions are read and then overwritten) and written
back with dynamic partition overwrite.  Batches carry absolute values (the
streaming state holds the running aggregate), so replaying a batch after a
failure writes the same rows again: the sink is idempotent, and together with
the query checkpoint every input row is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.sinks import fs

PARTITIONS = ["day", "slot"]


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def read_table(spark, path: str, schema) -> DataFrame:
    if fs.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def in_partitions(table: DataFrame, touched: list, partitions=PARTITIONS) -> DataFrame:
    """Rows of the ``touched`` partitions.  The values stand in the filter, so other partitions aren't read."""
    near = [F.col(p).isin(sorted({row[p] for row in touched})) for p in partitions]
    exact = F.struct(*partitions).isin([F.struct(*[F.lit(row[p]) for p in partitions]) for row in touched])
    for condition in [*near, exact]:
        table = table.filter(condition)
    return table


def overwrite_partitions(rows: DataFrame, path: str, partitions=PARTITIONS) -> None:
    """Write ``rows`` in place of the partitions they fall in; all others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def upsert_partitions(batch: DataFrame, path: str, keys: list[str], partitions=PARTITIONS, spark: SparkSession | None = None) -> None:
    """Insert or replace ``batch`` rows in the parquet table at ``path`` by ``keys``.

    Only the partitions present in the batch are read and rewritten; their list
    is bounded by the calendar.  Key columns may be NULL; NULL keys match NULL
    keys.  The batch is written once first, so a stateful step behind it runs once;
    the session ``spark`` (by default the batch's own) does the rest.
    """
    spark = spark or batch.sparkSession
    batch, batch_stage = fs.stage_at(batch, "upsert_batch", reader=spark)
    touched = batch.select(*partitions).distinct().collect()
    if touched:
        in_touched = in_partitions(read_table(spark, path, batch.schema), touched, partitions)
        kept = in_touched.join(batch.select(*keys), _null_safe_keys(in_touched, batch, keys), "left_anti")
        merged, stage = fs.stage_at(kept.unionByName(batch).hint("rebalance", *partitions), "upsert_stage")
        overwrite_partitions(merged, path, partitions)
        fs.remove(spark, stage)
    fs.remove(spark, batch_stage)


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str, partitions=PARTITIONS) -> None:
    """Replace whole partitions: every touched partition gets exactly ``rows``' rows.

    A touched partition with no rows keeps one marker row (``_marker`` true) so
    the overwrite still clears its old rows; readers drop marker rows.
    """
    data_cols = [c for c in rows.columns if c not in partitions]
    markers = touched.select(
        *partitions,
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in data_cols],
        F.lit(True).alias("_marker"),
    )
    marked = rows.withColumn("_marker", F.lit(False)).unionByName(markers)
    out, stage = fs.stage_at(marked.hint("rebalance", *partitions), "replace_stage")
    overwrite_partitions(out, path, partitions)
    fs.remove(out.sparkSession, stage)


def append_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows under its own ``batch_id`` partition.

    Re-running the same batch overwrites only its own partition, so each input
    row lands exactly once.
    """
    (
        batch.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
