"""Small file-system helpers through Hadoop's FileSystem API.

Going through the JVM's FileSystem keeps these helpers valid for any storage
Spark can write to (local disk, HDFS, object stores), not just the driver's disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session setting that deletes a query's shuffle files as soon as it has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting an existing one)."""
    fs, p = _path(spark, path)
    fs.create(p, True).close()


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is configured.

    ``DataFrame.checkpoint()`` writes under the SparkContext's checkpoint
    directory; when only ``spark.checkpoint.dir`` is set, it is adopted so
    both name the same shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        sc.setCheckpointDir(base)
        return sc.getCheckpointDir()
    return None


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint directory for one job run.

    The folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory), which on a cluster is a shared location every
    executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once as parquet in a new folder under the shared checkpoint
    directory and return them read back.

    Cuts the lineage like ``checkpoint()``, but computes the rows once (a
    reliable RDD checkpoint of an unpersisted plan computes it twice) and
    stores them columnar.  Use it where a plan reads the same rows several
    times, or reads a table it is about to overwrite.
    """
    return stage_at(rows, name)[0]


def stage_at(rows: DataFrame, name: str, partition_by: tuple[str, ...] = (), reader: SparkSession | None = None) -> tuple[DataFrame, str]:
    """``stage``, also returning the new folder so the caller can ``remove`` it
    once nothing reads the staged rows any more.  Filters on ``partition_by`` then skip all other folders.
    The rows belong to the session ``reader``, by default the one that wrote them."""
    spark = rows.sparkSession
    path = shared_work_dir(spark, name)
    # Nothing reads this plan's shuffle files again once its rows are written.
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        rows.write.partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return (reader or spark).read.schema(rows.schema).parquet(path).select(*rows.columns), path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (a stage folder), recursively."""
    fs, p = _path(spark, path)
    fs.delete(p, True)
