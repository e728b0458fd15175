"""Proportional stratified interleaving: shards that all hold the same mixture.

Every row gets a seeded random rank within its stratum (its source).  Rank
``r`` of ``n`` rows becomes the fraction ``(r - phase) / n``, so each stratum
spreads evenly over [0, 1).  Rows sorted by fraction and cut into equal ranges
give shards whose sizes differ by at most one row and whose mixture matches
the whole table's.

Both rankings are distributed.  A rank is the number of rows in lower buckets
plus the row number within the bucket.  The buckets divide evenly spread
values (a hash, then the fraction), so a stratum that holds a third of all rows
is spread over as many tasks as any other.

Defined results: null strata form one stratum of their own; null texts have no
bytes; identical rows are interchangeable and each gets its own slot; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.sinks.fs import stage
from tideflow.sources.tables import read_table

#: Buckets per ranking: 2 ** BUCKET_BITS, each small enough to sort in one task.
BUCKET_BITS = 12


def _with_rank(rows: DataFrame, strata: list[str], bucket: str, order: list[str], rank: str) -> DataFrame:
    """Add the 1-based ``rank`` of each row within ``strata``, ordered by ``order``.

    ``bucket`` must not decrease along that order.  Only the per-bucket counts
    (at most one row for each stratum and bucket) are summed up in order.
    """
    counts = rows.groupBy(*strata, bucket).agg(F.count(F.lit(1)).alias("_in_bucket"))
    below = Window.partitionBy(*strata).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*strata, bucket, F.coalesce(F.sum("_in_bucket").over(below), F.lit(0)).alias("_below"))
    within = Window.partitionBy(*strata, bucket).orderBy(*order)
    return (
        rows.withColumn("_within", F.row_number().over(within))
        .join(starts, [*strata, bucket])
        .withColumn(rank, F.col("_below") + F.col("_within"))
        .drop("_below", "_within")
    )


def interleave(
    docs: DataFrame,
    shards: int = 8,
    seed: int = 17,
    key: str = "doc_id",
    text: str = "text",
    stratum: str = "source",
) -> DataFrame:
    """Deal every row of ``docs`` into ``shards`` shards of equal mixture.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard, in
    shuffled order).
    """
    source = F.col(stratum).cast("string")
    rows = stage(
        docs.select(
            F.col(key).alias("_key"),
            F.when(source.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), source)).alias("_stratum"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        ).withColumn("_hash", F.xxhash64(F.lit(seed), "_key", "text_crc32", "size")),
        "interleave",
    )
    # The top bits of the hash: buckets in hash order.
    rows = rows.withColumn("_bucket", F.shiftright("_hash", 64 - BUCKET_BITS))
    ranked = _with_rank(rows, ["_stratum"], "_bucket", ["_hash", "_key", "text_crc32"], "_rank")

    sizes = rows.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_rows"))
    # A phase of its own for each stratum keeps many small strata from meeting at the same fractions.
    phase = (F.pmod(F.xxhash64(F.lit(seed), "_stratum"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    spread = stage(
        ranked.join(sizes, "_stratum")
        .withColumn("_fraction", (F.col("_rank") - phase) / F.col("_rows"))
        .withColumn("_part", F.floor(F.col("_fraction") * (1 << BUCKET_BITS)))
        .select("_key", "_stratum", "_hash", "_rank", "_fraction", "_part", "size", "text_crc32"),
        "interleave",
    ).withColumn("_all", F.lit(0))
    placed = _with_rank(spread, ["_all"], "_part", ["_fraction", "_stratum", "_rank"], "_place")

    total = spread.count()
    # Integer arithmetic: row p of n goes to shard floor(p * shards / n).
    return placed.selectExpr(
        "*", f"cast((_place - 1) * {shards} div {max(total, 1)} as int) as shard"
    ).selectExpr(
        f"_key as `{key}`",
        "size",
        "text_crc32",
        "shard",
        f"_place - 1 - (cast(shard as long) * {total} + {shards - 1}) div {shards} as slot",
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into eight shards whose row counts differ by at most one."""
    placed = interleave(read_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
