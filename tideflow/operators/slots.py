"""Half-hour slots: cutting pings into slots and the slot dimension (calendar)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.functions import times

SLOT_COLUMNS = ["day", "slot", "car_id", "receive_time", "longitude", "latitude"]


def slot_pings(pings: DataFrame, bounds: str = "open") -> DataFrame:
    """Put each ping in its half-hour slot, keeping taxi, time and position.

    ``bounds='open'``: a ping exactly on a slot bound (``:00:00`` or ``:30:00``
    with no fraction) belongs to no slot and is dropped.
    ``bounds='half_open'``: a slot includes its start, so every ping with a
    receive time lands in exactly one slot.

    Only the four needed columns are read, so a columnar scan prunes the rest.
    """
    if bounds not in ("open", "half_open"):
        raise ValueError(f"bounds must be 'open' or 'half_open', not {bounds!r}")
    ts = F.col("receive_time")
    kept = pings.filter(ts.isNotNull())
    if bounds == "open":
        kept = kept.filter(~times.on_slot_bound(ts))
    return kept.select(
        times.day_of(ts).alias("day"),
        times.slot_label(ts).alias("slot"),
        "car_id",
        "receive_time",
        "longitude",
        "latitude",
    )


def restrict_days(pings: DataFrame, days) -> DataFrame:
    """Keep pings received on the given dates, as a range filter on the raw timestamp.

    The filter is on ``receive_time`` itself so that it reaches the parquet scan
    (row-group skipping) and, for a table partitioned by day, partition pruning.
    """
    if not days:
        return pings
    ts = F.col("receive_time")
    cond = None
    for d in sorted(set(str(x) for x in days)):
        start = F.lit(d).cast("timestamp_ntz")
        one = (ts >= start) & (ts < start + F.expr("INTERVAL 1 DAY"))
        cond = one if cond is None else (cond | one)
    return pings.filter(cond)


def ping_days(pings: DataFrame) -> DataFrame:
    """Distinct dates of the non-null receive times (a tiny, pre-aggregated result)."""
    ts = F.col("receive_time")
    return pings.filter(ts.isNotNull()).select(times.day_of(ts).alias("day")).distinct()


def slot_calendar(pings: DataFrame) -> DataFrame:
    """Every half-hour of every day that has pings: day, slot, slot_start, slot_end.

    The 48 slots are generated with ``explode(sequence(0, 47))`` per day, not by
    joining against a second table.
    """
    return calendar_of(ping_days(pings))


def calendar_of(days: DataFrame) -> DataFrame:
    """The 48 half-hours of each ``day``."""
    k = F.col("k")
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), (k * times.SLOT_MINUTES).cast("int"), F.lit(0)
    )
    return days.select("day", F.explode(F.sequence(F.lit(0), F.lit(times.SLOTS_PER_DAY - 1))).alias("k")).select(
        "day",
        times.slot_label_of_index(k).alias("slot"),
        start.alias("slot_start"),
        (start + F.expr("INTERVAL 30 MINUTES")).alias("slot_end"),
    )


def sample_pings(pings: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of a ping table read from files: each row is kept independently with ``fraction``.

    The draw is a hash of the row's file, its place in the file and the seed, so
    a rerun gives the same sample on any number of cores.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return pings.filter(F.pmod(draw, F.lit(1_000_000)) < round(fraction * 1_000_000))
