"""Column expressions for days, half-hour slots and epoch seconds.

All times are wall-clock ``TIMESTAMP_NTZ`` values.  Every expression here is a
built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS_PER_DAY = 48
SLOT_MINUTES = 30


def day_of(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def slot_label(ts: Column) -> Column:
    """Three-character slot label: two-digit hour, then '0' (minutes 0-29) or '5' (30-59)."""
    return F.concat(
        F.lpad(F.hour(ts).cast("string"), 2, "0"),
        F.when(F.minute(ts) < SLOT_MINUTES, F.lit("0")).otherwise(F.lit("5")),
    )


def slot_label_of_index(k: Column) -> Column:
    """Slot label of slot number ``k`` (0..47) within its day."""
    return F.concat(
        F.lpad(F.floor(k / 2).cast("string"), 2, "0"),
        F.when(k % 2 == 0, F.lit("0")).otherwise(F.lit("5")),
    )


def on_slot_bound(ts: Column) -> Column:
    """True when the timestamp falls exactly on a :00:00 or :30:00 boundary (no fraction)."""
    return (F.minute(ts) % SLOT_MINUTES == 0) & (seconds_with_fraction(ts) == 0)


def seconds_with_fraction(ts: Column) -> Column:
    """Seconds of the minute including the fraction, as a decimal."""
    return F.extract(F.lit("SECOND"), ts)


def epoch_second(ts: Column) -> Column:
    """Whole epoch seconds of a wall-clock timestamp (fraction dropped, read as UTC)."""
    return F.unix_timestamp(ts)


def slot_start(day: Column, slot: Column) -> Column:
    """Wall-clock start of a slot given its day and label."""
    minutes = slot.substr(1, 2).cast("int") * 60 + F.when(slot.substr(3, 1) == "5", 30).otherwise(0)
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))
