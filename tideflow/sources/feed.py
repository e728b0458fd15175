"""Feed ingest: raw pipe-separated lines -> cleaned comma lines -> typed ping table.

Lines are carried as ``(source_file, line_no, line)`` rows, so a line keeps its
origin through every step and the "skip the first line of every file" rule of
the loader is an ordinary filter on ``line_no``.  Everything is a per-row
projection: no shuffle is needed anywhere in the ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideflow.functions.parsing import (
    finite_double,
    is_finite_decimal,
    is_integer_text,
    strict_timestamp,
    strip_ws,
)
from tideflow.sources.tables import PING_COLUMNS

# Fields of a raw feed line that carry nothing the analyses use (company code, device serial).
UNUSED_FEED_FIELDS = (1, 7)
FEED_FIELD_COUNT = 15

_TIMESTAMP_COLUMNS = {"receive_time"}
_TEXT_COLUMNS = {"gps_time"}


def split_fields(line: Column, separator: str) -> Column:
    """Split at every occurrence of a one-character separator, keeping empty and trailing fields."""
    return F.split(line, "[" + separator + "]", -1)


def clean_line(line: Column, drop=UNUSED_FEED_FIELDS) -> Column:
    """Raw '|' line -> ',' line without the unused fields; fields kept byte for byte."""
    fields = split_fields(line, "|")
    kept = F.filter(fields, lambda x, i: ~i.isin(*drop))
    return F.array_join(kept, ",")


def clean_feed_lines(lines: DataFrame, drop=UNUSED_FEED_FIELDS) -> DataFrame:
    """One cleaned line per raw line, same source_file and line_no."""
    return lines.select("source_file", "line_no", clean_line(F.col("line"), drop).alias("line"))


def parse_ping_fields(fields: Column) -> list[Column]:
    """The 13 typed ping columns from an array of text fields in ping-table order."""
    cols = []
    for k, name in enumerate(PING_COLUMNS):
        text = F.get(fields, k)
        if name in _TIMESTAMP_COLUMNS:
            value = strict_timestamp(text, allow_fraction=True)
        elif name in _TEXT_COLUMNS:
            value = text
        else:
            value = finite_double(text)
        cols.append(value.alias(name))
    return cols


def load_ping_csv(lines: DataFrame, skip_first_line: bool = True) -> DataFrame:
    """Typed 13-column ping rows from cleaned comma lines.

    The first line of every source file is skipped when ``skip_first_line`` is
    set, whether it is a header or not.  Fields are split at every ',' (quotes
    are not special); missing fields are NULL, extra ones ignored, and values
    that do not parse are NULL.
    """
    if skip_first_line:
        lines = lines.filter(F.col("line_no") != 1)
    fields = split_fields(F.col("line"), ",")
    return lines.select("source_file", "line_no", *parse_ping_fields(fields))


def feed_to_ping_table(raw_lines: DataFrame, skip_first_line: bool = True) -> DataFrame:
    """Raw feed lines -> cleaned lines -> typed ping rows, in one projection."""
    return load_ping_csv(clean_feed_lines(raw_lines), skip_first_line)


def feed_line_status(line: Column) -> tuple[Column, Column]:
    """(field count, status) of one raw feed line.

    status is 'blank' (empty or white space only), 'bad_count' (not 15 fields),
    'bad_value' (car id not an integer, receive time not 'yyyy-MM-dd HH:mm:ss',
    or a position/speed/direction/satellite field not a finite number) or 'ok'.
    """
    fields = split_fields(line, "|")
    n = F.size(fields)
    recv = strip_ws(F.get(fields, 8))
    good_values = (
        is_integer_text(F.get(fields, 0))
        & F.coalesce(strict_timestamp(recv, allow_fraction=False).isNotNull(), F.lit(False))
    )
    for k in range(10, 15):
        good_values = good_values & is_finite_decimal(F.get(fields, k))
    status = (
        F.when(line.rlike(r"^\s*$"), F.lit("blank"))
        .when(n != FEED_FIELD_COUNT, F.lit("bad_count"))
        .when(~good_values, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return n.cast("int"), status


def feed_line_audit(lines: DataFrame) -> DataFrame:
    """Field count and usability status of every raw feed line."""
    n, status = feed_line_status(F.col("line"))
    return lines.select("source_file", "line_no", n.alias("fields"), status.alias("status"))


def read_text_lines(spark, path: str) -> DataFrame:
    """Read text files into (source_file, line_no, line) rows with exact line numbers.

    Files are read splittably, so one big file is spread over many tasks.  Line
    numbers come from a small side table with one row per file split: its row
    count and first row id give each split's offset within its file (a running
    sum over the splits of the file), and a row's number is that offset plus its
    position inside the split.
    """
    base = spark.read.text(path).select(
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    splits = base.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = base.join(splits.select("path", "block", "first_rid", "offset"), ["path", "block"])
    return numbered.select(
        F.element_at(F.split("path", "/"), -1).alias("source_file"),
        (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).cast("long").alias("line_no"),
        "line",
    )
