"""Strict text-to-value parsers as column expressions.

Spark's own casts are lenient (they accept ``NaN``, ``Infinity``, ``1d``,
ISO ``T`` separators and more).  The feed formats are stricter, so every parser
first checks the text with a regular expression and only then casts with
``try_cast``, which turns the remaining invalid values (for example
``24:00:00`` or ``1e400``) into NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A base-10 integer with optional sign, surrounded by optional white space.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Times end with the text (``\z``); ``$`` would also match before a final line break.
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of 1 to 6 digits.
TIMESTAMP_FRACTION_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Exactly 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_MAX_DOUBLE = sys.float_info.max


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, carriage returns, new lines)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def finite_double(text: Column) -> Column:
    """Parse a finite decimal number; anything else (empty, NaN, 1e400, '-') is NULL."""
    parsed = F.when(text.rlike(DECIMAL_PATTERN), strip_ws(text).try_cast("double"))
    return F.when(F.abs(parsed) <= F.lit(_MAX_DOUBLE), parsed)


def is_finite_decimal(text: Column) -> Column:
    """True when the text is a finite decimal number; NULL text is not."""
    return F.coalesce(finite_double(text).isNotNull(), F.lit(False))


def is_integer_text(text: Column) -> Column:
    """True when the text is a base-10 integer, surrounding white space allowed."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def int32_id(text: Column) -> Column:
    """Trimmed text read as a signed base-10 integer that fits 32 bits, else NULL."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def strict_timestamp(text: Column, allow_fraction: bool = True) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' (optionally with a 1-6 digit fraction) as TIMESTAMP_NTZ.

    The text must match exactly (no surrounding spaces); an impossible calendar
    time such as ``24:00:00`` or February 30th gives NULL.
    """
    pattern = TIMESTAMP_FRACTION_PATTERN if allow_fraction else TIMESTAMP_PATTERN
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
