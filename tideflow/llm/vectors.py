"""Vectors as whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest size of a whole component: doubles hold every whole number up to it.
LARGEST = float(1 << 53)


def is_finite(vector: Column | str) -> Column:
    """True for vectors without null and non-finite components; null for null vectors."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``rows`` with ``vector`` as the bytes of 64-bit floats that hold floor(scale * component).

    Components beyond ``LARGEST`` become the nearest number within it.  Zeros at the end are left out, so
    vectors that differ only by these are equal.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(vector)
            bounds = np.asarray(column.offsets, np.int64)
            values = np.asarray(column.values.cast(pa.float64()), np.float64)
            values = np.clip(np.floor(scale * values), -LARGEST, LARGEST) + 0.0  # no negative zeros
            # The last byte of a whole number's float is zero only for 0.
            packed = pa.array([values[a:b].tobytes().rstrip(b"\0") for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield batch.set_column(batch.schema.get_field_index(vector), vector, packed)

    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields} | {vector: "binary"}
    return rows.mapInArrow(convert, ", ".join(f"`{name}` {kind}" for name, kind in types.items()))


def matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors)).reshape(len(vectors), width)


def widest(rows: DataFrame, vector: str) -> int:
    """Number of components of the longest vector, 1 at least."""
    return max(rows.agg(F.max(F.octet_length(vector))).first()[0] or 0, 8) // 8
