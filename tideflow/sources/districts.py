"""District map: loading, id normalisation, rounding and ring statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tideflow.functions import geo
from tideflow.functions.parsing import int32_id, strip_ws
from tideflow.sources.tables import RINGS_TYPE

ROUND_PLACES = 5

# One feature of a feature-collection document.  Attribute names vary in case
# between map exports, so attributes are read as a map and matched without case.
_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
                        T.StructField("geometry", T.StructType([T.StructField("rings", RINGS_TYPE)])),
                    ]
                )
            ),
        )
    ]
)


def district_id(objectid):
    """Numeric district id: objectid without surrounding white space as a 32-bit integer, else NULL."""
    return int32_id(objectid)


def _attribute(attrs, key: str):
    """Case-insensitive lookup of one attribute in a string map."""
    matches = F.map_values(F.map_filter(attrs, lambda k, v: F.lower(k) == key))
    return F.element_at(matches, 1)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read feature-collection JSON documents (one per file) into one row per feature.

    Columns: objectid, name, cx, cy, rings.  Attribute names are matched without
    regard to case (``OBJECTID``/``objectid``, ``Name``/``name``).
    """
    doc = spark.read.schema(_FEATURE_SCHEMA).option("multiLine", True).json(path)
    feat = doc.select(F.explode("features").alias("f"))
    attrs = F.col("f.attributes")
    return feat.select(
        _attribute(attrs, "objectid").alias("objectid"),
        _attribute(attrs, "name").alias("name"),
        _attribute(attrs, "cx").try_cast("double").alias("cx"),
        _attribute(attrs, "cy").try_cast("double").alias("cy"),
        F.col("f.geometry.rings").alias("rings"),
    )


def round_coords(districts: DataFrame, places: int = ROUND_PLACES) -> DataFrame:
    """Round centre points and every ring vertex to ``places`` decimals, half away from zero.

    Spark's ``round`` on a double works on its shortest decimal text, so
    121.123455 becomes 121.12346.  Structure, order and counts are unchanged.
    """
    return districts.select(
        "objectid",
        "name",
        F.round("cx", places).alias("cx"),
        F.round("cy", places).alias("cy"),
        geo.round_rings("rings", places).alias("rings"),
    )


def load_districts(districts: DataFrame) -> DataFrame:
    """One row per feature with its numeric id and ring statistics."""
    points = geo.all_points("rings")
    xs = F.transform(points, lambda p: p[0])
    ys = F.transform(points, lambda p: p[1])
    return districts.select(
        "objectid",
        district_id(F.col("objectid")).alias("district_id"),
        "name",
        "cx",
        "cy",
        "rings",
        F.size("rings").cast("int").alias("ring_count"),
        F.size(points).cast("int").alias("vertex_count"),
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def with_row_ids(districts: DataFrame) -> DataFrame:
    """Attach ``drow``, an id per district row (rows may repeat ids or polygons).

    The id is a 64-bit hash of the row's content and its position among rows
    with the same content, so it is deterministic: a plan that uses the
    district table twice is recognised as the same plan and its exchanges are
    reused, and a recomputed partition gets the same ids.  Fully identical rows
    are interchangeable, so numbering them in any order gives the same results.
    """
    content = F.xxhash64("objectid", "name", "cx", "cy", "rings")
    same = Window.partitionBy(content.alias("h")).orderBy(content)
    return districts.withColumn("drow", F.xxhash64(content, F.row_number().over(same)))


def prepared(districts: DataFrame, places: int = ROUND_PLACES) -> DataFrame:
    """Rounded districts with id, row id and polygon key, as used by every product."""
    rounded = round_coords(districts, places)
    return with_row_ids(rounded).select(
        "drow",
        "objectid",
        district_id(F.col("objectid")).alias("district_id"),
        "name",
        "cx",
        "cy",
        "rings",
        geo.shape_key(F.col("rings")).alias("shape_key"),
    )


def trimmed_objectid(col="objectid"):
    return strip_ws(F.col(col))
