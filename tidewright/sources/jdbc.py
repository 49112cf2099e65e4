"""Reading a regional feature table straight from its database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright import schemas


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    id_col: str = "ogc_fid",
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
    geometry_json_col: str | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel id ranges.

    The id bounds come from one ``min``/``max`` query, so the ranges cover the whole table.
    When the database returns geometry as GeoJSON text (``ST_AsGeoJSON`` in a view), name that
    column in ``geometry_json_col`` and it is parsed into the geometry struct.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) b", properties=props)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column=id_col,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions,
            properties=props,
        )
    if geometry_json_col:
        df = df.withColumn("geometry", geometry_from_geojson(F.col(geometry_json_col))).drop(geometry_json_col)
    return df


def geometry_from_geojson(text) -> "F.Column":
    """Parse GeoJSON geometry text into the geometry struct, padding to four levels."""
    t = F.get_json_object(text, "$.type")
    raw = F.get_json_object(text, "$.coordinates")
    d4 = "array<array<array<array<double>>>>"
    d3 = "array<array<array<double>>>"
    d2 = "array<array<double>>"
    d1 = "array<double>"
    coords = (
        F.when(t == "Point", F.array(F.array(F.array(F.from_json(raw, d1)))))
        .when(t == "MultiPoint", F.transform(F.from_json(raw, d2), lambda p: F.array(F.array(p))))
        .when(t == "LineString", F.array(F.array(F.from_json(raw, d2))))
        .when(t == "MultiLineString", F.transform(F.from_json(raw, d3), lambda ln: F.array(ln)))
        .when(t == "Polygon", F.array(F.from_json(raw, d3)))
        .otherwise(F.from_json(raw, d4))
    )
    geom = F.struct(t.alias("type"), coords.alias("coords"), F.lit(None).cast("array<string>").alias("part_types"))
    return F.when(t.isNull(), F.lit(None).cast(schemas.GEOMETRY_TYPE)).otherwise(geom)
