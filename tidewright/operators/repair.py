"""Making recovered geometries polygonal and repairing invalid polygons (JTS kernels).

Buffering and validity need a computational-geometry kernel; Spark ships JTS, and the
per-row calls are small Java UDFs (``kernels/*.java``) so that they run in
the JVM next to the data, with no Python round trip. Only rows that need the kernel go
through it: polygons skip the buffer step entirely.

The UDF classes are compiled once per source version into the session's work folder and
added with ``ADD JAR`` (which also ships them to executors). A deployment can instead put a
prebuilt jar on ``spark.jars`` (see :func:`build_kernel_jar`); it is then used as is.
"""

from __future__ import annotations

import glob
import hashlib
import os
import subprocess
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewright import schemas
from tidewright.functions import geometry as G
from tidewright.operators.geometry import NoFeaturesLeft
from tidewright.session import run_dir

SOURCES = sorted(glob.glob(os.path.join(os.path.dirname(os.path.dirname(__file__)), "kernels", "*.java")))

COORDS = schemas.GEOMETRY_TYPE["coords"].dataType
COERCE_RESULT = T.StructType(
    [
        T.StructField("outcome", T.StringType()),
        T.StructField("width", T.DoubleType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("coords", COORDS),
    ]
)
REPAIR_RESULT = T.StructType(
    [
        T.StructField("valid_before", T.BooleanType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("coords", COORDS),
    ]
)

PIECES = T.ArrayType(
    T.StructType(
        [
            T.StructField("cell", T.LongType()),
            T.StructField("piece", T.BinaryType()),
            *[T.StructField(c, T.DoubleType()) for c in ("min_x", "min_y", "max_x", "max_y")],
        ]
    )
)

COLLECTION = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("features", T.ArrayType(T.BinaryType())),
    ]
)

# Every kernel by its SQL name, with its class and result.
KERNELS = {
    "tw_coerce_polygon": ("GeometryKernels$CoercePolygon", COERCE_RESULT),
    "tw_repair_polygon": ("GeometryKernels$RepairPolygon", REPAIR_RESULT),
    "tw_piece": ("CellKernels$ToPiece", T.BinaryType()),
    "tw_deal": ("CellKernels$Deal", PIECES),
    "tw_touch": ("CellKernels$Touch", T.BooleanType()),
    "tw_common": ("CellKernels$Common", T.BinaryType()),
    "tw_without": ("CellKernels$Without", T.BinaryType()),
    "tw_union": ("CellKernels$Union", T.BinaryType()),
    "tw_hectares": ("CellKernels$Hectares", T.DoubleType()),
    "tw_square_degrees": ("CellKernels$SquareDegrees", T.DoubleType()),
    "tw_coordinates": ("CellKernels$Coordinates", COORDS),
    "tw_features": ("JsonKernels$Features", COLLECTION),
}


def spark_jar_folder(spark: SparkSession) -> str:
    """The folder of the jars that the running session has loaded Spark from."""
    loaded = spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.SparkContext")
    return os.path.dirname(loaded.getProtectionDomain().getCodeSource().getLocation().getPath())


def build_kernel_jar(spark: SparkSession, out_dir: str) -> str:
    """Compile the kernel classes against Spark's and JTS's jars; return the jar's path."""
    code = hashlib.sha256()
    for source in SOURCES:
        with open(source, "rb") as f:
            code.update(f.read())
    digest = code.hexdigest()[:12]
    jar = os.path.join(out_dir, f"tidewright-kernels-{digest}.jar")
    if os.path.exists(jar):
        return jar
    classes = os.path.join(out_dir, f"classes-{digest}")
    os.makedirs(classes, exist_ok=True)
    spark_jars = os.path.join(spark_jar_folder(spark), "*")
    subprocess.run(["javac", "-nowarn", "-cp", spark_jars, "-d", classes, *SOURCES], check=True, capture_output=True)
    partial = f"{jar}.partial"
    with zipfile.ZipFile(partial, "w") as zf:
        for path in glob.glob(os.path.join(classes, "**", "*.class"), recursive=True):
            zf.write(path, os.path.relpath(path, classes))
    os.replace(partial, jar)
    return jar


def _class_loaded(spark: SparkSession, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        jvm.java.lang.Class.forName(name, False, loader)
        return True
    except Exception:  # py4j raises its own error type when the class is absent
        return False


def ensure_kernels(spark: SparkSession) -> None:
    """Register the geometry kernels in the session."""
    if not _class_loaded(spark, "tidewright.kernels.JsonKernels"):
        # Compiled beside the driver, then copied to the shared folder that executors load it from.
        built = build_kernel_jar(spark, tempfile.mkdtemp(prefix="tidewright-kernels-"))
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        shared = path(f"{run_dir(spark, 'kernels')}/{os.path.basename(built)}")
        fs = shared.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(False, True, path(f"file://{built}"), shared)
        spark.sql(f"ADD JAR '{shared.toString()}'")
    for name, (kernel, result) in KERNELS.items():
        spark.udf.registerJavaFunction(name, f"tidewright.kernels.{kernel}", result)


def _multipolygon(coords) -> "F.Column":
    return F.when(coords.isNull(), F.lit(None)).otherwise(
        F.struct(
            F.lit("MultiPolygon").alias("type"),
            coords.alias("coords"),
            F.lit(None).cast("array<string>").alias("part_types"),
        )
    )


# Buffer widths tried in turn, in degrees, to make a point or line polygonal.
BUFFER_WIDTHS = (0.0001, 0.001, 0.01)


def coerce_to_polygons(
    df: DataFrame, geometry: str = "geometry", widths: tuple[float, ...] = BUFFER_WIDTHS
) -> DataFrame:
    """Keep polygons ('kept'); buffer points and lines by the first of ``widths`` (degrees)
    that yields a polygon ('buffered', ``width``); otherwise 'dropped' with NULL geometry.
    Adds ``outcome``, ``width`` and ``area`` (of the output, 0 when dropped)."""
    if not widths or any(w <= 0 for w in widths):
        raise ValueError("buffer widths must be positive")
    ensure_kernels(df.sparkSession)
    # One pass over ``df``: a filter for each kind of shape would build every geometry again.
    polygonal = F.coalesce(G.is_polygonal(geometry), F.lit(False))
    result = F.call_function("tw_coerce_polygon", F.col(geometry), F.lit(",".join(repr(float(w)) for w in widths)))
    return df.withColumn("_r", F.when(~polygonal, result)).select(
        *[c for c in df.columns if c != geometry],
        F.when(polygonal, F.col(geometry)).otherwise(_multipolygon(F.col("_r.coords"))).alias(geometry),
        F.when(polygonal, F.lit("kept")).otherwise(F.col("_r.outcome")).alias("outcome"),
        F.col("_r.width").alias("width"),
        F.when(polygonal, G.polygon_area(geometry)).otherwise(F.col("_r.area")).alias("area"),
    ).select(*df.columns, "outcome", "width", "area")


def repair_geometries(df: DataFrame, geometry: str = "geometry", require_rows: bool = True) -> DataFrame:
    """Repair invalid polygons with a zero-width buffer.

    Adds ``valid_before``, ``outcome`` ('valid', 'repaired' or 'dropped'), ``area_before``
    (shoelace area of the 2D input rings, shells minus holes) and ``area_after``; dropped
    rows have NULL geometry. With ``require_rows``, fails when nothing remains.
    """
    ensure_kernels(df.sparkSession)
    flat = df.withColumn(geometry, G.to_2d(geometry))
    result = F.call_function("tw_repair_polygon", F.col(geometry))
    out = flat.withColumn("_r", result).select(
        *[c for c in df.columns if c != geometry],
        _multipolygon(F.col("_r.coords")).alias(geometry),
        F.col("_r.valid_before").alias("valid_before"),
        F.col("_r.outcome").alias("outcome"),
        G.polygon_area(geometry).alias("area_before"),
        F.col("_r.area").alias("area_after"),
    )
    if require_rows and out.filter(F.col("outcome") != "dropped").isEmpty():
        raise NoFeaturesLeft("no polygon remains after repair")
    return out


def make_polygonal(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Make every geometry a valid MultiPolygon.

    Adds ``outcome`` and ``area`` in square degrees: 'kept' for a valid polygon, 'repaired' for
    one that needed the zero-width buffer, 'buffered' for a point or line, 'dropped' (NULL
    geometry, area 0) where no polygon remains.
    """
    coerced = coerce_to_polygons(df, geometry).drop("width", "area").withColumnRenamed("outcome", "_coerced")
    outcome = (
        F.when((F.col("_coerced") == "buffered") & (F.col("outcome") != "dropped"), F.lit("buffered"))
        .when(F.col("outcome") == "valid", F.lit("kept"))
        .otherwise(F.col("outcome"))
    )
    repaired = repair_geometries(coerced, geometry, require_rows=False)
    return repaired.select(*df.columns, outcome.alias("outcome"), F.col("area_after").alias("area"))
