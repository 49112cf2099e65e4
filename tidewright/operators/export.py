"""Export-ready tables and the writers of published downloads.

* :func:`shapefile_view` and :func:`geodatabase_view` shape a feature table for the two
  download formats (one schema-driven ``select`` each).
* :func:`write_geojson` writes one GeoJSON Feature per line with ``to_json``, so every task
  writes its own part file.
* :func:`export_bundles` numbers the rows of each region (without a per-region window, see
  :func:`tidewright.operators.ids.group_positions`), cuts them into shards of bounded size
  and lets one task write each shard's zipped Shapefile, one Arrow batch after another.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewright.functions import geometry as G
from tidewright.operators.ids import group_positions
from tidewright.sinks import shapefile

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
ID_COLUMNS = ("ogc_fid", "fid", "id", "objectid")
SHARD_ROWS = 50_000
# Rows become Python objects, which take many times their size, so many at a time.
SLICE_BYTES = 1 << 20


def shapefile_names(columns: list[str], keep_case: bool = False) -> list[str]:
    """Attribute names of at most 10 characters, all different, for columns in this order.

    Names are lower-cased unless ``keep_case``, and differ in more than case. One of 10 characters or fewer is kept, whatever comes before it. A
    longer one becomes its first 10 characters; if that name is taken, its first 8 plus ``01``,
    ``02`` ... is used, and past 99 its first 7 plus three digits. Columns that differ only in
    case are numbered in the same way.
    """
    kept = {name.lower() for name in columns if len(name) <= 10}
    used: set[str] = set()
    out = []
    for name in columns:
        candidate, counter = name[:10], 0
        while candidate.lower() in used or (candidate.lower() in kept and candidate.lower() != name.lower()):
            counter += 1
            digits = f"{counter:02d}"
            candidate = name[: 10 - len(digits)] + digits
        used.add(candidate.lower())
        out.append(candidate if keep_case else candidate.lower())
    return out


def _is_timestamp(t: T.DataType) -> bool:
    return isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType))


def _is_simple(t: T.DataType) -> bool:
    return isinstance(t, (T.StringType, T.NumericType, T.BooleanType)) or _is_timestamp(t)


def shapefile_view(df: DataFrame, geometry: str = "geometry", fill_nulls: bool = True) -> DataFrame:
    """Export-safe attribute table: timestamps as text, NULL text as '' (``fill_nulls``),
    other non-simple types as JSON text, names per :func:`shapefile_names`. The geometry
    column is kept as it is and keeps its name."""
    fields = [f for f in df.schema.fields if f.name != geometry]
    new_names = shapefile_names([f.name for f in fields])
    cols = []
    for f, new in zip(fields, new_names):
        c = F.col(f.name)
        if _is_timestamp(f.dataType):
            c = F.date_format(c, TIMESTAMP_TEXT)
        elif isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit("")) if fill_nulls else c
        elif not _is_simple(f.dataType):
            c = F.to_json(c)
        cols.append(c.alias(new))
    if geometry in df.columns:
        cols.append(F.col(geometry))
    return df.select(*cols)


def geodatabase_view(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Download table for geodatabases: id columns dropped (any case), timestamps as text,
    2D Multi geometry."""
    cols = []
    for f in df.schema.fields:
        if f.name.lower() in ID_COLUMNS:
            continue
        if f.name == geometry:
            cols.append(G.to_multi_2d(geometry).alias(geometry))
        elif _is_timestamp(f.dataType):
            cols.append(F.date_format(F.col(f.name), TIMESTAMP_TEXT).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def geojson_features(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One GeoJSON Feature text per row (column ``value``): every other column is a
    property, NULLs are written as null, timestamps as ISO text, decimals as numbers."""
    props = [F.col(c) for c in df.columns if c != geometry]
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    }
    geom = F.coalesce(G.to_geojson_geometry(geometry), F.lit("null"))
    text = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        geom,
        F.lit(',"properties":'),
        F.to_json(F.struct(*props), options),
        F.lit("}"),
    )
    return df.select(text.alias("value"))


def write_geojson(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Write line-delimited GeoJSON (one Feature per line) under ``path``."""
    geojson_features(df, geometry).write.mode("errorifexists").text(path)


def read_geojson_lines(spark, path: str) -> DataFrame:
    """Written features read back: ``ogc_fid``, ``region`` and the number of properties."""
    lines = spark.read.text(path)
    props = F.get_json_object("value", "$.properties")
    return lines.select(
        F.get_json_object("value", "$.properties.ogc_fid").cast("bigint").alias("ogc_fid"),
        F.get_json_object("value", "$.properties.region").alias("region"),
        F.size(F.json_object_keys(props)).cast("int").alias("n_properties"),
    )


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("cut_values", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def file_part(region: str | None) -> str:
    """A region's name in file names; a hash tells apart names that differ in other characters."""
    plain = re.sub(r"[^A-Za-z0-9_-]+", "_", region or "none")
    return plain if plain == region else f"{plain}-{hashlib.sha256(repr(region).encode()).hexdigest()[:8]}"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES``."""
    step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
    return (batch.slice(row, step) for row in range(0, batch.num_rows, step))


def _bundle_writer(out: str, prefix: str, names: list[str], kinds: list[str], attrs: list[str], geometry: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches)
        region, shard = first.column("region")[0].as_py(), first.column("_shard")[0].as_py()
        stem = f"{prefix}_{file_part(region)}_part-{shard:05d}"
        target = f"{out.rstrip('/')}/{stem}.zip"
        filesystem, file_path = pafs.FileSystem.from_uri(target if "://" in target else f"file://{target}")
        filesystem.create_dir(file_path.rsplit("/", 1)[0], recursive=True)
        # Written under a unique name and renamed when complete, so a task lost mid-write
        # never leaves a truncated bundle under the published name.
        partial = f"{file_path}.partial-{uuid.uuid4().hex}"
        with shapefile.BundleWriter(stem, names, kinds) as bundle, tempfile.TemporaryFile() as packed:
            for rows in itertools.chain.from_iterable(map(_slices, itertools.chain([first], batches))):
                columns = [rows.column(a).to_pylist() for a in attrs]
                for i, shape in enumerate(rows.column(geometry).to_pylist()):
                    bundle.add(shape, tuple(c[i] for c in columns))
            bundle.write(packed)
            size = packed.seek(0, 2)
            packed.seek(0)
            with filesystem.open_output_stream(partial) as stream:
                shutil.copyfileobj(packed, stream)
            row = {
                "region": region, "shard": shard, "rows": bundle.rows, "size": size,
                "cut_values": bundle.cut_values, "path": target,
            }
        filesystem.move(partial, file_path)
        yield pa.RecordBatch.from_pylist([row], schema=to_arrow_schema(MANIFEST_SCHEMA))

    return write


def export_bundles(
    df: DataFrame,
    out: str,
    prefix: str,
    order: list[str] | None = None,
    shard_rows: int = SHARD_ROWS,
    geometry: str = "geometry",
    fields: dict[str, str] | None = None,
) -> DataFrame:
    """Write one zipped Shapefile per region and shard of at most ``shard_rows`` rows.

    ``df`` is a feature table with ``region`` and ``geometry``; its attributes go through
    :func:`shapefile_view`, or are the columns of ``fields`` under the names it gives. Returns the lazy manifest ``(region, shard, rows, size, cut_values,
    path)``, where ``cut_values`` counts the values that are too long for the attribute table
    and stand in full beside it (see :mod:`tidewright.sinks.shapefile`). Evaluating it writes the
    files. Names are deterministic, so a rerun overwrites them.
    """
    order = order or ["ogc_fid"]
    view = df if fields is not None else shapefile_view(df, geometry)
    attrs = list(fields) if fields is not None else [c for c in view.columns if c != geometry]
    kinds = [shapefile.column_kind(view.schema[c].dataType.simpleString()) for c in attrs]
    positioned = group_positions(view, ["region"], order, pos_col="_pos")
    sharded = positioned.withColumn("_shard", (F.col("_pos") / F.lit(shard_rows)).cast("int")).drop("_pos")
    if fields is not None:
        names = shapefile_names([re.sub(r"[^\x20-\x7e]", "_", f) for f in fields.values()], keep_case=True)
    else:
        names = shapefile_names([re.sub(r"[^\x21-\x7e]", "_", a) for a in attrs])
    writer = _bundle_writer(out, prefix, names, kinds, attrs, geometry)
    return sharded.groupBy("region", "_shard").applyInArrow(writer, MANIFEST_SCHEMA)
