"""Fixed layouts of the national tables and the geometry struct.

Geometry is a struct of a type name, coordinates nested as part, ring, vertex and ordinate
(longitude, latitude, optionally Z), and part types for collections. Points and lines use the
same four levels, so every geometry operator works on one Catalyst type.
"""

from __future__ import annotations

from pyspark.sql import types as T

GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "coords",
            T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        ),
        T.StructField("part_types", T.ArrayType(T.StringType())),
    ]
)

DEC = T.DecimalType(38, 18)
STR = T.StringType()

THEMES = ("existing", "potensi")

# National "existing" layout: 30 columns in table order (id, geometry, 28 attributes).
EXISTING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ogc_fid", T.LongType()),
    ("geometry", GEOMETRY_TYPE),
    ("bpdas", STR),
    ("kttj", STR),
    ("smbdt", STR),
    ("thnbuat", STR),
    ("ints", STR),
    ("remark", STR),
    ("struktur_v", STR),
    ("lsmgr", DEC),
    ("shape_leng", DEC),
    ("shape_area", DEC),
    ("namobj", STR),
    ("fcode", STR),
    ("lcode", STR),
    ("srs_id", T.IntegerType()),
    ("metadata", STR),
    ("kode_prov", STR),
    ("fungsikws", STR),
    ("noskkws", STR),
    ("tglskkws", T.TimestampNTZType()),
    ("lskkws", DEC),
    ("kawasan", STR),
    ("konservasi", STR),
    ("kab", STR),
    ("prov", STR),
    ("status_p", STR),
    ("alasan_p", STR),
    ("kttj_p", STR),
    ("catatan_p", STR),
]

# National "potensi" layout: 23 columns in table order.
POTENSI_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ogc_fid", T.LongType()),
    ("geometry", GEOMETRY_TYPE),
    ("tahun", STR),
    ("objectid", T.IntegerType()),
    ("bpdas", STR),
    ("kab", STR),
    ("prov", STR),
    ("smbrdt", STR),
    ("thnbuat", STR),
    ("ints", STR),
    ("ktrgn", STR),
    ("keterangan", STR),
    ("alasan", STR),
    ("remark", STR),
    ("klshtn", STR),
    ("kws", STR),
    ("namobj", STR),
    ("kawasan", STR),
    ("lspmgr", DEC),
    ("status_p", STR),
    ("alasan_p", STR),
    ("ptrmgr_p", STR),
    ("catatan_p", STR),
]

# Declared text lengths of the national tables (varchar(n)); other text columns are unbounded.
VARCHAR_LIMITS = {
    "bpdas": 255, "kttj": 255, "thnbuat": 50, "ints": 255, "struktur_v": 255,
    "namobj": 255, "fcode": 50, "lcode": 50, "metadata": 255, "kode_prov": 10,
    "fungsikws": 255, "noskkws": 255, "kawasan": 255, "konservasi": 255, "kab": 255,
    "prov": 255, "status_p": 255, "kttj_p": 255, "tahun": 50, "klshtn": 255, "kws": 255,
    "ptrmgr_p": 255,
}

NATIONAL_COLUMNS = {"existing": EXISTING_COLUMNS, "potensi": POTENSI_COLUMNS}

# Columns every regional table has besides its attributes.
KEY_COLUMNS = ("ogc_fid", "geometry")


def national_columns(theme: str) -> list[tuple[str, T.DataType]]:
    return NATIONAL_COLUMNS[theme]


def attribute_columns(theme: str) -> list[tuple[str, T.DataType]]:
    """The national attributes of a theme: every column but ``ogc_fid`` and ``geometry``."""
    return [(n, t) for n, t in NATIONAL_COLUMNS[theme] if n not in KEY_COLUMNS]


def national_schema(theme: str) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in NATIONAL_COLUMNS[theme]])


def compiled_schema(theme: str) -> T.StructType:
    """Layout of a compiled national table: fresh id, source tags, geometry, attributes."""
    fields = [
        T.StructField("feature_id", T.LongType()),
        T.StructField("region", STR),
        T.StructField("source_fid", T.LongType()),
        T.StructField("geometry", GEOMETRY_TYPE),
    ]
    fields += [T.StructField(n, t) for n, t in attribute_columns(theme)]
    return T.StructType(fields)
