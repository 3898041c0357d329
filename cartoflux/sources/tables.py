"""Schema-checked scans of the project's tables.

Each table has a declared schema.  A scan reads the files' own schema (footers
only, on the driver), fails when a declared column is missing or has another
type, and selects the declared columns in declared order.  Nothing is cast:
decimals, nested lists, maps and microsecond timestamps arrive as stored.
Filters and projections applied later are pushed into the columnar reader by
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REF = T.StructType([T.StructField("ref", T.LongType())])
MEMBER = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)
TAGS = T.MapType(T.StringType(), T.StringType())
LAT = T.DecimalType(9, 7)
LON = T.DecimalType(10, 7)
VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


MAP_ENTITY_SCHEMA = _schema(
    ("id", T.LongType()),
    ("type", T.StringType()),
    ("tags", TAGS),
    ("lat", LAT),
    ("lon", LON),
    ("nds", T.ArrayType(REF)),
    ("members", T.ArrayType(MEMBER)),
    ("changeset", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("uid", T.LongType()),
    ("user", T.StringType()),
    ("version", T.LongType()),
    ("visible", T.BooleanType()),
)

CHANGESET_SCHEMA = _schema(
    ("id", T.LongType()),
    ("tags", TAGS),
    ("created_at", T.TimestampType()),
    ("open", T.BooleanType()),
    ("closed_at", T.TimestampType()),
    ("comments_count", T.LongType()),
    ("min_lat", LAT),
    ("max_lat", LAT),
    ("min_lon", LON),
    ("max_lon", LON),
    ("num_changes", T.LongType()),
    ("uid", T.LongType()),
    ("user", T.StringType()),
)

COUNTY_SCHEMA = _schema(
    ("ordinal", T.LongType()),
    ("region_id", T.StringType()),
    ("state_id", T.StringType()),
    ("county_fp", T.StringType()),
    ("name", T.StringType()),
    ("name_lsad", T.StringType()),
    ("lsad", T.StringType()),
    ("aland", T.LongType()),
    ("awater", T.LongType()),
    ("geometry", GEOMETRY),
)

STATE_SCHEMA = _schema(
    ("ordinal", T.LongType()),
    ("state_id", T.StringType()),
    ("stusps", T.StringType()),
    ("name", T.StringType()),
    ("geometry", GEOMETRY),
)

DIGIT_SCHEMA = _schema(
    ("sample_id", T.LongType()),
    ("split", T.StringType()),
    ("line", T.StringType()),
)

LABELED_SCHEMA = _schema(
    ("row_id", T.LongType()),
    ("label", T.IntegerType()),
    ("features", T.ArrayType(T.DoubleType())),
)

READINGS_SCHEMA = _schema(
    ("id", T.LongType()),
    ("country", T.StringType()),
    ("temperature", T.IntegerType()),
    ("uniform", T.DoubleType()),
    ("biguniform", T.DoubleType()),
    ("normal", T.DoubleType()),
    ("bignormal", T.DoubleType()),
    ("uuid", T.StringType()),
    ("words", T.StringType()),
    ("recorded_at", T.TimestampType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "map_entities": MAP_ENTITY_SCHEMA,
    "map_history": MAP_ENTITY_SCHEMA,
    "map_changesets": CHANGESET_SCHEMA,
    "county_shapes": COUNTY_SCHEMA,
    "state_shapes": STATE_SCHEMA,
    "digit_samples": DIGIT_SCHEMA,
    "labeled_rows": LABELED_SCHEMA,
    "readings": READINGS_SCHEMA,
}


FORMAT_KEY = "cartoflux.table.format"


class SchemaMismatch(ValueError):
    """A declared column is missing from the files or stored with another type."""


def _shape(dtype: T.DataType) -> T.DataType:
    """The type with every nullability flag cleared, for comparison."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _shape(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_shape(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_shape(dtype.keyType), _shape(dtype.valueType), True)
    return dtype


def check_schema(found: T.StructType, declared: T.StructType, source: str = "") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif _shape(have[field.name]) != _shape(field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_checked(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``path`` (a file, folder or glob) and return the declared columns in order."""
    df = spark.read.format(fmt).load(path)
    check_schema(df.schema, schema, path)
    return df.select(*[f.name for f in schema.fields])


def table_format(spark: SparkSession) -> str:
    """File format of the input tables: the session's ``cartoflux.table.format``, by default ``parquet``."""
    return spark.conf.get(FORMAT_KEY, "parquet")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` below a table folder: ``<root>/<name>.<format>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Schema-checked scan of one of the tables below ``root``, in the session's format unless one is given."""
    fmt = fmt or table_format(spark)
    return read_checked(spark, table_path(root, name, fmt), SCHEMAS[name], fmt)


def map_entities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "map_entities")


def map_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "map_history")


def map_changesets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "map_changesets")


def county_shapes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "county_shapes")


def state_shapes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_shapes")


def digit_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "digit_samples")


def labeled_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labeled_rows")


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")
