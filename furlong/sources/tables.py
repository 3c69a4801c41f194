"""Typed readers for the captured racing tables.

Each table has a declared schema. Reading checks that every declared column
is present with a compatible type and selects exactly those columns, so a
later projection prunes the Parquet scan. Double columns have NaN turned
into null on read, because ``NaN > 0.5`` is true in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DT = T.TimestampType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "bookmaker_quotes": T.StructType([
        T.StructField("quote_id", _L), T.StructField("ingest_seq", _L),
        T.StructField("snapshot", _S), T.StructField("captured_at", _TS),
        T.StructField("url", _S), T.StructField("date", _DT),
        T.StructField("time", _S), T.StructField("city", _S),
        T.StructField("row_pos", _I), T.StructField("horse", _S),
        T.StructField("cells", T.ArrayType(_S)),
    ]),
    "exchange_quotes": T.StructType([
        T.StructField("quote_id", _L), T.StructField("ingest_seq", _L),
        T.StructField("snapshot", _S), T.StructField("captured_at", _TS),
        T.StructField("date", _DT), T.StructField("time", _S),
        T.StructField("city", _S), T.StructField("venue", _S),
        T.StructField("market_name", _S), T.StructField("going", _S),
        T.StructField("row_pos", _I), T.StructField("horse", _S),
        T.StructField("jockey", _S), T.StructField("betfair_back", _D),
        T.StructField("betfair_lay", _D),
    ]),
    "exchange_ratings": T.StructType([
        T.StructField("rating_id", _L), T.StructField("snapshot", _S),
        T.StructField("captured_at", _TS), T.StructField("date", _DT),
        T.StructField("time", _S), T.StructField("city", _S),
        T.StructField("names", T.ArrayType(_S)),
    ]),
    "race_results": T.StructType([
        T.StructField("result_id", _L), T.StructField("ingest_seq", _L),
        T.StructField("captured_at", _TS), T.StructField("date", _DT),
        T.StructField("time", _S), T.StructField("city", _S),
        T.StructField("horse", _S), T.StructField("finished", _S),
        T.StructField("jockey", _S), T.StructField("trainer", _S),
        T.StructField("odds", _S), T.StructField("horse_age", _S),
        T.StructField("horse_weight", _S), T.StructField("gap", _S),
        T.StructField("title", _S), T.StructField("going", _S),
        T.StructField("horses_race", _S), T.StructField("distance", _S),
    ]),
    "model_scores": T.StructType([
        T.StructField("score_id", _L), T.StructField("model", _S),
        T.StructField("snapshot", _S), T.StructField("scored_at", _TS),
        T.StructField("date", _DT), T.StructField("time", _S),
        T.StructField("city", _S), T.StructField("horse", _S),
        T.StructField("betfair_back", _D), T.StructField("win_chance", _D),
        T.StructField("loose_chance", _D),
    ]),
    "model_specs": T.StructType([
        T.StructField("name", _S), T.StructField("type", _S),
        T.StructField("features", _S), T.StructField("label", _S),
        T.StructField("started", _I), T.StructField("odds", _D),
        T.StructField("estimators", _I), T.StructField("criterion", _S),
        T.StructField("min_samples_split", _I),
        T.StructField("min_samples_leaf", _I), T.StructField("max_depth", _I),
        T.StructField("use", _S), T.StructField("lucro_teste", _D),
    ]),
    "captured_pages": T.StructType([
        T.StructField("page_id", _L), T.StructField("source", _S),
        T.StructField("kind", _S), T.StructField("url", _S),
        T.StructField("date", _DT), T.StructField("captured_at", _TS),
        T.StructField("html", _S),
    ]),
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


class SchemaMismatch(ValueError):
    """A captured table lacks a declared column or has an incompatible type."""


def _compatible(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    if isinstance(wanted, _INTEGRAL):
        return isinstance(actual, _INTEGRAL)
    if isinstance(wanted, T.DoubleType):
        return isinstance(actual, _NUMERIC)
    if isinstance(wanted, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _compatible(
            actual.elementType, wanted.elementType)
    return type(actual) is type(wanted)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the declared schema of ``name`` and cast to it."""
    schema = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    wrong = [f.name for f in schema.fields
             if not _compatible(actual[f.name], f.dataType)]
    if wrong:
        raise SchemaMismatch(f"{name}: incompatible types for {wrong}")
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        if actual[f.name] != f.dataType:
            c = c.cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast(_D))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one captured table from ``base_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), name)


# --------------------------------------------------------------------------
# stage tables exported as CSV

#: Stage files name the bookmaker price column by its old name.
LEGACY_NAMES = {"oddschecker": "odds"}
#: Date texts in stage files: dotted (results stages) or ISO.
STAGE_DATE_FORMATS = ("yyyy.MM.dd", "yyyy-MM-dd")
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def _from_text(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)).cast("date")
                            for f in STAGE_DATE_FORMATS])
    if isinstance(dtype, T.ArrayType):
        # lists were written as Python list text: ['5/2', '11']
        return F.from_json(F.regexp_replace(c, "'", '"'), dtype)
    if isinstance(dtype, T.StringType):
        return c
    return c.try_cast(dtype)


def read_stage_csv(spark: SparkSession, path: str, name: str,
                   null_value: str = "") -> DataFrame:
    """Read a stage table of ``name`` saved as CSV with a header.

    Every column arrives as text and is cast by name to the declared type;
    legacy column names are renamed, dates may be dotted or ISO, and values
    that do not parse become null instead of failing the job. ``null_value``
    is the text of a missing value; with the default, an empty field is
    missing, and files that must keep empty texts apart from missing ones
    are written with another marker.
    """
    raw = spark.read.options(**CSV_OPTIONS, nullValue=null_value).csv(path)
    for old, new in LEGACY_NAMES.items():
        if old in raw.columns and new not in raw.columns:
            raw = raw.withColumnRenamed(old, new)
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    return raw.select(*[_from_text(f.name, f.dataType).alias(f.name) for f in schema.fields])
