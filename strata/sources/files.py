"""Readers for landed files.

Paths are reported relative to the landing zone's root (``/landing/...``), so
lineage stays the same wherever the zone is mounted.

* JSON Lines are read as text and parsed with ``from_json`` in PERMISSIVE
  mode: a field that does not fit its type is NULL and the raw line goes to the
  corrupt-record column. Parsing inside the plan keeps counts honest (a count
  cannot skip the parse) and works the same for batch and streaming reads.
* CSV files are bound by header name. Spark binds CSV columns by position, so
  files are grouped by their first line and each group is read with a schema
  in its own column order, then aligned by name.
"""

from __future__ import annotations

import csv
import json
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import session
from strata.sources import fs

CORRUPT = "corrupt_record"


class MalformedRecords(RuntimeError):
    """Raised by fail mode when a landed record does not parse."""


def zone_path(file_path: Column, root: str) -> Column:
    """The part of a file URI below the zone ``root``, starting with '/'."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", root.rstrip("/"))
    return F.regexp_extract(file_path, re.escape(root_path) + r"(/.*)$", 1)


def with_lineage(df: DataFrame, root: str, path_col: str = "source_file_path",
                 mtime_col: str | None = "file_modification_time") -> DataFrame:
    """Add the zone-relative file path (and modification time) from the scan metadata."""
    cols = [zone_path(F.col("_metadata.file_path"), root).alias(path_col)]
    if mtime_col:
        cols.append(F.col("_metadata.file_modification_time").alias(mtime_col))
    return df.select("*", *cols)


def text_lines(spark: SparkSession, root: str, glob: str, stream: bool = False,
               max_files: int | None = None, zone: str | None = None) -> DataFrame:
    """Non-empty lines of the files under ``root`` whose name matches ``glob``, with lineage.

    ``_path`` is relative to ``zone`` (default ``root``).
    """
    session.prepare(spark)
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if stream and max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.load(root)
    lines = lines.select(F.col("value").alias("_line"),
                         zone_path(F.col("_metadata.file_path"), zone or root).alias("_path"),
                         F.col("_metadata.file_modification_time").alias("_mtime"))
    return lines.where(F.length(F.trim(F.col("_line"))) > 0)


def parse_json(lines: DataFrame, schema: T.StructType, corrupt_col: str | None = CORRUPT,
               line_col: str = "_line") -> DataFrame:
    """Parse JSON text with a fixed schema; other fields are ignored, field names match exactly."""
    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(F.col(line_col), full,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                          "allowNonNumericNumbers": "false"})  # the text "NaN" is no number
    out = lines.withColumn("_j", parsed)
    cols = [F.col(f"_j.{f.name}").alias(f.name) for f in schema.fields]
    if corrupt_col:
        cols.append(F.col("_j._corrupt").alias(corrupt_col))
    rest = [c for c in lines.columns if c != line_col]
    return out.select(*cols, *rest)


def read_json_lines(spark: SparkSession, root: str, schema: T.StructType, glob: str = "*.json",
                    mode: str = "permissive", corrupt_col: str = CORRUPT, zone: str | None = None) -> DataFrame:
    """JSON Lines under ``root`` with a fixed schema.

    mode 'permissive' keeps malformed lines (fields NULL, raw line in
    ``corrupt_col``); 'drop' leaves them out; 'fail' raises MalformedRecords if
    any line is malformed. The zone path is in column ``path``.
    """
    parsed = parse_json(text_lines(spark, root, glob, zone=zone), schema, "_bad").withColumnRenamed("_path", "path")
    parsed = parsed.drop("_mtime")
    if mode == "permissive":
        return parsed.withColumnRenamed("_bad", corrupt_col)
    if mode == "fail":
        bad = parsed.where(F.col("_bad").isNotNull()).limit(1).count()
        if bad:
            raise MalformedRecords(f"malformed JSON record under {root}")
    elif mode != "drop":
        raise ValueError(f"unknown mode {mode!r}")
    return parsed.where(F.col("_bad").isNull()).drop("_bad")


# ---------------------------------------------------------------- CSV by header

class UnboundHeader(ValueError):
    """A CSV file's first line names none of the wanted columns."""


def header_layouts(spark: SparkSession, root: str, glob: str, paths: Sequence[str] | None = None,
                   zone: str | None = None) -> dict[str, list[str]]:
    """Map each distinct first line to the files that start with it.

    Only the first block of each file is looked at, and with ``paths`` only those
    files. The result is metadata: one entry per file that has any text.
    """
    base = (zone or root).rstrip("/")
    reader = spark.read.format("text").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    lines = reader.load(root if paths is None else [base + p for p in paths])
    first = (lines.where((F.col("_metadata.file_block_start") == 0) & (F.length(F.trim("value")) > 0))
             .select("value", zone_path(F.col("_metadata.file_path"), base).alias("path"), F.monotonically_increasing_id().alias("at"))
             .groupBy("path").agg(F.min_by("value", "at").alias("header")))
    layouts = defaultdict(list)
    for row in first.orderBy("path").toLocalIterator():
        layouts[row["header"]].append(row["path"])
    return dict(layouts)


def read_csv_by_header(spark: SparkSession, root: str, columns: Sequence[str], glob: str = "*.csv",
                       types: dict[str, T.DataType] | None = None, corrupt_col: str | None = None,
                       date_format: str = "yyyy-MM-dd", paths: Sequence[str] | None = None,
                       zone: str | None = None) -> DataFrame:
    """CSV files whose first line is a header, values bound by header name.

    Columns are text unless ``types`` says otherwise; an empty field is NULL;
    fewer fields give NULLs, extra fields are ignored. A column that a header
    lacks is NULL in that file, and further columns are ignored; a header with
    none of ``columns`` raises UnboundHeader. With ``corrupt_col`` a
    line whose field count differs from the header, or whose typed value does
    not parse, keeps its raw text there. ``paths`` limits the read to those
    zone paths. The zone path is in column ``path``.
    """
    session.prepare(spark)
    types = types or {}
    zone = zone or root
    base = zone.rstrip("/")
    extra = [corrupt_col] if corrupt_col else []
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in [*columns, *extra, "path"]])
    out = spark.createDataFrame([], schema)
    if paths is not None and not paths:
        return out
    for header, files in header_layouts(spark, root, glob, paths, zone).items():
        names = [h.strip() for h in next(csv.reader([header.removeprefix("\ufeff")]))]
        place = {c: names.index(c) for c in columns if c in names}
        if not place:
            raise UnboundHeader(f"{files[0]} starts with {header!r}, which names none of {list(columns)}")
        wanted = {i: c for c, i in place.items()}
        fields = [T.StructField(f"_{i}", types.get(wanted.get(i), T.StringType())) for i in range(len(names))]
        reader = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
                  .option("dateFormat", date_format).option("enforceSchema", "true"))
        if corrupt_col:
            fields.append(T.StructField(corrupt_col, T.StringType()))
            # unwanted columns are parsed too, so that every field is counted
            reader = reader.option("columnNameOfCorruptRecord", corrupt_col)
        rows = reader.schema(T.StructType(fields)).csv([base + p for p in files])
        out = out.unionByName(rows.select(
            *[F.col(f"_{place[c]}").alias(c) if c in place else F.lit(None).cast(schema[c].dataType).alias(c) for c in columns],
            *extra, zone_path(F.col("_metadata.file_path"), zone).alias("path")))
    return out


def query_csv_path(spark: SparkSession, path_glob: str, width: int) -> DataFrame:
    """``SELECT * FROM csv.`glob``` with no options: header lines are data and
    columns are positional strings _c0.. _c{width-1} (missing ones NULL)."""
    session.prepare(spark)
    df = spark.sql(f"SELECT * FROM csv.`{path_glob}`")
    have = set(df.columns)
    return df.select(*[F.col(f"_c{i}") if f"_c{i}" in have else F.lit(None).cast("string").alias(f"_c{i}")
                       for i in range(width)])


# ---------------------------------------------------------------- rescue

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FRACTIONAL = ("FLOAT", "DOUBLE")


def _convert_sql(v: str, dtype: T.DataType) -> str:
    """SQL converting variant ``v`` to ``dtype``: numbers (integral ones for integer
    types) and text holding a number convert; anything else gives NULL."""
    t = f"schema_of_variant({v})"
    name = dtype.simpleString()
    integral = f"({t} IN {_INTEGRAL!r} OR {t} RLIKE '^DECIMAL\\\\([0-9]+,0\\\\)$')"
    numeric = f"({t} IN {_INTEGRAL + _FRACTIONAL!r} OR {t} LIKE 'DECIMAL%')"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        ok = f"({integral} OR {t} = 'STRING')"
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        ok = f"({numeric} OR {t} = 'STRING')"
    else:
        ok = "true"
    return f"CASE WHEN {ok} THEN try_variant_get({v}, '$', '{name}') END"


def rescue_json(lines: DataFrame, schema: T.StructType, rescued_col: str = "rescued_data",
                line_col: str = "_line") -> DataFrame:
    """Parse JSON lines with a partial schema, rescuing what does not fit.

    A declared value that converts (a JSON number, integral for integer
    columns, or text holding a number) fills its column; otherwise the column
    is NULL and the field goes to the rescued JSON object with its original
    value. JSON null is not a mismatch. Undeclared fields go to the rescued
    object unchanged. A line that is not a JSON object rescues as
    {"_corrupt_record": line}. No rescue gives NULL.
    """
    m = F.from_json(F.col(line_col), T.MapType(T.StringType(), T.VariantType()))
    df = lines.withColumn("_m", m)
    vals = [F.expr(_convert_sql(f"_m['{f.name}']", f.dataType)).alias(f.name) for f in schema.fields]
    keep_cond = "true"
    for f in schema.fields:
        keep_cond = (f"CASE WHEN k = '{f.name}' THEN NOT is_variant_null(v) AND "
                     f"({_convert_sql('v', f.dataType)}) IS NULL ELSE {keep_cond} END")
    rescued_map = F.expr(f"map_filter(_m, (k, v) -> {keep_cond})")
    rescued = (F.when(F.col("_m").isNull(),
                      F.to_json(F.create_map(F.lit("_corrupt_record"), F.col(line_col))))
               .when(F.size(rescued_map) > 0, F.to_json(rescued_map)))
    rest = [c for c in lines.columns if c != line_col]
    return df.select(*vals, rescued.alias(rescued_col), *rest)


# ---------------------------------------------------------------- schema inference

def infer_json_schema(spark: SparkSession, root: str, glob: str = "*.json", typed: bool = True) -> T.StructType:
    """Infer a JSON Lines schema from every line that is a JSON object.

    Integers give bigint, numbers with fractions double, any text string; a
    field that is always NULL is string. Without typing every field is string.
    Lines that are not JSON objects only feed Spark's corrupt-record column,
    which is left out.
    """
    session.prepare(spark)
    df = (spark.read.option("primitivesAsString", str(not typed).lower())
          .option("pathGlobFilter", glob).option("recursiveFileLookup", "true").json(root))
    fields = []
    for f in df.schema.fields:
        if f.name == "_corrupt_record":
            continue
        dt = f.dataType
        if isinstance(dt, T.NullType):
            dt = T.StringType()
        if isinstance(dt, T.DecimalType) and dt.scale == 0:
            dt = T.LongType()
        fields.append(T.StructField(f.name, dt))
    return T.StructType(fields)


def saved_schema(spark: SparkSession, state_dir: str, root: str, glob: str = "*.json",
                 typed: bool = True) -> T.StructType:
    """The schema saved beside the ingestion state; inferred and saved on first use."""
    path = f"{state_dir.rstrip('/')}/_schemas/schema.json"
    if fs.exists(spark, path):
        return T.StructType.fromJson(json.loads(fs.read_text(spark, path)))
    schema = infer_json_schema(spark, root, glob, typed)
    fs.write_text(spark, path, schema.json())
    return schema


# ---------------------------------------------------------------- any format

def read_files(spark: SparkSession, path: str | Sequence[str], fmt: str, schema: T.StructType | str | None = None,
               stream: bool = False, zone: str | None = None, **options) -> DataFrame:
    """One reader for csv, json, parquet, orc, text or binaryFile, batch or stream.

    ``options`` go to the reader as given (``header``, ``pathGlobFilter``,
    ``recursiveFileLookup``, ``mode``...). Streams need a schema. With
    ``zone`` the zone-relative file path and modification time are added.
    """
    session.prepare(spark)
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, str(v).lower() if isinstance(v, bool) else v)
    df = reader.load(path) if isinstance(path, str) or stream else reader.load(list(path))
    return with_lineage(df, zone) if zone else df
