"""Raw input tables stored as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import session


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    session.prepare(spark)
    return spark.read.parquet(table_path(base_dir, name))


def table_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """(folder, file-name glob) holding the files of table ``name``: the table's own
    folder when it is stored as part files, else the single file in ``base_dir``."""
    from strata.sources import fs
    path = table_path(base_dir, name)
    if fs.is_dir(spark, path):
        return path, "*.parquet"
    return base_dir.rstrip("/"), f"{name}.parquet"


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files (new files are new input)."""
    session.prepare(spark)
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    folder, glob = table_files(spark, base_dir, name)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def register_views(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Expose raw tables to SQL as temporary views named after them."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
