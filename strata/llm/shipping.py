"""Hand files and this package's code to the executors through the shared folder."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from strata.session import workspace

_SHIPPED: set[str] = set()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to any storage that Spark can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def ship_code(spark: SparkSession) -> None:
    """Let Python workers import this package, also where it isn't installed; once per application."""
    if spark.sparkContext.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    path = f"{workspace(spark, 'code')}/{package.name}.zip"
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(spark.sparkContext.applicationId)
