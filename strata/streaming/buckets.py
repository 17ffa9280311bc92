"""A stored table that is kept up to date by parts.

Rows lie in partitions by a hash of their key. A write replaces just the partitions for which it has rows,
by Spark's dynamic partition overwrite. How many partitions there are follows from the number of rows; when
the table outgrows them it is written anew with more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import fs

BUCKET = "_bucket"
BUCKET_ROWS = 1_000_000


class BucketedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], bucket_rows: int = BUCKET_ROWS):
        self.spark, self.path, self.keys, self.bucket_rows = spark, path.rstrip("/"), list(keys), bucket_rows

    def buckets(self) -> int:
        """How many partitions the table has; 0 before the first write."""
        return fs.highest_version(self.spark, self.path, "of-")

    def _folder(self, buckets: int) -> str:
        return f"{self.path}/of-{buckets:09d}"

    def touched(self, rows: DataFrame) -> list[int]:
        """The partitions that hold the keys of ``rows``."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets())).cast("int")
        return [r[0] for r in rows.select(bucket).distinct().collect()]

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows of the named partitions, or all rows."""
        rows = self.spark.read.parquet(self._folder(self.buckets()))
        return (rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets))).drop(BUCKET)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows``, which must be complete for every partition that they touch."""
        buckets = self.buckets()
        if not buckets:
            self.create(rows, -(-rows.count() // self.bucket_rows))
        elif not rows.isEmpty():
            self._write(rows, self._folder(buckets))

    def grow(self) -> None:
        """Deal the rows out anew if the partitions have become twice as large as they should be."""
        total = self.read().count()   # from the file footers
        if total > 2 * self.buckets() * self.bucket_rows:
            self.create(self.read(), -(-total // self.bucket_rows))

    def create(self, rows: DataFrame, buckets: int) -> None:
        """Write the whole table into so many partitions; readers see it once it is complete."""
        buckets = max(1, buckets)
        staging = f"{self.path}/_new-{uuid.uuid4().hex}"
        self._write(rows, staging, buckets)
        if not fs.rename(self.spark, staging, self._folder(buckets)):
            raise RuntimeError(f"could not publish {self._folder(buckets)}")

    def _write(self, rows: DataFrame, folder: str, buckets: int | None = None) -> None:
        placed = rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(buckets or self.buckets())).cast("int"))
        placed.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(folder)
