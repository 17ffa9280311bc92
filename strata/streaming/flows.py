"""Named flows appending into one target table.

Each flow writes to its own folder under the target (a streaming file sink's
folder must not be shared), and the table is the union of the flow folders by
column name, so a flow may carry a subset of the columns. Flows do not
deduplicate. A one-time flow records its completion and is skipped after.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import fs
from strata.streaming import runs


def flow_dir(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/flow={name}"


def append_stream(df: DataFrame, target: str, name: str, state_root: str) -> list[dict]:
    """Continuous flow: an available-now run with its own checkpoint."""
    return runs.to_parquet(df, flow_dir(target, name), f"{state_root.rstrip('/')}/{name}")


def append_once(df: DataFrame, target: str, name: str) -> bool:
    """One-time flow: runs only if it has never completed. True if it ran now."""
    spark = df.sparkSession
    out = flow_dir(target, name)
    if fs.exists(spark, f"{out}/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(out)
    return True


def backfill_then_follow(rows: DataFrame, stream: DataFrame, historic: Column, current: Column,
                         shape: Callable[[DataFrame], DataFrame], target: str, state_root: str) -> None:
    """Feed ``target`` from one input: its history once, as flow "backfill", and the rest as flow "live".

    ``rows`` and ``stream`` read the same files. The backfill takes the ``historic`` rows of the files
    that exist at the first run and notes those files. The live flow takes all ``current`` rows, and
    historic ones that arrive in later files, so every row counts once however the input is split.
    """
    spark, noted = rows.sparkSession, f"{target.rstrip('/')}/_backfilled_files"
    if not fs.exists(spark, f"{flow_dir(target, 'backfill')}/_SUCCESS"):
        rows.select(F.col("_metadata.file_path").alias("backfilled_file")).distinct().write.mode("overwrite").parquet(noted)
    append_once(shape(rows.where(historic)), target, "backfill")
    seen = spark.read.parquet(noted)
    followed = stream.withColumn("arrived_in", F.col("_metadata.file_path"))
    late = historic & F.col("backfilled_file").isNull()
    rest = followed.join(seen, followed["arrived_in"] == seen["backfilled_file"], "left").where(current | late)
    append_stream(shape(rest.drop("arrived_in", "backfilled_file")), target, "live", state_root)


def read_flows(spark: SparkSession, target: str, names: list[str]) -> DataFrame:
    """The target table: every flow's rows, aligned by column name."""
    parts = [spark.read.parquet(flow_dir(target, n)) for n in names if fs.exists(spark, flow_dir(target, n))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
