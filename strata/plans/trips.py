"""Scheduled trip report job: a row-count gate, per-trip metrics, a summary report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions import money
from strata.operators import quality
from strata.sources.tables import read_table


class GateFailed(RuntimeError):
    """The source table has fewer rows than the job needs."""


def gate(spark: SparkSession, base_dir: str, source_table: str = "taxi_trips", min_rows: int = 100) -> dict:
    """Count the source rows and compare with ``min_rows``; hands status and count on."""
    n, status = quality.gate_min_rows(read_table(spark, base_dir, source_table), min_rows)
    return {"source_table": source_table, "row_count": n, "min_rows": min_rows, "status": status}


def min_row_gate(spark: SparkSession, base_dir: str, source_table: str = "taxi_trips",
                 min_rows: int = 100) -> DataFrame:
    """One row: source_table, row_count, min_rows, status; raises GateFailed after computing a FAIL."""
    res = gate(spark, base_dir, source_table, min_rows)
    if res["status"] != "PASS":
        raise GateFailed(f"{source_table} has {res['row_count']} rows, fewer than {min_rows}")
    return spark.createDataFrame([res], "source_table string, row_count bigint, min_rows bigint, status string")


def metrics(trips: DataFrame, run_date: str) -> DataFrame:
    """Duration in minutes and fare per mile (0 unless distance > 0), both rounded to 2 places."""
    secs = F.unix_seconds("tpep_dropoff_datetime") - F.unix_seconds("tpep_pickup_datetime")
    dist = F.col("trip_distance")
    return trips.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount",
        F.round(secs / F.lit(60.0), 2).alias("trip_duration_minutes"),
        F.when(dist > 0, F.round(F.col("fare_amount") / dist, 2)).otherwise(F.lit(0.0)).alias("cost_per_mile"),
        F.lit(run_date).alias("processing_date"))


def trip_metrics(spark: SparkSession, base_dir: str, run_date: str = "2025-04-01") -> DataFrame:
    return metrics(read_table(spark, base_dir, "taxi_trips"), run_date)


def report(trips: DataFrame) -> DataFrame:
    """Trip count, fare total, mean fare, mean distance and largest fare, rounded to 2 places."""
    fare_sum = money.exact_sum("fare_amount")
    dist_sum = money.exact_sum("trip_distance")
    return trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.round(fare_sum.cast("double"), 2).alias("total_revenue"),
        F.round(fare_sum.cast("double") / F.count("fare_amount"), 2).alias("avg_fare"),
        F.round(dist_sum.cast("double") / F.count("trip_distance"), 2).alias("avg_distance"),
        F.round(F.max("fare_amount"), 2).alias("max_fare"))


def write_metrics(spark: SparkSession, base_dir: str, run_date: str, target: str) -> dict:
    """Write the metrics of every trip to the new folder ``target``; hands status and rows written on."""
    trip_metrics(spark, base_dir, run_date).write.parquet(target)
    return {"status": "PASS", "row_count": spark.read.parquet(target).count()}   # from the file footers


def trip_report_run(spark: SparkSession, base_dir: str, min_rows: int = 100,
                    run_date: str = "2025-04-01") -> DataFrame:
    """Gate, then write the metrics table, then report over every trip; each step starts from what the one before handed on."""
    counted = gate(spark, base_dir, "taxi_trips", min_rows)
    if counted["status"] != "PASS":
        raise GateFailed(f"taxi_trips has {counted['row_count']} rows, fewer than {min_rows}")
    written = write_metrics(spark, base_dir, run_date, f"{session.workspace(spark, 'trip_report')}/trip_metrics")
    if written["status"] != "PASS" or written["row_count"] != counted["row_count"]:
        raise GateFailed(f"metrics were written for {written['row_count']} of {counted['row_count']} trips")
    return report(read_table(spark, base_dir, "taxi_trips"))
