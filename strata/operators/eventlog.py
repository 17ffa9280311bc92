"""Append-only event log of pipeline runs (Parquet folder).

Each event: event_id, event_timestamp, job_run_id, event_type, status and a
JSON ``details`` column. Details are built inside Spark from small metric
frames (one row per rule or table), never from data rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources import fs

EVENT_COLUMNS = ["event_id", "event_timestamp", "job_run_id", "event_type", "status", "details"]


def event_from_metrics(metrics: DataFrame, job_run_id: str, event_type: str,
                       status: str | None = None, status_col: str | None = None) -> DataFrame:
    """One event row whose details hold ``metrics`` as a JSON array.

    With ``status_col``, the event status is SUCCESS when every metric row has
    PASS in that column, else FAILURE.
    """
    rows = F.sort_array(F.collect_list(F.struct(*metrics.columns)))
    aggs = [F.to_json(rows).alias("details")]
    if status_col:
        aggs.append(F.when(F.count_if(F.col(status_col) != "PASS") == 0, "SUCCESS")
                    .otherwise("FAILURE").alias("status"))
    ev = metrics.agg(*aggs)
    if not status_col:
        ev = ev.withColumn("status", F.lit(status))
    return ev.select(
        F.lit(uuid.uuid4().hex).alias("event_id"),
        F.current_timestamp().alias("event_timestamp"),
        F.lit(job_run_id).alias("job_run_id"),
        F.lit(event_type).alias("event_type"),
        F.col("status"),
        F.col("details"),
    )


EVENT_LOG_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  event_id STRING COMMENT 'unique id of the event',
  event_timestamp TIMESTAMP COMMENT 'when the event was recorded',
  job_run_id STRING COMMENT 'run that produced the event',
  event_type STRING COMMENT 'PIPELINE_VALIDATION, flow_progress, data_quality, ...',
  status STRING COMMENT 'SUCCESS, FAILURE, COMPLETED',
  details STRING COMMENT 'JSON details')
USING parquet LOCATION '{location}'
"""


def create_table(spark, name: str, location: str) -> None:
    """Register the event log folder as a catalog table (no-op if it exists)."""
    spark.sql(EVENT_LOG_DDL.format(name=name, location=location))


def append_once(event: DataFrame, log_path: str) -> None:
    """Append unless the log has an event of this run and type, so that a replayed batch counts once."""
    if fs.exists(event.sparkSession, log_path):
        logged = event.sparkSession.read.schema("job_run_id string, event_type string").parquet(log_path)
        event = event.join(logged, ["job_run_id", "event_type"], "left_anti")
    if not event.isEmpty():
        append(event, log_path)


def append(event: DataFrame, log_path: str) -> None:
    event.select(*EVENT_COLUMNS).coalesce(1).write.mode("append").parquet(log_path)
