"""Validation of published tables with an audit event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import eventlog

VALIDATION_SCHEMA = "table_name string, status string, row_count bigint, error string"


class ValidationFailed(RuntimeError):
    """A published table is missing, unreadable or empty (raised after the audit event is written)."""


def validate_tables(spark: SparkSession, tables: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """PASS when a table reads and has rows; FAIL otherwise, with the error cut to 200 characters.

    One count per table; only the per-table results reach the Spark driver.
    """
    rows = []
    for name, path in tables.items():
        try:
            n = spark.read.format(fmt).option("recursiveFileLookup", "true").load(path).count()
            rows.append((name, "PASS" if n > 0 else "FAIL", n, None))
        except Exception as exc:
            rows.append((name, "FAIL", 0, str(exc)[:200]))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def audit(results: DataFrame, event_log: str, job_run_id: str, fail: bool = True) -> DataFrame:
    """Append one PIPELINE_VALIDATION event (SUCCESS/FAILURE, details as JSON), then
    raise ValidationFailed if any table failed and ``fail`` is set."""
    results = results.cache()
    eventlog.append(eventlog.event_from_metrics(results, job_run_id, "PIPELINE_VALIDATION",
                                                status_col="status"), event_log)
    failed = results.where("status <> 'PASS'").count()
    if failed and fail:
        raise ValidationFailed(f"{failed} published table(s) failed validation")
    return results
