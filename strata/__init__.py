"""strata: bronze → silver → gold table jobs on stock Apache Spark.

The package turns landed files and change feeds into analytics-ready tables:

* ``sources``   – file readers (JSON Lines, CSV by header, rescue, bad records,
  lineage) and idempotent batch loads.
* ``operators`` – data-quality rules, change data capture (SCD1/SCD2), MERGE,
  surrogate keys, file layout and privacy transforms.
* ``functions`` – column expressions shared by the jobs (money arithmetic,
  timestamp parsing, calendar parts, "latest row per key").
* ``streaming`` – incremental file ingestion, append flows, windowed counts,
  stream-static enrichment and micro-batch writers.
* ``plans``     – the table jobs themselves, one module per pipeline.

Every job is a DataFrame plan; rows never pass through the Spark driver.
"""

__all__ = ["session"]
