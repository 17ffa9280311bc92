"""Table jobs, one module per pipeline.

Each public job takes ``(spark, base_dir)`` where ``base_dir`` holds the raw
input tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write
tables do so under a fresh folder inside the shared ``spark.checkpoint.dir``.
"""
