"""Running streams to completion and reading their progress."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.sources import fs

#: On local disks Spark's default way to write progress files starts several processes per file.
PROGRESS_FILES = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_PROGRESS_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_starting = threading.Lock()
#: Seconds between looks at a running stream, which itself keeps only its latest 100 reports, and after how many they are fetched.
POLL_S = 1
FETCHED = 40


def await_done(query: StreamingQuery) -> list[dict]:
    """Wait until an available-now query has drained its input; return the report of every micro-batch."""
    reports: dict[int, dict] = {}
    finished, fetched = False, -1
    while not finished:
        finished = query.awaitTermination(POLL_S)
        latest = query.lastProgress
        if not finished and (latest is None or latest["batchId"] < fetched + FETCHED):
            continue
        fetched = latest["batchId"] if latest else fetched
        for p in query.recentProgress:
            batch = p.get("batchId")
            if batch is not None and (batch not in reports or p.get("numInputRows")):
                reports[batch] = p
    if query.exception() is not None:
        raise query.exception()
    return [reports[b] for b in sorted(reports)]


def _start(writer: DataStreamWriter, df: DataFrame, checkpoint: str, target: str | None = None) -> StreamingQuery:
    """Start an available-now run. A stream keeps the settings that its session had at the start, so the
    one made here holds for this stream only; a session that has its own keeps it."""
    spark = df.sparkSession
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with _starting:
        if spark.conf.get(PROGRESS_FILES, None) or not all(fs.is_local(spark, p) for p in (checkpoint, target) if p):
            return writer.start(target)
        spark.conf.set(PROGRESS_FILES, LOCAL_PROGRESS_FILES)
        try:
            return writer.start(target)
        finally:
            spark.conf.unset(PROGRESS_FILES)


def to_parquet(df: DataFrame, target: str, checkpoint: str) -> list[dict]:
    """Append a stream to a Parquet folder (exactly-once file sink) in one available-now run."""
    return await_done(_start(df.writeStream.format("parquet").outputMode("append"), df, checkpoint, target))


def start_continuous(df: DataFrame, target: str, checkpoint: str, every: str = "10 seconds",
                     fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to ``target`` polling at a fixed interval until ``stop()`` is called."""
    return (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start(target))


def foreach_batch(df: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> list[dict]:
    """Hand every micro-batch to ``fn(batch_df, batch_id)`` in one available-now run."""
    return await_done(_start(df.writeStream.foreachBatch(fn).outputMode(output_mode), df, checkpoint))


def input_rows(progress: list[dict]) -> int:
    return sum(int(p.get("numInputRows") or 0) for p in progress)
