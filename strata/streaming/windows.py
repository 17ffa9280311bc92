"""Event-time windows over streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rows import latest_by
from strata.streaming import runs
from strata.streaming.writers import read_batches, write_batch_once


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def windowed_counts(events: DataFrame, event_col: str, keys: Sequence[str] = (), window: str = "30 seconds",
                    watermark: str = "1 minute", count_col: str = "order_count") -> DataFrame:
    """Counts per tumbling window (aligned to the epoch) and key; state is
    evicted once the watermark passes a window's end, and rows later than the
    watermark are dropped."""
    return (events.withWatermark(event_col, watermark)
            .groupBy(F.window(event_col, window), *keys)
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    *keys, count_col))


def run_update_mode(counts: DataFrame, target: str, checkpoint: str) -> list[dict]:
    """Emit changed windows each micro-batch (update mode) into batch folders.

    Open windows are kept on disk rather than in executors' memory, unless the session names a state store.
    """
    spark = counts.sparkSession
    if STATE_STORE not in spark.conf.getAll:
        spark.conf.set(STATE_STORE, ON_DISK)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch_once(df.withColumn("_batch", F.lit(batch_id)), target, batch_id)
    return runs.foreach_batch(counts, sink, checkpoint, output_mode="update")


def latest_counts(spark, target: str, keys: Sequence[str]) -> DataFrame:
    """The final count of every (window, key): its value in the latest batch that emitted it."""
    rows = read_batches(spark, target)
    cols = [c for c in rows.columns if c != "_batch"]
    return latest_by(rows, ["window_start", *keys], ["_batch"]).select(*cols)
