"""Event-time windows over orders that arrive late."""

from __future__ import annotations

import datetime as dt
import os

from strata.plans import retail_streams


def test_rows_beyond_the_lateness_are_dropped(spark, tmp_path):
    # made-up arrivals, one file each; the noon order moves the watermark to 11:59
    arrivals = ["10:05:00", "12:00:00", "11:59:30", "10:30:00"]
    source = tmp_path / "orders"
    for i, at in enumerate(arrivals):
        spark.createDataFrame([(f"2024-01-01 {at}",)], "order_datetime string").coalesce(1).write.parquet(f"{source}/{i}")
        for f in (source / str(i)).glob("*.parquet"):
            os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = (spark.readStream.schema("order_datetime string").option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(str(source)))
    found = retail_streams.late_data_counts(stream, f"{tmp_path}/counts", f"{tmp_path}/state").collect()
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    assert {(r.window_start, r.order_count) for r in found} == {(hour(10), 1), (hour(11), 1), (hour(12), 1)}
