"""Session settings and the shared working folder used by table jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def prepare(spark: SparkSession) -> SparkSession:
    """Run jobs in UTC so that timestamps, dates and windows are stable.

    Listing a folder with many partitions (a date-partitioned table has one per
    day) runs as a Spark job; unless configured, it uses one wave of tasks
    instead of one task per folder.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(LISTING_PARALLELISM, None) is None:
        spark.conf.set(LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job under the shared root."""
    prepare(spark)
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def in_parallel(*steps: Callable[[], object]) -> list:
    """Run independent steps at once: each submits its own Spark jobs, which the
    scheduler runs side by side. Results come back in the order given."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
