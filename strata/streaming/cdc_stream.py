"""Type 1 and type 2 tables kept up to date by batches of changes, in whatever order they arrive.

Each batch touches only the partitions that hold its keys. Applying a batch again, also after a crash half
way, leaves the tables as they were. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cdc
from strata.sources import fs
from strata.streaming.buckets import BUCKET_ROWS, BucketedTable
from strata.streaming.writers import batch_dir, read_batches, write_batch_once


class IncrementalHistory:
    """Type 2 history. A late event can split a version, and one equal to its new predecessor opens none,
    so the history of the partitions that a batch touches is derived again from all their changes."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sequence_by: str, tracked: Sequence[str],
                 bucket_rows: int = BUCKET_ROWS, **history_options):
        self.keys, self.sequence_by, self.tracked, self.options = list(keys), sequence_by, list(tracked), history_options
        self.log = BucketedTable(spark, f"{root.rstrip('/')}/changes", keys, bucket_rows)
        self.history = BucketedTable(spark, f"{root.rstrip('/')}/history", keys, bucket_rows)

    def apply(self, changes: DataFrame) -> None:
        # a repeated event counts once, so a batch that comes again adds nothing
        self.log.replace(self.log.read(self.log.touched(changes)).unionByName(changes).distinct() if self.log.buckets() else changes)
        self.log.grow()
        derive = lambda rows: cdc.scd2_history(rows, self.keys, self.sequence_by, self.tracked, **self.options)
        if self.history.buckets() == self.log.buckets():
            self.history.replace(derive(self.log.read(self.log.touched(changes))))
        else:   # the first batch, or the change log has grown
            self.history.create(derive(self.log.read()), self.log.buckets())

    def current(self) -> DataFrame:
        return self.history.read()


class IncrementalState:
    """Type 1 table of last known values (``cdc.scd1_state`` with ``ignore_null_updates``), and what each batch changed in it.

    Of a key's changes only those are kept that can still matter: the latest delete, the latest upsert, and for each
    column the latest upsert with a value. These merge in any order, so a late event takes effect at its own
    sequence. A truncate is kept as its time; rows of keys that it ends stay stored, out of sight.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sequence_by: str, columns: Sequence[str],
                 delete_when: Column, truncate_when: Column, bucket_rows: int = BUCKET_ROWS):
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.seq, self.columns = list(keys), sequence_by, list(columns)
        self.delete_when, self.truncate_when = (F.coalesce(c, F.lit(False)) for c in (delete_when, truncate_when))
        self.kept = BucketedTable(spark, f"{self.root}/kept", keys, bucket_rows)

    def _merged(self, events: DataFrame) -> DataFrame:
        row = F.struct(self.seq, *self.columns, "_delete")
        upsert = ~F.col("_delete")
        latest = [F.max(F.when(F.col("_delete"), row)), F.max(F.when(upsert, row)), *[F.max(F.when(upsert & F.col(c).isNotNull(), row)) for c in self.columns]]
        return (events.groupBy(*self.keys).agg(F.array_distinct(F.array_compact(F.array(*latest))).alias("_rows"))
                .select(*self.keys, F.inline("_rows")))

    def _visible(self, kept: DataFrame, truncated: DataFrame) -> DataFrame:
        after = kept.join(F.broadcast(truncated.agg(F.max("at").alias("_at"))), F.col("_at").isNull() | (F.col(self.seq) > F.col("_at")))
        return cdc.scd1_state(after, self.keys, self.seq, self.columns, delete_when=F.col("_delete"), ignore_null_updates=True)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Merge one batch and record its row changes; a batch that was recorded before changes nothing."""
        made, times = f"{self.root}/changes", f"{self.root}/truncates"
        events = changes.where(~self.truncate_when).select(*self.keys, self.seq, *self.columns, self.delete_when.alias("_delete"))
        write_batch_once(changes.where(self.truncate_when).agg(F.max(self.seq).alias("at")).withColumn("batch", F.lit(batch_id)), times, batch_id)
        truncated = read_batches(self.spark, times)
        first = not self.kept.buckets()
        stored = events.limit(0) if first else self.kept.read()
        in_reach = stored if first else self.kept.read(self.kept.touched(events))
        merged = self._merged(in_reach.unionByName(events)).checkpoint()
        if not fs.exists(self.spark, batch_dir(made, batch_id)):
            earlier = truncated.where(F.col("batch") != batch_id)
            cut, cut_before = (t.agg(F.max("at")).first()[0] for t in (truncated, earlier))
            keys = events.select(*self.keys).distinct()
            if cut == cut_before:   # only keys with events can change
                before, after = in_reach.join(keys, self.keys, "left_semi"), merged.join(keys, self.keys, "left_semi")
            else:
                before, after = stored, stored.join(keys, self.keys, "left_anti").unionByName(merged.join(keys, self.keys, "left_semi"))
            write_batch_once(self._changes(self._visible(before, earlier), self._visible(after, truncated)).withColumn("batch", F.lit(batch_id)), made, batch_id)
        self.kept.replace(merged)
        self.kept.grow()

    def _changes(self, before: DataFrame, after: DataFrame) -> DataFrame:
        row = F.struct(*self.columns, self.seq)
        both = (before.select(*self.keys, row.alias("_old")).unionByName(after.select(*self.keys, row.alias("_new")), allowMissingColumns=True)
                .groupBy(*self.keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")))   # a key has one row at most on either side
        kind = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
        return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*self.keys, kind.alias("change_type"), F.coalesce("_new", "_old").alias("_row")).select(*self.keys, "change_type", "_row.*")

    def current(self) -> DataFrame:
        return self._visible(self.kept.read(), read_batches(self.spark, f"{self.root}/truncates"))

    def changes(self) -> DataFrame:
        """Inserted, updated and deleted rows by ``batch``, as they were after it; a deleted row as it was before."""
        return read_batches(self.spark, f"{self.root}/changes")
