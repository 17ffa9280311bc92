"""Filter captured pages by URL lists as they stood when each page was fetched.

List entries are dated changes: an entry starts to block or allow a host, a domain or a path, or
is withdrawn. They become validity intervals, cut at month borders, so that captures find their
interval by an equality join on entry and month. No entry's history and no busy host has to fit
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What an entry does from its date on; of two changes at one time the first in this order counts.
ACTIONS = ("block", "allow", "remove")


def _month(time: Column) -> Column:
    return F.trunc(time, "month")


def validity_intervals(changes: DataFrame, until_month: Column) -> DataFrame:
    """`entry`, `month`, `action`, `valid_from`, `valid_to` (exclusive) of every entry in force.

    `changes` has `entry`, `action` and `listed_at`. An entry stays in force until its next change
    or the end of `until_month`. Rows without an entry, a date or a known action are passed over.
    """
    order = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    clean = (changes.select(F.lower(F.trim("entry")).alias("entry"), F.lower("action").alias("action"), F.col("listed_at").cast("timestamp").alias("valid_from"))
             .where(F.col("entry").isNotNull() & F.col("valid_from").isNotNull() & F.col("action").isin(*ACTIONS))
             .groupBy("entry", "valid_from").agg(F.min_by("action", order).alias("action"))
             .withColumn("month", _month(F.col("valid_from"))))
    # what holds at a month's end also opens the months up to and including the next one with changes
    by_entry = Window.partitionBy("entry").orderBy("month")
    opening = (clean.groupBy("entry", "month").agg(F.max_by("action", "valid_from").alias("action"))
               .withColumn("last", F.coalesce(F.lead("month").over(by_entry), until_month))
               .where((F.col("action") != "remove") & (F.col("last") > F.col("month")))
               .select("entry", "action", F.explode(F.sequence(F.add_months("month", 1), F.col("last"), F.expr("interval 1 month"))).alias("month"))
               .select("entry", F.col("month").cast("timestamp").alias("valid_from"), "action", "month"))
    # a change on the first instant of a month replaces what opens it
    both = clean.withColumn("own", F.lit(True)).unionByName(opening.withColumn("own", F.lit(False)))
    in_month = Window.partitionBy("entry", "month").orderBy("valid_from", "own")
    return (both.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(in_month), F.add_months("month", 1).cast("timestamp")))
            .where((F.col("action") != "remove") & (F.col("valid_to") > F.col("valid_from")))
            .select("entry", "month", "action", "valid_from", "valid_to"))


def url_keys(url: Column) -> Column:
    """Every entry that covers a URL: its host, each domain above, and each path prefix of the host."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*/([^?#]*)", 1)
    labels, parts = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda p: p != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(parts, F.lit(1), i), "/")))))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.coalesce(prefixes, F.array().cast("array<string>")))))


def filter_captures(captures: DataFrame, changes: DataFrame, id_column: str = "page_id", url_column: str = "url",
                    time_column: str = "fetched_at") -> DataFrame:
    """Judge every capture by the entries in force when it was fetched; the longest matching entry decides.

    Returns one row per distinct id, URL and fetch time, with `entry` and `action` (NULL where no
    entry applies), `valid_from`, and `kept`, which is false for blocked captures only. A capture
    without a URL or a time matches nothing and is kept. Other columns aren't returned.
    """
    last = captures.agg(_month(F.max(time_column))).first()[0]
    intervals = validity_intervals(changes, F.lit(last).cast("date"))
    looked_up = (captures.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(time_column).cast("timestamp").alias("at"))
                 .withColumn("month", _month(F.col("at"))).withColumn("entry", F.explode_outer(url_keys(F.col("url")))))
    joined = looked_up.join(intervals, (looked_up["entry"] == intervals["entry"]) & (looked_up["month"] == intervals["month"])
                            & (looked_up["at"] >= intervals["valid_from"]) & (looked_up["at"] < intervals["valid_to"]), "left")
    match = F.when(intervals["action"].isNotNull(), F.struct(
        F.length(intervals["entry"]).alias("n"), intervals["entry"].alias("entry"), intervals["action"].alias("action"), intervals["valid_from"].alias("valid_from")))
    best = joined.groupBy("id", looked_up["url"], "at").agg(F.max(match).alias("match"))
    return best.select(F.col("id").alias(id_column), F.col("url").alias(url_column), F.col("at").alias(time_column), "match.entry", "match.action",
                       "match.valid_from", (F.coalesce(F.col("match.action"), F.lit("")) != "block").alias("kept"))
