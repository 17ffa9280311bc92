"""Landing-zone jobs: hourly JSON Lines order files and customer CSV files.

A landing zone is a folder whose layout mirrors the producers':
``<zone>/landing/stream/orders/*.json`` and ``<zone>/landing/customers/*.csv``,
with stray files of other kinds beside them. Lineage paths are reported
relative to the zone (``/landing/...``).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.timeparse import parse_date
from strata.sources import copy_into as loads
from strata.sources import files, fs
from strata.streaming import ingest

ARCHIVE_THREADS = 16
ORDERS_DIR = "landing/stream/orders"
CUSTOMERS_DIR = "landing/customers"

# Fields of an hourly web order line, as ingested into bronze.
ORDER_FILE_SCHEMA = T.StructType([
    T.StructField("SalesOrderID", T.LongType()),
    T.StructField("SalesOrderDetailID", T.LongType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("ProductID", T.LongType()),
    T.StructField("OrderDateTime", T.StringType()),
    T.StructField("OrderQty", T.LongType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("UnitPriceDiscount", T.DoubleType()),
    T.StructField("LineTotal", T.DoubleType()),
    T.StructField("ShipMethod", T.StringType()),
    T.StructField("Status", T.StringType()),
])
# The fields a parsing check declares (no detail id, no discount).
ORDER_LINE_SCHEMA = T.StructType([f for f in ORDER_FILE_SCHEMA.fields
                                  if f.name not in ("SalesOrderDetailID", "UnitPriceDiscount")])
# A partial schema: everything else is rescued.
RESCUE_SCHEMA = T.StructType([T.StructField("SalesOrderID", T.LongType()),
                              T.StructField("CustomerID", T.LongType()),
                              T.StructField("UnitPrice", T.DoubleType())])
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country",
                    "registration_date", "customer_segment"]


def orders_dir(zone: str) -> str:
    return f"{zone.rstrip('/')}/{ORDERS_DIR}"


def customers_dir(zone: str) -> str:
    return f"{zone.rstrip('/')}/{CUSTOMERS_DIR}"


# ---------------------------------------------------------------- orders

def parse_order_json_lines(spark: SparkSession, zone: str) -> DataFrame:
    """Order lines with a fixed schema; malformed lines keep their raw text in corrupt_record."""
    return files.read_json_lines(spark, orders_dir(zone), ORDER_LINE_SCHEMA, zone=zone)


def malformed_line_modes(spark: SparkSession, zone: str, mode: str = "drop") -> DataFrame:
    """Order lines without malformed records: 'drop' leaves them out, 'fail' raises on any."""
    return files.read_json_lines(spark, orders_dir(zone), ORDER_LINE_SCHEMA, mode=mode, zone=zone)


def rescue_unknown_fields(spark: SparkSession, zone: str) -> DataFrame:
    """Order lines with a partial schema; unknown, mistyped and unparseable content is rescued as JSON."""
    lines = files.text_lines(spark, orders_dir(zone), "*.json", zone=zone)
    return files.rescue_json(lines, RESCUE_SCHEMA).drop("_path", "_mtime")


def inferred_schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in schema.fields],
                                 "column_name string, data_type string")


def infer_saved_schema(spark: SparkSession, zone: str, state_dir: str, typed: bool = True) -> DataFrame:
    """Field names and types of the order files, inferred once and saved with the ingestion state."""
    schema = files.saved_schema(spark, state_dir, orders_dir(zone), "*.json", typed)
    return inferred_schema_rows(spark, schema)


def load_orders(spark: SparkSession, zone: str, target: str, paths: Sequence[str] | None = None,
                merge_schema: bool = False, force: bool = False) -> dict:
    """Idempotent batch load of order files; fields beyond the fixed schema widen the
    target only with ``merge_schema`` (new fields load as strings)."""
    def read(todo: list[str]) -> DataFrame:
        base = orders_dir(zone)
        names = {f.name for f in ORDER_FILE_SCHEMA.fields}
        lines = files.text_lines(spark, base, "*.json", zone=zone).where(F.col("_path").isin(todo))
        keys = (lines.select(F.explode(F.map_keys(F.from_json("_line", "map<string,string>"))).alias("k"))
                .distinct().collect())
        extra = sorted({r["k"] for r in keys} - names)
        schema = T.StructType(ORDER_FILE_SCHEMA.fields + [T.StructField(k, T.StringType()) for k in extra])
        return files.parse_json(lines, schema, corrupt_col=None).drop("_mtime") \
                    .withColumnRenamed("_path", "source_file_path")
    return loads.copy_into(spark, target, orders_dir(zone), "*.json", read, paths=paths,
                           merge_schema=merge_schema, force=force, zone=zone)


def ingest_orders(spark: SparkSession, zone: str, target: str, checkpoint: str, max_files: int | None = None,
                  skip_initial: bool = False, columns: Sequence[str] | None = None, streams: int = 1) -> list[dict]:
    """One available-now run of the order file stream, or of several side by side, into the bronze folder ``target``."""
    return ingest.ingest_json(spark, orders_dir(zone), ORDER_FILE_SCHEMA, target, checkpoint, max_files=max_files,
                              skip_initial=skip_initial, columns=columns, zone=zone, streams=streams)


def ingest_orders_evolving(spark: SparkSession, zone: str, target: str, checkpoint: str, mode: str = "add",
                           max_files: int | None = None) -> list[dict]:
    """Order file stream whose schema gains new fields ('add'), ignores them or fails on them."""
    return ingest.ingest_evolving(spark, orders_dir(zone), ORDER_FILE_SCHEMA, target, checkpoint, mode=mode,
                                  max_files=max_files, zone=zone)


def archive_processed(spark: SparkSession, zone: str, ingested: DataFrame, as_of: str = "2026-01-01 00:00:00",
                      retention_days: int = 30, archive: str = "/archive", mode: str = "move") -> DataFrame:
    """Move (or delete) ingested source files older than the retention period.

    The archive lies outside the source folder, so archived files are never
    ingested again. Returns one row per ingested path: path, action
    (MOVE/DELETE/KEEP) and destination.
    """
    listing = loads.list_files(spark, orders_dir(zone), "*.json", zone)
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    done = ingested.select(F.col("source_file_path").alias("path")).distinct()
    plan = done.join(listing, "path", "left").select(
        "path", F.when(F.col("modified_at") < cutoff, F.lit("MOVE" if mode == "move" else "DELETE"))
                 .otherwise(F.lit("KEEP")).alias("action"))
    plan = plan.withColumn("destination", F.when(F.col("action") == "MOVE",
                                                 F.concat(F.lit(archive.rstrip("/")), F.col("path"))))
    decided = plan.collect()   # one row per ingested file: metadata, decided before anything moves
    base = zone.rstrip("/")

    def act(r) -> None:
        if r["action"] == "MOVE":
            fs.rename(spark, base + r["path"], base + r["destination"])
        elif r["action"] == "DELETE":
            fs.delete(spark, base + r["path"], recursive=False)

    # file-system metadata calls, issued concurrently
    with ThreadPoolExecutor(max_workers=ARCHIVE_THREADS) as pool:
        list(pool.map(act, [r for r in decided if r["action"] != "KEEP"]))
    return spark.createDataFrame([(r["path"], r["action"], r["destination"]) for r in decided],
                                 "path string, action string, destination string")


# ---------------------------------------------------------------- customers

def parse_customer_csv_files(spark: SparkSession, zone: str) -> DataFrame:
    """Customer CSV rows bound by header name; every column text, empty fields NULL."""
    return files.read_csv_by_header(spark, customers_dir(zone), CUSTOMER_COLUMNS, zone=zone)


def csv_header_as_data(spark: SparkSession, zone: str) -> DataFrame:
    """The customer files queried by path with no options: header lines are data rows."""
    return files.query_csv_path(spark, f"{customers_dir(zone)}/*.csv", 10)


def enrich_customers(rows: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Upper-case names, lower-case email, typed registration date and days since it."""
    reg = parse_date("registration_date")
    return rows.where(F.col("customer_segment").isNotNull()).select(
        "customer_id", F.upper("first_name").alias("first_name"), F.upper("last_name").alias("last_name"),
        F.lower("email").alias("email"), "city", "state", "country", reg.alias("registration_date"),
        "customer_segment",
        F.datediff(F.to_date(F.lit(as_of)), reg).cast("int").alias("days_since_registration"))


def customers_enriched(spark: SparkSession, zone: str, as_of: str = "2026-01-01") -> DataFrame:
    return enrich_customers(parse_customer_csv_files(spark, zone), as_of)


def read_customer_files(spark: SparkSession, zone: str, paths: Sequence[str] | None = None) -> DataFrame:
    """Customer rows of the given files with a typed registration date and source_file_path."""
    rows = files.read_csv_by_header(spark, customers_dir(zone), CUSTOMER_COLUMNS, paths=paths, zone=zone)
    return rows.select(*[parse_date(c).alias(c) if c == "registration_date" else F.col(c)
                         for c in CUSTOMER_COLUMNS], F.col("path").alias("source_file_path"))


def load_customers(spark: SparkSession, zone: str, target: str, paths: Sequence[str] | None = None,
                   force: bool = False) -> dict:
    """Idempotent batch load of customer CSV files into the bronze folder ``target``."""
    return loads.copy_into(spark, target, customers_dir(zone), "*.csv",
                           lambda todo: read_customer_files(spark, zone, todo),
                           paths=paths, force=force, zone=zone)


def reconcile(spark: SparkSession, target: str) -> dict:
    """Rows and distinct source files currently in a load target."""
    if not fs.exists(spark, target):
        return {"rows": 0, "distinct_files": 0}
    r = loads.read_target(spark, target).agg(F.count(F.lit(1)).alias("rows"),
                                             F.countDistinct("source_file_path").alias("files")).first()
    return {"rows": int(r["rows"]), "distinct_files": int(r["files"])}


BAD_RECORD_COLUMNS = "path string, record string, reason string"


def capture_bad_records(spark: SparkSession, zone: str, good_target: str, bad_target: str) -> DataFrame:
    """Typed customer load that diverts unparseable lines.

    A line is bad when its field count differs from its header, or when a
    non-empty registration_date is not a real yyyy-MM-dd date. Good rows go to
    ``good_target`` (Parquet), bad ones to ``bad_target`` as JSON with path,
    raw record and reason. Returns the bad-records table read back.
    """
    rows = files.read_csv_by_header(spark, customers_dir(zone), CUSTOMER_COLUMNS,
                                    types={"registration_date": T.DateType()}, corrupt_col="_record", zone=zone)
    rows = rows.persist()
    good = rows.where(F.col("_record").isNull()).drop("_record")
    bad = rows.where(F.col("_record").isNotNull())
    outside_quotes = F.regexp_replace(F.col("_record"), '"[^"]*"', "")
    n_fields = F.size(F.split(outside_quotes, ","))
    reason = F.when(n_fields != len(CUSTOMER_COLUMNS),
                    F.concat(F.lit("expected "), F.lit(str(len(CUSTOMER_COLUMNS))), F.lit(" fields, found "),
                             n_fields.cast("string"))) \
              .otherwise(F.lit("registration_date is not a valid yyyy-MM-dd date"))
    good.write.mode("errorifexists").parquet(good_target)
    bad.select("path", F.col("_record").alias("record"), reason.alias("reason")) \
       .write.mode("errorifexists").json(bad_target)
    rows.unpersist()
    return spark.read.schema(BAD_RECORD_COLUMNS).json(bad_target)


# ---------------------------------------------------------------- routing, logs, refresh

def route_landing(spark: SparkSession, zone: str, work: str) -> DataFrame:
    """Route a mixed zone to one bronze table per file pattern, each with its own progress.

    orders: ``*.json`` anywhere under /landing, parsed as order lines;
    customers: ``*.csv`` bound by header name. Other files go nowhere.
    Returns route, path and rows_loaded per routed file.
    """
    root = f"{zone.rstrip('/')}/landing"
    ingest.ingest_json(spark, root, ORDER_FILE_SCHEMA, f"{work}/bronze_orders", f"{work}/_state/orders",
                       zone=zone)
    ingest.ingest_listed_files(spark, root, "*.csv", f"{work}/bronze_customers", f"{work}/_state/customers",
                               lambda todo: read_customer_files(spark, zone, todo), zone=zone)
    from strata.streaming.writers import read_batches
    orders = spark.read.parquet(f"{work}/bronze_orders").groupBy("source_file_path").count() \
                  .select(F.lit("orders").alias("route"), F.col("source_file_path").alias("path"),
                          F.col("count").alias("rows_loaded"))
    customers = read_batches(spark, f"{work}/bronze_customers").groupBy("source_file_path").count() \
                     .select(F.lit("customers").alias("route"), F.col("source_file_path").alias("path"),
                             F.col("count").alias("rows_loaded"))
    return orders.unionByName(customers)


def ingest_orders_logged(spark: SparkSession, zone: str, target: str, checkpoint: str, event_log: str,
                         max_files: int | None = 1) -> DataFrame:
    """Order file stream that appends one progress event per micro-batch to ``event_log``.

    Returns batch_id, path (the files the batch read), num_input_rows and
    processed_rows_per_second.
    """
    from strata.operators import eventlog
    from strata.streaming import runs
    from strata.streaming.progress import progress_frame
    from strata.streaming.writers import IdempotentWriter, batch_paths

    writer = IdempotentWriter(target)
    lines = ingest.order_lines(spark, orders_dir(zone), max_files=max_files, zone=zone)
    progress = runs.foreach_batch(ingest.parsed_with_lineage(lines, ORDER_FILE_SCHEMA), writer, f"{checkpoint}/stream")
    handled = {*writer.written, *writer.skipped}
    report = progress_frame(spark, [p for p in progress if p["batchId"] in handled])
    # the files of all batches are looked up at once, not by a job in every batch
    rows = report.join(batch_paths(spark, target), "batch_id", "left").select(
        "batch_id", F.coalesce("path", F.lit("")).alias("path"), "num_input_rows", "processed_rows_per_second")
    events = rows.select(F.lit("run").alias("job_run_id"), F.to_json(F.struct("*")).alias("details"))
    eventlog.append(events.select(
        F.expr("uuid()").alias("event_id"), F.current_timestamp().alias("event_timestamp"), "job_run_id",
        F.lit("flow_progress").alias("event_type"), F.lit("COMPLETED").alias("status"), "details"), event_log)
    return rows


class BronzeTable:
    """An incrementally loaded table whose data and ingestion progress live
    together under one version folder. A full refresh starts a new version, so
    the old progress goes with the old data and the new version is rebuilt
    from all current input."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def version(self) -> int:
        return max(1, fs.highest_version(self.spark, self.root, "v"))

    def data(self, v: int | None = None) -> str:
        return f"{self.root}/v{(v or self.version()):06d}/data"

    def state(self, v: int | None = None) -> str:
        return f"{self.root}/v{(v or self.version()):06d}/_state"

    def full_refresh(self) -> int:
        v = self.version() + 1
        fs.mkdirs(self.spark, f"{self.root}/v{v:06d}")
        return v
