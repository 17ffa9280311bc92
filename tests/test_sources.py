"""Landed-file readers, idempotent loads and file-stream ingestion on small
made-up zones written by the tests."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import types as T

from strata.plans import landing
from strata.sources import files
from strata.sources.files import MalformedRecords

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.DoubleType()),
                       T.StructField("name", T.StringType())])


def put(root, rel, lines, mtime=None):
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def test_json_lines_modes(spark, tmp_path):
    zone = str(tmp_path)
    # made-up order lines: a good one, a mistyped field, a cut-off line and an empty line
    put(zone, "/in/a.json", ['{"id": 1, "price": 2, "name": "x", "extra": 1}', '{"id": "7", "price": 1.5}',
                             '{"id": 3, "pri', ''])
    rows = {r.id: r for r in files.read_json_lines(spark, f"{zone}/in", SCHEMA, zone=zone).collect()}
    assert len(files.read_json_lines(spark, f"{zone}/in", SCHEMA, zone=zone).collect()) == 3
    assert rows[1].price == 2.0 and rows[1].corrupt_record is None and rows[1].path == "/in/a.json"
    assert files.read_json_lines(spark, f"{zone}/in", SCHEMA, mode="drop", zone=zone).count() == 1
    with pytest.raises(MalformedRecords):
        files.read_json_lines(spark, f"{zone}/in", SCHEMA, mode="fail", zone=zone)


def test_csv_binds_by_header_name(spark, tmp_path):
    zone = str(tmp_path)
    # made-up customer rows; the second file orders its columns differently
    put(zone, "/c/one.csv", ["id,name,city", '1,Ann,"Oslo, East"', "2,,Rome", ""])
    put(zone, "/c/two.csv", ["city,id,name", "Kyiv,3,Cy", "Lima,4", "Pune,5,Di,extra"])
    rows = sorted(tuple(r) for r in files.read_csv_by_header(spark, f"{zone}/c", ["id", "name", "city"], zone=zone)
                  .collect())
    assert rows == [("1", "Ann", "Oslo, East", "/c/one.csv"), ("2", None, "Rome", "/c/one.csv"),
                    ("3", "Cy", "Kyiv", "/c/two.csv"), ("4", None, "Lima", "/c/two.csv"),
                    ("5", "Di", "Pune", "/c/two.csv")]


def test_csv_header_is_the_first_line_whatever_it_names(spark, tmp_path):
    zone = str(tmp_path)
    # made-up customer rows: a further column, a missing one, quoted names, and a data line like a header
    put(zone, "/c/a.csv", ["id,note,name,city", "1,x,Ann,Oslo"])
    put(zone, "/c/b.csv", ["id,name", "2,Bo"])
    put(zone, "/c/c.csv", ['"id","name","city"', "3,Cy,Kyiv"])
    put(zone, "/c/d.csv", ["id,name,city", "city,id,name", "4,Di,Pune"])
    read = lambda **k: sorted(tuple(r)[:3] for r in files.read_csv_by_header(spark, f"{zone}/c", ["id", "name", "city"], zone=zone, **k).collect())
    assert read() == [("1", "Ann", "Oslo"), ("2", "Bo", None), ("3", "Cy", "Kyiv"), ("4", "Di", "Pune"), ("city", "id", "name")]
    assert read(paths=["/c/b.csv"]) == [("2", "Bo", None)] and read(paths=[]) == []
    put(zone, "/c/e.csv", ["colour,size", "red,5"])
    with pytest.raises(files.UnboundHeader):
        read()


def test_text_is_no_number(spark, tmp_path):
    zone = str(tmp_path)
    put(zone, "/in/a.json", ['{"id": 1, "price": "NaN"}'])
    row = files.read_json_lines(spark, f"{zone}/in", SCHEMA, zone=zone).first()
    assert row.price is None and row.corrupt_record == '{"id": 1, "price": "NaN"}'


def test_read_files_any_format(spark, tmp_path):
    zone = str(tmp_path)
    put(zone, "/t/a.txt", ["one", "two"])
    spark.createDataFrame([(1, "x")], "id int, v string").write.orc(f"{zone}/orc")
    assert files.read_files(spark, f"{zone}/t", "text").count() == 2
    assert files.read_files(spark, f"{zone}/orc", "orc").first().v == "x"
    rows = files.read_files(spark, f"{zone}/t", "text", zone=zone, pathGlobFilter="*.txt").collect()
    assert {r.source_file_path for r in rows} == {"/t/a.txt"}


def test_event_log_table(spark, tmp_path):
    from strata.operators import eventlog
    from strata.operators.validate import validate_tables
    log = str(tmp_path / "log")
    results = validate_tables(spark, {"missing": str(tmp_path / "nothing")})
    eventlog.append(eventlog.event_from_metrics(results, "run-1", "PIPELINE_VALIDATION", status_col="status"), log)
    eventlog.create_table(spark, "strata_test_event_log", log)
    row = spark.sql("SELECT event_type, status FROM strata_test_event_log").first()
    assert (row.event_type, row.status) == ("PIPELINE_VALIDATION", "FAILURE")
    spark.sql("DROP TABLE strata_test_event_log")


def test_archive_moves_old_files_out_of_the_source(spark, tmp_path):
    zone = str(tmp_path / "zone")
    old, new = time.time() - 90 * 86400, time.time() - 86400
    put(zone, "/landing/stream/orders/old.json", ['{"SalesOrderID": 1}'], old)
    put(zone, "/landing/stream/orders/new.json", ['{"SalesOrderID": 2}'], new)
    target, state = str(tmp_path / "t"), str(tmp_path / "s")
    landing.ingest_orders(spark, zone, target, state)
    as_of = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
    plan = {r.path: (r.action, r.destination) for r in
            landing.archive_processed(spark, zone, spark.read.parquet(target), as_of=as_of).collect()}
    assert plan == {"/landing/stream/orders/old.json": ("MOVE", "/archive/landing/stream/orders/old.json"),
                    "/landing/stream/orders/new.json": ("KEEP", None)}
    assert not os.path.exists(f"{zone}/landing/stream/orders/old.json")
    assert os.path.exists(f"{zone}/archive/landing/stream/orders/old.json")
    landing.ingest_orders(spark, zone, target, state)
    assert spark.read.parquet(target).count() == 2


def test_saved_schema_is_reused(spark, tmp_path):
    zone, state = str(tmp_path / "zone"), str(tmp_path / "state")
    put(zone, "/o/a.json", ['{"id": 1, "price": 2.5}', '{"id": 2, "price": null, "tag": "x"}', '[1]'])
    first = files.saved_schema(spark, state, f"{zone}/o")
    assert [(f.name, f.dataType.simpleString()) for f in first.fields] == [("id", "bigint"), ("price", "double"),
                                                                            ("tag", "string")]
    put(zone, "/o/b.json", ['{"id": "seven", "extra": true}'])
    assert files.saved_schema(spark, state, f"{zone}/o") == first
    untyped = files.infer_json_schema(spark, f"{zone}/o", typed=False)
    assert {f.dataType.simpleString() for f in untyped.fields} == {"string"}


def test_flows_append_by_name_with_subsets(spark, tmp_path):
    from strata.streaming import flows
    target = str(tmp_path / "t")
    assert flows.append_once(spark.createDataFrame([(1, "a", 2.0)], "id int, v string, x double"), target, "full")
    assert flows.append_once(spark.createDataFrame([("b", 3)], "v string, id int"), target, "subset")
    assert not flows.append_once(spark.createDataFrame([("c", 4)], "v string, id int"), target, "subset")
    rows = sorted(tuple(r) for r in flows.read_flows(spark, target, ["full", "subset"]).select("id", "v", "x").collect())
    assert rows == [(1, "a", 2.0), (3, "b", None)]


def _jobs(spark, progress) -> int:
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(progress[0]["runId"]))


def test_logging_progress_adds_no_job_to_a_batch(spark, tmp_path, monkeypatch):
    from strata.streaming import runs
    zone, reports, run = str(tmp_path / "zone"), [], runs.foreach_batch
    monkeypatch.setattr(runs, "foreach_batch", lambda *a: reports.extend(run(*a)) or reports)
    for i, lines in enumerate((['{"SalesOrderID": 1}'] * 2, [""], ['{"SalesOrderID": 2}'])):
        put(zone, f"/landing/stream/orders/f{i}.json", lines, time.time() - 100 + i)
    log = landing.ingest_orders_logged(spark, zone, str(tmp_path / "t"), str(tmp_path / "s"), str(tmp_path / "log"))
    orders = "/landing/stream/orders"
    assert sorted((r.batch_id, r.path) for r in log.collect()) == [(0, f"{orders}/f0.json"), (1, ""), (2, f"{orders}/f2.json")]
    assert _jobs(spark, reports) == 3
