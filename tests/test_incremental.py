"""Resumable and incremental jobs: interrupted runs, batches in any order, replays, restarts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cantera import jobs, storage
from cantera.plans import incremental as INC
from cantera.plans import stations as ST
from cantera.plans import warehouse as W
from cantera.plans.merge import merge_daily, upsert_current_headers
from cantera.plans.orders import current_orders
from cantera.streaming import ingest as SI
from conftest import data_dir


@pytest.fixture
def store(spark):
    return storage.TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=storage.shared_root(spark)))


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.01")


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_resume_backfill_after_interruption(spark, store, small):
    drops = spark.read.parquet(f"{small}/csv_drops.parquet")
    pages = spark.read.parquet(f"{small}/station_pages.parquet")
    expected = _bag(ST.backfill_daily(drops, pages), ST.DAILY_COLUMNS)
    # The interrupted run had loaded only some station-months (all of their pages).
    some = pages.select("station_id", "month").distinct().orderBy("month").limit(2)
    INC.backfill_daily(store, drops, pages.join(some, ["station_id", "month"], "left_semi"))
    # It then stopped in the middle of a second write, of which some rows are there.
    run = store.read("raw_zone", INC.LOADS).select("run").first().run
    begun = spark.createDataFrame([(run, "begun", 2 ** 62, False, None, None)], INC.LOADS_SCHEMA)
    store.append(begun, "raw_zone", INC.LOADS)
    half = store.read("raw_zone", INC.DAILY_TABLE).limit(5).withColumn("load_id", F.lit("begun"))
    store.append(storage.cut_lineage(half), "raw_zone", INC.DAILY_TABLE, ["load_id"])
    first = _bag(INC.backfill_daily(store, drops, pages, resume=True), ST.DAILY_COLUMNS)
    files = sorted(store.read("raw_zone", INC.DAILY_TABLE).inputFiles())
    again = _bag(INC.backfill_daily(store, drops, pages, resume=True), ST.DAILY_COLUMNS)
    assert first == expected and again == expected
    assert _bag(store.read("raw_zone", INC.DAILY_TABLE), ST.DAILY_COLUMNS) == expected
    assert sorted(store.read("raw_zone", INC.DAILY_TABLE).inputFiles()) == files
    skipped = _bag(store.read("raw_zone", "backfill_skipped"), ["station_id", "month", "reason"])
    asked = ST.request_manifest(drops).where("cate_esta = 'CP'")
    assert skipped == _bag(ST.missing_pages(drops, pages).join(asked, ["station_id", "month"], "left_semi"), ["station_id", "month", "reason"])
    # A new run appends everything again.
    assert _bag(INC.backfill_daily(store, drops, pages), ST.DAILY_COLUMNS) == expected
    assert store.read("raw_zone", INC.DAILY_TABLE).count() == 2 * sum(expected.values())


def test_merge_and_stream_in_batches(spark, store, small):
    pages = spark.read.parquet(f"{small}/station_pages.parquet")
    cols = ST.DAILY_COLUMNS
    whole = _bag(merge_daily(storage.TableStore(spark, store.root + "/whole"), pages), cols)
    # Pages land in three files, newest fetches first, and one file is landed again.
    landing = tempfile.mkdtemp(prefix="landing-", dir=storage.shared_root(spark))
    ordered = pages.withColumn("_b", F.ntile(3).over(Window.orderBy(F.col("fetched_at").desc())))
    for b in (1, 2, 3, 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)
    streamed = SI.stream_daily_ingest(spark, landing, pages.schema, store)
    assert _bag(streamed, cols) == whole
    restarted = SI.stream_daily_ingest(spark, landing, pages.schema, store)  # restart from the checkpoint
    assert _bag(restarted, cols) == whole
    batched = storage.TableStore(spark, store.root + "/batched")
    for b in (3, 1, 2, 2):
        out = merge_daily(batched, ordered.where(F.col("_b") == b).drop("_b"))
    assert _bag(out, cols) == whole


def test_header_upserts_in_any_order(spark, store, small):
    headers = spark.read.parquet(f"{small}/order_headers.parquet")
    expected = _bag(current_orders(headers), headers.columns)
    for rev in (3, 2, 1, 3):  # newest revisions first, then older ones, then a replay
        out = upsert_current_headers(store, headers.where(F.col("RevisionNumber") % 3 == rev % 3))
    assert _bag(out, headers.columns) == expected


def test_fact_refresh_rewrites_only_changed_days(spark, store, small):
    h = spark.read.parquet(f"{small}/order_headers.parquet")
    d = spark.read.parquet(f"{small}/order_details.parquet")
    b = spark.read.parquet(f"{small}/buyers.parquet")
    cols = W.FACT_KEYS + ["Items", "MontoTotal"]
    # Earlier deliveries: everything but the last revisions and some lines.
    last = (h.groupBy("SalesOrderID").agg(F.max("RevisionNumber").alias("RevisionNumber"),
                                          F.count_distinct("RevisionNumber").alias("_n")).where("_n > 1").drop("_n"))
    early_h = h.join(last, ["SalesOrderID", "RevisionNumber"], "left_anti")
    early_d = d.where(F.col("SalesOrderDetailID") % 50 != 0)
    INC.refresh_fact(store, early_h, early_d, b)
    path = store.path("staging_zone", "FactVentas")
    before = {p: os.path.getmtime(os.path.join(path, p)) for p in os.listdir(path) if p.startswith(W.DAY)}
    out = INC.refresh_fact(store, h, d, b)
    assert _bag(out, cols) == _bag(W.fact_sales(h, d, b), cols)
    after = {p: os.path.getmtime(os.path.join(path, p)) for p in os.listdir(path) if p.startswith(W.DAY)}
    unchanged = [p for p in before if after.get(p) == before[p]]
    assert 0 < len(unchanged) < len(before)
    INC.refresh_fact(store, h, d, b)  # nothing new
    assert {p: os.path.getmtime(os.path.join(path, p)) for p in os.listdir(path) if p.startswith(W.DAY)} == after


def test_emptied_day_leaves_other_days_alone(spark, store, small):
    h = spark.read.parquet(f"{small}/order_headers.parquet")
    d = spark.read.parquet(f"{small}/order_details.parquet")
    b = spark.read.parquet(f"{small}/buyers.parquet")
    INC.refresh_fact(store, h, d, b)
    lone = current_orders(h).groupBy("OrderDate").agg(F.count(F.lit(1)).alias("n"), F.max("SalesOrderID").alias("id")).where("n = 1").first()
    day = f"{W.DAY}={lone.OrderDate.date()}"
    later = F.col("OrderDate") + F.expr("INTERVAL 1 DAY")
    moved = h.where(F.col("SalesOrderID") == lone.id).withColumn("RevisionNumber", F.lit(99).cast("long")).withColumn("OrderDate", later)
    path = store.path("staging_zone", "FactVentas")
    before = {p: sorted(os.listdir(os.path.join(path, p))) for p in os.listdir(path) if p.startswith(W.DAY)}
    out = INC.refresh_fact(store, h.union(moved), d, b)
    cols = W.FACT_KEYS + ["Items", "MontoTotal"]
    assert _bag(out, cols) == _bag(W.fact_sales(h.union(moved), d, b), cols)
    after = {p: sorted(os.listdir(os.path.join(path, p))) for p in os.listdir(path) if p.startswith(W.DAY)}
    touched = {p for p in after if after[p] != before.get(p)}
    assert day in touched and len(touched) == 2


def test_first_batch_without_matching_rows(spark, store, small):
    pages = spark.read.parquet(f"{small}/station_pages.parquet")
    assert merge_daily(store, pages.where("cate_esta = 'EMA'")).count() == 0
    merged = merge_daily(store, pages)
    whole = merge_daily(storage.TableStore(spark, store.root + "/whole"), pages)
    assert _bag(merged, ST.DAILY_COLUMNS) == _bag(whole, ST.DAILY_COLUMNS)


def test_warehouse_build_resumes(spark, store):
    src = data_dir("sf0.001")
    full = {r.table_name: (r.rows, r.distinct_keys) for r in jobs.build_warehouse(spark, src, store=store).collect()}
    bad = jobs.survey_quarantine(spark, src).where("source = 'persons'").count()
    assert store.read("staging_zone", "quarantine_person_survey").count() == bad
    def audits():
        return {r.table_name: (r.rows, r.distinct_keys) for r in jobs.build_warehouse(spark, src, store=store, resume=True).collect()}

    tables = [(zone, name) for zone, name, _, _ in W.TABLES]
    built = {t: store.version(*t) for t in tables}
    assert audits() == full and {t: store.version(*t) for t in tables} == built  # nothing is rebuilt
    # Another job began to write the fact and stopped before its commit.
    fact = store.path("staging_zone", "FactVentas")
    os.remove(os.path.join(fact, "_SUCCESS"))
    assert audits() == full and set(full) == {name for _, name in tables}
    again = {t: store.version(*t) for t in tables}
    assert {name for (zone, name), version in again.items() if version != built[zone, name]} == {"FactVentas", "TablonVentas"}
