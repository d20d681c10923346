"""Sinks: raw-zone load verdicts, CSV export round trip, append versus replace."""

import glob
import os
import tempfile
from collections import Counter

from cantera import storage
from cantera.plans import stations as ST
from cantera.plans.exports import export_daily_csv, read_daily_csv
from cantera.plans.raw_load import load_raw_zone


def test_load_raw_zone_rejects_and_keeps(spark, sf001):
    store = storage.TableStore(spark, tempfile.mkdtemp(prefix="raw-", dir=storage.shared_root(spark)))
    drops = spark.read.parquet(f"{sf001}/csv_drops.parquet")
    first = {r.table_name: r for r in load_raw_zone(store, drops).collect()}
    assert first["Employee"].loaded is False and first["Employee"].violations > 0
    assert first["SalesTerritory"].loaded and first["SalesTerritory"].file_id == 14
    assert first["PhoneNumberType"].file_id == 6
    assert store.read("raw_zone", "SalesTerritory").count() == first["SalesTerritory"].rows
    assert not store.exists("raw_zone", "Employee")
    reasons = {r.reason for r in store.read("raw_zone", "quarantine_Employee").collect()}
    assert "JobTitle: required" in reasons
    again = {r.table_name: tuple(r) for r in load_raw_zone(store, drops).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}


def test_export_round_trip(spark, sf001):
    drops = spark.read.parquet(f"{sf001}/csv_drops.parquet")
    pages = spark.read.parquet(f"{sf001}/station_pages.parquet")
    daily = ST.backfill_daily(drops, pages)
    path = tempfile.mkdtemp(prefix="export-", dir=storage.shared_root(spark)) + "/csv"
    counts = {(r.station_id, r.month): r.rows for r in export_daily_csv(daily, path).collect()}
    back = read_daily_csv(spark, path).select(*ST.DAILY_COLUMNS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in daily.collect())
    assert sum(counts.values()) == daily.count()
    for f in glob.glob(os.path.join(path, "station_id=*", "month=*", "*.csv")):
        with open(f, encoding="utf-8") as fh:
            assert fh.readline().startswith("date,temperature_max")


def test_append_doubles_and_replace_is_idempotent(spark):
    store = storage.TableStore(spark, tempfile.mkdtemp(prefix="sink-", dir=storage.shared_root(spark)))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    store.append(df, "raw_zone", "t")
    store.append(df, "raw_zone", "t")
    assert store.read("raw_zone", "t").count() == 4
    store.replace(df, "staging_zone", "u")
    store.replace(df, "staging_zone", "u")
    assert sorted(tuple(r) for r in store.read("staging_zone", "u").collect()) == [(1, "a"), (2, "b")]
    assert spark.table("staging_zone.u").count() == 2
