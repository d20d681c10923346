"""Incremental maintenance of stored tables: resumable backfill and day-level fact refresh."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera import storage
from cantera.functions.text import BACKFILL_CODES
from cantera.plans import stations as ST
from cantera.plans import warehouse as W
from cantera.plans.orders import current_orders
from cantera.schemas import struct_type

DAILY_TABLE = "estacion_convencional"
LOADS = "backfill_loads"
LOADS_SCHEMA = "run string, load_id string, started_at long, complete boolean, station_id string, month string"


def backfill_daily(store: storage.TableStore, drops: DataFrame, pages: DataFrame, resume: bool = False) -> DataFrame:
    """Loads the daily rows of every conventional station and month of the backfill window into the raw daily table.

    A run appends all rows in one write, as a partition of its own. The table of loads records that the write
    begins and, once it is committed, which station-months it holds. With ``resume`` the latest run goes on: it
    loads the station-months still absent, and a write that was interrupted is written anew in its place, so
    nothing is loaded twice and a complete run is left as it is. Requests without a usable page and unreadable rows
    go to tables of their own. Returns the rows that the run has loaded."""
    spark = store.spark
    store.ensure_zones(["raw_zone"])
    loads = store.read("raw_zone", LOADS) if store.exists("raw_zone", LOADS) else spark.createDataFrame([], LOADS_SCHEMA)
    last = loads.orderBy(F.desc("started_at")).select("run").first() if resume else None
    run = last.run if last else uuid.uuid4().hex
    own = loads.where(F.col("run") == run)
    open_load = own.groupBy("load_id").agg(F.bool_or("complete").alias("complete")).where("not complete").first()
    load_id = open_load.load_id if open_load else uuid.uuid4().hex

    requests = ST.request_manifest(drops).where("cate_esta = 'CP'").select("station_id", "month")
    absent = storage.cut_lineage(requests.join(own.where("complete"), ["station_id", "month"], "left_anti"))
    landed = pages.where("cate_esta = 'CP'").join(absent, ["station_id", "month"], "left_semi")
    chosen = storage.cut_lineage(ST.newest_usable_rows(ST.page_rows(landed, keep=ST.PAGE_COLS)))
    found = chosen.select("station_id", "month").distinct()
    reason = F.when(F.col("there").isNull(), F.lit("missing")).otherwise(F.lit("unusable"))
    there = landed.select("station_id", "month", F.lit(True).alias("there")).distinct()
    store.replace(absent.join(found, ["station_id", "month"], "left_anti").join(there, ["station_id", "month"], "left").select(
        "station_id", "month", reason.alias("reason")), "raw_zone", "backfill_skipped")

    def record(months: DataFrame, complete: bool) -> None:
        facts = [F.lit(run).alias("run"), F.lit(load_id).alias("load_id"), F.lit(time.time_ns()).alias("started_at"), F.lit(complete).alias("complete")]
        store.append(months.select(*facts, "station_id", "month").coalesce(1), "raw_zone", LOADS)

    if open_load or not chosen.isEmpty():
        if not open_load:
            record(spark.createDataFrame([(None, None)], "station_id string, month string"), False)
        values = ST.daily_values(ST.data_rows(chosen, "CP"), BACKFILL_CODES).withColumn("load_id", F.lit(load_id))
        store.overwrite_partitions(values.where("_problem is null").select(*ST.DAILY_COLUMNS, "load_id"), "raw_zone", DAILY_TABLE, ["load_id"])
        store.overwrite_partitions(values.where("_problem is not null").select("page_id", "row_idx", F.col("_problem").alias("reason"), "load_id"),
                                   "raw_zone", f"{DAILY_TABLE}_quarantine", ["load_id"])
        record(found.union(spark.createDataFrame([(None, None)], found.schema)), True)
    if not store.exists("raw_zone", DAILY_TABLE):
        return spark.createDataFrame([], struct_type(DAILY_TABLE))
    written = [r.load_id for r in own.select("load_id").distinct().collect()] + [load_id]
    return store.read("raw_zone", DAILY_TABLE).where(F.col("load_id").isin(written)).select(*ST.DAILY_COLUMNS)


def _delivered(headers: DataFrame, details: DataFrame, buyers: DataFrame) -> dict[str, DataFrame]:
    return {
        "headers": headers.select("SalesOrderID", "RevisionNumber").distinct(),
        "lines": details.select("SalesOrderDetailID", "SalesOrderID").distinct(),
        "buyers": buyers.select("CustomerID", "StoreID").distinct(),
    }


def refresh_fact(store: storage.TableStore, headers: DataFrame, details: DataFrame, buyers: DataFrame,
                 name: str = "FactVentas") -> DataFrame:
    """Brings the stored sales fact up to date with every delivery so far, rewriting only the
    sale days whose orders changed.

    Deliveries already applied are recorded (order revisions, line ids, buyer store links). The
    changed orders are those with a new revision or line, or whose buyer's store changed; the
    affected days are their old days (from the stored fact) and their new days. Only the orders of
    these days are computed anew, and only these day partitions are overwritten; a day that lost all
    its orders gets an empty file. New deliveries are recorded last, so an interrupted refresh is repeated.
    """
    store.ensure_zones(["staging_zone"])
    seen = {k: f"_applied_{name}_{k}" for k in ("headers", "lines", "buyers")}
    now = _delivered(headers, details, buyers)
    if not store.exists("staging_zone", name) or not all(store.exists("staging_zone", table) for table in seen.values()):
        out = store.replace(W.with_sale_day(W.fact_sales(headers, details, buyers)), "staging_zone", name, [W.DAY])
        for k, df in now.items():
            store.replace(df, "staging_zone", seen[k])
        return out.drop(W.DAY)

    def unseen(kind: str) -> DataFrame:
        known = store.read("staging_zone", seen[kind])
        same = [now[kind][c].eqNullSafe(known[c]) for c in known.columns]
        return storage.cut_lineage(now[kind].join(known, same, "left_anti"))

    new = {kind: unseen(kind) for kind in now}
    moved = headers.join(new["buyers"].select("CustomerID").distinct(), "CustomerID", "left_semi").select("SalesOrderID")
    changed = storage.cut_lineage(new["headers"].select("SalesOrderID").union(new["lines"].select("SalesOrderID")).union(moved).distinct())
    stored = store.read("staging_zone", name)
    old_days = stored.join(changed, stored.VentaID == changed.SalesOrderID, "left_semi").select(F.col(W.DAY).cast("date").alias(W.DAY))
    dated = current_orders(headers).select("SalesOrderID", F.to_date("OrderDate").alias(W.DAY))
    days = storage.cut_lineage(old_days.union(dated.join(changed, "SalesOrderID", "left_semi").select(W.DAY)).distinct())
    orders = storage.cut_lineage(dated.join(days, W.DAY, "left_semi"))
    fresh = W.fact_sales(headers.join(orders, "SalesOrderID", "left_semi"), details.join(orders, "SalesOrderID", "left_semi"), buyers)
    store.overwrite_partitions(W.with_sale_day(fresh), "staging_zone", name, [W.DAY])
    # There is one row per calendar day here.
    emptied = [str(r[0]) for r in days.join(orders, W.DAY, "left_anti").collect()]
    store.empty_partitions("staging_zone", name, W.DAY, emptied)
    for kind in ("headers", "lines"):
        store.append(new[kind], "staging_zone", seen[kind])
    if not new["buyers"].isEmpty():
        store.replace(storage.cut_lineage(now["buyers"]), "staging_zone", seen["buyers"])
    return store.read("staging_zone", name).drop(W.DAY)
