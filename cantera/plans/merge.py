"""Keyed upserts ("newest wins") into stored tables, without a transactional table format.

The target is partitioned by a function of its key; a batch is merged by reading only the
partitions it touches, keeping the newest row per key, cutting lineage with a checkpoint into
the shared folder, and overwriting just those partitions. Replaying a batch, or merging batches
in another order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cantera import storage
from cantera.functions.text import BACKFILL_CODES
from cantera.plans import stations as ST


def upsert_newest(store: storage.TableStore, zone: str, name: str, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[Column], part: Column, part_name: str = "_part") -> DataFrame:
    """Merges ``batch`` into ``zone.name``: per key the first row under ``order`` wins."""
    batch = batch.withColumn(part_name, part.cast("string"))
    if store.exists(zone, name):
        target = store.read(zone, name)
        touched = batch.select(part_name).distinct()
        old = target.join(touched, part_name, "left_semi")  # dynamic partition pruning
        rows = old.unionByName(batch.select(*target.columns))
    else:
        rows = batch
    w = Window.partitionBy(*keys).orderBy(*order)
    merged = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    merged = storage.cut_lineage(merged)
    store.overwrite_partitions(merged, zone, name, [part_name])
    return store.read(zone, name)


def merge_daily(store: storage.TableStore, pages: DataFrame, name: str = "daily_observations") -> DataFrame:
    """Daily rows of every 'CP' page upserted by (station_id, date), newest fetch winning; each
    row keeps its source page's fetch time and page id. Partitioned by the date's month text."""
    v = ST.daily_values(ST.data_rows(ST.parsed_pages(pages, "CP"), "CP"), BACKFILL_CODES)
    rows = v.where(F.col("_problem").isNull()).select(*ST.DAILY_COLUMNS, "fetched_at", "page_id")
    return upsert_newest(store, "raw_zone", name, rows, ["station_id", "date"],
                         [F.col("fetched_at").desc(), F.col("page_id").desc()],
                         F.coalesce(F.substring("date", 1, 7), F.lit("")))


def upsert_current_headers(store: storage.TableStore, batch: DataFrame, name: str = "current_order_headers",
                           buckets: int = 64) -> DataFrame:
    """Merges a delivery of order headers: per SalesOrderID the highest RevisionNumber wins, so
    an older revision arriving late changes nothing. Partitioned by a hash bucket of the key."""
    cols = batch.columns
    out = upsert_newest(store, "analytics_zone", name, batch, ["SalesOrderID"], [F.col("RevisionNumber").desc()],
                        F.pmod(F.xxhash64("SalesOrderID"), F.lit(buckets)))
    return out.select(*cols)
