"""Loading the landed CSV drops of the small raw tables into the raw zone.

Per table the newest drop is parsed once (records cut from lineage into the shared folder),
typed by the declared schema and audited in one aggregation. A drop with no violation replaces
its raw table; a rejected drop leaves the previous table in place and its bad records go to a
quarantine table with their reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera import storage
from cantera.schemas import DECLARED, descriptor
from cantera.sources.csv_drops import csv_records, newest_drops, typed_records

def load_audit(newest: DataFrame, records: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Typed records per table and one audit row per landed file: table_name, file_id, rows,
    violations, loaded.

    A file with a header row only loads as an empty table. The records of a table without a
    declared schema are all violations, and such a file never loads."""
    landed = [r.table_name for r in newest.select("table_name").distinct().collect()]
    typed = {t: typed_records(records.where(F.col("table_name") == t), t) for t in landed if t in DECLARED}
    unknown = ~F.coalesce(F.col("table_name").isin(list(typed)), F.lit(False))
    typed["undeclared"] = records.where(unknown).select(
        "table_name", "file_id", "record", F.lit("undeclared table").alias("_violation"))
    flags = reduce(DataFrame.unionByName, [
        df.select("table_name", "file_id", F.col("_violation").isNotNull().alias("_bad")) for df in typed.values()])
    counts = flags.groupBy(F.col("file_id").alias("_file")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("violations"))
    audit = newest.join(counts, F.col("file_id") == F.col("_file"), "left").select(
        "table_name", "file_id", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("violations", F.lit(0)).alias("violations"), unknown.alias("_unknown"))
    return typed, audit.withColumn("loaded", ~F.col("_unknown") & (F.col("violations") == 0)).drop("_unknown")


def load_raw_zone(store: storage.TableStore, drops: DataFrame) -> DataFrame:
    """Loads the newest file of every table and returns one audit row per table."""
    store.ensure_zones()
    newest = newest_drops(drops)
    records = storage.cut_lineage(csv_records(newest))
    typed, audit = load_audit(newest.select("table_name", "file_id"), records)
    audit = storage.cut_lineage(audit)
    verdict = {r["table_name"]: r["loaded"] for r in audit.select("table_name", "loaded").collect()}
    for table, df in typed.items():
        if table not in verdict and table != "undeclared":
            continue
        if verdict.get(table):
            store.replace(df.select(*[c.name for c in descriptor(table)]), "raw_zone", table)
        else:
            bad = df.where(F.col("_violation").isNotNull()).select(
                "table_name", "file_id", "record", F.col("_violation").alias("reason"))
            store.replace(bad, "raw_zone", f"quarantine_{table}")
    return audit.select("table_name", "file_id", "rows", "violations", "loaded")
