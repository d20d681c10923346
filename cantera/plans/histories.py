"""Order revisions over time, and the staff's places in the organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that differ between revisions by their nature.
REVISION_COLUMNS = ("SalesOrderID", "RevisionNumber", "ModifiedDate")


def order_history(headers: DataFrame) -> DataFrame:
    """Every revision of every order with the time span in which it was valid and the columns it changed.

    Orders are dealt to tasks once; both the removal of repeated rows and the comparison with the revision before
    work within them. An order's first revision has changed nothing."""
    once = headers.repartition("SalesOrderID").dropDuplicates(["SalesOrderID", "RevisionNumber"])
    revisions = Window.partitionBy("SalesOrderID").orderBy("RevisionNumber")
    compared = [c for c in headers.columns if c not in REVISION_COLUMNS]
    dated = once.withColumn("valid_from", F.col("ModifiedDate").try_cast("timestamp_ntz"))
    spans = (dated.withColumn("_before", F.lag(F.struct(*compared)).over(revisions))
             .withColumn("_last", F.lead("RevisionNumber").over(revisions).isNull())
             .withColumn("valid_to", F.lead("valid_from").over(revisions)))
    differing = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared])
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(differing))
    return spans.select("SalesOrderID", "RevisionNumber", "valid_from", "valid_to", F.col("_last").alias("is_current"),
                        "Status", "ShipDate", "TotalDue", changed.alias("changed"))


def employee_hierarchy(employees: DataFrame) -> DataFrame:
    """Each employee's depth in the organisation and the chain of managers above, from the top down.

    ``OrganizationNode`` is a path such as ``/1/3/``; the manager at a place is its employee with the lowest id. Vacant
    places are skipped, so ``manager_id`` is the one at the nearest filled place above. A colleague at the same
    place is no manager. Employees without a node have neither depth nor managers."""
    staff = employees.select("BusinessEntityID", "JobTitle", F.col("OrganizationNode").alias("node"))
    places = staff.where("node is not null").groupBy("node").agg(F.min("BusinessEntityID").alias("manager"))
    labels = F.filter(F.split("node", "/"), lambda label: label != "")
    depth = F.when(F.col("node").isNotNull(), F.size(labels)).alias("depth")
    # Each place looks up all places above it once, however many employees share it.
    above = places.select("node", F.explode(F.sequence(F.lit(0), F.size(labels))).alias("level"), labels.alias("labels")).where("level < size(labels)")
    path = F.when(F.col("level") == 0, F.lit("/")).otherwise(F.concat(F.lit("/"), F.array_join(F.slice("labels", 1, F.col("level")), "/"), F.lit("/")))
    chains = above.select("node", "level", path.alias("place")).join(places.toDF("place", "manager"), "place").groupBy("node").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("level", "manager"))), lambda m: m["manager"]).alias("managers"))
    managers = F.when(F.col("node").isNotNull(), F.coalesce("managers", F.array().cast("array<bigint>")))
    return staff.join(chains, "node", "left").select(
        "BusinessEntityID", "JobTitle", depth, F.try_element_at(managers, F.lit(-1)).alias("manager_id"), managers.alias("managers"))
