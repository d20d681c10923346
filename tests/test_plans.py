"""Physical-plan checks: the plans Spark picks are the ones the design relies on."""

import tempfile

from pyspark.sql import functions as F

from cantera import jobs, storage
from cantera.functions import xml as X
from cantera.plans import orders, sales, warehouse as W


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()  # run it, so the adaptive plan is final
    return df._jdf.queryExecution().executedPlan().toString()


def test_revision_pick_is_a_group_limit(spark, sf001):
    plan = _plan(orders.current_orders(spark.read.parquet(f"{sf001}/order_headers.parquet")))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    h = spark.read.parquet(f"{sf001}/order_headers.parquet")
    d = spark.read.parquet(f"{sf001}/order_details.parquet")
    plan = _plan(sales.sales_by_day(h, d))
    assert "Comment" not in plan and "CarrierTrackingNumber" not in plan and "rowguid" not in plan


def test_no_python_in_sales_and_warehouse_plans(spark, sf001):
    h = spark.read.parquet(f"{sf001}/order_headers.parquet")
    d = spark.read.parquet(f"{sf001}/order_details.parquet")
    b = spark.read.parquet(f"{sf001}/buyers.parquet")
    for df in (W.fact_sales(h, d, b), sales.basket_pairs(h, d), sales.reseller_revenue(
            h, d, b, spark.read.parquet(f"{sf001}/stores.parquet"))):
        plan = _plan(df)
        assert "Python" not in plan and "MapInPandas" not in plan


def test_one_parse_per_document(spark, sf001):
    persons = spark.read.parquet(f"{sf001}/persons.parquet")
    for df in (W.shred_survey(persons, "BusinessEntityID", X.PERSON_SURVEY),
               W.survey_failures(persons, "BusinessEntityID", X.PERSON_SURVEY, "persons")):
        assert _plan(df).count("from_xml(") == 1


def test_lines_shuffle_once_for_the_fact(spark, sf001):
    d = spark.read.parquet(f"{sf001}/order_details.parquet")
    h = spark.read.parquet(f"{sf001}/order_headers.parquet")
    plan = _plan(W.fact_sales(h, d, spark.read.parquet(f"{sf001}/buyers.parquet")))
    details_exchanges = [line for line in plan.split("\n") if "Exchange" in line and "SalesOrderDetailID" in line]
    assert details_exchanges == []  # lines move only by SalesOrderID


def test_day_filter_prunes_stored_fact(spark, sf001):
    store = storage.TableStore(spark, tempfile.mkdtemp(prefix="plan-", dir=storage.shared_root(spark)))
    h = spark.read.parquet(f"{sf001}/order_headers.parquet")
    d = spark.read.parquet(f"{sf001}/order_details.parquet")
    b = spark.read.parquet(f"{sf001}/buyers.parquet")
    jobs._store_table(store, W.fact_sales(h, d, b), "staging_zone", "FactVentas", True)
    one_day = store.read("staging_zone", "FactVentas").where(F.col(W.DAY) == "2013-06-01")
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(FechaVentaDia" in plan and "2013-06-01" in plan
