"""Reports that join sales with names, over a few made-up orders: revisions, repeated rows, missing orders and NULL keys."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from cantera import jobs
from cantera.plans import sales
from cantera.plans import stations as ST
from cantera.plans import weather as WX
from cantera.sources.csv_drops import lookup_table
from cantera.storage import TableStore

HEADERS = [(1, 1, dt.datetime(2013, 1, 5), 1, 7, 1), (1, 2, dt.datetime(2013, 1, 5), 2, 7, 1),
           (2, 1, dt.datetime(2013, 1, 31), None, None, 2), (2, 1, dt.datetime(2013, 1, 31), None, None, 2),
           (3, 1, dt.datetime(2013, 1, 9), 2, 7, 3), (4, 1, dt.datetime(2014, 2, 1), 2, 8, 1)]
LINES = [(10, 1, 100, 2, Decimal("20.5")), (10, 1, 100, 2, Decimal("20.5")), (11, 1, 101, 1, Decimal("4.5")),
         (12, 2, 102, 3, Decimal(30)), (13, 4, 100, 1, Decimal(10)), (14, 99, 100, 5, Decimal(500))]


@pytest.fixture(scope="module")
def sold(spark):
    return (spark.createDataFrame(HEADERS, "SalesOrderID long, RevisionNumber long, OrderDate timestamp_ntz, TerritoryID long, "
                                           "SalesPersonID long, CustomerID long"),
            spark.createDataFrame(LINES, "SalesOrderDetailID long, SalesOrderID long, ProductID long, OrderQty long, LineTotal decimal(38,9)"))


def _rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=str)


def _expected(*rows) -> list:
    return sorted(rows, key=str)


def _money(value) -> Decimal:
    return Decimal(value).quantize(Decimal("1e-9"))


def test_territory_months(spark, sold):
    names = spark.createDataFrame([(2, "South"), (3, "North")], "TerritoryID long, Name string")
    assert _rows(sales.sales_by_territory_month(*sold, names)) == _expected(
        (2, "2013-01", "South", 2, _money(25)), (None, "2013-01", None, 1, _money(30)), (2, "2014-02", "South", 1, _money(10)))


def test_sellers_against_quota(spark, sold):
    quotas = spark.createDataFrame([(7, Decimal(50)), (8, Decimal(0))], "BusinessEntityID long, SalesQuota decimal(38,9)")
    assert _rows(sales.seller_performance(*sold, quotas)) == _expected(
        (7, 2013, 2, _money(25), _money(50), 0.5), (8, 2014, 1, _money(10), _money(0), None))


def test_category_totals(spark, sold):
    products = spark.createDataFrame([(100, "Bikes", "Road"), (101, "Bikes", "Mountain")], "ProductoID long, Categoria string, SubCategoria string")
    assert _rows(sales.category_revenue_rollup(*sold, products)) == _expected(
        ("subcategory", "Bikes", "Road", 3, _money("30.5")), ("subcategory", "Bikes", "Mountain", 1, _money("4.5")),
        ("subcategory", None, None, 3, _money(30)), ("category", "Bikes", None, 4, _money(35)),
        ("category", None, None, 3, _money(30)), ("total", None, None, 7, _money(65)))


def test_revenue_by_income_and_education(spark, sold):
    buyers = spark.createDataFrame([(1, 11), (2, 12), (3, None)], "CustomerID long, PersonID long")
    # Made-up survey document.
    survey = "<IndividualSurvey><YearlyIncome>25001-50000</YearlyIncome><Education>Bachelors</Education></IndividualSurvey>"
    persons = spark.createDataFrame([(11, survey), (12, None)], "BusinessEntityID long, Demographics string")
    assert _rows(sales.demographic_revenue(*sold, buyers, persons)) == _expected(
        ("25001-50000", "Bachelors", 1, 2, _money(35)), (None, None, 2, 2, _money(30)))


def test_province_at_sale(spark, sf001):
    def rows(table):
        return spark.read.parquet(f"{sf001}/{table}.parquet").collect()

    def names(table):
        return lookup_table(spark.read.parquet(f"{sf001}/csv_drops.parquet"), table).collect()

    current, revenue = {}, defaultdict(Decimal)
    for r in rows("order_headers"):
        if r.SalesOrderID not in current or r.RevisionNumber > current[r.SalesOrderID].RevisionNumber:
            current[r.SalesOrderID] = r
    for r in {r.SalesOrderDetailID: r for r in rows("order_details")}.values():
        revenue[r.SalesOrderID] += r.LineTotal
    owners = {r.CustomerID: r.StoreID if r.PersonID is None else r.PersonID for r in rows("buyers")}
    state = {r.AddressID: r.StateProvinceID for r in rows("addresses")}
    links = defaultdict(list)
    for r in rows("entity_addresses"):
        links[r.BusinessEntityID].append((dt.datetime.fromisoformat(r.ModifiedDate), r.AddressID, r.AddressTypeID))
    groups = defaultdict(list)
    for o in current.values():
        then = [link for link in links.get(owners.get(o.CustomerID), []) if link[0] <= o.OrderDate]
        groups[state.get(max(then)[1]) if then else None, o.OrderDate.strftime("%Y-%m")].append(o)
    countries = {r.CountryRegionCode: r.Name for r in names("CountryRegion")}
    provinces = {r.StateProvinceID: (r.Name, countries.get(r.CountryRegionCode)) for r in names("StateProvince")}
    assert _rows(jobs.sales_by_province_at_sale(spark, sf001)) == _expected(*[
        (*key, *provinces.get(key[0], (None, None)), len(own), len({o.CustomerID for o in own}), _money(sum(revenue[o.SalesOrderID] for o in own)))
        for key, own in groups.items()])
    assert len({state for state, _ in groups}) > 2


def test_orphan_keys(spark, sf001):
    def column(table, name):
        if table in ("SalesTerritory", "StateProvince", "SalesPerson"):
            df = lookup_table(spark.read.parquet(f"{sf001}/csv_drops.parquet"), table)
        else:
            df = spark.read.parquet(f"{sf001}/{table}.parquet")
        return [r[0] for r in df.select(name).collect() if r[0] is not None]

    keys = {"order_headers": "SalesOrderID", "products": "ProductID", "buyers": "CustomerID", "addresses": "AddressID",
            "SalesTerritory": "TerritoryID", "StateProvince": "StateProvinceID"}
    found = {r.relation: (r.orphan_rows, r.orphan_keys) for r in jobs.orphan_keys(spark, sf001).collect()}
    assert len(found) == 9
    for relation, counts in found.items():
        child, parent = relation.split("->")
        known = set(column(parent, keys.get(parent, "BusinessEntityID")))
        lost = [v for v in column(*child.split(".")) if v not in known]
        assert counts == (len(lost), len(set(lost))), relation


def test_rows_per_month(spark):
    days = spark.createDataFrame([("2018-04-01",), ("2018-04-01",), ("2018-03-31",), ("2018/04/02",), (None,)], "date string")
    assert [tuple(r) for r in ST.daily_coverage(days).collect()] == [(None, 2), ("201803", 1), ("201804", 2)]


def test_streamed_hours_equal_those_of_one_batch(spark, sf001, tmp_path):
    found = jobs.stream_hourly_ingest(spark, sf001, TableStore(spark, str(tmp_path)))
    hourly = WX.hourly_observations(spark.read.parquet(f"{sf001}/station_pages.parquet"))
    assert _rows(found.select(*ST.HOURLY_COLUMNS)) == _rows(hourly.select(*ST.HOURLY_COLUMNS)) != []
