"""Relational rules of the warehouse, components against union-find, sampling and sketches."""

import datetime
from collections import Counter
from decimal import Decimal

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cantera.operators.components import connected_components
from cantera.operators.relational import star_join
from cantera.plans import people, sales, warehouse as W


def test_full_name_keeps_separators(spark):
    df = spark.createDataFrame([(1, None, "A", None, "B"), (2, "Sr.", " Ana", "M", "C")],
                               "BusinessEntityID long, Title string, FirstName string, MiddleName string, LastName string")
    assert [r.NombreCompleto for r in W.person_full_names(df).orderBy("BusinessEntityID").collect()] == [" A  B", "Sr.  Ana M C"]


def test_latest_address_ties(spark):
    rows = [(1, 10, 1, "2013-01-10 00:00:00"), (1, 11, 1, "2013-01-10 00:00:00"), (1, 9, 2, "2013-01-10 00:00:00.000"),
            (2, 5, 1, "2012-01-01 00:00:00"), (2, 5, 2, "2012-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "BusinessEntityID long, AddressID long, AddressTypeID long, ModifiedDate string")
    got = {r.BusinessEntityID: (r.AddressID, r.AddressTypeID) for r in W.latest_address(df).collect()}
    assert got == {1: (9, 2), 2: (5, 2)}


def test_reseller_fan_out(spark):
    stores = spark.createDataFrame([(1, "A", None), (2, "B", None), (3, "C", None)],
                                   "BusinessEntityID long, Name string, Demographics string")
    buyers = spark.createDataFrame([(10, None, 2), (11, None, 3), (12, None, 3), (13, 5, 1)],
                                   "CustomerID long, PersonID long, StoreID long")
    counts = {}
    for r in W.dim_reseller(stores, buyers).collect():
        counts[r.DistribuidorID] = counts.get(r.DistribuidorID, 0) + 1
    assert counts == {1: 1, 2: 1, 3: 2}


def test_rows_without_a_key_are_dealt_over_all_tasks(spark):
    orders = spark.range(8000).select("id", F.expr("if(id % 100 = 0, id % 300, null)").alias("seller"))
    sellers = spark.createDataFrame([(0, "A"), (100, "B"), (100, "C"), (None, "D")], "seller long, name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = star_join(orders, [(sellers, "seller", "found")], keep=["id"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    names = {0: ["A"], 100: ["B", "C"]}
    expected = [(i, name) for i in range(8000) for name in (names.get(i % 300, [None]) if i % 100 == 0 else [None])]
    assert sorted((r.id, r.found.name or "") for r in rows) == sorted((i, name or "") for i, name in expected)
    assert max(Counter(r.task for r in rows).values()) < 2000


def test_order_without_lines_and_regroup(spark):
    t = datetime.datetime(2013, 1, 1)
    headers = spark.createDataFrame(
        [(1, 1, t, True, 5, 100, None, 1), (1, 2, t, True, 5, 100, None, 2), (2, 1, t, False, 5, 101, 7, 1)],
        "SalesOrderID long, RevisionNumber long, OrderDate timestamp_ntz, OnlineOrderFlag boolean, Status long, "
        "CustomerID long, SalesPersonID long, TerritoryID long")
    details = spark.createDataFrame(
        [(1, 1, 2, 680, Decimal("1.5")), (1, 1, 2, 680, Decimal("1.5")), (1, 2, 1, 681, Decimal("2")), (9, 3, 1, 1, Decimal("1"))],
        "SalesOrderID long, SalesOrderDetailID long, OrderQty long, ProductID long, LineTotal decimal(38,9)")
    buyers = spark.createDataFrame([(100, 1, None), (101, None, 55)], "CustomerID long, PersonID long, StoreID long")
    fact = {r.VentaID: r for r in W.fact_sales(headers, details, buyers).collect()}
    assert set(fact) == {1, 2}
    assert fact[1].Items == 2 and fact[1].MontoTotal == Decimal("3.5") and fact[1].TerritorioID == 2
    assert fact[2].Items == 1 and fact[2].MontoTotal is None and fact[2].DistribuidorID == 55
    assert [tuple(e) for e in fact[2].Detalle] == [(None, None, None)]
    lines = W.fact_lines(W.fact_sales(headers, details, buyers))
    nested = F.sort_array(F.collect_list(F.struct("ProductoID", "Cantidad", "Monto"))).alias("d")
    regrouped = {r.VentaID: [tuple(x) for x in r.d] for r in lines.groupBy("VentaID").agg(nested).collect()}
    assert regrouped == {k: [tuple(e) for e in v.Detalle] for k, v in fact.items()}


def _union_find(n_ids, edges):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for i, v in edges:
        by_value.setdefault(v, []).append(i)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in n_ids}


def test_components_match_union_find(spark):
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (5, "c"), (6, "c"), (7, "d"), (6, "d"), (9, "e")]
    nodes = spark.createDataFrame([(i,) for i in range(1, 11)], "id long")
    got = {r.id: r.component for r in connected_components(nodes, spark.createDataFrame(edges, "id long, value string")).collect()}
    exp = _union_find(range(1, 11), edges)
    assert got == exp


def test_person_components_on_data(spark, sf001):
    got = {r.BusinessEntityID: (r.component, r.size) for r in people.person_match_components(
        spark.read.parquet(f"{sf001}/persons.parquet"), spark.read.parquet(f"{sf001}/emails.parquet"),
        spark.read.parquet(f"{sf001}/phones.parquet")).collect()}
    ids = [r[0] for r in duckdb.sql(f"SELECT BusinessEntityID FROM '{sf001}/persons.parquet'").fetchall()]
    edges = duckdb.sql(f"""
        SELECT BusinessEntityID, 'e:' || lower(trim(EmailAddress)) FROM '{sf001}/emails.parquet'
        WHERE trim(EmailAddress) <> '' AND BusinessEntityID IN (SELECT BusinessEntityID FROM '{sf001}/persons.parquet')
        UNION ALL
        SELECT BusinessEntityID, 'p:' || regexp_replace(PhoneNumber, '[^0-9]', '', 'g') FROM '{sf001}/phones.parquet'
        WHERE regexp_replace(PhoneNumber, '[^0-9]', '', 'g') <> ''
          AND BusinessEntityID IN (SELECT BusinessEntityID FROM '{sf001}/persons.parquet')""").fetchall()
    exp = _union_find(ids, edges)
    sizes = {}
    for c in exp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {i: (c, sizes[c]) for i, c in exp.items()}


def test_sample_is_reproducible_and_near_rate(spark, sf001):
    headers = spark.read.parquet(f"{sf001}/order_headers.parquet")
    a = {r.SalesOrderID for r in sales.stratified_order_sample(headers, fraction=0.2).collect()}
    b = {r.SalesOrderID for r in sales.stratified_order_sample(headers.repartition(7), fraction=0.2).collect()}
    n = headers.select("SalesOrderID").distinct().count()
    assert a == b and abs(len(a) - 0.2 * n) < 4 * (0.2 * 0.8 * n) ** 0.5


def test_quantiles_within_rank_error(spark, sf001):
    headers = spark.read.parquet(f"{sf001}/order_headers.parquet")
    got = {r.TerritoryID: r for r in sales.approx_order_total_quantiles(headers).collect()}
    exact = duckdb.sql(f"""
        SELECT TerritoryID, list(CAST(TotalDue AS DOUBLE) ORDER BY TotalDue) FROM (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY RevisionNumber DESC) rn
                         FROM '{sf001}/order_headers.parquet') WHERE rn = 1) GROUP BY TerritoryID""").fetchall()
    for tid, values in exact:
        row = got[tid]
        n = len(values)
        assert row.n == n
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.99, row.q99)):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)  # tied values share the ranks below+1..upto
            assert below - 0.01 * n - 1 <= q * n <= upto + 0.01 * n + 1


def test_distinct_buyers_within_error(spark, sf001):
    headers = spark.read.parquet(f"{sf001}/order_headers.parquet")
    got = {r.month: r.buyers for r in sales.approx_distinct_buyers_by_month(headers).collect()}
    exact = dict(duckdb.sql(f"""SELECT strftime(OrderDate, '%Y-%m'), count(DISTINCT CustomerID)
                                FROM '{sf001}/order_headers.parquet' GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_components_two_branches(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 4)], "id long")
    e = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (3, "b")], "id long, value string")
    assert {r.id: r.component for r in connected_components(nodes, e).collect()} == {1: 1, 2: 1, 3: 1}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.sampled_from("abcdefghijklmnop")), max_size=40))
def test_components_property(spark, edges):
    nodes = spark.createDataFrame([(i,) for i in range(1, 31)], "id long")
    e = spark.createDataFrame(edges, "id long, value string") if edges else spark.createDataFrame([], "id long, value string")
    got = {r.id: r.component for r in connected_components(nodes, e).collect()}
    assert got == _union_find(range(1, 31), edges)


def test_fact_ignores_partitioning_and_totals_match_lines(spark, sf001):
    h = spark.read.parquet(f"{sf001}/order_headers.parquet")
    d = spark.read.parquet(f"{sf001}/order_details.parquet")
    b = spark.read.parquet(f"{sf001}/buyers.parquet")
    cols = W.FACT_KEYS + ["Items", "MontoTotal", "Detalle"]
    a = W.fact_sales(h, d, b).select(*cols)
    other = W.fact_sales(h.repartition(5, "CustomerID"), d.repartition(3).orderBy("LineTotal"), b.repartition(2)).select(*cols)
    assert a.exceptAll(other).count() == 0 and other.exceptAll(a).count() == 0
    lines = a.select("VentaID", "MontoTotal", F.aggregate(
        "Detalle", F.lit(0).cast("decimal(38,9)"),
        lambda acc, x: (acc + F.coalesce(x["Monto"], F.lit(0).cast("decimal(38,9)"))).cast("decimal(38,9)")
    ).alias("_sum"))
    assert lines.where(F.col("MontoTotal").isNotNull() & (F.col("MontoTotal") != F.col("_sum"))).count() == 0
