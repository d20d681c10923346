"""Order revisions, the staff's managers and the station dimension against plain Python over whole tables."""

import datetime
from collections import defaultdict

import pytest

from cantera import jobs
from cantera.plans.histories import REVISION_COLUMNS, employee_hierarchy, order_history
from test_stations import _pages


def _instant(text: str) -> datetime.datetime:
    return datetime.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")


def _expected_history(headers):
    orders = defaultdict(dict)
    for row in headers.collect():
        orders[row.SalesOrderID][row.RevisionNumber] = row
    for order, revisions in orders.items():
        numbers = sorted(revisions)
        for before, number, after in zip([None, *numbers], numbers, [*numbers[1:], None]):
            row = revisions[number]
            changed = [c for c in headers.columns if c not in REVISION_COLUMNS and row[c] != revisions[before][c]] if before is not None else []
            yield (order, number, _instant(row.ModifiedDate), after and _instant(revisions[after].ModifiedDate), after is None,
                   row.Status, row.ShipDate, row.TotalDue, changed)


def test_order_history(spark, sf001):
    headers = spark.read.parquet(f"{sf001}/order_headers.parquet")
    found = {r[:2]: tuple(r) for r in jobs.order_history(spark, sf001).collect()}
    assert found == {r[:2]: r for r in _expected_history(headers)}
    # Made up: a skipped revision number, delivered before the others, that sets a comment.
    one = headers.orderBy("SalesOrderID").limit(1).collect()[0].asDict()
    later = one | {"RevisionNumber": one["RevisionNumber"] + 5, "Comment": "new", "ModifiedDate": "2020-01-02 03:04:05.000"}
    rows = order_history(spark.createDataFrame([later, one, one], headers.schema)).orderBy("RevisionNumber").collect()
    assert [r.changed for r in rows] == [[], ["Comment"]] and rows[0].valid_to == rows[1].valid_from == datetime.datetime(2020, 1, 2, 3, 4, 5)


def _expected_managers(rows):
    places = {}
    for r in rows:
        if r.OrganizationNode is not None:
            places[r.OrganizationNode] = min(r.BusinessEntityID, places.get(r.OrganizationNode, r.BusinessEntityID))
    for r in rows:
        if r.OrganizationNode is None:
            yield r.BusinessEntityID, (None, None, None)
            continue
        labels = r.OrganizationNode.strip("/").split("/") if r.OrganizationNode != "/" else []
        above = ["/" + "".join(f"{label}/" for label in labels[:i]) for i in range(len(labels))]
        managers = [places[p] for p in above if p in places]
        yield r.BusinessEntityID, (len(labels), managers[-1] if managers else None, managers)


def test_employee_hierarchy(spark, sf001):
    staff = spark.read.parquet(f"{sf001}/employees.parquet")
    made_up = spark.createDataFrame([(1, "/"), (2, "/1/"), (3, "/1/2.1/4/"), (4, "/1/2.1/4/"), (5, None), (6, "/9/8/")],
                                    "BusinessEntityID long, OrganizationNode string").selectExpr("*", "'x' AS JobTitle")
    for table in (staff, made_up):
        found = {r.BusinessEntityID: (r.depth, r.manager_id, r.managers) for r in employee_hierarchy(table).collect()}
        assert found == dict(_expected_managers(table.collect()))
    assert found[4] == (3, 2, [1, 2]) and found[6] == (2, 1, [1])


def test_dim_station(spark, sf001):
    from cantera.plans.stations import dim_station, station_metadata
    pages = {r.page_id: r for r in spark.read.parquet(f"{sf001}/station_pages.parquet").drop("html").collect()}
    metadata = defaultdict(dict)
    for r in station_metadata(spark.read.parquet(f"{sf001}/station_pages.parquet")).collect():
        metadata[r.page_id][r.key] = r.value
    stations = defaultdict(list)
    for page_id in metadata:
        stations[pages[page_id].station_id].append(pages[page_id])
    found = {r.station_id: r for r in jobs.dim_station(spark, sf001).collect()}
    assert found.keys() == stations.keys()
    for station, own in stations.items():
        new, r = metadata[max(own, key=lambda p: (p.fetched_at, p.page_id)).page_id], found[station]
        assert (r.departamento, r.provincia, r.distrito, r.tipo) == tuple(new.get(k) for k in ("Departamento", "Provincia", "Distrito", "Tipo"))
        degrees, minutes = new["Latitud"].rstrip("'").split("°")[0], new["Latitud"].rstrip("'").split("°")[1].split("'")
        assert r.latitud == pytest.approx(int(degrees) + int(minutes[0]) / 60 + float(minutes[1]) / 3600, abs=1e-9)
        assert r.altitud == int(new["Altitud"].split()[0])
        assert (r.pages, r.first_month, r.last_month) == (len(own), min(p.month for p in own), max(p.month for p in own))
    odd = {r.station_id: r for r in dim_station(_pages(spark)).collect()}
    assert odd["100000"].pages == 2 and odd["100000"].latitud is None and odd["100000"].altitud is None
