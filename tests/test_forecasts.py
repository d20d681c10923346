"""Forecasts against plain Python, and against the bounds that they promise."""

import datetime as dt
from collections import defaultdict
from math import floor, log2

import pytest

from cantera import jobs
from cantera.plans import forecasts as FO
from cantera.storage import TableStore

END = dt.date(2020, 6, 30)


def _day(back: int) -> dt.date:
    return END - dt.timedelta(days=back)


@pytest.fixture(scope="module")
def revenue(spark):
    """Made up: territory 1 sells on Mondays only, 2 has sold nothing for over a year, NULL sold once."""
    mondays = [(1, _day(b), 700.0) for b in range(400) if _day(b).weekday() == 0]
    return spark.createDataFrame([*mondays, (2, _day(390), 5000.0), (None, _day(0), 56.0)],
                                 "TerritoryID long, day date, revenue double")


def test_forecast_follows_weekdays_and_keeps_every_territory(revenue):
    found = {(r.TerritoryID, r.day): r.forecast for r in FO.sales_forecast(revenue).collect()}
    ahead = [_day(-i) for i in range(1, 29)]
    assert found.keys() == {(t, d) for t in (1, 2, None) for d in ahead}
    assert all(found[1, d] == pytest.approx(700 if d.weekday() == 0 else 0, abs=0.02) for d in ahead)
    assert all(found[2, d] == 0 for d in ahead)
    assert 0 < sum(found[None, d] for d in ahead) < 2 * 56


def test_expected_revenue_matches_plain_python(spark, revenue):
    half_life, share = 4, 0.25
    found = {(r.TerritoryID, r.day): r.forecast for r in FO._expected(revenue, [END], [half_life], [share]).collect()}
    known = defaultdict(float)
    for r in revenue.collect():
        known[r.TerritoryID, (END - r.day).days] += r.revenue
    weights = [0.5 ** (week / half_life) for week in range(52)]
    for (territory, day), forecast in found.items():
        means = {(END - dt.timedelta(days=i)).weekday(): sum(w * known[territory, 7 * week + i] for week, w in enumerate(weights)) / sum(weights)
                 for i in range(7)}
        level = sum(means.values()) / 7
        assert forecast == pytest.approx(level + share * (means[day.weekday()] - level), abs=0.01)


def test_forecast_of_landed_orders(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    found = jobs.sales_forecast(spark, sf001, store).collect()
    assert all(r.forecast >= 0 for r in found)
    daily = defaultdict(float)
    for r in FO.daily_revenue(spark.read.parquet(f"{sf001}/order_headers.parquet"), spark.read.parquet(f"{sf001}/order_details.parquet")).collect():
        daily[r.day] += r.revenue
    end = max(daily)
    periods = [sum(daily.get(end - dt.timedelta(days=b + i), 0) for i in range(28)) for b in range(365 - 27)]
    assert min(periods) / 2 <= sum(r.forecast for r in found) <= 2 * max(periods)
    errors = {r.method: r for r in store.read("analytics_zone", "sales_forecast_error").collect()}
    assert errors["forecast"].mean_absolute_error < errors["repeat"].mean_absolute_error
    assert errors["forecast"].actual == pytest.approx(periods[0]) and errors["repeat"].predicted == pytest.approx(periods[28])


def test_purchase_chance_matches_plain_python(spark):
    # Made up: customer c orders every c days, up to c * 3 days before the end.
    rows = [(c, _day(b)) for c in range(1, 61) for b in range(c * 3, 700, c)]
    orders = defaultdict(list)
    for c, day in [*rows, (0, END)]:
        orders[c].append(day)

    def group(days, end):
        return floor(log2((end - max(days)).days / 15 + 1)), floor(log2(len(days)))

    cut, again = _day(90), defaultdict(list)
    for days in orders.values():
        early = [d for d in days if d <= cut]
        if early:
            again[group(early, cut)].append(max(days) > cut)
    everyone = sum(again.values(), [])
    overall = (sum(everyone) + 1) / (len(everyone) + 2)
    expected = {c: (sum(again[group(days, END)]) + 50 * overall) / (len(again[group(days, END)]) + 50) for c, days in orders.items()}
    found = FO.purchase_chance(spark.createDataFrame([*rows, (0, END)], "CustomerID long, day date"))
    assert {r.CustomerID: r.chance for r in found.collect()} == pytest.approx(expected)


def test_chances_of_landed_customers(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    found = jobs.purchase_chance(spark, sf001, store)
    assert found.count() == spark.read.parquet(f"{sf001}/order_headers.parquet").select("CustomerID").distinct().count()
    assert found.where("chance is null or isnan(chance) or chance not between 0 and 1").isEmpty()
    errors = {r.method: r.mean_squared_error for r in store.read("analytics_zone", "purchase_chance_error").collect()}
    assert errors["chance"] <= 1.05 * errors["equal"]


def test_no_orders(spark):
    revenue = spark.createDataFrame([], "TerritoryID long, day date, revenue double")
    assert FO.sales_forecast(revenue).columns == ["TerritoryID", "day", "forecast"] and FO.sales_forecast(revenue).isEmpty()
    assert FO.forecast_errors(revenue).isEmpty()
    days = spark.createDataFrame([], "CustomerID long, day date")
    assert FO.purchase_chance(days).isEmpty() and FO.chance_errors(days).isEmpty()
