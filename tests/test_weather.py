"""Weather statistics against plain Python: over all landed observations, and over made-up days with ties and gaps."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from cantera.plans import weather as WX

DAY = dt.timedelta(days=1)
FIELDS = ("station_id", "date", "temperature_max", "temperature_min", "humidity", "precipitation")


def _day(n: int) -> dt.date:
    return dt.date(2018, 2, 26) + n * DAY


# Made up: station a has ties, a missing value, a gap and two equally long dry spells; b has a single day.
MADE_UP = [("a", _day(0), 30.0, 10.0, 50.0, 0.0), ("a", _day(1), 30.0, None, None, 0.0), ("a", _day(2), None, 9.0, 60.0, 5.5),
           ("a", _day(5), 31.0, 9.0, 70.0, 0.0), ("a", _day(6), 12.0, 9.5, None, 0.0), ("a", _day(7), 30.0, 20.0, 1.0, None),
           ("b", _day(3), None, None, None, None)]


@pytest.fixture(scope="module", params=["landed", "made up"])
def observed(request, spark, sf001):
    if request.param == "landed":
        df = WX.observations(spark.read.parquet(f"{sf001}/station_pages.parquet")).cache()
    else:
        df = spark.createDataFrame(MADE_UP, "station_id string, date date, temperature_max double, temperature_min double, "
                                            "humidity double, precipitation double")
    stations = defaultdict(dict)
    for r in df.collect():
        assert r.date not in stations[r.station_id]
        stations[r.station_id][r.date] = r
    return df, {s: dict(sorted(days.items())) for s, days in stations.items()}


def _rows(df) -> dict:
    found = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def _mean(values):
    values = [v for v in values if v is not None]
    return round(math.fsum(values) / len(values), 6) if values else None


def _sum(values):
    values = [v for v in values if v is not None]
    return round(math.fsum(values), 6) if values else None


def test_monthly_stats(observed):
    df, stations = observed
    months = defaultdict(list)
    for station, days in stations.items():
        for date, r in days.items():
            months[station, date.strftime("%Y-%m")].append(r)
    assert _rows(WX.monthly_weather_stats(df)) == {
        (*key, _mean(r.temperature_max for r in own), _mean(r.temperature_min for r in own), _mean(r.humidity for r in own),
         _sum(r.precipitation for r in own), len(own), sum(r.precipitation is not None for r in own)) for key, own in months.items()}


def test_extremes(observed):
    df, stations = observed
    expected = set()
    for station, days in stations.items():
        for kind, column, sign in (("hot", "temperature_max", -1), ("cold", "temperature_min", 1)):
            best = sorted((sign * r[column], date) for date, r in days.items() if r[column] is not None)[:3]
            expected |= {(station, kind, i, date, round(sign * value, 6)) for i, (value, date) in enumerate(best, 1)}
    assert _rows(WX.weather_extremes(df)) == expected


def test_rolling_precipitation(observed):
    df, stations = observed
    expected = set()
    for station, days in stations.items():
        for date in days:
            last = [days[d].precipitation for d in (date - i * DAY for i in range(30)) if d in days and days[d].precipitation is not None]
            expected.add((station, date, _sum(last), len(last)))
    assert _rows(WX.rolling_precip_30d(df)) == expected


def _runs(dates):
    runs = []
    for date in sorted(dates):
        if runs and runs[-1][1] + DAY == date:
            runs[-1][1] = date
        else:
            runs.append([date, date])
    return runs


def test_dry_spells_and_gaps(observed):
    df, stations = observed
    spells, gaps = set(), set()
    for station, days in stations.items():
        if runs := _runs(d for d, r in days.items() if r.precipitation == 0):
            start, end = max(runs, key=lambda run: (run[1] - run[0], -run[0].toordinal()))
            spells.add((station, start, end, (end - start).days + 1))
        missing = [d for d in (min(days) + i * DAY for i in range((max(days) - min(days)).days)) if d not in days]
        gaps |= {(station, start, end, (end - start).days + 1) for start, end in _runs(missing)}
    assert _rows(WX.dry_spells(df)) == spells and _rows(WX.weather_gaps(df)) == gaps


def test_trend(observed):
    df, stations = observed
    found = {r.station_id: r for r in WX.temperature_trend(df).collect()}
    for station, days in stations.items():
        points = [((d - dt.date(2017, 1, 1)).days, r.temperature_max) for d, r in days.items() if r.temperature_max is not None]
        if len(points) < 2:
            assert station not in found
            continue
        x, y = _mean_of(p[0] for p in points), _mean_of(p[1] for p in points)
        slope = math.fsum((a - x) * (b - y) for a, b in points) / math.fsum((a - x) ** 2 for a, _ in points)
        r = found[station]
        assert r.n == len(points) and r.slope_per_year == pytest.approx(slope * 365.25) and r.intercept == pytest.approx(y - slope * x)


def _mean_of(values):
    values = list(values)
    return math.fsum(values) / len(values)


def test_hourly_to_daily(spark, sf001):
    hourly = WX.hourly_observations(spark.read.parquet(f"{sf001}/station_pages.parquet")).cache()
    days = defaultdict(list)
    for r in hourly.collect():
        days[r.station_id, r.date].append(r)
    found = {(r.station_id, r.date): r for r in WX.hourly_to_daily(hourly).collect()}
    assert found.keys() == days.keys() and found
    for key, own in days.items():
        heat, rain = [r.temperature for r in own if r.temperature is not None], [r.precipitation for r in own if r.precipitation is not None]
        r = found[key]
        assert (r.tmax, r.tmin, r.precip, r.hours) == (max(heat, default=None), min(heat, default=None), sum(rain) if rain else None, len(own))
        wind = _mean(float(v) if (v := o.wind_velocity) is not None else None for o in own)
        assert (r.avg_wind and round(r.avg_wind, 6)) == pytest.approx(wind)
