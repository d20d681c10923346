"""The table of daily weather of all stations, and corrected observations, over landed and made-up pages."""

import datetime as dt

from cantera import jobs
from cantera.plans import stations as ST
from cantera.plans import weather as WX
from cantera.storage import TableStore
from test_stations import DAILY, HOURLY, META, _pages

PLACE = META.replace("A&nbsp;:</td><td>1", "Departamento&nbsp;:</td><td>PUNO").replace("D&nbsp;:</td><td>4", "Altitud&nbsp;:</td><td>2843 msnm.")
WIDE = ("cate_esta", "station_id", "date", "departamento", "altitud", "temperature_max", "temperature_min", "precipitation", "hours")


def _landed(spark, folder, pages):
    pages.write.parquet(f"{folder}/landed/station_pages.parquet")
    return f"{folder}/landed", TableStore(spark, f"{folder}/store")


def test_both_kinds_with_place_and_quarantine(spark, tmp_path):
    t = dt.datetime(2018, 5, 1)
    hourly = HOURLY.replace("S/D", "1.5").replace("</table>", "<tr><td>soon<td>00:00<td>1<td>1<td>1<td>1<td>1</tr></table>")
    rows = [(1, "100000", "2843", "CP", "201804", t, PLACE + DAILY),
            (2, "100000", "2843", "CP", "201804", t + dt.timedelta(days=1), PLACE + DAILY.replace("12.5", "13.5").replace("2018-04-02", "2018/04/02")),
            (3, "47000000", "3000", "EMA", "201909", t, META + hourly)]
    source, store = _landed(spark, tmp_path, spark.createDataFrame(rows, _pages(spark).schema))
    found = {tuple(r[c] for c in WIDE) for r in jobs.wide_weather(spark, source, store).collect()}
    assert found == {("CP", "100000", dt.date(2018, 4, 1), "PUNO", 2843, 13.5, None, 0.1, None),
                     ("CP", "100000", dt.date(2018, 4, 2), "PUNO", 2843, 1.0, 2.0, 0.0, None),
                     ("EMA", "47000000", dt.date(2019, 9, 1), None, None, 9.25, 8.5, 1.5, 2)}
    assert {(r.cate_esta, r.shown) for r in store.read("analytics_zone", "quarantine_weather_days").collect()} == {
        ("CP", "2018/04/02"), ("EMA", "soon")}
    assert {r.month for r in store.read("analytics_zone", "ClimaDiario").collect()} == {"2018-04", "2019-09"}


def test_no_usable_page(spark, tmp_path):
    source, store = _landed(spark, tmp_path, _pages(spark).where("page_id > 3"))
    assert jobs.wide_weather(spark, source, store).isEmpty()


def test_landed_pages_agree_with_the_separate_tables(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/station_pages.parquet")
    found = jobs.wide_weather(spark, sf001, TableStore(spark, str(tmp_path)))
    daily = {(r.station_id, r.date, r.temperature_max, r.temperature_min, r.precipitation) for r in WX.observations(pages).collect()}
    assert {tuple(r) for r in found.where("cate_esta = 'CP'").select(
        "station_id", "date", "temperature_max", "temperature_min", "precipitation").collect()} == daily
    hours = {(r.station_id, r.date.replace("/", "-"), r.hours) for r in jobs.hourly_to_daily(spark, sf001).collect()}
    assert {(r.station_id, str(r.date), r.hours) for r in found.where("cate_esta = 'EMA'").collect()} == hours
    place = {r.station_id: (r.provincia, r.latitud) for r in ST.dim_station(pages).collect()}
    assert all((r.provincia, r.latitud) == place[r.station_id] for r in found.collect())


def test_corrections_compare_first_and_newest_fetch(spark):
    t = dt.datetime(2018, 5, 1)
    # The page in between does not count; of the pages fetched last, the one with the higher id does.
    fetches = [(1, 0, "12.5", "67"), (2, 1, "99", "67"), (4, 2, "13.5", ""), (3, 2, "77", "1")]
    rows = [(i, "100000", "2843", "CP", "201804", t + dt.timedelta(days=d), META + DAILY.replace("12.5", high).replace("<td>67<", f"<td>{humid}<"))
            for i, d, high, humid in fetches]
    found = {tuple(r) for r in WX.observation_corrections(spark.createDataFrame(rows, _pages(spark).schema)).collect()}
    day, last = dt.date(2018, 4, 1), t + dt.timedelta(days=2)
    assert found == {("100000", day, "temperature_max", 12.5, 13.5, t, last), ("100000", day, "humidity", 67.0, None, t, last)}
    assert WX.observation_corrections(_pages(spark).where("page_id = 1")).isEmpty()
