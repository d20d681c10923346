"""Station pages: metadata stacking, code mapping, quarantine reasons, backfill choice."""

import datetime

from cantera.functions.text import BACKFILL_CODES, CODES_AS_NULL
from cantera.plans import stations as ST

META = ('<table><tr><td colspan="6">Estacion : X</td></tr>'
        '<tr><td>A&nbsp;:</td><td>1</td><td>B&nbsp;:</td><td>2</td><td>C&nbsp;:</td><td>3</td></tr>'
        '<tr><td>D&nbsp;:</td><td>4</td><td>E&nbsp;:</td><td>5</td><td>F&nbsp;:</td><td>6</td></tr>'
        '<tr><td>G&nbsp;:</td><td>7</td><td>H&nbsp;:</td><td>8</td><td></td><td></td></tr></table>')
DAILY = ('<table><tr><td rowspan="2">DIA</td><td colspan="2">T</td><td rowspan="2">H</td><td>P</td></tr>'
         '<tr><td>MAX</td><td>MIN</td><td>TOT</td></tr>'
         '<tr><td>2018-04-01</td><td>12.5</td><td>S/D</td><td>67</td><td>T</td></tr>'
         '<tr><td>2018-04-02<td>1<td>2<td><td>0.0</tr>'
         '<tr><td>2018-04-03</td><td>x</td><td>1</td><td>1</td><td>1</td></tr>'
         '<tr><td>2018-04-04</td><td>1</td></tr></table>')
HOURLY = ('<table><tr><td>D</td><td>H</td><td>T</td><td>P</td><td>HU</td><td>WD</td><td>WV</td></tr>'
          '<tr><td>2019/09/01<td>00:00<td>8.5<td>S/D<td>52<td>198<td>3.9</tr>'
          '<tr><td>2019/09/01<td>01:00<td>9.25<td><td>78<td>23<td>0.9</tr></table>')


def _pages(spark):
    t = datetime.datetime(2018, 5, 1)
    rows = [(1, "100000", "2843", "CP", "201804", t, META + DAILY),
            (2, "100000", "2843", "CP", "201804", t + datetime.timedelta(days=30), META + DAILY.replace("12.5", "13.5")),
            (3, "47000000", "3000", "EMA", "201909", t, META + HOURLY),
            (4, "100000", "2843", "CP", "201805", t, None),
            (5, "100000", "2843", "CP", "201806", t, "<html>error</html>")]
    return spark.createDataFrame(rows, "page_id long, station_id string, alt string, cate_esta string, month string, "
                                       "fetched_at timestamp_ntz, html string")


def test_metadata_gives_3n_minus_1_entries(spark):
    rows = ST.station_metadata(_pages(spark).where("page_id = 1")).orderBy("pos").collect()
    assert [(r.pos, r.key, r.value) for r in rows] == [
        (0, "A", "1"), (1, "D", "4"), (2, "G", "7"), (3, "B", "2"), (4, "E", "5"), (5, "H", "8"),
        (6, "C", "3"), (7, "F", "6")]


def test_daily_codes(spark):
    rows = {r.date: r for r in ST.ingest_daily(_pages(spark).where("page_id = 1"), BACKFILL_CODES).collect()}
    assert set(rows) == {"2018-04-01", "2018-04-02"}
    assert rows["2018-04-01"].temperature_min == 0.0 and rows["2018-04-01"].precipitation == 0.1
    assert rows["2018-04-02"].humidity is None
    nulls = {r.date: r for r in ST.ingest_daily(_pages(spark).where("page_id = 1"), CODES_AS_NULL).collect()}
    assert nulls["2018-04-01"].temperature_min is None and nulls["2018-04-01"].precipitation is None


def test_hourly_exact_and_quarantine(spark):
    rows = ST.ingest_hourly(_pages(spark)).collect()
    assert [(r.hour, str(r.temperature), r.precipitation) for r in rows] == [("01:00", "9.250000000", None)]
    q = sorted((r.page_id, r.row_idx, r.reason) for r in ST.page_quarantine(_pages(spark)).collect())
    assert q == [(1, 4, "cell"), (1, 5, "width"), (2, 4, "cell"), (2, 5, "width"), (3, 1, "cell"),
                 (4, None, "null"), (5, None, "no_table")]


def test_url_and_manifest_months(spark):
    import datetime as dt
    content = "station_id,alt,cate_esta\n100000,2843,CP\n4700A0B0,3000,EMA\n"
    drops = spark.createDataFrame([(1, "stations", "p", dt.datetime(2014, 7, 1), content)],
                                  "file_id long, table_name string, path string, landed_at timestamp_ntz, content string")
    m = ST.request_manifest(drops).collect()
    assert len(m) == 132 and min(r.month for r in m) == "201701" and max(r.month for r in m) == "202206"
    hourly = [r for r in m if r.station_id == "4700A0B0" and r.month == "201909"][0]
    assert hourly.url.endswith("estaciones=4700A0B0&CBOFiltro=201909&t_e=M&estado=AUTOMATICA&cod_old=&cate_esta=EMA&alt=3000")


def test_newest_usable_page_wins(spark):
    rows = ST.newest_usable_rows(ST.page_rows(_pages(spark).where("cate_esta = 'CP'"), keep=ST.PAGE_COLS))
    assert {r.page_id for r in rows.collect()} == {2}


def test_hourly_gaps_against_brute_force(spark, sf001):
    import datetime as dt

    from cantera.plans import weather as WX
    pages = spark.read.parquet(f"{sf001}/station_pages.parquet")
    hourly = WX.hourly_observations(pages)
    got = sorted((r.station_id, r.gap_start, r.gap_end, r.hours) for r in WX.hourly_gaps(hourly).collect())
    seen = {}
    for r in hourly.select("station_id", "date", "hour").collect():
        try:
            t = dt.datetime.strptime(f"{r.date} {r.hour}", "%Y/%m/%d %H:%M").replace(minute=0)
        except (TypeError, ValueError):
            continue
        seen.setdefault(r.station_id, set()).add(t)
    expected = []
    for sid, hours in seen.items():
        ordered = sorted(hours)
        for a, b in zip(ordered, ordered[1:]):
            n = int((b - a).total_seconds() // 3600) - 1
            if n > 0:
                expected.append((sid, a + dt.timedelta(hours=1), b - dt.timedelta(hours=1), n))
    assert got == sorted(expected) and got


def test_quality_by_month(spark):
    got = {(r.station_id, r.month): (r.pages, r.usable_pages, r.rows, r.quarantined, r.code_cells)
           for r in ST.station_quality_by_month(_pages(spark)).collect()}
    assert got == {("100000", "201804"): (2, 2, 8, 4, 4), ("100000", "201805"): (1, 0, 0, 0, 0),
                   ("100000", "201806"): (1, 0, 0, 0, 0), ("47000000", "201909"): (1, 1, 2, 1, 0)}
