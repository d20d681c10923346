"""Weather analytics over the daily and hourly observations.

*Observations* are one row per (station_id, date): the row of the newest fetch that has that
date, with 'S/D' read as NULL and 'T' as 0.1, and the date parsed from yyyy-MM-dd. Every window
here is partitioned by station and ordered by day, so a task holds one station's history (one
row per calendar day), never a group that grows with the number of stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantera.functions.text import ANALYSIS_CODES, parse_day
from cantera.plans import stations as ST


def _newest_daily(parsed: DataFrame) -> DataFrame:
    """Daily rows of parsed 'CP' pages, one per (station_id, date as shown), from the newest fetch."""
    v = ST.daily_values(ST.data_rows(parsed, "CP"), ANALYSIS_CODES)
    return ST.newest_per_key(v.where(F.col("_problem").isNull()), ["station_id", "date"])


def observations(pages: DataFrame) -> DataFrame:
    newest = _newest_daily(ST.parsed_pages(pages, "CP"))
    return (newest.select("station_id", parse_day(F.col("date")).alias("date"), *ST.DAILY_MEASURES)
            .where(F.col("date").isNotNull()))


def observation_corrections(pages: DataFrame) -> DataFrame:
    """Measures whose value in the newest fetch of a station's day differs from that in the first one.

    Pages fetched at the same time are told apart by page_id. A missing value differs from every number."""
    v = ST.daily_values(ST.data_rows(ST.parsed_pages(pages, "CP"), "CP"), ANALYSIS_CODES)
    rows = v.where(F.col("_problem").isNull()).withColumn("date", parse_day(F.col("date"))).where(F.col("date").isNotNull())
    fetch, row = F.struct("fetched_at", "page_id", "row_idx"), F.struct("page_id", "fetched_at", *ST.DAILY_MEASURES)
    ends = rows.groupBy("station_id", "date").agg(F.min_by(row, fetch).alias("first"), F.max_by(row, fetch).alias("newest"))
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"first.{m}").alias("first_value"),
                                  F.col(f"newest.{m}").alias("newest_value")) for m in ST.DAILY_MEASURES])
    changed = F.filter(measures, lambda m: ~m["first_value"].eqNullSafe(m["newest_value"]))
    return (ends.where("first.page_id <> newest.page_id")
            .select("station_id", "date", F.explode(changed).alias("m"), "first.fetched_at", F.col("newest.fetched_at").alias("newest_fetched"))
            .select("station_id", "date", "m.*", F.col("fetched_at").alias("first_fetched"), "newest_fetched"))


def monthly_weather_stats(obs: DataFrame) -> DataFrame:
    return (obs.groupBy("station_id", F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.avg("temperature_max").alias("avg_tmax"), F.avg("temperature_min").alias("avg_tmin"),
                 F.avg("humidity").alias("avg_humidity"), F.sum("precipitation").alias("total_precip"),
                 F.count(F.lit(1)).alias("days"), F.count("precipitation").alias("days_precip")))


def weather_extremes(obs: DataFrame, k: int = 3) -> DataFrame:
    """Each station's k hottest (max temperature) and k coldest (min temperature) days."""
    def top(kind, col, order):
        w = Window.partitionBy("station_id").orderBy(order, F.col("date").asc())
        ranked = obs.where(F.col(col).isNotNull()).withColumn("rank", F.row_number().over(w))
        return ranked.where(F.col("rank") <= k).select(
            "station_id", F.lit(kind).alias("kind"), F.col("rank").cast("bigint"), "date", F.col(col).alias("value"))
    return top("hot", "temperature_max", F.col("temperature_max").desc()).unionByName(
        top("cold", "temperature_min", F.col("temperature_min").asc()))


def _day_number(col):
    return F.datediff(col, F.lit("1970-01-01").cast("date"))


def rolling_precip_30d(obs: DataFrame, days: int = 30) -> DataFrame:
    """Trailing sum of precipitation over [date - 29, date] per station (calendar days)."""
    w = Window.partitionBy("station_id").orderBy(_day_number(F.col("date"))).rangeBetween(-(days - 1), 0)
    return obs.select("station_id", "date", F.sum("precipitation").over(w).alias("precip_30d"),
                      F.count("precipitation").over(w).alias("n_days"))


def dry_spells(obs: DataFrame) -> DataFrame:
    """Longest run of consecutive dry (precipitation exactly 0) days per station; ties: earliest.

    Gaps and islands: among dry days, day number minus row number is constant within a run of
    consecutive dates.
    """
    dry = obs.where(F.col("precipitation") == 0).select("station_id", "date")
    w = Window.partitionBy("station_id").orderBy("date")
    runs = dry.withColumn("_g", _day_number(F.col("date")) - F.row_number().over(w))
    spells = runs.groupBy("station_id", "_g").agg(F.min("date").alias("start"), F.max("date").alias("end"),
                                                   F.count(F.lit(1)).alias("days"))
    best = Window.partitionBy("station_id").orderBy(F.col("days").desc(), F.col("start").asc())
    return spells.withColumn("_r", F.row_number().over(best)).where("_r = 1").select("station_id", "start", "end", "days")


def weather_gaps(obs: DataFrame) -> DataFrame:
    """Runs of calendar days with no observation between a station's first and last day."""
    w = Window.partitionBy("station_id").orderBy("date")
    nxt = obs.select("station_id", "date", F.lead("date").over(w).alias("_next"))
    gaps = nxt.where(F.datediff("_next", "date") > 1)
    return gaps.select("station_id", F.date_add("date", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
                       (F.datediff("_next", "date") - 1).cast("bigint").alias("days"))


def temperature_trend(obs: DataFrame, origin: str = "2017-01-01") -> DataFrame:
    """Ordinary least squares of max temperature on days since ``origin``, per station."""
    pts = obs.where(F.col("temperature_max").isNotNull()).select(
        "station_id", F.datediff("date", F.lit(origin).cast("date")).cast("double").alias("t"),
        F.col("temperature_max").alias("y"))
    fit = pts.groupBy("station_id").agg(
        F.regr_slope("y", "t").alias("_slope"), F.regr_intercept("y", "t").alias("intercept"),
        F.count(F.lit(1)).alias("n"), F.var_pop("t").alias("_vt"))
    return fit.where(F.col("_vt") > 0).select("station_id", (F.col("_slope") * 365.25).alias("slope_per_year"),
                                              "intercept", "n")


def _newest_hourly(parsed: DataFrame) -> DataFrame:
    v = ST.hourly_values(ST.data_rows(parsed, "EMA"))
    return ST.newest_per_key(v.where(F.col("_problem").isNull()), ["station_id", "date", "hour"])


def hourly_observations(pages: DataFrame) -> DataFrame:
    """Hourly rows, one per (station_id, date, hour), from the newest fetch."""
    return _newest_hourly(ST.parsed_pages(pages, "EMA"))


def hourly_to_daily(hourly: DataFrame) -> DataFrame:
    return (hourly.groupBy("station_id", "date")
            .agg(F.max("temperature").alias("tmax"), F.min("temperature").alias("tmin"),
                 F.sum("precipitation").alias("precip"), F.avg(F.col("wind_velocity").cast("double")).alias("avg_wind"),
                 F.count(F.lit(1)).alias("hours")))


def all_daily_weather(parsed: DataFrame) -> DataFrame:
    """Daily weather of both station kinds from the parsed rows of all pages: ``shown`` is the day as the page has
    it and ``date`` its date, NULL if it does not parse. Automatic stations have their readings summed up per day."""
    conventional = _newest_daily(parsed.where("cate_esta = 'CP'")).select(
        F.lit("CP").alias("cate_esta"), "station_id", F.col("date").alias("shown"), parse_day(F.col("date")).alias("date"),
        "temperature_max", "temperature_min", "precipitation", F.lit(None).cast("bigint").alias("hours"))
    automatic = hourly_to_daily(_newest_hourly(parsed.where("cate_esta = 'EMA'"))).select(
        F.lit("EMA"), "station_id", "date", F.try_to_timestamp("date", F.lit("yyyy/MM/dd")).cast("date"),
        *[F.col(c).cast("double") for c in ("tmax", "tmin", "precip")], "hours")
    return conventional.union(automatic)


def wide_weather(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """The days of :func:`all_daily_weather` that have a date, each with the place of its station."""
    place = ["departamento", "provincia", "distrito", "latitud", "longitud", "altitud"]
    return daily.where(F.col("date").isNotNull()).join(stations.select("station_id", *place), "station_id", "left").select(
        "cate_esta", "station_id", "date", *place, "temperature_max", "temperature_min", "precipitation", "hours")


def _hour_index(date: str, hour: str):
    """Hours since 1970-01-01 00:00 of a (yyyy/MM/dd, HH:mm) reading, time-zone free."""
    day = F.try_to_timestamp(F.col(date), F.lit("yyyy/MM/dd")).cast("date")
    hh = F.regexp_extract(F.col(hour), r"^(\d{1,2}):\d{2}$", 1)
    return F.when(hh != "", F.datediff(day, F.lit("1970-01-01").cast("date")) * 24 + hh.cast("int"))


def _hour_start(index):
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(index / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.pmod(index, F.lit(24)),
                                F.lit(0), F.lit(0))


def hourly_gaps(hourly: DataFrame) -> DataFrame:
    """Runs of clock hours with no reading, per automatic station, between its first and last
    reading: gap_start, gap_end (first and last missing hour) and hours (run length)."""
    idx = hourly.select("station_id", _hour_index("date", "hour").alias("h")).where(F.col("h").isNotNull()).distinct()
    w = Window.partitionBy("station_id").orderBy("h")
    nxt = idx.select("station_id", "h", F.lead("h").over(w).alias("_next")).where(F.col("_next") - F.col("h") > 1)
    return nxt.select("station_id", _hour_start(F.col("h") + 1).alias("gap_start"),
                      _hour_start(F.col("_next") - 1).alias("gap_end"),
                      (F.col("_next") - F.col("h") - 1).cast("bigint").alias("hours"))
