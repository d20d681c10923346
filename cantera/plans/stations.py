"""Weather-station ingestion: from landed HTML pages to raw observation tables.

Pages are parsed once per job (``mapInPandas``); everything after the parse (slicing tables,
naming cells, mapping codes, choosing the newest fetch, quarantining) is Spark SQL.

Conventional ('CP') pages hold daily rows: table 1 minus two header rows, five cells (date and
four measures). Automatic ('EMA') pages hold hourly rows: table 1 minus one header row, seven
cells (date, hour and five measures).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cantera.functions.text import BACKFILL_CODES, is_unreadable, parse_day, sentinel_to_number, strip_literal
from cantera.sources.csv_drops import lookup_table
from cantera.sources.html_pages import page_rows

PAGE_COLS = ("station_id", "cate_esta", "month", "fetched_at")

DAILY_MEASURES = ["temperature_max", "temperature_min", "humidity", "precipitation"]
HOURLY_MEASURES = ["temperature", "precipitation", "humidity", "wind_direction", "wind_velocity"]

# Layout of the observation table per station kind: header rows to drop and row width.
LAYOUT = {"CP": (2, 5), "EMA": (1, 7)}


def parsed_pages(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Parsed rows of the pages (optionally of one kind), with the page columns kept."""
    if kind is not None:
        pages = pages.where(F.col("cate_esta") == F.lit(kind))
    return page_rows(pages, keep=PAGE_COLS)


def data_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Rows of the observation table (table 1) of usable pages, header rows dropped."""
    header, _ = LAYOUT[kind]
    return parsed.where((F.col("n_tables") >= 2) & (F.col("table_idx") == 1) & (F.col("row_idx") >= header))


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def daily_values(rows: DataFrame, codes: dict) -> DataFrame:
    """Typed daily rows plus ``_problem`` ('width' or 'cell'; NULL for a loadable row)."""
    _, width = LAYOUT["CP"]
    measures = [_cell(i + 1) for i in range(4)]
    bad_cell = F.greatest(*[is_unreadable(c, codes) for c in measures])
    problem = F.when(F.size("cells") != width, F.lit("width")).when(bad_cell, F.lit("cell"))
    return rows.select(
        "page_id", "row_idx", "station_id", "month", "fetched_at",
        _cell(0).alias("date"),
        *[sentinel_to_number(c, codes).alias(n) for c, n in zip(measures, DAILY_MEASURES)],
        problem.alias("_problem"))


def hourly_values(rows: DataFrame) -> DataFrame:
    """Typed hourly rows (exact decimals, no code mapping) plus ``_problem``."""
    _, width = LAYOUT["EMA"]
    measures = [_cell(i + 2) for i in range(5)]
    bad_cell = F.greatest(*[is_unreadable(c, {}) for c in measures])
    problem = F.when(F.size("cells") != width, F.lit("width")).when(bad_cell, F.lit("cell"))
    return rows.select(
        "page_id", "row_idx", "station_id", "month", "fetched_at",
        _cell(0).alias("date"), _cell(1).alias("hour"),
        *[c.try_cast("decimal(38,9)").alias(n) for c, n in zip(measures, HOURLY_MEASURES)],
        problem.alias("_problem"))


DAILY_COLUMNS = ["station_id", "date", *DAILY_MEASURES]
HOURLY_COLUMNS = ["station_id", "date", "hour", *HOURLY_MEASURES]


def ingest_daily(pages: DataFrame, codes: dict = BACKFILL_CODES) -> DataFrame:
    """Daily rows of every 'CP' page (every fetch), codes mapped; unreadable rows left out."""
    v = daily_values(data_rows(parsed_pages(pages, "CP"), "CP"), codes)
    return v.where(F.col("_problem").isNull()).select(*DAILY_COLUMNS)


def ingest_hourly(pages: DataFrame) -> DataFrame:
    """Hourly rows of every 'EMA' page (every fetch); rows with non-numeric measures left out."""
    v = hourly_values(data_rows(parsed_pages(pages, "EMA"), "EMA"))
    return v.where(F.col("_problem").isNull()).select(*HOURLY_COLUMNS)


def _row_problem(kind: str, codes: dict) -> Column:
    header, width = LAYOUT[kind]
    first = 1 if kind == "CP" else 2
    n = 4 if kind == "CP" else 5
    bad_cell = F.greatest(*[is_unreadable(_cell(first + i), codes) for i in range(n)])
    return F.when(F.size("cells") != width, F.lit("width")).when(bad_cell, F.lit("cell"))


def unusable_pages(parsed: DataFrame) -> DataFrame:
    """``(page_id, row_idx, reason)`` of the pages that yield nothing: 'null' or 'no_table', with a NULL row_idx."""
    reason = F.when(F.col("n_tables").isNull(), F.lit("null")).otherwise(F.lit("no_table"))
    return parsed.where(F.coalesce(F.col("n_tables"), F.lit(0)) < 2).select(
        "page_id", F.lit(None).cast("long").alias("row_idx"), reason.alias("reason")).distinct()


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages that yield nothing ('null', 'no_table') and data rows with a 'width' or 'cell' problem.

    One pass over the parsed rows: each page's first row (or its marker row) carries the page
    verdict, each data row of table 1 its own.
    """
    parsed = parsed_pages(pages)
    ti, ri, nt, kind = F.col("table_idx"), F.col("row_idx"), F.col("n_tables"), F.col("cate_esta")
    first_row = ti.isNull() | ((ti == 0) & (ri == 0))
    page_reason = F.when(nt.isNull(), F.lit("null")).when(nt < 2, F.lit("no_table"))
    is_data = (nt >= 2) & (ti == 1) & (
        ((kind == "CP") & (ri >= LAYOUT["CP"][0])) | ((kind == "EMA") & (ri >= LAYOUT["EMA"][0])))
    row_reason = F.when(kind == "CP", _row_problem("CP", BACKFILL_CODES)).when(kind == "EMA", _row_problem("EMA", {}))
    out = parsed.select(
        "page_id",
        F.when(first_row & page_reason.isNotNull(), F.lit(None).cast("bigint")).otherwise(ri).alias("row_idx"),
        F.when(first_row, page_reason).when(is_data, row_reason).alias("reason"))
    return out.where(F.col("reason").isNotNull())


def stack_pairs(rows: DataFrame, n_pairs: int) -> DataFrame:
    """Side-by-side (key, value) cell pairs stacked into rows: ``pair`` is the pair's index and
    ``kv`` the struct (k, v) of cells 2*pair and 2*pair + 1."""
    pairs = F.array(*[F.struct(_cell(2 * p).alias("k"), _cell(2 * p + 1).alias("v")) for p in range(n_pairs)])
    return rows.select(*[c for c in rows.columns if c != "cells"], F.posexplode(pairs).alias("pair", "kv"))


def _metadata(parsed: DataFrame, *keep: str) -> DataFrame:
    """``(page_id, *keep, pos, key, value)`` of the metadata table of each usable page among the parsed rows."""
    rows = parsed.where((F.col("n_tables") >= 2) & (F.col("table_idx") == 0) & (F.col("row_idx") >= 1))
    stacked = stack_pairs(rows.select("page_id", *keep, "row_idx", (F.col("n_rows") - 1).alias("n"), "cells"), 3)
    j = F.col("row_idx") - 1
    kept = stacked.where(~((F.col("pair") == 2) & (j == F.col("n") - 1)))
    return kept.select(
        "page_id", *keep, (F.col("pair") * F.col("n") + j).cast("bigint").alias("pos"),
        strip_literal(F.col("kv.k"), " :").alias("key"), F.col("kv.v").alias("value"))


def station_metadata(pages: DataFrame) -> DataFrame:
    """Key/value rows of table 0 of every usable page: pairs (0,1), (2,3), (4,5) of each row after
    the first, stacked pair by pair; the last row of the third pair is left out (3n - 1 rows)."""
    return _metadata(page_rows(pages))


# Columns of the station dimension that hold a metadata value as shown, by its key.
STATION_TEXTS = {"Departamento": "departamento", "Provincia": "provincia", "Distrito": "distrito", "Tipo": "tipo"}


def _degrees(text: Column) -> Column:
    """Degrees, minutes and seconds such as 14°57'11.1'' as a number; NULL for text of another form."""
    form = r"^([0-9]+)°([0-9]+)'([0-9]+(?:[.][0-9]+)?)''$"
    part = [F.regexp_extract(text, form, i).try_cast("double") for i in (1, 2, 3)]
    return part[0] + part[1] / 60 + part[2] / 3600


def dim_station(pages: DataFrame) -> DataFrame:
    """One row per station with a usable page: place, coordinates and altitude from the metadata of its newest
    one (latest fetch, ties by higher page_id), and how many usable pages there are of which months."""
    return stations_of(parsed_pages(pages))


def stations_of(parsed: DataFrame) -> DataFrame:
    """The station dimension from pages that are parsed already (see :func:`dim_station`)."""
    parsed = parsed.where("n_tables >= 2")
    page = ["page_id", "station_id", "cate_esta", "month", "fetched_at"]
    # A page's row without metadata keeps pages whose first table is empty.
    known = _metadata(parsed, *page[1:]).select(*page, "key", "value").union(parsed.select(
        *page, F.lit(None).cast("string"), F.lit(None).cast("string")).distinct())
    wanted = [*STATION_TEXTS, "Latitud", "Longitud", "Altitud"]
    one = known.groupBy(*page).agg(*[F.max(F.when(F.col("key") == key, F.col("value"))).alias(key) for key in wanted])
    newest = F.max_by(F.struct("cate_esta", *wanted), F.struct("fetched_at", "page_id")).alias("new")
    stations = one.groupBy("station_id").agg(newest, F.count(F.lit(1)).alias("pages"), F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    height = F.regexp_extract("new.Altitud", r"^([0-9]+) *msnm[.]?$", 1).try_cast("bigint")
    return stations.select("station_id", "new.cate_esta", *[F.col(f"new.{key}").alias(name) for key, name in STATION_TEXTS.items()],
                           _degrees(F.col("new.Latitud")).alias("latitud"), _degrees(F.col("new.Longitud")).alias("longitud"),
                           height.alias("altitud"), "pages", "first_month", "last_month")


# --- requests and backfill -----------------------------------------------------------

URL_TEMPLATE = ("https://datos-clima.example.org/estaciones/tabla.php?estaciones=%s&CBOFiltro=%s"
                "&t_e=M&estado=%s&cod_old=&cate_esta=%s&alt=%s")
# Page state parameter per station kind.
STATE_BY_KIND = {"CP": "REAL", "EMA": "AUTOMATICA"}


def station_url(station_id: Column, month: Column, kind: Column, alt: Column) -> Column:
    state = F.when(kind == "CP", F.lit(STATE_BY_KIND["CP"])).when(kind == "EMA", F.lit(STATE_BY_KIND["EMA"]))
    return F.format_string(URL_TEMPLATE, station_id, month, state, kind, alt)


def month_range(start: str, end: str) -> Column:
    """Month starts from ``start`` to ``end`` (yyyy-MM-dd, both included), as yyyyMM text."""
    months = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 MONTH"))
    return F.explode(months)


def request_manifest(drops: DataFrame, start: str = "2017-01-01", end: str = "2022-06-01") -> DataFrame:
    """One request per listed station and month, with its page URL (a generator, not a join)."""
    stations = lookup_table(drops, "stations")
    grid = stations.select("station_id", "alt", "cate_esta", month_range(start, end).alias("_m"))
    month = F.date_format("_m", "yyyyMM")
    return grid.select("station_id", "alt", "cate_esta", month.alias("month"),
                       station_url(F.col("station_id"), month, F.col("cate_esta"), F.col("alt")).alias("url"))


def landed_pages(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Each request with its landed pages (one row per page; a request with none keeps one row
    with ``missing`` true). Pages of stations or months not requested drop out."""
    p = pages.select("station_id", "month", "page_id", "cate_esta", "fetched_at", "html")
    m = manifest.drop("cate_esta") if "cate_esta" in manifest.columns else manifest
    return m.join(p, ["station_id", "month"], "left").withColumn("missing", F.col("page_id").isNull())


def page_tables(pages: DataFrame) -> DataFrame:
    """Per landed page: page_id, station_id, month, fetched_at and n_tables (NULL for NULL html)."""
    parsed = page_rows(pages, keep=PAGE_COLS)
    return parsed.groupBy("page_id", "station_id", "month", "fetched_at").agg(F.max("n_tables").alias("n_tables"))


def missing_pages(drops: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests without a usable page: 'missing' (no page at all) or 'unusable'."""
    req = request_manifest(drops).select("station_id", "month")
    landed = (page_tables(pages).groupBy("station_id", "month")
              .agg(F.count(F.lit(1)).alias("_pages"), F.count_if(F.col("n_tables") >= 2).alias("_usable")))
    j = req.join(landed, ["station_id", "month"], "left")
    reason = F.when(F.col("_pages").isNull(), F.lit("missing")).when(F.col("_usable") == 0, F.lit("unusable"))
    return j.select("station_id", "month", reason.alias("reason")).where(F.col("reason").isNotNull())


def newest_usable_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the page chosen per (station_id, month): the usable page with the latest fetch
    (ties: higher page_id). One window over the parsed rows, so pages are parsed only once."""
    fetch = F.struct(F.col("fetched_at"), F.col("page_id"))
    usable = parsed.where(F.col("n_tables") >= 2)
    best = F.max(fetch).over(Window.partitionBy("station_id", "month"))
    return usable.withColumn("_best", best).where(fetch == F.col("_best")).drop("_best")


def backfill_values(drops: DataFrame, pages: DataFrame, codes: dict = BACKFILL_CODES) -> DataFrame:
    """Typed daily rows (with ``_problem``) of the chosen page of every 'CP' request."""
    req = request_manifest(drops).where(F.col("cate_esta") == "CP").select("station_id", "month")
    landed = landed_pages(req, pages.where(F.col("cate_esta") == "CP")).where(~F.col("missing"))
    chosen = newest_usable_rows(page_rows(landed.select("page_id", "html", *PAGE_COLS), keep=PAGE_COLS))
    return daily_values(data_rows(chosen, "CP"), codes)


def backfill_daily(drops: DataFrame, pages: DataFrame, codes: dict = BACKFILL_CODES) -> DataFrame:
    v = backfill_values(drops, pages, codes)
    return v.where(F.col("_problem").isNull()).select(*DAILY_COLUMNS)


def daily_coverage(daily: DataFrame) -> DataFrame:
    """Rows per calendar month of the parsed date (NULL month for dates that do not parse)."""
    m = F.date_format(parse_day(F.col("date")), "yyyyMM")
    return daily.groupBy(m.alias("m")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("m").asc_nulls_first())


def newest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the row of the page with the latest fetched_at (ties: higher page_id)."""
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def station_quality_by_month(pages: DataFrame) -> DataFrame:
    """Per station, kind and page month, over every landed fetch and from one parse: pages,
    usable pages (two tables or more), data rows of the observation table, rows quarantined
    ('width' or 'cell') and daily measure cells read as codes ('S/D' or 'T')."""
    parsed = parsed_pages(pages)
    ti, ri, nt, kind = F.col("table_idx"), F.col("row_idx"), F.col("n_tables"), F.col("cate_esta")
    is_data = (nt >= 2) & (ti == 1) & (
        ((kind == "CP") & (ri >= LAYOUT["CP"][0])) | ((kind == "EMA") & (ri >= LAYOUT["EMA"][0])))
    problem = F.when(kind == "CP", _row_problem("CP", BACKFILL_CODES)).when(kind == "EMA", _row_problem("EMA", {}))
    codes = sum(F.when(_cell(i).isin(list(BACKFILL_CODES)), 1).otherwise(0) for i in range(1, 5))
    return (parsed.groupBy("station_id", "cate_esta", "month")
            .agg(F.count_distinct("page_id").alias("pages"),
                 F.count_distinct(F.when(nt >= 2, F.col("page_id"))).alias("usable_pages"),
                 F.count_if(is_data).alias("rows"),
                 F.count_if(is_data & problem.isNotNull()).alias("quarantined"),
                 F.coalesce(F.sum(F.when(is_data & (kind == "CP"), codes)), F.lit(0)).cast("bigint").alias("code_cells")))
