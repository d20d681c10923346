"""Runnable jobs: each reads the landed tables under ``source_dir`` and returns a DataFrame.

A job that stores a table writes it under the warehouse of that source folder (see
:func:`cantera.storage.store_for`) and returns what it stored, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera import storage
from cantera.functions.text import BACKFILL_CODES, CODES_AS_NULL
from cantera.functions.xml import PERSON_SURVEY, STORE_SURVEY
from cantera.plans import audits as AU
from cantera.plans import customers as CU
from cantera.plans import forecasts as FO
from cantera.plans import histories as HI
from cantera.plans import incremental as INC
from cantera.plans import people as PE
from cantera.plans import sales
from cantera.plans import stations as ST
from cantera.plans import warehouse as W
from cantera.plans import weather as WX
from cantera.plans.raw_load import load_raw_zone as _load_raw_zone
from cantera.schemas import EXPORT_TABLES
from cantera.sources import html_pages
from cantera.sources.tables import Sources
from cantera.streaming import ingest as SI


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# --- sales analytics -------------------------------------------------------------------

def sales_by_day(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.sales_by_day(s.order_headers, s.order_details)


def order_status_by_month(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.order_status_by_month(s.order_headers, s.order_details)


def customer_lifetime_value(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.customer_lifetime_value(s.order_headers, s.order_details)


def online_share_by_month(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.online_share_by_month(s.order_headers, s.order_details)


def open_orders(spark, source_dir):
    return sales.open_orders(_src(spark, source_dir).order_headers)


def inactive_customers(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.inactive_customers(s.order_headers, s.buyers)


def subtotal_mismatch(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.subtotal_mismatch(s.order_headers, s.order_details)


def line_total_mismatch(spark, source_dir):
    return sales.line_total_mismatch(_src(spark, source_dir).order_details)


def top_products_by_revenue(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.top_products_by_revenue(s.order_headers, s.order_details, s.products)


def reseller_revenue(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.reseller_revenue(s.order_headers, s.order_details, s.buyers, s.stores)


def repeat_purchase_cohorts(spark, source_dir):
    return sales.repeat_purchase_cohorts(_src(spark, source_dir).order_headers)


def basket_pairs(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.basket_pairs(s.order_headers, s.order_details)


def approx_distinct_buyers_by_month(spark, source_dir):
    return sales.approx_distinct_buyers_by_month(_src(spark, source_dir).order_headers)


def approx_order_total_quantiles(spark, source_dir):
    return sales.approx_order_total_quantiles(_src(spark, source_dir).order_headers)


def approx_top_products(spark, source_dir):
    return sales.approx_top_products(_src(spark, source_dir).order_details)


def stratified_order_sample(spark, source_dir):
    return sales.stratified_order_sample(_src(spark, source_dir).order_headers)


# --- persons and surveys ---------------------------------------------------------------

def latest_address(spark, source_dir):
    return W.latest_address(_src(spark, source_dir).entity_addresses)


def person_full_names(spark, source_dir):
    return W.person_full_names(_src(spark, source_dir).persons)


def shred_person_survey(spark, source_dir):
    return W.shred_survey(_src(spark, source_dir).persons, "BusinessEntityID", PERSON_SURVEY)


def shred_store_survey(spark, source_dir):
    return W.shred_survey(_src(spark, source_dir).stores, "BusinessEntityID", STORE_SURVEY)


def survey_quarantine(spark, source_dir):
    s = _src(spark, source_dir)
    return W.survey_quarantine(s.persons, s.stores)


def xml_to_json(spark, source_dir):
    return W.xml_to_json(_src(spark, source_dir).persons)


# --- warehouse -------------------------------------------------------------------------

def _day_partitioned(df: DataFrame) -> DataFrame:
    """Adds the stored day column and rebalances by it before the write: adaptive execution
    packs small days into one task and splits a large day over several, so files are neither
    tiny nor huge, with no extra sampling pass over the data."""
    return W.with_sale_day(df)


def _store_table(store: storage.TableStore, df: DataFrame, zone: str, name: str, partitioned: bool) -> DataFrame:
    if partitioned:
        return store.replace(_day_partitioned(df), zone, name, [W.DAY]).drop(W.DAY)
    return store.replace(df, zone, name)


def _person(s: Sources) -> DataFrame:
    return W.dim_person(s.persons, s.emails, s.phones, s.entity_addresses, s.addresses, W.Lookups(s.csv_drops))


def _quarantine_person_surveys(store: storage.TableStore, s: Sources) -> None:
    """Stores the persons whose survey can't be shredded, with the reason."""
    store.replace(W.survey_failures(s.persons, "BusinessEntityID", PERSON_SURVEY, "persons"),
                  "staging_zone", "quarantine_person_survey")


def dim_person(spark, source_dir):
    s = _src(spark, source_dir)
    store = storage.store_for(spark, source_dir)
    _quarantine_person_surveys(store, s)
    return _store_table(store, _person(s), "staging_zone", "DimPersona", False)


def dim_customer(spark, source_dir):
    s = _src(spark, source_dir)
    store = storage.store_for(spark, source_dir)
    return _store_table(store, W.dim_customer(s.buyers, _person(s)), "staging_zone", "DimCliente", False)


def dim_seller(spark, source_dir):
    s = _src(spark, source_dir)
    store = storage.store_for(spark, source_dir)
    seller = W.dim_seller(W.Lookups(s.csv_drops).SalesPerson, _person(s))
    return _store_table(store, seller, "staging_zone", "DimVendedor", False)


def dim_reseller(spark, source_dir):
    s = _src(spark, source_dir)
    store = storage.store_for(spark, source_dir)
    return _store_table(store, W.dim_reseller(s.stores, s.buyers), "staging_zone", "DimDistribuidor", False)


def dim_territory(spark, source_dir):
    s = _src(spark, source_dir)
    store = storage.store_for(spark, source_dir)
    return _store_table(store, W.dim_territory(W.Lookups(s.csv_drops).SalesTerritory), "staging_zone", "DimTerritorio", False)


def dim_product(spark, source_dir):
    s = _src(spark, source_dir)
    store = storage.store_for(spark, source_dir)
    return _store_table(store, W.dim_product(s.products, W.Lookups(s.csv_drops)), "staging_zone", "DimProducto", False)


def fact_sales(spark, source_dir):
    s = _src(spark, source_dir)
    store = storage.store_for(spark, source_dir)
    return _store_table(store, W.fact_sales(s.order_headers, s.order_details, s.buyers), "staging_zone", "FactVentas", True)


def fact_lines(spark, source_dir):
    s = _src(spark, source_dir)
    return W.fact_lines(W.fact_sales(s.order_headers, s.order_details, s.buyers))


def wide_sales(spark, source_dir):
    """The wide table built from the raw tables (not stored; see build_warehouse). The person
    dimension and the fact each feed two branches, so each is checkpointed once."""
    s = _src(spark, source_dir)
    lk = W.Lookups(s.csv_drops)
    person = storage.cut_lineage(_person(s))
    fact = storage.cut_lineage(W.fact_sales(s.order_headers, s.order_details, s.buyers))
    return W.wide_sales(fact,
                        W.dim_customer(s.buyers, person), W.dim_reseller(s.stores, s.buyers),
                        W.dim_territory(lk.SalesTerritory), W.dim_seller(lk.SalesPerson, person),
                        W.dim_product(s.products, lk))


def build_warehouse(spark, source_dir, store: storage.TableStore | None = None, resume: bool = False):
    """Builds and stores the six dimensions, the fact and the wide table, in dependency order.

    Each stored table is read back for the next step, so the person dimension is computed once
    and read twice. With ``resume``, tables that the build log marks as complete, and that no job has
    written since, are skipped; the others are rebuilt from scratch (a half-written folder is replaced),
    and so is every table after the first of these, as it may have been built from the old one.
    Returns one audit row per stored table.
    """
    from cantera.plans.build_log import BuildLog
    from cantera.sql_functions import register_functions

    s = _src(spark, source_dir)
    store = store or storage.store_for(spark, source_dir)
    store.ensure_zones()
    log = BuildLog(store, "warehouse")
    done = log.completed() if resume else set()
    if not resume:
        log.reset()
    lk = W.Lookups(s.csv_drops)
    stored: dict[str, DataFrame] = {}

    def step(zone, name, partitioned, build):
        nonlocal done
        if (name, store.version(zone, name)) in done:
            df = store.read(zone, name)
            if partitioned:
                df = df.withColumn(W.DAY, F.col(W.DAY).cast("date"))
            stored[name] = df.drop(W.DAY) if partitioned else df
            return
        done = set()
        stored[name] = _store_table(store, build(), zone, name, partitioned)
        log.mark(name, store.version(zone, name))

    if ("DimPersona", store.version("staging_zone", "DimPersona")) not in done:
        _quarantine_person_surveys(store, s)
    step("staging_zone", "DimPersona", False, lambda: _person(s))
    step("staging_zone", "DimCliente", False, lambda: W.dim_customer(s.buyers, stored["DimPersona"]))
    step("staging_zone", "DimVendedor", False, lambda: W.dim_seller(lk.SalesPerson, stored["DimPersona"]))
    step("staging_zone", "DimDistribuidor", False, lambda: W.dim_reseller(s.stores, s.buyers))
    step("staging_zone", "DimTerritorio", False, lambda: W.dim_territory(lk.SalesTerritory))
    step("staging_zone", "DimProducto", False, lambda: W.dim_product(s.products, lk))
    step("staging_zone", "FactVentas", True, lambda: W.fact_sales(s.order_headers, s.order_details, s.buyers))
    step("analytics_zone", "TablonVentas", True, lambda: W.wide_sales(
        stored["FactVentas"], stored["DimCliente"], stored["DimDistribuidor"], stored["DimTerritorio"],
        stored["DimVendedor"], stored["DimProducto"]))
    register_functions(spark, "staging_zone")
    audits = [W.audit(stored[name], name, key) for _, name, key, _ in W.TABLES]
    return reduce(DataFrame.unionByName, audits)


# --- stations --------------------------------------------------------------------------


def html_tables(spark, source_dir):
    return html_pages.html_tables(_src(spark, source_dir).station_pages)


def station_metadata(spark, source_dir):
    return ST.station_metadata(_src(spark, source_dir).station_pages)


def page_quarantine(spark, source_dir):
    return ST.page_quarantine(_src(spark, source_dir).station_pages)


def station_quality_by_month(spark, source_dir):
    return ST.station_quality_by_month(_src(spark, source_dir).station_pages)


def request_manifest(spark, source_dir):
    return ST.request_manifest(_src(spark, source_dir).csv_drops)


def missing_pages(spark, source_dir):
    s = _src(spark, source_dir)
    return ST.missing_pages(s.csv_drops, s.station_pages)


def _append_raw(spark, source_dir, df: DataFrame, table: str, quarantine: DataFrame | None, qname: str) -> DataFrame:
    """Appends ``df`` to a raw observation table under its declared schema (never de-duplicating)
    and its quarantined rows to ``qname``. Each run writes its own ``load_id`` partition once;
    the rows this run appended are read back from that partition."""
    import uuid

    from cantera.schemas import struct_type
    from cantera.sources.csv_drops import enforce_schema
    store = storage.store_for(spark, source_dir)
    load_id = uuid.uuid4().hex
    schema = struct_type(table)
    typed = enforce_schema(df, table, strict=True).drop("_violation")
    store.append(typed.withColumn("load_id", F.lit(load_id)), "raw_zone", table, ["load_id"])
    if quarantine is not None:
        store.append(quarantine.withColumn("load_id", F.lit(load_id)), "raw_zone", qname, ["load_id"])
    return store.read("raw_zone", table).where(F.col("load_id") == load_id).select(*schema.names)


def ingest_daily(spark, source_dir):
    s = _src(spark, source_dir)
    parsed = storage.cut_lineage(ST.parsed_pages(s.station_pages, "CP"))
    v = ST.daily_values(ST.data_rows(parsed, "CP"), BACKFILL_CODES)
    ok = v.where(F.col("_problem").isNull()).select(*ST.DAILY_COLUMNS)
    bad = ST.unusable_pages(parsed).union(v.where(F.col("_problem").isNotNull()).select("page_id", "row_idx", "_problem"))
    return _append_raw(spark, source_dir, ok, "estacion_convencional", bad, "estacion_convencional_quarantine")


def ingest_daily_codes_as_null(spark, source_dir):
    return ST.ingest_daily(_src(spark, source_dir).station_pages, CODES_AS_NULL)


def ingest_hourly(spark, source_dir):
    s = _src(spark, source_dir)
    parsed = storage.cut_lineage(ST.parsed_pages(s.station_pages, "EMA"))
    v = ST.hourly_values(ST.data_rows(parsed, "EMA"))
    ok = v.where(F.col("_problem").isNull()).select(*ST.HOURLY_COLUMNS)
    bad = ST.unusable_pages(parsed).union(v.where(F.col("_problem").isNotNull()).select("page_id", "row_idx", "_problem"))
    return _append_raw(spark, source_dir, ok, "estacion_automatica", bad, "estacion_automatica_quarantine")


def backfill_daily(spark, source_dir, store: storage.TableStore | None = None):
    """A new run of the daily backfill into the raw daily table."""
    s = _src(spark, source_dir)
    return INC.backfill_daily(store or storage.store_for(spark, source_dir), s.csv_drops, s.station_pages)


def daily_coverage(spark, source_dir):
    s = _src(spark, source_dir)
    return ST.daily_coverage(ST.backfill_daily(s.csv_drops, s.station_pages))


def _obs(spark, source_dir):
    return WX.observations(_src(spark, source_dir).station_pages)


def monthly_weather_stats(spark, source_dir):
    return WX.monthly_weather_stats(_obs(spark, source_dir))


def weather_extremes(spark, source_dir):
    return WX.weather_extremes(_obs(spark, source_dir))


def rolling_precip_30d(spark, source_dir):
    return WX.rolling_precip_30d(_obs(spark, source_dir))


def dry_spells(spark, source_dir):
    return WX.dry_spells(_obs(spark, source_dir))


def weather_gaps(spark, source_dir):
    return WX.weather_gaps(_obs(spark, source_dir))


def temperature_trend(spark, source_dir):
    return WX.temperature_trend(_obs(spark, source_dir))


def hourly_to_daily(spark, source_dir):
    hourly = WX.hourly_observations(_src(spark, source_dir).station_pages)
    return WX.hourly_to_daily(hourly).select("station_id", "date", "tmax", "tmin", "precip", "avg_wind", "hours")


def hourly_gaps(spark, source_dir):
    return WX.hourly_gaps(WX.hourly_observations(_src(spark, source_dir).station_pages))


def merge_daily_observations(spark, source_dir, store: storage.TableStore | None = None):
    """Upserts every 'CP' page's daily rows into the keyed target (newest fetch wins)."""
    from cantera.plans.merge import merge_daily
    s = _src(spark, source_dir)
    store = store or storage.store_for(spark, source_dir)
    return merge_daily(store, s.station_pages).select(*ST.DAILY_COLUMNS)


def export_station_csv(spark, source_dir, path: str | None = None):
    """Writes the backfilled rows as CSV, one folder per station and month, and counts them back."""
    from cantera.plans.exports import export_daily_csv
    store = storage.store_for(spark, source_dir)
    s = _src(spark, source_dir)
    return export_daily_csv(ST.backfill_daily(s.csv_drops, s.station_pages), path or f"{store.root}/exports/station_csv")


# --- raw zone, audits and remaining reports ---------------------------------------------


def load_raw_zone(spark, source_dir):
    s = _src(spark, source_dir)
    return _load_raw_zone(storage.store_for(spark, source_dir), s.csv_drops)


def required_violations(spark, source_dir, strict: bool = False):
    s = _src(spark, source_dir)
    return AU.required_violations({t: getattr(s, t) for t in EXPORT_TABLES}, strict=strict)


def raw_key_audit(spark, source_dir):
    s = _src(spark, source_dir)
    return AU.raw_key_audit({t: getattr(s, t) for t in AU.NATURAL_KEYS})


def orphan_keys(spark, source_dir):
    s = _src(spark, source_dir)
    names = ["order_details", "order_headers", "products", "buyers", "persons", "stores", "entity_addresses", "addresses"]
    return AU.orphan_keys({t: getattr(s, t) for t in names}, s.csv_drops)


def sales_by_territory_month(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.sales_by_territory_month(s.order_headers, s.order_details, W.Lookups(s.csv_drops).SalesTerritory)


def seller_performance(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.seller_performance(s.order_headers, s.order_details, W.Lookups(s.csv_drops).SalesPerson)


def category_revenue_rollup(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.category_revenue_rollup(s.order_headers, s.order_details, W.dim_product(s.products, W.Lookups(s.csv_drops)))


def demographic_revenue(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.demographic_revenue(s.order_headers, s.order_details, s.buyers, s.persons)


def current_order_headers(spark, source_dir, store: storage.TableStore | None = None):
    """Upserts the landed header deliveries into the table of each order's newest revision."""
    from cantera.plans.merge import upsert_current_headers
    store = store or storage.store_for(spark, source_dir)
    return upsert_current_headers(store, _src(spark, source_dir).order_headers)


# --- streams ---------------------------------------------------------------------------


def stream_daily_ingest(spark, source_dir, store: storage.TableStore | None = None):
    s = _src(spark, source_dir)
    store = store or storage.store_for(spark, source_dir)
    return SI.stream_daily_ingest(spark, SI.stream_glob(s.path("station_pages")), s.station_pages.schema, store)


def stream_hourly_ingest(spark, source_dir, store: storage.TableStore | None = None):
    s = _src(spark, source_dir)
    store = store or storage.store_for(spark, source_dir)
    return SI.stream_hourly_ingest(spark, SI.stream_glob(s.path("station_pages")), s.station_pages.schema, store)


def stream_order_revisions(spark, source_dir, store: storage.TableStore | None = None):
    s = _src(spark, source_dir)
    store = store or storage.store_for(spark, source_dir)
    return SI.stream_order_revisions(spark, SI.stream_glob(s.path("order_headers")), s.order_headers.schema,
                                     SI.stream_glob(s.path("order_details")), s.order_details.schema, store)


# --- resumable and incremental jobs ---------------------------------------------------


def resume_backfill(spark, source_dir, store: storage.TableStore | None = None):
    s = _src(spark, source_dir)
    return INC.backfill_daily(store or storage.store_for(spark, source_dir), s.csv_drops, s.station_pages, resume=True)


def resume_warehouse_build(spark, source_dir, store: storage.TableStore | None = None):
    return build_warehouse(spark, source_dir, store=store, resume=True)


def incremental_fact_refresh(spark, source_dir, store: storage.TableStore | None = None):
    s = _src(spark, source_dir)
    return INC.refresh_fact(store or storage.store_for(spark, source_dir), s.order_headers, s.order_details, s.buyers)


# --- customers, revisions and staff -----------------------------------------------------


def customer_rfm(spark, source_dir):
    s = _src(spark, source_dir)
    return CU.customer_rfm(s.order_headers, s.order_details)


def sales_by_province_at_sale(spark, source_dir):
    s = _src(spark, source_dir)
    lk = W.Lookups(s.csv_drops)
    return CU.sales_by_province_at_sale(s.order_headers, s.order_details, s.buyers, s.entity_addresses, s.addresses,
                                        lk.StateProvince, lk.CountryRegion)


def product_recommendations(spark, source_dir):
    s = _src(spark, source_dir)
    return CU.product_recommendations(s.order_headers, s.order_details, s.products)


def order_history(spark, source_dir):
    return HI.order_history(_src(spark, source_dir).order_headers)


def employee_hierarchy(spark, source_dir):
    return HI.employee_hierarchy(_src(spark, source_dir).employees)


def dim_station(spark, source_dir):
    """Stores the station dimension in the staging zone."""
    stations = ST.dim_station(_src(spark, source_dir).station_pages)
    return storage.store_for(spark, source_dir).replace(stations, "staging_zone", "DimEstacion")


def sales_forecast(spark, source_dir, store: storage.TableStore | None = None):
    """Each territory's expected revenue per day for the four weeks after the last order. The error of forecasting the
    last four known weeks, and that of repeating the four before them, are stored beside the forecast."""
    s = _src(spark, source_dir)
    store = store or storage.store_for(spark, source_dir)
    daily = storage.cut_lineage(FO.daily_revenue(s.order_headers, s.order_details))
    store.replace(FO.forecast_errors(daily), "analytics_zone", "sales_forecast_error")
    return store.replace(FO.sales_forecast(daily), "analytics_zone", "sales_forecast")


def purchase_chance(spark, source_dir, store: storage.TableStore | None = None):
    """Each customer's chance of an order in the next 90 days. The error over the last 90 known days, and that of one
    equal chance for all, are stored beside the chances."""
    s = _src(spark, source_dir)
    store = store or storage.store_for(spark, source_dir)
    days = storage.cut_lineage(FO.order_days(s.order_headers))
    store.replace(FO.chance_errors(days), "analytics_zone", "purchase_chance_error")
    return store.replace(FO.purchase_chance(days), "analytics_zone", "purchase_chance")


def product_margins(spark, source_dir):
    s = _src(spark, source_dir)
    return sales.product_margins(s.order_headers, s.order_details, s.products)


def wide_weather(spark, source_dir, store: storage.TableStore | None = None):
    """Stores the weather of all stations per day, by month, in the analytics zone; days without a readable date go
    to a quarantine table beside it. All pages are parsed once."""
    store = store or storage.store_for(spark, source_dir)
    parsed = storage.cut_lineage(ST.parsed_pages(_src(spark, source_dir).station_pages))
    daily = storage.cut_lineage(WX.all_daily_weather(parsed))
    store.replace(daily.where(F.col("date").isNull()).drop("date"), "analytics_zone", "quarantine_weather_days")
    by_month = WX.wide_weather(daily, ST.stations_of(parsed)).withColumn("month", F.date_format("date", "yyyy-MM"))
    return store.replace(by_month.hint("rebalance", "month"), "analytics_zone", "ClimaDiario", ["month"]).drop("month")


def observation_corrections(spark, source_dir):
    return WX.observation_corrections(_src(spark, source_dir).station_pages)


# --- people ----------------------------------------------------------------------------


def person_match_components(spark, source_dir):
    s = _src(spark, source_dir)
    return PE.person_match_components(s.persons, s.emails, s.phones)


def customer_segments(spark, source_dir):
    s = _src(spark, source_dir)
    return PE.customer_segments(s.persons, s.buyers, s.order_headers, s.order_details)
