"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``basket_catalog``, ``price_readings``, ``product_pages``,
``loaded_history``, ``wide_history``, ``report_periods``, ``outbox_sent``)
and returns a DataFrame.  Values a report fixes (product lists, run dates,
the year of week numbers) are the module constants below; the operators
underneath take them as arguments, so other values need no change here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from gondola import schemas
from gondola.functions import money
from gondola.operators import basket, categories, cost, daily, extract, gaps, movers, reconciliation, spells
from gondola.plans import catalog, chained, jobs, periods, quarantine, reports
from gondola.session import checkpoint_root, fresh_dir, written
from gondola.sources import csv_io, tables
from gondola.sources.store import ParquetStore
from gondola.streaming import loads

# The three tracked products shown on the dashboard and in the wide export.
TRACKED_PRODUCTS = [
    "leche_entera_sachet_campo_azul_1_l_art_0000001",
    "pan_lactal_blanco_los_tilos_550_g_art_0000002",
    "yerba_mate_suave_sierra_clara_1_kg_art_0000003",
]
SLICE_PRODUCTS = [TRACKED_PRODUCTS[0], TRACKED_PRODUCTS[2]]
SLICE_FIRST, SLICE_LAST = dt.date(2024, 6, 1), dt.date(2024, 8, 31)
REPORT_FIRST, REPORT_LAST = dt.date(2023, 11, 1), dt.date(2025, 1, 31)
RUN_DATE = dt.date(2025, 1, 24)
SNAPSHOT_RUN_DATE = dt.date(2025, 1, 25)
WEEK_YEAR = 2024
MOVERS_K = 4


def _history(spark: SparkSession, folder: str, dates: Column | None = None) -> DataFrame:
    """The status-coded daily history, aggregated from the feed once and written to Parquet.

    Comparisons and reports use the history in several branches; the files
    (in the session's checkpoint folder) keep each branch from scanning and
    aggregating the whole feed again, and it reads only the columns it needs.
    With a condition on price_date, readings of other dates are left out before the aggregate.
    """
    readings = tables.readings(spark, folder)
    return written(daily.history_rows(readings if dates is None else readings.where(dates)), "daily-history")


def _compared(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The daily history of the periods' start and end dates only, and the periods."""
    checkpoint_root(spark)
    periods_ = tables.report_periods(spark, folder)
    dates = basket.endpoints(periods_).select("price_date").distinct()
    readings = tables.readings(spark, folder).join(dates, "price_date", "left_semi")
    return daily.history_rows(readings).checkpoint(), periods_


# --- daily prices -----------------------------------------------------------

def daily_history(spark: SparkSession, folder: str) -> DataFrame:
    return daily.history_rows(tables.readings(spark, folder))


def priced_rows(spark: SparkSession, folder: str) -> DataFrame:
    return daily.priced_rows(tables.readings(spark, folder))


def first_price_per_product(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return daily.first_price_per_product(tables.readings(spark, folder))


def unavailable_products(spark: SparkSession, folder: str) -> DataFrame:
    return daily.unavailable_products(tables.readings(spark, folder))


def missing_value_gate(spark: SparkSession, folder: str) -> DataFrame:
    return daily.missing_value_gate(tables.readings(spark, folder))


def product_period_slice(spark: SparkSession, folder: str) -> DataFrame:
    return daily.product_period_slice(tables.readings(spark, folder), SLICE_PRODUCTS, SLICE_FIRST, SLICE_LAST)


def run_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    return daily.run_date_rows(tables.readings(spark, folder), RUN_DATE)


def history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return daily.history_dedup(tables.readings(spark, folder))


def pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    return daily.pivot_wide(tables.readings(spark, folder), TRACKED_PRODUCTS)


def history_sorted(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return daily.history_sorted(daily.long_prices(tables.readings(spark, folder)))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the runs of reading dates without a price."""
    return gaps.history_gaps(_history(spark, folder))


def price_spells(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each product kept one price."""
    return spells.price_spells(daily.daily_raw_prices(tables.readings(spark, folder)))


def basket_cost_daily(spark: SparkSession, folder: str) -> DataFrame:
    """What the basket costs each day, with last known prices for products not priced that day."""
    return cost.basket_cost_daily(_history(spark, folder), extract.portions(tables.catalog_scan(spark, folder)))


def history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and products on which the readings and the remote history disagree."""
    return reconciliation.reconcile(_incoming(spark, folder), reconciliation.first_loaded(tables.loaded_history(spark, folder)))


# --- two-date comparison ------------------------------------------------------

def prices_on_dates(spark: SparkSession, folder: str) -> DataFrame:
    return basket.prices_on_dates(*_compared(spark, folder))


def period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return basket.period_coverage(*_compared(spark, folder))


def matched_basket(spark: SparkSession, folder: str) -> DataFrame:
    return basket.matched_basket(*_compared(spark, folder))


def product_change(spark: SparkSession, folder: str) -> DataFrame:
    out = basket.product_change(basket.matched_basket(*_compared(spark, folder)))
    return out.select("period_id", "product", "start_price", "end_price", "change_pct")


def basket_totals(spark: SparkSession, folder: str) -> DataFrame:
    return basket.basket_totals(*_compared(spark, folder))


def basket_change(spark: SparkSession, folder: str) -> DataFrame:
    out = basket.basket_change(*_compared(spark, folder))
    return out.select("period_id", "start_date", "end_date", "matched_products", "change_pct", "midpoint", "status")


def basket_midpoint(spark: SparkSession, folder: str) -> DataFrame:
    out = basket.basket_totals(*_compared(spark, folder))
    mid = money.midpoint(F.col("start_total"), F.col("end_total"))
    return out.select("period_id", F.when(F.col("matched_products") > 0, mid).alias("midpoint"))


def weighted_basket_change(spark: SparkSession, folder: str) -> DataFrame:
    portions = extract.portions(tables.catalog_scan(spark, folder))
    out = basket.weighted_basket_change(*_compared(spark, folder), portions)
    return out.select("period_id", "matched_products", "start_total", "end_total", "change_pct", "midpoint", "status")


def basket_change_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Basket change of every report period by shelf category."""
    revision = tables.read_table(spark, folder, "catalog_revision")
    return categories.basket_change_by_category(*_compared(spark, folder), categories.product_categories(revision))


def _period_movers(spark: SparkSession, folder: str, k: int = MOVERS_K) -> DataFrame:
    history, p = _compared(spark, folder)
    ok = basket.basket_change(history, p).where(F.col("status") == "ok")
    changes = basket.product_change(basket.matched_basket(history, p))
    return movers.top_movers(changes, ok, ["period_id"], k), ok


def top_risers(spark: SparkSession, folder: str) -> DataFrame:
    m, _ = _period_movers(spark, folder)
    return m.where(F.col("side") == "risers").select("period_id", "pos", "product", "change_pct")


def top_fallers(spark: SparkSession, folder: str) -> DataFrame:
    m, _ = _period_movers(spark, folder)
    return m.where(F.col("side") == "fallers").select("period_id", "pos", "product", "change_pct")


def nonzero_movers(spark: SparkSession, folder: str) -> DataFrame:
    m, _ = _period_movers(spark, folder)
    return movers.nonzero_movers(m).select("period_id", "side", "pos", "product", "display_name", "change_pct")


def movers_text(spark: SparkSession, folder: str) -> DataFrame:
    m, ok = _period_movers(spark, folder)
    return movers.movers_text(movers.nonzero_movers(m), ok, ["period_id"])


# --- period families ----------------------------------------------------------

def month_to_date_change(spark: SparkSession, folder: str) -> DataFrame:
    out = periods.month_to_date_change(_history(spark, folder))
    return out.select("report_date", "start_date", "matched_products", "change_pct", "midpoint", "status")


def basket_change_chained(spark: SparkSession, folder: str) -> DataFrame:
    """The chained basket index on every reading date."""
    return chained.basket_change_chained(_history(spark, folder))


def month_close_change(spark: SparkSession, folder: str) -> DataFrame:
    out = periods.month_close_change(_history(spark, folder, periods.is_month_end_point()), _dates(spark, folder))
    return out.select("month_start", "month_end", "matched_products", "change_pct", "midpoint", "status")


def weekly_change(spark: SparkSession, folder: str) -> DataFrame:
    out = periods.weekly_change(_history(spark, folder, periods.is_week_end_point()), _dates(spark, folder))
    return out.select("week_start", "week_end", "iso_week", "matched_products", "change_pct", "midpoint", "status")


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    out = periods.week_over_week(_history(spark, folder, periods.is_week_end_point()), _dates(spark, folder))
    return out.drop("week_change_pct")


def week_pair_compare(spark: SparkSession, folder: str) -> DataFrame:
    return periods.week_pair_compare(_history(spark, folder, periods.is_week_end_point()), WEEK_YEAR)


def month_to_date_movers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_to_date_movers(_history(spark, folder))


# --- calendar -----------------------------------------------------------------

def _dates(spark: SparkSession, folder: str) -> DataFrame:
    return daily.reading_dates(tables.readings(spark, folder))


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    from gondola.functions import calendar as cal

    d = F.col("price_date")
    return _dates(spark, folder).select(
        d,
        F.date_format(d, "yyyy-MM-dd").alias("date_text"),
        F.dayofmonth(d).alias("day_of_month"),
        cal.month_start(d).alias("month_start"),
        cal.month_end(d).alias("month_end"),
        cal.next_month_start(d).alias("next_month_start"),
        (d == cal.month_start(d)).alias("is_first_day"),
        (d == cal.month_end(d)).alias("is_last_day"),
    )


def week_calendar(spark: SparkSession, folder: str) -> DataFrame:
    from gondola.functions import calendar as cal

    d = F.col("price_date")
    monday = cal.week_monday(d)
    return _dates(spark, folder).select(
        d,
        cal.iso_week(d).alias("iso_week"),
        cal.iso_week(F.date_sub(d, 7)).alias("previous_week"),
        monday.alias("week_monday"),
        F.date_sub(monday, 7).alias("last_monday"),
        F.date_sub(monday, 1).alias("last_sunday"),
        cal.is_monday(d).alias("is_monday"),
    )


def month_name(spark: SparkSession, folder: str) -> DataFrame:
    from gondola.functions import calendar as cal

    return _dates(spark, folder).select("price_date", cal.month_name_es("price_date").alias("month_name"))


# --- reports ------------------------------------------------------------------

def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_report(_history(spark, folder), REPORT_FIRST, REPORT_LAST)


def weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_report(_history(spark, folder, periods.is_week_end_point()), _dates(spark, folder))


def publication_plan(spark: SparkSession, folder: str) -> DataFrame:
    return reports.publication_plan(_history(spark, folder), REPORT_FIRST, REPORT_LAST)


# --- pages and catalogue --------------------------------------------------------

def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    return tables.catalog_scan(spark, folder)


def product_key(spark: SparkSession, folder: str) -> DataFrame:
    return extract.product_keys(tables.catalog_scan(spark, folder))


def catalog_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return extract.catalog_duplicate_keys(tables.catalog_scan(spark, folder))


def catalog_url_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the current catalogue and of its revision that share their page address with another product."""
    columns = ["line_id", "product_name", "url"]
    current = tables.catalog_scan(spark, folder).withColumnRenamed("catalog_row", "line_id").select(F.lit("current").alias("catalog"), *columns)
    revision = tables.read_table(spark, folder, "catalog_revision").select(F.lit("revision").alias("catalog"), *columns)
    return extract.url_conflicts(current.unionByName(revision))


def catalog_release(spark: SparkSession, folder: str) -> DataFrame:
    """What the catalogue revision does to each product; writes the next catalogue and the lines held back."""
    revision = tables.read_table(spark, folder, "catalog_revision")
    return catalog.release_catalog(tables.catalog_scan(spark, folder), revision, fresh_dir(spark, "catalog-release"))


def portion_price(spark: SparkSession, folder: str) -> DataFrame:
    priced = daily.priced_rows(tables.readings(spark, folder))
    return extract.portion_price(priced, extract.portions(tables.catalog_scan(spark, folder)))


def page_attach(spark: SparkSession, folder: str) -> DataFrame:
    return extract.page_attach(tables.catalog_scan(spark, folder), tables.product_pages(spark, folder))


def availability_flag(spark: SparkSession, folder: str) -> DataFrame:
    return extract.availability_flag(tables.product_pages(spark, folder))


def price_per_kilo(spark: SparkSession, folder: str) -> DataFrame:
    return extract.price_per_kilo(tables.product_pages(spark, folder))


def price_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    return extract.price_per_unit(tables.product_pages(spark, folder))


def price_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    return extract.price_text_parse(tables.product_pages(spark, folder))


def daily_observations(spark: SparkSession, folder: str) -> DataFrame:
    return extract.daily_observations(tables.catalog_scan(spark, folder), tables.product_pages(spark, folder))


def extraction_failures(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extraction_failures(daily_observations(spark, folder))


# --- loads, stores and exports ----------------------------------------------------
# Jobs that write take a fresh folder under the session's checkpoint folder, so
# each call starts from the given tables and returns the rows it wrote.

def _loaded_long(spark: SparkSession, folder: str) -> DataFrame:
    return tables.loaded_history(spark, folder).select("price_date", "product", "price")


def _incoming(spark: SparkSession, folder: str) -> DataFrame:
    return daily.long_prices(tables.readings(spark, folder))


def history_build(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_history(tables.readings(spark, folder), fresh_dir(spark, "history"))


def new_dates(spark: SparkSession, folder: str) -> DataFrame:
    stored = tables.loaded_history(spark, folder).select("price_date").distinct()
    return _incoming(spark, folder).join(F.broadcast(stored), "price_date", "left_anti")  # a row for each calendar date at most


def new_date_products(spark: SparkSession, folder: str) -> DataFrame:
    stored = tables.loaded_history(spark, folder).select("price_date", "product")
    return _incoming(spark, folder).join(stored, ["price_date", "product"], "left_anti")


def history_merge(spark: SparkSession, folder: str) -> DataFrame:
    stored = tables.loaded_history(spark, folder).withColumn("origin", F.lit("stored"))
    incoming = new_dates(spark, folder).withColumn("origin", F.lit("incoming"))
    merged = stored.unionByName(incoming, allowMissingColumns=True)
    return merged.select("origin", "load_id", "price_date", "product", "price")


def daily_append(spark: SparkSession, folder: str) -> DataFrame:
    store = ParquetStore(fresh_dir(spark, "history"), schemas.LONG_PRICE)
    return jobs.daily_append(_incoming(spark, folder), store, _loaded_long(spark, folder))


def long_jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    store = ParquetStore(fresh_dir(spark, "long-table"), schemas.LONG_PRICE)
    return jobs.long_table_append(_incoming(spark, folder), RUN_DATE, store, _loaded_long(spark, folder))


def history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.history_snapshot(tables.loaded_history(spark, folder), fresh_dir(spark, "snapshots"),
                                 SNAPSHOT_RUN_DATE)


def history_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    out = csv_io.status_coded(tables.loaded_history(spark, folder))
    return out.select("load_id", "price_date", "product", "price", "status")


def history_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.history_csv_export(tables.loaded_history(spark, folder), fresh_dir(spark, "long-csv"))


def history_exports(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "exports")
    return jobs.history_exports(tables.readings(spark, folder), f"{work}/long", f"{work}/wide", TRACKED_PRODUCTS)


def unpivot_long(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.unpivot_long(tables.wide_history(spark, folder))


def wide_history_migration(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.wide_history_migration(tables.wide_history(spark, folder), fresh_dir(spark, "migrated"))


def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "ingest")
    store = ParquetStore(f"{work}/history", schemas.OBSERVATION)
    initial = csv_io.status_coded(tables.loaded_history(spark, folder)).select(*schemas.OBSERVATION.fieldNames())
    return jobs.daily_ingest(tables.catalog_scan(spark, folder), tables.product_pages(spark, folder), store,
                             work, initial)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the stored history by the run dates that it lacks and report each of them."""
    work = fresh_dir(spark, "run")
    store = ParquetStore(f"{work}/history", schemas.OBSERVATION)
    initial = csv_io.status_coded(reconciliation.first_loaded(tables.loaded_history(spark, folder)))
    return jobs.daily_run(tables.catalog_scan(spark, folder), tables.product_pages(spark, folder), store, work, initial, MOVERS_K)


def price_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted prices held back because they are far from the product's usual one; all others go to the history."""
    work = fresh_dir(spark, "checked-load")
    held = StructType([*schemas.OBSERVATION.fields[:3], StructField("usual_price", DecimalType(18, 2))])
    checkpoint_root(spark)
    return quarantine.load_checked(daily_observations(spark, folder).checkpoint(), ParquetStore(f"{work}/history", schemas.OBSERVATION),
                                   ParquetStore(f"{work}/quarantine", held))


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "incremental")
    store = ParquetStore(f"{work}/history", schemas.LONG_PRICE)
    return loads.incremental_load(spark, tables.table_path(folder, "price_readings"), store,
                                  f"{work}/checkpoint", _loaded_long(spark, folder))


def page_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "page-stream")
    store = ParquetStore(f"{work}/observations", schemas.OBSERVATION)
    return loads.page_stream_ingest(spark, tables.table_path(folder, "product_pages"),
                                    tables.catalog_scan(spark, folder), store, f"{work}/checkpoint")


def _outbox(spark: SparkSession, folder: str) -> tuple[ParquetStore, DataFrame]:
    store = ParquetStore(fresh_dir(spark, "outbox"), jobs.OUTBOX_STORE, ("report_date",), ("report_date", "channel"))
    sent = tables.outbox_sent(spark, folder).select(*jobs.OUTBOX_STORE.fieldNames())
    return store, sent


def report_publication(spark: SparkSession, folder: str) -> DataFrame:
    store, sent = _outbox(spark, folder)
    return jobs.report_publication(_history(spark, folder), store, REPORT_FIRST, REPORT_LAST, sent)


def outbox_once_per_day(spark: SparkSession, folder: str) -> DataFrame:
    store, sent = _outbox(spark, folder)
    return jobs.outbox_once_per_day(_history(spark, folder), store, REPORT_FIRST, REPORT_LAST, sent)
