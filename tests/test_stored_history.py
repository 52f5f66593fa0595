"""Jobs that work on the stored history: the daily run, checked loads, comparisons and publication; hand-worked cases."""

import datetime as dt
from decimal import Decimal

import pytest

from gondola import schemas
from gondola.operators import daily, reconciliation
from gondola.plans import catalog, jobs, quarantine, reports
from gondola.sources.store import ParquetStore

from .builders import day, readings

D = [None, *(day(f"2025-01-{n:02d}") for n in range(1, 32))]
# Invented product pages in the shop's layout.
PAGE = '<div id="productInfoContainer"><span class="atg_store_newPrice">{}</span></div>'


def _pages(spark, rows):
    """rows: (price_date, url, price text or None for a page without container)."""
    at = dt.datetime(2025, 1, 1, 12)
    return spark.createDataFrame([(i, d, url, at, PAGE.format(text) if text else "<p>gone</p>") for i, (d, url, text) in enumerate(rows)], schemas.PAGES)


def _catalog(spark, names):
    return spark.createDataFrame([(i, n, "-", f"u/{n}", "unidad", None) for i, n in enumerate(names)], schemas.CATALOG)


def _stored(spark, rows):
    return spark.createDataFrame([(d, p, None if x is None else Decimal(x), "ok" if x else "zero") for d, p, x in rows], schemas.OBSERVATION)


def test_daily_run_reports_new_dates_once(spark, tmp_path):
    names = list("abcdef")
    stored = _stored(spark, [(D[1], p, "10.00") for p in names] + [(D[2], p, "99.00") for p in names])
    prices = dict(zip(names, ["$11,00", "$9,00", "$10,00", "$20,00", "$5,00", "sin precio"]))
    pages = _pages(spark, [(d, f"u/{p}", text) for d in (D[2], D[3]) for p, text in prices.items()])
    store, work = ParquetStore(str(tmp_path / "history"), schemas.OBSERVATION), str(tmp_path / "work")
    got = jobs.daily_run(_catalog(spark, names), pages, store, work, stored, k=2)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(price_date" in plan or "PartitionFilters: [price_date" in plan
    # 55 after 50 for the five products priced on both days.
    assert [tuple(r) for r in got.collect()] == [(D[3], D[1], "ok", 5, 10.0, 52.5, ["d", "a"], ["b", "e"], ["f"])]
    snapshot, gate = (sorted(map(str, spark.read.parquet(f"{work}/{x}").collect())) for x in ("snapshot", "gate"))
    assert len(snapshot) == 12 and len(gate) == 1
    again = jobs.daily_run(_catalog(spark, names), pages, store, work, stored, k=2)
    assert again.columns == got.columns and again.count() == 0
    assert snapshot == sorted(map(str, spark.read.parquet(f"{work}/snapshot").collect()))
    assert gate == sorted(map(str, spark.read.parquet(f"{work}/gate").collect()))


def test_daily_run_without_a_first(spark, tmp_path):
    store = ParquetStore(str(tmp_path / "history"), schemas.OBSERVATION)
    got = jobs.daily_run(_catalog(spark, ["a"]), _pages(spark, [(D[5], "u/a", None)]), store, str(tmp_path / "work"))
    assert [tuple(r) for r in got.collect()] == [(D[5], D[1], "no_data", 0, None, None, [], [], [])]


def test_comparison_of_histories(spark):
    kind = "price_date date, product string, price double"
    local = spark.createDataFrame([(D[1], "a", 1.0), (D[1], "b", 2.0), (D[1], "c", None), (D[1], "d", 0.0), (D[2], "a", 5.0), (D[3], "e", float("nan"))], kind)
    loaded = [(1, D[1], "a", 1.0), (9, D[1], "a", 7.0), (2, D[1], "b", 3.0), (3, D[1], "c", float("nan")), (4, D[1], "d", None), (5, D[2], "z", None), (6, D[3], "e", None)]
    remote = reconciliation.first_loaded(spark.createDataFrame(loaded, schemas.LOADED_HISTORY))
    assert sorted(tuple(r) for r in reconciliation.reconcile(local, remote).collect()) == [
        (D[1], "b", "differs", 2.0, 3.0), (D[1], "d", "differs", 0.0, None), (D[2], "a", "not_loaded", 5.0, None), (D[2], "z", "not_read", None, None)]
    assert reconciliation.reconcile(local, local).count() == 0


def test_suspect_prices_are_held_back_once(spark, tmp_path):
    rows = [*((D[n], "a", x) for n, x in enumerate(["10.00", "10.00", "100.00", "99.99", "1.00"], 1)), (D[1], "b", "5000.00"), (D[2], "c", None),
            *((D[n], "even", x) for n, x in enumerate(["2.00", "20.00"], 1))]
    observations = _stored(spark, rows)
    held = spark.createDataFrame([], "price_date date, product string, price decimal(18,2), usual_price decimal(18,2)").schema
    stores = ParquetStore(str(tmp_path / "history"), schemas.OBSERVATION), ParquetStore(str(tmp_path / "held"), held)
    got = quarantine.load_checked(observations, *stores)
    assert sorted((r.price_date, r.product, str(r.price), str(r.usual_price)) for r in got.collect()) == [
        (D[2], "even", "20.00", "2.00"), (D[3], "a", "100.00", "10.00"), (D[5], "a", "1.00", "10.00")]
    assert quarantine.load_checked(observations, *stores).count() == 0
    assert [s.read(spark).count() for s in stores] == [len(rows) - 3, 3]


def test_catalogue_release(spark, tmp_path):
    current = spark.createDataFrame([(1, "Pan", "-", "u1", "kilo", None), (2, "Sal", "-", "u2", "unidad", None), (3, "Te", "-", "u3", "unidad", None),
                                     (4, "Mate", "-", "u4", "unidad", None)], schemas.CATALOG)
    revision = spark.createDataFrame([(1, "PAN", "u1", "A"), (2, "Sal", "new", "B"), (3, "Te", "u1", None), (4, "Leche", "u9", "C"), (5, "Queso", None, "C"),
                                      (6, "Ajo", "u4", "D")], "line_id long, product_name string, url string, category string")
    got = catalog.release_catalog(current, revision, str(tmp_path))
    # Tea points to the bread's page, garlic to that of mate, and cheese to none.
    assert sorted((r.product, r.action, r.url) for r in got.collect()) == [
        ("ajo", "held", None), ("leche", "added", "u9"), ("mate", "removed", "u4"), ("pan", "kept", "u1"), ("queso", "held", None), ("sal", "moved", "new"),
        ("te", "held", "u3")]
    assert sorted(r.product for r in spark.read.parquet(f"{tmp_path}/catalog").collect()) == ["leche", "pan", "sal", "te"]
    assert sorted(r.line_id for r in spark.read.parquet(f"{tmp_path}/held").collect()) == [3, 5, 6]


@pytest.fixture(scope="module")
def history(spark):
    rows = [(day("2024-12-23") + dt.timedelta(n), p, 10 + n % 7 + k) for n in range(30) for k, p in enumerate("ab")]
    return daily.history_rows(readings(spark, rows)).checkpoint()


def test_only_unserved_dates_are_composed(spark, history, tmp_path):
    first, last = D[1], D[20]
    whole = {tuple(r) for r in reports.publication_plan(history, first, last).collect()}
    queued = [(c, D[n]) for n in range(1, 21) for c in ("feed", "chat") if (n, c) not in ((6, "feed"), (13, "feed"), (13, "chat"))]
    due = reports.unserved_dates(spark.createDataFrame(queued, "channel string, report_date date"), first, last)
    assert sorted(r.report_date for r in due.collect()) == [D[6], D[13]]  # two Mondays
    composed = {tuple(r) for r in reports.publication_plan(history, first, last, due).collect()}
    assert composed == {r for r in whole if r[1] in (D[6], D[13])} and len(composed) == 18
    outbox = ParquetStore(str(tmp_path / "outbox"), jobs.OUTBOX_STORE, ("report_date",), ("report_date", "channel"))
    sent = spark.createDataFrame([(c, d, 1, "greeting", "x", dt.datetime(2025, 1, 1)) for c, d in queued], jobs.OUTBOX_STORE)
    added = {(r.channel, r.report_date) for r in jobs.report_publication(history, outbox, first, last, sent).collect()}
    assert added == {("feed", D[6]), ("feed", D[13]), ("chat", D[13])}
    assert jobs.outbox_once_per_day(history, outbox, first, last).count() == 0
