"""Loads that are safe to rerun, exports that read back, snapshots and streaming loads."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from gondola import schemas
from gondola.operators import daily
from gondola.plans import jobs
from gondola.sources.store import ParquetStore
from gondola.sources.versions import add_version, latest_version
from gondola.streaming import loads

from .builders import day, readings

J1, J2 = day("2024-01-01"), day("2024-01-02")


def _long(spark, rows):
    return spark.createDataFrame(rows, schemas.LONG_PRICE)


def _store(spark, tmp_path, stored):
    store = ParquetStore(str(tmp_path / f"store-{uuid.uuid4().hex}"), schemas.LONG_PRICE)
    store.create(spark, _long(spark, stored))
    return store


def _keys(df):
    return sorted((r.price_date, r.product, r.price) for r in df.collect())


INCOMING = [(J1, "a", 9.0), (J1, "b", 5.0), (J2, "a", 2.0)]


def test_load_by_date_and_by_pair(spark, tmp_path):
    store = _store(spark, tmp_path, [(J1, "a", 1.0)])
    assert _keys(jobs.daily_append(_long(spark, INCOMING), store)) == [(J2, "a", 2.0)]
    assert _keys(jobs.daily_append(_long(spark, INCOMING), store)) == []
    store = _store(spark, tmp_path, [(J1, "a", 1.0)])
    assert _keys(jobs.pair_append(_long(spark, INCOMING), store)) == [(J1, "b", 5.0), (J2, "a", 2.0)]
    assert _keys(jobs.pair_append(_long(spark, INCOMING), store)) == []
    assert len(store.read(spark).collect()) == 3


def test_run_date_then_pairs(spark, tmp_path):
    store = _store(spark, tmp_path, [(J1, "a", 1.0)])
    added = jobs.long_table_append(_long(spark, INCOMING), J2, store)
    assert _keys(added) == [(J2, "a", 2.0)]
    assert _keys(jobs.long_table_append(_long(spark, INCOMING), J2, store)) == []


def test_build_history_is_repeatable(spark, tmp_path):
    rows = [(J1, "a", 1), (J1, "a", 2), (J2, "A", 0), (J2, "b", None)]
    path = str(tmp_path / "history")
    first = sorted(jobs.build_history(readings(spark, rows), path).collect())
    second = sorted(jobs.build_history(readings(spark, rows), path).collect())
    assert first == second and len(first) == 3
    assert {(r.product, r.status) for r in first} == {("a", "ok"), ("a", "zero"), ("b", "missing")}


def test_snapshot_replaces_its_date(spark, tmp_path):
    hist = spark.createDataFrame([(1, J1, "a", 1.0), (2, J1, "b", None)], schemas.LOADED_HISTORY)
    root = str(tmp_path / "snaps")
    jobs.history_snapshot(hist, root, dt.date(2024, 1, 3))
    jobs.history_snapshot(hist, root, dt.date(2024, 1, 4))
    again = jobs.history_snapshot(hist.where("product = 'a'"), root, dt.date(2024, 1, 3))
    assert [tuple(r) for r in again.collect()] == [(dt.date(2024, 1, 2), 1, J1, "a", 1.0)]
    assert [jobs.read_snapshot(spark, root, d, hist.schema).count() for d in (dt.date(2024, 1, 2), dt.date(2024, 1, 3))] == [1, 2]


def test_a_write_that_is_cut_off_leaves_the_last_version(spark, tmp_path):
    path = str(tmp_path / "numbers")

    def cut_off(folder):
        spark.range(9).write.parquet(folder)
        raise OSError("the disk is full")

    for rows in (5, 3):
        add_version(spark, path, spark.range(rows).write.parquet)
    with pytest.raises(OSError):
        add_version(spark, path, cut_off)
    assert spark.read.parquet(latest_version(spark, path)).count() == 3
    assert spark.read.parquet(path).count() == 17  # nothing was removed


def test_csv_export_round_trip(spark, tmp_path):
    hist = spark.createDataFrame([(1, J1, "a", 0.0), (2, J1, "b", None), (3, J2, "c", 1234567.891)],
                                 schemas.LOADED_HISTORY)
    path = str(tmp_path / "long.csv")
    jobs.history_csv_export(hist, path)
    back = jobs.history_csv_export(hist, path)
    assert sorted(back.collect()) == sorted(hist.collect())


def test_wide_round_trip(spark, tmp_path):
    rows = [(J1, "x", 1.0), (J1, "y", 0.0), (J2, "x", None), (J2, "y", 3.5)]
    r = readings(spark, rows)
    work = str(tmp_path / "exports")
    back = jobs.history_exports(r, f"{work}/long", f"{work}/wide", ["x", "y", "z"])
    assert _keys(back) == _keys(daily.long_prices(r))
    wide = jobs.read_wide_export(spark, f"{work}/wide", ["x", "y", "z"]).orderBy("price_date").collect()
    assert [tuple(w) for w in wide] == [(J1, 1.0, 0.0, None), (J2, None, 3.5, None)]


def test_unpivot_undoes_pivot(spark):
    wide = spark.createDataFrame([(1, J1, 1.0, None), (1, J1, 1.0, None), (2, J2, float("nan"), 2.0)],
                                 "wide_id long, price_date date, x float, y float")
    long = jobs.unpivot_long(wide)
    assert long.count() == 4
    back = long.groupBy("wide_id", "price_date").pivot("product", ["x", "y"]).agg(F.first("price"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, wide.dropDuplicates().collect()))


def test_history_sorted_positions(spark):
    rows = [(day(f"2024-01-{d:02d}"), f"p{i}", i) for d in range(1, 8) for i in range(5)]
    hist = daily.long_prices(readings(spark, rows))
    got = daily.history_sorted(hist, partitions=3).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 36))
    assert [(r.price_date, r.product) for r in got] == sorted((r.price_date, r.product) for r in got)


def test_incremental_load_restarts_add_nothing(spark, tmp_path):
    src = str(tmp_path / "feed")
    rows = [(J1, "a", 1.0, 5), (J1, "A", 7.0, 1), (J1, "b", float("nan"), 1), (J2, "a", 2.0, 1)]
    readings(spark, rows).write.parquet(src)
    store = _store(spark, tmp_path, [(J2, "a", 99.0)])
    ckpt = str(tmp_path / "ckpt")
    added = loads.incremental_load(spark, src, store, ckpt)
    assert _keys(added) == [(J1, "a", 7.0), (J1, "b", None)]
    assert loads.incremental_load(spark, src, store, ckpt).count() == 0
    assert loads.incremental_load(spark, src, store, str(tmp_path / "ckpt2")).count() == 0
    assert store.read(spark).count() == 3


def test_file_stream_of_single_file(spark, tmp_path):
    folder = tmp_path / "one"
    readings(spark, [(J1, "a", 1.0)]).coalesce(1).write.parquet(str(folder))
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    stream = loads.file_stream(spark, str(folder / part), schemas.READINGS)
    assert stream.isStreaming


def test_catalogue_csv(spark, tmp_path):
    from gondola.operators import extract
    from gondola.sources import tables

    path = tmp_path / "catalogo.csv"
    # Made-up catalogue lines in the shop's CSV layout.
    path.write_text(
        "producto;cantidad;url;tipo;porcion\n"
        "Pan Frances;1000;u/pan;kilo;0.5\n"
        "Salchich¢n;6,75;u/sal;unidad;\n"
        "SalchichÂ¢n;-;u/sal2;unidad;1.25\n",
        encoding="utf-8",
    )
    cat = tables.catalog_from_csv(spark, str(path))
    rows = cat.orderBy("catalog_row").collect()
    assert [r.catalog_row for r in rows] == [1, 2, 3]
    assert rows[1].portion is None and rows[1].quantity_text == "6,75"
    dup = extract.catalog_duplicate_keys(cat).first()
    assert (dup.product, dup.lines, dup.winning_row, dup.urls) == ("salchich¢n", 2, 3, ["u/sal", "u/sal2"])


def test_page_stream_restart_and_daily_ingest_rerun(spark, tmp_path):
    from decimal import Decimal

    from gondola.operators import extract

    # Invented catalogue and pages in the shop's page shape.
    catalog = spark.createDataFrame(
        [(1, "Pan Frances", "-", "u/pan", "unidad", Decimal("0.5")), (2, "Yerba", "-", "u/yerba", "kilo", None)],
        schemas.CATALOG,
    )
    page = ('<div id="productInfoContainer"><span class="atg_store_newPrice">$450,50</span>'
            '<span class="unit">1 kg: $1.234,56</span></div>')
    t = dt.datetime(2025, 1, 11, 12)
    pages = spark.createDataFrame(
        [(1, J1, "u/pan", t, page), (2, J1, "u/pan", t - dt.timedelta(hours=1), "<p>refetch</p>"),
         (3, J2, "u/yerba", t, page), (4, J2, "u/other", t, page)],
        schemas.PAGES,
    )
    src = str(tmp_path / "pages")
    pages.orderBy("page_id").coalesce(1).write.parquet(src)
    store = ParquetStore(str(tmp_path / "obs"), schemas.OBSERVATION)
    ckpt = str(tmp_path / "page-ckpt")
    added = {(r.price_date, r.product): (r.price, r.status)
             for r in loads.page_stream_ingest(spark, src, catalog, store, ckpt).collect()}
    assert added == {(J1, "pan_frances"): (Decimal("450.50"), "ok"), (J2, "yerba"): (Decimal("1234.56"), "ok")}
    assert loads.page_stream_ingest(spark, src, catalog, store, ckpt).count() == 0
    assert loads.page_stream_ingest(spark, src, catalog, store, str(tmp_path / "other-ckpt")).count() == 0

    history = ParquetStore(str(tmp_path / "history"), schemas.OBSERVATION)
    stored = spark.createDataFrame([(J1, "pan_frances", Decimal("1.00"), "ok")], schemas.OBSERVATION)
    work = str(tmp_path / "ingest")
    first = jobs.daily_ingest(catalog, pages, history, work, stored)
    assert sorted((r.price_date, r.product, r.status) for r in first.collect()) == [
        (J2, "pan_frances", "no_page"), (J2, "yerba", "ok")]
    gate = {r.price_date: (r.products, r.missing, r.passed) for r in spark.read.parquet(f"{work}/gate").collect()}
    assert gate[J2] == (2, 1, False)
    assert jobs.daily_ingest(catalog, pages, history, str(tmp_path / "ingest2")).count() == 0
    assert extract.daily_observations(catalog, pages).count() == 4


def test_export_price_classes(spark):
    from decimal import Decimal

    from gondola.sources.csv_io import export_price

    rows = [(Decimal("1.50"), "ok"), (None, "unavailable"), (None, "zero"), (None, "no_page"), (None, "bad_number")]
    df = spark.createDataFrame(rows, "price decimal(18,2), status string")
    assert [r[0] for r in df.select(export_price()).collect()] == [1.5, 0.0, 0.0, None, None]
