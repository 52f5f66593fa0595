"""Hand-worked cases of the queries over daily prices: one main rule each."""

import datetime as dt
from decimal import Decimal

from gondola import queries, schemas
from gondola.operators import basket, categories, cost, daily, extract, movers, spells
from gondola.plans import chained, periods, reports
from gondola.sources import csv_io

from .builders import day, periods as period_rows, readings

D = [None, *(day(f"2024-01-{n:02d}") for n in range(1, 32))]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _history(spark, rows):
    return daily.history_rows(readings(spark, rows))


def test_old_prices_stand_in(spark):
    rows = [(D[1], "x", 7), (D[2], "a", 10), (D[3], "b", 0), (D[4], "b", 1), (D[5], "a", None), (day("2024-06-01"), "b", 3), (day("2024-06-02"), "a", 20)]
    portions = spark.createDataFrame([("a", Decimal("0.500")), ("b", None), ("c", None)], "product string, portion decimal(9,3)")
    got = cost.basket_cost_daily(_history(spark, rows), portions).orderBy("price_date").collect()
    # x is not in the basket; a still counts in June at its price of January.
    assert [(r.products, r.carried, None if r.cost is None else float(r.cost)) for r in got] == [
        (0, 0, None), (1, 0, 5.0), (1, 1, 5.0), (2, 1, 6.0), (2, 2, 6.0), (2, 1, 8.0), (2, 1, 13.0)]


def test_price_spells(spark):
    rows = [(D[1], "a", 5), (D[2], "a", 0), (D[4], "a", 5), (D[5], "a", 6), (D[6], "a", 5), (D[1], "b", None)]
    got = spells.price_spells(daily.daily_raw_prices(readings(spark, rows))).orderBy("from_date").collect()
    assert [tuple(r)[1:] for r in got] == [(D[1], D[4], D[5], 2, 5.0, None), (D[5], D[5], D[6], 1, 6.0, 5.0), (D[6], D[6], None, 1, 5.0, 6.0)]


def test_contributions_add_up(spark):
    revision = spark.createDataFrame([(1, "A", "old"), (2, "a", " Carnes "), (3, "B", "")], "line_id long, product_name string, category string")
    history = _history(spark, [(D[1], "a", 100), (D[2], "a", 150), (D[1], "b", 300), (D[2], "b", 290), (D[1], "c", 100), (D[2], "c", 100)])
    found = categories.basket_change_by_category(history, period_rows(spark, [("p", D[1], D[2]), ("none", D[1], D[9])]), categories.product_categories(revision))
    got = {r.category: (r.matched_products, r.change_pct, r.contribution) for r in found.collect()}
    assert got == {"carnes": (1, 50.0, 10.0), "sin_categoria": (2, -2.5, -2.0)}


def test_half_even_from_exact_totals(spark):
    history = _history(spark, [(D[1], "a", 800), (D[2], "a", 803)])
    assert chained.basket_change_chained(history).where("link_pct IS NOT NULL").first().link_pct == 0.38


def test_movers_sort_by_exact_change(spark):
    # The changes of these two differ only after the 30th decimal.
    big, more = Decimal("9999999999999998.00"), Decimal("9999999999999999.00")
    rows = [("p", "less", big, big - 1), ("p", "more", more, more - 1), ("p", "free", Decimal(0), more), ("p", "up", Decimal(-2), Decimal(-3)),
            ("p", "down", Decimal(2), Decimal(-1))]
    matched = spark.createDataFrame(rows, "period_id string, product string, start_price decimal(18,2), end_price decimal(18,2)")
    ok = spark.createDataFrame([("p", 5)], "period_id string, matched_products long")
    got = movers.top_movers(basket.product_change(matched), ok, ["period_id"], 5).where("side = 'risers'").orderBy("pos").collect()
    assert [r.product for r in got] == ["up", "more", "less", "down", "free"]


def test_dates_of_a_period(spark):
    history = _history(spark, [(D[1], "a", 1), (D[1], "b", 0), (D[2], "a", 2), (D[3], "a", 3)])
    p = period_rows(spark, [("x", D[1], D[3]), ("y", D[3], None), ("z", D[9], D[1])])
    assert [(r[0], r[1], r[3], r[5]) for r in _rows(basket.prices_on_dates(history, p))] == [
        ("x", "end", "a", "ok"), ("x", "start", "a", "ok"), ("x", "start", "b", "zero"), ("y", "start", "a", "ok"), ("z", "end", "a", "ok"), ("z", "end", "b", "zero")]
    assert [(r[0], *r[3:]) for r in _rows(basket.period_coverage(history, p))] == [("x", 2, 1, True), ("y", 1, 0, False), ("z", 0, 2, False)]


def test_rows_of_the_feed(spark):
    feed = readings(spark, [(D[1], "A b", 1), (D[1], "a_b", None), (D[1], "c", None), (D[2], "a_b", 2), (D[2], "c", 0), (D[3], "a_b", 4)])
    assert daily.run_date_rows(feed, D[1]).count() == 3
    assert _rows(daily.missing_value_gate(feed)) == [(D[1], 2, 1, False), (D[2], 2, 0, True), (D[3], 1, 0, True)]
    assert [(r[0], r[2], r[3]) for r in _rows(daily.product_period_slice(feed, ["a_b"], D[1], D[2]))] == [(D[1], Decimal("1.00"), "ok"), (D[2], Decimal("2.00"), "ok")]
    assert daily.history_dedup(feed.unionByName(feed.where("price IS NULL")).unionByName(feed)).count() == 6


def test_loaded_prices_get_a_status(spark):
    loaded = spark.createDataFrame([(1, D[1], "a", 0.0), (2, D[1], "b", None), (3, D[1], "c", float("nan")), (4, D[1], "d", -1.5)], schemas.LOADED_HISTORY)
    assert [(r[2], r[3], r[4]) for r in _rows(csv_io.status_coded(loaded))] == [
        ("a", None, "zero"), ("b", None, "missing"), ("c", None, "missing"), ("d", Decimal("-1.50"), "ok")]


def test_pages_are_attached_by_address_and_kind(spark):
    import datetime as dt

    at = dt.datetime(2024, 1, 1, 9)
    # Invented pages; only whether there is html counts here.
    pages = spark.createDataFrame([(1, D[1], "u", at, None), (2, D[1], "u", at + dt.timedelta(hours=2), "x"), (3, D[1], "u", at + dt.timedelta(hours=1), "x"),
                                   (4, D[2], "v", at, "x")], schemas.PAGES)
    lines = spark.createDataFrame([(1, "A", "-", "u", "kilo", None), (2, "B", "-", "v", "pack", None)], schemas.CATALOG)
    assert _rows(extract.page_attach(lines, pages)) == sorted([
        (D[1], 1, "u", "kilo", "kilo", 3), (D[1], 2, "v", "pack", None, None), (D[2], 1, "u", "kilo", "kilo", None), (D[2], 2, "v", "pack", None, 4)], key=repr)


def test_stored_dates_win_in_a_merge(spark, tmp_path):
    readings(spark, [(D[1], "a", 9), (D[1], "b", 9), (D[2], "a", 2)]).write.parquet(str(tmp_path / "price_readings.parquet"))
    spark.createDataFrame([(5, D[1], "a", 1.0)], schemas.LOADED_HISTORY).write.parquet(str(tmp_path / "loaded_history.parquet"))
    assert _rows(queries.history_merge(spark, str(tmp_path))) == [("incoming", None, D[2], "a", 2.0), ("stored", 5, D[1], "a", 1.0)]


def test_weekly_report_on_a_monday(spark):
    # From 10 to 20 in the first week and from 20 to 40 in the second: midpoints of 15 and 30.
    ends = [(D[1], 10), (D[7], 20), (D[8], 20), (D[14], 40), (D[15], 1)]
    got = reports.weekly_report(_history(spark, [(d, "a", x) for d, x in ends])).collect()
    assert [(r.report_date, r.week_label, r.pct, r.direction, r.week_change_pct) for r in got] == [(D[15], 2, 100.0, "up", 100.0)]
    assert "100.00%" in got[0].line_vs_prior and "100.00%" in got[0].line_within
    assert periods.week_over_week(_history(spark, [(D[1], "a", 1)])).count() == 0


def test_only_possible_copies_are_compared(spark):
    rows = [(n, dt.datetime(2024, 1, 1, 12), D[1], f"p{n}", float(n)) for n in range(3000)]
    odd = [(None, None, None, None, float("nan")), (None, None, None, None, None), (1, None, D[1], "p1", 0.0)]
    feed = spark.createDataFrame([*rows, *rows[:5], *odd, *odd, (1, None, D[1], "p1", -0.0), *[rows[7]] * 50], schemas.READINGS)
    assert daily.history_dedup(feed).count() == 3003
    assert sorted(r.reading_id for r in daily.history_dedup(feed).where("product LIKE 'p%' AND observed_at IS NOT NULL").collect()) == list(range(3000))
    copied = daily.with_copy_flag(feed).where("copied")
    assert 5 * 2 + 51 + 7 <= copied.count() < 100
