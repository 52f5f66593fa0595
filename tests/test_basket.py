"""Two-date comparison, movers and the unavailable list on a hand-worked basket."""

import math
import random

from pyspark.sql import functions as F

from gondola.operators import basket, daily, movers

from .builders import day, periods, readings

D1, D2 = day("2024-01-01"), day("2024-01-15")
BASKET = [
    (D1, "yerba", 400), (D2, "yerba", 500),
    (D1, "arroz", 100), (D2, "arroz", 110),
    (D1, "pan_frances", 50), (D2, "pan_frances", 50),
    (D1, "leche_fluida", 200), (D2, "leche_fluida", 190),
    (D1, "asado", 1000), (D2, "asado", 0),
    (D1, "cafe", 0), (D2, "cafe", 300),
    (D2, "papa", 80),
]


def _change(spark, rows, pairs):
    hist = daily.history_rows(readings(spark, rows))
    p = periods(spark, pairs)
    return {r.period_id: r for r in basket.basket_change(hist, p).collect()}


def test_basket_change_and_midpoint(spark):
    out = _change(spark, BASKET, [("p", D1, D2)])["p"]
    assert (out.matched_products, out.change_pct, out.midpoint, out.status) == (4, 13.33, 800.0, "ok")
    assert out.start_total == 750 and out.end_total == 850


def test_statuses(spark):
    only_unmatched = [r for r in BASKET if r[1] in ("asado", "cafe")]
    out = _change(spark, BASKET, [("nodata", D1, day("2024-01-16")), ("null", None, D2), ("same", D1, D1),
                                  ("rev", D2, D1)])
    assert out["nodata"].status == "no_data" and out["nodata"].change_pct is None
    assert out["null"].status == "no_data" and out["null"].matched_products == 0
    assert out["same"].change_pct == 0.0 and out["same"].matched_products == 5
    assert out["rev"].change_pct == round((750 / 850 - 1) * 100, 2)
    assert _change(spark, only_unmatched, [("p", D1, D2)])["p"].status == "no_match"


def test_order_nan_and_replays_change_nothing(spark):
    shuffled = BASKET[:]
    random.Random(7).shuffle(shuffled)
    noisy = shuffled + [(D1, "aceite", math.nan), (D2, "aceite", 300), (D1, "YERBA", 999, 10_000)]
    out = _change(spark, noisy, [("p", D1, D2)])["p"]
    assert (out.matched_products, out.change_pct, out.midpoint) == (4, 13.33, 800.0)


def test_scaling_prices_keeps_changes(spark):
    scaled = [(d, p, v * 3) for d, p, v in BASKET]
    assert _change(spark, scaled, [("p", D1, D2)])["p"].change_pct == 13.33


def _movers(spark, k):
    hist = daily.history_rows(readings(spark, BASKET))
    p = periods(spark, [("p", D1, D2)])
    ok = basket.basket_change(hist, p).where("status = 'ok'")
    changes = basket.product_change(basket.matched_basket(hist, p))
    return movers.top_movers(changes, ok, ["period_id"], k), ok


def _side(df, side, col="product"):
    return [r[col] for r in df.where(F.col("side") == side).orderBy("pos").collect()]


def test_movers_k2(spark):
    m, _ = _movers(spark, 2)
    assert _side(m, "risers") == ["yerba", "arroz"]
    assert _side(m, "fallers") == ["pan_frances", "leche_fluida"]
    nz = movers.nonzero_movers(m)
    assert _side(nz, "fallers", "display_name") == ["leche fluida"]


def test_movers_k4_overlap(spark):
    m, ok = _movers(spark, 4)
    nz = movers.nonzero_movers(m)
    assert _side(nz, "risers", "display_name") == ["yerba", "arroz", "leche fluida"]
    assert _side(nz, "fallers", "display_name") == ["yerba", "arroz", "leche fluida"]
    text = movers.movers_text(nz, ok, ["period_id"]).first()
    assert text.risers_count == 3 and "yerba +25.00%" in text.risers_text


def test_unavailable_list(spark):
    rows = {r.price_date: r for r in daily.unavailable_products(readings(spark, BASKET)).collect()}
    assert rows[D2].unavailable_list == "asado" and rows[D2].unavailable_count == 1
    assert rows[D1].unavailable_list == "cafe"


def test_first_zero_unmatches_the_day(spark):
    rows = [(D1, "x", 0, 1), (D1, "x", 120, 2), (D2, "x", 150)]
    first = daily.first_price_per_product(readings(spark, rows)).where(F.col("price_date") == D1).collect()
    assert {r.first_price for r in first} == {0.0} and not any(r.matched for r in first)


def test_hot_key_split_gives_the_same_rows(spark):
    rows = [(D1, "hot", 10 + i, i) for i in range(30)] + [(D1, "hot", None, -1)]
    rows += [(D1, "cold", 5), (D2, "cold", 6), (D2, "hot", 0)]
    df = readings(spark, rows)
    split = sorted(daily.first_price_per_product(df, max_hot_keys=3).collect())
    plain = sorted(daily.first_price_per_product(df, max_hot_keys=1).collect())
    assert split == plain and len(split) == len(rows)
    hot = {r.first_price for r in split if r.product == "hot" and r.price_date == D1}
    assert hot == {10.0}
