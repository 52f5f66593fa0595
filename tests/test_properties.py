"""Properties of the daily price and the basket over generated feeds."""

import datetime as dt
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gondola import schemas
from gondola.operators import basket, daily

DATES = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 15)]
NAMES = ["Pan Frances", "pan_frances", "PAN FRANCES", "Salchich¢n", "SalchichÂ¢n", "arroz"]
PRICES = st.one_of(st.none(), st.just(math.nan), st.just(0.0), st.floats(-50, 5000).map(lambda x: round(x, 2)))

feed_rows = st.lists(
    st.tuples(st.sampled_from(DATES), st.sampled_from(NAMES), PRICES, st.integers(0, 5)),
    min_size=1,
    max_size=25,
)


def _feed(spark, rows, replay_seed):
    out = []
    for i, (d, name, price, minute) in enumerate(rows, start=1):
        observed = dt.datetime.combine(d, dt.time(12, 0)) + dt.timedelta(minutes=minute)
        out.append((i, observed, d, name, price))
    rng = random.Random(replay_seed)
    out += [rng.choice(out) for _ in range(len(out) // 3)]
    rng.shuffle(out)
    return spark.createDataFrame(out, schemas.READINGS), out


def _brute(rows):
    groups = {}
    for rid, observed, d, name, price in rows:
        k = name.replace("Â¢", "¢").replace(" ", "_").lower()
        groups.setdefault((d, k), []).append((observed, rid, price))
    result = {}
    for key, items in groups.items():
        usable = sorted((o, r, p) for o, r, p in set(items) if p is not None and not math.isnan(p))
        result[key] = usable[0][2] if usable else None
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=feed_rows, seed=st.integers(0, 1000))
def test_daily_price_is_first_usable_reading(spark, rows, seed):
    df, raw = _feed(spark, rows, seed)
    got = {(r.price_date, r.product): r.raw_price for r in daily.daily_raw_prices(df).collect()}
    assert got == _brute(raw)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=feed_rows, seed=st.integers(0, 1000))
def test_equal_dates_give_zero_and_reverse_is_consistent(spark, rows, seed):
    df, _ = _feed(spark, rows, seed)
    hist = daily.history_rows(df)
    periods = spark.createDataFrame(
        [("same", DATES[0], DATES[0]), ("fwd", DATES[0], DATES[2]), ("rev", DATES[2], DATES[0])], schemas.PERIODS
    )
    out = {r.period_id: r for r in basket.basket_change(hist, periods).collect()}
    if out["same"].status == "ok":
        assert out["same"].change_pct == 0.0
    assert out["fwd"].matched_products == out["rev"].matched_products
    assert out["fwd"].midpoint == out["rev"].midpoint
