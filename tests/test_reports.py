"""Report variants, the publication plan and the once-per-day outbox."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from gondola import schemas
from gondola.operators import daily, movers
from gondola.plans import jobs, periods, reports
from gondola.sources.store import ParquetStore

from .builders import day, readings

FIRST, LAST = day("2023-12-01"), day("2024-02-29")
GAP = day("2024-01-20")


def _history(spark):
    rows = []
    d = FIRST
    i = 0
    while d <= LAST:
        if d != GAP:
            rows.append((d, "a", 100 + i))
            rows.append((d, "b", 200 + (i % 7)))
        d += dt.timedelta(days=1)
        i += 1
    return daily.history_rows(readings(spark, rows))


def _plan(spark):
    plan = reports.publication_plan(_history(spark), day("2024-01-01"), day("2024-02-01"))
    out = {}
    for r in plan.collect():
        out.setdefault((r.channel, r.report_date), []).append((r.seq, r.kind, r.text))
    return {k: [kind for _, kind, _ in sorted(v)] for k, v in out.items()}, out


def test_feed_rules(spark):
    kinds, raw = _plan(spark)
    assert kinds[("feed", day("2024-01-01"))] == ["new_month", "week_over_week", "week_change"]
    assert kinds[("feed", day("2024-02-01"))] == ["new_month"]
    assert kinds[("feed", day("2024-01-15"))] == ["week_over_week", "week_change", "headline", "risers", "fallers"]
    assert kinds[("feed", day("2024-01-16"))] == ["headline", "risers", "fallers"]
    assert kinds[("feed", day("2024-01-31"))] == ["headline", "risers", "fallers"]
    assert kinds[("feed", GAP)] == ["no_data"]
    assert all(t is not None for v in raw.values() for _, _, t in v)


def test_chat_rules(spark):
    kinds, _ = _plan(spark)
    assert kinds[("chat", day("2024-01-16"))] == ["greeting", "headline", "risers", "fallers"]
    assert kinds[("chat", GAP)] == ["greeting", "no_data"]


def test_daily_report_variants(spark):
    rep = {r.report_date: r for r in reports.daily_report(_history(spark), day("2024-01-01"), day("2024-02-01"))
           .collect()}
    assert rep[day("2024-01-31")].variant == "month_close"
    assert rep[day("2024-01-31")].headline.startswith("Cierre de Enero")
    assert rep[day("2024-01-16")].variant == "month_to_date" and rep[day("2024-01-16")].change_pct == round(
        ((146 + 204) / (131 + 203) - 1) * 100, 2)
    assert rep[GAP].variant == "no_data" and rep[GAP].unavailable_list is None
    assert rep[day("2024-01-16")].unavailable_list == ""


def test_outbox_once_per_day(spark, tmp_path):
    hist = _history(spark)
    store = ParquetStore(str(tmp_path / "outbox"), jobs.OUTBOX_STORE, ("report_date",), ("report_date", "channel"))
    sent = spark.createDataFrame([("feed", day("2024-01-16"), 1, "headline", "made-up earlier message",
                                   dt.datetime(2024, 1, 16, 12))], jobs.OUTBOX_STORE)
    first = jobs.outbox_once_per_day(hist, store, day("2024-01-15"), day("2024-01-16"), sent)
    pairs = {(r.channel, r.report_date): r.messages for r in first.collect()}
    assert ("feed", day("2024-01-16")) not in pairs
    assert pairs[("feed", day("2024-01-15"))] == 5 and pairs[("chat", day("2024-01-16"))] == 4
    again = jobs.outbox_once_per_day(hist, store, day("2024-01-15"), day("2024-01-16"))
    assert again.count() == 0
    published = jobs.report_publication(hist, store, day("2024-01-15"), day("2024-01-17"))
    assert {r.report_date for r in published.collect()} == {day("2024-01-17")}
    assert published.columns == schemas.MESSAGE.fieldNames()
    assert store.read(spark).where(F.col("report_date") == day("2024-01-16")).count() == 5


def test_movers_are_ranked_among_few_products(spark):
    """Only products that can be among the biggest movers are put in exact order, and none of those is left out."""
    rng, first, later = random.Random(5), day("2024-03-01"), day("2024-03-20")
    start = {f"p{n:04}": rng.randint(100, 90_000) for n in range(2000)}
    end = {p: round(cents * rng.choice((0.9, 1, 1.1, rng.uniform(0.5, 2)))) for p, cents in start.items()}
    end |= {p: start[p] * 3 for p in ("p0100", "p0007", "p1500")}  # equal changes
    history = daily.history_rows(readings(spark, [(d, p, cents / 100, 1) for d, prices in ((first, start), (later, end)) for p, cents in prices.items()]))
    order = sorted(start, key=lambda p: (-Fraction(end[p], start[p]), p))
    got = {(r.k, r.side, r.pos): r.product for r in reports.month_to_date_movers(history).where(F.col("report_date") == later).collect()}
    assert got == {(k, side, n): p for k in (4, 6) for side, part in (("risers", order[:k]), ("fallers", order[-k:])) for n, p in enumerate(part, 1)}
    reach = periods.month_to_date_change(history, 6).where(F.col("report_date") == later)
    assert 12 <= movers.contenders(periods.month_to_date_matched(history), reach, ["report_date"]).count() < 60


def test_month_to_date_summary_lists_the_movers_and_adds_up_the_rest(spark):
    """Few of many products are listed, all biggest movers among them, and figures from the summary are those of all products."""
    rng, first, later = random.Random(8), day("2024-03-01"), day("2024-03-20")
    prices = {f"p{n:04}": (rng.randint(100, 90_000), rng.randint(100, 90_000)) for n in range(4000)}
    history = daily.history_rows(readings(spark, [(d, p, cents[i] / 100) for i, d in enumerate((first, later)) for p, cents in prices.items()]))
    summary = periods.month_to_date_summary(history, 6).where(F.col("report_date") == later).collect()
    listed = {r.product for r in summary if r.product is not None}
    order = sorted(prices, key=lambda p: (-Fraction(prices[p][1], prices[p][0]), p))
    assert listed >= {*order[:6], *order[-6:]} and len(listed) < 1000
    assert sum(r.matched_products for r in summary) == 4000 and len(summary) == len(listed) + 1
    assert [sum(r[c] for r in summary) * 100 for c in ("start_price", "end_price")] == [sum(p[i] for p in prices.values()) for i in (0, 1)]


def test_movers_without_a_ratio_stay(spark):
    """A price that rounds to 0.00 has no change and comes last; with few products all of them are ranked."""
    first, later = day("2024-03-01"), day("2024-03-02")
    history = daily.history_rows(readings(spark, [(first, "a", 0.001), (first, "b", 2), (first, "c", 4), (later, "a", 5), (later, "b", 3), (later, "c", 3)]))
    got = reports.month_to_date_movers(history, (2,)).where(F.col("report_date") == later).collect()
    assert {(r.side, r.pos): r.product for r in got} == {("risers", 1): "b", ("risers", 2): "c", ("fallers", 1): "c", ("fallers", 2): "a"}


def test_publication_names_the_biggest_movers_of_many(spark, tmp_path):
    """The feed tells four products a side and the chat six, from one ranking of the products within reach."""
    first, later = day("2024-03-01"), day("2024-03-20")
    rows = [(d, f"p{n:03}", price) for n in range(300) for d, price in ((first, 100), (later, 100 + (n * 7) % 300 - 50))]
    store = ParquetStore(str(tmp_path / "outbox"), jobs.OUTBOX_STORE, ("report_date",), ("report_date", "channel"))
    texts = {(r.channel, r.kind): r.text for r in jobs.report_publication(daily.history_rows(readings(spark, rows)), store, later, later).collect()}
    by_change = sorted(range(300), key=lambda n: -((n * 7) % 300))
    for channel, k in (("feed", 4), ("chat", 6)):
        for kind, part in (("risers", by_change[:k]), ("fallers", by_change[-k:])):
            assert texts[channel, kind] == "; ".join(f"p{n:03} {(n * 7) % 300 - 50:+.2f}%" for n in part)
