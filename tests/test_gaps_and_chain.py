"""Hand-worked cases: price gaps, the chained index, shared page addresses, and loads that were cut off."""

import random
import re
import uuid

from pyspark.sql import functions as F

from gondola import schemas
from gondola.operators import daily, extract, gaps
from gondola.plans import chained, jobs, periods
from gondola.sources.store import ParquetStore

from .builders import day, readings

D = [None, *(day(f"2024-01-{n:02d}") for n in range(1, 10))]


def test_gaps_by_kind(spark):
    rows = [(D[1], "a", 5), (D[2], "a", 0), (D[3], "a", None), (D[6], "a", 7), (D[4], "b", 1), (D[6], "b", 0), (D[2], "c", 0)]
    got = sorted(tuple(r) for r in gaps.history_gaps(daily.history_rows(readings(spark, rows))).collect())
    # Nothing was read on the 5th, so it does not count.
    assert got == [("a", D[2], D[4], 3, 1, 1, 1), ("b", D[6], D[6], 1, 1, 0, 0), ("c", D[2], D[6], 4, 1, 0, 3)]


def test_gaps_sort_the_history_once(spark):
    rng = random.Random(3)
    dates = [D[1] + (D[2] - D[1]) * n for n in range(30)]
    status = {(p, d): rng.choice(["ok", "ok", "ok", "zero", "missing", None]) for p in "abcdefgh" for d in dates}
    rows = [(d, p, {"ok": 5, "zero": 0, "missing": None}[s]) for (p, d), s in status.items() if s]
    want, read = [], sorted({d for d, _, _ in rows})
    for p in "abcdefgh":
        run = []
        for d in [*read[next(n for n, d in enumerate(read) if status[p, d]):], None]:
            if d and status[p, d] != "ok":
                run.append(d)
            elif run:
                kinds = [status[p, x] for x in run]
                want.append((p, run[0], run[-1], len(run), kinds.count("zero"), kinds.count("missing"), kinds.count(None)))
                run = []
    got = gaps.history_gaps(daily.history_rows(readings(spark, rows)))
    assert len(re.findall(r"\bSort \[product", got._jdf.queryExecution().executedPlan().toString())) == 1
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_chained_index(spark):
    feb = [day("2024-02-02"), day("2024-02-03")]
    rows = [(D[1], "a", 10), (D[2], "a", 11), (D[2], "b", 4), (D[3], "a", 0), (D[4], "b", 2), (feb[0], "b", 3), (feb[1], "b", 3)]
    got = {r.price_date: r for r in chained.basket_change_chained(daily.history_rows(readings(spark, rows))).collect()}
    assert [(got[d].base_date, got[d].matched_products, got[d].link_pct, got[d].status) for d in (*D[1:5], *feb)] == [
        (None, 0, None, "no_match"), (D[1], 1, 10.0, "ok"), (D[2], 0, None, "no_match"), (D[2], 1, -50.0, "ok"),
        (D[4], 1, 50.0, "ok"), (feb[0], 1, 0.0, "ok")]
    assert [round(got[d].index_value, 9) for d in (*D[1:5], *feb)] == [100, 110, 110, 55, 82.5, 82.5]
    # February has no 1st: it starts from January's last index.
    assert [got[d].month_change_pct for d in (*D[1:5], *feb)] == [0.0, 10.0, 10.0, -45.0, 50.0, 50.0]


def test_shared_page_addresses(spark):
    lines = [("x", 1, "Pan", "u"), ("x", 2, "pan", "u"), ("x", 3, "Sal", "u"), ("x", 4, "Sal", "U"), ("x", 5, "Te", None),
             ("x", 6, "Mate", None), ("y", 1, "Pan", "v"), ("y", 2, "PAN", "v"), ("y", 3, "Sal", "u")]
    got = extract.url_conflicts(spark.createDataFrame(lines, "catalog string, line_id long, product_name string, url string"))
    assert sorted(tuple(r) for r in got.collect()) == [("x", 1, "pan", "u", 2), ("x", 2, "pan", "u", 2), ("x", 3, "sal", "u", 2)]


def test_cut_off_load_is_completed(spark, tmp_path):
    store = ParquetStore(str(tmp_path / uuid.uuid4().hex), schemas.LONG_PRICE)
    store.create(spark)
    store.create(spark)
    rows = spark.createDataFrame([(D[1], "a", 1.0), (D[1], "b", 2.0)], schemas.LONG_PRICE)
    # What a load leaves that ended before it was listed as finished.
    rows.limit(1).withColumn("load", F.lit("load-cut-off")).write.mode("append").partitionBy("price_date", "load").parquet(store.path)
    assert store.read(spark).count() == 0
    assert jobs.daily_append(rows, store).count() == 2
    assert store.read(spark).count() == 2 and jobs.daily_append(rows, store).count() == 0


def test_pair_load_reads_only_its_dates(spark, tmp_path):
    store = ParquetStore(str(tmp_path / uuid.uuid4().hex), schemas.LONG_PRICE)
    store.create(spark, spark.createDataFrame([(d, "a", 1.0) for d in D[1:3]], schemas.LONG_PRICE))
    # A file that is no Parquet, made up for this test: reading the first date's folder would fail.
    (tmp_path / store.path / f"price_date={D[1]}" / "load=load-odd").mkdir()
    (tmp_path / store.path / f"price_date={D[1]}" / "load=load-odd" / "part-0.parquet").write_text("not a table")
    rows = spark.createDataFrame([(D[2], "a", 9.0), (D[2], "b", 2.0)], schemas.LONG_PRICE)
    assert [tuple(r) for r in jobs.pair_append(rows, store).collect()] == [(D[2], "b", 2.0)]


def test_end_points_are_enough_for_weeks_and_months(spark):
    rows = [(day("2024-01-01") + (D[2] - D[1]) * n, p, 1 + (n * 7 + k) % 5) for n in range(45) for k, p in enumerate("ab")]
    history = daily.history_rows(readings(spark, rows))
    dates = history.select("price_date").distinct()
    for change, ends in ((periods.weekly_change, periods.is_week_end_point()), (periods.month_close_change, periods.is_month_end_point())):
        assert sorted(change(history).collect()) == sorted(change(history.where(ends), dates).collect())
