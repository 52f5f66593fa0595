"""Weeks, week over week, month boundaries and the calendar columns."""

import datetime as dt

from pyspark.sql import functions as F

from gondola.functions import calendar as cal
from gondola.operators import daily
from gondola.plans import periods as pf

from .builders import day, readings

WEEKS = [
    (day("2024-01-01"), "a", 100), (day("2024-01-07"), "a", 110), (day("2024-01-08"), "a", 110),
    (day("2024-01-14"), "a", 121),
    (day("2024-01-01"), "b", 200), (day("2024-01-07"), "b", 220), (day("2024-01-08"), "b", 220),
    (day("2024-01-14"), "b", 0),
    (day("2024-01-15"), "a", 121),
]


def test_weeks_and_week_over_week(spark):
    hist = daily.history_rows(readings(spark, WEEKS))
    weeks = {r.week_start: r for r in pf.weekly_change(hist).collect()}
    assert (weeks[day("2024-01-01")].change_pct, weeks[day("2024-01-01")].midpoint) == (10.0, 315.0)
    assert (weeks[day("2024-01-08")].change_pct, weeks[day("2024-01-08")].midpoint) == (10.0, 115.5)
    wow = {r.report_date: r for r in pf.week_over_week(hist).collect()}
    r = wow[day("2024-01-15")]
    assert (r.pct, r.direction, r.week_label, r.prior_label) == (-63.33, "down", 2, 1)
    pair = {r.week_a: r for r in pf.week_pair_compare(hist, 2024, 2, 2).collect()}
    assert pair[2].change_pct == -63.33 and pair[2].week_b == 1


def test_month_to_date_and_close(spark):
    rows = [(day("2024-02-01"), "a", 100), (day("2024-02-10"), "a", 150), (day("2024-02-29"), "a", 200),
            (day("2024-03-05"), "a", 100)]
    hist = daily.history_rows(readings(spark, rows))
    mtd = {r.report_date: r for r in pf.month_to_date_change(hist).collect()}
    assert mtd[day("2024-02-01")].change_pct == 0.0
    assert mtd[day("2024-02-10")].change_pct == 50.0
    assert mtd[day("2024-03-05")].status == "no_data"
    close = {r.month_start: r for r in pf.month_close_change(hist).collect()}
    assert close[day("2024-02-01")].change_pct == 100.0 and close[day("2024-02-01")].month_end == day("2024-02-29")
    assert close[day("2024-03-01")].status == "no_data"


def test_calendar_columns(spark):
    dates = ["2021-01-04", "2023-12-31", "2024-01-01", "2024-02-29", "2025-01-06"]
    df = spark.createDataFrame([(day(d),) for d in dates], "d date")
    rows = df.select(
        cal.iso_week("d").alias("w"), cal.iso_week(F.date_sub("d", 7)).alias("pw"), cal.week_monday("d").alias("m"),
        cal.month_end("d").alias("e"), cal.first_monday_of_year(F.year("d")).alias("fm"),
        cal.month_name_es("d").alias("n"),
    ).collect()
    assert [r.w for r in rows] == [1, 52, 1, 9, 2]
    assert [r.pw for r in rows] == [53, 51, 52, 8, 1]
    assert [r.m for r in rows] == [day("2021-01-04"), day("2023-12-25"), day("2024-01-01"), day("2024-02-26"),
                                   day("2025-01-06")]
    assert [r.fm for r in rows] == [day("2021-01-04"), day("2023-01-02"), day("2024-01-01"), day("2024-01-01"),
                                    day("2025-01-06")]
    assert [r.e for r in rows] == [day("2021-01-31"), day("2023-12-31"), day("2024-01-31"), day("2024-02-29"),
                                   day("2025-01-31")]
    assert [r.n for r in rows] == ["Enero", "Diciembre", "Enero", "Febrero", "Enero"]
    week1 = spark.range(1).select(cal.numbered_week_monday(F.lit(2025), F.lit(1))).first()[0]
    assert week1 == dt.date(2025, 1, 6)
