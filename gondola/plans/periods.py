"""Period families computed for every date at once.

Each family pairs the daily history with itself on a key that identifies the
period, instead of materializing a periods table and replicating base rows:

* month to date: the 1st's priced rows keyed by (month, product) join every
  later day of that month on the same key, so each end row meets one base row;
* month close, weeks: the two endpoint days of a period carry the period key
  themselves (1st and last day; Monday and Sunday), so one grouped shuffle on
  (period, product) pairs them without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.functions import calendar as cal
from gondola.functions.money import PRICE, pct_change
from gondola.operators.basket import date_flags, figures, pair_prices, totals_by
from gondola.operators.movers import totals_with_reach, within_reach

SCOUTS = 16  # one product in so many is compared first, to learn how far the biggest movers reach


def _priced(history: DataFrame) -> DataFrame:
    return history.where(F.col("status") == "ok").select("price_date", "product", "price")


def reading_dates(history: DataFrame) -> DataFrame:
    return history.select("price_date").distinct()


def month_to_date_matched(history: DataFrame) -> DataFrame:
    """(report_date, product, start_price, end_price) for products priced on the 1st and on the report date.

    The 1sts are a small part of the history with one row for each key, so
    each task looks them up in a hash table and no side is sorted.
    """
    priced = _priced(history)
    base = priced.where(F.dayofmonth("price_date") == 1).select(
        F.col("price_date").alias("month_start"), "product", F.col("price").alias("start_price")
    )
    ends = priced.select(
        cal.month_start("price_date").alias("month_start"),
        F.col("price_date").alias("report_date"),
        "product",
        F.col("price").alias("end_price"),
    )
    return ends.join(base.hint("shuffle_hash"), ["month_start", "product"]).select("report_date", "product", "start_price", "end_price")


def month_to_date_summary(history: DataFrame, k: int) -> DataFrame:
    """The matched products of every date that can be among its k biggest risers and fallers, and the sums of all others.

    Columns report_date, product, matched_products, start_price, end_price; the
    row of a date without a product adds up the others.  Figures and movers
    both follow from these few rows, so the history is paired only once.  How
    far the movers reach is learnt from a part of the products before: the k-th
    highest change among them is not above the k-th highest of all, so no mover
    gets lost in the sums.
    """
    some = history.where(F.pmod(F.hash("product"), F.lit(SCOUTS)) == 0)
    reach = totals_with_reach(month_to_date_matched(some), ["report_date"], k).select("report_date", "rise_from", "fall_to")
    matched = month_to_date_matched(history).join(F.broadcast(reach), "report_date", "left")  # one row for each calendar date at most
    return matched.groupBy("report_date", F.when(within_reach(), F.col("product")).alias("product")).agg(
        F.count("*").alias("matched_products"), F.sum("start_price").alias("start_price"), F.sum("end_price").alias("end_price"))


def summary_products(summary: DataFrame) -> DataFrame:
    """The products that ``month_to_date_summary`` lists, as matched rows."""
    return summary.where(F.col("product").isNotNull()).select(
        "report_date", "product", F.col("start_price").cast(PRICE).alias("start_price"), F.col("end_price").cast(PRICE).alias("end_price"))


def summary_change(summary: DataFrame, dates: DataFrame) -> DataFrame:
    """``month_to_date_change`` from a ``month_to_date_summary`` and all reading dates."""
    totals = summary.groupBy("report_date").agg(
        F.sum("matched_products").alias("matched_products"), F.sum("start_price").alias("start_total"), F.sum("end_price").alias("end_total"))
    return figures(_month_to_date_frame(dates), totals, ["report_date"])


def _month_to_date_frame(dates: DataFrame) -> DataFrame:
    frame = dates.select(
        F.col("price_date").alias("report_date"),
        cal.month_start("price_date").alias("start_date"),
        F.col("price_date").alias("end_date"),
    )
    return date_flags(frame, dates)


def month_to_date_change(history: DataFrame, movers: int | None = None) -> DataFrame:
    """Basket change from the 1st of the month to every date with readings.

    With a number of ``movers``, columns rise_from and fall_to tell how far that many risers and fallers reach.
    """
    matched = month_to_date_matched(history)
    totals = totals_by(matched, ["report_date"]) if movers is None else totals_with_reach(matched, ["report_date"], movers)
    return figures(_month_to_date_frame(reading_dates(history)), totals, ["report_date"])


def is_month_end_point(date: str = "price_date") -> Column:
    """Whether a date is the first or the last day of its month."""
    return (F.dayofmonth(date) == 1) | (F.col(date) == cal.month_end(date))


def is_week_end_point(date: str = "price_date") -> Column:
    """Whether a date is a Monday or a Sunday."""
    return F.weekday(date).isin(0, 6)


def month_close_change(history: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Basket change from the first to the last day of every month with readings.

    With all reading ``dates`` given, history needs to hold only the months' end points.
    """
    dates = reading_dates(history) if dates is None else dates
    frame = dates.select(cal.month_start("price_date").alias("month_start")).distinct()
    frame = frame.select(
        "month_start",
        F.col("month_start").alias("start_date"),
        cal.month_end("month_start").alias("end_date"),
    )
    frame = date_flags(frame, dates)
    priced = _priced(history)
    is_first = F.dayofmonth("price_date") == 1
    is_last = F.col("price_date") == cal.month_end("price_date")
    rows = priced.where(is_first | is_last).withColumn("month_start", cal.month_start("price_date"))
    matched = pair_prices(rows, ["month_start"], is_first, is_last)
    out = figures(frame, totals_by(matched, ["month_start"]), ["month_start"])
    return out.withColumnRenamed("end_date", "month_end")


def week_matched(history: DataFrame) -> DataFrame:
    """(week_start, product, start_price, end_price) for products priced on a Monday and its Sunday."""
    priced = _priced(history)
    is_mon = F.weekday("price_date") == 0
    is_sun = F.weekday("price_date") == 6
    rows = priced.where(is_mon | is_sun).withColumn("week_start", cal.week_monday("price_date"))
    return pair_prices(rows, ["week_start"], is_mon, is_sun)


def full_weeks(dates: DataFrame) -> DataFrame:
    """Mondays m with m and m + 6 inside the span of reading dates."""
    span = dates.agg(F.min("price_date").alias("lo"), F.max("price_date").alias("hi"))
    first = F.next_day(F.date_sub("lo", 1), "Mon")
    last = F.date_sub("hi", 6)
    seq = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    return span.select(F.explode(seq).alias("week_start"))


def weekly_figures(history: DataFrame, weeks: DataFrame) -> DataFrame:
    """Monday-to-Sunday figures for the given week_start rows; needs only the history of Mondays and Sundays."""
    dates = reading_dates(history)
    frame = weeks.select(
        "week_start",
        F.col("week_start").alias("start_date"),
        F.date_add("week_start", 6).alias("end_date"),
    )
    frame = date_flags(frame, dates)
    return figures(frame, totals_by(week_matched(history), ["week_start"]), ["week_start"])


def weekly_change(history: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Change of every full week; with all reading ``dates`` given, history needs to hold only Mondays and Sundays."""
    out = weekly_figures(history, full_weeks(history if dates is None else dates))
    return out.withColumnRenamed("end_date", "week_end").withColumn("iso_week", cal.iso_week("week_start"))


def week_over_week(history: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """On each Monday r, last week's (r-7..r-1) midpoint against the week before (r-14..r-8); see weekly_change."""
    weeks = weekly_change(history, dates)
    last = weeks.select(
        F.col("week_start").alias("last_start"),
        F.col("midpoint").alias("last_midpoint"),
        F.col("midpoint_exact").alias("last_mid_exact"),
        F.col("matched_products").alias("last_matched"),
        F.col("status").alias("last_status"),
        F.col("change_pct").alias("week_change_pct"),
    )
    prior = weeks.select(
        F.date_add("week_start", 7).alias("last_start"),
        F.col("week_start").alias("prior_start"),
        F.col("midpoint").alias("prior_midpoint"),
        F.col("midpoint_exact").alias("prior_mid_exact"),
        F.col("matched_products").alias("prior_matched"),
        F.col("status").alias("prior_status"),
    )
    both_ok = (F.col("last_status") == "ok") & (F.col("prior_status") == "ok")
    pct = F.when(both_ok, pct_change(F.col("last_mid_exact"), F.col("prior_mid_exact")))
    out = last.join(prior, "last_start")
    return out.select(
        F.date_add("last_start", 7).alias("report_date"),
        cal.iso_week("last_start").alias("week_label"),
        cal.iso_week("prior_start").alias("prior_label"),
        "last_midpoint",
        "prior_midpoint",
        "last_matched",
        "prior_matched",
        pct.alias("pct"),
        F.when(pct.isNotNull(), F.when(pct < 0, "down").otherwise("up")).alias("direction"),
        "week_change_pct",
    )


def week_pair_compare(history: DataFrame, year: int, first_week: int = 2, last_week: int = 52) -> DataFrame:
    """For n in [first_week, last_week], week n against week n - 1 of ``year``.

    Week n starts on the year's first Monday plus 7 * (n - 1) days.
    """
    spark = history.sparkSession
    numbers = spark.range(first_week - 1, last_week + 1).select(F.col("id").cast("int").alias("week"))
    weeks = numbers.select("week", cal.numbered_week_monday(F.lit(year), F.col("week")).alias("week_start"))
    figs = weekly_figures(history, weeks.select("week_start")).join(weeks, "week_start")
    a = figs.select(
        F.col("week").alias("week_a"),
        F.col("change_pct").alias("a_change_pct"),
        F.col("midpoint").alias("a_midpoint"),
        F.col("midpoint_exact").alias("a_mid"),
    )
    b = figs.select(
        (F.col("week") + 1).alias("week_a"),
        F.col("week").alias("week_b"),
        F.col("change_pct").alias("b_change_pct"),
        F.col("midpoint").alias("b_midpoint"),
        F.col("midpoint_exact").alias("b_mid"),
    )
    out = a.join(b, "week_a").where(F.col("week_a") >= first_week)
    return out.select(
        "week_a",
        "week_b",
        "a_change_pct",
        "a_midpoint",
        "b_change_pct",
        "b_midpoint",
        pct_change(F.col("a_mid"), F.col("b_mid")).alias("change_pct"),
    )
