"""Like-for-like basket comparison between two dates.

A period is a pair of dates.  Its *matched basket* is the set of products
priced (status 'ok') on both dates; basket change is the ratio of the summed
matched prices (a Dutot index), and the midpoint is the mean of the two sums.
Any number of periods run in one plan: a periods table is turned into its
endpoints, joined to the daily history on the date, and regrouped on
(period, product).  The periods side is a small dimension; Spark's size
checks (file statistics at planning, shuffle statistics under adaptive
execution) decide whether it is broadcast, and a sort-merge join is used
beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.functions.money import TOTAL, change_order, exact_pct_change, midpoint, pct_change, round2


def endpoints(periods: DataFrame) -> DataFrame:
    """One row per period and non-NULL endpoint: period_id, endpoint ('start'/'end'), price_date."""
    pair = F.array(
        F.struct(F.lit("start").alias("endpoint"), F.col("start_date").alias("price_date")),
        F.struct(F.lit("end").alias("endpoint"), F.col("end_date").alias("price_date")),
    )
    return (
        periods.select("period_id", F.explode(pair).alias("e"))
        .select("period_id", "e.endpoint", "e.price_date")
        .where(F.col("price_date").isNotNull())
    )


def prices_on_dates(history: DataFrame, periods: DataFrame) -> DataFrame:
    """History rows on exactly each period's start and end dates."""
    return endpoints(periods).join(history, "price_date").select(
        "period_id", "endpoint", "price_date", "product", "price", "status"
    )


def per_date_counts(history: DataFrame) -> DataFrame:
    """Distinct keys with any reading row per date (one row per date)."""
    return history.groupBy("price_date").agg(F.count("*").alias("products"))


def period_coverage(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period: keys read on each endpoint and whether both endpoints have rows."""
    counts = per_date_counts(history)
    start = counts.select(F.col("price_date").alias("start_date"), F.col("products").alias("start_products"))
    end = counts.select(F.col("price_date").alias("end_date"), F.col("products").alias("end_products"))
    out = periods.join(start, "start_date", "left").join(end, "end_date", "left")
    return out.select(
        "period_id",
        "start_date",
        "end_date",
        F.coalesce("start_products", F.lit(0)).cast("long").alias("start_products"),
        F.coalesce("end_products", F.lit(0)).cast("long").alias("end_products"),
    ).withColumn("covered", (F.col("start_products") > 0) & (F.col("end_products") > 0))


def matched_basket(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period, the keys priced on both dates with both prices."""
    priced = history.where(F.col("status") == "ok").select("price_date", "product", "price")
    rows = endpoints(periods).join(priced, "price_date")
    return pair_prices(rows, ["period_id"], F.col("endpoint") == "start", F.col("endpoint") == "end")


def pair_prices(rows: DataFrame, keys: list[str], is_start: Column, is_end: Column) -> DataFrame:
    """Regroup dated priced rows into (keys, product, start_price, end_price), both present.

    One shuffle on (keys, product) with map-side combine; a key can be a start
    and an end at once (equal dates).
    """
    grouped = rows.groupBy(*keys, "product").agg(
        F.max(F.when(is_start, F.col("price"))).alias("start_price"),
        F.max(F.when(is_end, F.col("price"))).alias("end_price"),
    )
    return grouped.where(F.col("start_price").isNotNull() & F.col("end_price").isNotNull())


def product_change(matched: DataFrame) -> DataFrame:
    """Matched rows with the percent change, exact and rounded, and a key that sorts by the exact change."""
    exact = exact_pct_change(F.col("end_price"), F.col("start_price"))
    return matched.withColumn("change_exact", exact).withColumn("change_pct", round2(F.col("change_exact"))).withColumn(
        "change_order", change_order(F.col("end_price"), F.col("start_price")))


def totals_by(matched: DataFrame, keys: list[str], start: str = "start_price", end: str = "end_price") -> DataFrame:
    """Count and exact sums of matched prices per key."""
    return matched.groupBy(*keys).agg(
        F.count("*").alias("matched_products"),
        F.sum(start).alias("start_total"),
        F.sum(end).alias("end_total"),
    )


def date_flags(frame: DataFrame, dates: DataFrame) -> DataFrame:
    """Add has_start / has_end: whether start_date / end_date have any reading row.

    ``dates`` has one row per date with readings, so it is bounded by the
    calendar; adaptive execution broadcasts it after measuring it.
    """
    s = dates.select(F.col("price_date").alias("start_date"), F.lit(True).alias("has_start"))
    e = dates.select(F.col("price_date").alias("end_date"), F.lit(True).alias("has_end"))
    out = frame.join(s, "start_date", "left").join(e, "end_date", "left")
    return out.withColumn("has_start", F.coalesce("has_start", F.lit(False))).withColumn(
        "has_end", F.coalesce("has_end", F.lit(False))
    )


def figures(frame: DataFrame, totals: DataFrame, keys: list[str], total_type: str = TOTAL) -> DataFrame:
    """Status and measures of each comparison row.

    ``frame`` holds keys, has_start and has_end; ``totals`` holds keys,
    matched_products, start_total and end_total.  status is 'no_data' when an
    endpoint has no reading row, 'no_match' when nothing matches or the start
    total is 0, else 'ok'; change_pct and midpoint are NULL unless ok.
    """
    out = frame.join(totals, keys, "left")
    matched = F.coalesce(F.col("matched_products"), F.lit(0)).cast("long")
    status = (
        F.when(~(F.col("has_start") & F.col("has_end")), "no_data")
        .when((matched == 0) | (F.col("start_total") == 0), "no_match")
        .otherwise("ok")
    )
    ok = F.col("status") == "ok"
    mid_exact = F.bround(
        (F.col("start_total").cast("decimal(38,5)") + F.col("end_total").cast("decimal(38,5)"))
        / F.lit(2).cast("decimal(1,0)"),
        2,
    )
    return (
        out.withColumn("matched_products", matched)
        .withColumn("start_total", F.when(matched > 0, F.col("start_total").cast(total_type)))
        .withColumn("end_total", F.when(matched > 0, F.col("end_total").cast(total_type)))
        .withColumn("status", status)
        .withColumn("change_pct", F.when(ok, pct_change(F.col("end_total"), F.col("start_total"))))
        .withColumn("midpoint", F.when(ok, midpoint(F.col("start_total"), F.col("end_total"))))
        .withColumn("midpoint_exact", F.when(ok, mid_exact))
    )


def basket_change(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Figures for every row of a periods table (period_id, start_date, end_date)."""
    matched = matched_basket(history, periods)
    dates = history.select("price_date").distinct()
    frame = date_flags(periods, dates)
    return figures(frame, totals_by(matched, ["period_id"]), ["period_id"])


def basket_totals(history: DataFrame, periods: DataFrame) -> DataFrame:
    out = basket_change(history, periods)
    return out.select("period_id", "matched_products", "start_total", "end_total")


def weighted_basket_change(history: DataFrame, periods: DataFrame, portions: DataFrame) -> DataFrame:
    """Basket change with each matched price multiplied by its product's portion.

    ``portions`` has one row per key (product, portion); a key without a
    portion counts with weight 1.
    """
    matched = matched_basket(history, periods).join(portions, "product", "left")
    weight = F.coalesce(F.col("portion"), F.lit(1).cast("decimal(9,3)"))
    weighted = matched.select(
        "period_id",
        (F.col("start_price") * weight).alias("start_w"),
        (F.col("end_price") * weight).alias("end_w"),
    )
    dates = history.select("price_date").distinct()
    frame = date_flags(periods, dates)
    totals = totals_by(weighted, ["period_id"], "start_w", "end_w")
    return figures(frame, totals, ["period_id"], "decimal(38,5)")
