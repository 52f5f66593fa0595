"""A chained basket index: the product of the changes from each priced date to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions import calendar as cal
from gondola.functions.money import pct_change
from gondola.operators.basket import pair_prices, totals_by


def _percent(ratio: Column) -> Column:
    rounded = F.bround((ratio - 1) * 100, 2)
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)  # no negative zero


def basket_change_chained(history: DataFrame) -> DataFrame:
    """The index on every reading date, 100 on the first, and its change since the month's 1st.

    Each date is compared with the latest earlier one that has any price, by
    the products priced on both, so a product that was missing on the 1st
    still counts from its return.  Where nothing can be compared the index
    stays.  A month without readings on its 1st starts from the index before it.
    """
    priced = history.where((F.col("status") == "ok") & F.col("price_date").isNotNull()).select("price_date", "product", "price")
    # The windows without partitions hold one row for each calendar date at most.
    by_date = Window.orderBy("price_date")
    dates = history.where(F.col("price_date").isNotNull()).groupBy("price_date").agg(F.max(F.col("status") == "ok").alias("any"))
    earlier = F.max(F.when(F.col("any"), F.col("price_date"))).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    dates = dates.withColumn("base_date", earlier)
    following = dates.where("any").select("price_date", F.lead("price_date").over(by_date).alias("next_date"))
    # A price closes the link to its own date and opens the one to the next.
    roles = F.explode(F.array(F.struct(F.lit(False).alias("opens"), F.col("price_date").alias("to")),
                              F.struct(F.lit(True).alias("opens"), F.col("next_date").alias("to"))))
    rows = priced.join(following, "price_date").select("product", "price", roles.alias("r")).select(
        "product", "price", "r.opens", F.col("r.to").alias("price_date")).where("price_date IS NOT NULL")
    totals = totals_by(pair_prices(rows, ["price_date"], F.col("opens"), ~F.col("opens")), ["price_date"])
    ok = F.coalesce((F.col("start_total") > 0) & (F.col("end_total") > 0), F.lit(False))
    link = F.when(ok, F.col("end_total").cast("double") / F.col("start_total").cast("double")).otherwise(1.0)
    out = dates.join(totals, "price_date", "left").withColumn("ok", ok).withColumn("link", link)
    out = out.withColumn("index_value", 100 * F.product("link").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    out = out.withColumn("before", F.lag("index_value").over(by_date))
    start = F.when(F.dayofmonth("price_date") == 1, F.col("index_value")).otherwise(F.coalesce("before", "index_value"))
    base = F.first(start).over(Window.partitionBy(cal.month_start("price_date")).orderBy("price_date"))
    return out.select(
        "price_date", "base_date", F.coalesce("matched_products", F.lit(0)).cast("long").alias("matched_products"),
        F.when(F.col("ok"), pct_change(F.col("end_total"), F.col("start_total"))).alias("link_pct"), "index_value",
        _percent(F.col("index_value") / base).alias("month_change_pct"), F.when(F.col("ok"), "ok").otherwise("no_match").alias("status"))
