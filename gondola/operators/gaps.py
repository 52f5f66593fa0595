"""Runs of dates on which a product has no price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def history_gaps(history: DataFrame) -> DataFrame:
    """Per product, each unbroken run of reading dates without a price, and how many are of which kind.

    A product is followed from its own first reading date to the last one of
    the history.  A date counts as zero (out of stock), missing (read without
    a usable number) or absent (not read at all).  Days on which nothing was
    read do not count.  Dates are numbered, so absent ones follow from the
    numbers of the rows around them and no row is made for them.  The rows are
    sorted once; of the priced ones, only those with a gap behind them go on.
    """
    history = history.where(F.col("price_date").isNotNull())
    # One row for each calendar date at most, also in the window without partitions.
    dates = history.select("price_date").distinct().withColumn("number", F.row_number().over(Window.orderBy("price_date")))
    days = dates.select(F.sort_array(F.collect_list("price_date"))).scalar()
    rows = history.join(dates, "price_date").select("product", "status", "number")
    # A priced row opens a stretch that lasts until the next one.
    by_date = Window.partitionBy("product").orderBy("number")
    ok = F.col("status") == "ok"
    placed = rows.select(
        "*", F.count_if(ok).over(by_date).alias("stretch"), F.lead("number").over(by_date).alias("following"),
        F.lead(ok).over(by_date).alias("then_ok"),
    ).withColumn("following", F.coalesce("following", F.size(days) + 1))
    no_gap = ok & F.coalesce("then_ok", F.lit(True)) & (F.col("following") == F.col("number") + 1)
    stretches = placed.where(~no_gap).groupBy("product", "stretch").agg(
        F.min("number").alias("opened"),
        F.max("following").alias("closed"),
        F.count_if(ok).alias("priced"),
        F.count_if(F.col("status") == "zero").alias("zero_dates"),
        F.count_if(F.col("status") == "missing").alias("missing_dates"),
    )
    runs = stretches.select(
        "product", "zero_dates", "missing_dates", (F.col("opened") + F.col("priced")).cast("int").alias("first"),
        (F.col("closed") - 1).alias("last"),
    ).where("first <= last").withColumn("dates", (F.col("last") - F.col("first") + 1).cast("long"))
    return runs.select(
        "product", F.get(days, F.col("first") - 1).alias("gap_start"), F.get(days, F.col("last") - 1).alias("gap_end"), "dates",
        "zero_dates", "missing_dates", (F.col("dates") - F.col("zero_dates") - F.col("missing_dates")).alias("absent_dates"))
