"""What the whole basket costs on each day, with old prices standing in for missing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def basket_cost_daily(history: DataFrame, portions: DataFrame) -> DataFrame:
    """Per reading date, the cost of every basket product that has been priced so far, at its last price times its portion.

    ``portions`` (product, portion) is the basket; a product without portion
    counts once.  Each new price is turned into its difference from the
    product's last one, and the differences are summed over the dates.  So a
    product that stays unpriced for months needs no row for each day.
    """
    dates = history.where(F.col("price_date").isNotNull()).select("price_date").distinct()
    priced = history.where((F.col("status") == "ok") & F.col("price_date").isNotNull()).join(portions, "product")
    value = (F.col("price") * F.coalesce("portion", F.lit(1).cast("decimal(9,3)"))).cast("decimal(28,5)")
    before = F.lag("value").over(Window.partitionBy("product").orderBy("price_date"))
    steps = priced.select("price_date", "product", value.alias("value")).withColumn("before", before)
    steps = steps.groupBy("price_date").agg(
        F.count("*").alias("priced"), F.count_if(F.col("before").isNull()).alias("first"),
        F.sum(F.col("value") - F.coalesce("before", F.lit(0).cast("decimal(28,5)"))).alias("step"))
    # One row for each calendar date at most.
    so_far = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    out = dates.join(steps, "price_date", "left").withColumn("products", F.coalesce(F.sum("first").over(so_far), F.lit(0)))
    return out.select(
        "price_date", "products", (F.col("products") - F.coalesce("priced", F.lit(0))).alias("carried"),
        F.when(F.col("products") > 0, F.sum("step").over(so_far)).cast("decimal(38,5)").alias("cost"))
