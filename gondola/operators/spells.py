"""From when to when each product kept one price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_spells(daily: DataFrame) -> DataFrame:
    """The longest runs of priced dates on which a product kept its price.

    ``daily`` has one raw_price per (price_date, product).  Dates without a price neither
    end a run nor count in it.  After the daily aggregate a product has one row
    for each calendar date at most, so the windows by product stay small
    however many readings it has.
    """
    priced = daily.where((F.col("raw_price") != 0) & F.col("price_date").isNotNull())
    by_date = Window.partitionBy("product").orderBy("price_date")
    starts = ~F.lag("raw_price").over(by_date).eqNullSafe(F.col("raw_price"))
    spells = priced.withColumn("starts", starts).withColumn("spell", F.count_if(F.col("starts")).over(by_date))
    spells = spells.groupBy("product", "spell").agg(
        F.min("price_date").alias("from_date"), F.max("price_date").alias("last_date"), F.count("*").alias("dates"), F.min("raw_price").alias("price"))
    in_order = Window.partitionBy("product").orderBy("spell")
    return spells.select("product", "from_date", "last_date", F.lead("from_date").over(in_order).alias("next_date"), "dates", "price",
                         F.lag("price").over(in_order).alias("previous_price"))
