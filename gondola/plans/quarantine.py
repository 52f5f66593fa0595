"""Hold back extracted prices that are far from a product's usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.sources.store import ParquetStore, append_new_keys

FACTOR = 10


def suspect_prices(observations: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Priced observations at least factor times their product's usual price, or at most that part of it.

    The usual price is the median over all dates, of two middle prices the
    lower one.  A product has one price for each run date at most, which
    bounds the list that its median is taken from.
    """
    priced = observations.where("status = 'ok'").select("price_date", "product", "price")
    prices = F.sort_array(F.collect_list("price"))
    usual = priced.groupBy("product").agg(F.element_at(prices, F.ceil(F.size(prices) / 2).cast("int")).alias("usual_price"))
    times = F.lit(factor).cast("decimal(5,0)")
    far = (F.col("price") >= F.col("usual_price") * times) | (F.col("price") * times <= F.col("usual_price"))
    return priced.join(usual, "product").where(far).select("price_date", "product", "price", "usual_price")


def load_checked(observations: DataFrame, history: ParquetStore, quarantine: ParquetStore, factor: int = FACTOR) -> DataFrame:
    """Append suspect prices to the quarantine and all other observations to the history; returns the suspects of this load.

    A (price_date, product) that either store holds is not added again.
    """
    spark = observations.sparkSession
    for store in (history, quarantine):
        store.create(spark)
    suspects = suspect_prices(observations, factor)
    held = append_new_keys(quarantine, suspects, ["price_date", "product"])
    others = observations.join(quarantine.read(spark).select("price_date", "product"), ["price_date", "product"], "left_anti")
    append_new_keys(history, others, ["price_date", "product"])
    return held
