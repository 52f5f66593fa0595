"""Compare two copies of the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_loaded(loaded: DataFrame) -> DataFrame:
    """price_date, product and price of loaded rows; of rows for the same pair the lowest load_id counts."""
    return loaded.groupBy("price_date", "product").agg(F.min_by("price", "load_id").alias("price"))


def reconcile(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Every (price_date, product) that two histories do not hold alike.

    Both have one row per pair with a raw price.  kind is 'not_loaded' where
    only the local history has the pair, 'not_read' where only the remote one
    has it, and 'differs' where the prices do.  NaN counts as NULL, NULL
    prices are alike, and so are NULL dates or products.  Both sides meet in
    one grouped shuffle, without a join.
    """
    price = F.when(~F.isnan("price"), F.col("price"))
    sides = [side.select("price_date", "product", price.alias("price"), F.lit(is_local).alias("is_local"))
             for side, is_local in ((local, True), (remote, False))]
    is_local = F.col("is_local")
    both = sides[0].unionByName(sides[1]).groupBy("price_date", "product").agg(
        F.bool_or(is_local).alias("in_local"), F.bool_or(~is_local).alias("in_remote"),
        F.max(F.when(is_local, F.col("price"))).alias("local_price"), F.max(F.when(~is_local, F.col("price"))).alias("remote_price"))
    kind = F.when(~F.col("in_remote"), "not_loaded").when(~F.col("in_local"), "not_read").when(
        ~F.col("local_price").eqNullSafe(F.col("remote_price")), "differs")
    return both.select("price_date", "product", kind.alias("kind"), "local_price", "remote_price").where("kind IS NOT NULL")
