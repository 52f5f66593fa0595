"""Basket change by shelf category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.keys import product_key
from gondola.functions.money import TOTAL, pct_change
from gondola.operators.basket import basket_change, matched_basket, totals_by

NO_CATEGORY = "sin_categoria"


def product_categories(revision: DataFrame) -> DataFrame:
    """product and category of catalogue lines, in lower case without outer spaces; the highest line_id of a key wins."""
    lines = revision.groupBy(product_key("product_name").alias("product")).agg(F.max_by("category", "line_id").alias("category"))
    return lines.select("product", F.lower(F.trim("category")).alias("category"))


def basket_change_by_category(history: DataFrame, periods: DataFrame, categories: DataFrame) -> DataFrame:
    """Change of each category's matched basket, and its part in the whole basket's change, for periods whose change is ok.

    The contributions of a period's categories add up to the change of its
    whole basket, apart from rounding.
    """
    whole = basket_change(history, periods).where("status = 'ok'").select("period_id", F.col("start_total").alias("whole"))
    matched = matched_basket(history, periods).join(categories, "product", "left")
    matched = matched.withColumn("category", F.coalesce(F.nullif("category", F.lit("")), F.lit(NO_CATEGORY)))
    totals = totals_by(matched, ["period_id", "category"]).join(whole, "period_id")
    moved = F.col("whole") + F.col("end_total") - F.col("start_total")
    return totals.select(
        "period_id", "category", "matched_products", F.col("start_total").cast(TOTAL).alias("start_total"), F.col("end_total").cast(TOTAL).alias("end_total"),
        pct_change(F.col("end_total"), F.col("start_total")).alias("change_pct"), pct_change(moved, F.col("whole")).alias("contribution"))
