"""Biggest risers and fallers per period.

Products of a period are ordered by exact change descending, ties by
product ascending.  Risers are the first k of that order; fallers the last
k, still listed descending so the largest fall comes last.  Both are
``row_number`` filters, which Spark plans as a per-partition group limit
before the shuffle, so at most k rows per period and map task move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.keys import display_name

SIDES = ("risers", "fallers")
PARTS = 64  # parts of a period's products, for reach


def top_movers(changes: DataFrame, ok_periods: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Risers and fallers for each period of ``ok_periods`` (keys, matched_products).

    ``changes`` holds keys, product, change_order and change_pct.  Output:
    keys, side, pos, product, change_pct and the period's matched_products.
    """
    scoped = changes.join(ok_periods.select(*keys, "matched_products"), keys)
    desc = Window.partitionBy(*keys).orderBy(F.col("change_order").desc(), F.col("product").asc())
    asc = Window.partitionBy(*keys).orderBy(F.col("change_order").asc(), F.col("product").desc())
    risers = (
        scoped.withColumn("rn", F.row_number().over(desc))
        .where(F.col("rn") <= k)
        .select(*keys, F.lit("risers").alias("side"), F.col("rn").alias("pos"), "product", "change_pct",
                "matched_products")
    )
    taken = F.least(F.lit(k), F.col("matched_products"))
    fallers = (
        scoped.withColumn("rn", F.row_number().over(asc))
        .where(F.col("rn") <= k)
        .select(
            *keys,
            F.lit("fallers").alias("side"),
            (taken - F.col("rn") + 1).cast("int").alias("pos"),
            "product",
            "change_pct",
            "matched_products",
        )
    )
    return risers.unionByName(fallers).withColumn("pos", F.col("pos").cast("int"))


def _ratio() -> Column:
    return F.try_divide(F.col("end_price").cast("double"), F.col("start_price").cast("double"))


def totals_with_reach(matched: DataFrame, keys: list[str], k: int) -> DataFrame:
    """``totals_by``, and the price ratios that the k biggest risers and fallers at least reach.

    A period's products are dealt into parts.  The k-th highest of the parts'
    highest ratios is not above the k-th highest of all, so ``rise_from`` leaves
    no riser out; ``fall_to`` likewise.  Both are NULL with fewer than k parts.
    """
    parts = matched.groupBy(*keys, F.pmod(F.xxhash64("product"), F.lit(PARTS)).alias("part")).agg(
        F.count("*").alias("n"), F.sum("start_price").alias("start"), F.sum("end_price").alias("end"),
        F.max(_ratio()).alias("high"), F.min(_ratio()).alias("low"))
    return parts.groupBy(*keys).agg(
        F.sum("n").alias("matched_products"), F.sum("start").alias("start_total"), F.sum("end").alias("end_total"),
        F.get(F.sort_array(F.collect_list("high"), asc=False), F.lit(k - 1)).alias("rise_from"),
        F.get(F.sort_array(F.collect_list("low")), F.lit(k - 1)).alias("fall_to"))


def within_reach() -> Column:
    """Whether a matched product can be among the biggest movers, given its period's rise_from and fall_to.

    Ratios are compared as doubles with room for their rounding; a product
    without a ratio, or of a period without a reach, always can.
    """
    room = F.lit(1e-12)
    rises = _ratio() >= F.col("rise_from") - F.abs("rise_from") * room
    falls = _ratio() <= F.col("fall_to") + F.abs("fall_to") * room
    return F.coalesce(rises | falls, F.lit(True))


def contenders(matched: DataFrame, reach: DataFrame, keys: list[str]) -> DataFrame:
    """The matched products that can be among the biggest movers of the periods in ``reach`` (keys, rise_from, fall_to).

    The exact order has to be worked out for these products only.
    """
    return matched.join(reach.select(*keys, "rise_from", "fall_to"), keys).where(within_reach()).select(*matched.columns)


def nonzero_movers(movers: DataFrame) -> DataFrame:
    """Movers without changes that round to 0, with display names; no refill."""
    return movers.where(F.col("change_pct") != 0).withColumn("display_name", display_name("product"))


EMPTY_SIDE_TEXT = {
    "risers": "Ningún producto subió de precio.",
    "fallers": "Ningún producto bajó de precio.",
}


def side_texts(nonzero: DataFrame, keys: list[str]) -> DataFrame:
    """One row per period with movers: count and rendered list for each side.

    Each side holds at most k entries, so the per-period collect is bounded.
    """
    entry = F.struct(F.col("pos"), F.format_string("%s %+.2f%%", F.col("display_name"), F.col("change_pct")).alias("t"))
    cols = []
    for side in SIDES:
        items = F.sort_array(F.collect_list(F.when(F.col("side") == side, entry)))
        cols.append(F.size(items).cast("int").alias(f"{side}_count"))
        cols.append(F.array_join(F.transform(items, lambda x: x["t"]), "; ").alias(f"{side}_text"))
    return nonzero.groupBy(*keys).agg(*cols)


def movers_text(nonzero: DataFrame, ok_periods: DataFrame, keys: list[str]) -> DataFrame:
    """Per ok period: both sides' counts and texts, with a fixed sentence for an empty side."""
    texts = ok_periods.select(*keys).join(side_texts(nonzero, keys), keys, "left")
    out = texts
    for side in SIDES:
        count = F.coalesce(F.col(f"{side}_count"), F.lit(0)).cast("int")
        text = F.when(count > 0, F.col(f"{side}_text")).otherwise(F.lit(EMPTY_SIDE_TEXT[side]))
        out = out.withColumn(f"{side}_count", count).withColumn(f"{side}_text", text)
    return out.select(*keys, "risers_count", "risers_text", "fallers_count", "fallers_text")
