"""Turn a catalogue revision into the next catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.keys import product_key
from gondola.operators.extract import keyed_catalog


def release_actions(current: DataFrame, revision: DataFrame) -> DataFrame:
    """What happens to each product key of either catalogue: kept, added, moved, held or removed, first rule that applies.

    Prices are read by page address.  A new address is held back when it is
    empty or any line of either catalogue with another key has it too; the
    product then keeps its current address.  Of lines sharing a key the last one
    wins.
    """
    revised = revision.groupBy(product_key("product_name").alias("product")).agg(
        F.max_by(F.struct("url", "category"), "line_id").alias("new")).select("product", "new.*")
    now = keyed_catalog(current).select("product", F.col("url").alias("old_url"), "price_kind", "portion", F.lit(True).alias("in_current"))
    addresses = current.select("url", "product_name").unionByName(revision.select("url", "product_name")).where(F.col("url").isNotNull())
    addresses = addresses.groupBy("url").agg(F.min(product_key("product_name")).alias("low"), F.max(product_key("product_name")).alias("high"))
    shared = addresses.where("low < high").select("url", F.lit(True).alias("shared"))
    both = revised.withColumn("in_revision", F.lit(True)).join(shared, "url", "left").join(now, "product", "full")
    action = (
        F.when(F.col("in_revision").isNull(), "removed")
        .when(F.col("in_current") & F.col("url").eqNullSafe(F.col("old_url")), "kept")
        .when(F.col("url").isNull() | (F.col("url") == "") | F.col("shared"), "held")
        .when(F.col("in_current").isNull(), "added")
        .otherwise("moved"))
    url = F.when(F.col("action").isin("kept", "added", "moved"), F.col("url")).otherwise(F.col("old_url"))
    return both.withColumn("action", action).select("product", "action", url.alias("url"), "price_kind", "portion", "category")


def release_catalog(current: DataFrame, revision: DataFrame, folder: str) -> DataFrame:
    """Write the next catalogue to folder/catalog and the held lines of the revision to folder/held; returns every product's action.

    The next catalogue has every product that is not removed and has an address.
    The current catalogue is only read.  The folder belongs to this release; earlier ones are never replaced.
    """
    spark = current.sparkSession
    actions = release_actions(current, revision)
    actions.write.parquet(f"{folder}/actions")
    actions = spark.read.schema(actions.schema).parquet(f"{folder}/actions")
    actions.where("action <> 'removed' AND url IS NOT NULL").drop("action").write.parquet(f"{folder}/catalog")
    held = actions.where("action = 'held'").select("product")
    lines = revision.withColumn("product", product_key("product_name")).join(held, "product", "left_semi")
    lines.write.parquet(f"{folder}/held")
    return actions
