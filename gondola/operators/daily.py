"""Daily prices from the raw reading feed, and the operators over them.

The feed holds replays, same-day re-reads, late arrivals and spelling
variants of product keys.  One aggregate reduces it to the *daily price*: per
(price_date, product key) the first reading by (observed_at, reading_id)
whose price is a number.  The aggregate is a hash aggregate with map-side
combine, so a product holding a large share of all readings collapses to one
row per day in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.keys import product_key, event_order, usable_price
from gondola.functions.money import to_price


def keyed_readings(readings: DataFrame) -> DataFrame:
    """Readings with the product column replaced by its normalized key."""
    return readings.withColumn("product", product_key("product"))


def daily_raw_prices(readings: DataFrame) -> DataFrame:
    """One row per (price_date, key) with any reading.

    ``raw_price`` is the first usable reading's value (0 kept), NULL when the
    key has only NULL or NaN readings that day.
    """
    return daily_raw_prices_keyed(keyed_readings(readings))


def status_of(raw_price: str = "raw_price"):
    """'missing' for no usable value, 'zero' for 0, otherwise 'ok' (negatives included)."""
    p = F.col(raw_price)
    return F.when(p.isNull(), "missing").when(p == 0, "zero").otherwise("ok")


def with_status(daily: DataFrame) -> DataFrame:
    """Status-coded rows: price DECIMAL(18,2) only when ok."""
    return daily.select(
        "price_date",
        "product",
        F.when(F.col("raw_price") != 0, to_price(F.col("raw_price"))).alias("price"),
        status_of().alias("status"),
    )


def history_rows(readings: DataFrame) -> DataFrame:
    """The canonical long history: one status-coded row per (price_date, key)."""
    return with_status(daily_raw_prices(readings))


def priced_rows(readings: DataFrame) -> DataFrame:
    """Daily prices that are actual prices (not 0, not missing); negatives stay."""
    return history_rows(readings).where(F.col("status") == "ok").select("price_date", "product", "price")


def long_prices(readings: DataFrame) -> DataFrame:
    """Daily prices as an export would hold them: a double, 0 kept, NULL when missing."""
    return daily_raw_prices(readings).select("price_date", "product", F.col("raw_price").alias("price"))


# A key is hot when it holds more than 1 / MAX_HOT_KEYS of all readings, so
# there are never more than MAX_HOT_KEYS hot keys.
MAX_HOT_KEYS = 10_000


def first_price_per_product(readings: DataFrame, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Every reading with its key's first usable price of the day and whether the key is matchable.

    Readings are joined to their (price_date, key) daily price.  A single
    (date, key) may hold a large share of the feed, so a key with more than
    1/max_hot_keys of all readings is hot; there are at most max_hot_keys of
    them.  Their daily prices are broadcast, and in the join that follows
    their readings carry a key that spreads them and meets nothing.  The feed
    is read twice: for the daily prices, which are checkpointed, and for the join.
    """
    keys = ["price_date", "product"]
    keyed = keyed_readings(readings)
    # The reading count includes replays; it only decides which keys are hot.
    first = keyed.groupBy(*keys).agg(
        F.min_by(F.col("price"), F.when(usable_price("price"), event_order())).alias("first_price"),
        F.count("*").alias("n"),
    ).checkpoint()
    total = first.select(F.sum("n")).scalar()
    # At most max_hot_keys rows: the broadcast is bounded whatever the input size.
    hot = F.broadcast(first.where(F.col("n") * F.lit(max_hot_keys) > total).select(
        *keys, F.col("first_price").alias("hot_price"), F.lit(True).alias("hot")))
    # Replays are identical rows, so a hash distinct on the needed columns drops them.
    tagged = keyed.select("reading_id", *keys).distinct().join(hot, keys, "left")
    is_hot = F.col("hot").isNotNull()
    tagged = tagged.withColumn("on_date", F.when(~is_hot, F.col("price_date"))).withColumn(
        "on_key", F.when(is_hot, F.col("reading_id").cast("string")).otherwise(F.col("product")))
    others = first.select(F.col("price_date").alias("on_date"), F.col("product").alias("on_key"), "first_price")
    priced = tagged.join(others, ["on_date", "on_key"], "left").withColumn(
        "first_price", F.when(is_hot, F.col("hot_price")).otherwise(F.col("first_price")))
    return priced.select(
        "reading_id",
        "price_date",
        "product",
        "first_price",
        (F.col("first_price").isNotNull() & (F.col("first_price") != 0)).alias("matched"),
    )


def product_period_slice(readings: DataFrame, products: list[str], first_date, last_date) -> DataFrame:
    """History of chosen keys over an inclusive date range.

    The date range is a plain column filter, so it reaches the Parquet scan;
    the key filter runs before the daily aggregate.
    """
    in_range = readings.where(F.col("price_date").between(F.lit(first_date), F.lit(last_date)))
    chosen = keyed_readings(in_range).where(F.col("product").isin(products))
    return with_status(daily_raw_prices_keyed(chosen))


def daily_raw_prices_keyed(keyed: DataFrame) -> DataFrame:
    """``daily_raw_prices`` over readings whose product column is already a key."""
    usable = usable_price("price")
    return keyed.groupBy("price_date", "product").agg(
        F.min_by(F.col("price"), F.when(usable, event_order())).alias("raw_price")
    )


def unavailable_products(readings: DataFrame) -> DataFrame:
    """Per reading date, the keys whose daily price is 0, counted and listed.

    The list is one string per date; it grows with the number of products
    out of stock on that day.
    """
    daily = daily_raw_prices(readings)
    zero = F.col("raw_price") == 0
    return daily.groupBy("price_date").agg(
        F.count_if(zero).alias("unavailable_count"),
        F.array_join(F.sort_array(F.collect_list(F.when(zero, F.col("product")))), ", ").alias("unavailable_list"),
    )


def missing_value_gate(readings: DataFrame) -> DataFrame:
    """Per reading date: keys read, keys with no usable value, and whether the day passes."""
    daily = daily_raw_prices(readings)
    return (
        daily.groupBy("price_date")
        .agg(F.count("*").alias("products"), F.count_if(F.col("raw_price").isNull()).alias("missing"))
        .withColumn("passed", F.col("missing") == 0)
    )


def run_date_rows(readings: DataFrame, run_date) -> DataFrame:
    """The raw readings dated the run date, replays and late arrivals included."""
    return readings.where(F.col("price_date") == F.lit(run_date))


# Row hashes are marked in this many bits: at most 4,097 bitmaps of 4 KB each.
HASH_SLOTS = 2**27


def with_copy_flag(rows: DataFrame) -> DataFrame:
    """The rows with a column ``copied``: true for every row that has an equal one, and for a few others.

    Only the rows' hashes are shuffled.  Those found more than once are marked
    in bitmaps of a fixed total size; a row whose bit is not set has no equal.
    """
    slot = F.pmod(F.xxhash64(*rows.columns), F.lit(HASH_SLOTS))
    repeated = rows.groupBy(F.xxhash64(*rows.columns).alias("hash")).count().where(F.col("count") > 1).select(
        F.pmod("hash", F.lit(HASH_SLOTS)).alias("slot"))
    bitmaps = repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    marked = rows.withColumn("slot", slot).withColumn("bucket", F.bitmap_bucket_number("slot")).join(F.broadcast(bitmaps), "bucket", "left")
    bit = F.bitmap_bit_position("slot").cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return marked.select(*rows.columns, F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False)).alias("copied"))


def history_dedup(readings: DataFrame) -> DataFrame:
    """Rows identical in every column kept once (NaN equals NaN, NULL equals NULL).

    Only rows that may have copies are shuffled and compared; all others stay where they are.
    """
    flagged = with_copy_flag(readings)
    compared = flagged.where("copied").drop("copied").dropDuplicates()
    return flagged.where("NOT copied").drop("copied").unionByName(compared)


def reading_dates(readings: DataFrame) -> DataFrame:
    """Distinct dates that have any reading row; bounded by the calendar."""
    return readings.select("price_date").distinct()


def pivot_wide(readings: DataFrame, products: list[str]) -> DataFrame:
    """One row per reading date, one double column per listed key (0 kept, NULL when none).

    Only the listed keys are aggregated; the date list is a separate one-column
    scan, so the work does not touch the other products' prices.
    """
    chosen = keyed_readings(readings).where(F.col("product").isin(products))
    wide = daily_raw_prices_keyed(chosen).groupBy("price_date").pivot("product", products).agg(F.max("raw_price"))
    return reading_dates(readings).join(wide, "price_date", "left").select("price_date", *products)


def history_sorted(daily_long: DataFrame, partitions: int | None = None) -> DataFrame:
    """The long history in (price_date, product) order with a gap-free 1-based ``pos``.

    Rows are range-partitioned on the order and checkpointed, so partition
    contents are fixed; each row's position is its partition's offset (a
    running sum over the small per-partition counts) plus its index inside the
    partition.  No task ever holds more than one range.
    """
    spark = daily_long.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        daily_long.repartitionByRange(n, "price_date", "product")
        .sortWithinPartitions("price_date", "product")
        .checkpoint()
    )
    indexed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    counts = indexed.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    # One row per partition: the broadcast is bounded by the partition count.
    joined = indexed.join(F.broadcast(offsets), "_part")
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return joined.select(
        (F.col("_offset") + local + F.lit(1)).cast("long").alias("pos"),
        *[c for c in daily_long.columns],
    )
