"""Declared schemas of the raw inputs and of the tables the library writes."""

from __future__ import annotations

from pyspark.sql import types as T

CATALOG = T.StructType([
    T.StructField("catalog_row", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity_text", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("price_kind", T.StringType()),
    T.StructField("portion", T.DecimalType(9, 3)),
])

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LOADED_HISTORY = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

PERIODS = T.StructType([
    T.StructField("period_id", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

OUTBOX = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("queued_at", T.TimestampType()),
])

# Status-coded observation: price is non-NULL exactly when status is 'ok'.
OBSERVATION = T.StructType([
    T.StructField("price_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
])

# Long history as exported or loaded: raw double price, 0 = no price, NULL = missing.
LONG_PRICE = T.StructType([
    T.StructField("price_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

MESSAGE = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Statuses a zero-coded export stores as 0 ("unpriced") and those it leaves empty ("missing").
UNPRICED_STATUSES = ["unavailable", "no_price_element", "no_number", "zero"]
MISSING_STATUSES = ["no_page", "unknown_type", "no_container", "bad_number", "missing"]
