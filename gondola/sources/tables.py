"""Declared-schema scans of the input tables.

Each table is one Parquet dataset under a folder; column selection and
filters applied by callers reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from gondola import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``name`` from ``folder``; with a schema, columns are read as declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue, every line kept and every value unchanged."""
    return read_table(spark, folder, "basket_catalog", schemas.CATALOG)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_readings", schemas.READINGS)


def product_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_pages", schemas.PAGES)


def loaded_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loaded_history", schemas.LOADED_HISTORY)


def report_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_periods", schemas.PERIODS)


def outbox_sent(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outbox_sent", schemas.OUTBOX)


def wide_history(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy wide export; its product columns vary, so its schema is read from the file."""
    return read_table(spark, folder, "wide_history")


# Column order of the shop's catalogue CSV: name, quantity text, page URL, price kind, portion.
CATALOG_CSV = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity_text", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("price_kind", T.StringType()),
    T.StructField("portion", T.DecimalType(9, 3)),
])


def catalog_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ';'-separated UTF-8 catalogue CSV with a header into the catalogue schema.

    ``catalog_row`` increases with the line's position in the files (a later
    line wins over an earlier one with the same key).  It is 1, 2, 3, ... for
    a file read as one split; a larger file read in several splits gets
    increasing numbers with gaps between splits, which keeps the order.
    """
    raw = (
        spark.read.schema(CATALOG_CSV)
        .option("header", True)
        .option("sep", ";")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return raw.select(
        (F.monotonically_increasing_id() + F.lit(1)).alias("catalog_row"),
        *CATALOG_CSV.fieldNames(),
    )
