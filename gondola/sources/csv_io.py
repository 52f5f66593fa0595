"""CSV exports of the history, written whole on each run; the latest one counts.

Unpriced values export as 0 and missing values as an empty field; reading an
export back with the declared schema gives the same rows.  Texts keep their
outer spaces and quotes.  A line break in a text is written as \\n or \\r, so
that every row stays on one line and large files can be read in parts; a
backslash is doubled, and an empty text is \\e.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gondola.functions.money import to_price
from gondola.schemas import UNPRICED_STATUSES
from gondola.sources.versions import add_version, latest_version

_FORMAT = {"header": True, "dateFormat": "yyyy-MM-dd", "escape": '"',
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _on_texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, StringType)})


def _escaped(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return F.when(text == "", "\\e").otherwise(text)


def _restored(text: Column) -> Column:
    plain = text
    for written, read in (("\\\\", "\0"), ("\\n", "\n"), ("\\r", "\r"), ("\0", "\\")):
        plain = F.replace(plain, F.lit(written), F.lit(read))
    return F.when(text == "\\e", "").otherwise(plain)


def export_csv(df: DataFrame, path: str) -> None:
    """Make ``df`` the latest export under ``path``: CSV with a header row, dates as yyyy-MM-dd."""
    add_version(df.sparkSession, path, _on_texts(df, _escaped).write.options(**_FORMAT).csv)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The latest export under ``path``."""
    return _on_texts(spark.read.schema(schema).options(**_FORMAT).csv(latest_version(spark, path)), _restored)


def status_coded(df: DataFrame, price: str = "price") -> DataFrame:
    """Map a raw double price to (price DECIMAL(18,2), status): 0 is 'zero', NULL or NaN 'missing'."""
    p = F.col(price)
    status = F.when(p.isNull() | F.isnan(p), "missing").when(p == 0, "zero").otherwise("ok")
    return df.withColumn("status", status).withColumn(price, F.when(F.col("status") == "ok", to_price(p)))


def export_price(price: str = "price", status: str = "status"):
    """Double price of a status-coded row as exports hold it: the price, 0 when unpriced, NULL when missing."""
    return (
        F.when(F.col(status) == "ok", F.col(price).cast("double"))
        .when(F.col(status).isin(*UNPRICED_STATUSES), F.lit(0.0))
    )
