"""Values that must come through unchanged: tiny and very large amounts, texts in exports, and stores without rows."""

from pyspark.sql import functions as F

from gondola.functions.money import pct_change
from gondola.functions.price_text import parse_price_text
from gondola.sources.csv_io import export_csv, read_csv
from gondola.sources.store import ParquetStore


def test_price_text_rounds_once_and_only_zero_is_zero(spark):
    texts = ["$0,004", "$0,0049999999", "$0,005", "$0,00", "$1.234,565", "$,5", "$12,", "$.", "$1,2,3", "$99999999999999999999", "x", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    amount, status = parse_price_text(F.col("t"))
    got = [(None if r.a is None else str(r.a), r.s) for r in df.select("i", amount.alias("a"), status.alias("s")).orderBy("i").collect()]
    assert got == [("0.00", "ok"), ("0.00", "ok"), ("0.01", "ok"), (None, "zero"), ("1234.57", "ok"), ("0.50", "ok"), ("12.00", "ok"),
                   (None, "bad_number"), (None, "bad_number"), (None, "bad_number"), (None, "no_number"), (None, "no_price_element")]


def test_very_large_totals_have_a_change(spark):
    df = spark.sql("SELECT CAST(180000000000000000 AS DECIMAL(38,2)) AS old, CAST(198000000000000000 AS DECIMAL(38,2)) AS new")
    assert df.select(pct_change(F.col("new"), F.col("old"))).first()[0] == 10.0


def test_exports_keep_texts(spark, tmp_path):
    texts = [" a ", "", None, 'say "x"', "two\nlines", "cr\rlf", "back\\nslash", "\\", "\\e", "a,b", "\t"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, product string")
    export_csv(df, str(tmp_path / "out"))
    assert [r.product for r in read_csv(spark, str(tmp_path / "out"), df.schema).orderBy("i").collect()] == texts


def test_a_store_without_rows_can_be_created_again(spark, tmp_path):
    store = ParquetStore(str(tmp_path / "store"), spark.sql("SELECT DATE'2024-01-01' AS price_date, 'a' AS product").schema)
    store.create(spark)
    store.create(spark)
    assert store.exists(spark) and store.read(spark).count() == 0
    assert not ParquetStore(str(tmp_path / "none"), store.schema).exists(spark)


def test_change_just_above_a_half_rounds_up(spark):
    row = spark.sql("SELECT CAST(1046550.01 AS DECIMAL(38,2)) AS new, CAST(1000000.00 AS DECIMAL(38,2)) AS old")
    more = spark.sql("SELECT CAST(1046450.01 AS DECIMAL(38,2)) AS new, CAST(1000000.00 AS DECIMAL(38,2)) AS old")
    got = row.unionByName(more).select(pct_change(F.col("new"), F.col("old"))).collect()
    assert [r[0] for r in got] == [4.66, 4.65]
