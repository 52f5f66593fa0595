"""Price text parsing, product keys and the rounding rule."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gondola.functions.keys import display_name, product_key
from gondola.functions.money import midpoint, pct_change, round2
from gondola.functions.price_text import parse_price_text

PRICE_TEXTS = [
    ("$1.234,56", Decimal("1234.56"), "ok"),
    ("$1.234,56.", Decimal("1234.56"), "ok"),
    ("$10,00 antes $20,00", Decimal("10.00"), "ok"),
    ("$12.50", Decimal("1250.00"), "ok"),
    ("$0,00", None, "zero"),
    ("$ 899,00", None, "no_number"),
    ("sin precio", None, "no_number"),
    ("$1,2,3", None, "bad_number"),
    ("$.", None, "bad_number"),
    ("1 kg: $503,03", Decimal("503.03"), "ok"),
    (None, None, "no_price_element"),
    ("$0,005", Decimal("0.01"), "ok"),
]


@pytest.mark.parametrize("text,amount,status", PRICE_TEXTS)
def test_price_text(spark, text, amount, status):
    df = spark.createDataFrame([(text,)], "t string")
    price, st = parse_price_text(F.col("t"))
    row = df.select(price.alias("p"), st.alias("s")).first()
    assert row.s == status
    assert row.p == amount


def test_product_keys(spark):
    names = ["Pan Frances", "Salchich¢n", "SalchichÂ¢n", "LECHE  Entera", "Ñoquis Caseros"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r[0] for r in df.select(product_key("n")).collect()]
    assert keys == ["pan_frances", "salchich¢n", "salchich¢n", "leche__entera", "ñoquis_caseros"]
    shown = df.select(display_name(product_key("n"))).first()[0]
    assert shown == "pan frances"


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["0.125", "1.005", "2.675", "-0.001"]], "v decimal(10,3)")
    got = [r[0] for r in df.select(round2(F.col("v"))).collect()]
    assert got == [0.12, 1.0, 2.68, 0.0]
    assert str(got[-1]) == "0.0"


def test_pct_and_midpoint_exact(spark):
    df = spark.createDataFrame([(Decimal("750.00"), Decimal("850.00")), (Decimal("0.01"), Decimal("0.02"))],
                               "a decimal(18,2), b decimal(18,2)")
    rows = df.select(pct_change(F.col("b"), F.col("a")), midpoint(F.col("a"), F.col("b"))).collect()
    assert rows[0][0] == 13.33 and rows[0][1] == 800.0
    # 0.015 is a half cent: half-even keeps 0.02.
    assert rows[1][0] == 100.0 and rows[1][1] == 0.02
