"""Price text to amount, as column expressions.

The amount is the first run of digits, dots and commas directly after a
'$'.  Dots are thousands marks and the comma is the decimal point, so
'$1.234,56' is 1234.56 and '$12.50' is 1250.00.  A text with no such run has
no number; a run that is not a number afterwards ('$1,2,3') is a bad number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\$([0-9.,]+)"


def parse_price_text(text: Column) -> tuple[Column, Column]:
    """(amount DECIMAL(18,2), status) of a price text column.

    status is no_price_element (NULL text), no_number, bad_number, zero or ok;
    the amount is rounded half-up to cents and non-NULL exactly when ok.
    Only an amount of exactly 0 is zero: '$0,004' is ok and 0.00.
    """
    token = F.regexp_extract(text, TOKEN_PATTERN, 1)
    number = F.replace(F.replace(token, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    # The third decimal alone decides how a decimal number rounds half-up to cents.
    parts = r"^(?=.*[0-9])([0-9]*)\.?([0-9]*)$"
    decimals = F.rpad(F.regexp_extract(number, parts, 2), 3, "0")
    cents = F.concat(F.lit("0"), F.regexp_extract(number, parts, 1), F.lit("."), F.substring(decimals, 1, 2))
    up = F.when(F.substring(decimals, 3, 1) >= "5", F.lit("0.01")).otherwise(F.lit("0")).cast("decimal(3,2)")
    value = F.when(number.rlike(parts), cents.try_cast("decimal(30,2)") + up).try_cast("decimal(18,2)")
    status = (
        F.when(text.isNull(), "no_price_element")
        .when(token == "", "no_number")
        .when(value.isNull(), "bad_number")
        .when(~number.rlike("[1-9]"), "zero")
        .otherwise("ok")
    )
    return F.when(status == "ok", value), status
