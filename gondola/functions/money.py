"""Money and percent arithmetic with one rounding rule.

Prices are DECIMAL(18,2).  Sums stay exact decimals; percent changes are
computed as exact decimal ratios and rounded half-even to two places, so the
same inputs give the same figure on any engine and at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,2)"
TOTAL = "decimal(38,2)"
_RATIO_OPERAND = "decimal(22,5)"  # leaves the most decimals for the ratio


def to_price(value: Column) -> Column:
    """A raw double price as DECIMAL(18,2); NULL when it does not fit."""
    return value.try_cast(PRICE)


def exact_pct_change(new: Column, old: Column) -> Column:
    """(new / old - 1) * 100 as a decimal; NULL when old is 0 or NULL, or an amount has over 17 digits before the point."""
    return _percent(new.try_cast(_RATIO_OPERAND), old.try_cast(_RATIO_OPERAND))


def _percent(new: Column, old: Column) -> Column:
    return (F.try_divide(new, old) - F.lit(1)) * F.lit(100).cast("decimal(3,0)")


def change_order(new: Column, old: Column) -> Column:
    """A struct that sorts DECIMAL(18,2) prices by new / old exactly; NULL when old is 0 or NULL.

    Long division gives the quotient and 36 decimals.  Two different ratios
    of amounts below 10 ** 18 cents differ by more than 10 ** -36.
    """
    cents, digits = "decimal(18,0)", F.lit(10**18).cast("decimal(19,0)")
    base = F.nullif(F.abs((old * 100).cast(cents)), F.lit(0).cast(cents))
    rest = F.when(old < 0, -new).otherwise(new) * 100
    parts = []
    for name in ("whole", "high", "low"):
        rest = rest.cast("decimal(38,0)")
        parts.append(F.call_function("div", rest, base).alias(name))
        rest = (rest % base).cast(cents) * digits
    return F.when(base.isNotNull(), F.struct(*parts))


def round2(value: Column) -> Column:
    """Round half-even to two places and return a DOUBLE, with -0.0 shown as 0.0."""
    return F.bround(value, 2).cast("double") + F.lit(0.0)


def pct_change(new: Column, old: Column) -> Column:
    """Percent change rounded half-even to two places.

    Totals too large for the exact form are divided as they are, which keeps
    four decimals of the percentage.  The two meet only after rounding: a
    common decimal type would cut the exact one short.
    """
    return F.coalesce(round2(exact_pct_change(new, old)), round2(_percent(new.cast(TOTAL), old.cast(TOTAL))))


def midpoint(start_total: Column, end_total: Column) -> Column:
    """(start + end) / 2 rounded half-even to cents from the exact sum."""
    total = start_total.cast("decimal(38,5)") + end_total.cast("decimal(38,5)")
    return round2(total / F.lit(2).cast("decimal(1,0)"))
