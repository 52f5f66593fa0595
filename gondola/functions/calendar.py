"""Calendar facts as columns over any date column.

Dates are always arguments or columns, never the wall clock, so every report
can be recomputed for any past day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, capitalized, January first.
MONTH_NAMES_ES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]


def _c(d: Column | str) -> Column:
    return F.col(d) if isinstance(d, str) else d


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def month_end(d: Column | str) -> Column:
    return F.last_day(_c(d))


def next_month_start(d: Column | str) -> Column:
    return F.add_months(F.trunc(_c(d), "month"), 1)


def week_monday(d: Column | str) -> Column:
    """The Monday on or before d (ISO weeks start on Monday)."""
    return F.date_sub(_c(d), F.weekday(_c(d)))


def is_monday(d: Column | str) -> Column:
    return F.weekday(_c(d)) == 0


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(_c(d))


def month_name_es(d: Column | str) -> Column:
    """Spanish month name of d."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES_ES]), F.month(_c(d)))


def first_monday_of_year(year: Column) -> Column:
    """First Monday on or after 1 January of the given year."""
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    return F.next_day(F.date_sub(jan1, 1), "Mon")


def numbered_week_monday(year: Column, n: Column) -> Column:
    """Monday of week n, counting week 1 from the year's first Monday (not ISO)."""
    return F.date_add(first_monday_of_year(year), (n - F.lit(1)) * F.lit(7))
