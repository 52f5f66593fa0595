"""Small input tables built inside tests."""

from __future__ import annotations

import datetime as dt

from gondola import schemas

BASE_TIME = dt.datetime(2024, 1, 1, 11, 30)


def readings(spark, rows):
    """rows: (price_date, product, price) or (price_date, product, price, minutes_after_11_30)."""
    out = []
    for i, r in enumerate(rows, start=1):
        d, product, price = r[0], r[1], r[2]
        minutes = r[3] if len(r) > 3 else i
        observed = dt.datetime.combine(d, dt.time(11, 30)) + dt.timedelta(minutes=minutes)
        out.append((i, observed, d, product, None if price is None else float(price)))
    return spark.createDataFrame(out, schemas.READINGS)


def periods(spark, rows):
    return spark.createDataFrame(rows, schemas.PERIODS)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
