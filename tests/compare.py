"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["basket_catalog", "price_readings", "product_pages", "loaded_history", "wide_history",
          "report_periods", "outbox_sent", "catalog_revision"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x) if not isinstance(x, float) else (False, "f", round(x, 6)) for x in row)


def rows_equal(spark_rows, duck_rows, tol: float = 1e-9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"widths differ at {i}: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
                if abs(u - w) > tol:
                    return False, f"row {i}: {x} vs {y}"
            elif isinstance(w, float) and isinstance(u, (int,)) and not isinstance(u, bool):
                if abs(u - w) > tol:
                    return False, f"row {i}: {x} vs {y}"
            elif u != w:
                return False, f"row {i}: {x} vs {y}"
    return True, ""
