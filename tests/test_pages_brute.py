"""Page queries against a plain-Python computation over the same tables."""

import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from gondola import queries
from gondola.functions.html_fields import page_fields

from .conftest import data_root


def _folder(name):
    return os.path.join(data_root(), name)


def parse_text(text):
    if text is None:
        return None, "no_price_element"
    m = re.search(r"\$([0-9.,]+)", text)
    if not m:
        return None, "no_number"
    number = m.group(1).replace(".", "").replace(",", ".")
    try:
        value = Decimal(number).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, "bad_number"
    if value == 0:
        return None, "zero"
    return value, "ok"


def key(name):
    return name.replace("Â¢", "¢").replace(" ", "_").lower()


def brute_observations(folder):
    cat = pd.read_parquet(os.path.join(folder, "basket_catalog.parquet"))
    pages = pd.read_parquet(os.path.join(folder, "product_pages.parquet"))
    lines = {}
    for r in cat.sort_values("catalog_row").itertuples():
        lines[key(r.product_name)] = r
    stored = pages[pages.html.notna()].sort_values(["fetched_at", "page_id"])
    chosen = {}
    for p in stored.itertuples():
        chosen.setdefault((p.price_date, p.url), p)
    out = {}
    for d in sorted(pages.price_date.unique()):
        for k, line in lines.items():
            page = chosen.get((d, line.url))
            if page is None:
                out[(d, k)] = (None, "no_page")
                continue
            if line.price_kind not in ("kilo", "unidad"):
                out[(d, k)] = (None, "unknown_type")
                continue
            has, unavailable, shelf, unit = page_fields(page.html)
            if not has:
                out[(d, k)] = (None, "no_container")
            elif unavailable:
                out[(d, k)] = (None, "unavailable")
            else:
                out[(d, k)] = parse_text(unit if line.price_kind == "kilo" else shelf)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_daily_observations_match_plain_python(spark, name):
    folder = _folder(name)
    got = {(r.price_date, r.product): (r.price, r.status)
           for r in queries.daily_observations(spark, folder).collect()}
    want = brute_observations(folder)
    assert len(got) == len(want)
    assert got == {(pd.Timestamp(d).date() if not hasattr(d, "year") else d, k): v for (d, k), v in want.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_price_text_parse_matches_plain_python(spark, name):
    folder = _folder(name)
    got = {r.page_id: (r.shelf_price, r.shelf_status, r.unit_price, r.unit_status)
           for r in queries.price_text_parse(spark, folder).collect()}
    pages = pd.read_parquet(os.path.join(folder, "product_pages.parquet"))
    want = {}
    for p in pages[pages.html.notna()].itertuples():
        _, _, shelf, unit = page_fields(p.html)
        want[p.page_id] = (*parse_text(shelf), *parse_text(unit))
    assert got == want
