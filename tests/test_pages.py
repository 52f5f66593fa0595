"""Page fields and the observation status chain on made-up product pages."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gondola import schemas
from gondola.functions.html_fields import page_fields
from gondola.operators import extract

# Invented pages in the shape the shop's product pages have.
BASE = (
    '<html><body><div id="productInfoContainer">'
    "{marker}"
    '<span class="atg_store_newPrice">$450,50</span>'
    '<span class="unit">1 kg: $1.234,56</span>'
    "</div>{after}</body></html>"
)
MARKER = '<div class="product_not_available"></div>'


def page(marker="", after=""):
    return BASE.format(marker=marker, after=after)


NESTED = (
    '<div id="productInfoContainer"><div class="precio-wrap extra">'
    '<span class="big unit">1 kg: <b>$1.234,56</b></span></div></div>'
)
SECOND_CONTAINER = page() + '<div id="productInfoContainer"><span class="unit">1 kg: $9,99</span></div>'
ONLY_LABEL = '<div id="productInfoContainer"><span class="unit_label">1 kg: $5,00</span></div>'
NO_CONTAINER = '<html><body><span class="unit">1 kg: $5,00</span></body></html>'
PADDED = "<script>" + "var x = '<div>';" * 2000 + "</script>" + page()
ENTITIES = '<div id="productInfoContainer"><span class="atg_store_newPrice">&#36;1.000,00&nbsp;</span></div>'


def test_fields_of_base_page():
    assert page_fields(page()) == (True, False, "$450,50", "1 kg: $1.234,56")


def test_marker_inside_and_outside_container():
    assert page_fields(page(marker=MARKER))[1] is True
    assert page_fields(page(after=MARKER))[1] is False


def test_nested_span_second_container_and_label():
    assert page_fields(NESTED) == (True, False, None, "1 kg: $1.234,56")
    assert page_fields(SECOND_CONTAINER)[3] == "1 kg: $1.234,56"
    assert page_fields(ONLY_LABEL) == (True, False, None, None)
    assert page_fields(NO_CONTAINER) == (False, False, None, None)
    assert page_fields(None) is None


def test_padding_and_entities():
    assert page_fields(PADDED) == (True, False, "$450,50", "1 kg: $1.234,56")
    assert page_fields(ENTITIES)[2] == "$1.000,00\xa0"


def _catalog(spark, rows):
    return spark.createDataFrame(rows, schemas.CATALOG)


def _pages(spark, rows):
    t = dt.datetime(2025, 1, 11, 12, 0)
    return spark.createDataFrame(
        [(i, d, url, t + dt.timedelta(minutes=m), html) for i, (d, url, m, html) in enumerate(rows, start=1)],
        schemas.PAGES,
    )


def test_daily_observations_status_chain(spark):
    d1, d2 = dt.date(2025, 1, 11), dt.date(2025, 1, 13)
    catalog = _catalog(spark, [
        (1, "Kilo Base", "-", "u/kilo", "kilo", Decimal("0.5")),
        (2, "Unidad Base", "-", "u/unidad", "unidad", Decimal("0.5")),
        (3, "Out Of Stock", "-", "u/oos", "kilo", None),
        (4, "Pack Thing", "-", "u/pack", "pack", None),
        (5, "No Box", "-", "u/nobox", "unidad", None),
        (6, "Nested", "-", "u/nested", "kilo", None),
        (7, "Label Only", "-", "u/label", "kilo", None),
        (8, "Missing Page", "-", "u/missing", "kilo", None),
        (9, "kilo base", "-", "u/kilo-new", "unidad", None),
    ])
    pages = _pages(spark, [
        (d1, "u/kilo", 0, page()),
        (d1, "u/kilo-new", 0, page()),
        (d1, "u/unidad", 0, page()),
        (d1, "u/unidad", 5, page(marker=MARKER)),
        (d1, "u/oos", 0, page(marker=MARKER)),
        (d1, "u/pack", 0, page()),
        (d1, "u/nobox", 0, NO_CONTAINER),
        (d1, "u/nested", 0, NESTED),
        (d1, "u/label", 0, ONLY_LABEL),
        (d1, "u/missing", 0, None),
        (d2, "u/kilo", 0, page()),
    ])
    obs = {(r.price_date, r.product): (r.price, r.status)
           for r in extract.daily_observations(catalog, pages).collect()}
    # The later line with the same key wins: its URL and kind are used.
    assert obs[(d1, "kilo_base")] == (Decimal("450.50"), "ok")
    assert obs[(d1, "unidad_base")] == (Decimal("450.50"), "ok")
    assert obs[(d1, "out_of_stock")] == (None, "unavailable")
    assert obs[(d1, "pack_thing")] == (None, "unknown_type")
    assert obs[(d1, "no_box")] == (None, "no_container")
    assert obs[(d1, "nested")] == (Decimal("1234.56"), "ok")
    assert obs[(d1, "label_only")] == (None, "no_price_element")
    assert obs[(d1, "missing_page")] == (None, "no_page")
    assert obs[(d2, "kilo_base")] == (None, "no_page")
    assert obs[(d2, "nested")] == (None, "no_page")
    # Two run dates (the 12th has no pages at all) times eight keys.
    assert len(obs) == 16
    failures = extract.extraction_failures(extract.daily_observations(catalog, pages))
    no_page = failures.where((F.col("price_date") == d2) & (F.col("status") == "no_page")).first()
    assert no_page.products == 8 and no_page.product_list == sorted(no_page.product_list)


def test_weighting_is_opt_in(spark):
    catalog = _catalog(spark, [(1, "Unidad Base", "-", "u/unidad", "unidad", Decimal("0.5"))])
    priced = spark.createDataFrame([(dt.date(2025, 1, 11), "unidad_base", Decimal("450.50"))],
                                   "price_date date, product string, price decimal(18,2)")
    row = extract.portion_price(priced, extract.portions(catalog)).first()
    assert row.price == Decimal("450.50") and row.portion_price == Decimal("225.25000")
