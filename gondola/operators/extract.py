"""Price extraction from stored product pages.

Pages are parsed once, in the task that scans them, by one Arrow-batched
pandas UDF that returns four small fields; only those fields, never the
HTML, cross a shuffle.  Everything after the parse is built-in column
expressions: choosing one page per (date, url), pairing catalogue lines with
their page for every run date, the status chain and price-text parsing.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gondola.functions import html_fields
from gondola.functions.keys import event_order, product_key
from gondola.functions.price_text import parse_price_text

# Ship the parser module with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(html_fields)

PAGE_FIELDS = T.StructType([
    T.StructField("has_container", T.BooleanType()),
    T.StructField("unavailable", T.BooleanType()),
    T.StructField("shelf_text", T.StringType()),
    T.StructField("unit_text", T.StringType()),
])

KINDS = ("kilo", "unidad")


@F.pandas_udf(PAGE_FIELDS)
def _page_fields_udf(html: pd.Series) -> pd.DataFrame:
    rows = [html_fields.page_fields(h) if isinstance(h, str) else None for h in html]
    filled = [r if r is not None else (None, None, None, None) for r in rows]
    return pd.DataFrame(filled, columns=["has_container", "unavailable", "shelf_text", "unit_text"])


def page_fields(html: Column) -> Column:
    """Struct of has_container, unavailable, shelf_text and unit_text for an HTML column."""
    return _page_fields_udf(html)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every page with stored HTML, with its parsed fields and both parsed prices."""
    stored = pages.where(F.col("html").isNotNull())
    parsed = stored.select("page_id", "price_date", "url", "fetched_at", page_fields(F.col("html")).alias("f"))
    shelf_price, shelf_status = parse_price_text(F.col("f.shelf_text"))
    unit_price, unit_status = parse_price_text(F.col("f.unit_text"))
    return parsed.select(
        "page_id",
        "price_date",
        "url",
        "fetched_at",
        F.col("f.has_container").alias("has_container"),
        F.col("f.unavailable").alias("unavailable"),
        F.col("f.shelf_text").alias("shelf_text"),
        F.col("f.unit_text").alias("unit_text"),
        shelf_price.alias("shelf_price"),
        shelf_status.alias("shelf_status"),
        unit_price.alias("unit_price"),
        unit_status.alias("unit_status"),
    )


def availability_flag(pages: DataFrame) -> DataFrame:
    return parsed_pages(pages).select("page_id", "has_container", "unavailable")


def price_per_kilo(pages: DataFrame) -> DataFrame:
    return parsed_pages(pages).select("page_id", "unit_text")


def price_per_unit(pages: DataFrame) -> DataFrame:
    return parsed_pages(pages).select("page_id", "shelf_text")


def price_text_parse(pages: DataFrame) -> DataFrame:
    return parsed_pages(pages).select("page_id", "shelf_price", "shelf_status", "unit_price", "unit_status")


def product_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("catalog_row", "product_name", product_key("product_name").alias("product"))


def keyed_catalog(catalog: DataFrame) -> DataFrame:
    """One line per product key: of lines sharing a key, the highest catalog_row wins."""
    keyed = catalog.withColumn("product", product_key("product_name"))
    line = F.struct("catalog_row", "url", "price_kind", "portion")
    return keyed.groupBy("product").agg(F.max_by(line, F.col("catalog_row")).alias("l")).select(
        "product", "l.catalog_row", "l.url", "l.price_kind", "l.portion"
    )


def catalog_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Keys held by several catalogue lines, with the winning line and their URLs."""
    keyed = catalog.withColumn("product", product_key("product_name"))
    return (
        keyed.groupBy("product")
        .agg(
            F.count("*").alias("lines"),
            F.max("catalog_row").alias("winning_row"),
            F.sort_array(F.collect_set("url")).alias("urls"),
        )
        .where(F.col("lines") >= 2)
    )


def url_conflicts(lines: DataFrame) -> DataFrame:
    """Lines (catalog, line_id, product_name, url) whose url is also held by another product key of their catalogue.

    Pages are attached by url, so such lines would get each other's prices.
    """
    keyed = lines.where(F.col("url").isNotNull()).select("catalog", "line_id", product_key("product_name").alias("product"), "url")
    shared = keyed.groupBy("catalog", "url").agg(F.countDistinct("product").alias("keys_on_url")).where("keys_on_url > 1")
    return keyed.join(shared, ["catalog", "url"]).select("catalog", "line_id", "product", "url", "keys_on_url")


def portions(catalog: DataFrame) -> DataFrame:
    """Basket portion per key (winning line), NULL portion kept."""
    return keyed_catalog(catalog).select("product", "portion")


def for_each_run_date(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Every line repeated once per run date.

    The run dates (one per calendar day at most) are gathered into one
    array by a scalar subquery and exploded on each line, so every output
    row is needed and no cross join is planned.
    """
    dates = pages.select(F.sort_array(F.collect_set("price_date"))).scalar()
    return lines.withColumn("price_date", F.explode(dates))


def chosen_pages(pages: DataFrame) -> DataFrame:
    """One page per (price_date, url): with HTML, earliest by (fetched_at, page_id)."""
    return (
        pages.where(F.col("html").isNotNull())
        .groupBy("price_date", "url")
        .agg(F.min_by(F.col("page_id"), event_order("fetched_at", "page_id")).alias("page_id"))
    )


def route_of(kind: Column) -> Column:
    return F.when(kind.isin(*KINDS), kind)


def page_attach(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Every catalogue line for every run date, with its route and chosen page (or NULL)."""
    lines = catalog.select("catalog_row", "url", "price_kind")
    dated = for_each_run_date(lines, pages)
    return dated.join(chosen_pages(pages), ["price_date", "url"], "left").select(
        "price_date", "catalog_row", "url", "price_kind", route_of(F.col("price_kind")).alias("route"), "page_id"
    )


def observation_status(route: Column, has_page: Column) -> tuple[Column, Column]:
    """(price, status) from the parsed page fields in scope and the line's route."""
    text_status = F.when(route == "kilo", F.col("unit_status")).otherwise(F.col("shelf_status"))
    text_price = F.when(route == "kilo", F.col("unit_price")).otherwise(F.col("shelf_price"))
    status = (
        F.when(~has_page, "no_page")
        .when(route.isNull(), "unknown_type")
        .when(~F.col("has_container"), "no_container")
        .when(F.col("unavailable"), "unavailable")
        .otherwise(text_status)
    )
    return F.when(status == "ok", text_price), status


def chosen_page_results(pages: DataFrame) -> DataFrame:
    """Parsed fields of the chosen page of every (price_date, url).

    The parse runs in the scan stage and the choice is an aggregate over the
    parsed rows, so the HTML is read once and never shuffled.
    """
    parsed = parsed_pages(pages)
    order = F.struct("fetched_at", "page_id")
    fields = F.struct(
        "page_id", "has_container", "unavailable", "shelf_price", "shelf_status", "unit_price", "unit_status"
    )
    return parsed.groupBy("price_date", "url").agg(F.min_by(fields, order).alias("p")).select(
        "price_date", "url", "p.*"
    )


def daily_observations(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """One status-coded observation per run date and catalogue key."""
    lines = keyed_catalog(catalog).select("product", "url", "price_kind")
    dated = for_each_run_date(lines, pages)
    fields = dated.join(chosen_page_results(pages), ["price_date", "url"], "left")
    price, status = observation_status(route_of(F.col("price_kind")), F.col("page_id").isNotNull())
    return fields.select("price_date", "product", price.alias("price"), status.alias("status"))


def extraction_failures(observations: DataFrame) -> DataFrame:
    """Per run date and failure status: count and sorted keys; observations are one per date and key."""
    return (
        observations.where(F.col("status") != "ok")
        .groupBy("price_date", "status")
        .agg(F.count("product").alias("products"), F.sort_array(F.collect_list("product")).alias("product_list"))
    )


def portion_price(priced: DataFrame, portions_by_key: DataFrame) -> DataFrame:
    """Priced rows with price times portion (exact), portion 1 when unknown."""
    weight = F.coalesce(F.col("portion"), F.lit(1).cast("decimal(9,3)"))
    return priced.join(portions_by_key, "product", "left").select(
        "price_date", "product", "price", (F.col("price") * weight).alias("portion_price")
    )
