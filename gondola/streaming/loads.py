"""Streaming loads into the long stores.

Both loads read their source as a file stream with a declared schema, run
each micro-batch through ``foreachBatch`` and add only the keys the store
does not hold yet, so a row once stored never changes.  Progress is kept in
a checkpoint folder: a restart resumes after the last committed batch, and a
batch replayed after a failure finds its keys already stored and adds
nothing.  The store itself is the state; no streaming state store is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from gondola import schemas
from gondola.functions.keys import product_key, event_order
from gondola.operators import extract
from gondola.sources.store import ParquetStore, append_new_keys


def first_reading_per_key(batch: DataFrame) -> DataFrame:
    """Per (price_date, key), the first reading by (observed_at, reading_id); NaN stored as NULL."""
    keyed = batch.withColumn("product", product_key("product"))
    price = F.when(~F.isnan("price"), F.col("price"))
    return keyed.groupBy("price_date", "product").agg(F.min_by(price, event_order()).alias("price"))


def file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet file stream over a folder of arriving files.

    A single local file is streamed as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _added(spark: SparkSession, store: ParquetStore, batches: list[DataFrame]) -> DataFrame:
    out = spark.createDataFrame([], store.schema)
    for b in batches:
        out = out.unionByName(b)
    return out


def incremental_load(spark: SparkSession, readings_path: str, store: ParquetStore, checkpoint: str,
                     initial: DataFrame | None = None) -> DataFrame:
    """Stream readings into the long store (price_date, product, price); return the rows this run added."""
    store.create(spark, initial)
    added: list[DataFrame] = []

    def load(batch: DataFrame, batch_id: int) -> None:
        added.append(append_new_keys(store, first_reading_per_key(batch), ["price_date", "product"]))

    stream = file_stream(spark, readings_path, schemas.READINGS)
    _run(stream, load, checkpoint)
    return _added(spark, store, added)


def page_observations(batch: DataFrame, lines: DataFrame) -> DataFrame:
    """Observations from the pages of one batch: per (date, url) the lowest page_id with HTML."""
    parsed = extract.parsed_pages(batch)
    fields = F.struct(
        "page_id", "has_container", "unavailable", "shelf_price", "shelf_status", "unit_price", "unit_status"
    )
    chosen = parsed.groupBy("price_date", "url").agg(F.min_by(fields, F.col("page_id")).alias("p")).select(
        "price_date", "url", "p.*"
    )
    rows = chosen.join(lines, "url")
    price, status = extract.observation_status(extract.route_of(F.col("price_kind")), F.lit(True))
    return rows.select("price_date", "product", price.alias("price"), status.alias("status"))


def page_stream_ingest(spark: SparkSession, pages_path: str, catalog: DataFrame, store: ParquetStore,
                       checkpoint: str) -> DataFrame:
    """Stream stored pages into the observation store; return the rows this run added."""
    store.create(spark)
    lines = extract.keyed_catalog(catalog).select("product", "url", "price_kind")
    added: list[DataFrame] = []

    def load(batch: DataFrame, batch_id: int) -> None:
        added.append(append_new_keys(store, page_observations(batch, lines), ["price_date", "product"]))

    stream = file_stream(spark, pages_path, schemas.PAGES)
    _run(stream, load, checkpoint)
    return _added(spark, store, added)
