"""The daily jobs: build, load, snapshot, export, migrate and publish.

Every job writes through a store that makes a rerun add nothing, and returns
the rows it wrote as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gondola import schemas
from gondola.operators import daily, extract
from gondola.plans import reports
from gondola.session import fresh_dir
from gondola.sources import csv_io
from gondola.sources.jdbc import JdbcLongTable
from gondola.sources.store import ParquetStore, append_new_keys, without_stored_dates
from gondola.sources.versions import add_version, latest_version

OUTBOX_STORE = T.StructType([*schemas.MESSAGE.fields, T.StructField("queued_at", T.TimestampType())])


def build_history(readings: DataFrame, path: str) -> DataFrame:
    """Write the status-coded long history partitioned by price_date, as the latest version under path."""
    spark = readings.sparkSession
    rows = daily.history_rows(readings).repartitionByRange("price_date", "product")
    built = add_version(spark, path, rows.write.partitionBy("price_date").parquet)
    return spark.read.schema(schemas.OBSERVATION).parquet(built).select(*schemas.OBSERVATION.fieldNames())


def daily_append(incoming: DataFrame, store: ParquetStore, initial: DataFrame | None = None) -> DataFrame:
    """Create the store when absent, then append the incoming dates it does not hold."""
    store.create(incoming.sparkSession, initial)
    return append_new_keys(store, incoming, ["price_date"])


def pair_append(incoming: DataFrame, store: ParquetStore, initial: DataFrame | None = None) -> DataFrame:
    """Create the store when absent, then append the (price_date, product) pairs it does not hold."""
    store.create(incoming.sparkSession, initial)
    return append_new_keys(store, incoming, ["price_date", "product"])


def long_table_append(incoming: DataFrame, run_date: dt.date, target, initial: DataFrame | None = None,
                      staging: str | None = None) -> DataFrame:
    """Insert the run date's rows into the long table, only pairs it does not hold.

    ``target`` is a ``JdbcLongTable`` (the remote database) or a
    ``ParquetStore`` with the same columns.  Other dates are never backfilled.
    The remote insert keeps the rows it sends in the new folder ``staging``,
    by default one in the session's checkpoint folder.
    """
    rows = incoming.where(F.col("price_date") == F.lit(run_date))
    if isinstance(target, JdbcLongTable):
        return target.insert_new_pairs(rows, [run_date], staging or fresh_dir(rows.sparkSession, "remote-insert"))
    return pair_append(rows, target, initial)


def history_snapshot(history: DataFrame, root: str, run_date: dt.date) -> DataFrame:
    """Copy the whole history under snapshot_date = run_date - 1; for that date, this copy then replaces earlier ones."""
    snap_date = run_date - dt.timedelta(days=1)
    # Every task writes its own file into the one folder, no shuffle.
    add_version(history.sparkSession, f"{root}/snapshot_date={snap_date}", history.write.parquet)
    return read_snapshot(history.sparkSession, root, snap_date, history.schema)


def read_snapshot(spark: SparkSession, root: str, snapshot_date: dt.date, schema: T.StructType) -> DataFrame:
    """The last whole copy of the history taken under a snapshot date."""
    copy = spark.read.schema(schema).parquet(latest_version(spark, f"{root}/snapshot_date={snapshot_date}"))
    return copy.select(F.lit(snapshot_date).alias("snapshot_date"), *schema.fieldNames())


def history_csv_export(history: DataFrame, path: str) -> DataFrame:
    """Write the long CSV export anew (header; 0 stays 0, missing is empty) and read it back."""
    csv_io.export_csv(history.select(*schemas.LOADED_HISTORY.fieldNames()), path)
    return csv_io.read_csv(history.sparkSession, path, schemas.LOADED_HISTORY)


def history_exports(readings: DataFrame, long_path: str, wide_path: str, products: list[str]) -> DataFrame:
    """Write the long and the wide CSV exports anew; return the long export read back."""
    spark = readings.sparkSession
    csv_io.export_csv(daily.long_prices(readings), long_path)
    csv_io.export_csv(daily.pivot_wide(readings, products), wide_path)
    return csv_io.read_csv(spark, long_path, schemas.LONG_PRICE)


def read_wide_export(spark, path: str, products: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField("price_date", T.DateType())]
                          + [T.StructField(p, T.DoubleType()) for p in products])
    return csv_io.read_csv(spark, path, schema)


def unpivot_long(wide: DataFrame) -> DataFrame:
    """Distinct wide rows turned into one (wide_id, price_date, product, price) row per product column."""
    products = [c for c in wide.columns if c not in ("wide_id", "price_date")]
    return wide.dropDuplicates().unpivot(["wide_id", "price_date"], products, "product", "price")


def wide_history_migration(wide: DataFrame, path: str) -> DataFrame:
    """Migrate the wide export into the status-coded long history, written to a new folder partitioned by price_date."""
    spark = wide.sparkSession
    long = csv_io.status_coded(unpivot_long(wide).withColumn("price", F.col("price").cast("double")))
    cols = ["wide_id", "price_date", "product", "price", "status"]
    long = long.select(*cols).repartitionByRange("price_date", "product")
    long.write.partitionBy("price_date").parquet(path)
    schema = T.StructType([
        T.StructField("wide_id", T.LongType()), T.StructField("price_date", T.DateType()),
        T.StructField("product", T.StringType()), T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
    ])
    return spark.read.schema(schema).parquet(path).select(*cols)


def missing_class_gate(observations: DataFrame) -> DataFrame:
    """Per date: observations, those in the missing class, and whether the day passes."""
    missing = F.col("status").isin(*schemas.MISSING_STATUSES)
    return (
        observations.groupBy("price_date")
        .agg(F.count("*").alias("products"), F.count_if(missing).alias("missing"))
        .withColumn("passed", F.col("missing") == 0)
    )


def daily_ingest(catalog: DataFrame, pages: DataFrame, store: ParquetStore, work: str,
                 initial: DataFrame | None = None, block_on_missing: bool = False) -> DataFrame:
    """Extract each run date's observations, snapshot, gate and append the dates not yet stored.

    Only pages of dates not yet stored are parsed, once.  If there are any,
    the store is first copied as it is, under the day before the latest of
    them, to ``work/snapshot``.  The gate result of each of these dates is written to
    ``work/gate``; with ``block_on_missing`` a failing date is not loaded, and
    the next run adds another gate result for it.  A
    rerun finds nothing to load and leaves earlier snapshots and gate results as they are.
    """
    spark = catalog.sparkSession
    store.create(spark, initial)
    pages = without_stored_dates(store, pages)
    last_run = pages.agg(F.max("price_date")).first()[0]
    if last_run is None:
        return spark.createDataFrame([], store.schema)
    history_snapshot(store.read(spark), f"{work}/snapshot", last_run)
    extracted = fresh_dir(spark, "observations")
    extract.daily_observations(catalog, pages).write.parquet(extracted)
    observations = spark.read.schema(schemas.OBSERVATION).parquet(extracted)
    gate = missing_class_gate(observations).withColumn("checked_at", F.current_timestamp())
    gate.coalesce(1).write.mode("append").partitionBy("price_date").parquet(f"{work}/gate")
    if block_on_missing:
        passed = missing_class_gate(observations).where("passed").select("price_date")
        observations = observations.join(passed, "price_date", "left_semi")
    return store.append_batch(observations)


def daily_run(catalog: DataFrame, pages: DataFrame, store: ParquetStore, work: str, initial: DataFrame | None = None, k: int = 4) -> DataFrame:
    """Load the run dates that the stored history lacks and report each from it; a rerun loads and reports nothing.

    One row for each new date: the month-to-date change, the k biggest risers
    and fallers, and the products without a price.  Of the store only the new dates
    and the first days of their months are read.
    """
    spark = catalog.sparkSession
    added = daily_ingest(catalog, pages, store, work, initial)
    new = [r.price_date for r in added.select("price_date").distinct().collect()]  # one value for each calendar date at most
    return reports.run_report(store.read(spark).where(F.col("price_date").isin({*new, *(d.replace(day=1) for d in new)})), new, k)


def _unqueued(history: DataFrame, outbox: ParquetStore, first_date, last_date) -> DataFrame:
    """The due messages that the outbox lacks; only dates with a channel to serve are composed."""
    queued = outbox.read(history.sparkSession).select("channel", "report_date").distinct()
    due = reports.unserved_dates(queued, first_date, last_date)
    plan = reports.publication_plan(history, first_date, last_date, due)
    return reports.unqueued_messages(plan, queued).withColumn("queued_at", F.current_timestamp())


def report_publication(history: DataFrame, outbox: ParquetStore, first_date, last_date,
                       initial: DataFrame | None = None) -> DataFrame:
    """Compose every date's messages and append those of (channel, date) pairs not yet queued."""
    spark = history.sparkSession
    outbox.create(spark, initial)
    new = _unqueued(history, outbox, first_date, last_date)
    return outbox.append_batch(new).select(*schemas.MESSAGE.fieldNames())


def outbox_once_per_day(history: DataFrame, outbox: ParquetStore, first_date, last_date,
                        initial: DataFrame | None = None) -> DataFrame:
    """Per (channel, date) not yet queued, the planned message count; appends those messages."""
    spark = history.sparkSession
    outbox.create(spark, initial)
    added = outbox.append_batch(_unqueued(history, outbox, first_date, last_date))
    return added.groupBy("channel", "report_date").agg(F.count("*").cast("int").alias("messages"))
