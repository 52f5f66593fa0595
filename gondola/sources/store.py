"""Append-only Parquet stores that are safe to reload.

Plain Parquet has no MERGE, so a load is an anti-join against what the store
already holds, followed by an append.  Every append is a partition of its
own, ``load=<id>``, inside the date folders.  Its rows count only once the id
is listed under ``_loads``: an append that was cut off stays unseen, and the
next load adds its rows again.  A load returns the rows of its partition, so
the result stays fixed after the store has changed.

The stores assume one writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gondola.session import checkpoint_root

LOAD = StructField("load", StringType())


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        # A folder without rows has no schema to infer, but it is there.
        return error.getCondition() != "PATH_NOT_FOUND"


@dataclass
class ParquetStore:
    """A Parquet table at ``path`` partitioned by ``partition_by``, with a declared schema.

    Writes are range-partitioned on ``order_by`` (the partition column first),
    so every write task gets a balanced, contiguous slice: a few files per
    date folder, and as many parallel writers as the data needs rather than
    one per date.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ("price_date",)
    order_by: tuple[str, ...] = ("price_date", "product")

    @property
    def _finished(self) -> str:
        return f"{self.path}/_loads/finished"

    def _rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(StructType([*self.schema.fields, LOAD])).parquet(self.path)

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self._finished)

    def create(self, spark: SparkSession, initial: DataFrame | None = None) -> None:
        """Create the table when absent, from ``initial`` rows or empty."""
        if not self.exists(spark):
            self.append_batch(initial if initial is not None else spark.createDataFrame([], self.schema))

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all finished loads."""
        finished = F.broadcast(spark.read.schema(StructType([LOAD])).parquet(self._finished))  # one short row for each load
        return self._rows(spark).join(finished, "load", "left_semi").select(*self.schema.fieldNames())

    def append_batch(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as one load and return them as read back."""
        spark, load = rows.sparkSession, f"load-{uuid.uuid4().hex}"
        order = [c for c in self.order_by if c in self.schema.fieldNames()]
        clustered = rows.select(*self.schema.fieldNames()).repartitionByRange(*order).withColumn("load", F.lit(load))
        clustered.write.mode("append").partitionBy(*self.partition_by, "load").parquet(self.path)
        spark.createDataFrame([(load,)], StructType([LOAD])).coalesce(1).write.mode("append").parquet(self._finished)
        return self._rows(spark).where(F.col("load") == load).select(*self.schema.fieldNames())


def without_stored_dates(store: ParquetStore, incoming: DataFrame) -> DataFrame:
    """The incoming rows of dates that the store does not hold; reads no column of the store but the date."""
    held = store.read(incoming.sparkSession).select("price_date").distinct()
    return incoming.join(F.broadcast(held), "price_date", "left_anti")  # one row for each calendar date at most


def append_new_keys(store: ParquetStore, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Append the incoming rows whose ``keys`` the store does not hold; return them.

    With keys ['price_date'] a date already stored is skipped whole, even if
    only partly stored (first write wins); with ['price_date', 'product'] a
    partly stored day is completed.
    """
    if keys == ["price_date"]:
        return store.append_batch(without_stored_dates(store, incoming))
    spark = incoming.sparkSession
    checkpoint_root(spark)
    incoming = incoming.checkpoint()  # read twice: for its dates and for its rows
    # One value for each calendar date at most: only the date folders that the load touches are read.
    dates = [r.price_date for r in incoming.select("price_date").distinct().collect()]
    held = store.read(spark).where(F.col("price_date").isin(dates)).select(*keys)
    return store.append_batch(incoming.join(held, keys, "left_anti"))
