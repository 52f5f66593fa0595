"""The remote long table over JDBC.

The remote table holds (price_date, product, price).  A load inserts only the
(date, product) pairs it does not hold: the remote rows of the loaded dates
are read with the date filter pushed into the database query, anti-joined
with the incoming rows, and the rest are inserted in batches.  The first load
creates the table, with a text product column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola import schemas


@dataclass
class JdbcLongTable:
    url: str
    table: str
    properties: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)

    def read_by_date(self, spark: SparkSession, first_date, last_date, partitions: int) -> DataFrame:
        """Read the table in ``partitions`` parallel queries, each over a slice of price_date."""
        return spark.read.jdbc(
            self.url,
            self.table,
            column="price_date",
            lowerBound=str(first_date),
            upperBound=str(last_date),
            numPartitions=partitions,
            properties=self.properties,
        )

    def create(self, spark: SparkSession) -> None:
        """Create the table, empty, where the database does not have it."""
        empty = spark.createDataFrame([], schemas.LONG_PRICE)
        empty.write.jdbc(self.url, self.table, mode="ignore", properties=self.properties)

    def insert_new_pairs(self, incoming: DataFrame, dates: list, staging: str) -> DataFrame:
        """Insert incoming rows of ``dates`` whose (price_date, product) the table lacks; return them.

        ``dates`` are the load's run dates; only those remote rows are read.
        The rows to insert are first written to the shared folder ``staging``
        and inserted from there, so the returned rows are exactly the ones
        sent, even after the insert or a lost executor.
        """
        spark = incoming.sparkSession
        rows = incoming.where(F.col("price_date").isin(dates)).select("price_date", "product", "price")
        # Any fault in reaching the table ends the load here: nothing is sent that was not compared.
        self.create(spark)
        held = self.read(spark).where(F.col("price_date").isin(dates)).select("price_date", "product")
        rows = rows.join(held, ["price_date", "product"], "left_anti")
        props = dict(self.properties)
        props.setdefault("batchsize", "10000")
        rows.write.mode("errorifexists").parquet(staging)
        sent = spark.read.parquet(staging)
        sent.write.jdbc(self.url, self.table, mode="append", properties=props)
        return sent
