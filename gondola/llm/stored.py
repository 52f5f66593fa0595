"""Intermediate tables that outlive the executors which computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.session import fresh_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write df to the session's shared checkpoint folder and read it back; options are the Parquet writer's.

    Later stages start from the files, so a lost executor costs no earlier
    stage, and Spark knows the table's size when it plans the next join.
    """
    return stored_at(df, fresh_dir(df.sparkSession, name), **options)


def stored_at(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write df to a new folder and read it back."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_table(spark: SparkSession, path: str) -> None:
    """Remove a table that the caller has written with ``stored_at`` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
