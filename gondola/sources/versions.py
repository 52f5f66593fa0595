"""Tables that a job writes anew as a whole, beside their earlier versions.

A version is a folder ``version=<id>`` of its own under the table's path.  It
replaces the earlier ones for readers once it is listed under ``_versions``,
so a write that is cut off leaves the last whole version in use.  Nothing
under the path is ever removed; old versions can be deleted by hand once
nobody reads them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LIST = "version string, written_at timestamp"


def add_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder under ``path``, make it the latest version and return it."""
    version = f"version={uuid.uuid4().hex}"
    write(f"{path}/{version}")
    listed = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], _LIST)
    listed.coalesce(1).write.mode("append").parquet(f"{path}/_versions/finished")
    return f"{path}/{version}"


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the version under ``path`` that was finished last."""
    finished = spark.read.schema(_LIST).parquet(f"{path}/_versions/finished")
    return f"{path}/{finished.agg(F.max_by('version', 'written_at')).first()[0]}"
