"""Reading the landed tables, and the shared folder jobs write into."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Where a landed table lies: one Parquet file, or a folder of them."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_stream(tables_dir: str, name: str) -> str:
    """The same place for a stream, which takes a single file only by a pattern."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table ``<tables_dir>/<name>.parquet`` with its schema.

    The schema is given, not inferred, so a digits-only tax id keeps its
    leading zeros; the Parquet scan still prunes columns and pushes filters.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


def is_missing_path(error: Exception) -> bool:
    """True when a read failed only because its folder does not exist yet.

    Any other failure (a storage outage, a permission error) must reach the
    caller: reading it as "no data yet" would silently start over from
    empty state.
    """
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written state.

    Taken from ``spark.checkpoint.dir``; every executor can reach it, unlike
    a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/conciliar/{job}/{uuid.uuid4().hex}"


def write_id() -> str:
    """A fresh, time-sortable name for one write attempt.

    Writes go to new folders named by it instead of replacing old ones, so
    no job ever deletes data; readers take the latest attempt.
    """
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
