"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes, so a
# side is broadcast only when its measured size is under the threshold,
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


def small_broadcasts(spark: SparkSession, limit: int = 1 << 20) -> None:
    """Let joins broadcast only sides of up to ``limit`` bytes; a session with a lower limit keeps it.

    Spark compares the limit with compressed sizes. Ids compress so well that
    10 MB of them, Spark's own limit, take hundreds of MB on the driver.
    """
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", spark.conf.get(BROADCAST_LIMIT).strip().lower()).groups()
    if int(number) * 1024 ** " kmgt".index(unit or " ") > limit:
        spark.conf.set(BROADCAST_LIMIT, str(limit))


def local_session(app: str = "conciliar", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
