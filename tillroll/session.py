"""Spark session defaults used by every job."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic (overflow
# raises), adaptive execution with skew-join splitting for the hot product and
# guest-account keys, and JSON objects with repeated keys accepted (last wins).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's partition also where an aggregate on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Long texts: a batch sent to a Python worker stays small on both sides.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.ui.enabled": "false",
}

# Keys and amounts take 30 to 50 times their compressed size in a task's memory, so
# tasks read small parts of files and shuffles, however large the input is, and a hot
# key's part is split long before Spark's 256 MB.
MOST_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 8 << 20,
}
#: Parts that a shuffle starts with; adaptive execution puts small ones together.
LEAST_PARTITIONS = 240


def build_session(app_name: str = "tillroll", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)
    for key, most in MOST_BYTES.items():
        if _bytes(spark.conf.get(key)) > most:
            spark.conf.set(key, f"{most}b")
    partitions = max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))


def _bytes(size: str) -> int:
    """A size setting such as 64MB, 16m or 1048576b in bytes."""
    number, unit = re.match(r"(\d+)\s*([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    return None
