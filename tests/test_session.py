"""Settings that keep the memory of a task from growing with the tables."""

from __future__ import annotations

from tillroll.session import apply_defaults

ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
FILES = "spark.sql.files.maxPartitionBytes"
SKEWED = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_tasks_read_small_parts_whatever_the_session_asks_for(spark):
    session = spark.newSession()
    session.conf.set(ADVISORY, "64MB")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    apply_defaults(session)
    assert [session.conf.get(k) for k in (FILES, ADVISORY, SKEWED, INITIAL)] == [f"{16 << 20}b", f"{8 << 20}b", f"{8 << 20}b", "240"]


def test_smaller_parts_and_more_partitions_are_kept(spark):
    session = spark.newSession()
    session.conf.set(ADVISORY, "8m")
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    apply_defaults(session)
    assert [session.conf.get(k) for k in (ADVISORY, INITIAL)] == ["8m", "1000"]
