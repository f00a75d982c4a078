"""Session helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints and streaming state.

    Read from the session (``spark.checkpoint.dir``). Only a local session
    without one gets a fresh temporary folder; a cluster must name shared
    storage itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="layercake-checkpoints-"))
    return sc.getCheckpointDir()


@contextmanager
def partitions_for(spark: SparkSession, rows: int, each: int = 250_000) -> Iterator[None]:
    """Within this block a shuffle has a partition for every ``each`` of ``rows``, or the session's number if that is larger.

    So a task's memory stays the same as tables grow. Adaptive execution still joins small partitions.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(int(before), -(-rows // each))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def kept_partitioning(spark: SparkSession) -> Iterator[None]:
    """Within this block adaptive execution is off, so a checkpoint still knows by which columns its rows are partitioned.

    Grouping the checkpoint by these columns then needs no shuffle.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)
