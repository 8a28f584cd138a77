"""How many parts the state of a streaming query is kept in."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def one_part_per_core(spark: SparkSession) -> Iterator[None]:
    """Queries that are started inside keep their state in one part per core, never in more than the session's shuffle partitions.

    Every batch opens and saves each part of each state store, however little
    it holds, so parts beyond the cores only lengthen the batch.  A query that
    is restarted keeps the parts of its checkpoint.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
