"""Exact quantiles that never hold a whole column in one task.

`percentile` and `median` keep a map of every distinct value in one buffer per
group, which does not survive a column with billions of distinct values.  Here
the work is spread by value range instead:

1. count each distinct (group, value) pair with a partial aggregation;
2. range-partition those counts by (group, value) and checkpoint them, so each
   partition holds one contiguous slice of the sorted values;
3. sum the counts per (partition, group) -- at most partitions + groups rows --
   and turn them into rank offsets on the driver;
4. scan only the partitions that hold a wanted rank, with a running sum inside
   each, and read off the values at the two ranks around the wanted position.

The result is the linearly interpolated quantile: for sorted values
v0..v(m-1) and position p = q (m - 1), v[floor p] + (p - floor p)(v[ceil p] - v[floor p]).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.sources.tables import shared_root


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, q: float,
                    out: str = "quantile", partitions: int | None = None) -> DataFrame:
    """One row per group with its exact interpolated `q` quantile of `value`.

    NULL and NaN values are ignored; a group without values is absent.
    """
    spark = df.sparkSession
    shared_root(spark)
    groups = list(groups)
    v = F.col(value).cast("double")
    counts = (
        df.select(*groups, v.alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        counts.repartitionByRange(max(1, partitions), *groups, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slices = (
        ranged.groupBy("_pid", *groups).agg(F.sum("_c").alias("_n"))
        .orderBy("_pid").collect()
    )
    # Rank offsets of each (partition, group) slice, and each group's size.
    by_group: dict[tuple, list[tuple[int, int, int]]] = {}  # key -> [(pid, offset, size)]
    for r in slices:
        key = tuple(r[g] for g in groups)
        parts = by_group.setdefault(key, [])
        start = parts[-1][1] + parts[-1][2] if parts else 0
        parts.append((r["_pid"], start, r["_n"]))
    wanted = []  # (pid, *key, rank, offset, which, position)
    for key, parts in by_group.items():
        n = parts[-1][1] + parts[-1][2]
        pos = q * (n - 1)
        for which, rank in (("lo", math.floor(pos)), ("hi", math.ceil(pos))):
            for pid, off, size in parts:
                if off <= rank < off + size:
                    wanted.append((pid, *key, rank, off, which, pos))
                    break
    key_fields = [f for f in counts.schema.fields if f.name in groups]
    schema = T.StructType(
        [T.StructField("_pid", T.IntegerType())]
        + [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("_rank", T.LongType()), T.StructField("_off", T.LongType()),
           T.StructField("_which", T.StringType()), T.StructField("_pos", T.DoubleType())]
    )
    targets = spark.createDataFrame(wanted, schema)
    w = Window.partitionBy("_pid", *groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    # The target list has two rows per group, so broadcasting it is bounded.
    scanned = (
        ranged.join(F.broadcast(targets.select("_pid").distinct()), "_pid")
        .withColumn("_cum", F.sum("_c").over(w))
    )
    hits = (
        scanned.join(F.broadcast(targets), ["_pid", *groups], "inner")
        .where((F.col("_off") + F.col("_cum") - F.col("_c") <= F.col("_rank"))
               & (F.col("_rank") < F.col("_off") + F.col("_cum")))
    )
    pivot = hits.groupBy(*groups).agg(
        F.max(F.when(F.col("_which") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_which") == "hi", F.col("_v"))).alias("_hi"),
        F.max(F.when(F.col("_which") == "lo", F.col("_pos") - F.col("_rank"))).alias("_frac"),
    )
    return pivot.select(
        *groups,
        (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias(out),
    )


def exact_quantile_value(df: DataFrame, value: str, q: float) -> float | None:
    """The exact interpolated quantile of one column, as a Python number."""
    rows = exact_quantiles(df.select(F.lit(0).alias("_g"), value), ["_g"], value, q).collect()
    return rows[0]["quantile"] if rows else None
