"""Reproducible splits, row ordinals and sampling with replacement.

Membership is decided by a seeded hash of the row's content, never by
partition layout, so the same seed and input give the same result whatever
the partitioning.  Where exact counts are needed, rows are ranked within
hash-prefix buckets (uniform by construction) and shifted by per-bucket
offsets that are computed from a table of one row per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are ranked together, about; large tables get more buckets, not larger ones.
ROWS_PER_BUCKET = 250_000
LEAST_BUCKET_BITS = 10


def row_hash(df: DataFrame, seed: int, cols: Sequence[str] | None = None) -> Column:
    """A 64-bit hash of the row's columns, seeded."""
    cols = list(cols) if cols is not None else df.columns
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def unit_interval(h: Column) -> Column:
    """A hash mapped uniformly to [0, 1)."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                 names: Sequence[str] = ("train", "test"), out: str = "split",
                 cols: Sequence[str] | None = None) -> DataFrame:
    """Add `out` naming each row's part; parts have shares close to `weights`.

    Only `cols` decide on a row's part, if given.
    """
    total = float(sum(weights))
    u = unit_interval(row_hash(df, seed, cols))
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    expr = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        expr = F.when(u < F.lit(edge), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def deal(df: DataFrame, parts: int, purpose: str, seed: int = 42, out: str = "part") -> DataFrame:
    """Add `out`, a number from 0 to `parts` - 1: parts of about equal size, with equal rows in the same one.

    `purpose` makes the parts independent of other splits with the same seed.
    """
    h = F.xxhash64(F.lit(purpose), F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn(out, F.pmod(h, F.lit(parts)).cast("int"))


def _bucketed(df: DataFrame, seed: int, cols: Sequence[str] | None) -> DataFrame:
    """Rows with their hash and its first bits, the bucket; the order of rows doesn't depend on how many bits that are."""
    bits = max(LEAST_BUCKET_BITS, (df.count() // ROWS_PER_BUCKET).bit_length())
    return df.withColumn("_h", row_hash(df, seed, cols)).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bits))


def ordinals(df: DataFrame, seed: int = 0, out: str = "row", cols: Sequence[str] | None = None) -> DataFrame:
    """Number rows 0..n-1 in a fixed order (by seeded content hash, then content).

    Rows are ranked inside hash-prefix buckets and shifted by the sizes of
    the buckets before them, so no task has to see the whole table.  Exact
    copies get adjacent numbers.
    """
    cols = list(cols) if cols is not None else df.columns
    b = _bucketed(df, seed, cols)
    sizes = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, acc = [], 0
    for r in sorted(sizes, key=lambda r: r["_b"]):
        offsets.append((r["_b"], acc))
        acc += r["_n"]
    spark = df.sparkSession
    # One row per bucket: some 10 MB for 10**11 rows.
    off = spark.createDataFrame(offsets, "_b long, _off long")
    w = Window.partitionBy("_b").orderBy("_h", *cols)
    return (b.join(F.broadcast(off), "_b")
            .withColumn(out, F.col("_off") + F.row_number().over(w) - 1)
            .drop("_b", "_h", "_off"))


def stratified_split(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Exactly ceil(test_fraction * n) test rows, shared among classes in proportion.

    Each class gets the floor of its share and the leftover rows go to the
    largest fractional parts (ties to the smaller label).  Within a class the
    test rows are those first in seeded hash order.  Only the boundary bucket of
    each class needs a ranking; the other buckets are wholly in or out.
    """
    cols = [c for c in df.columns]
    b = _bucketed(df, seed, cols)
    sizes = b.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n")).collect()
    per_class: dict = {}
    for r in sizes:
        per_class.setdefault(r[label], []).append((r["_b"], r["_n"]))
    n = sum(c for parts in per_class.values() for _, c in parts)
    want = math.ceil(test_fraction * n - 1e-9)
    shares = {k: want * sum(c for _, c in v) / n for k, v in per_class.items()} if n else {}
    quota = {k: math.floor(s) for k, s in shares.items()}
    left = want - sum(quota.values())
    for k in sorted(shares, key=lambda k: (-(shares[k] - quota[k]), k))[:left]:
        quota[k] += 1
    # For each class: buckets wholly in test, the boundary bucket and how many of it.
    rows = []
    for k, parts in per_class.items():
        need = quota[k]
        for bucket, cnt in sorted(parts):
            if need >= cnt:
                rows.append((k, bucket, "all", cnt))
                need -= cnt
            elif need > 0:
                rows.append((k, bucket, "some", need))
                need = 0
            else:
                break
    spark = df.sparkSession
    label_type = df.schema[label].dataType.simpleString()
    # At most one row per class and bucket.
    plan = spark.createDataFrame(rows, f"{label} {label_type}, _b long, _kind string, _take long")
    joined = b.join(F.broadcast(plan), [label, "_b"], "left")
    w = Window.partitionBy(label, "_b").orderBy("_h", *[c for c in cols if c != label])
    boundary = joined.where(F.col("_kind") == "some").withColumn("_r", F.row_number().over(w))
    rest = joined.where(F.col("_kind").isNull() | (F.col("_kind") == "all")).withColumn("_r", F.lit(1))
    both = boundary.unionByName(rest)
    is_test = (F.col("_kind") == "all") | ((F.col("_kind") == "some") & (F.col("_r") <= F.col("_take")))
    return both.withColumn(out, F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).select(*cols, out)


def request_id(seed: int, draw: Column) -> Column:
    """A UUID-shaped id fixed by seed and draw number."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), draw.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def sample_with_replacement(df: DataFrame, n: int | None = None, seed: int = 42,
                            draw: str = "draw", request: str = "request_id") -> DataFrame:
    """`n` independent uniform draws of input rows (copies count separately).

    Rows get fixed ordinals; draw d picks ordinal hash(seed, d) mod rows.  The
    draws and the rows meet in one shuffle join on the ordinal.
    """
    spark = df.sparkSession
    numbered = ordinals(df, seed=seed, out="_ord")
    rows = df.count()
    if n is None:
        n = rows
    if rows == 0 or n == 0:
        return numbered.limit(0).select(F.lit(0).cast("bigint").alias(draw), F.lit("").alias(request), *df.columns)
    draws = spark.range(n).select(
        F.col("id").alias(draw),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(rows)).alias("_ord"),
    )
    return (draws.join(numbered, "_ord")
            .select(draw, request_id(seed, F.col(draw)).alias(request), *df.columns))
