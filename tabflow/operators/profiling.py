"""Column profiling: shape, missing values, numeric inference, per-column
statistics, variance, histograms and correlations.

Every report reads the table in a fixed number of passes, whatever its column
count: one wide aggregate carries the counts for all columns at once.  Only
report rows (one per column) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow import presets
from tabflow.functions import parsing as P
from tabflow.operators.quantiles import exact_quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric_type(dt: T.DataType, booleans: bool = True) -> bool:
    return isinstance(dt, _NUMERIC) or (booleans and isinstance(dt, T.BooleanType))


def numeric_columns(df: DataFrame, booleans: bool = True) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType, booleans)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def missing(c: str, dt: T.DataType, null_tokens: bool = True) -> Column:
    """Missing: NULL, NaN for floating columns, or a null token for text."""
    col = F.col(c)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    if isinstance(dt, T.StringType) and null_tokens:
        return P.is_null_token(col)
    return col.isNull()


def as_number(c: str, dt: T.DataType) -> Column:
    """A numeric or boolean column as a double (booleans 0/1); NaN as NULL."""
    col = F.col(c).cast("double") if not isinstance(dt, T.BooleanType) else F.col(c).cast("int").cast("double")
    return F.when(~F.isnan(col), col)


def _stack(df: DataFrame, cols: Sequence[str], exprs: Sequence[Column], value_type: str) -> DataFrame:
    """Long form (column, value) of several columns, built in one projection."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), e.cast(value_type).alias("value"))
                      for c, e in zip(cols, exprs)])
    return df.select(F.inline(pairs))


def table_overview(df: DataFrame, null_tokens: bool = True) -> DataFrame:
    """position, column, dtype, non_null, n_rows, n_cols for every column."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(~missing(f.name, f.dataType, null_tokens)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("dtype"), F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return agg.select(F.inline(rows), "n_rows").select(
        "position", "column", "dtype", "non_null", "n_rows", F.lit(len(fields)).alias("n_cols")
    )


def missing_rates(df: DataFrame, top: int = 20, null_tokens: bool = True) -> DataFrame:
    """The `top` columns by missing share, highest first, then by name."""
    fields = df.schema.fields
    agg = df.agg(*[F.avg(missing(f.name, f.dataType, null_tokens).cast("double")).alias(f"m{i}")
                   for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("missing_rate"))
                     for i, f in enumerate(fields)])
    long = agg.select(F.inline(rows))
    w = Window.orderBy(F.desc("missing_rate"), F.asc("column"))
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("rank", "column", "missing_rate"))


def infer_numeric(df: DataFrame, threshold: float = 0.85, null_tokens: bool = True) -> DataFrame:
    """Which text columns are numbers written as text.

    For each text column: non_missing values, how many parse as money-style
    numbers, the share, and whether it converts (share >= threshold).
    Other columns and all-missing ones keep parsed and share NULL.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        present = ~missing(f.name, f.dataType, null_tokens)
        aggs.append(F.count_if(present).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(present & P.parse_money(f.name).isNotNull()).alias(f"p{i}"))
    agg = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        text = isinstance(f.dataType, T.StringType)
        n = F.col(f"n{i}")
        parsed = F.when(n > 0, F.col(f"p{i}")) if text else F.lit(None).cast("bigint")
        share = F.when(n > 0, F.col(f"p{i}") / n) if text else F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(f.name).alias("column"), n.alias("non_missing"), parsed.cast("bigint").alias("parsed"),
            share.cast("double").alias("share"),
            F.coalesce(share >= threshold, F.lit(False)).alias("converted"),
        ))
    return agg.select(F.inline(F.array(*rows)))


def apply_inference(df: DataFrame, decisions: DataFrame | dict[str, bool], null_tokens: bool = True) -> DataFrame:
    """The table typed as `infer_numeric` decided: converted columns parse as
    money-style doubles, other text columns have null tokens as NULL."""
    if isinstance(decisions, DataFrame):
        decisions = {r["column"]: r["converted"] for r in decisions.select("column", "converted").collect()}
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            c = P.null_tokens_to_null(F.col(f.name)) if null_tokens else F.col(f.name)
            out.append((P.parse_money(c) if decisions.get(f.name) else c).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(out)


def inferred(df: DataFrame, threshold: float = 0.85) -> DataFrame:
    """`apply_inference` of the table's own `infer_numeric` decisions."""
    return apply_inference(df, infer_numeric(df, threshold))


def column_report(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: dtype, missing count and rate, distinct count and, for
    numbers and booleans, min, max, sample std, median and mean.

    Exact distinct counts come from Spark's distinct-aggregate rewrite in the
    same pass; exact medians from the range-partitioned quantile scan.  With
    `approximate`, distinct counts use one HyperLogLog++ sketch per column
    (relative standard error `rsd`), grouped over the long form so each
    aggregation buffer holds a single sketch, and medians a quantile sketch
    with 1e-4 relative rank error.
    """
    fields = df.schema.fields
    nums = [f for f in fields if is_numeric_type(f.dataType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        miss = missing(f.name, f.dataType, null_tokens=False)
        present = F.when(~miss, F.col(f.name))
        aggs.append(F.count_if(miss).alias(f"m{i}"))
        if not approximate:
            aggs.append(F.count_distinct(present).alias(f"u{i}"))
        if is_numeric_type(f.dataType):
            x = as_number(f.name, f.dataType)
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                     F.avg(x).alias(f"mu{i}")]
            if approximate:
                aggs.append(F.percentile_approx(x, 0.5, 10000).alias(f"md{i}"))
    stats = df.agg(*aggs)
    null = F.lit(None).cast("double")
    rows = []
    for i, f in enumerate(fields):
        num = is_numeric_type(f.dataType)
        rows.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col(f"m{i}").cast("bigint").alias("missing_count"),
            (F.col(f"m{i}") / F.col("_rows")).alias("missing_rate"),
            (F.lit(None) if approximate else F.col(f"u{i}")).cast("bigint").alias("nunique"),
            *[(F.col(f"{p}{i}").cast("double") if num else null).alias(n)
              for p, n in (("lo", "min"), ("hi", "max"), ("sd", "std"))],
            ((F.col(f"md{i}").cast("double") if approximate else null) if num else null).alias("median"),
            (F.col(f"mu{i}") if num else null).alias("mean"),
        ))
    report = stats.select(F.inline(F.array(*rows)))
    if approximate:
        values = [F.when(~missing(f.name, f.dataType, null_tokens=False), F.col(f.name)) for f in fields]
        long = _stack(df, [f.name for f in fields], values, "string")
        sketches = long.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("_u"))
        report = (report.join(sketches, "column", "left")
                  .withColumn("nunique", F.coalesce(F.col("_u"), F.lit(0)).cast("bigint")).drop("_u"))
    if nums and not approximate:
        long = _stack(df, [f.name for f in nums], [as_number(f.name, f.dataType) for f in nums], "double")
        medians = exact_quantiles(long, ["column"], "value", 0.5, out="_median")
        report = (report.join(medians, "column", "left")
                  .withColumn("median", F.coalesce("median", "_median")).drop("_median"))
    w = Window.orderBy(F.desc("missing_rate"), F.desc("nunique"), F.asc("column"))
    return report.withColumn("rank", F.row_number().over(w)).select(
        "rank", "column", "dtype", "missing_count", "missing_rate", "nunique",
        "min", "max", "std", "median", "mean",
    )


def variance_ranking(df: DataFrame, top: int = 15) -> DataFrame:
    """Numeric columns (booleans as 0/1) by sample variance, highest first, NULL last."""
    fields = [f for f in df.schema.fields if is_numeric_type(f.dataType)]
    if not fields:
        return df.sparkSession.createDataFrame([], "rank int, column string, variance double")
    agg = df.agg(*[F.var_samp(as_number(f.name, f.dataType)).alias(f"v{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"v{i}").alias("variance"))
                     for i, f in enumerate(fields)])
    w = Window.orderBy(F.desc_nulls_last("variance"), F.asc("column"))
    return (agg.select(F.inline(rows)).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top).select("rank", "column", "variance"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 40) -> DataFrame:
    """Counts in `bins` equal-width bins from each column's min to max.

    The maximum falls in the last bin; a constant column is widened by 0.5
    each way; empty bins appear with n = 0.  Bounds are one small aggregate;
    the counts one grouped aggregation over the long form.
    """
    spark = df.sparkSession
    schema = "column string, bin int, lo double, hi double, n bigint"
    if not cols:
        return spark.createDataFrame([], schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    values = [as_number(c, types[c]) for c in cols]
    bounds = df.agg(*[F.min(v).alias(f"a{i}") for i, v in enumerate(values)],
                    *[F.max(v).alias(f"b{i}") for i, v in enumerate(values)]).first()
    lo, width = {}, {}
    for i, c in enumerate(cols):
        a, b = bounds[f"a{i}"], bounds[f"b{i}"]
        if a is None:
            continue
        if a == b:
            a, b = a - 0.5, b + 0.5
        lo[c], width[c] = a, (b - a) / bins
    if not lo:
        return spark.createDataFrame([], schema)
    kept = [c for c in cols if c in lo]
    long = _stack(df, kept, [as_number(c, types[c]) for c in kept], "double").where(F.col("value").isNotNull())
    lo_map = F.create_map(*[x for c in kept for x in (F.lit(c), F.lit(lo[c]))])
    w_map = F.create_map(*[x for c in kept for x in (F.lit(c), F.lit(width[c]))])
    b = F.least(F.lit(bins), F.floor((F.col("value") - lo_map[F.col("column")]) / w_map[F.col("column")]) + 1)
    counts = long.groupBy("column", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # The grid has exactly len(kept) * bins rows, so it is safe to broadcast.
    grid = spark.createDataFrame(
        [(c, k, lo[c] + (k - 1) * width[c], lo[c] + (k - 1) * width[c] + width[c])
         for c in kept for k in range(1, bins + 1)],
        "column string, bin int, lo double, hi double",
    )
    return (F.broadcast(grid).join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns over pairwise-present rows.

    NULL with fewer than two such rows or a constant side; the diagonal is 1
    unless NULL, and r(a, b) = r(b, a) exactly.  All pairs in one aggregate.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(cols) if cols is not None else numeric_columns(df)
    schema = "col_a string, col_b string, r double"
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], schema)
    x = {c: as_number(c, types[c]) for c in cols}
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.regr_sxx(x[a], x[a]).alias(f"d{i}"))
        for j in range(i + 1, len(cols)):
            b = cols[j]
            r = F.try_divide(F.regr_sxy(x[b], x[a]), F.sqrt(F.regr_sxx(x[b], x[a]) * F.regr_syy(x[b], x[a])))
            aggs.append(r.alias(f"r{i}_{j}"))
    agg = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(a).alias("col_b"),
                             F.when(F.col(f"d{i}") > 0, F.lit(1.0)).alias("r")))
        for j in range(i + 1, len(cols)):
            b = cols[j]
            r = F.col(f"r{i}_{j}")
            # `greatest` and `least` skip NULLs, so only clamp a present value.
            r = F.when(r.isNotNull() & ~F.isnan(r), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return agg.select(F.inline(F.array(*rows)))


def long_text_columns(df: DataFrame, limit: int = presets.LONG_TEXT_CHARS) -> DataFrame:
    """Text columns with their mean value length; long when above `limit`."""
    cols = text_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, avg_len double, is_long boolean")
    agg = df.agg(*[F.avg(F.length(c)).alias(f"l{i}") for i, c in enumerate(cols)])
    rows = []
    for i, c in enumerate(cols):
        n = F.coalesce(F.col(f"l{i}").cast("double"), F.lit(0.0))
        rows.append(F.struct(F.lit(c).alias("column"), n.alias("avg_len"), (n > limit).alias("is_long")))
    return agg.select(F.inline(F.array(*rows)))


def duplicate_count(df: DataFrame) -> DataFrame:
    """n_rows, n_duplicates (copies after the first of each distinct row) and n_distinct.

    Grouping on every column treats NULL as equal to NULL, unlike a distinct
    count over the columns; partial aggregation keeps the shuffle to one row
    per distinct row and partition.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.sum(F.col("_c") - 1).cast("bigint").alias("n_duplicates"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_duplicates", F.lit(0)).cast("bigint").alias("n_duplicates"),
        "n_distinct",
    )
