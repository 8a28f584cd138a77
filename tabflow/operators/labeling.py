"""Hit labels, target choice, class balance and feature roles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow import presets
from tabflow.operators.profiling import is_numeric_type, long_text_columns
from tabflow.operators.quantiles import exact_quantile_value


def threshold_label(df: DataFrame, col: str = presets.RATING_COLUMN, at: float = presets.HIT_RATING,
                    label: str = "label") -> DataFrame:
    """Drop rows without a rating (NaN counts as missing); `label` is 1.0 at or above `at`."""
    if col not in df.columns:
        raise ValueError(f"label source column {col!r} is missing")
    x = F.col(col)
    return (df.where(x.isNotNull() & ~F.isnan(x))
            .withColumn(label, (x >= F.lit(at)).cast("double")))


def pick_target(df: DataFrame, candidates: Sequence[str] = presets.TARGET_CANDIDATES,
                more_than: int = presets.TARGET_MIN_VALUES) -> DataFrame:
    """The first candidate that exists, is numeric and has more than `more_than`
    present values: one row (target_source, non_missing).  None is an error."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in candidates if c in types and is_numeric_type(types[c], booleans=False)]
    if present:
        counts = df.agg(*[F.count(F.when(~F.isnan(F.col(c).cast("double")), F.col(c))).alias(c)
                          for c in present]).first()
        for c in present:
            if counts[c] > more_than:
                return df.sparkSession.createDataFrame(
                    [(c, int(counts[c]))], "target_source string, non_missing bigint")
    raise ValueError(f"no numeric target among {list(candidates)} with more than {more_than} values")


def quantile_label(df: DataFrame, source: str, q: float = presets.TARGET_QUANTILE,
                   approximate: bool = False, keep: Sequence[str] = ("id",)) -> DataFrame:
    """`target_hit` is 1 at or above the table's `q` quantile of `source`, else 0
    (missing values are 0).  The threshold is exact and interpolated unless
    `approximate`, when a quantile sketch with 1e-4 relative rank error is used."""
    x = F.col(source).cast("double")
    x = F.when(~F.isnan(x), x)
    if approximate:
        threshold = df.agg(F.percentile_approx(x, q, 10000)).first()[0]
    else:
        threshold = exact_quantile_value(df.select(x.alias("_x")), "_x", q)
    t = F.lit(threshold).cast("double")
    return df.select(
        *[c for c in keep if c in df.columns],
        x.alias("target_value"), t.alias("threshold"),
        F.coalesce((x >= t).cast("int"), F.lit(0)).alias("target_hit"),
    )


def class_balance(df: DataFrame, label: str = "target_hit") -> DataFrame:
    """Rows and share per class; shares add to 1."""
    from pyspark.sql import Window
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (F.col("n") / total).alias("share"))


def feature_roles(df: DataFrame, target: str, source: str,
                  identifiers: Sequence[str] = presets.IDENTIFIER_COLUMNS,
                  long_limit: int = presets.LONG_TEXT_CHARS) -> DataFrame:
    """A role for every column: target, leak, identifier, long_text, numeric or
    categorical, the first that applies."""
    text = df.drop(target) if target in df.columns else df
    long_cols = {r["column"] for r in long_text_columns(text, long_limit).where("is_long").collect()}
    rows = []
    for f in df.schema.fields:
        c = f.name
        if c == target:
            role = "target"
        elif c == source:
            role = "leak"
        elif c in identifiers:
            role = "identifier"
        elif c in long_cols:
            role = "long_text"
        elif is_numeric_type(f.dataType):
            role = "numeric"
        else:
            role = "categorical"
        rows.append((c, role))
    return df.sparkSession.createDataFrame(rows, "column string, role string")


def roles_of(roles: DataFrame) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for r in roles.collect():
        out.setdefault(r["role"], []).append(r["column"])
    return out


def boolean_as_number(df: DataFrame) -> DataFrame:
    """Booleans as 0/1 doubles so numeric steps treat them as numbers."""
    return df.select([
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
        for f in df.schema.fields
    ])
