"""Feature preparation fitted on training rows and reused when scoring.

The trainer's recipe is mean imputation, frequency-ordered string indexing
with an extra index for NULL and unseen values, one-hot with that index
dropped, and vector assembly: all MLlib stages, saved with each model.  Exact
median and mode filling serve the baseline (see `baseline`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.operators.quantiles import exact_quantiles

#: Stands for the empty category in fitted stages, whose slots need a name; it sorts first, as the empty one does.
EMPTY_CATEGORY = "\u0000"


def named_category(c: Column) -> Column:
    """A category's text, with EMPTY_CATEGORY for the empty one."""
    return F.when(c == "", EMPTY_CATEGORY).otherwise(c)


def model_inputs(df: DataFrame, numeric: Sequence[str] = presets.TRAINER_NUMERIC_FEATURES,
                 categorical: Sequence[str] = presets.TRAINER_CATEGORICAL_FEATURES) -> DataFrame:
    """The model's input columns with their fixed types: numbers as doubles,
    categories as text.  Absent columns are NULL, so a saved model imputes
    them; profit and ROI are derived when revenue and budget allow."""
    cols = set(df.columns)
    out = [F.col(c) for c in df.columns if c not in set(numeric) | set(categorical)]
    for c in numeric:
        if c in cols:
            out.append(F.col(c).cast("double").alias(c))
        elif c == "profit" and {"revenue", "budget"} <= cols:
            out.append((F.col("revenue") - F.col("budget")).cast("double").alias(c))
        elif c == "roi" and {"revenue", "budget"} <= cols:
            out.append(F.when(F.col("budget") > 0, (F.col("revenue") - F.col("budget")) / F.col("budget"))
                       .cast("double").alias(c))
        else:
            out.append(F.lit(None).cast("double").alias(c))
    for c in categorical:
        out.append((named_category(F.col(c).cast("string")) if c in cols else F.lit(None).cast("string")).alias(c))
    return df.select(out)


def present_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """The columns with at least one non-NULL, non-NaN value (one aggregate)."""
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return []
    x = {c: F.col(c).cast("double") for c in cols}
    row = df.agg(*[F.count(F.when(x[c].isNotNull() & ~F.isnan(x[c]), F.lit(1))).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] > 0]


def trainer_stages(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    """Imputer, StringIndexer, OneHotEncoder and VectorAssembler stages.

    Either list may be empty, but not both.
    """
    if not numeric and not categorical:
        raise ValueError("no features to assemble")
    stages, inputs = [], []
    if numeric:
        imp = [f"{c}_imp" for c in numeric]
        stages.append(Imputer(strategy="mean", inputCols=list(numeric), outputCols=imp))
        inputs += imp
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_ohe", dropLast=True))
        inputs.append(f"{c}_ohe")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return stages


def fit_trainer_preprocessing(train: DataFrame, numeric: Sequence[str] = presets.TRAINER_NUMERIC_FEATURES,
                              categorical: Sequence[str] = presets.TRAINER_CATEGORICAL_FEATURES) -> PipelineModel:
    """Fit the trainer's stages on training rows; all-NULL numeric features are left out."""
    numeric = present_columns(train, numeric)
    categorical = [c for c in categorical if c in train.columns]
    return Pipeline(stages=trainer_stages(numeric, categorical)).fit(train)


def impute_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """`<col>_imp`: the value, or the fitting rows' mean when NULL or NaN."""
    fit_on = fit_on if fit_on is not None else df
    cols = present_columns(fit_on, cols)
    if not cols:
        return df
    model = Imputer(strategy="mean", inputCols=cols, outputCols=[f"{c}_imp" for c in cols]).fit(fit_on)
    return model.transform(df)


def index_category(df: DataFrame, col: str) -> DataFrame:
    """Per distinct value (plus NULL): its row count and StringIndexer index."""
    model = StringIndexer(inputCol=col, outputCol="idx", handleInvalid="keep",
                          stringOrderType="frequencyDesc").fit(df)
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    # A NULL row always appears, with n = 0 when the column has no NULLs.
    null_row = df.sparkSession.createDataFrame([(None, 0)], f"{col} string, n bigint")
    vocab = counts.unionByName(null_row).groupBy(col).agg(F.sum("n").cast("bigint").alias("n"))
    return model.transform(vocab).select(col, "n", F.col("idx").cast("int").alias("idx"))


def one_hot_slots(df: DataFrame, col: str) -> DataFrame:
    """Per index_category row: the slot set by its one-hot vector (NULL for all
    zeros) and the vector width."""
    df = df.withColumn(col, named_category(F.col(col)))
    indexed = index_category(df, col)
    model = OneHotEncoder(inputCol="idx_d", outputCol="v", dropLast=True).fit(
        StringIndexer(inputCol=col, outputCol="idx_d", handleInvalid="keep").fit(df).transform(df))
    enc = model.transform(indexed.withColumn("idx_d", F.col("idx").cast("double")))
    arr = vector_to_array("v")
    return enc.select(
        F.when(F.col(col) == EMPTY_CATEGORY, "").otherwise(F.col(col)).alias(col),
        F.when(F.array_position(arr, 1.0) > 0, F.array_position(arr, 1.0) - 1).cast("int").alias("slot"),
        F.size(arr).alias("width"),
    )


@dataclass
class FillModel:
    """Fill values per column, applied with `coalesce`."""
    values: dict

    def transform(self, df: DataFrame, missing: dict[str, Column] | None = None) -> DataFrame:
        missing = missing or {}
        out = []
        for c in df.columns:
            if c in self.values and self.values[c] is not None:
                is_missing = missing.get(c, F.col(c).isNull())
                out.append(F.when(is_missing, F.lit(self.values[c])).otherwise(F.col(c)).alias(c))
            else:
                out.append(F.col(c))
        return df.select(out)


def fit_median(df: DataFrame, cols: Sequence[str]) -> FillModel:
    """Exact median (even counts average the two middle values) per column."""
    if not cols:
        return FillModel({})
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])))
    rows = exact_quantiles(long, ["column"], "value", 0.5).collect()
    values = {c: None for c in cols}
    values.update({r["column"]: r["quantile"] for r in rows})
    return FillModel(values)


def fit_mode(df: DataFrame, cols: Sequence[str], missing: dict[str, Column] | None = None) -> FillModel:
    """Most frequent present value per column, the smallest on a tie.

    Counted as a grouped aggregation over the long form, so no buffer holds all
    distinct values of a column.
    """
    if not cols:
        return FillModel({})
    missing = missing or {}
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.when(~missing.get(c, F.col(c).isNull()), F.col(c).cast("string")).alias("value"))
        for c in cols])))
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("m"))
    values = {c: None for c in cols}
    values.update({r["column"]: r["m"]["value"] for r in best.collect()})
    return FillModel(values)
