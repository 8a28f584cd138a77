"""Training, saving, loading and scoring the hit classifiers.

Preprocessing is fitted once on the training rows and its vectors are
checkpointed, so the four classifiers do not refit or recompute it; each
saved model is a `PipelineModel` of the shared fitted stages plus its own
classifier, so it scores raw feature columns by itself.

Scoring many models chains their transforms over one input: after each
model only the input columns and the verdicts so far are kept, so the source
is read once for all models, in batch and in streams alike.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tabflow import presets
from tabflow.operators.features import model_inputs
from tabflow.operators.trees import tree_verdicts


def safe_name(name: str) -> str:
    """Lower case with each non-alphanumeric character replaced by `_`."""
    return re.sub(r"[^0-9a-z]", "_", name.lower())


def classifiers(forest_trees: int | None = None, boosted_rounds: int | None = None) -> list[tuple[str, object]]:
    """The trainer's four classifiers, by display name, on `features`/`label`."""
    forest = dict(presets.FOREST)
    boosted = dict(presets.BOOSTED)
    if forest_trees is not None:
        forest["numTrees"] = forest_trees
    if boosted_rounds is not None:
        boosted["maxIter"] = boosted_rounds
    return [
        ("LogisticRegression", LogisticRegression(featuresCol="features", labelCol="label", **presets.LOGISTIC)),
        ("RandomForest", RandomForestClassifier(featuresCol="features", labelCol="label", **forest)),
        ("GBTClassifier", GBTClassifier(featuresCol="features", labelCol="label", stepSize=0.1, **boosted)),
        ("LinearSVC", LinearSVC(featuresCol="features", labelCol="label", **presets.SVC)),
    ]


def model_dir_name(name: str, prefix: str = presets.MODEL_PREFIX) -> str:
    return f"{prefix}{safe_name(name)}"


def fit_concurrently(vectors: DataFrame, estimators: Sequence[tuple[str, object]]) -> dict:
    """Fit every estimator on the same vectors, by name."""
    return fit_each([(name, est, vectors) for name, est in estimators])


def fit_each(fits: Sequence[tuple[object, object, DataFrame]]) -> dict:
    """Fit every (key, estimator, vectors), each from its own thread; returns the models by key.

    Each fit is a chain of Spark jobs; submitting the chains together lets
    the scheduler run one fit's tasks while another waits on its driver-side
    step, so the wall time approaches the slowest fit rather than the sum.
    Every fit is seeded, so the models equal sequential fits.
    """
    if not fits:
        return {}
    in_session = inheritable_thread_target(fits[0][2].sparkSession)
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        futures = {key: pool.submit(in_session(est.fit), vectors) for key, est, vectors in fits}
        return {key: f.result() for key, f in futures.items()}


# Rows per partition of training vectors.  Iterative learners run a job per
# iteration (a boosted model runs several per round), so partitions below the
# least size only add scheduling cost to every iteration.  From there on every
# core gets a partition, and only then do partitions grow, up to the most.
LEAST_ROWS_PER_TRAINING_PARTITION = 20_000
MOST_ROWS_PER_TRAINING_PARTITION = 100_000


def training_partitions(rows: int, cores: int) -> int:
    """How many partitions so many training vectors are dealt to."""
    return max(1, -(-rows // MOST_ROWS_PER_TRAINING_PARTITION), min(cores, rows // LEAST_ROWS_PER_TRAINING_PARTITION))


def training_vectors(vectors: DataFrame) -> DataFrame:
    """Checkpoint training vectors in partitions sized to their row count and the session's cores."""
    parts = training_partitions(vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism)
    return vectors.repartition(parts).checkpoint(eager=True)


def list_model_paths(spark: SparkSession, model_dir: str, prefix: str = presets.MODEL_PREFIX) -> list[tuple[str, str]]:
    """(name, path) of every `prefix` sub-directory, in name order; plain files
    are skipped.  No directory or no model is an error."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(model_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        raise FileNotFoundError(f"model directory {model_dir} does not exist")
    found = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            found.append((name, st.getPath().toString()))
    if not found:
        raise FileNotFoundError(f"no {prefix}* models in {model_dir}")
    return sorted(found)


def load_models(spark: SparkSession, model_dir: str, prefix: str = presets.MODEL_PREFIX) -> list[tuple[str, PipelineModel]]:
    """Every saved model of `model_dir`, by directory name, loaded once."""
    return [(name, PipelineModel.load(path)) for name, path in list_model_paths(spark, model_dir, prefix)]


def has_probability(model: PipelineModel) -> bool:
    """Whether the model's last stage outputs class probabilities."""
    return model.stages[-1].hasParam("probabilityCol")


def judged(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `_judged`, struct(prediction, margin, score), to rows of model inputs.

    The margin is the raw score for class 1; the score is P(class 1), NULL for
    a model without probabilities.
    """
    *ready, classifier = model.stages
    by_trees = tree_verdicts(classifier)
    if by_trees is not None:
        return PipelineModel(stages=ready).transform(df).withColumn("_judged", by_trees("features"))
    score = vector_to_array("probability")[1] if has_probability(model) else F.lit(None).cast("double")
    return model.transform(df).withColumn("_judged", F.struct(
        F.col("prediction"), vector_to_array("rawPrediction")[1].alias("margin"), score.alias("score")))


def verdict(name: str, margin: bool = False) -> Column:
    """struct(model, prediction, [margin,] score) of a row of `judged`."""
    fields = [F.lit(name).alias("model"), F.col("_judged.prediction").cast("int").alias("prediction")]
    if margin:
        fields.append(F.col("_judged.margin").alias("margin"))
    return F.struct(*fields, F.col("_judged.score").alias("score"))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows to all cores: scoring them costs far more than moving them, and small tables often come in few partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def score_all(df: DataFrame, models: Sequence[tuple[str, PipelineModel]], margin: bool = False,
              out: str = "predictions", features: DataFrame | None = None) -> DataFrame:
    """Add `out`: one verdict per model, in model-name order, over one pass."""
    keep = df.columns
    cur = model_inputs(df)
    extra = [c for c in cur.columns if c not in keep]
    done: list[str] = []
    for i, (name, model) in enumerate(models):
        col = f"_v{i}"
        cur = judged(cur, model).select(*keep, *extra, *done, verdict(name, margin).alias(col))
        done.append(col)
    ordered = [f"_v{i}" for i, _ in sorted(enumerate(models), key=lambda t: t[1][0])]
    return cur.select(*keep, F.array(*[F.col(c) for c in ordered]).alias(out))


def verdict_rows(scored: DataFrame, *keep: str, verdicts: str | Column = "predictions") -> DataFrame:
    """Columns `keep` and one row per verdict of `score_all`.

    Every row has verdicts, so none is added by the outer form.  The inner form
    would first test for an empty list, and run the models once more for each
    field of a verdict to do so.
    """
    return scored.select(*keep, F.inline_outer(verdicts))


def score_one(df: DataFrame, model: PipelineModel, keep: Sequence[str]) -> DataFrame:
    """Columns `keep` plus prediction, margin (raw score for class 1) and score."""
    found = F.col("_judged")
    return judged(model_inputs(df), model).select(*keep, found["prediction"].alias("prediction"), found["margin"].alias("margin"),
                                                  F.coalesce(found["score"], found["margin"]).alias("score"))


def prediction_table(df: DataFrame, name: str, model: PipelineModel, keep: Sequence[str]) -> DataFrame:
    """One model's predictions: columns `keep`, then model, prediction, score."""
    return judged(model_inputs(df), model).select(*keep, verdict(name).alias("_v")).select(*keep, "_v.*")


def union_predictions(tables: Sequence[DataFrame]) -> DataFrame:
    """Per-model prediction tables stacked by column name, duplicates kept."""
    if not tables:
        raise ValueError("no prediction tables to stack")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def round_trip_report(df: DataFrame, fitted: Sequence[tuple[str, PipelineModel]],
                      loaded: Sequence[tuple[str, PipelineModel]]) -> DataFrame:
    """Score `df` with the in-memory models and their reloaded copies in one
    pass and compare per model: rows, rows whose verdicts differ, and the
    largest margin and score gaps.  Both lists must name the same models."""
    if sorted(n for n, _ in fitted) != sorted(n for n, _ in loaded):
        raise ValueError("fitted and loaded models differ")
    both = score_all(score_all(df, fitted, margin=True, out="fitted"), loaded, margin=True, out="loaded")
    pairs = verdict_rows(both, verdicts=F.arrays_zip("fitted", "loaded"))
    f, g = F.col("fitted"), F.col("loaded")
    return pairs.groupBy(g["model"].alias("model")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~(f["prediction"].eqNullSafe(g["prediction"]) & f["margin"].eqNullSafe(g["margin"])
                     & f["score"].eqNullSafe(g["score"]))).alias("differing_rows"),
        F.max(F.abs(f["margin"] - g["margin"])).alias("max_margin_gap"),
        F.max(F.abs(f["score"] - g["score"])).alias("max_score_gap"),
    )
