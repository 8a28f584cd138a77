"""Feature, training and evaluation jobs for the "is it a hit?" classifiers.

The trainer's path: the raw catalogue becomes a typed feature table (landed
as Parquet), rows with a rating are labelled, split 80/20 by a seeded hash,
and four classifiers are trained on vectors from preprocessing fitted on the
training rows only.  Each model is saved with that preprocessing, so it can
score raw feature columns anywhere.

The baseline's path: the profiled catalogue gets a quantile label, feature
roles, a stratified split, median/mode filling with pooled one-hot, and an
L2 logistic regression on unscaled features.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.functions import parsing as P
from tabflow.operators import baseline, cleaning, features, labeling, metrics, profiling, sampling, training
from tabflow.plans import sqlparts as S
from tabflow.plans.catalog import films, land_parquet
from tabflow.plans.profile import INFERRED_SQL, inferred_films
from tabflow.sources.files import csv_sink, parquet_sink
from tabflow.sources.tables import run_folder, table_version

NUMERIC_FEATURES = presets.TRAINER_NUMERIC_FEATURES


# ---------------------------------------------------------------- feature table

def feature_table(df: DataFrame) -> DataFrame:
    """The trainer's typed features: names normalized, its columns kept in
    order, numbers parsed, release year, profit and ROI added."""
    df = cleaning.select_existing(cleaning.normalize_names(df), presets.TRAINER_COLUMNS)
    out = []
    for c in df.columns:
        if c in ("budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"):
            out.append(P.to_number(c).alias(c))
        else:
            out.append(F.col(c))
    typed = df.select(out)
    if "release_date" in typed.columns:
        typed = typed.withColumn("release_year", F.year(P.parse_date("release_date")))
    if {"revenue", "budget"} <= set(typed.columns):
        typed = typed.withColumn("profit", P.profit("revenue", "budget")) \
                     .withColumn("roi", P.roi("revenue", "budget"))
    return typed


def feature_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalogue -> typed feature table, landed as Parquet (overwriting)."""
    path = parquet_sink(feature_table(films(spark, tables_dir)), f"{run_folder(spark, 'feature_etl')}/features")
    return spark.read.parquet(path)


_D = S.date("release_date")
FEATURE_ETL_SQL = f"""
SELECT title, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, original_language,
       release_year, revenue - budget AS profit, CASE WHEN budget > 0 THEN (revenue - budget) / budget END AS roi
FROM (SELECT title, release_date, {S.number('budget')} AS budget, {S.number('revenue')} AS revenue,
             {S.number('runtime')} AS runtime, {S.number('popularity')} AS popularity,
             {S.number('vote_average')} AS vote_average, {S.number('vote_count')} AS vote_count,
             original_language, CAST(year({_D}) AS INTEGER) AS release_year FROM films_raw) t
"""
_ETL_DOUBLE = f"""
SELECT * REPLACE (CAST(release_year AS DOUBLE) AS release_year) FROM ({FEATURE_ETL_SQL}) e
"""


# ---------------------------------------------------------------- trained models

@dataclass
class HitTraining:
    """Everything one training run shares: the landed feature table, the split,
    the fitted preprocessing and the models trained so far."""
    folder: str
    features: DataFrame
    split: DataFrame
    preprocessing: PipelineModel
    vectors: DataFrame
    models: dict = field(default_factory=dict)

    @property
    def model_dir(self) -> str:
        return f"{self.folder}/models"

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test").drop("split")

    def fit(self, names: list[str], estimators: dict) -> None:
        todo = [(name, estimators[name]) for name in names if name not in self.models]
        fitted_all = training.fit_concurrently(self.vectors, todo)
        for name, _ in todo:
            fitted = fitted_all[name]
            model = PipelineModel(stages=list(self.preprocessing.stages) + [fitted])
            path = f"{self.model_dir}/{training.model_dir_name(name)}"
            model.save(path)
            self.models[name] = (path, model)


_RUNS: dict = {}
MODEL_NAMES = ("LogisticRegression", "RandomForest", "GBTClassifier", "LinearSVC")


def hit_training(spark: SparkSession, tables_dir: str, names=MODEL_NAMES) -> HitTraining:
    """Train the named classifiers, once per session and state of the catalogue."""
    key = (id(spark), table_version(spark, tables_dir, "films_raw"))
    run = _RUNS.get(key)
    if run is None:
        folder = run_folder(spark, "hit_models")
        feats = spark.read.parquet(parquet_sink(feature_table(films(spark, tables_dir)), f"{folder}/features"))
        labelled = labeling.threshold_label(feats)
        split_path = parquet_sink(sampling.random_split(labelled, (0.8, 0.2), presets.SPLIT_SEED), f"{folder}/split")
        split = spark.read.parquet(split_path)
        train = features.model_inputs(split.where(F.col("split") == "train"))
        pre = features.fit_trainer_preprocessing(train)
        vectors = training.training_vectors(pre.transform(train).select("features", "label"))
        run = HitTraining(folder, feats, split, pre, vectors)
        _RUNS[key] = run
    run.fit(list(names), dict(training.classifiers()))
    return run


def _scored_test(run: HitTraining, name: str) -> DataFrame:
    _, model = run.models[name]
    return training.score_one(run.test, model, ["label"])


def _classifier_query(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    run = hit_training(spark, tables_dir, [name])
    return _scored_test(run, name).select("label", F.col("prediction").cast("double"), "score")


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression: test rows with label, prediction and P(hit)."""
    return _classifier_query(spark, tables_dir, "LogisticRegression")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """300-tree forest: test rows with label, prediction and P(hit)."""
    return _classifier_query(spark, tables_dir, "RandomForest")


def boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """150-round boosted trees: test rows with label, prediction and P(hit)."""
    return _classifier_query(spark, tables_dir, "GBTClassifier")


def linear_svc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM: test rows with label, prediction and the signed margin."""
    return _classifier_query(spark, tables_dir, "LinearSVC")


def _evaluate(run: HitTraining, names=MODEL_NAMES) -> DataFrame:
    """Score the test rows once with every saved model, then derive all metrics."""
    spark = run.split.sparkSession
    wanted = {training.model_dir_name(n) for n in names}
    models = [(name, model) for name, model in training.load_models(spark, run.model_dir) if name in wanted]
    scored = training.verdict_rows(training.score_all(training.spread(run.test), models, margin=True), "label")
    scored = scored.checkpoint(eager=True)
    counts = scored.groupBy("model").agg(
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
    )
    aucs = [(m, metrics.roc_auc_value(scored.where(F.col("model") == m), "label", "margin")) for m, _ in models]
    auc = spark.createDataFrame(aucs, "model string, auc double")
    return metrics.metrics_from_counts(counts).join(auc, "model").select(
        "model", "tp", "tn", "fp", "fn", "auc", "accuracy", "precision", "recall", "f1")


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, exact ROC area and class-1 metrics of each saved model."""
    return _evaluate(hit_training(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and evaluate the four classifiers on one split; the results
    are written as a headed CSV beside the models."""
    run = hit_training(spark, tables_dir)
    ev = _evaluate(run)
    paths = spark.createDataFrame(
        [(training.model_dir_name(n), n, run.models[n][0]) for n in MODEL_NAMES],
        "key string, model string, model_path string")
    results = paths.join(ev.withColumnRenamed("model", "key"), "key").select(
        "model", "model_path", "auc", "accuracy", "precision", "recall", "f1")
    csv_sink(results, f"{run.folder}/results")
    return results


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature-table row scored by every saved model in one pass."""
    run = hit_training(spark, tables_dir)
    models = training.load_models(spark, run.model_dir)
    numbered = sampling.ordinals(run.features, seed=0, out="row")
    scored = training.score_all(numbered, models, margin=True)
    return training.verdict_rows(scored, "row").select(
        "row", "model", F.col("prediction").cast("int"), "margin", "score")


def union_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved model's predictions for every feature-table row as its own
    table, stacked by column name with duplicates kept.

    The numbered rows are landed once, so every model scans the same rows
    with the same numbers instead of re-ranking them.
    """
    run = hit_training(spark, tables_dir)
    models = training.load_models(spark, run.model_dir)
    folder = run_folder(spark, "union_predictions")
    rows = spark.read.parquet(parquet_sink(sampling.ordinals(run.features, seed=0, out="row"), f"{folder}/rows"))
    return training.union_predictions(
        [training.prediction_table(rows, name, model, ["row"]) for name, model in models])


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model reloaded from disk against the model it was saved
    from, on the held-out rows: rows compared, rows whose prediction, margin
    or score differ, and the largest gaps, with the saved path."""
    run = hit_training(spark, tables_dir)
    fitted = [(training.model_dir_name(n), run.models[n][1]) for n in MODEL_NAMES]
    report = training.round_trip_report(training.spread(run.test), fitted, training.load_models(spark, run.model_dir))
    paths = spark.createDataFrame(training.list_model_paths(spark, run.model_dir), "model string, model_path string")
    return report.join(F.broadcast(paths), "model").select(
        "model", "model_path", "rows", "differing_rows", "max_margin_gap", "max_score_gap")


# ---------------------------------------------------------------- feature fits

def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-filled numeric features of the feature table (`<col>_imp`)."""
    feats = features.model_inputs(feature_table(films(spark, tables_dir)))
    filled = features.impute_mean(feats, NUMERIC_FEATURES)
    return filled.select([c for c in (f"{n}_imp" for n in NUMERIC_FEATURES) if c in filled.columns])


IMPUTE_MEAN_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, avg({c}) OVER ()) AS {c}_imp" for c in NUMERIC_FEATURES) + f" FROM ({_ETL_DOUBLE}) f"


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric catalogue columns with NULLs filled by the exact median."""
    df = inferred_films(spark, tables_dir)
    cols = [c for c in profiling.numeric_columns(df) if c != "id"]
    return features.fit_median(df, cols).transform(df).select("id", *cols)


IMPUTE_MEDIAN_SQL = f"WITH inferred AS ({INFERRED_SQL}) SELECT id, " + ", ".join(
    f"coalesce({c}, median({c}) OVER ()) AS {c}" for c in presets.NUMERIC_TEXT_COLUMNS) + " FROM inferred"

_MODE_COLUMNS = ("original_language", "adult", "video", "release_date")


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns with missing values (null tokens on) filled by the mode."""
    df = films(spark, tables_dir).select("id", *_MODE_COLUMNS)
    missing = {c: P.is_null_token(F.col(c)) for c in _MODE_COLUMNS}
    return features.fit_mode(df, list(_MODE_COLUMNS), missing).transform(df, missing)


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM films_raw WHERE NOT {S.null_token(c)} GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


IMPUTE_MODE_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN {S.null_token(c)} THEN {_mode_sql(c)} ELSE {c} END AS {c}" for c in _MODE_COLUMNS) + " FROM films_raw"


def index_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language categories by falling frequency, NULL at the extra index."""
    return features.index_category(films(spark, tables_dir).select("original_language"), "original_language")


INDEX_CATEGORY_SQL = """
WITH c AS (SELECT original_language, count(*) AS n FROM films_raw GROUP BY original_language),
k AS (SELECT count(*) AS k FROM c WHERE original_language IS NOT NULL)
SELECT original_language, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY n DESC, original_language) - 1 AS INTEGER) AS idx
FROM c WHERE original_language IS NOT NULL
UNION ALL
SELECT NULL, CAST(coalesce((SELECT n FROM c WHERE original_language IS NULL), 0) AS BIGINT), CAST(k AS INTEGER) FROM k
"""


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-hot slot and width for each indexed language."""
    return features.one_hot_slots(films(spark, tables_dir).select("original_language"), "original_language")


ONE_HOT_SQL = f"""
WITH i AS ({INDEX_CATEGORY_SQL}), k AS (SELECT count(*) AS k FROM i WHERE original_language IS NOT NULL)
SELECT original_language, CASE WHEN idx < k THEN idx END AS slot, CAST(k AS INTEGER) AS width FROM i, k
"""


def one_hot_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode-filled languages one-hot encoded with rare ones pooled."""
    df = films(spark, tables_dir).select("original_language")
    missing = {"original_language": P.is_null_token(F.col("original_language"))}
    filled = features.fit_mode(df, ["original_language"], missing).transform(df, missing)
    return baseline.pooled_vocabulary(filled, "original_language")


ONE_HOT_POOLED_SQL = f"""
WITH f AS (SELECT CASE WHEN {S.null_token('original_language')} THEN {_mode_sql('original_language')}
                  ELSE original_language END AS original_language FROM films_raw),
c AS (SELECT original_language, count(*) AS n FROM f WHERE original_language IS NOT NULL GROUP BY 1),
nf AS (SELECT count(*) FILTER (WHERE n >= 10) AS f, count(*) FILTER (WHERE n < 10) AS r FROM c),
s AS (SELECT original_language, n, CASE WHEN n >= 10 THEN
        row_number() OVER (PARTITION BY n >= 10 ORDER BY original_language) - 1 END AS slot FROM c)
SELECT original_language, CAST(n AS BIGINT) AS n,
       CAST(CASE WHEN n >= 10 THEN slot ELSE (SELECT f FROM nf) END AS INTEGER) AS slot,
       n < 10 AS pooled, CAST((SELECT f + CASE WHEN r > 0 THEN 1 ELSE 0 END FROM nf) AS INTEGER) AS width
FROM s
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-filled numeric features then the language one-hot, as one array."""
    feats = features.model_inputs(feature_table(films(spark, tables_dir)))
    model = features.fit_trainer_preprocessing(feats)
    return model.transform(feats).select(vector_to_array("features").alias("features"))


ASSEMBLE_FEATURES_SQL = f"""
WITH f AS ({_ETL_DOUBLE}), i AS ({INDEX_CATEGORY_SQL.replace('films_raw', 'f')}),
k AS (SELECT count(*) AS k FROM i WHERE original_language IS NOT NULL),
x AS (SELECT {", ".join(f"coalesce(f.{c}, avg(f.{c}) OVER ())" + f" AS {c}" for c in NUMERIC_FEATURES)}, i.idx
      FROM f LEFT JOIN i ON i.original_language = f.original_language)
SELECT list_concat([{", ".join(NUMERIC_FEATURES)}],
       list_transform(range(0, (SELECT k FROM k)), lambda s: CASE WHEN s = idx THEN 1.0 ELSE 0.0 END)) AS features
FROM x
"""


# ---------------------------------------------------------------- splits and sampling

def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled films split 80/20 by a seeded hash of each row."""
    df = films(spark, tables_dir).select("id", P.to_number("vote_average").alias("vote_average"))
    return sampling.random_split(labeling.threshold_label(df), (0.8, 0.2), presets.SPLIT_SEED)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly a fifth of labelled films held out, each class in proportion."""
    df = films(spark, tables_dir).select("id", P.to_number("vote_average").alias("vote_average"))
    labelled = labeling.threshold_label(df).select("id", "label")
    return sampling.stratified_split(labelled, "label", presets.TEST_FRACTION, presets.SPLIT_SEED)


def sample_requests(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """n uniform draws with replacement, each with a fresh request id."""
    drawn = sampling.sample_with_replacement(films(spark, tables_dir), n, presets.SPLIT_SEED)
    return drawn.select("draw", "request_id", F.col("id").alias("source_id"))


# ---------------------------------------------------------------- automatic baseline

@dataclass
class Baseline:
    """The saved baseline and its scored test rows."""
    folder: str
    scored: DataFrame

    @property
    def model_path(self) -> str:
        return f"{self.folder}/model"


_BASELINES: dict = {}


def baseline_inputs(spark: SparkSession, tables_dir: str):
    """The labelled, role-assigned and stratified-split catalogue."""
    # Every step from here on reads the catalogue again; its text is turned into numbers only once.
    df = land_parquet(spark, inferred_films(spark, tables_dir), "typed_films")
    source = labeling.pick_target(df).first()["target_source"]
    hit = labeling.quantile_label(df, source, keep=df.columns).drop("target_value", "threshold")
    roles = labeling.roles_of(labeling.feature_roles(hit, "target_hit", source))
    split = sampling.stratified_split(labeling.boolean_as_number(hit), "target_hit",
                                      presets.TEST_FRACTION, presets.SPLIT_SEED)
    split = split.checkpoint(eager=True)
    return split, roles.get("numeric", []), roles.get("categorical", [])


def baseline_model(spark: SparkSession, tables_dir: str) -> Baseline:
    key = (id(spark), table_version(spark, tables_dir, "films_raw"))
    if key in _BASELINES:
        return _BASELINES[key]
    split, numeric, categorical = baseline_inputs(spark, tables_dir)
    model = baseline.fit_baseline(split.where(F.col("split") == "train"), numeric, categorical, "target_hit")
    run = Baseline(run_folder(spark, "auto_baseline"), model.transform(split.where(F.col("split") == "test")).select(
        "target_hit", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("score")).checkpoint(eager=True))
    model.write().overwrite().save(run.model_path)
    _BASELINES[key] = run
    return run


def baseline_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw catalogue row scored with the saved baseline, loaded from disk."""
    model = PipelineModel.load(baseline_model(spark, tables_dir).model_path)
    return model.transform(films(spark, tables_dir)).select(
        "id", F.col("prediction").cast("int").alias("prediction"), vector_to_array("probability")[1].alias("score"))


def baseline_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline's test rows with target_hit, prediction and P(hit)."""
    return baseline_model(spark, tables_dir).scored


def auto_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report of the automatic baseline; the confusion matrix and the
    test ROC area are written beside it."""
    run = baseline_model(spark, tables_dir)
    report = metrics.classification_report(run.scored, "target_hit", "prediction")
    csv_sink(metrics.confusion_matrix(run.scored, "target_hit", "prediction", with_empty=True),
             f"{run.folder}/confusion_matrix")
    csv_sink(metrics.roc_auc(run.scored, "target_hit", "score"), f"{run.folder}/roc_auc")
    csv_sink(report, f"{run.folder}/classification_report")
    return report


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline preprocessing fitted on the training split, applied to all rows."""
    split, numeric, categorical = baseline_inputs(spark, tables_dir)
    ready = baseline.fit_preprocessing(split.where(F.col("split") == "train"), numeric, categorical)
    return ready.transform(split).select("id", "target_hit", "split", "features")
