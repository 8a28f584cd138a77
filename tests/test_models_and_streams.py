"""Trained models and streams on the sf0.01 tables: held-out quality, saved
models equal to the fitted ones, streams equal to batch, restarts equal to
one run, and bundles that grow with every message of an id."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow.operators import training
from tabflow.plans import models, serving
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def run(spark, sf001):
    return models.hit_training(spark, sf001)


def test_compare_models_quality(spark, sf001, run):
    res = {r["model"]: r for r in models.compare_models(spark, sf001).collect()}
    assert set(res) == {"LogisticRegression", "RandomForest", "GBTClassifier", "LinearSVC"}
    assert res["RandomForest"]["auc"] >= 0.7 and res["GBTClassifier"]["auc"] >= 0.7
    assert res["LogisticRegression"]["auc"] > 0.5 and res["LinearSVC"]["auc"] > 0.5
    assert res["LinearSVC"]["model_path"].endswith("/hit_linearsvc")
    n = run.split.count()
    test_share = run.test.count() / n
    assert abs(test_share - 0.2) <= 0.05
    ev = {r["model"]: r for r in models.evaluate_model(spark, sf001).collect()}
    for name, r in res.items():
        e = ev[training.model_dir_name(name)]
        assert e["tp"] + e["tn"] + e["fp"] + e["fn"] == run.test.count()
        assert e["auc"] == pytest.approx(r["auc"]) and e["f1"] == pytest.approx(r["f1"])


def test_classifier_outputs_follow_scores(spark, sf001, run):
    lr = models.logistic_regression(spark, sf001).collect()
    assert len(lr) == run.test.count()
    assert all((r["prediction"] == 1.0) == (r["score"] > 0.5) for r in lr)
    svc = models.linear_svc(spark, sf001).collect()
    assert all((r["prediction"] == 1.0) == (r["score"] > 0) for r in svc)


def test_saved_models_score_like_fitted(spark, sf001, run):
    loaded = dict(training.load_models(spark, run.model_dir))
    rows = run.features.limit(200)
    for name, (_, fitted) in run.models.items():
        a = training.score_one(rows, fitted, ["title"]).select("margin").collect()
        b = training.score_one(rows, loaded[training.model_dir_name(name)], ["title"]).select("margin").collect()
        assert [x[0] for x in a] == pytest.approx([x[0] for x in b])


def test_forest_settings_that_save_time_keep_the_trees(run):
    forest = dict(training.classifiers(forest_trees=10))["RandomForest"]
    assert forest.getCacheNodeIds()
    plain = forest.copy({forest.cacheNodeIds: False, forest.maxMemoryInMB: 256})
    trees = [[tree.toDebugString.split("\n", 1)[1] for tree in f.fit(run.vectors).trees] for f in (forest, plain)]
    assert trees[0] == trees[1]


def test_stream_resume_equals_one_run(spark, sf001, run):
    resumed = serving.stream_resume(spark, sf001)
    whole = serving.serve_models(spark, sf001).select("id", "predictions")
    assert rows_of(resumed.distinct().collect()) == rows_of(whole.distinct().collect())
    # Only the batch in flight at the stop, one of eight, may be answered twice.
    assert whole.count() <= resumed.count() <= 1.25 * whole.count()


def test_stream_bundle_counts(spark, sf001, run):
    bundles = serving.stream_bundle(spark, sf001)
    scored = serving.stream_score(spark, sf001)
    per_id = {r["id"]: r["n"] for r in scored.groupBy("id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["id"]: len(r["predictions"]) for r in bundles.collect()}
    assert got == per_id
    assert max(got.values()) >= 8


def test_training_uses_all_cores_before_partitions_grow(spark):
    assert [training.training_partitions(rows, 12) for rows in (0, 1_200, 39_999, 120_000, 1_000_000, 10_000_000)] == [1, 1, 1, 6, 12, 100]
    vectors = training.training_vectors(spark.range(45_000))
    assert vectors.rdd.getNumPartitions() == min(2, spark.sparkContext.defaultParallelism)


def test_stream_matching_equals_batch(spark, sf001):
    streamed = serving.stream_match_replies(spark, sf001)
    batch = serving.match_replies(spark, sf001)
    assert streamed.select("msg_id").distinct().count() == streamed.count()
    joined = streamed.join(batch, "msg_id", "left_anti")
    assert joined.count() == 0
    assert rows_of(streamed.collect()) == rows_of(batch.collect())


def test_union_predictions_equal_one_pass_scoring(spark, sf001, run):
    stacked = models.union_predictions(spark, sf001)
    one_pass = models.batch_score(spark, sf001).select("row", "model", "prediction", "score")
    assert stacked.columns == ["row", "model", "prediction", "score"]
    assert rows_of(stacked.collect()) == rows_of(one_pass.collect())
    per_model = {r["model"]: r["count"] for r in stacked.groupBy("model").count().collect()}
    assert set(per_model.values()) == {run.features.count()}


def test_reloaded_models_score_exactly_as_saved(spark, sf001, run):
    report = models.model_round_trip(spark, sf001).collect()
    assert sorted(r["model"] for r in report) == ["hit_gbtclassifier", "hit_linearsvc", "hit_logisticregression",
                                                  "hit_randomforest"]
    n = run.test.count()
    for r in report:
        assert r["rows"] == n and r["differing_rows"] == 0
        assert r["max_margin_gap"] == 0.0
        assert r["model_path"].rstrip("/").endswith(r["model"])
