"""Verdicts of forests and boosted trees by batches of rows against the models' own."""

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabflow.operators import features, training, trees


@pytest.mark.parametrize("learner", [(RandomForestClassifier, {"numTrees": 7, "maxDepth": 6}), (GBTClassifier, {"maxIter": 5, "maxDepth": 4})])
def test_batches_of_rows_get_the_verdicts_of_the_model(spark, learner):
    # Made-up films: the label depends on a number, a language and chance.
    rows = spark.range(3000).select(
        F.when(F.rand(1) < 0.9, F.rand(2) * 100).alias("runtime"), (F.rand(3) * 10).alias("popularity"),
        F.element_at(F.array(F.lit("en"), F.lit("de"), F.lit("fr"), F.lit(None)), (F.floor(F.rand(4) * 4) + 1).cast("int")).alias("original_language"),
    ).withColumn("label", ((F.coalesce("runtime", F.lit(50.0)) + F.when(F.col("original_language") == "de", 40).otherwise(0) + F.rand(5) * 20) > 80).cast("double"))
    rows = features.model_inputs(rows.checkpoint())
    ready = features.fit_trainer_preprocessing(rows)
    vectors = ready.transform(rows).select("features", "label").coalesce(1).checkpoint()
    kind, settings = learner
    model = kind(seed=1, **settings).fit(vectors)
    verdicts = trees.tree_verdicts(model)
    assert verdicts is not None
    both = model.transform(vectors).withColumn("ours", verdicts("features")).select(
        F.struct("prediction", vector_to_array("rawPrediction")[1], vector_to_array("probability")[1]).alias("own"), "ours").collect()
    assert len({r["own"][0] for r in both}) == 2
    for r in both:
        assert r["ours"][0] == r["own"][0]
        assert list(r["ours"]) == pytest.approx(list(r["own"]), abs=1e-12)


def test_scoring_leaves_no_walk_down_single_rows(spark):
    rows = features.model_inputs(spark.createDataFrame([(float(i), i % 2 * 1.0) for i in range(40)], "runtime double, label double"))
    ready = features.fit_trainer_preprocessing(rows, categorical=())
    forest = RandomForestClassifier(numTrees=3, seed=1).fit(ready.transform(rows))
    scored = training.score_all(rows, [("hit_forest", type(ready)(stages=[*ready.stages, forest]))])
    assert "ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()
