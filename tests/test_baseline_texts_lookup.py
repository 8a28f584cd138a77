"""The saved baseline, the plot-text model and the reply lookup table."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tabflow.operators.text_model import TextModel, fit_text_model
from tabflow.plans import models, profile, serving
from tabflow.plans.texts import text_hit_model
from tabflow.sources.tables import read_table
from tabflow.streaming import lookup
from tests.conftest import rows_of


def test_baseline_jobs_agree(spark, sf0001):
    everything = Counter(round(r.score, 12) for r in models.baseline_score(spark, sf0001).collect())
    held_out = models.baseline_logistic(spark, sf0001).collect()
    assert held_out and not Counter(round(r.score, 12) for r in held_out) - everything
    assert sum(everything.values()) == read_table(spark, sf0001, "films_raw").count()
    report = {r["class"]: r for r in models.auto_baseline(spark, sf0001).collect()}
    right = sum(r.target_hit == r.prediction for r in held_out)
    assert report["accuracy"].f1 == pytest.approx(right / len(held_out), abs=1e-4) and report["0"].support + report["1"].support == len(held_out)
    ready = models.preprocess(spark, sf0001).collect()
    assert len(ready) == sum(everything.values()) and len({r.features.size for r in ready}) == 1
    assert Counter(r.split for r in ready)["test"] == len(held_out)


def test_profile_writes_each_report(spark, sf0001):
    reports = {r.report: r for r in profile.profile_dataset(spark, sf0001).collect()}
    assert len(reports) == 8 and all(r.rows > 0 for r in reports.values())
    missing = spark.read.option("header", "true").csv(reports["missing_rates"].path)
    assert {float(r.missing_rate) for r in missing.collect()} == {r.missing_rate for r in profile.missing_rates(spark, sf0001).collect()}


def test_word_order_and_case_change_no_score(spark, tmp_path):
    rng = random.Random(4)
    good, bad = ["light", "Été", "river", "7"], ["gloom", "ash", "ruin"]
    rows = [(k, " ".join(rng.choices(good if k % 2 else bad, k=6)), float(k % 2)) for k in range(80)]
    train = spark.createDataFrame(rows, "row long, plot string, label double")
    fit_text_model(train, "plot", "row").save(str(tmp_path / "model"))
    model = TextModel.load(spark, str(tmp_path / "model"))
    plots = ["light river, ash", "ASH!\nRiver--LIGHT", None, "", "unseen ¿?", "river light été", "ruin"]
    new = spark.createDataFrame(list(enumerate(plots)), "row long, plot string")
    s = [r.score for r in model.score(new, "plot", "row").orderBy("row").collect()]
    assert s[0] == s[1] and s[2] == s[3] == s[4] and s[5] > 0.5 > s[6]
    assert model.size == 7 and {r.word for r in model.words.collect()} == {"light", "été", "river", "7", "gloom", "ash", "ruin"}


def test_plot_model_scores_the_held_out_films(spark, sf0001):
    held_out = models.random_split(spark, sf0001).where("split = 'test'").select("id", "label")
    scored = text_hit_model(spark, sf0001)
    assert rows_of(scored.select("id", "label").collect()) == rows_of(held_out.collect())
    assert all((r.prediction == 1) == (r.score > 0.5) for r in scored.collect())


def test_replies_and_rejects_answer_every_message(spark, sf0001):
    answered = Counter(r.topic for r in serving.publish_replies(spark, sf0001).select("topic").collect())
    assert sum(answered.values()) == read_table(spark, sf0001, "film_requests").count()
    assert answered["rejects"] == serving.request_rejects(spark, sf0001).count()


def test_the_baseline_reads_numbers_from_text_once(spark, sf0001, monkeypatch):
    seen, pick = [], models.labeling.pick_target
    monkeypatch.setattr(models.labeling, "pick_target", lambda df: seen.append(df) or pick(df))
    models.baseline_inputs(spark, sf0001)
    assert all("typed_films" in path for path in seen[0].inputFiles())
