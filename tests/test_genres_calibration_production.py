"""Suggested genres, films before release, calibrated scores, changed verdicts and the exchange of production models."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tabflow.functions.messages import CAPTURE_SCHEMA
from tabflow.operators import calibration, features, genres, prerelease, replies
from tabflow.operators.text_model import text_words
from tabflow.plans import serving as plans_serving
from tabflow.plans.models import MODEL_NAMES
from tabflow.plans.serving import swap_model
from tabflow.streaming import production


def suggested(spark, rows):
    df = spark.createDataFrame(rows, "row long, plot string, genres array<bigint>")
    return {r.row: (r.category, r.score) for r in genres.suggest_categories(df, "plot", "genres", "row").collect()}


def test_suggestions_equal_scoring_every_genre(spark):
    rng = random.Random(8)
    words = ["Été", "river", "7", "Мир", "ash", "x1", "the", "the", "the"]
    rows = [(k, " ".join(rng.choices(words[k % 4:], k=rng.randint(1, 9))), [[1], [2, 1], [3, 3], []][k % 4]) for k in range(80)]
    rows += [(80, None, []), (81, "", [5]), (82, "never seen", []), (83, "THE, the; RIVER!", []), (84, "river the the", [])]
    got = suggested(spark, rows)
    split = {k: [w.lower() for w in re.findall(r"[^\W_]+", text or "")] for k, text, _ in rows}
    known = [(split[k], set(g)) for k, _, g in rows if g and split[k]]
    vocabulary = {w for ws, _ in known for w in ws}
    counts = defaultdict(Counter)
    for ws, gs in known:
        for g in gs:
            counts[g].update(ws)
    assert set(got) == {k for k, _, g in rows if not g}
    for k, (category, score) in got.items():
        scores = {g: math.log(sum(g in gs for _, gs in known) / len(known))
                  + sum(math.log((c[w] + 1) / (c.total() + len(vocabulary))) for w in split[k] if w in vocabulary) for g, c in counts.items()}
        best = max(scores.values())
        assert score == pytest.approx(best) and category == min(g for g, s in scores.items() if s >= best - 1e-6)
    assert got[83] == got[84]


def test_no_known_text_gives_no_suggestion(spark):
    assert suggested(spark, [(0, "a plot", []), (1, None, [4])]) == {0: (None, None)}


def test_only_what_is_known_before_release_counts(spark):
    rng = random.Random(9)
    film = lambda budget, lang, genre_ids, popularity: (str(budget), "90", "2020-05-01", lang, genre_ids, str(popularity))
    schema = "budget string, runtime string, release_date string, original_language string, genre_ids string, popularity string"
    rows = [film(rng.randint(-5, 100), rng.choice(["en", "fr", None]), rng.choice(["[1, 2]", "[3]", "oops"]), 1) for _ in range(120)]
    train = prerelease.known_before_release(spark.createDataFrame(rows, schema)).withColumn("label", (F.coalesce("budget", F.lit(0)) > 50).cast("double"))
    model = prerelease.fit_prerelease_model(train, maxIter=3)
    asked = [film(80, "en", "[1, 2]", 1), film(80, " EN", "[2, 1, 2]", 900), film(10, "en", "[9]", 5), film(0, "xx", "[]", 5), film(-3, "xx", None, 5)]
    new = spark.createDataFrame([(k, *r) for k, r in enumerate(asked)], f"row int, {schema}")
    p = [float(r.probability[1]) for r in model.transform(prerelease.known_before_release(new, "row")).orderBy("row").collect()]
    assert p[0] == p[1] > 0.5 > p[2] and p[3] == p[4]
    bare = train.withColumns({c: F.lit(None).cast("double") for c in ("budget", "runtime")}).withColumn("genres", F.array().cast("array<string>"))
    assert prerelease.fit_prerelease_model(bare, maxIter=1).transform(bare).count() == 120


def test_ranks_count_higher_scores(spark):
    scores = [random.Random(k).randint(0, 9) / 4 for k in range(60)]
    got = prerelease.with_rank(spark.createDataFrame([(s,) for s in scores], "score double"), "score").collect()
    assert sorted((r.score, r["rank"]) for r in got) == sorted((s, 1 + sum(t > s for t in scores)) for s in scores)


def pooled(points):
    """Score -> fitted value, by merging neighbours until none falls."""
    by_score = defaultdict(list)
    for score, label in points:
        by_score[score].append(label)
    blocks = []
    for score in sorted(by_score):
        blocks.append(([score], by_score[score]))
        while len(blocks) > 1 and sum(blocks[-2][1]) / len(blocks[-2][1]) >= sum(blocks[-1][1]) / len(blocks[-1][1]):
            (a, x), (b, y) = blocks[-2:]
            blocks[-2:] = [(a + b, x + y)]
    return {score: sum(labels) / len(labels) for scores, labels in blocks for score in scores}


def test_calibration_equals_pooling_neighbours(spark):
    rng = random.Random(10)
    rows = [(m, s, float(rng.random() < s / 12)) for m in ("a", "margins") for s in [rng.randint(-3, 12) / 1.0 for _ in range(90)]]
    df = spark.createDataFrame(rows, "model string, score double, label double")
    maps = calibration.fit_calibration(df)
    asked = spark.createDataFrame([(m, s / 2) for m in ("a", "margins", "unknown") for s in range(-10, 30)] + [("a", None)], "model string, score double")
    got = {(r.model, r.score): r.probability for r in calibration.calibrated(asked, maps).collect()}
    assert len(got) == 121 and got["a", None] is None and got["unknown", 1.0] is None
    for m in ("a", "margins"):
        fit = pooled([(s, y) for n, s, y in rows if n == m])
        for s in [s for n, s in got if n == m and s is not None]:
            below, above = max((t for t in fit if t <= s), default=min(fit)), min((t for t in fit if t >= s), default=max(fit))
            share = (s - below) / (above - below) if above > below else 0
            assert got[m, s] == pytest.approx(fit[below] + share * (fit[above] - fit[below]))
    assert calibration.fit_calibration(df.limit(0)) == {}
    assert {r.probability for r in calibration.calibrated(df, {}).collect()} == {None}


def test_only_the_newest_reply_and_its_last_entries_count(spark):
    # Replies made up for the test.
    entry = lambda model, prediction, score: f'{{"model":"{model}","prediction":{prediction},"score":{score}}}'
    reply = lambda k, at, *entries: (k, 0, k, at, f'{{"id":"a","predictions":[{",".join(entries)}]}}')
    rows = [reply(1, 5, entry("m", 0, 0.1)), reply(2, 9, entry("m", 0, 0.2), entry("n", 1, 0.9), entry("m", 1, 0.75), entry("m", 7, 0.5), '{"prediction":1}'),
            reply(3, 9), (4, 0, 4, 9, None)]
    df = spark.createDataFrame(rows, "msg_id long, topic_partition int, topic_offset long, s int, value string").withColumn("msg_ts", F.timestamp_seconds("s")).drop("s")
    assert replies.last_verdicts(df).count() == 0  # message 3 is as late as 2, with a greater number
    verdicts = replies.last_verdicts(df.where("msg_id < 3"))
    assert sorted(tuple(r) for r in verdicts.collect()) == [("a", "m", 1, 0.75), ("a", "n", 1, 0.9)]
    new = spark.createDataFrame([("a", "m", 0, 0.25), ("a", "n", 1, None), ("b", "m", 1, 1.0)], "id string, model string, prediction int, score double")
    assert sorted(tuple(r) for r in replies.changed_verdicts(verdicts, new).collect()) == [("m", 1, 0, 1, -0.5), ("n", 1, 0, 0, None)]
    assert all(r.to_hit == r.to_miss == r.mean_shift == 0 for r in replies.changed_verdicts(verdicts, verdicts).collect())


def test_an_exchange_trains_only_the_two_models_it_serves(spark, monkeypatch):
    asked = []

    def no_training(spark, folder, names=MODEL_NAMES):
        asked.append(sorted(names))
        raise LookupError

    monkeypatch.setattr(plans_serving, "hit_training", no_training)
    with pytest.raises(LookupError):
        swap_model(spark, "no tables")
    assert asked == [["GBTClassifier", "LogisticRegression"]]


def test_words_are_counted_inside_each_text(spark):
    # Made-up plots.  Counting needs no shuffle, so no task keeps the words of many texts.
    plots = spark.createDataFrame([(1, "The cat, the CAT and the dog"), (2, None), (3, " ?! "), (4, "dog")], "row long, plot string")
    words = text_words(plots, "plot", "row")
    assert "Exchange" not in words._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, words.collect())) == [(1, "and", 1), (1, "cat", 2), (1, "dog", 1), (1, "the", 3), (4, "dog", 1)]
