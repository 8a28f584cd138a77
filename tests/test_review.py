"""Reviews of hit models against brute force and their laws, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.ml.classification import LogisticRegression

from tabflow.operators import features, training


@pytest.fixture(scope="module")
def scored():
    rng = random.Random(5)
    rows = [(f"m{k % 3}", rng.randint(0, 1), rng.randint(0, 12) / 4, k % 2) for k in range(300)]
    return rows + [("one class", 1, 0.5, 0), ("one class", 1, 0.5, 1)]


def by_model(rows, part=None):
    out = defaultdict(list)
    for model, label, score, at in rows:
        if part is None or at == part:
            out[model].append((label, score))
    return out


def f1_at(rows, threshold):
    called = [label for label, score in rows if score >= threshold]
    hits = sum(label for label, _ in rows)
    return 2 * sum(called) / (len(called) + hits) if called or hits else 0.0


@pytest.fixture(scope="module")
def films(spark):
    """Films whose rating depends on their popularity; all have one budget."""
    rng = random.Random(7)
    rows = [(100.0, rng.choice([None, 90.0]), p, rng.choice(["en", "fr", None]), float(p + rng.random() > 5)) for p in [rng.uniform(0, 10) for _ in range(400)]]
    return spark.createDataFrame(rows, "budget double, runtime double, popularity double, original_language string, label double")


def test_fits_run_together_keep_their_keys(spark, films):
    vectors = features.fit_trainer_preprocessing(features.model_inputs(films)).transform(features.model_inputs(films))
    fitted = training.fit_each([((1, "a"), LogisticRegression(maxIter=1), vectors), ((2, "a"), LogisticRegression(maxIter=3), vectors)])
    assert set(fitted) == {(1, "a"), (2, "a")} and training.fit_each([]) == {}
