"""Toxicity scores on made-up texts: held-out accuracy, measurements and odd rows."""

from __future__ import annotations

import random

from tabflow.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, features string, raw string"


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Random words; toxic texts, made up for the test, also have invented insults with changing endings."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        toxic = k % 4 == 0
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
        for _ in range(rng.randint(3, 6) if toxic else rng.random() < 0.1):
            words.insert(rng.randrange(len(words)), rng.choice(["zorblik", "quaxmud"]) + rng.choice(["", "er", "en"]))
        rows.append((k, " ".join(words), int(toxic), "x", None))
    return rows


def test_held_out_texts_are_told_apart(spark):
    model = toxicity.fit(spark.createDataFrame(made_up_texts(1, 400), SCHEMA), "toxic")
    assert {"zorb", "quax"} <= set(model.stems)
    odd = [(None, None, 0, None, None), (None, "", 0, None, None), (7, "x" * 300_000, 0, None, None)]
    test = spark.createDataFrame(made_up_texts(2, 200) + odd, SCHEMA)
    scored = toxicity.score(test, model).collect()
    assert len(scored) == 203 and scored[0].asDict().keys() == {"doc_id", "text", "toxic", "features", "raw", "score"}
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in scored) >= 195


def test_measurements():
    stems = {"zorb": 2.0, "zorblik": 3.0}
    heads = frozenset({"zorb"})
    assert toxicity.measure(None, stems, heads) == toxicity.measure("12 !", stems, heads) == [0.0] * 10
    found = toxicity.measure("YOU are a Zorblik! a b c d e f g zorba st4bc", stems, heads)
    n = 14
    assert found[1:9] == [2 / n, 5 / n, found[3], 1 / n, 1 / n, 1 / n, 1 / n, 1 / n]


def test_rows_of_one_class_or_none(spark):
    rows = spark.createDataFrame(made_up_texts(3, 8), SCHEMA)
    for known in (rows.filter("toxic = 0"), rows.limit(0)):
        model = toxicity.fit(known, "toxic")
        assert {0 < r.score < 1 for r in toxicity.score(rows, model).collect()} == {True}
