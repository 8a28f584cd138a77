"""Profiling, labeling and quantile edge cases on small rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.operators import labeling, profiling
from tabflow.operators.quantiles import exact_quantiles


def test_infer_numeric_threshold(spark):
    # 17 of 20 values parse in `a` (85%), 16 of 20 in `b`.
    a = [str(i) for i in range(17)] + ["x", "y", "z"]
    b = [str(i) for i in range(16)] + ["w", "x", "y", "z"]
    df = spark.createDataFrame(list(zip(a, b)), "a string, b string")
    got = {r["column"]: (r["parsed"], r["converted"]) for r in profiling.infer_numeric(df).collect()}
    assert got == {"a": (17, True), "b": (16, False)}
    typed = profiling.inferred(df)
    assert dict(typed.dtypes) == {"a": "double", "b": "string"}


def test_column_report_booleans(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "flag boolean")
    r = profiling.column_report(df).first()
    assert (r["missing_count"], r["nunique"], r["mean"], r["median"], r["min"], r["max"]) == (1, 2, 0.5, 0.5, 0.0, 1.0)


def test_column_report_std_needs_two_values(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, None)], "x double, t string")
    rows = {r["column"]: r for r in profiling.column_report(df).collect()}
    assert rows["x"]["std"] is None and rows["x"]["median"] == 1.0
    assert rows["t"]["mean"] is None and rows["t"]["nunique"] == 1


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    rows = [(r["bin"], r["n"]) for r in profiling.histogram(df, ["x"], bins=2).orderBy("bin").collect()]
    assert rows == [(1, 1), (2, 2)]


def test_histogram_constant_column_and_total(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    h = profiling.histogram(df, ["x"], bins=40).collect()
    assert len(h) == 40 and sum(r["n"] for r in h) == 2
    assert min(r["lo"] for r in h) == 2.5 and max(r["hi"] for r in h) == pytest.approx(3.5)


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "a double, c double, b double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in profiling.correlation_matrix(df).collect()}
    assert r[("a", "c")] is None and r[("c", "c")] is None and r[("a", "a")] == 1.0
    assert r[("a", "b")] == r[("b", "a")] and 0.9 < r[("a", "b")] <= 1.0


def test_pick_target_needs_more_than_fifty(spark):
    df50 = spark.createDataFrame([(float(i), float(i)) for i in range(50)] + [(None, 1.0)] * 5,
                                 "revenue double, vote_average double")
    assert labeling.pick_target(df50).first()["target_source"] == "vote_average"
    df51 = spark.createDataFrame([(float(i),) for i in range(51)], "revenue double")
    assert labeling.pick_target(df51).first()["target_source"] == "revenue"
    with pytest.raises(ValueError):
        labeling.pick_target(spark.createDataFrame([("a",)], "revenue string"))


def test_quantile_label(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, None)], "id int, v double")
    rows = labeling.quantile_label(df, "v").orderBy("id").collect()
    assert rows[0]["threshold"] == 3.25
    assert [r["target_hit"] for r in rows] == [0, 0, 0, 1, 0]


def test_threshold_label(spark):
    df = spark.createDataFrame([(6.9,), (7.0,), (11.5,), (None,), (float("nan"),)], "vote_average double")
    assert [r["label"] for r in labeling.threshold_label(df).collect()] == [0.0, 1.0, 1.0]


def test_long_text_limit(spark):
    df = spark.createDataFrame([("a" * 80, "b" * 81, None)], "s80 string, s81 string, empty string")
    got = {r["column"]: (r["avg_len"], r["is_long"]) for r in profiling.long_text_columns(df).collect()}
    assert got == {"s80": (80.0, False), "s81": (81.0, True), "empty": (0.0, False)}


def test_duplicate_count_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "a"), (2, "a"), (3, "b")], "k int, v string")
    r = profiling.duplicate_count(df).first()
    assert (r["n_rows"], r["n_duplicates"], r["n_distinct"]) == (6, 3, 3)


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.75, 1.0])
def test_exact_quantiles_match_numpy(spark, q):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 2, "c": 501}[g]
        rows += [(g, float(rng.randint(0, 40))) for _ in range(n)]
    rows += [("c", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r["quantile"] for r in exact_quantiles(df, ["g"], "v", q, partitions=4).collect()}
    for g in ("a", "b", "c"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(float(np.quantile(vals, q)))
    assert "d" not in got


def test_feature_roles_order(spark):
    df = spark.createDataFrame([(1, "t", "x" * 100, 1.0, "en", 5.0, 1)],
                               "id int, title string, overview string, revenue double, lang string, pop double, "
                               "target_hit int")
    roles = {r["column"]: r["role"] for r in labeling.feature_roles(df, "target_hit", "revenue").collect()}
    assert roles == {"id": "identifier", "title": "identifier", "overview": "long_text", "revenue": "leak",
                     "lang": "categorical", "pop": "numeric", "target_hit": "target"}


def test_class_balance_shares(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "target_hit int")
    got = {r["target_hit"]: (r["n"], r["share"]) for r in labeling.class_balance(df).collect()}
    assert got == {0: (3, 0.75), 1: (1, 0.25)}


def test_missing_rates_tokens(spark):
    df = spark.createDataFrame([("NA", None), ("x", "y")], "a string, b string")
    assert [(r["column"], r["missing_rate"]) for r in profiling.missing_rates(df).collect()] == [("a", 0.5), ("b", 0.5)]


def test_approx_column_report_close_to_exact(spark):
    rng = random.Random(3)
    data = [(float(rng.randint(0, 500)), rng.choice(["a", "b", "c", None]), None) for _ in range(3000)]
    df = spark.createDataFrame(data, "x double, t string, empty string")
    exact = {r["column"]: r for r in profiling.column_report(df).collect()}
    approx = {r["column"]: r for r in profiling.column_report(df, approximate=True).collect()}
    assert set(exact) == set(approx) == {"x", "t", "empty"}
    for c in exact:
        assert approx[c]["missing_count"] == exact[c]["missing_count"]
        assert approx[c]["nunique"] == pytest.approx(exact[c]["nunique"], rel=0.05)
    assert approx["empty"]["nunique"] == 0
    assert approx["x"]["median"] == pytest.approx(exact["x"]["median"], abs=2.0)
