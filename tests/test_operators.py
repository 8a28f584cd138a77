"""Feature fits, metrics, splits, sampling, reply matching and CSV round trips,
on small rows built here (made up for the tests, odd rows included)."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabflow.operators import features, replies, sampling
from tabflow.sources.files import csv_scan, csv_sink
from tabflow.sources.tables import run_folder


# ---------------------------------------------------------------- features

def test_impute_mean_keeps_fraction(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,)], "y int").select(F.col("y").cast("double").alias("y"))
    out = [r["y_imp"] for r in features.impute_mean(df, ["y"]).collect()]
    assert out[-1] == 1.75


def test_impute_mean_skips_all_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    assert "a_imp" not in features.impute_mean(df, ["a", "b"]).columns


def test_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    fill = features.fit_median(df, ["x"])
    assert fill.values == {"x": 2.5}
    assert [r["x"] for r in fill.transform(df).collect()][-1] == 2.5


def test_mode_fill_smallest_on_tie(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "t string")
    assert features.fit_mode(df, ["t"]).values == {"t": "a"}


def test_index_and_one_hot(spark):
    fit = spark.createDataFrame([("c",), ("c",), ("a",), ("b",)], "lang string")
    pre = features.fit_trainer_preprocessing(fit, numeric=[], categorical=["lang"])
    apply = spark.createDataFrame([("c",), ("a",), ("z",), (None,)], "lang string")
    out = pre.transform(apply).select(F.col("lang_idx"), vector_to_array("features").alias("v")).collect()
    assert [r["lang_idx"] for r in out] == [0.0, 1.0, 3.0, 3.0]
    assert [r["v"] for r in out] == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_assemble_requires_features():
    with pytest.raises(ValueError):
        features.trainer_stages([], [])


# ---------------------------------------------------------------- metrics


# ---------------------------------------------------------------- splits and sampling

def test_stratified_split_stable_under_partitioning(spark):
    rows = [(i, 0) for i in range(75)] + [(100 + i, 1) for i in range(25)]
    df = spark.createDataFrame(rows, "id int, label int")
    picks = []
    for parts in (1, 7):
        out = sampling.stratified_split(df.repartition(parts), "label", 0.2, 42).where("split = 'test'")
        got = sorted((r["id"], r["label"]) for r in out.collect())
        assert sum(1 for _, y in got if y == 0) == 15 and sum(1 for _, y in got if y == 1) == 5
        picks.append(got)
    assert picks[0] == picks[1]


def test_stratified_split_largest_remainder(spark):
    rows = [(i, 0) for i in range(7)] + [(100 + i, 1) for i in range(4)]
    out = sampling.stratified_split(spark.createDataFrame(rows, "id int, label int"), "label", 0.2, 42)
    test = [r["label"] for r in out.where("split = 'test'").collect()]
    assert len(test) == 3 and test.count(0) == 2 and test.count(1) == 1
    assert out.count() == 11


def test_random_split_disjoint_and_stable(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") % 7).alias("k"))
    a = sampling.random_split(df.repartition(3), (0.8, 0.2), 42)
    b = sampling.random_split(df.repartition(11), (0.8, 0.2), 42)
    ta = {r["id"] for r in a.where("split = 'test'").collect()}
    tb = {r["id"] for r in b.where("split = 'test'").collect()}
    assert ta == tb and abs(len(ta) / 20000 - 0.2) < 0.01 and a.count() == 20000


def test_ordinals_are_a_permutation(spark):
    df = spark.createDataFrame([(i % 13, "x" if i % 5 else None) for i in range(500)], "k int, v string")
    got = sorted(r["row"] for r in sampling.ordinals(df.repartition(4)).collect())
    assert got == list(range(500))


def test_more_buckets_change_no_ordinal_and_no_split(spark, monkeypatch):
    df = spark.createDataFrame([(i, i % 3) for i in range(400)], "id int, label int")
    results = lambda: (sorted(sampling.ordinals(df).collect()), sorted(sampling.stratified_split(df, "label").collect()))
    few = results()
    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", 1)
    monkeypatch.setattr(sampling, "LEAST_BUCKET_BITS", 1)
    assert sampling._bucketed(df, 0, None).agg(F.max("_b")).first()[0] > 255
    assert results() == few


def test_sample_with_replacement(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "id int")
    out = sampling.sample_with_replacement(df, 5000, seed=42).collect()
    assert len(out) == 5000 and len({r["request_id"] for r in out}) == 5000
    assert sorted(r["draw"] for r in out) == list(range(5000))
    counts = [sum(1 for r in out if r["id"] == i) for i in range(50)]
    expected = 5000 / 50
    chi2 = sum((c - expected) ** 2 / expected for c in counts)
    assert chi2 < 90  # 49 degrees of freedom; far below this unless draws are skewed


# ---------------------------------------------------------------- reply matching

def _msg(mid, ts, value):
    return (mid, 0, mid, ts, value)


def test_match_replies_deadline_rules(spark):
    t0 = dt.datetime(2026, 5, 4, 12, 0, 0)
    s = dt.timedelta(seconds=1)
    # Made-up request and reply messages.
    reqs = [_msg(1, t0, json.dumps({"id": "a"})), _msg(2, t0, json.dumps({"id": "b"})),
            _msg(3, t0, json.dumps({"id": "c"})), _msg(4, t0, "not json"),
            _msg(5, t0 + 10 * s, json.dumps({"id": "a"}))]
    reps = [_msg(10, t0 + 2 * s, json.dumps({"id": "a"})), _msg(11, t0 + 1 * s, json.dumps({"id": "a"})),
            _msg(12, t0 + 4 * s, json.dumps({"id": "b"})), _msg(13, t0 + 13 * s, json.dumps({"id": "a"}))]
    schema = "msg_id bigint, topic_partition int, topic_offset bigint, msg_ts timestamp, value string"
    out = {r["msg_id"]: r for r in replies.match_replies(spark.createDataFrame(reqs, schema),
                                                         spark.createDataFrame(reps, schema)).collect()}
    assert set(out) == {1, 2, 3, 5}
    assert out[1]["reply_msg_id"] == 11 and out[1]["latency_ms"] == 1000.0 and not out[1]["timed_out"]
    assert out[2]["timed_out"] and out[2]["reply_msg_id"] is None
    assert out[3]["timed_out"]
    assert out[5]["reply_msg_id"] == 13 and out[5]["latency_ms"] == 3000.0


def test_match_replies_equals_brute_force_with_hot_id(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 5, 4, 12, 0, 0)
    # Made-up traffic: id "hot" carries most messages; times on a 0.5 s grid
    # so equal instants and exact deadline edges occur.
    ids = ["hot"] * 6 + ["a", "b", "c"]
    reqs = [(i, 0, i, t0 + dt.timedelta(seconds=rnd.randrange(0, 80) / 2), json.dumps({"id": rnd.choice(ids)}))
            for i in range(300)]
    reps = [(1000 + i, 0, i, t0 + dt.timedelta(seconds=rnd.randrange(0, 90) / 2),
             json.dumps({"id": rnd.choice(ids)})) for i in range(300)]
    reqs.append(reqs[0])  # a repeated request message
    schema = "msg_id bigint, topic_partition int, topic_offset bigint, msg_ts timestamp, value string"
    got = {r["msg_id"]: (r["reply_msg_id"], r["timed_out"])
           for r in replies.match_replies(spark.createDataFrame(reqs, schema),
                                          spark.createDataFrame(reps, schema), deadline_s=3.0).collect()}
    want = {}
    for mid, _, _, ts, v in reqs:
        rid = json.loads(v)["id"]
        cands = sorted((rts, rmid) for rmid, _, _, rts, rv in reps
                       if json.loads(rv)["id"] == rid and ts <= rts <= ts + dt.timedelta(seconds=3))
        want[mid] = (cands[0][1], False) if cands else (None, True)
    assert got == want


def test_flatten_bundle_orders_and_keeps_empty(spark):
    # Made-up reply messages.
    vals = ['{"id":"r","predictions":[{"model":"b","prediction":1,"score":0.9},{"model":"a","prediction":0}]}',
            '{"id":"e","predictions":[]}', "not json", '{"predictions":[{"model":"a","prediction":1,"score":0.6}]}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "msg_id bigint, value string")
    rows = [tuple(r) for r in replies.flatten_bundle(df).orderBy("msg_id", "position").collect()]
    assert rows == [(0, 1, "r", "a", 0, None), (0, 2, "r", "b", 1, 0.9), (1, 0, "e", None, None, None),
                    (2, 0, None, None, None, None), (3, 1, None, "a", 1, 0.6)]


# ---------------------------------------------------------------- CSV

def test_csv_round_trip_is_lossless(spark):
    # Made-up text with padding, quotes, commas, line breaks, NULL and empty values.
    rows = [(" padded ", 'say "hi", then', "line1\nline2"), (None, "", "ünïcødé"), ("\ttab", ",", '""')]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = csv_sink(df, f"{run_folder(spark, 'test_csv')}/t")
    back = csv_scan(spark, path, infer_types=False)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    again = csv_scan(spark, csv_sink(back, f"{path}_again"), infer_types=False)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(rows, key=repr)
