"""Edge cases of the column expressions, on small rows built here.

The inputs are made up for the tests; they include the dirty spellings the
catalogue and the request topic carry.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabflow.functions import messages as M
from tabflow.functions import parsing as P


def one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_to_boolean(spark):
    df = one_col(spark, ["TRUE", " true", "1", None, "True", "yes", "False", ""])
    assert col_values(df, P.to_boolean("x")) == [True, False, False, False, True, False, False, False]


def test_to_number(spark):
    df = one_col(spark, [" 3 ", "1e3", "1d", "null", "NaN", "inf", "1,234", "-1.5", "1.2e+02", "12.0", "abc",
                         None, "", ".5", "1e999"])
    assert col_values(df, P.to_number("x")) == [3.0, 1000.0, None, None, None, None, None, -1.5, 120.0, 12.0,
                                                None, None, None, 0.5, None]


def test_parse_money(spark):
    df = one_col(spark, ["$1,234.5", "1 234", "1,234", "None", "nan", " $7 ", None])
    assert col_values(df, P.parse_money("x")) == [1234.5, None, 1234.0, None, None, 7.0, None]


def test_date_parts(spark):
    df = one_col(spark, ["2024-01-01", "2001-02-30", "1999", "2019-7-4", "03/15/2004", "", None,
                         "2019-07-10T12:00", " 2020-02-29 "])
    rows = [tuple(r) for r in df.select(*P.date_parts("x")).collect()]
    assert rows == [
        (2024, 1, 1, 0), (None,) * 4, (1999, 1, 1, 4), (2019, 7, 3, 3), (None,) * 4, (None,) * 4, (None,) * 4,
        (2019, 7, 3, 2), (2020, 2, 1, 5),
    ]


def test_year_prefix(spark):
    df = one_col(spark, ["2001-02-30", "1999", "x-1", "2019-7-4", "03/15/2004", "", None, " 1999 ", "-5"])
    assert col_values(df, P.year_prefix("x")) == [2001, 1999, None, 2019, None, None, None, 1999, None]


def test_parse_int_list(spark):
    df = one_col(spark, ["[28, 28]", "[28,]", "['7', 1.5, None, -3]", "28", None, "oops", "[]", "[,]",
                         "[4,,5]", '["4", "9"]', "[True, False]", "[9, 7.5]", " [1, 2] ", "[oops]"])
    assert col_values(df, P.parse_int_list("x")) == [
        [28, 28], [28], [7, -3], [], [], [], [], [], [], [4, 9], [1, 0], [9], [1, 2], []]


def test_normalize_category(spark):
    df = one_col(spark, [" EN ", "None", "", "\tFr\n", "nan", "xx", None, "ÉS"])
    out = col_values(df, P.normalize_category("x"))
    assert out == ["en", None, None, "fr", None, "xx", None, "és"]
    again = col_values(spark.createDataFrame([(v,) for v in out], "x string"), P.normalize_category("x"))
    assert again == out


def test_profit_roi(spark):
    df = spark.createDataFrame([(30.0, 10.0), (30.0, 0.0), (None, 5.0)], "r double, b double")
    rows = [tuple(r) for r in df.select(P.profit("r", "b"), P.roi("r", "b")).collect()]
    assert rows == [(20.0, 2.0), (30.0, None), (None, None)]


def test_clamp_positive(spark):
    df = one_col(spark, [None, -1.0, 0.0, 400.0, 401.0, 5.0], "double")
    assert col_values(df, P.clamp_positive("x", 400)) == [None, None, None, 400.0, 400.0, 5.0]


def test_null_tokens(spark):
    df = one_col(spark, ["NA", "null", "na", "", "#N/A N/A", None, "value"])
    assert col_values(df, P.is_null_token("x")) == [True, True, False, True, True, True, False]


def test_decode_request(spark):
    # Made-up request messages, with the mistakes the topic carries.
    values = [
        '{"id": "a", "popularity": "bad", "vote_count": 12, "release_year": 1999.0}',
        "not json", "", "{}", None, '{"id": 5}', '{"id": null}', "[1]",
        '{"id": "b", "popularity": "8.5", "popularity": 8.5, "release_year": 2001, "client": "x"}',
        '{"id": "c", "release_year": 3000000000, "original_language": "en"}',
        '{"ID": "d"}',
    ]
    df = one_col(spark, values)
    rows = [tuple(r) for r in df.select(*M.decode_request("x")).collect()]
    assert rows == [
        ("a", None, None, None, 12.0, None, None),
        (None,) * 7, (None,) * 7, (None,) * 7, (None,) * 7, (None,) * 7, (None,) * 7, (None,) * 7,
        ("b", None, None, 8.5, None, 2001, None),
        ("c", None, None, None, None, None, "en"),
        (None,) * 7,
    ]
    reasons = col_values(df, M.reject_reason("x"))
    assert reasons == [None, "malformed", "malformed", "no_id", "null_value", "no_id", "no_id", "malformed",
                       None, None, "no_id"]


def test_reply_encoding_leaves_out_null_score(spark):
    df = spark.createDataFrame(
        [("r1", [("hit_a", 1, 0.7), ("hit_b", 0, None)])],
        "id string, predictions array<struct<model:string,prediction:int,score:double>>")
    text = df.select(M.encode_json({"id": F.col("id"), "predictions": F.col("predictions")}, keep_nulls=False)).first()[0]
    assert text == '{"id":"r1","predictions":[{"model":"hit_a","prediction":1,"score":0.7},' \
                   '{"model":"hit_b","prediction":0}]}'


@pytest.mark.parametrize("value,expected", [(dt.date(2024, 1, 7), 6), (dt.date(2024, 1, 8), 0)])
def test_weekday_starts_monday(spark, value, expected):
    df = spark.createDataFrame([(value.isoformat(),)], "x string")
    assert df.select(P.date_parts("x")[3]).first()[0] == expected


def test_multi_hot_flags_match_membership(spark, sf0001):
    from tabflow.plans import catalog
    flags = catalog.multi_hot(spark, sf0001)
    genre_cols = [c for c in flags.columns if c.startswith("genre_")]
    top = [r["genre_id"] for r in catalog.genre_frequency(spark, sf0001).collect()]
    assert genre_cols == [f"genre_{g}" for g in top]
    # Ids repeat in the catalogue, so compare the rows as multisets.
    want = sorted((r["id"], *[int(g in r["genres"]) for g in top])
                  for r in catalog.parse_int_list(spark, sf0001).collect())
    assert sorted(tuple(r) for r in flags.collect()) == want


def test_json_encode_round_trip(spark, sf001):
    from tabflow.plans import catalog, serving
    encoded = serving.json_encode(spark, sf001)
    schema = "id string, popularity double, vote_count double, release_year int, original_language string"
    back = encoded.select(F.from_json("value", schema).alias("r")).select("r.*")
    want = catalog.build_requests(spark, sf001).select(
        F.col("source_id").alias("id"), "popularity", "vote_count", "release_year", "original_language")
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()
    assert encoded.filter(~F.col("value").contains('"popularity":')).isEmpty()
