"""The catalogue cleaner on hand-made rows, strict dates and lists, and topics that end."""

from __future__ import annotations

import datetime as dt

from tabflow.functions import parsing as P
from tabflow.plans import catalog, serving


def test_only_a_time_may_follow_a_date(spark):
    texts = ["2001-02-03 04:05", "2001-02-03T04:05:06.7Z", "2001-02-03 junk", "2001-02-03 25:00", "2001-02", "2001-02-03 "]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, x string")
    got = [r[0] for r in df.orderBy("k").select(P.parse_date("x")).collect()]
    day = dt.date(2001, 2, 3)
    assert got == [day, day, None, None, dt.date(2001, 2, 1), day]


def test_unreadable_list_elements_are_skipped_alone(spark):
    texts = ["[4, abc]", "['a,b', 3]", "[it's, 4, it's]", "['7', 1.5, None, -3]", "[4,]", "[4, 4]", "9", "", None,
             "[99999999999999999999, 1]"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, x string")
    got = [r[0] for r in df.orderBy("k").select(P.parse_int_list("x")).collect()]
    assert got == [[4], [3], [4], [7, -3], [4], [4, 4], [], [], [], [1]]


def test_the_cleaner_types_filters_flags_and_merges_films(spark, tmp_path):
    film = dict.fromkeys(catalog.RAW_COLUMNS, None) | {
        "adult": "False", "video": "TRUE", "genre_ids": "[28, 12]", "original_language": " EN ", "release_date": "2001-02-03",
        "popularity": "1.5", "vote_count": "10", "vote_average": "7.5", "budget": "1000", "revenue": "N/A", "runtime": "90",
        "imdb_id": "NaN"}
    rows = [film | {"id": 1, "title": "One"}, film | {"id": 2, "title": "Another title"},  # merge once the titles are gone
            film | {"id": 3, "genre_ids": "[12]", "budget": "unknown", "revenue": "5"},
            film | {"id": 4, "vote_average": "11"}, film | {"id": 5, "vote_count": "null"}, film | {"id": 6, "popularity": "-1"}]
    schema = ", ".join(f"{c} {'bigint' if c == 'id' else 'string'}" for c in catalog.RAW_COLUMNS)
    spark.createDataFrame([tuple(r[c] for c in catalog.RAW_COLUMNS) for r in rows], schema).write.parquet(
        str(tmp_path / "films_raw.parquet"))
    out = catalog.clean_catalog(spark, str(tmp_path))
    assert dict(out.dtypes) == {
        "adult": "boolean", "video": "boolean", "n_genres": "int", "original_language": "string", "release_year": "int",
        "release_month": "int", "release_quarter": "int", "release_dayofweek": "int", "popularity": "double",
        "vote_count": "double", "vote_average": "double", "budget": "double", "revenue": "double", "runtime": "double",
        "imdb_id": "string", "genre_12": "int", "genre_28": "int"}
    first, second = sorted((r.asDict() for r in out.collect()), key=lambda r: r["n_genres"])
    shared = {"adult": False, "video": True, "original_language": "en", "release_year": 2001, "release_month": 2,
              "release_quarter": 1, "release_dayofweek": 5, "popularity": 1.5, "vote_count": 10.0, "vote_average": 7.5,
              "runtime": 90.0, "imdb_id": None, "genre_12": 1}
    assert first == shared | {"n_genres": 1, "genre_28": 0, "budget": None, "revenue": 5.0}
    assert second == shared | {"n_genres": 2, "genre_28": 1, "budget": 1000.0, "revenue": None}


def test_matching_streams_settle_every_request_at_the_end_of_input(spark, sf0001):
    def rows(df):
        return sorted(map(repr, df.select("msg_id", "id", "sent_ts", "reply_msg_id", "latency_ms", "timed_out").collect()))
    assert rows(serving.stream_match_replies(spark, sf0001, files=3)) == rows(serving.match_replies(spark, sf0001))
