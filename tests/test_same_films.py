"""Films listed under several ids, against a search through all rows in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from tabflow.functions import parsing as P
from tabflow.operators.grouping import connected_groups
from tabflow.plans import catalog


def plain_search(rows: list[tuple]) -> dict[int, int]:
    """The smallest id of each id's film; rows are (id, imdb_id, title, release year)."""
    by_key, keys = defaultdict(set), defaultdict(set)
    clean = lambda s: re.sub(r"[ \t-\r]+", " ", (s or "").lower()).strip(" ")
    for id_, imdb_id, title, year in rows:
        keys[id_] |= {("imdb", clean(imdb_id))} if clean(imdb_id) else set()
        keys[id_] |= {(year, clean(title))} if clean(title) and year is not None else set()
        for key in keys[id_]:
            by_key[key].add(id_)
    film: dict[int, int] = {}
    for first in sorted(keys):
        todo = [first]
        while todo:
            id_ = todo.pop()
            if id_ not in film:
                film[id_] = first
                todo += [other for key in keys[id_] for other in by_key[key]]
    return film


def check(spark, folder: str) -> None:
    films = spark.read.parquet(f"{folder}/films_raw.parquet")
    rows = [tuple(r) for r in films.select("id", "imdb_id", "title", F.year(P.parse_date("release_date"))).collect()]
    expected, ids, records = plain_search(rows), defaultdict(set), defaultdict(int)
    for id_, *_ in rows:
        ids[expected[id_]].add(id_)
        records[expected[id_]] += 1
    got = catalog.merge_films(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted((i, film, len(ids[film]), records[film]) for i, film in expected.items())


def test_films_equal_a_plain_search(spark, sf001, tmp_path):
    check(spark, sf001)
    # Made up for the test: a chain through titles and imdb ids, padded and empty values, and one title without a date.
    rows = [(9, "tt1", "A  film", "2001-02-03"), (4, " TT1 ", "Other", "2001-05-05"), (7, None, " other\n", "2001"), (7, "tt3", "x", None),
            (2, "tt3", "", "1999-01-01"), (1, "", "Alone", None), (3, "", "Alone", None), (5, None, None, "1999-01-01"), (6, "tt9", "a film", "2002-01-01")]
    spark.createDataFrame(rows, "id long, imdb_id string, title string, release_date string").write.parquet(f"{tmp_path}/films_raw.parquet")
    check(spark, str(tmp_path))
    assert {r.id: r.film_id for r in catalog.merge_films(spark, str(tmp_path)).collect()} == {9: 2, 4: 2, 7: 2, 2: 2, 1: 1, 3: 3, 5: 5, 6: 6}


def test_long_chains_and_common_keys(spark):
    chain = spark.range(60).select(F.col("id"), F.explode(F.array(F.col("id").cast("string"), (F.col("id") + 1).cast("string"))).alias("key"))
    common = spark.range(100, 600).select("id", F.lit("all").alias("key"))
    groups = connected_groups(chain.unionAll(common).unionAll(common)).collect()
    assert sorted(map(tuple, groups)) == [(i, 0) for i in range(60)] + [(i, 100) for i in range(100, 600)]
    assert connected_groups(common.limit(0)).count() == 0
