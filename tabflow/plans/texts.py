"""Jobs on the films' plot texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.functions import parsing as P
from tabflow.operators import labeling, sampling
from tabflow.operators.genres import suggest_categories
from tabflow.operators.text_model import TextModel, fit_text_model
from tabflow.plans import sqlparts as S
from tabflow.plans.catalog import films, land_parquet
from tabflow.sources.tables import run_folder


def text_hit_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits predicted from the plot text alone, for the films that `random_split` holds out."""
    df = films(spark, tables_dir).select("id", P.to_number("vote_average").alias("vote_average"), "overview")
    split = sampling.random_split(labeling.threshold_label(df), (0.8, 0.2), presets.SPLIT_SEED, cols=["id", "vote_average", "label"])
    rows = land_parquet(spark, split.withColumn("row", F.monotonically_increasing_id()), "labelled_plots")
    path = f"{run_folder(spark, 'text_hit_model')}/model"
    fit_text_model(rows.where("split = 'train'"), "overview", "row").save(path)
    scored = TextModel.load(spark, path).score(rows.where("split = 'test'"), "overview", "row")
    return scored.select("id", "label", "prediction", "score")


def suggest_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A genre for every film that lists none, from the words of its plot."""
    df = films(spark, tables_dir).select("id", P.parse_int_list("genre_ids").alias("genres"), "overview")
    rows = land_parquet(spark, df.withColumn("row", F.monotonically_increasing_id()), "plots")
    found = suggest_categories(rows, "overview", "genres", "row")
    return rows.join(found, "row").select("id", F.col("category").alias("genre_id"), "score")


SUGGEST_GENRES_SQL = rf"""
WITH films AS (
  SELECT row_number() OVER () AS r, id, list_distinct({S.int_list('genre_ids')}) AS genres,
         list_transform(regexp_extract_all(coalesce(overview, ''), '[\p{{L}}\p{{Nd}}]+'), lambda x: lower(x)) AS words FROM films_raw),
known AS (SELECT r, genres, words FROM films WHERE len(genres) > 0 AND len(words) > 0),
members AS (SELECT r, unnest(genres) AS g, words FROM known),
counts AS (SELECT g, w, count(*) AS c FROM (SELECT g, unnest(words) AS w FROM members) GROUP BY g, w),
sizes AS (SELECT g, sum(c) AS n FROM counts GROUP BY g),
priors AS (SELECT g, count(*) / (SELECT count(*) FROM known) AS share FROM members GROUP BY g),
vocabulary AS (SELECT DISTINCT w FROM counts),
met AS (SELECT r, w FROM (SELECT r, unnest(words) AS w FROM films WHERE len(genres) = 0) SEMI JOIN vocabulary USING (w)),
scores AS (
  SELECT f.r, p.g, ln(any_value(p.share)) + coalesce(sum(ln((coalesce(c.c, 0) + 1) / (s.n + (SELECT count(*) FROM vocabulary)))) FILTER (WHERE m.w IS NOT NULL), 0) AS score
  FROM films f CROSS JOIN priors p JOIN sizes s ON s.g = p.g LEFT JOIN met m ON m.r = f.r LEFT JOIN counts c ON c.g = p.g AND c.w = m.w
  WHERE len(f.genres) = 0 GROUP BY f.r, p.g),
best AS (SELECT r, max(score) AS top FROM scores GROUP BY r),
chosen AS (SELECT r, min(g) AS genre_id, any_value(top) AS score FROM scores JOIN best USING (r) WHERE score >= top - 0.000001 GROUP BY r)
SELECT id, genre_id, score FROM films LEFT JOIN chosen USING (r) WHERE len(genres) = 0
"""
