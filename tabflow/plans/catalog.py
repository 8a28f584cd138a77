"""Jobs over the raw film catalogue (`films_raw`): typed columns, filters,
de-duplication, previews, the genre vocabulary and CSV round trips.

Each job takes a Spark session and the folder that holds the tables, and
returns a DataFrame.  The `*_SQL` constants restate the same result in DuckDB
SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.functions import parsing as P
from tabflow.operators import cleaning, profiling
from tabflow.operators.grouping import connected_groups
from tabflow.operators.replies import build_requests as build_request_rows
from tabflow.plans import sqlparts as S
from tabflow.sources.files import csv_scan, csv_sink
from tabflow.sources.files import csv_scan_text as csv_scan_text_rows
from tabflow.sources.files import parquet_sink as land_parquet_folder
from tabflow.sources.tables import read_table, run_folder

RAW_COLUMNS = (
    "id", "title", "original_title", "overview", "backdrop_path", "poster_path", "adult", "video",
    "genre_ids", "original_language", "release_date", "popularity", "vote_count", "vote_average",
    "budget", "revenue", "runtime", "imdb_id",
)


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films_raw")


def to_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag text as booleans: true only for `true` in any case."""
    return films(spark, tables_dir).select("id", P.to_boolean("adult").alias("adult"),
                                           P.to_boolean("video").alias("video"))


TO_BOOLEAN_SQL = f"SELECT id, {S.boolean('adult')} AS adult, {S.boolean('video')} AS video FROM films_raw"


def to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six numeric text columns as doubles; junk, NaN and infinities are NULL."""
    return films(spark, tables_dir).select(
        "id", *[P.to_number(c).alias(c) for c in presets.NUMERIC_TEXT_COLUMNS])


TO_NUMBER_SQL = "SELECT id, " + ", ".join(
    f"{S.number(c)} AS {c}" for c in presets.NUMERIC_TEXT_COLUMNS) + " FROM films_raw"


def parse_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote count, budget and revenue parsed with `$` and `,` removed."""
    return films(spark, tables_dir).select(
        "id", *[P.parse_money(c).alias(c) for c in ("vote_count", "budget", "revenue")])


PARSE_MONEY_SQL = "SELECT id, " + ", ".join(
    f"{S.money(c)} AS {c}" for c in ("vote_count", "budget", "revenue")) + " FROM films_raw"


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year, month, quarter and weekday (Monday 0)."""
    return films(spark, tables_dir).select("id", *P.date_parts("release_date"))


_D = S.date("release_date")
DATE_PARTS_SQL = (
    f"SELECT id, CAST(year({_D}) AS INTEGER) AS release_year, CAST(month({_D}) AS INTEGER) AS release_month, "
    f"CAST(quarter({_D}) AS INTEGER) AS release_quarter, CAST(isodow({_D}) - 1 AS INTEGER) AS release_dayofweek "
    f"FROM films_raw"
)


def year_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year as the integer before the first dash."""
    return films(spark, tables_dir).select("id", P.year_prefix("release_date").alias("release_year"))


YEAR_PREFIX_SQL = f"SELECT id, {S.year_prefix('release_date')} AS release_year FROM films_raw"


def parse_int_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre list text as integer lists with their length."""
    g = P.parse_int_list("genre_ids")
    return films(spark, tables_dir).select("id", g.alias("genres"), F.size(g).alias("n_genres"))


PARSE_INT_LIST_SQL = (f"SELECT id, {S.int_list('genre_ids')} AS genres, "
                      f"CAST(len({S.int_list('genre_ids')}) AS INTEGER) AS n_genres FROM films_raw")


def normalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language codes stripped, lower-cased, placeholders to NULL."""
    return films(spark, tables_dir).select("id", P.normalize_category("original_language").alias("original_language"))


NORMALIZE_CATEGORY_SQL = f"SELECT id, {S.category('original_language')} AS original_language FROM films_raw"


def profit_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit and return on budget from parsed revenue and budget."""
    df = films(spark, tables_dir).select("id", P.to_number("budget").alias("budget"),
                                         P.to_number("revenue").alias("revenue"))
    return df.select("id", "budget", "revenue", P.profit("revenue", "budget").alias("profit"),
                     P.roi("revenue", "budget").alias("roi"))


PROFIT_ROI_SQL = f"""
SELECT id, budget, revenue, revenue - budget AS profit,
       CASE WHEN budget > 0 THEN (revenue - budget) / budget END AS roi
FROM (SELECT id, {S.number('budget')} AS budget, {S.number('revenue')} AS revenue FROM films_raw) t
"""

_CAPPED = ("budget", "runtime", "popularity", "vote_count")


def clamp_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving sanity caps on parsed numbers plus ln(1 + x) features."""
    df = films(spark, tables_dir).select(
        "id", *[P.clamp_positive(P.to_number(c), presets.SERVING_CAPS[c]).alias(c) for c in _CAPPED])
    return df.select("id", *_CAPPED, *[P.log1p(c).alias(f"{c}_log") for c in _CAPPED])


CLAMP_POSITIVE_SQL = (
    "SELECT id, " + ", ".join(_CAPPED) + ", " + ", ".join(f"ln(1 + {c}) AS {c}_log" for c in _CAPPED)
    + " FROM (SELECT id, " + ", ".join(
        f"{S.clamp(S.number(c), presets.SERVING_CAPS[c])} AS {c}" for c in _CAPPED) + " FROM films_raw) t"
)


def catalog_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose rating, vote count and popularity are present and in range."""
    df = films(spark, tables_dir).select("id", *[P.to_number(c).alias(c) for c in presets.CRITICAL_COLUMNS])
    return cleaning.range_filter(cleaning.drop_missing(df)).select("id", "vote_average", "vote_count", "popularity")


CATALOG_FILTER_SQL = f"""
SELECT id, vote_average, vote_count, popularity FROM (
  SELECT id, {S.number('vote_average')} AS vote_average, {S.number('vote_count')} AS vote_count,
         {S.number('popularity')} AS popularity FROM films_raw) t
WHERE vote_average BETWEEN 0 AND 10 AND vote_count >= 0 AND popularity >= 0
"""


def threshold_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit label from a rating of at least 7; unrated films dropped."""
    from tabflow.operators.labeling import threshold_label as label_rows
    df = films(spark, tables_dir).select("id", P.to_number("vote_average").alias("vote_average"))
    return label_rows(df)


THRESHOLD_LABEL_SQL = f"""
SELECT id, vote_average, CASE WHEN vote_average >= 7.0 THEN 1.0 ELSE 0.0 END AS label
FROM (SELECT id, {S.number('vote_average')} AS vote_average FROM films_raw) t
WHERE vote_average IS NOT NULL
"""


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct full row once."""
    return cleaning.distinct_rows(films(spark, tables_dir))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM films_raw"


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, exact repeats and distinct rows of the catalogue."""
    return profiling.duplicate_count(films(spark, tables_dir))


DUPLICATE_COUNT_SQL = """
SELECT CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c - 1) AS BIGINT) AS n_duplicates,
       CAST(count(*) AS BIGINT) AS n_distinct
FROM (SELECT count(*) AS c FROM films_raw GROUP BY ALL_COLUMNS) t
""".replace("ALL_COLUMNS", ", ".join(RAW_COLUMNS))


def catalog_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first `n` rows by id (other columns break ties, NULL first)."""
    df = films(spark, tables_dir)
    order = [F.asc_nulls_first(c) for c in df.columns]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


CATALOG_PREVIEW_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in RAW_COLUMNS)
    + ") AS INTEGER) AS rank, * FROM films_raw) t WHERE rank <= 5"
)


def genre_frequency(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty most frequent genre ids, repeats within a row counted."""
    df = films(spark, tables_dir).select(P.parse_int_list("genre_ids").alias("genres"))
    return cleaning.genre_frequency(df, "genres", n)


GENRE_FREQUENCY_SQL = f"""
SELECT genre_id, n, CAST(row_number() OVER (ORDER BY n DESC, genre_id) AS INTEGER) AS rank
FROM (SELECT g AS genre_id, count(*) AS n
      FROM (SELECT unnest({S.int_list('genre_ids')}) AS g FROM films_raw) t GROUP BY g) c
ORDER BY n DESC, genre_id LIMIT 20
"""


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue row as a scoring request plus its side data."""
    return build_request_rows(films(spark, tables_dir))


BUILD_REQUESTS_SQL = f"""
SELECT {S.number('popularity')} AS popularity, {S.number('vote_count')} AS vote_count,
       {S.year_prefix('release_date')} AS release_year,
       CASE WHEN original_language IS NULL OR original_language = '' THEN 'unknown'
            ELSE original_language END AS original_language,
       CAST(id AS VARCHAR) AS source_id, title, vote_average
FROM films_raw
"""


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaner: typed, filtered, de-duplicated model-ready table with top-20
    genre flags, written as CSV and read back from there."""
    cleaned = cleaning.clean_catalog(films(spark, tables_dir))
    path = csv_sink(cleaned, f"{run_folder(spark, 'clean_catalog')}/films_clean_csv")
    return csv_scan(spark, path, schema=cleaned.schema)


def merge_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film behind each id: ids that agree in imdb id, or in title and release year, are one film, over any chain.

    Texts are compared in lower case, with each run of white space as one space
    and none at the ends.  A film is named by its smallest id; `ids` counts its
    ids and `records` the catalogue rows with any of them.
    """
    def clean(c: str) -> Column:
        return F.regexp_replace(P.strip(F.lower(c)), f"[{P.WHITE_SPACE}]+", " ")

    rows = films(spark, tables_dir)
    year = F.year(P.parse_date("release_date")).cast("string")
    keys = F.array(F.when(clean("imdb_id") != "", F.concat(F.lit("imdb "), clean("imdb_id"))),
                   F.when(clean("title") != "", F.concat(year, F.lit(" "), clean("title"))))
    groups = connected_groups(rows.select("id", F.explode(keys).alias("key")))
    named = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).join(groups, "id", "left").select(
        "id", "n", F.coalesce("group", "id").alias("film_id"))
    sizes = named.groupBy("film_id").agg(F.count(F.lit(1)).alias("ids"), F.sum("n").alias("records"))
    return named.join(sizes, "film_id").select("id", "film_id", "ids", "records")


def genre_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films, ratings and share of hits per genre and release year.

    Exact copies of a row count once, and a film counts in full in each of its
    genres.  Films without genres or without a readable date have groups of
    their own.  Ratings outside 0 to 10 count as missing.
    """
    rating = P.to_number("vote_average")
    listed = cleaning.distinct_rows(films(spark, tables_dir)).select(
        F.explode_outer(F.array_distinct(P.parse_int_list("genre_ids"))).alias("genre_id"),
        F.year(P.parse_date("release_date")).alias("release_year"),
        F.when(rating.between(0, 10), rating).alias("rating"))
    return listed.groupBy("genre_id", "release_year").agg(
        F.count(F.lit(1)).alias("films"), F.count("rating").alias("rated"), F.avg("rating").alias("mean_rating"),
        F.avg((F.col("rating") >= presets.HIT_RATING).cast("double")).alias("hit_share"))


GENRE_TRENDS_SQL = f"""
SELECT genre_id, release_year, count(*) AS films, count(rating) AS rated, avg(rating) AS mean_rating,
       avg(CASE WHEN rating >= 7.0 THEN 1.0 WHEN rating < 7.0 THEN 0.0 END) AS hit_share
FROM (SELECT unnest(CASE WHEN len(genres) = 0 THEN [NULL]::BIGINT[] ELSE list_distinct(genres) END) AS genre_id,
             release_year, CASE WHEN r BETWEEN 0 AND 10 THEN r END AS rating
      FROM (SELECT {S.int_list('genre_ids')} AS genres, CAST(year({_D}) AS INTEGER) AS release_year,
                   {S.number('vote_average')} AS r FROM (SELECT DISTINCT * FROM films_raw) d) t) g
GROUP BY genre_id, release_year
"""


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue as a headed CSV folder and read it back as text."""
    df = films(spark, tables_dir)
    path = csv_sink(df, f"{run_folder(spark, 'csv_round_trip')}/films_csv")
    back = csv_scan(spark, path, infer_types=False)
    return back.select(*[F.col(c) for c in df.columns])


CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}" for c in RAW_COLUMNS) + " FROM films_raw"


def csv_scan_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the catalogue as CSV, then read it with inferred column types."""
    path = csv_sink(films(spark, tables_dir), f"{run_folder(spark, 'csv_scan')}/films_csv")
    return csv_scan(spark, path, infer_types=True)


def land_parquet(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = land_parquet_folder(df, f"{run_folder(spark, name)}/table")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- column and row selection

def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with column names stripped, lower-cased and spaces turned into `_`."""
    return cleaning.normalize_names(films(spark, tables_dir))


NORMALIZE_NAMES_SQL = "SELECT " + ", ".join(RAW_COLUMNS) + " FROM films_raw"


def select_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trainer's columns that the catalogue has, in the trainer's order."""
    return cleaning.select_existing(films(spark, tables_dir), presets.TRAINER_COLUMNS)


SELECT_EXISTING_SQL = "SELECT " + ", ".join(
    c for c in presets.TRAINER_COLUMNS if c in RAW_COLUMNS) + " FROM films_raw"


def drop_column_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue without image paths, overview, id and titles."""
    return cleaning.drop_column_groups(films(spark, tables_dir), text=True, ids=True)


DROP_COLUMN_GROUPS_SQL = ("SELECT * EXCLUDE (backdrop_path, poster_path, overview, id, title, original_title) "
                          "FROM films_raw")


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films whose parsed rating, vote count and popularity are all present, in or out of range."""
    df = films(spark, tables_dir).select("id", *[P.to_number(c).alias(c) for c in presets.CRITICAL_COLUMNS])
    return cleaning.drop_missing(df)


DROP_MISSING_SQL = f"""
SELECT id, vote_average, vote_count, popularity FROM (
  SELECT id, {S.number('vote_average')} AS vote_average, {S.number('vote_count')} AS vote_count,
         {S.number('popularity')} AS popularity FROM films_raw) t
WHERE vote_average IS NOT NULL AND vote_count IS NOT NULL AND popularity IS NOT NULL
"""


def list_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of genre ids per film, repeats included; unreadable lists count 0."""
    return films(spark, tables_dir).select("id", F.size(P.parse_int_list("genre_ids")).alias("n_genres"))


LIST_LENGTH_SQL = f"SELECT id, CAST(len({S.int_list('genre_ids')}) AS INTEGER) AS n_genres FROM films_raw"


def multi_hot(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A 0/1 `genre_<id>` flag per film for each of the `n` most frequent genre ids.

    The vocabulary (at most `n` rows) is counted over every film first and is
    the only thing brought to the driver; the flags are one projection.
    """
    df = films(spark, tables_dir).select("id", P.parse_int_list("genre_ids").alias("genres"))
    top = [r["genre_id"] for r in cleaning.genre_frequency(df, "genres", n).collect()]
    return cleaning.multi_hot(df, "genres", top)


def default_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language with a missing value filled as `unknown` (the empty string kept, as the stream does)."""
    return films(spark, tables_dir).select(
        "id", P.default_category(F.col("original_language"), "unknown").alias("original_language"))


DEFAULT_CATEGORY_SQL = "SELECT id, coalesce(original_language, 'unknown') AS original_language FROM films_raw"


# ---------------------------------------------------------------- sinks and text scans

def csv_scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the catalogue as CSV and read it back with every field as text and
    the pandas-style NA spellings read as NULL."""
    path = csv_sink(films(spark, tables_dir), f"{run_folder(spark, 'csv_scan_text')}/films_csv")
    return csv_scan_text_rows(spark, path, null_tokens=True).select(*RAW_COLUMNS)


CSV_SCAN_TEXT_SQL = "SELECT " + ", ".join(
    f"(CASE WHEN NOT {S.null_token(c)} THEN CAST({c} AS VARCHAR) END) AS {c}" for c in RAW_COLUMNS
) + " FROM films_raw"


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the catalogue as Parquet and read it back unchanged."""
    return land_parquet(spark, films(spark, tables_dir), "parquet_sink")


PARQUET_SINK_SQL = "SELECT * FROM films_raw"


def log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + x) of the four capped serving columns alone, NULL kept."""
    capped = films(spark, tables_dir).select(
        "id", *[P.clamp_positive(P.to_number(c), presets.SERVING_CAPS[c]).alias(c) for c in _CAPPED])
    return capped.select("id", *[P.log1p(c).alias(f"{c}_log") for c in _CAPPED])


LOG_FEATURES_SQL = (
    "SELECT id, " + ", ".join(f"ln(1 + {c}) AS {c}_log" for c in _CAPPED)
    + " FROM (SELECT id, " + ", ".join(
        f"{S.clamp(S.number(c), presets.SERVING_CAPS[c])} AS {c}" for c in _CAPPED) + " FROM films_raw) t"
)


def range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sanity ranges alone on parsed numbers: rating 0 to 10, votes and
    popularity from 0; a missing value fails its range."""
    df = films(spark, tables_dir).select("id", *[P.to_number(c).alias(c) for c in presets.CRITICAL_COLUMNS])
    return cleaning.range_filter(df).select("id", "vote_average", "vote_count", "popularity")


RANGE_FILTER_SQL = CATALOG_FILTER_SQL
