"""Catalogue cleaning: names, typed columns, filters, de-duplication and the
genre vocabulary.  Each operator takes and returns a DataFrame and keeps the
work in one projection or one aggregation, so Catalyst can push filters and
prune columns down to the scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.functions import parsing as P


def normalize_names(df: DataFrame, lower: bool = True) -> DataFrame:
    """Strip column names; with `lower`, also lower-case them and turn spaces into `_`.

    Two columns that end up with one name are an error.
    """
    names = []
    for c in df.columns:
        n = c.strip()
        if lower:
            n = n.lower().replace(" ", "_")
        names.append(n)
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalizing: {names}")
    return df.toDF(*names)


def select_existing(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """The wanted columns that exist, in wanted order."""
    present = set(df.columns)
    return df.select([c for c in wanted if c in present])


def drop_column_groups(df: DataFrame, text: bool = True, ids: bool = True) -> DataFrame:
    """Drop image paths always, the overview with `text`, ids and titles with `ids`."""
    drop = ["backdrop_path", "poster_path"]
    if text:
        drop.append("overview")
    if ids:
        drop += ["id", "title", "original_title"]
    return df.drop(*[c for c in drop if c in df.columns])


def drop_missing(df: DataFrame, cols: Sequence[str] = presets.CRITICAL_COLUMNS) -> DataFrame:
    """Drop rows missing any of the present critical columns."""
    subset = [c for c in cols if c in df.columns]
    return df.dropna(subset=subset) if subset else df


def in_range(df: DataFrame) -> Column:
    """The cleaner's sanity ranges: rating 0 to 10, votes and popularity from 0."""
    cond = F.lit(True)
    if "vote_average" in df.columns:
        cond = cond & F.col("vote_average").between(0, 10)
    if "vote_count" in df.columns:
        cond = cond & (F.col("vote_count") >= 0)
    if "popularity" in df.columns:
        cond = cond & (F.col("popularity") >= 0)
    return cond


def range_filter(df: DataFrame) -> DataFrame:
    """Keep rows inside the sanity ranges (NULLs fail them)."""
    return df.filter(in_range(df))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct full row once; NULL equals NULL."""
    return df.dropDuplicates()


def genre_frequency(df: DataFrame, list_col: str = "genres", n: int = 20,
                    element: str = "genre_id") -> DataFrame:
    """The `n` most frequent list elements, repeats within a row counted.

    Elements are counted with a partial (map-side) aggregation, so only one row
    per distinct element and partition is shuffled; the top-n is a bounded
    take-ordered, not a full sort.
    """
    counts = (
        df.select(F.explode(list_col).alias(element))
        .groupBy(element).agg(F.count(F.lit(1)).alias("n"))
    )
    top = counts.orderBy(F.desc("n"), F.asc(element)).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc(element)))
    ).select(element, "n", "rank")


def multi_hot(df: DataFrame, list_col: str, elements: Sequence[int], prefix: str = "genre_") -> DataFrame:
    """A 0/1 column `<prefix><id>` per element, in the given order; drops the list."""
    cols = [F.array_contains(list_col, F.lit(e)).cast("int").alias(f"{prefix}{e}") for e in elements]
    return df.select(*[c for c in df.columns if c != list_col], *cols)


def type_catalog(df: DataFrame) -> DataFrame:
    """The cleaner's typing step in one projection: text that spells a missing
    value to NULL, flags as booleans, numbers as doubles (junk to NULL), the
    release date split into four parts, the genre list parsed and counted, and
    the language normalized."""
    df = df.select([P.null_tokens_to_null(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
    out = []
    for c in df.columns:
        if c in ("adult", "video"):
            out.append(P.to_boolean(c).alias(c))
        elif c in presets.NUMERIC_TEXT_COLUMNS:
            out.append(P.to_number(c).alias(c))
        elif c == "id":
            out.append(P.to_number(F.col(c)).cast("bigint").alias(c))
        elif c == "release_date":
            out.extend(P.date_parts(c))
        elif c == "genre_ids":
            out.append(P.parse_int_list(c).alias("genre_ids"))
            out.append(F.size(P.parse_int_list(c)).alias("n_genres"))
        elif c == "original_language":
            out.append(P.normalize_category(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def clean_catalog(df: DataFrame, drop_text_columns: bool = True, drop_id_and_titles: bool = True,
                  top_n_genres: int = 20) -> DataFrame:
    """Raw catalogue (text columns) -> model-ready table.

    Order matters and follows the cleaner: names stripped, columns typed, the
    genre vocabulary counted over every row before any row is dropped, then
    columns dropped, critical NULLs and out-of-range rows removed, and full-row
    duplicates removed last (so films that differ only in a dropped id merge).
    The vocabulary is at most `top_n_genres` rows, the only thing brought to
    the driver.
    """
    typed = type_catalog(normalize_names(df, lower=False))
    if "genre_ids" in typed.columns:
        top = genre_frequency(typed, "genre_ids", top_n_genres).collect()
        typed = multi_hot(typed, "genre_ids", [r["genre_id"] for r in top])
    typed = drop_column_groups(typed, drop_text_columns, drop_id_and_titles)
    typed = drop_missing(typed)
    typed = range_filter(typed)
    return distinct_rows(typed)
