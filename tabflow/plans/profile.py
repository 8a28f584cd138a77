"""Profiling jobs over the raw catalogue with null tokens on: overview,
missing rates, numeric inference, column report, variance ranking,
histograms, correlations, target choice, quantile labels, class balance,
long text and feature roles, and the whole profile written as reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.operators import labeling, profiling
from tabflow.plans import sqlparts as S
from tabflow.plans.catalog import RAW_COLUMNS, films
from tabflow.sources.files import csv_sink
from tabflow.sources.tables import run_folder

TEXT_COLUMNS = tuple(c for c in RAW_COLUMNS if c != "id")
# The text columns that hold numbers, which numeric inference converts.
CONVERTED = presets.NUMERIC_TEXT_COLUMNS
STILL_TEXT = tuple(c for c in TEXT_COLUMNS if c not in CONVERTED)


def inferred_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue typed by its own numeric inference."""
    return profiling.inferred(films(spark, tables_dir))


def _nulled(c: str) -> str:
    return f"(CASE WHEN NOT {S.null_token(c)} THEN {c} END)"


# DuckDB: the catalogue after numeric inference, null tokens on.
INFERRED_SQL = "SELECT id, " + ", ".join(
    (f"{S.money(_nulled(c))} AS {c}" if c in CONVERTED else f"{_nulled(c)} AS {c}") for c in TEXT_COLUMNS
) + " FROM films_raw"


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, Spark type names and non-missing counts per column."""
    return profiling.table_overview(films(spark, tables_dir))


TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS \"column\", '{'bigint' if c == 'id' else 'string'}' AS dtype, "
    f"CAST(count(*) FILTER (WHERE NOT {S.null_token(c)}) AS BIGINT) AS non_null, "
    f"CAST(count(*) AS BIGINT) AS n_rows, {len(RAW_COLUMNS)} AS n_cols FROM films_raw"
    for i, c in enumerate(RAW_COLUMNS)
)


def missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty columns with the highest missing share."""
    return profiling.missing_rates(films(spark, tables_dir))


MISSING_RATES_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY missing_rate DESC, \"column\") AS INTEGER) AS rank, "
    "\"column\", missing_rate FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", avg(CASE WHEN {S.null_token(c)} THEN 1.0 ELSE 0.0 END) AS missing_rate "
        f"FROM films_raw" for c in RAW_COLUMNS)
    + ") t) r WHERE rank <= 20"
)


def infer_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which text columns convert to numbers (85% of present values parse)."""
    return profiling.infer_numeric(films(spark, tables_dir))


def _infer_row(c: str) -> str:
    if c == "id":
        return ("SELECT 'id' AS \"column\", CAST(count(id) AS BIGINT) AS non_missing, CAST(NULL AS BIGINT) AS parsed, "
                "CAST(NULL AS DOUBLE) AS share, false AS converted FROM films_raw")
    present = f"NOT {S.null_token(c)}"
    parsed = f"count(*) FILTER (WHERE {present} AND {S.money(c)} IS NOT NULL)"
    n = f"count(*) FILTER (WHERE {present})"
    share = f"CASE WHEN {n} > 0 THEN {parsed} / {n} END"
    return (f"SELECT '{c}' AS \"column\", CAST({n} AS BIGINT) AS non_missing, "
            f"CAST(CASE WHEN {n} > 0 THEN {parsed} END AS BIGINT) AS parsed, CAST({share} AS DOUBLE) AS share, "
            f"coalesce({share} >= 0.85, false) AS converted FROM films_raw")


INFER_NUMERIC_SQL = " UNION ALL ".join(_infer_row(c) for c in RAW_COLUMNS)


def column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile after inference, written as a headed CSV report.

    The report (one row per column) is checkpointed first, so writing it and
    returning it profile the table once."""
    folder = run_folder(spark, "column_report")
    report = profiling.column_report(inferred_films(spark, tables_dir)).checkpoint(eager=True)
    csv_sink(report, f"{folder}/column_report")
    return report


def approx_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column report with sketch-based distinct counts and medians."""
    return profiling.column_report(inferred_films(spark, tables_dir), approximate=True)


def _report_row(c: str) -> str:
    numeric = c == "id" or c in CONVERTED
    dtype = "bigint" if c == "id" else ("double" if c in CONVERTED else "string")
    x = f"CAST({c} AS DOUBLE)"
    stats = (f"CAST(min({x}) AS DOUBLE) AS min, CAST(max({x}) AS DOUBLE) AS max, stddev_samp({x}) AS std, "
             f"median({x}) AS median, avg({x}) AS mean" if numeric else
             "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS std, "
             "CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean")
    return (f"SELECT '{c}' AS \"column\", '{dtype}' AS dtype, CAST(count(*) - count({c}) AS BIGINT) AS missing_count, "
            f"(count(*) - count({c})) / count(*) AS missing_rate, CAST(count(DISTINCT {c}) AS BIGINT) AS nunique, "
            f"{stats} FROM inferred")


COLUMN_REPORT_SQL = (
    f"WITH inferred AS ({INFERRED_SQL}) SELECT CAST(row_number() OVER (ORDER BY missing_rate DESC, nunique DESC, "
    f"\"column\") AS INTEGER) AS rank, * FROM (" + " UNION ALL ".join(_report_row(c) for c in RAW_COLUMNS) + ") t"
)


def variance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns by sample variance, top fifteen."""
    return profiling.variance_ranking(inferred_films(spark, tables_dir))


_NUMERIC_AFTER = ("id",) + CONVERTED
_VARIANCES = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", var_samp(CAST({c} AS DOUBLE)) AS variance FROM inferred" for c in _NUMERIC_AFTER)
VARIANCE_RANKING_SQL = (
    f"WITH inferred AS ({INFERRED_SQL}) SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY variance DESC "
    f"NULLS LAST, \"column\") AS INTEGER) AS rank, \"column\", variance FROM ({_VARIANCES}) v) r WHERE rank <= 15"
)


def histogram(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """Forty-bin histograms of the eight highest-variance numeric columns."""
    df = inferred_films(spark, tables_dir)
    top = [r["column"] for r in profiling.variance_ranking(df).where(F.col("rank") <= 8).collect()]
    return profiling.histogram(df, top, bins)


_LONG = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS x FROM inferred" for c in _NUMERIC_AFTER)
HISTOGRAM_SQL = f"""
WITH inferred AS ({INFERRED_SQL}),
ranked AS (SELECT "column", row_number() OVER (ORDER BY variance DESC NULLS LAST, "column") AS rk FROM ({_VARIANCES}) v),
vals AS (SELECT l."column", l.x FROM ({_LONG}) l JOIN ranked r ON r."column" = l."column" WHERE r.rk <= 8 AND l.x IS NOT NULL),
b0 AS (SELECT "column", min(x) AS a, max(x) AS b FROM vals GROUP BY "column"),
b AS (SELECT "column", CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo0,
             (CASE WHEN a = b THEN b + 0.5 ELSE b END - CASE WHEN a = b THEN a - 0.5 ELSE a END) / 40 AS w FROM b0),
counts AS (SELECT v."column", CAST(least(40, floor((v.x - b.lo0) / b.w) + 1) AS INTEGER) AS bin, count(*) AS n
           FROM vals v JOIN b ON b."column" = v."column" GROUP BY ALL),
grid AS (SELECT b."column", CAST(k AS INTEGER) AS bin, b.lo0 + (k - 1) * b.w AS lo, b.lo0 + (k - 1) * b.w + b.w AS hi
         FROM b, range(1, 41) r(k))
SELECT g."column", g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c ON c."column" = g."column" AND c.bin = g.bin
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns."""
    return profiling.correlation_matrix(inferred_films(spark, tables_dir))


def _pair(a: str, b: str) -> str:
    xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    if a == b:
        r = f"CASE WHEN regr_sxx({xa}, {xa}) > 0 THEN 1.0 END"
    else:
        r = (f"greatest(-1.0, least(1.0, regr_sxy({xb}, {xa}) / "
             f"nullif(sqrt(regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa})), 0)))")
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({r} AS DOUBLE) AS r FROM inferred"


CORRELATION_MATRIX_SQL = f"WITH inferred AS ({INFERRED_SQL}) " + " UNION ALL ".join(
    _pair(a, b) for a in _NUMERIC_AFTER for b in _NUMERIC_AFTER)


def pick_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column the hit label is built from."""
    return labeling.pick_target(inferred_films(spark, tables_dir))


_PICK = ("CASE " + " ".join(f"WHEN count({c}) > {presets.TARGET_MIN_VALUES} THEN '{c}'"
                            for c in presets.TARGET_CANDIDATES) + " END")
_PICK_N = ("CASE " + " ".join(f"WHEN count({c}) > {presets.TARGET_MIN_VALUES} THEN count({c})"
                              for c in presets.TARGET_CANDIDATES) + " END")
PICK_TARGET_SQL = (f"WITH inferred AS ({INFERRED_SQL}) SELECT {_PICK} AS target_source, "
                   f"CAST({_PICK_N} AS BIGINT) AS non_missing FROM inferred")


def _labelled(spark: SparkSession, tables_dir: str, approximate: bool = False) -> DataFrame:
    df = inferred_films(spark, tables_dir)
    source = labeling.pick_target(df).first()["target_source"]
    return labeling.quantile_label(df, source, approximate=approximate)


def quantile_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit when the target reaches the exact 75th percentile."""
    return _labelled(spark, tables_dir)


def approx_quantile_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit when the target reaches a sketch-estimated 75th percentile."""
    return _labelled(spark, tables_dir, approximate=True)


_TARGET_VALUE = "CASE (SELECT target_source FROM pick) " + " ".join(
    f"WHEN '{c}' THEN CAST({c} AS DOUBLE)" for c in presets.TARGET_CANDIDATES) + " END"
_LABELLED = f"""
WITH inferred AS ({INFERRED_SQL}),
pick AS (SELECT {_PICK} AS target_source FROM inferred),
v AS (SELECT id, {_TARGET_VALUE} AS target_value FROM inferred),
t AS (SELECT quantile_cont(target_value, 0.75) AS threshold FROM v)
SELECT id, target_value, threshold, CAST(coalesce(target_value >= threshold, false) AS INTEGER) AS target_hit
FROM v, t
"""
QUANTILE_LABEL_SQL = _LABELLED


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per hit class."""
    return labeling.class_balance(_labelled(spark, tables_dir))


CLASS_BALANCE_SQL = (f"SELECT target_hit, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share "
                     f"FROM ({_LABELLED}) l GROUP BY target_hit")


def long_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns whose mean length is above eighty characters."""
    return profiling.long_text_columns(inferred_films(spark, tables_dir))


LONG_TEXT_COLUMNS_SQL = f"WITH inferred AS ({INFERRED_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", coalesce(avg(length({c})), 0.0) AS avg_len, "
    f"coalesce(avg(length({c})), 0.0) > 80 AS is_long FROM inferred" for c in STILL_TEXT)


def feature_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A baseline role for every column of the labelled catalogue."""
    df = inferred_films(spark, tables_dir)
    source = labeling.pick_target(df).first()["target_source"]
    # Roles depend on the label's name and type only.
    return labeling.feature_roles(df.withColumn("target_hit", F.lit(0)), "target_hit", source)


_LONG_FLAGS = " UNION ALL ".join(
    f"SELECT '{c}' AS c, coalesce(avg(length({c})), 0.0) > 80 AS is_long FROM inferred" for c in STILL_TEXT)
FEATURE_ROLES_SQL = f"""
WITH inferred AS ({INFERRED_SQL}),
pick AS (SELECT {_PICK} AS target_source FROM inferred),
flags AS ({_LONG_FLAGS}),
cols AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {'true' if c in _NUMERIC_AFTER else 'false'})" for c in RAW_COLUMNS)},
         ('target_hit', true)) v(c, numeric))
SELECT cols.c AS "column",
       CASE WHEN cols.c = 'target_hit' THEN 'target'
            WHEN cols.c = (SELECT target_source FROM pick) THEN 'leak'
            WHEN cols.c IN ({", ".join(f"'{c}'" for c in presets.IDENTIFIER_COLUMNS)}) THEN 'identifier'
            WHEN coalesce(flags.is_long, false) THEN 'long_text'
            WHEN cols.numeric THEN 'numeric' ELSE 'categorical' END AS role
FROM cols LEFT JOIN flags ON flags.c = cols.c
"""


def profile_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profile, each report written as a headed CSV folder.

    Overview, duplicates and missing rates describe the table as read; the
    column report, variance ranking, histograms and correlations describe it
    after numeric inference.  Returns one row per report: its name, rows and
    folder.
    """
    raw = films(spark, tables_dir)
    typed = profiling.inferred(raw)
    top = profiling.variance_ranking(typed)
    reports = {
        "table_overview": profiling.table_overview(raw),
        "duplicate_count": profiling.duplicate_count(raw),
        "missing_rates": profiling.missing_rates(raw),
        "infer_numeric": profiling.infer_numeric(raw),
        "column_report": profiling.column_report(typed),
        "variance_ranking": top,
        "histogram": profiling.histogram(typed, [r["column"] for r in top.where("rank <= 8").collect()]),
        "correlation_matrix": profiling.correlation_matrix(typed),
    }
    folder = run_folder(spark, "profile_dataset")
    rows = []
    for name, report in reports.items():
        path = csv_sink(report, f"{folder}/{name}")
        rows.append((name, spark.read.option("header", "true").csv(path).count(), path))
    return spark.createDataFrame(rows, "report string, rows bigint, path string")
