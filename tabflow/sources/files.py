"""CSV and Parquet sources and sinks for catalogue tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.parsing import null_tokens_to_null
from tabflow import presets

# Options that make a CSV round trip lossless: fields with quotes, commas or
# line breaks are quoted with quotes doubled, padding is kept, and NULL (an
# empty unquoted field) stays apart from the empty string (`""`).
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": None,
    "emptyValue": '""',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
# Spark compares every field with `nullValue` after parsing, so a quoted empty
# field would also read as NULL.  Reading it as this private-use character
# first keeps it apart; it is turned back into the empty string right away.
_EMPTY_MARK = "\ue000"

_CSV_READ = {
    "emptyValue": _EMPTY_MARK,
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_sink(df: DataFrame, path: str) -> str:
    """Overwrite a headed CSV folder at `path`; one file per partition."""
    writer = df.write.mode("overwrite")
    for k, v in _CSV_WRITE.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.csv(path)
    return path


def csv_scan(spark: SparkSession, path: str, infer_types: bool = True, schema=None) -> DataFrame:
    """Read a headed CSV with quoted line breaks and doubled quotes.

    With `infer_types` Spark samples the data for column types; a given
    `schema` skips that pass.  A missing path is an error.
    """
    reader = spark.read.options(**_CSV_READ)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer_types else "false")
    df = reader.csv(path)
    return df.select([
        (F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
         if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields
    ])


def csv_scan_text(spark: SparkSession, path: str, null_tokens: bool = False) -> DataFrame:
    """Read a headed CSV with every field as text.

    With `null_tokens`, text that is exactly a pandas-style NA token becomes
    NULL.  Empty input is an error.
    """
    df = csv_scan(spark, path, infer_types=False)
    if null_tokens:
        df = df.select([null_tokens_to_null(F.col(c), presets.NULL_TOKENS).alias(c) for c in df.columns])
    if df.isEmpty():
        raise ValueError(f"no rows in {path}")
    return df


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite Parquet at `path`, optionally partitioned by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
