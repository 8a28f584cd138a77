"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.sources.tables import run_folder

#: The six ASCII white-space characters, and a pattern for runs of them.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def free_name(df: DataFrame, *wanted: str) -> list[str]:
    """Column names that `df` doesn't have yet, made from the wanted ones.

    Names are compared without case, as Spark does.
    """
    taken, out = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def word_list(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN), "")


def row_key(doc_id: str, text: str) -> Column:
    """A join key for a document: its id together with a hash of its text.

    Rows with a NULL or repeated id still find what was worked out for their
    own text: a struct of two NULLs equals another one, unlike NULL itself.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("body"))


def landed(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to the shared folder and read back.

    This cuts the lineage: an executor lost later costs only its own tasks, and
    several readers share one computation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(table: DataFrame, most_bytes: int = 32 << 20) -> DataFrame:
    """`table`, marked to be copied to every executor in a join if its rows measure at most `most_bytes`.

    Beyond that Spark joins it by a shuffle.
    """
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= most_bytes else table
