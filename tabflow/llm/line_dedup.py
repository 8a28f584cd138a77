"""Removal of boilerplate lines: lines that many different sites carry in many different texts.

A page that is copied to many sites does not make its lines boilerplate, since
all its copies are one text.  How many sites and texts have a line is estimated
with two HyperLogLog sketches per line, merged by aggregation.  Only lines with
an estimate near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import WHITE_SPACE, free_name, landed, row_key

#: Distinct sites, and distinct texts, from which on a line is boilerplate.
MIN_SITES = 10
#: Binary logarithm of a sketch's size; its standard error is 1.04 / sqrt(2 ** SKETCH_LOG_SIZE).
SKETCH_LOG_SIZE = 10


def line_index(docs: DataFrame, *, doc_id: str, text: str, site: str) -> DataFrame:
    """One row (key, at, line, site) per line with a character other than white space.

    `line` is a 64-bit hash of the trimmed line; a NULL site counts as one of its own.
    """
    lines = docs.select(row_key(doc_id, text).alias("key"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.posexplode_outer(F.split(text, "\n")).alias("at", "raw"))
    trimmed = F.btrim("raw", F.lit(WHITE_SPACE))
    return lines.filter(trimmed != "").select(
        "key", "at", F.xxhash64(trimmed).alias("line"), "site")


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The `line` hashes that occur on at least `min_sites` distinct sites and in as many distinct texts.

    Lines with fewer occurrences than that need no sketch.  Estimates within
    four standard errors of the threshold are replaced by exact counts.
    """
    frequent = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_sites).select("line")
    found = lines.select("line", "site", F.col("key")["body"].alias("body")).join(landed(frequent, "frequent-lines"), "line", "left_semi")
    margin = 4 * 1.04 / math.sqrt(2 ** SKETCH_LOG_SIZE)
    sketched = found.groupBy("line").agg(*(F.hll_sketch_agg(c, SKETCH_LOG_SIZE).alias(c) for c in ("site", "body")))
    spread = F.least(F.hll_sketch_estimate("site"), F.hll_sketch_estimate("body"))
    estimated = landed(sketched.select("line", spread.alias("spread")).filter(F.col("spread") >= min_sites * (1 - margin)), "line-spread")
    near = F.col("spread") <= min_sites * (1 + margin)
    exact = (found.join(estimated.filter(near).select("line"), "line", "left_semi")
             .groupBy("line").agg(F.least(F.count_distinct("site"), F.count_distinct("body")).alias("spread"))
             .filter(F.col("spread") >= min_sites))
    return estimated.filter(~near).select("line").unionAll(exact.select("line"))


def remove_widespread_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                            min_sites: int = MIN_SITES, length: str | None = None, n_removed: str | None = None) -> DataFrame:
    """`docs` with boilerplate lines taken out of `text`; all rows and other columns stay.

    Only a text that has no other line is left whole, since nothing would remain
    of it; document-level deduplication handles its copies.  NULL and empty
    texts stay as they are.  `length` names a column that holds the
    text's number of characters and is brought up to date; `n_removed` names a
    new column for the number of lines taken out.
    """
    lines = landed(line_index(docs, doc_id=doc_id, text=text, site=site), "line-index")
    spread = landed(widespread_lines(lines, min_sites), "widespread-lines")
    key, found, parts, keep = free_name(docs, "key", "found", "parts", "keep")
    places = landed(lines.join(spread, "line", "left_semi").groupBy("key")
                    .agg(F.sort_array(F.collect_set("at")).alias(found))
                    .withColumnRenamed("key", key), "widespread-line-places")
    parts_of = F.split(text, "\n")
    n_lines = F.size(F.filter(parts_of, lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""))
    # The lines between two removed ones are taken as one slice, so the work follows the text's length.
    starts = F.concat(F.array(F.lit(0)), F.transform(found, lambda at: at + 1))
    ends = F.concat(found, F.array(F.size(parts)))
    kept = F.flatten(F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda gap: F.slice(
        parts, gap["start"] + 1, gap["end"] - gap["start"])))
    joined = (docs.withColumn(key, row_key(doc_id, text)).join(places.hint("merge"), key, "left")
              .withColumn(keep, F.col(found).isNull() | (F.size(found) == n_lines))
              .withColumn(parts, F.when(~F.col(keep), parts_of))
              .withColumn(text, F.when(F.col(keep), F.col(text)).otherwise(F.array_join(kept, "\n"))))
    if length:
        joined = joined.withColumn(length, F.char_length(text).cast(docs.schema[length].dataType))
    if n_removed:
        joined = joined.withColumn(n_removed, F.when(F.col(keep), F.lit(0)).otherwise(F.size(found)))
    return joined.select(*docs.columns, *([n_removed] if n_removed else []))
