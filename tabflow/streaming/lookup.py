"""A lookup table with the newest reply per request id, kept on disk by a stream.

Each micro-batch adds one small table with its ids' newest replies and counts.
After some batches they are merged into one, so a reader has few files to look
at and no batch rewrites the whole table.  Tables are never changed once they
are complete, so readers need no lock, and a batch that runs twice after a
restart counts once.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.functions import messages as M
from tabflow.sources.tables import path_exists
from tabflow.streaming.serving import run_batches

SCHEMA = "id string, msg_id bigint, msg_ts timestamp, value string, replies bigint"
#: Batches after which their tables are merged into one.
MERGE_EVERY = 16
_NAME = re.compile(r"(?P<first>\d{12})-(?P<last>\d{12})-[0-9a-f]{12}")


def _newest(parts: DataFrame) -> DataFrame:
    """One row per id of a table that may hold several."""
    newest = F.max(F.struct("msg_ts", "msg_id", "value")).alias("newest")
    return parts.groupBy("id").agg(newest, F.sum("replies").alias("replies")).select(
        "id", "newest.msg_id", "newest.msg_ts", "newest.value", "replies")


def _tables(spark: SparkSession, folder: str) -> list[tuple[int, int, str]]:
    """First batch, last batch and path of the complete tables that together hold every batch once."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for entry in fs.listStatus(path):
        match = _NAME.fullmatch(entry.getPath().getName())
        if match and path_exists(spark, f"{entry.getPath().toString()}/_SUCCESS"):
            found.append((int(match["first"]), int(match["last"]), entry.getPath().toString()))
    chosen: list[tuple[int, int, str]] = []
    for first, last, table in sorted(found, key=lambda t: (t[0], -t[1], t[2])):
        if not chosen or first > chosen[-1][1]:
            chosen.append((first, last, table))
    return chosen


def _add(rows: DataFrame, folder: str, first: int, last: int) -> None:
    """Write a table of its own for these batches; sorted by id, so that a search for one id skips most of it."""
    rows.sortWithinPartitions("id").write.parquet(f"{folder}/{first:012d}-{last:012d}-{uuid.uuid4().hex[:12]}")


def latest_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup table as of the last finished batch, one row per id.

    A filter on `id` reaches the files, so one reply is found without reading all.
    """
    tables = [path for _, _, path in _tables(spark, folder)]
    return _newest(spark.read.schema(SCHEMA).parquet(*tables)) if tables else spark.createDataFrame([], SCHEMA)


def keep_latest_replies(messages: DataFrame, folder: str, checkpoint: str, merge_every: int = MERGE_EVERY, **trigger) -> StreamingQuery:
    """Keep the lookup table in `folder` up to date with a stream of replies.

    Messages without a string id are ignored.  The newest reply is that with
    the greatest time, then the greatest message number, whatever the order of arrival.
    A folder belongs to one checkpoint, whose batch numbers tell what it holds.
    """
    spark = messages.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = _tables(spark, folder)
        if any(first <= batch_id <= last for first, last, _ in tables):
            return  # written before a restart
        counted = batch.select(M.string_id(F.col("value")).alias("id"), "msg_id", "msg_ts", "value", F.lit(1).cast("bigint").alias("replies"))
        _add(_newest(counted.where(F.col("id").isNotNull())), folder, batch_id, batch_id)
        if (batch_id + 1) % merge_every == 0:
            _merge(spark, folder, merge_every)

    return run_batches(messages.select("msg_id", "msg_ts", "value"), checkpoint, handle, **trigger)


def _merge(spark: SparkSession, folder: str, merge_every: int) -> None:
    """Merge the newest tables of about equal span, so that a row is rewritten only a few times in all."""
    tables = _tables(spark, folder)
    span = merge_every
    while True:
        end = tables[-1][1]
        newest = [t for t in tables if t[0] > end - span]
        if len(newest) > 1:
            _add(_newest(spark.read.schema(SCHEMA).parquet(*[path for _, _, path in newest])), folder, newest[0][0], end)
            tables = _tables(spark, folder)
        if (end + 1) % (span * merge_every):
            return
        span *= merge_every
