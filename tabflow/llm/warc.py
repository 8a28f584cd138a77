"""WARC archives of pages, and a capture index merged from sorted runs.

Records are composed as text and written by Spark's text writer, whose line
separator is the blank line that ends a WARC record; so archives can go to any
file system that Spark writes, with its commit protocol.  Reading an archive
gives one sorted run of captures.  The runs are dealt out by ranges of URL key
and time, and each range merges its parts of the runs with a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.common import landed

BREAK = "\r\n"
#: Records in one archive file at most, which also bounds what a reading task holds.
RECORDS_PER_FILE = 10_000
#: Captures that one task merges, about; they take some 50 MB.
CAPTURES_PER_RANGE = 50_000
#: Merged captures handed on at a time.
ROWS_PER_BATCH = 10_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CAPTURE = ("url_key string, captured_at timestamp, record_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, archive string, position long")


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 digest in base 32: each 5 digits are 4 letters."""
    letters = []
    for at in range(1, 41, 5):
        bits = F.conv(F.substring(sha1, at, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archives(pages: DataFrame, path: str, *, record_id: str, url: str, payload: str, captured_at: Column,
                   least_bytes: int = 0) -> None:
    """Write one WARC record per page as gzipped archives below `path`.

    Of records with equal payloads of at least `least_bytes` bytes, the one
    with the largest id is the response and the others are revisits that refer
    to it without repeating the payload.  A NULL payload is an empty one, and a
    NULL URL is `about:blank`; line breaks and spaces in URLs are escaped.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    safe = F.coalesce(F.col(url), F.lit("about:blank"))
    for character, code in (("\r", "%0D"), ("\n", "%0A"), (" ", "%20"), ("\t", "%09")):
        safe = F.replace(safe, F.lit(character), F.lit(code))
    records = pages.select(F.col(record_id).alias("id"), safe.alias("url"), captured_at.alias("at"), body.alias("body"),
                           F.sha1(body).alias("digest"))
    same = (records.filter(F.octet_length("body") >= least_bytes).groupBy("digest")
            .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("digest", "first"))
    # Landed, so that Spark knows its size and moves it rather than the pages where it is small.
    linked = records.join(landed(same, "repeated-payloads"), "digest", "left")
    revisit = F.coalesce((F.col("first") != F.col("id")) & (F.octet_length("body") >= least_bytes), F.lit(False))
    stored = F.when(revisit, F.lit("")).otherwise(F.col("body"))
    header = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("digest"))),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("body")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))),
        F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), F.octet_length(stored))]
    (linked.select(F.concat(F.concat_ws(BREAK, *header), F.lit(BREAK * 2), stored).alias("record")).write
     .option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and content of each record; contents may hold anything, even other records."""
    while True:
        at, fields = stream.tell(), {}
        if not stream.readline():
            return
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield at, fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def url_key(url: str) -> str:
    """A URL with its host's labels reversed, so that a site's captures sort together."""
    parts = urlsplit(url)
    labels = (parts.hostname or "").split(".")
    path = f"{parts.path or '/'}{'?' + parts.query if parts.query else ''}"
    return f"{','.join(reversed(labels))}){path}".lower()


def _sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One sorted run of captures per archive."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            run = []
            for at, fields, body in read_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                    raise ValueError(f"damaged record at {at} in {path}")
                number = lambda name: int(fields[name][10:-1]) if name in fields else None
                url = fields["WARC-Target-URI"]
                run.append((url_key(url), pd.Timestamp(fields["WARC-Date"]).tz_localize(None), number("WARC-Record-ID"), url,
                            fields["WARC-Type"], number("WARC-Refers-To"), int(fields["WARC-Payload-Length"]), digest, path, at))
            run.sort(key=lambda capture: capture[:3])
            yield _frame(run)


def _frame(captures: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(captures, columns=[field.split()[0] for field in CAPTURE.split(", ")])
    return frame.astype({"refers_to": "Int64"})


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of tuples with a loser tree.

    Every inner node keeps the loser of its match, so replacing the winner
    takes one comparison per level.
    """
    size = 1
    while size < len(runs):
        size *= 2
    sources = [iter(run) for run in runs] + [iter(())] * (size - len(runs))
    heads = [next(source, None) for source in sources]
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + size) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merged_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge one range's parts of the runs; a part ends where the order of its keys breaks."""
    runs: list[list[tuple]] = []
    for batch in batches:
        refers = batch["refers_to"].astype("Int64").astype(object).where(batch["refers_to"].notna(), None)
        for capture in zip(*(refers if name == "refers_to" else batch[name] for name in batch)):
            keyed = (capture[:3], len(runs), capture)
            if runs and runs[-1][-1][0] <= keyed[0]:
                runs[-1].append((keyed[0], len(runs) - 1, capture))
            else:
                runs.append([keyed])
    merged = merge_runs(runs)
    while part := list(islice(merged, ROWS_PER_BATCH)):
        yield _frame([capture for _, _, capture in part])


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives below `path`, ordered by URL key, time and id.

    Ranges are cut by all three, so one page captured very often spans several.
    There are more of them the more captures there are, so that each fits in a task's
    memory.  Repeated pages give a capture each.
    """
    files = spark.read.format("binaryFile").load(path).filter(F.col("path").endswith(".gz")).select("path", "content")
    runs = landed(files.mapInPandas(_sorted_runs, CAPTURE), "capture-runs")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // CAPTURES_PER_RANGE))
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "record_id").mapInPandas(_merged_range, CAPTURE)
