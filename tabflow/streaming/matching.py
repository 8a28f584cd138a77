"""Matching requests and replies as two streams within the reply deadline.

Both streams carry a watermark on their message time.  A watermarked left
outer join on (id, time bucket) -- each request probes its own bucket of
deadline width and the next -- pairs each request with the replies of its id
inside the deadline; the bucket spreads a hot id over many state keys.  An
event-time aggregation per request then keeps the earliest reply.  Spark
emits a request only once the watermarks have passed its deadline, so no
row is revised; state older than the deadline plus the allowed lateness is
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow import presets
from tabflow.operators.replies import message_id
from tabflow.streaming.state import one_part_per_core


def _micros(c):
    return F.unix_micros(c)


def match_reply_streams(requests: DataFrame, replies: DataFrame,
                        deadline_s: float = presets.REPLY_DEADLINE_SECONDS,
                        lateness: str = presets.STREAM_LATENESS) -> DataFrame:
    """Streaming version of `match_replies`; append mode, one row per request."""
    width = int(round(deadline_s * 1_000_000))
    req = (requests.select("msg_id", message_id(F.col("value")).alias("id"), F.col("msg_ts").alias("sent_ts"))
           .where(F.col("id").isNotNull())
           .withWatermark("sent_ts", lateness))
    rep = (replies.select(F.col("msg_id").alias("reply_msg_id"), message_id(F.col("value")).alias("rid"),
                          F.col("msg_ts").alias("reply_ts"))
           .where(F.col("rid").isNotNull())
           .withWatermark("reply_ts", lateness)
           .withColumn("rb", F.floor(_micros(F.col("reply_ts")) / width)))
    sent_b = F.floor(_micros(F.col("sent_ts")) / width)
    probes = req.withColumn("qb", F.explode(F.array(sent_b, sent_b + 1)))
    cond = F.expr(
        f"id = rid AND qb = rb AND reply_ts >= sent_ts AND reply_ts <= sent_ts + INTERVAL {deadline_s} SECONDS")
    pairs = probes.join(rep, cond, "leftOuter")
    best = pairs.groupBy("msg_id", "id", "sent_ts").agg(
        F.min(F.when(F.col("reply_msg_id").isNotNull(),
                     F.struct(F.col("reply_ts"), F.col("reply_msg_id")))).alias("m"))
    return best.select(
        "msg_id", "id", "sent_ts",
        F.col("m.reply_msg_id").alias("reply_msg_id"),
        F.col("m.reply_ts").alias("reply_ts"),
        ((_micros(F.col("m.reply_ts")) - _micros(F.col("sent_ts"))) / 1000.0).alias("latency_ms"),
        F.col("m").isNull().alias("timed_out"),
    )


def run_matching(requests: DataFrame, replies: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Write matches and timeouts as Parquet files, exactly once, as event time passes."""
    matched = match_reply_streams(requests, replies)
    writer = (matched.writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with one_part_per_core(requests.sparkSession):
        return writer.start()
