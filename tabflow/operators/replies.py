"""Requests and replies as tables: building requests from catalogue rows,
flattening reply bundles, and pairing each request with its first reply.

Pairing is a range condition (reply time within the deadline after sending).
It is answered by a running minimum inside (id, time bucket) partitions plus a
one-row-per-bucket lookup, so a hot id such as a health probe is spread over
its buckets and no request is paired with every reply of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.functions import messages as M
from tabflow.functions import parsing as P
from tabflow.operators.quantiles import exact_quantiles


def request_features(df: DataFrame) -> list[Column]:
    """The client's request fields from a raw catalogue row."""
    return [
        P.to_number("popularity").alias("popularity"),
        P.to_number("vote_count").alias("vote_count"),
        P.year_prefix("release_date").alias("release_year"),
        P.default_category(F.col("original_language"), "unknown", empty_too=True).alias("original_language"),
    ]


def build_requests(df: DataFrame) -> DataFrame:
    """Each catalogue row as request fields plus side data (source id, title, rating as text)."""
    return df.select(
        *request_features(df),
        F.col("id").cast("string").alias("source_id"),
        F.col("title").cast("string").alias("title"),
        F.col("vote_average").cast("string").alias("vote_average"),
    )


def message_id(value: Column) -> Column:
    """The string id of a JSON object message, else NULL."""
    return M.string_id(value)


def flatten_bundle(replies: DataFrame) -> DataFrame:
    """One row per verdict of each reply message, sorted by model, prediction,
    then score (NULL first); position from 1.  A message with no verdicts
    gives one row with position 0."""
    r = M.decode_reply("value")
    entries = F.sort_array(r["predictions"])
    exploded = replies.select("msg_id", r["id"].alias("id"), F.posexplode_outer(entries).alias("_pos", "_e"))
    return exploded.select(
        "msg_id",
        F.when(F.col("_e").isNotNull(), F.col("_pos") + 1).otherwise(F.lit(0)).cast("int").alias("position"),
        "id",
        F.col("_e.model").alias("model"),
        F.col("_e.prediction").cast("int").alias("prediction"),
        F.col("_e.score").cast("double").alias("score"),
    )


def newest_by_id(messages: DataFrame) -> DataFrame:
    """Per string id the message with the greatest time, then the greatest number: id, msg_id, msg_ts, value."""
    named = messages.withColumn("id", message_id(F.col("value"))).where(F.col("id").isNotNull())
    newest = named.groupBy("id").agg(F.max(F.struct("msg_ts", "msg_id", "value")).alias("m"))
    return newest.select("id", "m.msg_id", "m.msg_ts", "m.value")


def last_verdicts(replies: DataFrame) -> DataFrame:
    """Per id and model the last verdict that the id's newest reply lists: id, model, prediction, score.

    Entries without a model name or with a prediction other than 0 or 1 are ignored.
    """
    entries = newest_by_id(replies).select("id", F.posexplode(M.decode_reply("value")["predictions"]).alias("at", "entry"))
    valid = entries.where(F.col("entry.model").isNotNull() & F.col("entry.prediction").isin(0, 1))
    last = valid.groupBy("id", F.col("entry.model").alias("model")).agg(F.max(F.struct("at", "entry")).alias("last"))
    return last.select("id", "model", "last.entry.prediction", "last.entry.score")


def changed_verdicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per model the ids with an old and a new verdict, how many change each way, and the mean change of the score.

    Both tables have one row per id and model, with prediction and score.
    """
    both = old.select("id", "model", F.struct("prediction", "score").alias("old")).join(
        new.select("id", "model", F.struct("prediction", "score").alias("new")), ["id", "model"])
    return both.groupBy("model").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if((F.col("old.prediction") == 0) & (F.col("new.prediction") == 1)).alias("to_hit"),
        F.count_if((F.col("old.prediction") == 1) & (F.col("new.prediction") == 0)).alias("to_miss"),
        F.avg(F.col("new.score") - F.col("old.score")).alias("mean_shift"))


def model_vote_shares(verdicts: DataFrame) -> DataFrame:
    """Per model: entries, hits, hit share, mean score and distinct reply messages."""
    return verdicts.where(F.col("model").isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("prediction") == 1).alias("hits"),
        (F.count_if(F.col("prediction") == 1) / F.count(F.lit(1))).alias("hit_share"),
        F.avg("score").alias("mean_score"),
        F.count_distinct("msg_id").alias("messages"),
    )


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def match_replies(requests: DataFrame, replies: DataFrame,
                  deadline_s: float = presets.REPLY_DEADLINE_SECONDS) -> DataFrame:
    """Each request message with a string id, paired with the earliest reply of
    the same id at or within `deadline_s` after sending (then lowest msg_id).

    Time is cut into buckets as wide as the deadline, so a request's reply lies
    in its own bucket or the next one.  Within its own bucket, a running
    minimum over the id's messages in descending time order gives the next
    reply at or after each request; for the next bucket, one row per (id,
    bucket) holds that bucket's first reply and an equi-join looks it up.  No
    request is ever paired with more than one reply, so a hot id costs rows
    sorted, not pairs built.
    """
    width = int(round(deadline_s * 1_000_000))
    req = (requests.select("msg_id", message_id(F.col("value")).alias("id"), F.col("msg_ts").alias("sent_ts"))
           .where(F.col("id").isNotNull())
           .withColumn("_t", _micros(F.col("sent_ts"))))
    rep = (replies.select(message_id(F.col("value")).alias("id"), F.col("msg_ts").alias("reply_ts"),
                          F.col("msg_id").alias("reply_msg_id"))
           .where(F.col("id").isNotNull())
           .withColumn("_t", _micros(F.col("reply_ts"))))
    reply = F.struct(F.col("reply_ts"), F.col("reply_msg_id"))
    events = (
        req.select("id", "_t", F.lit(0).alias("_kind"), "msg_id", "sent_ts")
        .unionByName(rep.select("id", "_t", F.lit(1).alias("_kind"), "reply_ts", "reply_msg_id"),
                     allowMissingColumns=True)
        .select("id", "_t", "_kind", "msg_id", "sent_ts", F.floor(F.col("_t") / width).alias("_b"),
                F.when(F.col("_kind") == 1, reply).alias("_r"))
    )
    # Descending time with replies before requests of the same instant, so the
    # running frame of a request covers every reply at or after it.
    w = (Window.partitionBy("id", "_b").orderBy(F.desc("_t"), F.desc("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = (events.withColumn("_same", F.min("_r").over(w))
           .where(F.col("_kind") == 0)
           .select("msg_id", "id", "sent_ts", "_t", "_b", "_same"))
    firsts = (rep.groupBy(F.col("id").alias("_nid"), (F.floor(F.col("_t") / width) - 1).alias("_nb"))
              .agg(F.min(reply).alias("_next")))
    looked = own.join(firsts, (own["id"] == firsts["_nid"]) & (own["_b"] == firsts["_nb"]), "left")
    m = F.coalesce(F.col("_same"), F.col("_next"))
    in_time = F.when(_micros(m["reply_ts"]) <= F.col("_t") + width, m)
    return looked.select("msg_id", "id", "sent_ts", in_time.alias("_m")).select(
        "msg_id", "id", "sent_ts",
        F.col("_m.reply_msg_id").alias("reply_msg_id"),
        F.col("_m.reply_ts").alias("reply_ts"),
        ((_micros(F.col("_m.reply_ts")) - _micros(F.col("sent_ts"))) / 1000.0).alias("latency_ms"),
        F.col("_m").isNull().alias("timed_out"),
    )


def reply_deadline_summary(matched: DataFrame) -> DataFrame:
    """Per UTC hour of sending: requests, answered, timed out, answer share and
    the exact median latency of answered requests."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("sent_ts").cast("timestamp")) / 3600) * 3600)
    hourly = matched.withColumn("hour", hour)
    counts = hourly.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("timed_out")).alias("answered"),
        F.count_if(F.col("timed_out")).alias("timed_out"),
    )
    medians = exact_quantiles(hourly.where(~F.col("timed_out")), ["hour"], "latency_ms", 0.5,
                              out="median_latency_ms")
    return counts.join(medians, "hour", "left").select(
        "hour", "requests", "answered", "timed_out",
        (F.col("answered") / F.col("requests")).alias("answer_share"), "median_latency_ms",
    )
