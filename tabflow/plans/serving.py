"""Jobs over the request and reply topics: decoding, rejects, serving
features, scoring, bundles, replies, restarts, reply matching and summaries.

Streaming jobs run their query to the end of the available input
(`availableNow`), write through their sink, and return the written rows as a
table, so a stream can be checked against the batch version of the same rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.functions import messages as M
from tabflow.operators import replies as R
from tabflow.operators import sampling
from tabflow.plans import sqlparts as S
from tabflow.plans.catalog import films, land_parquet
from tabflow.plans.models import MODEL_NAMES, hit_training
from tabflow.sources import topics
from tabflow.sources.tables import read_table, run_folder
from tabflow.streaming import lookup, matching, production, serving
from tabflow.operators.training import load_models, model_dir_name

REPLY_SCHEMA = "msg_id bigint, id string, predictions array<struct<model:string,prediction:int,score:double>>, value string"
REJECT_SCHEMA = ("msg_id bigint, topic_partition int, topic_offset bigint, msg_ts timestamp, value string, "
                 "reason string")


def requests_stream(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return topics.message_stream(spark, tables_dir, file_name="film_requests.parquet", **kw)


def replies_stream(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return topics.message_stream(spark, tables_dir, file_name="film_replies.parquet", **kw)


def _saved_models(spark: SparkSession, tables_dir: str, names: Sequence[str] = MODEL_NAMES):
    """The named models trained on the catalogue and saved, loaded back once from disk with any others saved there."""
    run = hit_training(spark, tables_dir, names)
    return load_models(spark, run.model_dir)


# ---------------------------------------------------------------- batch decoding

def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request message's JSON as typed request fields."""
    return read_table(spark, tables_dir, "film_requests").select("msg_id", *M.decode_request(F.col("value")))


JSON_DECODE_SQL = "SELECT msg_id, " + ", ".join(
    f"{S.json_field('value', n, t)} AS {n}" for n, t in M.REQUEST_FIELDS) + " FROM film_requests"


def flatten_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per model verdict of each reply message."""
    return R.flatten_bundle(read_table(spark, tables_dir, "film_replies"))


def model_vote_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: how often replies call a film a hit, and the mean score."""
    return R.model_vote_shares(R.flatten_bundle(read_table(spark, tables_dir, "film_replies")))


_VERDICTS = """
SELECT msg_id, e.model AS model, e.prediction AS prediction, e.score AS score
FROM (SELECT msg_id, unnest(TRY_CAST(json_extract(CASE WHEN json_valid(value) THEN value END, '$.predictions')
        AS STRUCT(model VARCHAR, prediction INTEGER, score DOUBLE)[])) AS e FROM film_replies) t
"""
MODEL_VOTE_SHARES_SQL = f"""
SELECT model, CAST(count(*) AS BIGINT) AS entries, CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS hits,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS hit_share, avg(score) AS mean_score,
       CAST(count(DISTINCT msg_id) AS BIGINT) AS messages
FROM ({_VERDICTS}) v WHERE model IS NOT NULL GROUP BY model
"""


def match_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request paired with its first reply within three seconds, or a timeout."""
    return R.match_replies(read_table(spark, tables_dir, "film_requests"),
                           read_table(spark, tables_dir, "film_replies"))


MATCH_REPLIES_SQL = f"""
WITH req AS (SELECT msg_id, {S.json_id('value')} AS id, msg_ts AS sent_ts FROM film_requests),
rep AS (SELECT msg_id AS reply_msg_id, {S.json_id('value')} AS rid, msg_ts AS reply_ts FROM film_replies),
pairs AS (
  SELECT req.msg_id, req.id, req.sent_ts, rep.reply_msg_id, rep.reply_ts,
         row_number() OVER (PARTITION BY req.msg_id ORDER BY rep.reply_ts, rep.reply_msg_id) AS rn
  FROM req LEFT JOIN rep ON rep.rid = req.id AND rep.reply_ts >= req.sent_ts
                        AND rep.reply_ts <= req.sent_ts + INTERVAL 3 SECOND
  WHERE req.id IS NOT NULL)
SELECT msg_id, id, sent_ts, reply_msg_id, reply_ts,
       (epoch_us(reply_ts) - epoch_us(sent_ts)) / 1000.0 AS latency_ms, reply_msg_id IS NULL AS timed_out
FROM pairs WHERE rn = 1
"""


def reply_deadline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly answered share within the deadline and median latency."""
    return R.reply_deadline_summary(land_parquet(spark, match_replies(spark, tables_dir), "matched_replies"))


REPLY_DEADLINE_SUMMARY_SQL = f"""
SELECT to_timestamp(floor(epoch(sent_ts) / 3600) * 3600) AS hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE NOT timed_out) AS BIGINT) AS answered,
       CAST(count(*) FILTER (WHERE timed_out) AS BIGINT) AS timed_out,
       count(*) FILTER (WHERE NOT timed_out) / count(*) AS answer_share,
       median(latency_ms) FILTER (WHERE NOT timed_out) AS median_latency_ms
FROM ({MATCH_REPLIES_SQL}) m GROUP BY 1
"""


def publish_requests(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Sampled catalogue rows as JSON requests, published to a topic folder."""
    drawn = sampling.sample_with_replacement(films(spark, tables_dir), n, presets.SPLIT_SEED)
    req = drawn.select("draw", "request_id", *R.request_features(drawn),
                       F.col("id").cast("string").alias("source_id"), F.col("title").cast("string").alias("title"),
                       F.col("vote_average").cast("string").alias("vote_average"))
    value = M.encode_json({"id": F.col("request_id"), "popularity": F.col("popularity"),
                           "vote_count": F.col("vote_count"), "release_year": F.col("release_year"),
                           "original_language": F.col("original_language")}, keep_nulls=True)
    out = land_parquet(spark, req.select("draw", "request_id", value.alias("value"), "source_id", "title", "vote_average"),
                       "drawn_requests")
    topics.publish(out, path=f"{run_folder(spark, 'publish_requests')}/request_topic")
    return out


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue row's scoring request as one JSON object, NULL fields spelled `null`."""
    reqs = R.build_requests(films(spark, tables_dir))
    value = M.encode_json({"id": F.col("source_id"), "popularity": F.col("popularity"),
                           "vote_count": F.col("vote_count"), "release_year": F.col("release_year"),
                           "original_language": F.col("original_language")}, keep_nulls=True)
    return reqs.select("source_id", value.alias("value"))


# ---------------------------------------------------------------- streams

def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request messages that cannot be scored, quarantined by a stream."""
    folder = run_folder(spark, "request_rejects")
    q = (serving.rejects(requests_stream(spark, tables_dir)).writeStream.format("parquet")
         .option("path", f"{folder}/quarantine").option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    _run_available(q)
    return spark.read.parquet(f"{folder}/quarantine")


REQUEST_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT msg_id, topic_partition, topic_offset, msg_ts, value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
              WHEN {S.json_id('value')} IS NULL THEN 'no_id' END AS reason
  FROM film_requests) t WHERE reason IS NOT NULL
"""


def stream_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving features of every request message, prepared on a stream."""
    folder = run_folder(spark, "stream_features")
    q = (serving.stream_features(requests_stream(spark, tables_dir)).writeStream.format("parquet")
         .option("path", f"{folder}/features").option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    _run_available(q)
    return spark.read.parquet(f"{folder}/features")


def _field(n: str, t: str) -> str:
    return S.json_field("value", n, t)


STREAM_FEATURES_SQL = f"""
SELECT msg_id, id, budget, runtime, popularity, vote_count, release_year, original_language,
       ln(1 + budget) AS budget_log, ln(1 + runtime) AS runtime_log, ln(1 + popularity) AS popularity_log,
       ln(1 + vote_count) AS vote_count_log
FROM (SELECT msg_id, {_field('id', 'string')} AS id,
             {S.clamp(_field('budget', 'double'), presets.SERVING_CAPS['budget'])} AS budget,
             {S.clamp(_field('runtime', 'double'), presets.SERVING_CAPS['runtime'])} AS runtime,
             {S.clamp(_field('popularity', 'double'), presets.SERVING_CAPS['popularity'])} AS popularity,
             {S.clamp(_field('vote_count', 'double'), presets.SERVING_CAPS['vote_count'])} AS vote_count,
             {_field('release_year', 'int')} AS release_year,
             coalesce({_field('original_language', 'string')}, 'unknown') AS original_language
      FROM film_requests) t
"""


def stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoreable request scored by every saved model, on a stream."""
    models = _saved_models(spark, tables_dir)
    folder = run_folder(spark, "stream_score")
    q = (serving.stream_score(requests_stream(spark, tables_dir), models).writeStream.format("parquet")
         .option("path", f"{folder}/scores").option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    _run_available(q)
    return spark.read.parquet(f"{folder}/scores")


def stream_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts accumulated per request id over the whole stream."""
    models = _saved_models(spark, tables_dir)
    folder = run_folder(spark, "stream_bundle")
    q = serving.serve_bundles(requests_stream(spark, tables_dir), models, f"{folder}/updates",
                              f"{folder}/checkpoint")
    _run_available(q)
    return serving.latest_bundles(spark, f"{folder}/updates")


def serve_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON replies with every saved model's verdict for each scoreable request."""
    models = _saved_models(spark, tables_dir)
    folder = run_folder(spark, "serve_models")
    q = serving.serve_models(requests_stream(spark, tables_dir), models, f"{folder}/replies",
                             f"{folder}/rejects", f"{folder}/checkpoint")
    _run_available(q)
    return serving.read_batches(spark, f"{folder}/replies", REPLY_SCHEMA).select("id", "predictions", "value")


def stream_resume(spark: SparkSession, tables_dir: str, files: int = 8, stop_after: int = 2,
                  files_per_batch: int = 1) -> DataFrame:
    """Serve the request topic, stop after some batches with input left, and
    restart from the checkpoint with the models loaded anew; returns the
    replies of both runs.

    `files` is the number of slices that the topic arrives in, `files_per_batch`
    how many of them a batch takes.
    """
    model_dir = hit_training(spark, tables_dir).model_dir
    folder = run_folder(spark, "stream_resume")
    requests = read_table(spark, tables_dir, "film_requests")
    parts = topics.files_per_slice(requests, files)
    topic = topics.replay_topic(requests, f"{folder}/request_topic", files, files=parts)

    def serve(available_now: bool):
        return serving.serve_models(
            topics.message_stream(spark, topic, max_files_per_trigger=files_per_batch * parts), load_models(spark, model_dir),
            f"{folder}/replies", f"{folder}/rejects", f"{folder}/checkpoint", available_now=available_now)

    serving.stop_after(serve(available_now=False), stop_after)
    _run_available(serve(available_now=True))
    return serving.read_batches(spark, f"{folder}/replies", REPLY_SCHEMA).select("id", "predictions")


def publish_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request stream answered on two topics, replies and rejects, both read back."""
    folder = run_folder(spark, "publish_replies")
    places = {name: f"{folder}/{name}" for name in ("replies", "rejects")}
    _run_available(serving.publish_replies(
        requests_stream(spark, tables_dir), _saved_models(spark, tables_dir), {"path": places["replies"]},
        {"path": places["rejects"]}, f"{folder}/checkpoint"))
    replies, rejects = (spark.read.schema(M.CAPTURE_SCHEMA).parquet(path).select(F.lit(name).alias("topic"), "value")
                        for name, path in places.items())
    return replies.unionAll(rejects)


def latest_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest reply per request id, kept as a lookup table by the reply stream."""
    folder = run_folder(spark, "latest_replies")
    _run_available(lookup.keep_latest_replies(replies_stream(spark, tables_dir), f"{folder}/replies", f"{folder}/checkpoint"))
    return lookup.latest_replies(spark, f"{folder}/replies")


LATEST_REPLIES_SQL = f"""
SELECT id, CAST(arg_max(msg_id, k) AS BIGINT) AS msg_id, arg_max(msg_ts, k) AS msg_ts, arg_max(value, k) AS value,
       CAST(count(*) AS BIGINT) AS replies
FROM (SELECT {S.json_id('value')} AS id, msg_id, msg_ts, value, (msg_ts, msg_id) AS k FROM film_replies) r
WHERE id IS NOT NULL GROUP BY id
"""


def swap_model(spark: SparkSession, tables_dir: str, first: str = "hit_logisticregression",
               then: str = "hit_gbtclassifier") -> DataFrame:
    """Requests answered by one production model, which is replaced while the stream runs.

    The topic gets half of the requests that can be scored, then, once these are
    answered and the new model is published, the rest.
    """
    models = dict(_saved_models(spark, tables_dir, [name for name in MODEL_NAMES if model_dir_name(name) in (first, then)]))
    folder = run_folder(spark, "swap_model")
    requests = read_table(spark, tables_dir, "film_requests")
    middle = serving.scoreable(requests).agg(F.percentile_approx("msg_id", 0.5, 10000)).first()[0]
    early = F.col("msg_id") <= F.lit(middle if middle is not None else -1)

    topic = topics.replay_topic(requests.where(early), f"{folder}/request_topic", 1)
    production.publish_model(spark, first, models[first], f"{folder}/production")
    query = production.serve_production(topics.message_stream(spark, topic), f"{folder}/production", f"{folder}/answers",
                                        f"{folder}/checkpoint", available_now=False)
    try:
        query.processAllAvailable()
        production.publish_model(spark, then, models[then], f"{folder}/production")
        topics.replay_topic(requests.where(~early), topic, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    return production.answers(spark, f"{folder}/answers")


def message_round_trip(spark: SparkSession, tables_dir: str, files: int = 4) -> DataFrame:
    """The captured request topic replayed into a topic folder in arrival
    order, read back by a stream and written by the file sink: every message
    arrives once, unchanged."""
    folder = run_folder(spark, "message_round_trip")
    requests = read_table(spark, tables_dir, "film_requests")
    parts = topics.files_per_slice(requests, files)
    topic = topics.replay_topic(requests, f"{folder}/topic", files, files=parts)
    q = (topics.message_stream(spark, topic, max_files_per_trigger=parts).writeStream.format("parquet")
         .option("path", f"{folder}/received").option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    _run_available(q)
    return spark.read.parquet(f"{folder}/received").select(*serving.CAPTURE_COLUMNS)


MESSAGE_ROUND_TRIP_SQL = "SELECT msg_id, topic_partition, topic_offset, msg_ts, value FROM film_requests"


def stream_match_replies(spark: SparkSession, tables_dir: str, files: int = 12) -> DataFrame:
    """Requests and replies matched as two watermarked streams.

    Both captures are replayed in `files` slices in arrival order, so the watermarks
    advance between micro-batches and matches and timeouts are emitted as
    event time passes.  A closing message on both topics settles the last ones.
    """
    folder = run_folder(spark, "stream_match_replies")
    streams = []
    for name in ("film_requests", "film_replies"):
        messages = read_table(spark, tables_dir, name)
        parts = topics.files_per_slice(messages, files)
        topics.replay_topic(messages, f"{folder}/{name}", files, files=parts)
        streams.append(topics.message_stream(spark, f"{folder}/{name}", max_files_per_trigger=parts))
    topics.close_topics(spark, f"{folder}/film_requests", f"{folder}/film_replies")
    q = matching.run_matching(*streams, f"{folder}/matched", f"{folder}/checkpoint")
    _run_available(q)
    return spark.read.parquet(f"{folder}/matched")
