"""Serving with one production model that can be replaced while the stream runs.

A published model is a new sub-folder that is never changed again.  It counts
once its last file, a marker, is there, so no reader meets a half-written
model.  Each micro-batch looks for the newest published model when it starts
and answers all its messages with that one.
"""

from __future__ import annotations

import re
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.sources.tables import path_exists
from tabflow.streaming.serving import CAPTURE_COLUMNS, run_batches, stream_score

ANSWER_SCHEMA = "msg_id bigint, batch bigint, model string, prediction int, score double"
_NUMBERED = re.compile(r"(\d{12})-[0-9a-f]{12}")


def _numbered(spark: SparkSession, folder: str, marker: str) -> dict[int, str]:
    """Complete sub-folders by number: those that hold `marker`, one for each number."""
    if not path_exists(spark, folder):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for name in sorted(entry.getPath().getName() for entry in fs.listStatus(path)):
        match = _NUMBERED.fullmatch(name)
        if match and path_exists(spark, f"{folder}/{name}/{marker}"):
            found[int(match[1])] = f"{folder}/{name}"
    return found


def _new_folder(folder: str, number: int) -> str:
    return f"{folder}/{number:012d}-{uuid.uuid4().hex[:12]}"


def publish_model(spark: SparkSession, name: str, model: PipelineModel, folder: str) -> None:
    """Make `model` the production model of `folder`, under `name`."""
    target = _new_folder(folder, max(_numbered(spark, folder, "name/_SUCCESS"), default=-1) + 1)
    model.save(f"{target}/model")
    spark.createDataFrame([(name,)], "name string").coalesce(1).write.parquet(f"{target}/name")  # completes the model


def newest_model(spark: SparkSession, folder: str) -> str:
    """The sub-folder of the production model; none is an error."""
    published = _numbered(spark, folder, "name/_SUCCESS")
    if not published:
        raise FileNotFoundError(f"no model is published in {folder}")
    return published[max(published)]


def serve_production(messages: DataFrame, model_folder: str, answer_folder: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Answer each message that has a string id with the production model of the time.

    A batch that runs again after a restart is skipped if its answers are
    complete; otherwise it is answered anew and the broken attempt is ignored.
    So each message has exactly one answer.
    """
    spark = messages.sparkSession
    loaded: dict[str, tuple[str, PipelineModel]] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _numbered(spark, answer_folder, "_SUCCESS"):
            return
        newest = newest_model(spark, model_folder)
        if newest not in loaded:
            name = spark.read.parquet(f"{newest}/name").first()["name"]
            loaded.clear()
            loaded[newest] = name, PipelineModel.load(f"{newest}/model")
        answers = stream_score(batch, [loaded[newest]])
        answers.select("msg_id", F.lit(batch_id).cast("bigint").alias("batch"), "model", "prediction", "score").write.parquet(
            _new_folder(answer_folder, batch_id))

    return run_batches(messages.select(*CAPTURE_COLUMNS), checkpoint, handle, **trigger)


def answers(spark: SparkSession, answer_folder: str) -> DataFrame:
    """All answers so far: one row per message with its batch and the model that answered it."""
    complete = _numbered(spark, answer_folder, "_SUCCESS")
    if not complete:
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.schema(ANSWER_SCHEMA).parquet(*complete.values())
