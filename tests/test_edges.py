"""Edge cases: empty categories, strict messages, tables stored as folders, changed tables."""

from __future__ import annotations

import shutil

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabflow.functions import messages
from tabflow.operators import features
from tabflow.sources.tables import table_version


def test_empty_null_and_unseen_categories_get_their_slots_and_survive_a_reload(spark, tmp_path):
    rows = [("en", 1.0), ("en", 2.0), ("", 3.0), (None, 4.0)]
    train = spark.createDataFrame(rows, "original_language string, popularity double")
    slots = {r[0]: (r.slot, r.width) for r in features.one_hot_slots(train, "original_language").collect()}
    assert slots == {"en": (0, 2), "": (1, 2), None: (None, 2)}
    inputs = features.model_inputs(train, ["popularity"], ["original_language"])
    model = features.fit_trainer_preprocessing(inputs, ["popularity"], ["original_language"])
    model.save(str(tmp_path / "model"))
    new = spark.createDataFrame([("", 1.0), ("xx", 1.0), (None, 1.0)], train.schema)
    vectors = PipelineModel.load(str(tmp_path / "model")).transform(
        features.model_inputs(new, ["popularity"], ["original_language"])).select("features").collect()
    assert [list(r[0].toArray()) for r in vectors] == [[1.0, 0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.0, 0.0]]


def test_messages_are_decoded_strictly(spark):
    values = ['{"id":"a","popularity":"NaN"}', '{"id":"a","popularity":"Infinity"}', '{"id":"a","popularity":2.5}',
              '{"id":"a"} junk', '{"id":"a"}{"id":"b"}', '{"id":"a","id":"b"}', "[]", None]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, value string")
    got = df.select("k", *messages.decode_request(F.col("value")), messages.reject_reason(F.col("value")).alias("reason")).orderBy("k").collect()
    assert [r.popularity for r in got] == [None, None, 2.5, None, None, None, None, None]
    assert [r.reason for r in got] == [None, None, None, "malformed", "malformed", None, "malformed", "null_value"]


def test_a_changed_table_has_another_version(spark, sf0001, tmp_path):
    path = tmp_path / "films_raw.parquet"
    shutil.copyfile(f"{sf0001}/films_raw.parquet", path)
    before = table_version(spark, str(tmp_path), "films_raw")
    assert before == table_version(spark, str(tmp_path), "films_raw")
    spark.read.parquet(str(path)).limit(5).toPandas().to_parquet(path)
    assert before != table_version(spark, str(tmp_path), "films_raw")
