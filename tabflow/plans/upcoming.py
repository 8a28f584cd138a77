"""Which films without a rating yet will become hits."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.functions import parsing as P
from tabflow.operators import labeling, metrics, prerelease, sampling
from tabflow.plans.catalog import films, land_parquet
from tabflow.sources.files import csv_sink
from tabflow.sources.tables import run_folder


def upcoming_hits(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """Films that no catalogue row rates, ranked by the probability of a hit.

    The model, its preprocessing and its area under ROC on held-out rated
    films are saved in a folder of their own.  `settings` replace the preset
    ones of the boosted trees.
    """
    folder = run_folder(spark, "upcoming_hits")
    rating = P.to_number("vote_average")
    rating = F.when((rating > 0) & (rating <= 10), rating).alias("vote_average")  # 0 stands for no votes
    rows = land_parquet(spark, prerelease.known_before_release(films(spark, tables_dir), "id", rating), "known_before_release")
    rated = sampling.random_split(labeling.threshold_label(rows), (0.8, 0.2), presets.SPLIT_SEED)
    prerelease.fit_prerelease_model(rated.where("split = 'train'"), **settings).save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")

    def scored(df: DataFrame, *keep: str) -> DataFrame:
        return model.transform(df).select(*keep, vector_to_array("probability")[1].alias("score"))

    csv_sink(metrics.roc_auc(scored(rated.where("split = 'test'"), "label")), f"{folder}/held_out_area")
    unrated = rows.join(rows.where("vote_average IS NOT NULL").select("id").distinct(), "id", "left_anti")
    return prerelease.with_rank(land_parquet(spark, scored(unrated, "id"), "upcoming_films"), "score").select("id", "score", "rank")
