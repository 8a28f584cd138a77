"""Predicting hits before release: what is known about a film by then, the model on it, and ranks.

Ratings, votes, popularity and revenue only come with the release, so neither
the model nor its preprocessing sees them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.functions import parsing as P
from tabflow.operators.features import present_columns, trainer_stages
from tabflow.operators.running import running_totals
from tabflow.operators.training import training_vectors

NUMBERS = ("budget", "runtime", "release_year", "release_month")


def known_before_release(films: DataFrame, *keep: str) -> DataFrame:
    """Columns `keep` and the model's inputs from raw catalogue text; budgets and runtimes up to 0 are missing."""
    above_zero = lambda c: F.when(P.to_number(c) > 0, P.to_number(c)).alias(c)
    year, month = P.date_parts("release_date")[:2]
    # Sorted genres let equal films have equal inputs, whatever their order.
    genres = F.array_sort(F.array_distinct(P.parse_int_list("genre_ids"))).cast("array<string>")
    rows = films.select(*keep, above_zero("budget"), above_zero("runtime"), year, month,
                        P.normalize_category("original_language").alias("original_language"), genres.alias("genres"))
    return rows.withColumns({c: F.col(c).cast("double") for c in NUMBERS})


def fit_prerelease_model(train: DataFrame, label: str = "label", **settings) -> PipelineModel:
    """Boosted trees with their preprocessing, fitted on `known_before_release` rows with a label.

    Every genre of the training rows has a flag of its own.  Features that no
    training row has are left out.  `settings` replace the preset ones.
    """
    numbers = present_columns(train, NUMBERS)
    languages = [] if train.where("original_language IS NOT NULL").isEmpty() else ["original_language"]
    n_genres = train.select(F.explode("genres")).distinct().count()
    stages = trainer_stages(numbers, languages) if numbers or languages else []
    parts = ["features"] if stages else []
    if n_genres:
        stages.append(CountVectorizer(inputCol="genres", outputCol="genre_flags", binary=True, minDF=1.0, vocabSize=n_genres))
        parts.append("genre_flags")
    if not parts:
        raise ValueError("no film has a known feature to learn from")
    stages.append(VectorAssembler(inputCols=parts, outputCol="known", handleInvalid="keep"))
    ready = Pipeline(stages=stages).fit(train)
    trees = GBTClassifier(featuresCol="known", labelCol=label, stepSize=0.1, **{**presets.BOOSTED, **settings})
    return PipelineModel(stages=[*ready.stages, trees.fit(training_vectors(ready.transform(train).select("known", label)))])


def with_rank(df: DataFrame, score: str, out: str = "rank") -> DataFrame:
    """Add 1 plus the number of rows with a higher score, without sorting the table in one task."""
    counts = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_totals(counts, [], score, {"_upto": F.col("_n")}, descending=True)
    return df.join(upto.select(score, (F.col("_upto") - F.col("_n") + 1).alias(out)), score)
