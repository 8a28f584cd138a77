"""Scores as probabilities: per model a never-falling map from score to the observed share of hits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.training import fit_each


def fit_calibration(scored: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """Per model the never-falling function of score with the least squared error from label.

    `scored` has model, label and score.  Rows are summed up by score first, so
    the fits see each score once, weighted by its rows.
    """
    counts = scored.where("label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)").groupBy("model", "score").agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")).checkpoint(eager=True)
    names = [r["model"] for r in counts.select("model").distinct().collect()]
    estimator = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight")
    return fit_each([(name, estimator, counts.where(F.col("model") == name)) for name in names])


def calibrated(scored: DataFrame, maps: Mapping[str, IsotonicRegressionModel], out: str = "probability") -> DataFrame:
    """Add the probability that the model's map gives the score; NULL for a model without a map.

    Between two scores of the map it runs in a straight line, beyond the outermost it stays.
    """
    usable = F.col("model").isin(*maps) & F.col("score").isNotNull() & ~F.isnan("score")
    done = scored.where(~F.coalesce(usable, F.lit(False))).withColumn(out, F.lit(None).cast("double"))
    for name, fitted in maps.items():
        rows = scored.where(usable & (F.col("model") == name))
        done = done.unionByName(fitted.copy().setPredictionCol(out).transform(rows))
    return done
