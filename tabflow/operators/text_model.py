"""A hit classifier on words: logistic regression over word counts weighted by rarity.

The vocabulary is a table in which each training word has a number of its
own, so no two words share a weight and no word is left out.  Texts become
sparse vectors by a join with it.  Only the model's coefficients, eight bytes a
word, are held by the driver and the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow import presets
from tabflow.operators.sampling import ordinals
from tabflow.operators.training import training_vectors
from tabflow.sources.tables import run_folder

#: Longest runs of letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"


def text_words(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """Columns `keep`, word and count: one row per distinct lower-cased word of each text, none for NULL.

    Each text is counted by itself: its words are sorted, and a word's count
    runs from the place where it starts to the start of the next one.
    """
    words = F.sort_array(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    texts = df.select(*keep, words.alias("_words")).where(F.size("_words") > 0)
    sorted_words, starts = F.col("_words"), F.col("_starts")
    places = F.sequence(F.lit(0), F.size(sorted_words) - 1)
    texts = texts.withColumn("_starts", F.filter(
        places, lambda i: (i == 0) | (F.get(sorted_words, i) != F.get(sorted_words, F.greatest(i - 1, F.lit(0))))))
    entries = F.transform(starts, lambda start, k: F.struct(
        F.get(sorted_words, start).alias("word"),
        (F.coalesce(F.get(starts, k + 1), F.size(sorted_words)) - start).cast("bigint").alias("count")))
    return texts.select(*keep, F.inline(entries))


@dataclass
class TextModel:
    """Word weights (word, slot, weight), their number, and the classifier over their slots."""
    words: DataFrame
    size: int
    classifier: LogisticRegressionModel

    def score(self, df: DataFrame, text: str, row: str) -> DataFrame:
        """Add prediction and score, the probability of class 1.  `row` identifies a row of `df`."""
        scored = self.classifier.transform(word_vectors(df, text, row, self.words, self.size))
        return scored.select(*df.columns, "prediction", vector_to_array("probability")[1].alias("score"))

    def save(self, path: str) -> None:
        """Save the word weights and the classifier together in a new folder."""
        self.words.write.parquet(f"{path}/words")
        self.classifier.save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        classifier = LogisticRegressionModel.load(f"{path}/classifier")
        return cls(spark.read.parquet(f"{path}/words"), classifier.numFeatures, classifier)


def word_vectors(df: DataFrame, text: str, row: str, words: DataFrame, size: int) -> DataFrame:
    """Add `features`: the text's weighted word counts as a sparse vector; words without a weight count nothing."""
    vector = F.udf(lambda entries: SparseVector(size, [e[0] for e in entries or ()], [e[1] for e in entries or ()]), VectorUDT())
    found = text_words(df, text, row).join(words, "word").groupBy(row).agg(
        F.sort_array(F.collect_list(F.struct("slot", (F.col("count") * F.col("weight")).alias("value")))).alias("entries"))
    return df.join(found, row, "left").withColumn("features", vector("entries")).drop("entries")


def fit_text_model(train: DataFrame, text: str, row: str, label: str = "label") -> TextModel:
    """Fit word weights and classifier.  A word weighs ln((n + 1) / (d + 1)), d of n texts having it."""
    spark = train.sparkSession
    n = train.count()
    counts = text_words(train, text, row).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    slots = ordinals(counts.checkpoint(eager=True), cols=["word"], out="slot")
    folder = f"{run_folder(spark, 'word_weights')}/words"
    slots.select("word", F.col("slot").cast("int").alias("slot"), F.log(F.lit(n + 1.0) / (F.col("texts") + 1)).alias("weight")).write.parquet(folder)
    words = spark.read.parquet(folder)
    size = max(1, words.count())
    vectors = training_vectors(word_vectors(train, text, row, words, size).select("features", F.col(label).alias("label")))
    return TextModel(words, size, LogisticRegression(featuresCol="features", labelCol="label", **presets.LOGISTIC).fit(vectors))
