"""Suggesting a category for texts that have none, from the words of those that do (naive Bayes on word counts).

A category's score is the logarithm of its share of the known texts plus, for
each word that any known text has, ln((c + 1) / (n + v)): c is the word's count
in the category's texts, n the count of all their words and v the number of
different known words.  Split into a part that depends only on how many known
words a text has, and ln(c + 1) for the words that it shares with the category,
the score needs a join on words alone: texts and categories are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.text_model import text_words

#: Scores this close count as equal; the lowest category wins.
TIE = 1e-6


def suggest_categories(df: DataFrame, text: str, categories: str, row: str) -> DataFrame:
    """For each row with an empty `categories` list: the row number, the best category and its score.

    `row` identifies a row of `df`.  Rows that have both categories and a word
    are the known ones; each counts in full for all its categories.  Without
    known rows, category and score are NULL.
    """
    has_any = F.size(categories) > 0
    words = text_words(df, text, row, categories).checkpoint(eager=True)
    known = words.where(has_any)
    by_category = known.select(row, F.explode(F.array_distinct(categories)).alias("category"), "word", "count")
    counts = by_category.groupBy("category", "word").agg(F.sum("count").alias("c")).checkpoint(eager=True)
    vocabulary = counts.select("word").distinct()

    texts = known.select(row, categories).distinct()
    n_texts, n_words = texts.count(), vocabulary.count()
    members = texts.select(F.explode(F.array_distinct(categories)).alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("texts"))
    priors = counts.groupBy("category").agg(F.sum("c").alias("n")).join(members, "category").select(
        "category", F.log(F.col("texts") / F.lit(float(max(1, n_texts)))).alias("prior"),
        F.log(F.col("n") + F.lit(float(n_words))).alias("per_word"))

    asked = df.where(~has_any).select(row)
    met = words.where(~has_any).select(row, "word", "count").join(vocabulary, "word")
    lengths = asked.join(met.groupBy(row).agg(F.sum("count").alias("length")), row, "left").select(
        row, F.coalesce("length", F.lit(0)).alias("length")).checkpoint(eager=True)

    # What a category scores without a shared word depends on the text's length alone.  Texts of k
    # different lengths hold at least k² / 2 words, so the different lengths are few.
    different = [r["length"] for r in lengths.select("length").distinct().collect()]
    unshared = priors.select("category", "prior", "per_word", F.explode(F.lit(different or [0]).cast("array<bigint>")).alias("length"))
    unshared = unshared.select("length", "category", (F.col("prior") - F.col("length") * F.col("per_word")).alias("score"))
    best = F.max("score").over(Window.partitionBy("length"))
    leading = unshared.withColumn("best", best).where(F.col("score") >= F.col("best") - TIE).drop("best")

    shared = met.join(counts, "word").groupBy(row, "category").agg(F.sum(F.col("count") * F.log(F.col("c") + F.lit(1.0))).alias("gain"))
    shared = shared.join(lengths, row).join(priors, "category").select(
        row, "category", (F.col("prior") - F.col("length") * F.col("per_word") + F.col("gain")).alias("score"))
    # A leading category that also shares words appears twice; its higher score counts.
    scores = shared.unionByName(lengths.join(leading, "length").select(row, "category", "score"))
    highest = F.max("score").over(Window.partitionBy(row))
    found = scores.withColumn("highest", highest).where(F.col("score") >= F.col("highest") - TIE).groupBy(row).agg(
        F.min("category").alias("category"), F.max("highest").alias("score"))
    return asked.join(found, row, "left")
