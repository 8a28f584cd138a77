"""Toxicity scores from boosted trees over a few measurements of each text.

Word beginnings that are far more common in toxic texts than in others are
learnt from labelled texts; beginnings also cover inflected and compound words.
Trees combine how densely such words occur, and how close to words that address
the reader, with capitals, punctuation and disguised spelling.  An isotonic
curve, fitted on labelled rows that the trees haven't seen, turns their output
into a probability.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import free_name, landed

#: Labelled rows used for fitting, about; more are thinned out by a hash of their texts.
FIT_ROWS = 20_000
#: Lengths of the word beginnings in the lexicon, and the most that it holds.
STEM_LENGTHS = (4, 5, 6, 7, 8)
MOST_STEMS = 2_000
#: A stem is learnt if this many toxic texts have it, it is this many times as common in them as in others,
#: and the difference is this many standard deviations.
LEAST_TEXTS, LEAST_RATIO, LEAST_DEVIATIONS = 3, 4.0, 5.0
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("""
    you your yours yourself yourselves u ur du dich dir dein deine deinem deinen deiner ihr euch euer eure
    tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros vosotras tus os vuestro vuestra
""".split())
#: Words between a lexicon word and a word that addresses the reader, at most, to count as close.
CLOSE = 6

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$*!|][^\W\d_]")


class Toxicity(NamedTuple):
    """What is learnt: the stems with their weights, the trees and the curve, or only the share of toxic rows."""

    stems: dict[str, float]
    share: float
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None


def learn_stems(rows: DataFrame, text: str, label: str) -> dict[str, float]:
    """Word beginnings that mark texts with label 1, with the logarithm of how much more common they are there.

    Texts count once per beginning, however often they have it.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{4,}"), F.lit(0)))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda word: F.array(*(F.left(word, F.lit(k)) for k in STEM_LENGTHS)))))
    sizes = {int(r[0]): r[1] for r in rows.groupBy(label).count().collect() if r[0] in (0, 1)}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return {}
    counts = (rows.filter(F.col(label).isin(0, 1)).select(label, F.explode(stems).alias("stem")).groupBy("stem")
              .agg(F.sum(label).alias("toxic"), F.count(F.lit(1)).alias("all")).filter(F.col("toxic") >= LEAST_TEXTS))
    share = F.col("all") / (clean + toxic)
    spread = F.sqrt(share * (1 - share) * toxic * clean / (clean + toxic))
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("all") - F.col("toxic") + 0.5) / (clean + 1))
    marked = counts.withColumn("deviations", F.try_divide(F.col("toxic") - toxic * share, spread)).filter(
        (F.col("deviations") >= LEAST_DEVIATIONS) & (ratio >= LEAST_RATIO))
    best = marked.orderBy(F.desc("deviations"), "stem").limit(MOST_STEMS)
    return {r.stem: r.weight for r in best.select("stem", F.log(ratio).alias("weight")).collect()}


def measure(text: str | None, stems: dict[str, float], heads: frozenset[str]) -> list[float]:
    """The measurements of one text; all 0 for NULL, empty and wordless texts.  `heads` are the stems' first letters."""
    words = _WORD.findall(text or "")
    if not words:
        return [0.0] * 10
    found, weight, addressed, close = [], 0.0, 0, 0
    last_you, open_since = -math.inf, []
    for at, word in enumerate(map(str.lower, words)):
        if word in SECOND_PERSON:
            addressed, last_you = addressed + 1, at
            close += sum(at - since <= CLOSE for since in open_since)
            open_since = []
        elif word[:STEM_LENGTHS[0]] in heads:
            best = max((stems.get(word[:k], 0.0) for k in STEM_LENGTHS))
            if best:
                found.append(word)
                weight += best
                if at - last_you <= CLOSE:
                    close += 1
                else:
                    open_since = [since for since in open_since if at - since <= CLOSE] + [at]
    n = len(words)
    return [math.log1p(len(found)), len(found) / n, weight / n, math.log1p(len(set(found))), close / n, addressed / n,
            sum(len(word) > 1 and word.isupper() for word in words) / n, (text.count("!") + text.count("?")) / n,
            len(_DISGUISED.findall(text)) / n, math.log1p(n)]


def measurements(text: Column, stems: dict[str, float]) -> Column:
    """An array of the measurements of each text."""
    heads = frozenset(stem[:STEM_LENGTHS[0]] for stem in stems)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(value, stems, heads) for value in texts])

    return measured(text)


def thinned(rows: DataFrame, text: str, most: int = FIT_ROWS) -> DataFrame:
    """About `most` of the rows, chosen by a hash of the text; all if there are fewer."""
    n = rows.count()
    place = F.pmod(F.xxhash64(F.lit("fit"), text), F.lit(1_000_000))
    return rows if n <= most else rows.filter(place < int(1_000_000 * most / n))


def fit(rows: DataFrame, label: str, text: str = "text", *, most_rows: int = FIT_ROWS) -> Toxicity:
    """Learn from rows whose label is 0 or 1.

    Every third row is kept from the trees and sets the curve.  If either share
    lacks a class, scores are the share of toxic rows.
    """
    known = landed(thinned(rows.filter(F.col(label).isin(0, 1)), text, most_rows)
                   .select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")), "labelled-texts")
    stems = learn_stems(known, "text", "label")
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "text"), F.lit(3)) == 0
    described = landed(known.select(F.col("label").cast("double").alias("label"), for_curve.alias("for_curve"),
                                    measurements(F.col("text"), stems).alias("measured")).repartition(1), "measured-texts")
    counts = {(r.for_curve, r.label): r["count"] for r in described.groupBy("for_curve", "label").count().collect()}
    toxic = sum(n for (_, value), n in counts.items() if value == 1)
    share = (toxic + 1) / (sum(counts.values()) + 2)
    if len(counts) < 4:
        return Toxicity(stems, share)
    vectors = described.withColumn("features", array_to_vector("measured"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(vectors.filter(~F.col("for_curve")))
    seen = trees.transform(vectors.filter("for_curve")).select("label", vector_to_array("probability")[1].alias("raw"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(seen)
    return Toxicity(stems, share, trees, curve)


def score(docs: DataFrame, model: Toxicity, *, text: str = "text", into: str = "score") -> DataFrame:
    """`docs` with the probability that each text is toxic, from 0 to 1; rows and other columns stay."""
    if model.trees is None:
        return docs.withColumn(into, F.lit(model.share))
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    features, raw, margin, odds, found, out = free_name(docs, "features", "raw", "margin", "odds", "found", "out")
    trees = model.trees.copy().setFeaturesCol(features).setPredictionCol(found)
    trees = trees.setRawPredictionCol(margin).setProbabilityCol(odds)
    curve = model.curve.copy().setFeaturesCol(raw).setPredictionCol(out)
    measured = docs.withColumn(features, array_to_vector(measurements(F.col(text), model.stems)))
    scored = curve.transform(trees.transform(measured).withColumn(raw, vector_to_array(odds)[1]))
    return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), out)).alias(into))
