"""Quality scores from a regularised quadratic discriminant.

Documents are described by a few transformed statistics.  Each class is a
normal distribution with its own mean and a covariance that is shrunk towards
the pooled diagonal, so nearly constant statistics do no harm.  A document's
score follows from the difference of the two log densities, each a Mahalanobis
distance computed with the class's stored Cholesky factor.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import free_name
from tabflow.llm.quality_rules import rule_ledger

#: Weight of the pooled diagonal in each covariance.
SHRINKAGE = 0.1
#: Least variance of a statistic, in its own unit.
LEAST_VARIANCE = 1e-4


class Discriminant(NamedTuple):
    """Log prior odds, and per class (0, 1) the mean, the inverse Cholesky factor and the log density's constant."""

    log_odds: float
    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...]


def document_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """`docs` with an array of statistics of the text alone; all 0 for NULL and blank texts."""
    ledger, = free_name(docs, "ledger")
    m = F.col(ledger)
    per = lambda count, of: F.coalesce(F.try_divide(m[count], m[of]), F.lit(0.0))
    statistics = F.array(
        F.log1p(m["n_words"]), F.log1p(20 * per("n_symbols", "n_words")), F.log1p(20 * per("n_exclamations", "n_words")),
        F.sqrt(per("n_repeat_words", "n_words")), F.sqrt(per("n_dup_lines", "n_lines")), F.log1p(per("word_chars", "n_words")))
    return rule_ledger(docs, text, ledger).withColumn(into, statistics.cast("array<double>")).drop(ledger)


def fit(rows: DataFrame, label: str, statistics: str = "statistics", *, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit from all rows with label 0 or 1 by one aggregation of sums and products.

    If a class has no rows the model gives every document the other class's
    share, smoothed; without any rows it gives 0.5.
    """
    first = rows.select(statistics).first()
    d = len(first[0]) if first else 0
    x = [F.col(statistics)[i] for i in range(d)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]
    found = {int(r[0]): r[1:] for r in rows.filter(F.col(label).isin(0, 1)).groupBy(label).agg(F.count(F.lit(1)), *sums).collect()}
    counts = [found[c][0] if c in found else 0 for c in (0, 1)]
    log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not all(counts):
        return Discriminant(log_odds, ())
    means, covariances = [], []
    for c in (0, 1):
        n, values = found[c][0], np.array(found[c][1:], float)
        mean, products = values[:d] / n, np.zeros((d, d))
        products[np.tril_indices(d)] = values[d:] / n
        products = np.tril(products) + np.tril(products, -1).T
        means.append(mean)
        covariances.append(products - np.outer(mean, mean))
    pooled = np.diag(np.average([np.diag(s) for s in covariances], axis=0, weights=counts))
    classes = []
    for mean, covariance in zip(means, covariances):
        shrunk = (1 - shrinkage) * covariance + shrinkage * pooled + LEAST_VARIANCE * np.eye(d)
        factor = np.linalg.cholesky(shrunk)
        classes.append((mean, np.linalg.inv(factor), -float(np.log(np.diag(factor)).sum())))
    return Discriminant(log_odds, tuple(classes))


def score(model: Discriminant, statistics: str = "statistics") -> Column:
    """The probability of class 1, from 0 to 1."""
    odds = F.lit(model.log_odds)
    for sign, (mean, inverse, constant) in zip((-1, 1), model.classes):
        centred = [F.col(statistics)[i] - float(m) for i, m in enumerate(mean)]
        solved = [reduce(add, (float(row[j]) * centred[j] for j in range(i + 1))) for i, row in enumerate(inverse)]
        odds = odds + sign * (constant - 0.5 * reduce(add, (z * z for z in solved)))
    return 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), odds))))
