"""A quality classifier: regularised quadratic discriminant over text statistics.

Both classes are normal distributions with covariances of their own, shrunk towards the spread
of all labelled documents.  A score is the difference of the two log-densities, which are
Mahalanobis distances under the classes' Cholesky factors.  Training needs only sums over the
labelled rows, so it uses all of them; the fitted constants then score every text in the same
expressions that hold its statistics.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.quality_rules import with_statistics
from pacetrail.llm.text import stored

N_FEATURES = 7


class Normal(NamedTuple):
    """A class: mean, inverse Cholesky factor of the covariance, and log of its share over the root of the determinant."""

    mean: np.ndarray
    whiten: np.ndarray
    weight: float


def features(stats: Column) -> Column:
    """Transformed statistics of a text: length, word length, and shares of symbols, capitals and repeats."""
    share = lambda part, base: F.coalesce(F.try_divide(part, base), F.lit(0.0))
    marks, lines = stats["marks"], stats["lines"]
    return F.array(
        F.log1p(stats["n_words"].cast("double")),
        F.log1p(share(stats["word_chars"], stats["n_words"])),
        F.sqrt(share(marks["symbols"], stats["word_chars"])),
        F.sqrt(share(marks["all"] - marks["symbols"], stats["word_chars"])),
        share(stats["n_repeat_words"], stats["n_words"]),
        share(lines["again"], lines["all"]),
        F.log1p(share(stats["n_words"], lines["all"])),
    )


def fit(points: DataFrame, shrinkage: float = 0.1) -> dict[int, Normal]:
    """The classes 0 and 1 from rows with x (features) and label; empty if either has no rows.

    ``shrinkage`` is the part of each covariance taken from the diagonal of the variances over
    all rows.  Only sums reach the driver: two rows, however many are labelled.
    """
    size = range(N_FEATURES)
    sums = points.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in size)).alias("s"),
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in size for j in size)).alias("p")).collect()
    if len(sums) < 2:
        return {}
    count = {r["label"]: r["n"] for r in sums}
    first = {r["label"]: np.array(r["s"]) for r in sums}
    second = {r["label"]: np.array(r["p"]).reshape(N_FEATURES, N_FEATURES) for r in sums}
    total = sum(count.values())
    mean = sum(first.values()) / total
    spread = np.diag(np.maximum(np.diag(sum(second.values())) / total - mean**2, 1e-6))
    classes = {}
    for label in (0, 1):
        own = first[label] / count[label]
        covariance = (1 - shrinkage) * (second[label] / count[label] - np.outer(own, own)) + shrinkage * spread
        factor = np.linalg.cholesky(covariance)
        classes[label] = Normal(own, np.linalg.inv(factor), float(np.log(count[label] / total) - np.log(np.diag(factor)).sum()))
    return classes


def probability(x: Column, classes: dict[int, Normal]) -> Column:
    """Probability of class 1 for a feature array; 0.5 without fitted classes."""
    if not classes:
        return F.lit(0.5)

    def log_density(c: Normal) -> Column:
        rows = (reduce(add, ((x[j] - float(c.mean[j])) * float(c.whiten[i, j]) for j in range(i + 1))) for i in range(N_FEATURES))
        return F.lit(c.weight) - reduce(add, (r * r for r in rows)) / 2

    odds = log_density(classes[1]) - log_density(classes[0])
    return 1 / (1 + F.exp(F.greatest(F.least(-odds, F.lit(700.0)), F.lit(-700.0))))


def score_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    One document in three, by a hash of its id, is held out of training.  docs needs doc_id and
    text, labels doc_id and quality; other columns are ignored.  Null text counts as empty and
    is scored like any other, repeated rows are scored singly, and without labels of both
    kinds all scores are 0.5.  A null doc_id is never held out nor learned from.
    """
    points = stored(with_statistics(docs.select("doc_id", "text"), "stats").select("doc_id", features(F.col("stats")).alias("x")), "quality-model")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").alias("label"))
    learned = points.where(~held_out).join(known, F.col("doc_id") == F.col("labelled"))
    score = probability(F.col("x"), fit(learned, shrinkage))
    return points.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
