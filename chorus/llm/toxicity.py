"""Grade the toxicity of texts with a cumulative-link ordinal regression.

The model has one weight per word or word beginning and one threshold per grade:
``P(grade > k) = sigmoid(weights * features - threshold_k)``.  All thresholds share the
weights, so the grades keep their order, and the severity is the expected grade.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.words import map_batches, split_words, text_bytes

# Labelled rows the model is fitted on, at most about so many.
TRAINING_ROWS = 20_000
# Words share their first bytes as a feature, for languages that build long words.
STEM_BYTES = 5
# A feature is used if it is this many standard errors from even odds, and the odds differ by this factor.
MIN_ERRORS, MIN_ODDS = 3.0, 5.0


@dataclass
class SeverityModel:
    """Weights by feature, and the increasing thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: list[float]

    def above(self, text: bytes | None) -> list[float]:
        """The chance of a grade above 0, above 1 and so on."""
        score = sum(self.weights.get(f, 0.0) for f in features(text))
        return [1 / (1 + float(np.exp(np.clip(t - score, -50, 50)))) for t in self.thresholds]


def features(text: bytes | None) -> set[bytes]:
    """The distinct words of a text, and the beginnings of its longer words (marked with ``*``)."""
    words = set(split_words(text))
    return words | {w[:STEM_BYTES] + b"*" for w in words if len(w) > STEM_BYTES}


def _fit_thresholds(rows: list[list[int]], grades: np.ndarray, n_features: int, penalty: float = 1.0, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with an L2 penalty, by gradient steps over all rows (Adam)."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([f for r in rows for f in r], np.int64)
    n_thresholds = int(grades.max(initial=0)) or 1
    # The first threshold and the logs of the gaps between thresholds, so order is kept.
    p = np.concatenate([np.zeros(n_features), [2.0], np.zeros(n_thresholds - 1)])
    mean, square = np.zeros_like(p), np.zeros_like(p)
    edges = np.arange(n_thresholds)
    for step in range(1, steps + 1):
        gaps = np.exp(p[n_features + 1 :])
        thresholds = p[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(owner, p[column], len(rows))
        # Chances of each grade are differences of the cumulative ones.
        over = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        full = np.concatenate([np.ones((len(rows), 1)), over, np.zeros((len(rows), 1))], axis=1)
        at = np.arange(len(rows))
        chance = np.maximum(full[at, grades] - full[at, grades + 1], 1e-12)
        slope = over * (1 - over)
        towards = ((edges == grades[:, None] - 1) * slope - (edges == grades[:, None]) * slope) / chance[:, None]
        d_threshold = towards.sum(0)
        gradient = np.concatenate([
            penalty * p[:n_features] * 0.01 - np.bincount(column, towards.sum(1)[owner], n_features),
            [d_threshold.sum()],
            [d_threshold[k + 1 :].sum() * g for k, g in enumerate(gaps)],
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        p = p - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return p[:n_features], p[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(p[n_features + 1 :]))])


def fit_severity(
    documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, doc_id: str = "doc_id", text: str = "text", grade: str = "toxic",
) -> SeverityModel:
    """Fit on about ``rows`` labelled documents at most, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and a grade from 0 (clean) up; rows without a grade are left
    out.  The model has a threshold per grade above 0, so labels that only tell 0 from 1
    give one.  Without rows of both kinds the model calls every text clean.  Repeated texts of
    one grade count once, and further columns play no part, whatever their names.
    """
    labels = labels.select(F.col(doc_id).alias("_id"), F.col(grade).cast("int").alias("_grade")).dropna()
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < F.lit(int(share * 1_000_003)))
    # At most about ``rows`` short rows, so the broadcast has a fixed bound.  Copies of one
    # text would make all its words look telling.
    texts = documents.select(F.col(doc_id).alias("_id"), text_bytes(text).alias("text"))
    training = texts.join(F.broadcast(chosen), "_id").select("_grade", "text").distinct()

    def count(grades: list, texts: list) -> dict[str, object]:
        seen = {True: Counter(), False: Counter()}
        for g, t in zip(grades, texts):
            seen[g > 0].update(features(t) | {b""})
        names = list(seen[True] | seen[False])
        return {"feature": names, "toxic": [seen[True][f] for f in names], "clean": [seen[False][f] for f in names]}

    counted = map_batches(training, count, "feature binary, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    total = counted.where(F.length("feature") == 0).first()
    if total is None or not total["toxic"] or not total["clean"]:
        return SeverityModel({}, [50.0])
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - float(np.log((total["toxic"] + 1) / (total["clean"] + 1)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    telling = counted.where((F.abs(odds) > float(np.log(MIN_ODDS))) & (F.abs(odds / error) > MIN_ERRORS) & (F.length("feature") > 0))
    table = telling.select("feature", odds.alias("odds")).orderBy("feature").toArrow().to_pydict()
    index = {bytes(f): i for i, f in enumerate(table["feature"])}

    def select(grades: list, texts: list) -> dict[str, object]:
        return {"grade": grades, "found": [sorted(index[f] for f in features(t) if f in index) for t in texts]}

    known = map_batches(training, select, "grade int, found array<int>").toArrow().to_pydict()
    grades, found = np.array(known["grade"], np.int64), known["found"]
    weights, thresholds = _fit_thresholds(found, grades, len(index))
    return SeverityModel(dict(zip(index, weights.tolist())), thresholds.tolist())


def grade_texts(documents: DataFrame, model: SeverityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: [doc_id, severity, grade, toxic].

    ``severity`` is the expected grade, ``grade`` the highest that is likelier reached than
    not, and ``toxic`` means a grade above 0.  A null or empty text has no features.
    Repeated rows give repeated rows, and further columns are left out.
    """

    def grade(ids: list, texts: list) -> dict[str, object]:
        above = [model.above(t) for t in texts]
        grades = [sum(p >= 0.5 for p in a) for a in above]
        return {"doc_id": ids, "severity": [sum(a) for a in above], "grade": grades, "toxic": [g > 0 for g in grades]}

    kind = documents.schema[doc_id].dataType.simpleString()
    return map_batches(documents.select(doc_id, text_bytes(text)), grade, f"doc_id {kind}, severity double, grade int, toxic boolean")


def drop_toxic(documents: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """The documents that the model doesn't call toxic, with all their columns."""
    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.above(t)[0] >= 0.5).astype(bool)

    return documents.where(~toxic(text_bytes(text)))
