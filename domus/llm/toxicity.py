"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

One weight per word is shared by all grades; ordered thresholds cut the resulting
score into grades. The expected grade is the severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.batches import append_columns, lower_words
from domus.operators.keys import stage

_STEM = 6
# Labelled texts that a model learns from: about so many, whatever the number of labels.
MAX_DOCUMENTS = 12_000


def features(text: str | None) -> set[bytes]:
    """The distinct words of a text, and the first bytes of the longer ones, which inflected forms share."""
    words = set(lower_words(text))
    return words | {w[:_STEM] + b"-" for w in words if len(w) > _STEM}


@dataclass
class SeverityModel:
    """Feature weights and the ascending thresholds between neighbouring grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def exceed(self, text: str | None) -> np.ndarray:
        """Probability that the text's grade is above 0, above 1, and so on."""
        score = sum(self.weights.get(w, 0.0) for w in self.weights.keys() & features(text))
        return _sigmoid(score - self.thresholds)


def labelled_sample(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(text, toxic) of a seeded random sample of about ``max_documents`` labelled documents.

    The sample is drawn from ``labels`` (doc_id, toxic), so only its ids, bounded in number, meet the texts,
    and no text is shuffled. Labels without an id or value are left out.
    """
    known = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic is not null")
    sample = stage(known.sample(min(1.0, max_documents / max(1, known.count())), seed=5), "label-sample")
    return stage(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled-texts")


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _documents_with_words(sample: pd.DataFrame, min_documents: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words in at least ``min_documents`` texts, and the (row, word) pairs in which they occur."""
    number: dict[bytes, int] = {}
    own = [np.array([number.setdefault(w, len(number)) for w in features(t)], np.int32) for t in sample["text"]]
    rows = np.repeat(np.arange(len(own), dtype=np.int32), [len(x) for x in own])
    columns = np.concatenate([np.zeros(0, np.int32), *own])
    often = np.bincount(columns, minlength=len(number)) >= min_documents
    place = np.cumsum(often) - 1
    kept = often[columns]
    return [w for w, i in number.items() if often[i]], rows[kept], place[columns[kept]]


def severity_grades(toxic: np.ndarray, rows: np.ndarray, columns: np.ndarray, n_words: int) -> np.ndarray:
    """Grades 0, 1 and 2 from yes/no labels: toxic texts with more marker words than the average toxic text are grade 2.

    A marker is a word that occurs in toxic texts at ten times the rate of others.
    """
    on = np.bincount(columns[toxic[rows]], minlength=n_words) / max(1, toxic.sum())
    off = np.bincount(columns[~toxic[rows]], minlength=n_words) / max(1, (~toxic).sum())
    markers = np.bincount(rows, (on > 10 * off + 0.01)[columns], minlength=len(toxic)) if n_words else np.zeros(len(toxic))
    usual = markers[toxic].mean() if toxic.any() else 0
    return np.where(toxic, 1 + (markers > usual), 0)


def fit_severity(
    labelled: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    min_documents: int = 4,
    penalty: float = 0.02,
    steps: int = 600,
) -> SeverityModel:
    """Fit on a seeded random sample of about ``max_documents`` rows of ``labelled`` (text, toxic 0/1).

    Toxic rows are graded by :func:`severity_grades`. Accelerated proximal gradient
    steps maximise the ordinal likelihood; an L1 penalty of ``penalty`` over the root of the
    number of rows leaves weights only to words that matter. Rows with a null text or label teach nothing; without any
    labelled row, every text has severity 0.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("text is not null and toxic is not null")
    n = rows.count()
    sample = rows.sample(min(1.0, max_documents / n), seed=5).toPandas() if n else pd.DataFrame({"text": [], "toxic": []})
    if not len(sample) or not (sample["toxic"] > 0).any():
        return SeverityModel({}, np.array([40.0, 40.0]))
    vocabulary, at, word = _documents_with_words(sample, min_documents)
    grades = severity_grades(sample["toxic"].to_numpy() > 0, at, word, len(vocabulary))
    weights, thresholds = _fit(grades, at, word, len(vocabulary), penalty / len(grades) ** 0.5, steps)
    return SeverityModel({w: float(x) for w, x in zip(vocabulary, weights) if x}, thresholds)


def _fit(grades, rows, columns, n_words, penalty, steps):
    n, top = len(grades), 2
    # thresholds start at the grades' own frequencies
    above = np.array([np.clip((grades > k).mean(), 1e-4, 1 - 1e-4) for k in range(top)])
    thresholds = np.maximum.accumulate(np.log(1 / above - 1))
    weights = ahead = np.zeros(n_words)
    frequency = np.bincount(columns, minlength=n_words) / n
    step = 1 / (0.02 + frequency)  # a word's own curvature bound, loosened for rare words
    momentum = 1.0
    for _ in range(steps):
        score = np.bincount(rows, ahead[columns], minlength=n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = _sigmoid(edges[grades] - score), _sigmoid(edges[grades + 1] - score)
        p = np.maximum(high - low, 1e-9)
        d_low, d_high = low * (1 - low) / p, high * (1 - high) / p
        slope = np.bincount(columns, (d_high - d_low)[rows], minlength=n_words) / n
        moved = ahead - 0.5 * step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - 0.5 * step * penalty, 0)
        for k in range(top):
            pull = (np.where(grades == k, d_high, 0) - np.where(grades == k + 1, d_low, 0)).mean()
            thresholds[k] += pull
        thresholds = np.maximum.accumulate(thresholds)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / following * (new - weights), new, following
    return weights, thresholds


def score_toxicity(documents: DataFrame, model: SeverityModel, drop: list[str] | None = None) -> DataFrame:
    """``documents`` with ``severity`` (expected grade, 0 to 2) and ``toxic`` (grade 1 or more is likelier than not).

    The whole ``text`` counts. A null or wordless text has no evidence and gets the
    severity of a text without known words. Every row gets its own result, repeated
    rows too; columns named like the results are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def compute(batch):
            above = [model.exceed(t) for t in batch.column("text").to_pylist()]
            return [[float(p.sum()) for p in above], [bool(p[0] > 0.5) for p in above]]

        return compute

    return append_columns(documents, "severity double, toxic boolean", start, drop)
