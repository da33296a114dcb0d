"""Quality scores learned from trusted good texts and unlabelled web text.

There are good examples to learn from, but no trusted bad ones: what is not
marked as good is a mixture.  The classifier minimises the non-negative
unbiased risk of positive-unlabelled learning, which corrects for the good
texts inside the mixture by an estimate of their share.
"""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.common import sampled
from retail_spark.llm.toxicity import fit_curve
from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

#: Byte classes whose shares describe how a text is written.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n\r\t", b".,;:'\"-?",
           b"!", b"|", b"#$%&*@^~+=<>\\/_", b"()[]{}", bytes(range(128, 256))]
FEATURES = 2 * (len(CLASSES) + 7)


def _class_table() -> np.ndarray:
    table = np.zeros((256, len(CLASSES)))
    for i, members in enumerate(CLASSES):
        table[list(members), i] = 1
    return table


def describe(text: bytes | None, table: np.ndarray) -> np.ndarray:
    """Shares of byte classes, and how long, varied and repetitive the words and lines are."""
    text = text or b""
    words = text.split()
    if not words:
        return np.zeros(FEATURES)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ table / len(text)
    counts = Counter(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    odd = sum(n for w, n in counts.items() if not (w[-1:].isalnum() or w[-1] > 127 or w[-1:] in b".,;:?"))
    x = np.concatenate([shares, [
        np.log1p(len(words)) / 10, min(len(text) / len(words), 50) / 10, len(counts) / len(words) ** 0.9,
        max(counts.values()) / len(words), odd / len(words), 1 - len(set(lines)) / len(lines),
        sum(n for w, n in counts.items() if len(w) > 1 and w.isupper()) / len(words)]])
    return np.concatenate([x, np.sqrt(x)])


@dataclass
class QualityModel:
    """A linear score over standardised features and the estimated share of good texts."""

    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray
    prior: float

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.standard(features) @ self.weights + self.bias, -30, 30)))


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts in the mixture, from scores that separate the two samples.

    Above any threshold the mixture holds at least its good part, so its tail
    divided by the good sample's tail is never below the share (but for
    sampling error); the smallest such ratio is the estimate.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.7, 35))
    ratios = [(mixed >= c).mean() / max((good >= c).mean(), 1e-9) for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.99))


def minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05,
                  decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Adam on the non-negative unbiased risk with the logistic loss; returns weights and bias."""
    x = np.vstack([good, mixed])
    x = np.column_stack([x, np.ones(len(x))])
    n, u = len(good), len(mixed)
    beta, first, second = np.zeros(x.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        margin = np.clip(x @ beta, -30, 30)
        p = 1 / (1 + np.exp(-margin))
        loss_as_bad = np.log1p(np.exp(margin))
        pull = np.zeros(len(x))
        bad_risk = loss_as_bad[n:].mean() - prior * loss_as_bad[:n].mean()
        if bad_risk >= 0:
            pull[:n] = prior * (p[:n] - 1) / n - prior * p[:n] / n
            pull[n:] = p[n:] / u
        else:  # the estimated risk of bad texts must not go below zero: step back from overfitting
            pull[:n] = prior * p[:n] / n
            pull[n:] = -p[n:] / u
        slope = x.T @ pull + decay * np.append(beta[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        beta = beta - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return beta[:-1], float(beta[-1])


def with_features(docs: DataFrame) -> DataFrame:
    table = _class_table()

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [describe(t.as_py(), table) for t in texts.cast(pa.binary())]
        return pa.array(rows, pa.list_(pa.float64()))

    return docs.withColumn("_features", features(F.col("text").cast("string")))


def fit_quality(good: DataFrame, unlabelled: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit on ``good(doc_id, text)`` and ``unlabelled(doc_id, text)``, about ``max_rows`` rows of each.

    The samples are chosen by a hash of ``doc_id``; only their features reach
    the driver.  Without good or without unlabelled texts the model scores
    every text as good.
    """
    def sample(docs: DataFrame) -> np.ndarray:
        rows = with_features(sampled(docs.select("doc_id", "text"), "doc_id", max_rows)).select("_features").toArrow()
        return np.array(rows.column(0).to_pylist(), float).reshape(-1, FEATURES)

    trusted, mixed = sample(good), sample(unlabelled)
    if not len(trusted) or not len(mixed):
        return QualityModel(np.zeros(FEATURES), 30.0, np.zeros(FEATURES), np.ones(FEATURES), 1.0)
    mean, scale = mixed.mean(0), np.maximum(mixed.std(0), 1e-3)
    model = QualityModel(np.zeros(FEATURES), 0.0, mean, scale, 1.0)
    trusted, mixed = model.standard(trusted), model.standard(mixed)
    both = np.vstack([trusted, mixed])
    apart = np.array(fit_curve(both, np.arange(len(both)) < len(trusted), penalty=10.0))
    model.prior = class_prior(trusted @ apart[1:], mixed @ apart[1:])
    model.weights, model.bias = minimise_risk(trusted, mixed, model.prior)
    return model


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """Add ``quality_score`` (or ``column``), from 0 to 1, to every row of ``docs`` from its whole ``text``.

    Null and empty texts are described by zeros and scored like any other.
    Other columns are kept; a column of the same name is replaced.
    """
    shared, table = docs.sparkSession.sparkContext.broadcast(model), _class_table()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([describe(t.as_py(), table) for t in texts.cast(pa.binary())]).reshape(-1, FEATURES)
        return pa.array(shared.value.score(rows), pa.float64())

    return docs.withColumn(column, score(F.col("text").cast("string")))
