"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled texts: words and word beginnings that
toxic texts use far more often.  Scoring folds look-alike letters and digit
substitutions, matches all terms in one pass, leaves out matches inside
exception phrases, and weighs what is left against the text's length.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.common import sampled, written
from retail_spark.llm.pii import HOMOGLYPHS
from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

#: Digits and signs written for letters; they count only inside words that also have letters.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
LETTER_FORMS = str.maketrans(HOMOGLYPHS)
#: Harmless phrases that hold words of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser", "pond scum", "soap scum")
PREFIX = 5


def fold_words(text: str | None) -> list[str]:
    """Lower-cased words with look-alikes and digit substitutions undone and outer signs removed."""
    text = (text or "").lower()
    if not text.isascii():
        text = text.translate(LETTER_FORMS)
    words = [w.strip(".,;:!?\"'()[]{}|%&*#$-_") for w in text.split()]
    return [w if w.isalpha() else w.translate(SUBSTITUTES) if any(map(str.isalpha, w)) else w for w in words if w]


def terms_of(text: str | None) -> set[str]:
    """Candidate terms: whole words (`` word ``) and their beginnings from five letters on (`` begin``)."""
    found = set()
    for word in set(fold_words(text)):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in range(PREFIX, min(len(word), 12) + 1))
    return found


@dataclass
class ToxicityModel:
    """Term weights, exception phrases and the logistic curve over a text's :func:`evidence`."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: list[float]


class Lexicon:
    """Matches weighted terms and exception phrases in one pass."""

    def __init__(self, weights: dict[str, float], exceptions: Sequence[str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in exceptions:
            phrase = f" {' '.join(fold_words(phrase))} "
            if phrase.strip():
                self.automaton.add_word(phrase, (len(phrase), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def evidence(self, text: str | None) -> list[float]:
        """What the curve reads: summed weight by length, summed weight, strongest word, words matched."""
        words = fold_words(text)
        if not words or not len(self.automaton):
            return [0.0] * 4
        line = f" {' '.join(words)} "
        excused, best = [], {}
        for end, (size, weight) in self.automaton.iter(line):
            start = end - size + 1
            if weight is None:
                excused.append((start, end))
            else:  # one weight a word: that of its strongest term
                best[start] = max(best.get(start, weight), weight)
        excused.sort()
        starts, ends = [start for start, _ in excused], [0, *accumulate((end for _, end in excused), max)]
        found = [w for at, w in best.items() if at >= ends[bisect_right(starts, at)]]
        total = sum(found)
        return [total / math.sqrt(len(words)), math.log1p(total), max(found, default=0.0), math.log1p(len(found))]


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> list[float]:
    """Logistic regression by Newton steps; returns the intercept and the weights."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, ridge = np.zeros(x.shape[1]), penalty * np.diag([0.0, *[1.0] * (x.shape[1] - 1)]) + 1e-6 * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        move = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ beta)
        beta += move
        if np.abs(move).max() < 1e-6:
            break
    return beta.tolist()


def fit_toxicity(labelled: DataFrame, exceptions: Sequence[str] = EXCEPTIONS, max_rows: int = 30_000,
                 max_terms: int = 5_000, min_texts: int = 3) -> ToxicityModel:
    """Learn the lexicon and its curve from ``labelled(doc_id, text, toxic)``.

    About ``max_rows`` labelled rows are used, chosen by a hash of
    ``doc_id``.  Two thirds of them give the terms: those in at least
    ``min_texts`` toxic texts whose smoothed log odds are high, strongest
    ``max_terms`` first.  The rest fit the curve, so that it sees terms as new
    texts will.  Rows without a label are ignored; with no toxic example the
    model scores everything alike, and without any example close to 0.
    """
    rows = written(sampled(labelled.where("toxic is not null").select("doc_id", "text", "toxic"), "doc_id", max_rows),
                   "toxicity-sample")
    part = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(3))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic == 1].update(terms_of(text))
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([counts[1][n] for n in names], pa.int64()),
                                          pa.array([counts[0][n] for n in names], pa.int64())], ["term", "toxic", "clean"])

    texts = {r["toxic"]: r["count"] for r in rows.where(part != 0).groupBy(F.expr("int(toxic = 1)").alias("toxic")).count().collect()}
    toxic, clean = texts.get(1, 0), texts.get(0, 0)
    weight = F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    lexicon = (rows.where(part != 0).select("text", "toxic").mapInArrow(count_terms, "term string, toxic long, clean long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where(F.col("toxic") >= min_texts).withColumn("weight", weight).where("weight > 1")
               .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term").limit(max_terms).collect())
    weights = {r["term"]: r["weight"] for r in lexicon}
    model = ToxicityModel(weights, tuple(exceptions), [-20.0, 0.0, 0.0, 0.0, 0.0])
    seen = with_evidence(rows.where(part == 0), model).select("_evidence", "toxic").collect()
    if seen:
        model.curve = fit_curve(np.array([r[0] for r in seen], float), np.array([r[1] == 1 for r in seen], float))
    return model


def with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ready: list[Lexicon] = []

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Lexicon(shared.value.weights, shared.value.exceptions))
        return pa.array([ready[0].evidence(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return docs.withColumn("_evidence", evidence(F.col("text").cast("string")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row of ``docs`` from its whole ``text``.

    Null and empty texts get the score of a text without any match.  Other
    columns are kept; a column named ``toxicity`` is replaced.
    """
    bias, *slopes = model.curve
    line = F.lit(bias)
    for i, slope in enumerate(slopes):
        line += F.col("_evidence")[i] * slope
    return with_evidence(docs, model).withColumn("toxicity", 1 / (1 + F.exp(-line))).drop("_evidence")
