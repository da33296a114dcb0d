"""Periodic runs against every lag tried at every place; all texts are made up for the tests."""

import hashlib
import random

import numpy as np

from retail_spark.llm import runs
from retail_spark.llm.queries import run_digests


def plain_runs(words, least):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end + lag - start >= max(least, 2 * lag):
                found.setdefault((start, end + lag), lag)
            start = max(end, start + 1)
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def looping(rng, size, letters):
    words = []
    while len(words) < size:
        part = [rng.choice(letters) for _ in range(rng.randint(1, 25))]
        words += (part * rng.randint(1, 5))[:rng.randint(1, 80)]
    return words


def test_runs_equal_every_lag_tried_everywhere():
    rng = random.Random(0)
    for _ in range(1500):
        least = rng.choice([12, 12, 2, 5, 20])
        words = looping(rng, rng.randint(0, 120), range(rng.choice([1, 2, 3, 5])))
        found = runs.find_runs(np.array(words, np.int64), least)
        assert [(start, end - start, lag) for start, end, lag in found] == plain_runs(words, least)


def test_runs_and_digests_of_texts(spark, monkeypatch):
    monkeypatch.setattr(runs, "GROUP_BYTES", 2000)
    rng = random.Random(1)
    texts = [rng.choice(["  ", "\n", ""]) + "\t".join(looping(rng, rng.randint(1, 150), ["a", "B", "é", "d.", " "])) for _ in range(150)]
    texts += [None, "", " \n", texts[0], "loop " * 20_000, "no run here"]
    docs = spark.createDataFrame([(i if i % 7 else None, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n long")
    found = runs.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "n", "runs", "collapsed"]
    digests = run_digests(docs.selectExpr("n as doc_id", "text")).collect()
    digests = {r.doc_id: r for r in digests}
    for row in found.collect():
        words = (row.text or "").encode().split()
        want = [(0, 20_000, 1)] if row.text == "loop " * 20_000 else plain_runs(words, 12)
        want.sort(key=lambda r: (r[0], r[2]))
        repeats = {at for start, length, period in want for at in range(start + period, start + length)}
        kept = b" ".join(word for at, word in enumerate(words) if at not in repeats)
        assert [tuple(r) for r in row.runs] == want and row.collapsed.encode() == kept
        start, length, period = min(want, key=lambda r: (-r[1], r[0], r[2])) if want else (None,) * 3
        lines = "".join("%d,%d,%d\n" % r for r in want)
        assert tuple(digests[row.n]) == (row.n, len(want), start, length, period, want and 1000 * length // period or None,
                                         hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_runs_of_an_empty_table(spark):
    assert runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
