"""Stretches of a text that repeat with a fixed period, such as looping sentences or table filler.

A run is a longest stretch of words in which words ``period`` apart are equal,
for at least two periods and ``min_words`` words.  Runs are found by seeds on
diagonals.  A run of period q matches itself q words further on over q words at
least (and half of ``min_words``).  So for lags from 2k words up to 4k it holds
some gram of k words whose place is a multiple of k, and again one lag later.
Such places are paired with the same gram further on in the same text, and each pair is
extended to both sides.  A table holds for each lag how far matches have been
followed, so that other seeds of the same match are skipped.  k doubles from
one range of lags to the next, which bounds the pairs of a range by twice the number of words.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

#: Texts are searched together in groups of about this many bytes.
GROUP_BYTES = 1 << 21


def equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words from the front on are equal."""
    at, size, end = 0, 32, min(len(left), len(right))
    while at < end:
        differ = left[at:min(at + size, end)] != right[at:min(at + size, end)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return end


def joined_grams(first: np.ndarray, second: np.ndarray, apart: int) -> np.ndarray:
    """Number the grams made of the gram at a place and the one ``apart`` words on; -1 if it occurs only once."""
    grams = np.full(len(first), -1)
    at = np.nonzero(first[:len(first) - apart] >= 0)[0]
    at = at[second[at + apart] >= 0]
    _, own, times = np.unique(first[at] * (second.max(initial=0) + 1) + second[at + apart], return_inverse=True, return_counts=True)
    grams[at] = np.where(times[own] > 1, own, -1)
    return grams


def seeds(grams: np.ndarray, step: int, least: int, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at multiples of ``step`` and the lags, from ``least`` to ``below``, at which their gram recurs; by lag, then place."""
    places = np.nonzero(grams >= 0)[0]
    keys = grams[places] * (len(grams) + below) + places
    order = np.argsort(keys)
    keys, places = keys[order], places[order]
    chosen = np.nonzero(places % step == 0)[0]
    first, last = (np.searchsorted(keys, keys[chosen] + lag) for lag in (least, below))
    many = last - first
    starts = np.repeat(places[chosen], many)
    others = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
    lags = places[others] - starts
    order = np.lexsort((starts, lags))
    return starts[order], lags[order]


def find_runs(words: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """All runs ``(start, end, period)`` of numbered words; different texts must not share numbers."""
    gram = (-(-min_words // 2) + 1) // 2 or 1
    grams = single = np.where(np.bincount(words, minlength=1)[words] > 1, words, -1)
    for length in range(1, gram):
        grams = joined_grams(grams, single, length)
    found: dict[tuple[int, int], int] = {}
    period, until = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)
    least = 1
    while (grams >= 0).any():
        starts, lags = seeds(grams, gram, least, 4 * gram)
        known = (until[starts] >= starts + lags + gram) & (lags % period[starts] == 0)  # whole periods of a shorter one
        followed: dict[int, int] = defaultdict(int)
        for start, lag in zip(starts[~known].tolist(), lags[~known].tolist()):
            if start < followed[lag]:
                continue
            end = start + equal_words(words[start:], words[start + lag:])
            followed[lag] = end
            start -= equal_words(words[:start][::-1], words[:start + lag][::-1])
            end += lag
            if end - start >= max(min_words, 2 * lag) and (start, end) not in found:  # lags rise: the first is the period
                found[start, end] = lag
                if end - start >= 4 * lag:
                    period[start:end], until[start:end] = lag, end
        grams = joined_grams(grams, grams, gram)
        least, gram = 4 * gram, 2 * gram
    return sorted((start, end, lag) for (start, end), lag in found.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without what runs repeat after their first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, end) for start, end, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Find every run in every whole ``text`` and take out what it repeats.

    Words are what white space separates (in ASCII).  Adds ``runs``, an array of
    ``start``, ``length`` and ``period`` in words by start, then period, and
    ``collapsed``: the words left, joined by one space, when every run keeps only its first
    period.  A null text has no words, no runs and an empty ``collapsed``.  Every row is
    judged on its own, repeated rows alike.  Other columns are kept; columns named
    like the new ones are replaced.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        runs: list[list[dict]] = []
        collapsed: list[bytes] = []

        def settle(group: list[list[bytes]]) -> None:
            fresh, numbers = count(), []
            for words in group:
                known = defaultdict(fresh.__next__)
                numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            first = np.cumsum([0, *map(len, group)])
            own: list[list[tuple[int, int, int]]] = [[] for _ in group]
            for start, end, period in find_runs(np.concatenate(numbers), min_words):
                text = int(np.searchsorted(first, start, "right")) - 1
                own[text].append((start - int(first[text]), end - int(first[text]), period))
            for words, found in zip(group, own):
                runs.append([{"start": start, "length": end - start, "period": period}
                             for start, end, period in sorted(found, key=lambda r: (r[0], r[2]))])
                collapsed.append(collapse(words, found))

        group, size = [], 0
        for text in texts:
            text = text.as_py() or b""
            group.append(text.split())
            size += len(text)
            if size > GROUP_BYTES:
                settle(group)
                group, size = [], 0
        if group:
            settle(group)
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    old = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*old, search(F.col("text").cast("string").cast("binary")).alias("_found")).select(*old, "_found.*")
