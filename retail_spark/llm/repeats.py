"""Removing long passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else.  Texts are parsed into overlapping phrases where a rolling
hash triggers: at the smallest hash of every window of ``length`` bytes.  The
trigger depends on the window's own bytes alone, so equal windows have the same
trigger at the same place, and only windows that share a trigger's gram are
ever compared.

A phrase holds all windows with one trigger.  Phrases that occur twice settle
their windows at once; that covers copies, however many.  A phrase that occurs
once but shares its gram with others lies at the edge of a repeat.  Its windows
are looked at in groups of a few neighbours, again settled at once where a
group occurs twice, and one by one only where the edge runs through a group.
Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.common import written
from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

GRAM = 64
#: Neighbouring windows in a group.
GROUP = 16
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _values() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Hashes:
    """Hashes of any stretch of a text in constant time, from running sums modulo 2 ** 64."""

    def __init__(self, text: bytes):
        size = 1 << max(16, len(text).bit_length())
        values = _values()[np.frombuffer(text, np.uint8)]
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, size)[:len(text)], out=self.sums[1:])
        self.back = _powers(INVERSE, size)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, from running minima of blocks in both directions."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def phrases(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Gram hash, whole hash, first and last window and trigger of every phrase of a text."""
    hashes = Hashes(text)
    starts = np.arange(len(text) - GRAM + 1)
    grams = hashes.of(starts, starts + GRAM)
    place = grams & np.uint64(0xFFFFFFFF00000000) | starts.astype(np.uint64)  # of equal hashes the leftmost triggers
    trigger = (sliding_minimum(place, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    last = np.append(first[1:], len(trigger)) - 1
    own = trigger[first]
    # where the trigger lies in the phrase is part of its identity
    whole = hashes.of(first, last + length) + (own - first).astype(np.uint64)
    return grams[own], whole, first, last, own


def covered(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of stretches as separate ones; touching stretches are one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], len(starts)) - 1].tolist()))


def window_groups(text: bytes, length: int, edges: list[dict]) -> dict[str, list]:
    """The windows of some phrases in groups of neighbours.

    Groups are counted from the trigger backwards, so that equal windows fall
    into equal groups.  ``core`` is the hash of what all windows of a group
    have in common, ``before`` and ``after`` are the bytes around it.
    """
    hashes, out = Hashes(text), {k: [] for k in ("core", "before", "after", "low", "high", "zero", "single")}
    for edge in edges:
        # the phrase's windows start ``low`` to ``high`` bytes before its trigger
        low, high = edge["trigger"] - edge["last"], edge["trigger"] - edge["first"]
        for group in range(low // GROUP, high // GROUP + 1):
            zero = edge["trigger"] - group * GROUP
            out["core"].append((zero, zero + length - GROUP + 1))
            out["before"].append(text[max(0, zero - GROUP + 1):zero].rjust(GROUP - 1, b"\0"))
            out["after"].append(text[zero + length - GROUP + 1:zero + length].ljust(GROUP - 1, b"\0"))
            out["low"].append(max(0, low - group * GROUP))
            out["high"].append(min(GROUP - 1, high - group * GROUP))
            out["zero"].append(zero)
            out["single"].append(edge["single"])
    core = np.array(out["core"])
    out["core"] = hashes.of(core[:, 0], core[:, 1]).view(np.int64)
    return out


def settle(rows: DataFrame, part: str, whole: list[str], place: list[str]) -> tuple[DataFrame, DataFrame]:
    """What occurs twice, and what needs a closer look.

    ``rows`` are strings, equal if their ``whole`` columns are, that can only
    overlap in a repeat if they share ``part``.  The first result has the
    ``whole`` columns of those that occur more than once.  The second has one
    ``place`` of every different string with a ``part`` that some string
    occurring once shares, and whether it is such a ``single`` one.
    """
    distinct = written(rows.groupBy(*whole).agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*place)).alias("one")), "distinct")
    shared = (distinct.groupBy(part).agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("least"))
              .where("kinds > 1 and least = 1").select(part))
    closer = distinct.join(shared, part, "left_semi").select(part, "one.*", (F.col("times") == 1).alias("only"))
    return distinct.where("times > 1").select(*whole), closer


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(row, start, end)``: stretches of repeated bytes, by the key that :func:`with_row_key` gives a row.

    Together they are exactly the bytes of strings of ``length`` bytes that
    also start elsewhere; single stretches may overlap.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    keyed = with_row_key(docs)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if len(text) >= length:
                    gram, whole, first, last, trigger = phrases(text, length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(gram), key)), pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)),
                         *[pa.array(x.astype(np.int32)) for x in (first, last, trigger)]],
                        ["row", "gram", "whole", "first", "last", "trigger"])

    parsed = written(keyed.mapInArrow(parse, "row long, gram long, whole long, first int, last int, trigger int"), "phrases")
    twice, edges = settle(parsed, "gram", ["gram", "whole"], ["row", "first", "last", "trigger"])
    settled = parsed.join(twice, ["gram", "whole"], "left_semi").select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                out = window_groups(text.as_py(), length, own)
                kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(out["zero"]), pa.int64()), *[pa.array(v, k) for v, k in zip(out.values(), kinds)]],
                                                 ["row", *out])

    by_row = edges.groupBy("row").agg(F.collect_list(F.struct("first", "last", "trigger", F.col("only").alias("single"))).alias("edges"))
    groups = written(keyed.join(by_row, "row").mapInArrow(
        group, "row long, core long, before binary, after binary, low int, high int, zero int, single boolean"), "window-groups")
    whole = ["core", "before", "after", "low", "high"]
    twice, edges = settle(groups, "core", whole, ["row", "zero", "low", "high", "before", "after", "single"])
    inside = groups.where("single").join(twice, whole, "left_semi").select(
        "row", (F.col("zero") - F.col("high")).alias("start"), (F.col("zero") - F.col("low") + length).alias("end"))

    # window number n of a group starts n bytes before its core and ends as many before the group's end
    one = edges.select("core", "row", "zero", "before", "after", (F.col("single") & F.col("only")).alias("single"),
                       F.explode(F.sequence("low", "high")).alias("n"))
    windows = written(one.select("row", (F.col("zero") - F.col("n")).alias("start"), "single", F.xxhash64(
        "core", "n", F.expr(f"substring(before, {GROUP} - n, n)"), F.expr(f"substring(after, 1, {GROUP - 1} - n)")).alias("window")), "windows")
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("window")
    alone = windows.where("single").join(twice, "window", "left_semi").select("row", "start", (F.col("start") + length).alias("end"))
    return settled.unionByName(inside).unionByName(alone)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``(row, bytes)``: a key that only rows equal in ``doc_id`` and ``text`` share, and the text's bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("row"), text.cast("binary").alias("bytes"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Take every byte out of ``text`` that a string of ``length`` bytes covers which also starts elsewhere.

    Adds ``removed``, the maximal runs of removed bytes as ``start`` and ``end``
    in the text's UTF-8 bytes, and ``kept``, the remaining bytes in a row (a cut
    may fall inside a character).  Strings never span two rows; equal rows
    repeat each other.  Null texts are empty.  Other columns are kept; columns
    named like the new ones are replaced.
    """
    spans = repeated_spans(docs, length).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    runs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("struct<removed:array<struct<start:int,end:int>>,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, own in zip(texts, spans):
            text, parts, at = text.as_py(), [], 0
            own = own.values if own.is_valid else None
            union = covered(own.field("start").to_numpy(), own.field("end").to_numpy()) if own is not None else []
            for start, end in union:
                parts.append(text[at:start])
                at = end
            removed.append([{"start": a, "end": b} for a, b in union])
            kept.append(b"".join([*parts, text[at:]]))
        return pa.StructArray.from_arrays([pa.array(removed, runs), pa.array(kept, pa.binary())], ["removed", "kept"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    old = [c for c in docs.columns if c not in ("removed", "kept")]
    return (docs.select(*old, F.xxhash64("doc_id", text).alias("_row")).join(spans.withColumnsRenamed({"row": "_row", "spans": "_spans"}), "_row", "left")
            .select(*old, cut(text.cast("binary"), "_spans").alias("_cut")).select(*old, "_cut.*"))
