"""Finding benchmark items inside training documents, small edits included."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.common import free_name, written
from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

LEAK = "array<struct<item_id:bigint,start:int,end:int,distance:int>>"


def folded(text: str | None) -> str:
    """Lower case, every run of white space one space."""
    return " ".join((text or "").lower().split())


class Pattern:
    """One item: its error budget, its pieces and its bit masks for edit distance."""

    def __init__(self, item_id: int, text: str, error_rate: float):
        self.item_id, self.text, self.size = item_id, text, len(text)
        self.budget = int(error_rate * self.size)
        cuts = [self.size * i // (self.budget + 1) for i in range(self.budget + 2)]
        self.pieces = [(text[a:b], a) for a, b in zip(cuts, cuts[1:])]
        self.forward, self.backward = self._masks(text), self._masks(text[::-1])

    @staticmethod
    def _masks(text: str) -> dict[str, int]:
        masks: dict[str, int] = defaultdict(int)
        for i, char in enumerate(text):
            masks[char] |= 1 << i
        return dict(masks)

    def closest_end(self, text: str, masks: dict[str, int]) -> tuple[int, int]:
        """Myers' bit-parallel search: the least edit distance of the whole item to a stretch of ``text``, and its end."""
        ones, top = (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus, score = ones, 0, self.size
        best, end = self.size, 0
        for at, char in enumerate(text, 1):
            same = masks.get(char, 0)
            vertical = same | minus
            across = (((same & plus) + plus) ^ plus) | same
            up, down = minus | (~(across | plus) & ones), plus & across
            if up & top:
                score += 1
            elif down & top:
                score -= 1
                if score < best:
                    best, end = score, at
            up, down = up << 1, down << 1
            plus, minus = (down | ~(vertical | up)) & ones, up & vertical & ones
        return best, end

    def find(self, text: str, diagonals: list[int]) -> tuple[int, int, int] | None:
        """The closest stretch near where pieces were hit, if within budget: ``(start, end, distance)``; of equals the first."""
        diagonals.sort()
        first, best = 0, None
        for i, diagonal in enumerate(diagonals):
            if i + 1 < len(diagonals) and diagonals[i + 1] - diagonal <= 2 * self.budget + 1:
                continue
            low, high = diagonals[first], diagonal
            first = i + 1
            exact = text.find(self.text, max(0, low), high + self.size)
            if exact >= 0:
                return exact, exact + self.size, 0
            if self.budget:
                start = max(0, low - self.budget)
                window = text[start:high + self.size + self.budget]
                distance, end = self.closest_end(window, self.forward)
                if distance <= self.budget and (best is None or distance < best[2]):
                    _, length = self.closest_end(window[:end][::-1], self.backward)
                    best = start + end - length, start + end, distance
        return best


class ItemFinder:
    """Finds every item in a text by exact hits of its pieces."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.patterns = [Pattern(item_id, text, error_rate) for item_id, text in items]
        self.automaton = ahocorasick.Automaton()
        owners: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, pattern in enumerate(self.patterns):
            for piece, offset in pattern.pieces:
                owners[piece].append((i, offset + len(piece) - 1))
        for piece, values in owners.items():
            self.automaton.add_word(piece, values)
        if owners:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict[str, int]]:
        if not self.patterns:
            return []
        text = folded(text)
        hits: dict[int, set[int]] = defaultdict(set)
        for end, values in self.automaton.iter(text):
            for i, offset in values:
                hits[i].add(end - offset)
        found = []
        for i in sorted(hits):
            if match := self.patterns[i].find(text, list(hits[i])):
                found.append(dict(zip(("item_id", "start", "end", "distance"), (self.patterns[i].item_id, *match))))
        return found


def finder(items: Broadcast, error_rate: float) -> Callable[[Column], Column]:
    """A column function that lists the items found in a text."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("distance", pa.int32())]))
    ready: list[ItemFinder] = []

    @F.arrow_udf(LEAK)
    def leaks(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(ItemFinder(items.value, error_rate))
        return pa.array([ready[0].find(text.as_py()) for text in texts], kind)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08,
               block_chars: int = 20_000_000, column: str = "leaks") -> DataFrame:
    """Add ``leaks`` (or ``column``): the items of ``benchmark(item_id, text)`` that each whole ``text`` contains.

    Both sides are compared in lower case with white space collapsed.  An
    item counts when some stretch of the document is within ``error_rate``
    times the item's length in edit distance.  Pigeonhole: an item with a
    budget of k edits is split into k + 1 pieces, one of which such a stretch
    must hold unchanged; pieces are found by one automaton and only their
    surroundings are measured.  ``leaks`` lists each item once, with its closest
    stretch's place in the folded text; it is empty for null and empty texts.
    Items without text are ignored, repeated items are listed each.

    Items are sent to the workers in blocks of about ``block_chars``
    characters, one pass over the documents for each block.  Other columns
    are kept; a column of the same name is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    docs = docs.withColumn(column, F.array().cast(LEAK))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).orderBy("item_id", "text")
        shared = spark.sparkContext.broadcast([(r.item_id, t) for r in own.collect() if (t := folded(r.text))])
        docs = docs.withColumn(column, F.concat(column, finder(shared, error_rate)(F.col("text").cast("string"))))
        if block + 1 < blocks:
            docs = written(docs, "leaks")
    return docs


def drop_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08) -> DataFrame:
    """The documents that contain no benchmark item, with their columns as they were."""
    column = free_name(docs, "leaks")
    return find_leaks(docs, benchmark, error_rate, column=column).where(F.size(column) == 0).select(*docs.columns)
