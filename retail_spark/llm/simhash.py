"""Near-duplicate detection by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.common import written
from retail_spark.llm.components import connected_components
from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

SEED = 42


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    A-Z are lower-cased, words are runs between ASCII white space, and every
    shingle of ``shingle_words`` words votes with its XXH64, repeats
    included.  A shorter text is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        block = hashes[start:start + (1 << 14)].astype("<u8", copy=False)
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (64-bit integer) over the whole ``text``."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return docs.withColumn("fingerprint", fingerprint(F.col("text").cast("string")))


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints that differ in at most ``max_bits`` bits.

    Each fingerprint is cut into two 32-bit halves.  Two fingerprints within
    ``max_bits`` have a half that differs in at most ``max_bits // 2`` bits,
    so each one looks up the small Hamming ball around both of its halves in
    the table of all halves; the join keeps a match when the complete
    distance holds.  ``prints`` has distinct values in ``fingerprint``.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be between 0 and 5")
    masks = [0]
    for _ in range(max_bits // 2):
        masks = sorted({m ^ (1 << bit) for m in masks for bit in range(32)} | set(masks))
    halves = prints.select("fingerprint", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32))).alias("half", "part"))
    ball = F.explode(F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: m.bitwiseXOR(F.col("part"))))
    probes = halves.select(F.col("fingerprint").alias("a"), "half", ball.alias("part"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (probes.join(halves.withColumnRenamed("fingerprint", "b"), ["half", "part"])
            .where((F.col("a") < F.col("b")) & near).select("a", "b").distinct())


def rooted_fingerprints(docs: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Each distinct fingerprint of ``docs`` with its component's ``root`` and the smallest ``first`` of its rows."""
    prints = docs.groupBy("fingerprint").agg(F.min(first).alias("first"))
    groups = connected_components(near_fingerprints(prints.select("fingerprint"), max_bits))
    return written(prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .withColumn("root", F.coalesce("root", "fingerprint")), "rooted")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` to every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` reachable over any number
    of links, the row's own included.  Rows with equal fingerprints count as
    one node, so large groups of copies add no links.  Null and empty texts
    have fingerprint 0 and are linked like any other.  A null ``doc_id`` is
    never the smallest unless the component has no other.  Other columns are
    kept; columns named like the two new ones are replaced.
    """
    docs = written(fingerprints(docs.drop("fingerprint", "component_id"), shingle_words), "fingerprints")
    rooted = rooted_fingerprints(docs, F.col("doc_id"), max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return docs.join(named, "fingerprint").select(*docs.columns, "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest ``doc_id``.

    Groups are told apart by their texts alone, so different texts without a
    ``doc_id``, or with the same one, are all kept.  A row without a
    ``doc_id`` is kept only where its group has no other.  Rows without words
    are near duplicates of each other.
    """
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    rows = written(fingerprints(whole, shingle_words).drop("text").withColumn("place", F.monotonically_increasing_id()), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint", "place")
    first = rooted_fingerprints(rows, order, max_bits).groupBy("root").agg(F.min("first")["place"].alias("place"))
    return rows.join(first, "place", "left_semi").select("row.*")
