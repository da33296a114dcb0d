"""Approximate nearest neighbours by cosine with an inverted multi-index.

Each unit vector is cut into two halves and each half is quantised by its own
codebook, so ``codes`` centroids a side give ``codes ** 2`` cells.  A query
visits cells in order of the summed distance of its halves to the two
centroids, popped from a heap, until the cells hold the wanted share of all
entries; what they hold is ranked by the exact measure.
"""

from __future__ import annotations

import heapq
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.llm.common import sampled, written
from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

FOUND = "query_id long, vec_id long, score double"


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, up to a constant for each point."""
    return (centroids ** 2).sum(1) - 2 * points @ centroids.T


def k_means(points: np.ndarray, codes: int, rounds: int = 15) -> np.ndarray:
    random = np.random.default_rng(7)
    centroids = points[random.choice(len(points), codes, replace=False)]
    for _ in range(rounds):
        nearest = distances(points, centroids).argmin(1)
        for code in range(codes):
            if (own := nearest == code).any():
                centroids[code] = points[own].mean(0)
    return centroids


@dataclass
class MultiIndex:
    """Two codebooks over the halves of unit vectors."""

    left: np.ndarray
    right: np.ndarray

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        cut = self.left.shape[1]
        return distances(unit[:, :cut], self.left), distances(unit[:, cut:], self.right)

    def visits(self, left: np.ndarray, right: np.ndarray, held: list[list[int]], wanted: float) -> list[int]:
        """The cells a query visits, as one bit mask of right codes for each left code.

        ``held[i][j]`` counts the entries of a cell.  The heap holds, of every
        left code already opened, the next pair in order of summed distance.
        """
        first, second = np.argsort(left), np.argsort(right)
        a, b = left[first].tolist(), right[second].tolist()
        i_code, j_code = first.tolist(), second.tolist()
        masks, seen, heap = [0] * len(a), 0, [(a[0] + b[0], 0, 0)]
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            masks[i_code[i]] |= 1 << j_code[j]
            seen += held[i_code[i]][j_code[j]]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return masks


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` has a direction: neither null nor zero, every component finite.

    Rows whose vectors are shorter or longer than most are left out too.
    """
    finite = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                           & F.exists("embedding", lambda x: x != 0))
    sizes = finite.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return finite.where(F.size("embedding") == (sizes["size"] if sizes else 0)).select(F.col("vec_id").cast("long"), "embedding")


def fit_index(vectors: DataFrame, codes: int = 64, max_rows: int = 20_000) -> MultiIndex | None:
    """Codebooks from about ``max_rows`` usable vectors, chosen by a hash of ``vec_id``; none for an empty table."""
    if not 1 <= codes <= 64:
        raise ValueError("codes must be between 1 and 64")
    points = matrix(sampled(vectors.select("vec_id", "embedding"), "vec_id", max_rows).select("embedding").toArrow().column(0))
    if not len(points):
        return None
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cut, codes = points.shape[1] // 2, min(codes, len(points))
    return MultiIndex(k_means(points[:, :cut], codes), k_means(points[:, cut:], codes))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, visit_share: float = 0.5, codes: int = 64,
                       max_rows: int = 20_000, block_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for every row of ``queries``, itself left out.

    Both tables have ``vec_id`` and ``embedding``; see :func:`usable` for the
    rows that take part.  Returns ``query_id, rank, vec_id, score``: the
    cosine in double precision, nearest first, ties to the smaller id, and
    fewer than ``k`` rows only if there are fewer others.  Every usable row is
    indexed.  ``visit_share`` is the share of entries that visited cells must
    hold: more costs more and misses less.

    Entries meet queries in tiles: the entries of one left code in blocks of
    about ``block_rows``, the queries in chunks of as many.  A vector that
    repeats keeps its ``k + 1`` smallest ids, as no list can hold more.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("embedding").orderBy("vec_id")
    entries = written(usable(vectors).withColumn("_n", F.row_number().over(same)).where(f"_n <= {k + 1}").drop("_n"), "vectors")
    index = fit_index(entries, codes, max_rows)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("struct<code:int,other:int>")
    def cell(embeddings: pa.Array) -> pa.Array:
        left, right = shared.value.halves(matrix(embeddings))
        return pa.StructArray.from_arrays([pa.array(x.argmin(1), pa.int32()) for x in (left, right)], ["code", "other"])

    entries = written(entries.withColumn("cell", cell("embedding")).select("vec_id", "embedding", "cell.*"), "index")
    held = np.zeros((len(index.left), len(index.right)), int)
    for row in entries.groupBy("code", "other").count().collect():
        held[row["code"], row["other"]] = row["count"]
    blocks = [int(n) // block_rows + 1 for n in held.sum(1)]
    counts, wanted = held.tolist(), visit_share * held.sum() + k + 1

    @F.arrow_udf("array<long>")
    def visits(embeddings: pa.Array) -> pa.Array:
        left, right = shared.value.halves(matrix(embeddings))
        masks = [shared.value.visits(a, b, counts, wanted) for a, b in zip(left, right)]
        return pa.array(np.array(masks, np.uint64).view(np.int64).tolist(), pa.list_(pa.int64()))

    dimensions = index.left.shape[1] + index.right.shape[1]
    asked = usable(queries).where(F.size("embedding") == dimensions).dropDuplicates(["vec_id"])
    chunks = asked.count() // block_rows + 1
    of_code = F.array(*[F.lit(n) for n in blocks])
    chunk = lambda c: F.pmod(F.xxhash64(c), F.lit(chunks)).cast("int")
    asked = (asked.select("vec_id", "embedding", chunk("vec_id").alias("chunk"), F.posexplode(visits("embedding")).alias("code", "mask"))
             .where("mask <> 0").withColumn("block", F.explode(F.sequence(F.lit(0), of_code[F.col("code")] - 1))))
    stored = (entries.withColumn("block", F.pmod(F.xxhash64("vec_id"), of_code[F.col("code")]).cast("int"))
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    tile = ["code", "block", "chunk"]

    def rank_tile(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(stored):
            q_ids, ids = asked["vec_id"].to_numpy(), stored["vec_id"].to_numpy()
            q, x, other = matrix(asked["embedding"]), matrix(stored["embedding"]), stored["other"].to_numpy()
            q_norm, x_norm = np.sqrt((q * q).sum(1)), np.sqrt((x * x).sum(1))
            masks = asked["mask"].to_numpy().view(np.uint64)
            for at in range(0, len(q), 500):
                part = slice(at, at + 500)
                scores = np.full((len(q_ids[part]), len(x)), -np.inf)
                for code in np.unique(other):
                    rows, own = np.flatnonzero(masks[part] >> np.uint64(code) & np.uint64(1)), np.flatnonzero(other == code)
                    scores[np.ix_(rows, own)] = (q[part][rows] @ x[own].T) / np.outer(q_norm[part][rows], x_norm[own])
                scores[q_ids[part][:, None] == ids] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(x) > k else np.full(len(scores), -np.inf)
                rows, own = np.nonzero((scores >= least[:, None] - 1e-12) & (scores > -np.inf))
                # summed pair by pair, so that equal vectors get equal scores whatever their place in the tile
                exact = (q[part][rows] * x[own]).sum(1) / (q_norm[part][rows] * x_norm[own])
                found.append(pa.table({"query_id": q_ids[part][rows], "vec_id": ids[own], "score": exact}))
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables(found) if found else empty

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.groupBy(*tile).cogroup(stored.groupBy(*tile)).applyInArrow(rank_tile, FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
