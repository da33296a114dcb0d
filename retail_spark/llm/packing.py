"""Packing tokenized documents into training sequences of a fixed length.

Best-fit packing is planned on the histogram of piece lengths: at most as
many counts as a sequence has tokens, however many documents there are.
The plan gives every length ranges of slots, and each piece finds its slot
by joining on its rank among the pieces of its length.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.llm.common import written
from retail_spark.llm.tokens import definition_of, encoder, packed
from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``capacity`` tokens.

    A document is the ids of its whole text followed by ``end_id``; a null or
    empty text is just ``end_id``.  Only longer documents are cut.  Returns
    ``doc_id, piece, start, length, ids``: ``start`` counts the document's
    ids before the piece, ``ids`` are little-endian unsigned 32-bit integers.
    Repeated rows give repeated pieces; other columns are not returned.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer_file))
    end, step = packed([end_id]), 4 * capacity
    ids_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(broadcast.value).encode
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                index, start, ids = [], [], []
                for i, tokens in enumerate(encode(rows.column(1).cast(pa.binary()).to_pylist())):
                    tokens += end
                    for at in range(0, len(tokens), step):
                        index.append(i)
                        start.append(at // 4)
                        ids.append(tokens[at:at + step])
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(index, pa.int64())), pa.array([s // capacity for s in start], pa.int32()),
                    pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(cut, f"doc_id {ids_type}, piece int, start long, length long, ids binary"))


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over counts instead of pieces.

    Sequences are held as runs of consecutive numbers with equal free room.
    Each length, longest first, goes to the run with the least room that
    fits it; a sequence that takes one piece is then the best fit for the
    next, so it takes as many as fit.  Returns slot ranges ``(length,
    first_rank, slots, first_sequence, per_sequence, offset)``: ranks from
    ``first_rank`` fill sequences in turn, ``per_sequence`` in each.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> runs (first sequence, sequences)
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, room = counts[length], 0, length
        while left:
            while room < capacity and not free.get(room):
                room += 1
            each = room // length
            if room < capacity:
                first, many = free[room].pop()
            else:
                first, many = sequences, -(-left // each)
                sequences += many
            full, rest = min(many, left // each), 0
            if full:
                plan.append((length, rank, full * each, first, each, capacity - room))
                free[room - each * length].append((first, full))
                rank, left = rank + full * each, left - full * each
            if full < many and 0 < left < each:
                rest = 1
                plan.append((length, rank, left, first + full, left, capacity - room))
                free[room - left * length].append((first + full, 1))
                left = 0
            if full + rest < many:
                free[room].append((first + full + rest, many - full - rest))
    return plan


def best_fit_pack(pieces: DataFrame, capacity: int = 4096, block_rows: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces(doc_id, piece, length, ...)``.

    Sequences hold at most ``capacity`` tokens, without gaps from offset 0.
    Only the histogram of lengths, at most ``capacity`` counts, and the plan
    made from it reach the driver.  Ranks within a length are taken inside
    blocks of about ``block_rows`` rows and shifted by the blocks before, so
    a length shared by many pieces is spread over tasks.  Other columns are
    kept; a length outside 1 to ``capacity`` is an error.
    """
    spark = pieces.sparkSession
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    plan = spark.createDataFrame(plan_slots(counts, capacity), "length long, first_rank long, slots long, "
                                 "first_sequence long, per_sequence long, start_offset long")
    blocks = max(1, sum(counts.values()) // block_rows)
    placed = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = (placed.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(Window.partitionBy("length").orderBy("_block")) - F.col("_rows"))
              .drop("_rows"))
    inside = F.row_number().over(Window.partitionBy("length", "_block").orderBy("doc_id", "piece")) - 1
    ranked = placed.withColumn("_inside", inside).join(before, ["length", "_block"])
    rank = F.col("_inside") + F.col("_before")
    at = F.col("_rank") - F.col("first_rank")
    return (ranked.withColumn("_rank", rank).join(F.broadcast(plan), "length")
            .where((at >= 0) & (at < F.col("slots")))
            .select(*pieces.columns,
                    (F.col("first_sequence") + F.floor(at / F.col("per_sequence"))).cast("long").alias("sequence_id"),
                    (F.col("start_offset") + at % F.col("per_sequence") * F.col("length")).cast("long").alias("offset")))
