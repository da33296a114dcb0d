"""Token ids of a corpus as compressed files that many readers decode at once.

A folder holds three Parquet datasets.  ``frequencies`` is the table that all
blocks share: how often each id counts out of 2^bits.  ``chunks`` has a row for
a stretch of whole documents, in ascending order of their ids: the documents'
ids and lengths, the compressed ids as 32-bit words, and a checkpoint for every
block of about 65,536 ids.  ``shards`` says how many ids stand before each
shard, the chunks that one task wrote.  A checkpoint says at which word its block begins,
the coder's states there, and the CRC-32 of the block's ids, so any block can be
decoded without the others and is checked when it is.

The coder is a range asymmetric numeral system with 64-bit states.  Each block
has 128 of them that take its ids in turn, and the blocks of a chunk are coded
side by side.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.llm.common import written
from retail_spark.llm.tokens import definition_of, encoder, largest_id, packed
from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

LANES, BLOCK, CHUNK = 128, 1 << 16, 1 << 20
#: States stay from this number up to 2^32 times it.
FLOOR = np.uint64(1 << 31)
WORD = np.uint64(32)
CHECKPOINTS = pa.list_(pa.struct([("word", pa.int64()), ("states", pa.binary()), ("checksum", pa.int64())]))


class Coder:
    """Codes ids by their shared frequencies, which add up to a power of two."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.bits = np.uint64(int(frequencies.sum()).bit_length() - 1)
        self.ids, self.frequencies = ids, frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.symbols = np.repeat(np.arange(len(ids), dtype=np.int32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[dict]]:
        """The words of one chunk and the checkpoints of its blocks."""
        blocks = -(-len(ids) // BLOCK)
        steps = -(-len(ids) // (blocks * LANES))
        symbols = np.full(blocks * steps * LANES, self.frequencies.argmax())
        symbols[:len(ids)] = np.searchsorted(self.ids, ids)
        symbols = symbols.reshape(blocks, steps, LANES)
        states = np.full((blocks, LANES), FLOOR)
        words, full = np.empty((steps, blocks, LANES), np.uint32), np.empty((steps, blocks, LANES), bool)
        for step in reversed(range(steps)):
            own = symbols[:, step]
            share = self.frequencies[own]
            full[step] = over = states >= share << (np.uint64(63) - self.bits)
            words[step] = states  # the lower half
            states = np.where(over, states >> WORD, states)
            times = states // share
            states = (times << self.bits) + states - times * share + self.starts[own]
        parts = [words[:, block][full[:, block]] for block in range(blocks)]
        first = np.cumsum([0, *map(len, parts)])
        return np.concatenate(parts).astype("<u4").tobytes(), [
            {"word": int(first[block]), "states": states[block].astype("<u8").tobytes(),
             "checksum": zlib.crc32(ids[block * steps * LANES:(block + 1) * steps * LANES].astype("<u4").tobytes())}
            for block in range(blocks)]

    def decode(self, words: bytes, checkpoints: list[dict], count: int) -> np.ndarray:
        """The ``count`` ids of one chunk; a block that differs from its checksum is an error."""
        blocks = len(checkpoints)
        steps = -(-count // (blocks * LANES))
        words = np.append(np.frombuffer(words, "<u4"), np.zeros(1, np.uint32)).astype(np.uint64)
        states = np.stack([np.frombuffer(c["states"], "<u8") for c in checkpoints]).astype(np.uint64)
        at = np.array([[c["word"]] for c in checkpoints])
        symbols = np.empty((blocks, steps, LANES), np.int32)
        for step in range(steps):
            slots = states & ((np.uint64(1) << self.bits) - np.uint64(1))
            symbols[:, step] = own = self.symbols[slots]
            states = self.frequencies[own] * (states >> self.bits) + slots - self.starts[own]
            low = states < FLOOR
            taken = np.cumsum(low, axis=1)
            more = words[np.minimum(at + taken - low, len(words) - 1)]
            states = np.where(low, states << WORD | more, states)
            at = at + taken[:, -1:]
        ids = self.ids[symbols.reshape(-1)[:count]].astype("<u4")
        for block, checkpoint in enumerate(checkpoints):
            if zlib.crc32(ids[block * steps * LANES:(block + 1) * steps * LANES].tobytes()) != checkpoint["checksum"]:
                raise ValueError(f"block {block} of a chunk of {count} ids is damaged")
        return ids


def shared_frequencies(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and their shares of a power of two with room for rare ids; every id has 1 at least."""
    ids = np.array(sorted(counts), np.int64)
    if not counts:
        return ids, ids
    total = 1 << max(20, (16 * len(ids)).bit_length())
    exact = np.array([counts[i] for i in ids.tolist()], float)
    shares = 1 + np.floor(exact / exact.sum() * (total - len(ids))).astype(np.int64)
    shares[shares.argmax()] += total - shares.sum()
    return ids, shares


def id_width(tokenizer_file: str, end_id: int) -> str:
    """The little-endian integers that ids are held in until they are compressed."""
    return "<u2" if max(end_id, largest_id(definition_of(tokenizer_file))) < 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id, ids, size, digest, place`` of every row; ``place`` tells equal rows apart.

    Ids take the fewest bytes that hold any id of the tokenizer.
    """
    definition, end = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer_file)), packed([end_id])
    width = id_width(tokenizer_file, end_id)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts, place, size = encoder(definition.value).encode, 0, np.dtype(width).itemsize
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                ids = [np.frombuffer(ids + end, "<u4").astype(width).tobytes() for ids in of_texts(rows.column(1).cast(pa.binary()).to_pylist())]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // size for x in ids], pa.int64()),
                    pa.array(map(zlib.crc32, ids), pa.int64()), pa.array(range(place, place + len(ids)), pa.int64())],
                    ["doc_id", "ids", "size", "digest", "place"])
                place += len(ids)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        encode, f"doc_id {id_type}, ids binary, size long, digest long, place long")


def count_ids(batches: Iterator[pa.RecordBatch], width: str) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in one partition."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width))
        counts = np.pad(counts, (0, max(0, len(own) - len(counts))))
        counts[:len(own)] += own
    found = counts.nonzero()[0]
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "times"])


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write the ids of every whole ``text``, each followed by ``end_id``, to a new ``folder``.

    Documents are written in ascending order of ``doc_id``, null ids first;
    documents that share an id follow in order of their length and checksum.
    A null text is empty.  Repeated rows are written each, other columns are
    not.  ``folder`` may be on any file system that Spark can write to.

    Texts are tokenized once.  Only the frequencies, one row for each entry of
    the vocabulary, reach the driver.
    """
    spark = docs.sparkSession
    tokens = written(tokenized(docs, tokenizer_file, end_id), "tokens")
    width = id_width(tokenizer_file, end_id)
    counts = tokens.select("ids").mapInArrow(partial(count_ids, width=width), "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))
    ids, shares = shared_frequencies({r["id"]: r["times"] for r in counts.collect()})
    (spark.createDataFrame(list(zip(ids.tolist(), shares.tolist())), "id long, frequency long").coalesce(1)
     .write.parquet(os.path.join(folder, "frequencies")))
    table = spark.sparkContext.broadcast((ids, shares))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard, start = Coder(*table.value), TaskContext.get().partitionId(), 0
        held: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), width)
            words, checkpoints = coder.encode(ids)
            ends = pa.array([0, len(rows)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, rows[c].combine_chunks()) for c in ("doc_id", "size")]
            one = [pa.array([x], pa.int64()) for x in (shard, start, len(ids))]
            return pa.RecordBatch.from_arrays([*one, *lists, pa.array([words], pa.binary()), pa.array([checkpoints], CHECKPOINTS)],
                                              ["shard", "start", "n_ids", "doc_ids", "sizes", "words", "checkpoints"])

        for batch in batches:
            first, room = 0, CHUNK - sum(sum(b.column(2).to_pylist()) for b in held)
            for row, size in enumerate(batch.column(2).to_pylist(), 1):
                room -= size
                if room <= 0:
                    held.append(batch.slice(first, row - first))
                    yield (chunk := close())
                    start, first, room = start + chunk["n_ids"][0].as_py(), row, CHUNK
            if first < batch.num_rows:
                held.append(batch.slice(first))
        if held:
            yield close()

    order = ["doc_id", "size", "digest", "place"]
    (tokens.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids", "size")
     .mapInArrow(chunks, f"shard long, start long, n_ids long, doc_ids array<{id_type}>, sizes array<long>, "
                         "words binary, checkpoints array<struct<word:long,states:binary,checksum:long>>")
     .write.option("compression", "none").parquet(os.path.join(folder, "chunks")))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row a shard
    (spark.read.parquet(os.path.join(folder, "chunks")).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
     .select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
     .write.parquet(os.path.join(folder, "shards")))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document that :func:`write_tokens` wrote to ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  A damaged block is an error.
    """
    rows = spark.read.parquet(os.path.join(folder, "frequencies")).orderBy("id").collect()
    table = spark.sparkContext.broadcast((np.array([r["id"] for r in rows], np.int64), np.array([r["frequency"] for r in rows], np.int64)))
    stored = spark.read.parquet(os.path.join(folder, "chunks"))
    id_type = stored.schema["doc_ids"].dataType.elementType.simpleString()
    shards = spark.read.parquet(os.path.join(folder, "shards"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*table.value)
        for batch in batches:
            for row in range(batch.num_rows):
                start, count, doc_ids, sizes, words, checkpoints = (column[row] for column in batch.columns)
                ids = coder.decode(words.as_py(), checkpoints.as_py(), count.as_py())
                ends = np.cumsum(np.append(0, sizes.values))
                for first in range(0, len(ends) - 1, 500):
                    own = ends[first:first + 501]
                    data = pa.py_buffer(ids[own[0]:own[-1]].tobytes())
                    offsets = pa.py_buffer((4 * (own - own[0])).astype(np.int32).tobytes())
                    yield pa.RecordBatch.from_arrays([
                        doc_ids.values.slice(first, len(own) - 1), pa.array(own[:-1] + start.as_py()),
                        pa.Array.from_buffers(pa.binary(), len(own) - 1, [None, offsets, data])], ["doc_id", "start", "ids"])

    return (stored.join(shards, "shard").select(F.col("before") + F.col("start"), "n_ids", "doc_ids", "sizes", "words", "checkpoints")
            .mapInArrow(decode, f"doc_id {id_type}, start long, ids binary"))
