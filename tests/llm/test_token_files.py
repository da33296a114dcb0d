"""Token ids against the tokenizer itself, and compressed files as an exact round trip; all texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_spark.llm import token_files
from retail_spark.llm.tokens import TextEncoder, definition_of, packed

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_every_character_has_the_tokenizers_own_ids():
    encoder = TextEncoder(definition_of(TOKENIZER), room=1000)
    for first in range(0, 0x3001, 64):
        texts = [text for char in map(chr, range(first, first + 64)) for text in (char, f"ab{char}Cd.", f"{char}{char} x{char}")]
        texts += ["<|endoftext|> a", "", "it's 12.5 Él"]
        want = [packed(encoder.tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
        assert encoder.encode([text.encode() for text in texts]) == want
    assert encoder.encode([None]) == [b""]


def test_tokenizers_with_other_steps_encode_whole_texts():
    encoder = TextEncoder(definition_of(TOKENIZER.replace("word_bpe_49k", "byte_bpe_50k")))
    assert encoder.encode([b" Two  words\n"]) == [packed(encoder.tokenizer.encode(" Two  words\n", add_special_tokens=False).ids)]


@pytest.mark.parametrize("size", [1, 127, 128, 129, 70_000, 300_000])
def test_coder_round_trip(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.2, size), 49_407).astype("<u4")
    coder = token_files.Coder(*token_files.shared_frequencies(dict(zip(*map(np.ndarray.tolist, np.unique(ids, return_counts=True))))))
    words, checkpoints = coder.encode(ids)
    assert coder.decode(words, checkpoints, size).tolist() == ids.tolist()
    if len(checkpoints) > 1:  # any block can be read alone
        share = -(-size // (len(checkpoints) * token_files.LANES)) * token_files.LANES
        block = ids[share:2 * share]
        assert coder.decode(words, checkpoints[1:2], len(block)).tolist() == block.tolist()
        damaged = words[:100] + bytes([words[100] ^ 1]) + words[101:]
        with pytest.raises(ValueError):
            coder.decode(damaged, checkpoints, size)


def test_files_hold_every_document_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK", 5000)
    rng = random.Random(3)
    texts = {i: " ".join(rng.choice(["red", "Fish", "née", "x9."]) for _ in range(rng.randint(0, 200))) for i in rng.sample(range(10 ** 9), 120)}
    rows = [*texts.items(), (7, None), (8, ""), (9, "word " * 60_000), (None, "no id"), (None, "none either"), (None, "no id"), (9, "again")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, ids string, start int").repartition(5)
    folder = os.path.join(scratch, "tokens")
    token_files.write_tokens(docs, folder, TOKENIZER)
    encoder = TextEncoder(definition_of(TOKENIZER))
    want = [(i, encoder.encode([(text or "").encode()])[0] + packed([1])) for i, text in rows]
    want.sort(key=lambda r: (r[0] is not None, r[0], len(r[1]), zlib.crc32(np.frombuffer(r[1], "<u4").astype("<u2").tobytes())))
    starts = np.cumsum([0, *(len(ids) // 4 for _, ids in want)]).tolist()
    found = token_files.read_tokens(spark, folder).collect()
    assert sorted((r.start, r.doc_id, bytes(r.ids)) for r in found) == [(s, i, ids) for s, (i, ids) in zip(starts, want)]
    chunks = spark.read.parquet(os.path.join(folder, "chunks"))
    assert chunks.count() > 3 and chunks.where(F.size("doc_ids") == 0).isEmpty()


def test_files_of_an_empty_table(spark, scratch):
    folder = os.path.join(scratch, "none")
    token_files.write_tokens(spark.createDataFrame([], "doc_id string, text string"), folder, TOKENIZER)
    assert token_files.read_tokens(spark, folder).collect() == []
