"""Token ids of whole texts, with the ids of every known word kept per worker."""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from array import array
from pathlib import Path

import regex

from retail_spark.llm.common import per_worker
from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class TextEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, without special tokens.

    Most running text repeats its words.  A tokenizer that normalises and
    splits at white space first (lower-casing, then pieces by a pattern, then
    byte-level BPE with marked word ends) gives a text exactly the ids of its
    words in turn, so words are encoded once and looked up afterwards.  New words of plain letters
    are cut into pieces, and all new pieces are encoded at once.  Rarer characters, which
    libraries class and lower-case differently, are left to the tokenizer, as
    are whole texts where its steps are others.  About ``room`` words are kept between calls.
    """

    NORMALIZERS = ["NFC", "Replace", "Lowercase"]
    #: Printable ASCII and composed Latin letters, without the one whose lower case is two characters.
    PLAIN = re.compile("[!-~\u00c0-\u012f\u0131-\u017f]+").fullmatch

    def __init__(self, definition: str, room: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.special = [t["content"].encode() for t in rules.get("added_tokens", [])]
        ending = rules["model"].get("end_of_word_suffix")
        self.by_word = bool(
            ending and [n["type"] for n in (rules.get("normalizer") or {}).get("normalizers", [])] == self.NORMALIZERS
            and [s.get("type") for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"])
        if self.by_word:
            self.split = regex.compile(steps[0]["pattern"]["Regex"] + "|\n").findall
            mapped = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.letters = {ord(c): "".join(part for part, _ in mapped(c)) for c in map(chr, range(0xC0, 0x180))}
            self.plain_pieces = Tokenizer(self.tokenizer.model)
            self.plain_pieces.pre_tokenizer = WhitespaceSplit()
            self.last = {i for token, i in self.tokenizer.get_vocab().items() if token.endswith(ending)}
            self.room, self.words, self.pieces = room, {}, {}

    def _whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Encode pieces in one call; an id that ends a word ends a piece."""
        mapped = " ".join([piece if piece.isascii() else piece.translate(self.letters) for piece in pieces])
        ids, first, known = self.plain_pieces.encode_batch_fast([mapped], add_special_tokens=False)[0].ids, 0, iter(pieces)
        data = packed(ids)
        for end, token in enumerate(ids, 1):
            if token in self.last:
                self.pieces[next(known)] = data[4 * first:4 * end]
                first = end

    def _learn_words(self, words: set[bytes]) -> None:
        if len(self.words) + len(words) > self.room:  # keep those in use
            self.words = {word: self.words[word] for word in words if word in self.words}
        if len(self.pieces) > self.room:
            self.pieces = {}
        new, plain = [], []
        for word in words.difference(self.words):
            text = word.decode()
            if self.PLAIN(text):
                new.append(word)
                plain.append(text)
            else:
                self.words[word] = self._whole(text)
        pieces = self.split("\n".join([*plain, ""]).lower())
        self._learn_pieces([piece for piece in set(pieces) if piece not in self.pieces and piece != "\n"])
        first = 0
        for word in new:
            end = pieces.index("\n", first)
            self.words[word] = self.pieces[pieces[first]] if end == first + 1 else b"".join(map(self.pieces.__getitem__, pieces[first:end]))
            first = end + 1

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The packed ids of UTF-8 texts; nothing for a null text."""
        if not self.by_word:
            return [self._whole(text.decode()) if text else b"" for text in texts]
        split = [None if any(map(text.__contains__, self.special)) else text.split() for text in (text or b"" for text in texts)]
        self._learn_words(set().union(*filter(None, split)))
        return [self._whole(text.decode()) if words is None else b"".join(map(self.words.__getitem__, words)) for text, words in zip(texts, split)]


def definition_of(tokenizer_file: str) -> str:
    """The tokenizer's JSON, read where the job is submitted so that executors need no copy of the file."""
    return Path(tokenizer_file).read_text(encoding="utf-8")


def largest_id(definition: str) -> int:
    rules = json.loads(definition)
    return max([*rules["model"]["vocab"].values(), *(token["id"] for token in rules.get("added_tokens", []))])


def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for this tokenizer, kept between tasks."""
    key = "encoder-" + hashlib.sha1(definition.encode()).hexdigest()
    return per_worker(key, lambda: TextEncoder(definition))
