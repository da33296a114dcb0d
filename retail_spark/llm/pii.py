"""Finding and masking personal data, plainly written or disguised.

Plain identifiers are found in the text as it is.  Further looks read the
text through chains of rewriting steps that undo common disguises; each
step remembers what it replaced, so whatever is found in the rewritten text
is reported at its place in the source.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"

DIGITS = re.compile(r"[0-9]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans, found from each @ outwards so that long words cost no more than short ones."""
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        if domain:
            width = 64
            while True:  # widen until the local part ends inside the stretch looked at
                before = text[max(done, at - width):at]
                local = LOCAL_BACKWARDS.match(before[::-1])
                if not local or local.end() < len(before) or at - width <= done:
                    break
                width *= 4
            if local:
                done = domain.end()
                yield at - local.end(), done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digit_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """IP address and card spans from the text's runs of digits."""
    runs = [m.span() for m in DIGITS.finditer(text)]
    i = 0
    while i + 3 < len(runs):
        parts = runs[i:i + 4]
        if all(b[0] == a[1] + 1 and text[a[1]] == "." for a, b in zip(parts, parts[1:])):
            values = [text[a:b].lstrip("0") or "0" for a, b in parts]
            if all(len(v) <= 3 and int(v) <= 255 for v in values):
                yield "ip", parts[0][0], parts[3][1]
            i += 4
        else:
            i += 1
    i = 0
    while i < len(runs):
        j = i
        while j + 1 < len(runs) and runs[j + 1][0] == runs[j][1] + 1 and text[runs[j][1]] in " -":
            j += 1
        if 12 <= sum(b - a for a, b in runs[i:j + 1]) <= 19:
            if luhn("".join(text[a:b] for a, b in runs[i:j + 1])):
                yield "card", runs[i][0], runs[j][1]
        i = j + 1


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every identifier written plainly, leftmost first within its kind."""
    found = [(a, b, "email") for a, b in emails(text)]
    found += [(a, b, kind) for kind, a, b in digit_spans(text)]
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


#: Letters and digits of other scripts that look like ASCII ones.
HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһӏԛԝ", "aeopcyxijsdhlqw")),
    **dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS")),
    **dict(zip("αοινρκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aoivpkABEZHIKMNOPTYX")),
    **{chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)},  # full-width forms
    **{chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)},  # Arabic, Persian, Devanagari
    "﹫": "@", "․": ".", "。": ".",
}
LOOKALIKE = re.compile("[" + re.escape("".join(HOMOGLYPHS)) + "​-‍⁠﻿]")
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
           "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
NUMBER = "(?:" + "|".join(SPELLED) + ")"
#: Digits in a row of which the first is spelled out.
SPELLED_RUN = re.compile(rf"(?i)(?<![a-z]){NUMBER}(?![a-z])(?:[ -]+(?:{NUMBER}|[0-9]+)(?![a-z]))*")
#: White space before a bracket is tried from its beginning only, however long it is.
BRACKETED_DOT = r"(?<!\s)\s*+[\[({<]\s*(?:dot|punkt|punto|point)\s*[\])}>]\s*"
BRACKETED_AT = r"(?<!\s)\s*+[\[({<]\s*(?:at|arroba)\s*[\])}>]\s*"
DOT = re.compile(rf"(?i){BRACKETED_DOT}|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9])")
#: A bare "at" counts only before a name that goes on with a disguised dot.
AT = re.compile(rf"(?i){BRACKETED_AT}|(?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]+(?:{BRACKETED_DOT}|\s+dot\s))")
BRACKET_WORD = re.compile(r"(?i)[\[({<]\s*(?:at|arroba|dot|punkt|punto|point)\s*[\])}>]")


class Rewrite:
    """One rewriting step: the text it makes and the way back to the text it read."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        out, at = [], 0
        self.made, self.source = [0], [(0, 0, 0)]  # output start of each edit; its source start, end, output length
        length = 0
        for start, end, new in edits:
            out += [text[at:start], new]
            length += start - at
            self.made.append(length)
            self.source.append((start, end, len(new)))
            length += len(new)
            at = end
        self.text = "".join([*out, text[at:]])

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The source span that a span of the output was made from."""
        return self._place(start, False), self._place(end - 1, True)

    def _place(self, at: int, last: bool) -> int:
        i = bisect_right(self.made, at) - 1
        first, end, size = self.source[i]
        inside = at - self.made[i]
        return (end if last else first) if inside < size else end + inside - size + last


def replaced(text: str, pattern: re.Pattern, new: Callable[[re.Match], str]) -> Rewrite | None:
    edits = [(*m.span(), new(m)) for m in pattern.finditer(text)]
    return Rewrite(text, edits) if edits else None


def spelled_edits(text: str) -> Rewrite | None:
    """Each spelled digit replaced by its figure; neighbours are joined, one space parts them from figures in the source."""
    edits = []
    for run in SPELLED_RUN.finditer(text):
        before = None
        for word in re.finditer(r"[A-Za-z]+|[0-9]+", run[0]):
            if before:
                joined = before[0].isalpha() and word[0].isalpha()
                edits.append((run.start() + before.end(), run.start() + word.start(), "" if joined else " "))
            if word[0].isalpha():
                edits.append((run.start() + word.start(), run.start() + word.end(), SPELLED[word[0].lower()]))
            before = word
    return Rewrite(text, edits) if edits else None


def symbol_edits(pattern: re.Pattern, symbol: str) -> Callable[[str], Rewrite | None]:
    """Disguises of @ or of dots, looked for only in texts that hold a word for a dot or one in brackets."""
    def step(text: str) -> Rewrite | None:
        if "dot" in text.lower() or BRACKET_WORD.search(text):
            return replaced(text, pattern, lambda m: symbol)
        return None
    return step


def lookalike_edits(text: str) -> Rewrite | None:
    return None if text.isascii() else replaced(text, LOOKALIKE, lambda m: HOMOGLYPHS.get(m[0], ""))


SYMBOLS = [symbol_edits(AT, "@"), symbol_edits(DOT, ".")]
#: The second leaves number words alone: one that only stands before an identifier would spoil it.
READINGS: list[list[Callable[[str], Rewrite | None]]] = [[lookalike_edits, spelled_edits, *SYMBOLS], [lookalike_edits, *SYMBOLS]]


def find_spans(text: str | None) -> list[dict]:
    """Every identifier in a whole text; disguised ones only where no plain one of the kind lies."""
    text = text or ""
    found = [(a, b, kind, True) for a, b, kind in plain_spans(text)]
    read = {text}
    for reading in READINGS:
        seen, steps = text, []
        for step in reading:
            if rewrite := step(seen):
                steps.append(rewrite)
                seen = rewrite.text
        if seen in read:
            continue
        read.add(seen)
        for start, end, kind in plain_spans(seen):
            for rewrite in reversed(steps):
                start, end = rewrite.back(start, end)
            if not any(k == kind and a < end and start < b for a, b, k, _ in found):
                found.append((start, end, kind, False))
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return [dict(zip(("start", "end", "kind", "plain"), s)) for s in found]


def masked(text: str | None) -> str | None:
    """The text with every identifier replaced by its kind in brackets; overlapping ones by the first kind."""
    if text is None:
        return None
    out, at = [], 0
    for span in find_spans(text):
        if span["start"] >= at:
            out += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans``: the emails, IP addresses, payment cards and phone numbers in each whole ``text``.

    A span has its kind, start and end in code points (end exclusive) and
    whether it was written plainly.  Plain spans are the leftmost matches of
    the kind's pattern that pass its check (parts up to 255, Luhn, number of
    digits); disguised ones are added where they overlap no span of their
    kind.  Null and empty texts have none.  Other columns are kept; a column
    named ``pii_spans`` is replaced.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        return pa.array([find_spans(t.as_py()) for t in texts], kind)

    return docs.withColumn("pii_spans", spans(F.col("text").cast("string")))


def mask_pii(docs: DataFrame) -> DataFrame:
    """The documents with identifiers in ``text`` replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    ``n_chars``, if there, becomes the new length.  Null texts stay null.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) for t in texts], pa.string())

    out = docs.withColumn("text", mask(F.col("text").cast("string")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
