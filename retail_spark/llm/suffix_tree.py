"""Scoring texts with a probabilistic suffix tree learned from the corpus.

The tree predicts a text symbol by symbol: the bytes of its words, a space
after each word, and a line feed for the end.  A state is a context of up to
seven bytes reaching back no further than the space before the word.  A
context is kept only if it is frequent and predicts differently from its own
suffix; its distribution is smoothed by that suffix's.

The tree learns from distinct words, each counted once, and so knows how words
are spelled.  Known words also keep their own counts, each lowered by a
discount; what the discounts free goes to all words by the tree's
probabilities.  Above the single words stand the contexts that cross into the
word before: what followed each word in all training texts.  Such a context is
kept, as in the tree, if it is frequent and predicts differently from the
context without that word, and is smoothed by the latter.  States of two words
that a text repeats are learned while reading it.

Texts are cut into blocks.  A block numbers its distinct words, counts its
distinct pairs of neighbours, and deals both to parts by the hash of the (first)
word.  A part adds up the counts of all blocks and answers each with what its
words and pairs are worth in the whole corpus.  Everything travels as arrays, and
no word or pair, however common, has more entries than there are blocks.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.common import written
from retail_spark.session import job_folder, pickle_by_value

pickle_by_value(sys.modules[__name__])

DEPTH = 7
END = b"\n"
#: Classes of following words whose shares of all tokens the divergence test knows.
CLASSES = 1 << 16
#: Bytes of text for each part that words are dealt to, and words that a worker handles at once.
PART_BYTES, CHUNK = 1 << 24, 50_000


class Symbols:
    """The symbols of a list of words with the bytes before each.

    ``history[d]`` holds the ``d`` bytes before a symbol as one integer,
    ``room`` how many of them there are back to the space before the word.
    """

    def __init__(self, words: list[bytes]):
        sizes = np.fromiter((len(w) + 2 - (w == END) for w in words), np.int64, len(words))
        text = np.frombuffer(b"".join(b" " + w + (b"" if w == END else b" ") for w in words), np.uint8).astype(np.uint64)
        starts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        room = np.arange(len(text)) - starts[word]
        at = np.flatnonzero(room)
        self.word, self.room, self.next = word[at], room[at], text[at]
        self.history, known = [np.zeros(len(at), np.uint64)], np.zeros(len(at), np.uint64)
        for d in range(1, DEPTH + 1):
            known = known | text[np.maximum(at - d, 0)] << np.uint64(8 * (d - 1))
            self.history.append(known)


def holds(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value whether the ordered array has it, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values, at


@dataclass
class SuffixTree:
    """For every depth the kept contexts, their back-off weights, and the log10 probabilities of what followed them."""

    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    pairs: list[np.ndarray]
    logs: list[np.ndarray]

    def score(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of each word and the space after it (or of the end)."""
        if not words:
            return np.zeros(0)
        symbols = Symbols(words)
        depth, place = np.zeros(len(symbols.next), np.int64), [np.zeros(0)] * (DEPTH + 1)
        open_ = np.arange(len(depth))
        for d in range(1, DEPTH + 1):  # a kept context's suffixes are kept, so the longest is found from the shortest up
            open_ = open_[symbols.room[open_] >= d]
            found, _ = holds(self.contexts[d], symbols.history[d][open_])
            open_ = open_[found]
            depth[open_] = d
        logs = np.zeros(len(depth))
        for d in range(DEPTH, 0, -1):
            own = np.flatnonzero(depth == d)
            found, at = holds(self.pairs[d], symbols.history[d][own] << np.uint64(8) | symbols.next[own])
            logs[own[found]] += self.logs[d][at[found]]
            rest = own[~found]
            _, at = holds(self.contexts[d], symbols.history[d][rest])
            logs[rest] += self.backoff[d][at]
            depth[rest], depth[own[found]] = d - 1, -1
        rest = depth == 0
        logs[rest] += self.logs[0][symbols.next[rest].astype(int)]
        return np.bincount(symbols.word, logs, len(words))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words and times of all batches, joined to chunks: contexts counted in a larger chunk leave fewer rows."""
    words: list[bytes] = []
    times: list[np.ndarray] = []
    for batch in batches:
        words += batch.column(0).to_pylist()
        times.append(batch.column(1).to_numpy())
        if len(words) >= CHUNK:
            yield words, np.concatenate(times)
            words, times = [], []
    if words:
        yield words, np.concatenate(times)


def count_contexts(vocabulary: DataFrame, depths: range, within: np.ndarray | None, least: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each depth the ``context << 8 | next`` codes and counts of contexts seen at least ``least`` times.

    Counts cover the whole ``vocabulary(word, times)``.  ``within`` are the
    frequent contexts one level above ``depths``: no context is more frequent
    than its suffix, so nothing else can qualify.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(within)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, of_words in chunks(batches):
            symbols = Symbols(words)
            times = of_words[symbols.word]
            usable = np.ones(len(times), bool)
            if shared.value is not None:
                usable, _ = holds(shared.value, symbols.history[depths[0] - 1])
            for d in depths:
                usable = usable & (symbols.room >= d)
                codes, group = np.unique(symbols.history[d][usable] << np.uint64(8) | symbols.next[usable], return_inverse=True)
                total = np.bincount(group, times[usable], len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), d), pa.int32()), pa.array(codes.view(np.int64)),
                                                  pa.array(total)], ["depth", "code", "times"])

    pairs = (vocabulary.select("word", "times").mapInArrow(counted, "depth int, code long, times long")
             .groupBy("depth", "code").agg(F.sum("times").alias("times")))
    pairs = written(pairs.withColumn("context", F.shiftrightunsigned("code", 8)), "pairs")
    frequent = pairs.groupBy("depth", "context").agg(F.sum("times").alias("_all")).where(F.col("_all") >= least)
    table = pairs.join(frequent.drop("_all"), ["depth", "context"], "left_semi").select("depth", "code", "times").toArrow()
    depth, code, times = (table.column(i).to_numpy() for i in range(3))
    found = {}
    for d in depths:
        own = depth == d
        order = np.argsort(code[own].view(np.uint64))
        found[d] = code[own].view(np.uint64)[order], times[own][order]
    return found


def grow_tree(vocabulary: DataFrame, least_share: float = 1e-5, least_times: int = 4, gain: float = 8.0,
              prior: float = 2.0) -> SuffixTree:
    """Learn the tree from ``vocabulary(word, times)``, in which the word ``END`` stands for the end of a text.

    A context needs at least ``least_share`` of all symbols, and
    ``least_times``, so there are at most ``1 / least_share`` of each depth: that bounds the
    tree, which is sent to all workers.  It is kept if its count times the
    divergence of its next-symbol distribution from its suffix's reaches
    ``gain``, or if a longer kept context ends with it.  ``prior`` is the
    weight of the suffix's distribution in smoothing.
    """
    symbols = vocabulary.agg(F.sum(F.col("times") * (F.length("word") + 1))).first()[0] or 0
    least = max(least_times, least_share * symbols)
    counts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    within = None
    for depths in (range(1, 4), range(4, 6), range(6, DEPTH + 1)):
        counts |= count_contexts(vocabulary, depths, within, least)
        within = np.unique(counts[depths[-1]][0] >> np.uint64(8))
    first, times = counts[1]
    seen = np.bincount((first & np.uint64(255)).astype(int), times, 256) + 0.5
    tree = SuffixTree([np.zeros(0, np.uint64)], [np.zeros(0)], [np.zeros(0, np.uint64)], [np.log10(seen / seen.sum())])
    gains = [np.zeros(0)]
    for d in range(1, DEPTH + 1):
        pairs, times = counts[d]
        contexts, group = np.unique(pairs >> np.uint64(8), return_inverse=True)
        total = np.bincount(group, times, len(contexts))
        shorter = (pairs >> np.uint64(8)) & np.uint64((1 << 8 * (d - 1)) - 1)
        after = pairs & np.uint64(255)
        if d == 1:
            above = 10 ** tree.logs[0][after.astype(int)]
        else:  # every pair of a frequent context is a pair of its frequent suffix
            above = 10 ** tree.logs[d - 1][holds(tree.pairs[d - 1], shorter << np.uint64(8) | after)[1]]
        chance = (times + prior * above) / (total[group] + prior)
        tree.contexts.append(contexts)
        tree.backoff.append(np.log10(prior / (total + prior)))
        tree.pairs.append(pairs)
        tree.logs.append(np.log10(chance))
        gains.append(np.bincount(group, times * np.log(times / total[group] / above), len(contexts)))
    needed = np.zeros(0, np.uint64)
    for d in range(DEPTH, 0, -1):
        keep = (gains[d] >= gain) | np.isin(tree.contexts[d], needed)
        pairs_kept = np.isin(tree.pairs[d] >> np.uint64(8), tree.contexts[d][keep])
        tree.contexts[d], tree.backoff[d] = tree.contexts[d][keep], tree.backoff[d][keep]
        tree.pairs[d], tree.logs[d] = tree.pairs[d][pairs_kept], tree.logs[d][pairs_kept]
        needed = np.unique(tree.contexts[d] & np.uint64((1 << 8 * (d - 1)) - 1))
    return tree


def recall(tokens: np.ndarray, logs: np.ndarray) -> float:
    """The log10 probability of a text whose tokens alone have ``logs``, with states learned from the text itself.

    Where the two words before a token came earlier in the text, what
    followed them last is expected again.  How far that is trusted is the share of
    such expectations that came true so far.
    """
    if len(tokens) < 4:
        return float(logs.sum())
    state = tokens[:-2].astype(np.int64) << 32 | tokens[1:-1]
    order = np.argsort(state, kind="stable")
    again = np.flatnonzero(state[order][1:] == state[order][:-1])
    if not len(again):
        return float(logs.sum())
    at, before = order[again + 1] + 2, order[again] + 2
    at, before = at[by := np.argsort(at)], before[by]
    true = tokens[at] == tokens[before]
    trust = (np.cumsum(true) - true + 0.1) / (np.arange(len(true)) + 1.0)
    expected = np.log10(trust * true + (1 - trust) * 10 ** np.maximum(logs[at], -300))
    return float(logs.sum() - logs[at].sum() + np.where(true, expected, np.log10(1 - trust) + logs[at]).sum())


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their first bytes, then all second ones and so on: the zeros of small numbers compress to nothing."""
    return np.ascontiguousarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes, kind: str = "<i4") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(kind)[:, 0]


def joined(data: list[bytes], kind: str = "<i4") -> np.ndarray:
    return np.concatenate([from_planes(d, kind) for d in data]) if data else np.zeros(0, kind)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, A-Z lower-cased, and the number of the text each is in.

    White space at a text's ends, and an empty text, leave empty words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    return lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())


def neighbours(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as one number; a text starts after the end of another."""
    return np.roll(tokens, 1).astype(np.int64) << 32 | tokens


@dataclass
class Block:
    """Texts as numbers into the ordered distinct words of all of them.

    ``tokens`` are those of all texts, each with its end; text ``i`` has ``sizes[i]`` of them.
    """

    words: list[bytes]
    hashes: np.ndarray
    part: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: list[pa.Array], text: np.ndarray, texts: int, parts: int) -> Block:
        """The block of ``texts`` texts with these words, which are in the texts numbered ``text``; words are ordered by part."""
        coded = pa.concat_arrays([*words, pa.array([""])]).dictionary_encode()
        codes = coded.indices.to_numpy()
        end, real = codes[-1], codes[:-1] != codes[-1]  # no word is empty, so the empty one stands for the end
        distinct = coded.dictionary.cast(pa.binary()).to_pylist()
        distinct[end] = END
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in distinct), np.uint64, len(distinct))
        part = ((hashes >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        number = np.empty(len(order), np.int32)
        number[order] = np.arange(len(order))
        sizes = np.bincount(text[real], minlength=texts)
        tokens = np.insert(number[codes[:-1][real]], np.cumsum(sizes), number[end])
        return cls([distinct[i] for i in order], hashes[order], part[order], tokens, sizes + 1)

    def counted(self, learn: np.ndarray) -> Iterator[dict]:
        """For each part its words and the pairs that start with them, with their counts in the texts to learn from.

        ``followers`` is the number of different words after each word,
        ``after`` their hashes of 32 bits in the order of their numbers.
        """
        training = np.repeat(learn, self.sizes)
        times = np.bincount(self.tokens[training], minlength=len(self.words))
        pairs = neighbours(self.tokens)
        pairs = np.sort((pairs >> 32) << 32 | (pairs & 0xFFFFFFFF) << 1 | training)
        first = np.flatnonzero(np.diff(pairs >> 1, prepend=-1))
        together, pairs = np.add.reduceat(pairs & 1, first), pairs[first]
        followers = np.bincount(pairs >> 32, minlength=len(self.words))
        after = self.hashes[(pairs & 0xFFFFFFFF) >> 1].astype("<u4")
        starts = np.flatnonzero(np.diff(self.part, prepend=-1))
        begins = np.concatenate([[0], np.cumsum(followers)])
        for a, b in zip(starts, [*starts[1:], len(self.words)]):
            own = slice(begins[a], begins[b])
            yield {"part": int(self.part[a]), "words": b" ".join(self.words[a:b]), "times": planes(times[a:b]),
                   "followers": planes(followers[a:b]), "after": after[own].tobytes(), "together": planes(together[own])}

    def classes(self, learn: np.ndarray) -> np.ndarray:
        """How many tokens to learn from are of each class of words."""
        kinds = (self.hashes % np.uint64(CLASSES)).astype(np.int64)
        return np.bincount(kinds[self.tokens[np.repeat(learn, self.sizes)]], minlength=CLASSES)


BLOCKS = ("kind string, block long, doc_id {id}, part int, words binary, tokens binary, times binary, followers binary, "
          "after binary, together binary")


def stored(df: DataFrame, job: str, kind: str) -> DataFrame:
    """``df`` computed once into the cluster's shared folder, tightly compressed, with a folder for each ``kind``."""
    folder = job_folder(df.sparkSession, job)
    df.write.partitionBy(kind).option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cut_blocks(docs: DataFrame, training: str, block_tokens: int) -> DataFrame:
    """Every text as numbers, and every block's counts by part and by class of words, as one written table."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    schema = docs.sparkSession.createDataFrame([], BLOCKS.format(id=docs.schema["doc_id"].dataType.simpleString())).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: str, n: int, **columns) -> pa.RecordBatch:
            columns |= {"kind": pa.array([kind] * n), "block": pa.array([block] * n, pa.int64())}
            types = {"kind": pa.string(), "doc_id": id_type, "part": pa.int32()}
            arrays = [columns[f] if isinstance(columns.get(f), pa.Array) else pa.array(columns.get(f, [None] * n), types.get(f, pa.binary()))
                      for f in names]
            return pa.RecordBatch.from_arrays(arrays, names)

        def finished() -> Iterator[pa.RecordBatch]:
            made, learn = Block.of(words, np.concatenate(text), texts, parts), np.concatenate(learned)
            ends, at = np.cumsum(made.sizes), 0
            for own in ids:
                here = range(at, at + len(own))
                yield rows("text", len(own), doc_id=own, tokens=[planes(made.tokens[ends[i] - made.sizes[i]:ends[i]]) for i in here])
                at += len(own)
            for counts in made.counted(learn):
                yield rows("part", 1, **{name: [value] for name, value in counts.items()})
            yield rows("classes", 1, times=[planes(made.classes(learn))])

        words, text, learned, ids, texts, tokens = [], [], [], [], 0, 0
        for batch in batches:
            id_type = batch.column(0).type
            for first in range(0, batch.num_rows, 500):
                if not ids:
                    block = uuid.uuid4().int >> 65
                part = batch.slice(first, 500)
                found, of = split_words(part.column(1))
                words.append(found)
                text.append(of + texts)
                learned.append(part.column(2).to_numpy(zero_copy_only=False).astype(bool))
                ids.append(part.column(0))
                texts, tokens = texts + part.num_rows, tokens + len(found)
                if tokens >= block_tokens:
                    yield from finished()
                    words, text, learned, ids, texts, tokens = [], [], [], [], 0, 0
        if ids:
            yield from finished()

    names = schema.names
    cuts = (docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(F.col(training), F.lit(False)).alias("learn"))
            .mapInArrow(cut, schema))
    return stored(cuts, "blocks", "kind")


def class_sizes(cuts: DataFrame) -> np.ndarray:
    """How many tokens of all training texts are of each class of words."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                total += from_planes(data)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], ["class", "times"])

    sizes = np.zeros(CLASSES, np.int64)
    for name, times in (cuts.where("kind = 'classes'").select("times").mapInArrow(added, "class long, times long")
                        .groupBy("class").agg(F.sum("times")).collect()):  # a row for each class at most
        sizes[name] = times
    return sizes


def learn_contexts(counts: list[dict], shares: np.ndarray, discount: float, least_times: int = 4,
                   gain: float = 8.0) -> tuple[list[bytes], list[dict]]:
    """What the words of one part predict, from the counts of every block: the known words, and an answer to each block.

    A context is kept if it was seen ``least_times`` and its count times the
    divergence of what follows it from all words reaches ``gain``.  The
    divergence is taken against ``shares`` of classes of words, so it is never
    overstated.  ``times`` are the words' counts in all training texts,
    ``together`` those of the pairs, 0 if their context is not kept, and
    ``weights`` what each context leaves for the chance of the word alone once
    every pair has given up ``discount``.
    """
    words = [c["words"].split(b" ") for c in counts]
    coded = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
    of, n = coded.indices.to_numpy(), len(coded.dictionary)
    total = np.bincount(of, joined([c["times"] for c in counts]), n)
    context = np.repeat(of.astype(np.int64), joined([c["followers"] for c in counts]))
    follower = np.concatenate([np.frombuffer(c["after"], "<u4") for c in counts]).astype(np.int64)
    _, first, pair = np.unique(context << 32 | follower, return_index=True, return_inverse=True)
    times = np.bincount(pair, joined([c["together"] for c in counts]), len(first))
    context, share = context[first], shares[follower[first] % CLASSES]
    freed = np.bincount(context, np.minimum(times, discount), n)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.bincount(context, np.where(times > 0, times * np.log(times / total[context] / share), 0), n)
        kept = (total >= least_times) & (gains >= gain)
        weight = np.where(kept, freed / total, 1).astype("<f4")[of]
    together = np.where(kept[context], times, 0)[pair]
    answers, at, begin = [], 0, 0
    for c, block_words in zip(counts, words):
        end, last = at + len(block_words), begin + len(c["after"]) // 4
        answers.append({"times": planes(total[of[at:end]]), "weights": planes(weight[at:end].view("<i4")),
                        "together": planes(together[begin:last])})
        at, begin = end, last
    return coded.dictionary.filter(pa.array(total > 0)).to_pylist(), answers


def in_context(tokens: np.ndarray, logs: np.ndarray, times: np.ndarray, weights: np.ndarray, together: np.ndarray,
               discount: float) -> np.ndarray:
    """The log10 probability of every token of a block after the one before it.

    ``logs`` are those of the words alone; ``times``, ``weights`` and
    ``together`` are what :func:`learn_contexts` answers for the block's words
    and for its distinct pairs, in their order.
    """
    pairs, pair = np.unique(neighbours(tokens), return_inverse=True)
    own = np.maximum(together - discount, 0) / np.maximum(times[pairs >> 32], 1)
    with np.errstate(divide="ignore"):
        found = np.logaddexp(np.log(own), np.log(weights[pairs >> 32]) + logs[pairs & 0xFFFFFFFF] * np.log(10)) / np.log(10)
    return found[pair]


def mixed(times: np.ndarray, spelled: np.ndarray, total: int, distinct: int, discount: float) -> np.ndarray:
    """Log10 of ``(times - discount) / total`` plus the freed share times the spelling probability."""
    if not total:
        return spelled
    with np.errstate(divide="ignore"):
        own = np.log(np.maximum(times - discount, 0) / total)
    return np.logaddexp(own, np.log(discount * distinct / total) + spelled * np.log(10)) / np.log(10)


def score_texts(docs: DataFrame, training: str, block_tokens: int = 4_000_000, discount: float = 0.75) -> DataFrame:
    """Score every whole text of ``docs``, learning from the rows whose boolean column ``training`` is true.

    Words are runs between ASCII white space with A-Z lower-cased; the end of
    a text is a token too.  Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` (log10 probability from smoothed token
    counts alone) and ``score`` (the model's).  A null text is an
    empty one: just its end.  Without training rows nothing is known and the
    tree gives every byte the same chance.

    ``discount`` is taken from the count of every word, and of every pair, for
    those not seen.
    """
    spark = docs.sparkSession
    cuts = cut_blocks(docs, training, block_tokens)
    sizes = class_sizes(cuts)
    total = int(sizes.sum())
    shares = sizes / max(total, 1)

    def learn(blocks: pa.Table) -> pa.Table:
        known, answers = learn_contexts(blocks.to_pylist(), shares, discount)
        n = len(known)
        return pa.table({"kind": ["word"] * n + ["answer"] * len(answers), "block": pa.array([None] * n + blocks["block"].to_pylist(), pa.int64()),
                         "part": pa.array([None] * n + blocks["part"].to_pylist(), pa.int32()),
                         "word": pa.array(known + [None] * len(answers), pa.binary()),
                         **{name: pa.array([None] * n + [a[name] for a in answers], pa.binary()) for name in ("times", "weights", "together")}})

    learned = stored(cuts.where("kind = 'part'").select("block", "part", "words", "times", "followers", "after", "together").groupBy("part")
                      .applyInArrow(learn, "kind string, block long, part int, word binary, times binary, weights binary, together binary"),
                     "contexts", "kind")
    known = learned.where("kind = 'word'").select("word", F.lit(1).cast("long").alias("times"))
    distinct = known.count()
    floor = np.log10(total + 0.5 * (distinct + 1))
    tree = spark.sparkContext.broadcast(vars(grow_tree(known)))  # as plain arrays, which workers can read without this module
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts = block.filter(block["part"].is_null())
        block, answers = block.filter(block["part"].is_valid()).sort_by("part"), answers.sort_by("part")
        words = b" ".join(block["words"].to_pylist()).split(b" ")
        times, weights, together = (joined(answers[name].to_pylist(), kind)
                                    for name, kind in (("times", "<i4"), ("weights", "<f4"), ("together", "<i4")))
        spelling = SuffixTree(**tree.value)
        spelled = np.concatenate([spelling.score(words[at:at + CHUNK]) for at in range(0, len(words), CHUNK)])
        tokens = [from_planes(t) for t in texts["tokens"].to_pylist()]
        ends = np.cumsum([len(t) for t in tokens])[:-1]
        alone = mixed(times, spelled, total, distinct, discount)
        after = np.split(in_context(np.concatenate(tokens), alone, times, weights, together, discount), ends)
        base = np.log10(times + 0.5) - floor
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": pa.array([len(t) for t in tokens], pa.int64()),
                         "n_known": pa.array([int((times[t] > 0).sum()) for t in tokens], pa.int64()),
                         "base_score": pa.array([float(base[t].sum()) for t in tokens], pa.float64()),
                         "score": pa.array([recall(t, logs) for t, logs in zip(tokens, after)], pa.float64())})

    return (cuts.where("kind in ('text', 'part')").select("block", "doc_id", "part", "words", "tokens").groupBy("block")
            .cogroup(learned.where("kind = 'answer'").drop("kind", "word").groupBy("block"))
            .applyInArrow(add_up, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))
