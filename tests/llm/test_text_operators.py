"""Text operators against brute-force versions on small rows; all texts are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from retail_spark.llm import decontamination, nearest, packing, pii, quality, repeats, simhash, suffix_tree, toxicity, urls
from retail_spark.llm.components import connected_components

WORDS = "ab abc bcd cde the of and red blue green fish tree".split()
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, a null id, repeated rows, a very long text, and columns named like the operators' own."""
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(1, 120)), i, "x") for i in range(40)]
    rows += [(40, None, 1, "x"), (41, "", 1, None), (None, "no id here", 1, "x"), (3, rows[3][1], 3, "x"),
             (42, prose(rng, 30_000), 1, "x"), (43, "  \t\n", 1, "x"), (44, "Ünïcode ＠ textś", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score long, spans string")


def key(row):
    return tuple((v is None, v) for v in row)


def test_components_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 90), rng.randint(0, 90)) for _ in range(60)] + [(i, i + 1) for i in range(100, 160)] + [(5, 5), (None, 3)]
    got = collections.defaultdict(set)
    for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        got[row["root"]].add(row["node"])
    groups = {}
    for a, b in links:
        if a is not None and a != b:
            joined = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(joined, joined))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, {id(g): g for g in groups.values()}.values()))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    docs = odd_docs.where("doc_id is not null")
    rows = [(r.doc_id, plain_simhash(r.text)) for r in docs.collect()]
    group = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if (a ^ b).bit_count() <= 3:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in found} == {(i, f, group[i]) for i, f in rows}
    assert len(found) == len(rows)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_different_texts_without_an_id_or_with_the_same_one_are_all_kept(spark):
    rng = random.Random(12)
    texts = [" ".join(str(rng.random()) for _ in range(40)) for _ in range(7)]
    rows = [(None, texts[0], 1), (None, texts[1], 1), (None, texts[1], 1), (None, texts[2], 1), (5, texts[2], 2),
            (7, texts[3], 1), (7, texts[4], 1), (7, texts[4], 1), (8, texts[5], 1), (6, texts[5], 1), (9, texts[6], 1)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, fingerprint long"))
    want = [(None, texts[0], 1), (None, texts[1], 1), (5, texts[2], 2), (7, texts[3], 1), (7, texts[4], 1), (6, texts[5], 1), (9, texts[6], 1)]
    assert sorted(map(key, kept.collect())) == sorted(map(key, want))


def test_near_fingerprints_equal_all_pairs(spark):
    rng = random.Random(8)
    values = {rng.getrandbits(64) for _ in range(30)}
    for v in list(values):
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                v ^= 1 << bit
            values.add(v)
    signed = [(v - (v >> 63 << 64),) for v in values]
    got = {(r.a, r.b) for r in simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 3).collect()}
    assert got == {(a, b) for a, in signed for b, in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 3}


def test_slot_plan_equals_best_fit_decreasing():
    rng = random.Random(4)
    for _ in range(200):
        capacity = rng.choice([7, 20, 64])
        counts = {n: rng.randint(1, 30) for n in rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 20)))}
        filled = collections.defaultdict(list)
        for length, _, slots, first, each, offset in packing.plan_slots(counts, capacity):
            for i in range(slots):
                filled[first + i // each].append((offset + i % each * length, length))
        for pieces in filled.values():
            ends = [0, *(a + n for a, n in sorted(pieces))]
            assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
        assert collections.Counter(n for p in filled.values() for _, n in p) == counts
        rooms = []
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            best = min((r for r in range(len(rooms)) if rooms[r] >= length), key=rooms.__getitem__, default=None)
            if best is None:
                rooms.append(capacity - length)
            else:
                rooms[best] -= length
        assert len(filled) == len(rooms)


def test_packing_gives_every_token_back(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    docs = odd_docs.dropDuplicates(["doc_id", "text"])
    rows = packing.best_fit_pack(packing.token_pieces(docs, TOKENIZER, capacity=100), capacity=100, block_rows=20).collect()
    by_doc, by_sequence = collections.defaultdict(bytes), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        assert r.start * 4 == len(by_doc[r.doc_id]) and r.length * 4 == len(r.ids)
        by_doc[r.doc_id] += bytes(r.ids)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        assert np.frombuffer(by_doc[r.doc_id], "<u4").tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
    for pieces in by_sequence.values():
        assert sorted(a for a, _ in pieces) == [0, *np.cumsum([n for _, n in sorted(pieces)])[:-1]]


EMAIL, IP = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD, PHONE = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_identifiers(text):
    digits = lambda m: re.sub(r"\D", "", m[0])
    checksum = lambda d: sum(sum(divmod(int(c) * 2, 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0
    found = [(*m.span(), "email") for m in EMAIL.finditer(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and checksum(digits(m))]
    return sorted(found + [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15])


def test_plain_identifiers_equal_their_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(["0123456789", "a.b@-", "@.", "1 2-3", "+(5) ", "x.y", "4"])) for _ in range(rng.randint(0, 70)))
        assert sorted(pii.plain_spans(text)) == plain_identifiers(text)


@pytest.mark.parametrize("text, hidden, kind", [
    ("write to jo.smith [at] mail (dot) example [dot] org now", "jo.smith [at] mail (dot) example [dot] org", "email"),
    ("mail jоhn@exаmple.com ok", "jоhn@exаmple.com", "email"),
    ("card four one one one 1111 1111 one one one one ok", "four one one one 1111 1111 one one one one", "card"),
    ("ring ＋１ ２１２ ５５５ ０１９９", "＋１ ２１２ ５５５ ０１９９", "phone"),
    ("ring +1 (two one two) 555 0199 now", "+1 (two one two) 555 0199", "phone"),
    ("host one two seven dot zero dot zero dot one 8080", "one two seven dot zero dot zero dot one", "ip"),
    ("host two 90 dot 0 dot 0 dot 1 ok", "90 dot 0 dot 0 dot 1", "ip"),
    ("card two ４１１１１１１１１１１１ １１１１ ok", "４１１１１１１１１１１１ １１１１", "card"),
])
def test_disguised_identifiers_are_found_in_the_source(text, hidden, kind):
    assert [(text[s["start"]:s["end"]], s["kind"], s["plain"]) for s in pii.find_spans(text)] == [(hidden, kind, False)]
    assert pii.masked(text) == text.replace(hidden, f"[{kind.upper()}]")


def test_prose_holds_no_personal_data(spark, odd_docs):
    assert pii.find_spans("meet at noon, at the red dot. One or two of us") == []
    assert pii.find_pii(odd_docs).where(F.size("pii_spans") > 0).count() == 0
    assert sorted(map(key, pii.mask_pii(odd_docs).collect())) == sorted(map(key, odd_docs.collect()))


def edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_items_are_found_within_their_edit_budget():
    rng = random.Random(6)
    for _ in range(2_000):
        item = decontamination.folded("".join(rng.choice("abc ") for _ in range(rng.randint(1, 30))))
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 50)))
        if item:
            found = decontamination.ItemFinder([(1, item)], 0.2).find(text)
            assert bool(found) == (edit_distance(item, decontamination.folded(text)) <= int(0.2 * len(item)))


def test_documents_with_items_are_dropped(spark, odd_docs):
    item = "Which of the seven rivers in this made up question runs north to the sea?"
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    leak = spark.createDataFrame([(90, f"before {item.upper()} after".replace("RIVERS", "RIVER"), 1, "x")], odd_docs.schema)
    kept = decontamination.drop_leaks(odd_docs.unionByName(leak), items)
    assert sorted(map(key, kept.collect())) == sorted(map(key, odd_docs.collect()))
    assert decontamination.drop_leaks(odd_docs, items.where("false")).count() == odd_docs.count()


def test_repeats_equal_counting_every_string(spark):
    rng, length = random.Random(3), 128
    shared = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(100, 900))) for _ in range(12)]
    parts = [lambda: (p := rng.choice(shared))[rng.randint(0, 60):len(p) - rng.randint(0, 60)],
             lambda: "".join(rng.choice("xyz ") for _ in range(rng.randint(0, 300))), lambda: "abc " * rng.randint(1, 90)]
    rows = [(i, "".join(rng.choice(parts)() for _ in range(rng.randint(0, 6)))) for i in range(150)]
    rows += [(150, None), (3, rows[3][1]), (None, "")]
    texts = [(i, (t or "").encode()) for i, t in rows]
    times = collections.Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = []
    for i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if times[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        want.append((i, len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()))
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length).collect()
    assert sorted(map(key, want)) == sorted(key((r.doc_id, len(r.removed), hashlib.sha256(r.kept).hexdigest())) for r in found)


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:110] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [math.nan] + [1.0] * 15), (2150, [None] + [1.0] * 15), (2200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), codes=16).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and q not in {r.vec_id for r in own}
        assert np.allclose([r.score for r in own], unit[[r.vec_id for r in own]] @ unit[q])
        scores = unit @ unit[q]
        scores[q] = -2
        hits += len(set(np.argsort(-scores)[:5]) & {r.vec_id for r in own}) if q != 100 else 5
    assert len(found) == 150 and hits / 150 >= 0.9
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 100), key=lambda r: r["rank"])] == [101, 102, 103, 104, 105]
    assert nearest.nearest_neighbours(table.where("false"), table).count() == 0


def test_token_counts_and_a_proper_model(spark, odd_docs):
    docs = odd_docs.withColumn("learn", F.coalesce(F.col("doc_id") % 5 != 1, F.lit(False)))
    texts = [(r.doc_id, r.learn, (r.text or "").encode().lower().split() + [b"\n"]) for r in docs.collect()]
    counts = collections.Counter(w for _, learn, words in texts if learn for w in words)
    total, floor = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    want = sorted(((i is None, i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10(counts[x] + 0.5) - floor for x in w), 6))
                  for i, _, w in texts)
    found = suffix_tree.score_texts(docs, "learn", block_tokens=2_000).collect()
    assert sorted(((r.doc_id is None, r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)


def test_word_order_is_learned_from_other_texts(spark):
    rows = [(i, f"{a} {b}", True) for i, (a, b) in enumerate([("red", "fish"), ("blue", "tree")] * 30)]
    rows += [(100, "red fish", False), (101, "red tree", False), (102, "fish red", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    results = [{r.doc_id: r.score for r in suffix_tree.score_texts(docs, "learn", block_tokens=size).collect()} for size in (50, 4_000_000)]
    assert results[0] == pytest.approx(results[1], rel=1e-5)
    assert results[0][100] > results[0][101] + 1 and results[0][100] > results[0][102] + 1


def test_chances_after_a_word_sum_to_one():
    rng = random.Random(3)
    names = [f"w{i}" for i in range(1, 9)]
    texts = [" ".join(rng.choices(names, k=40)) for _ in range(20)]
    every = [" ".join(x for a in names for b in names for x in (a, b)), "", *names]  # each word after each other, first and last
    blocks = []
    for part in (texts, every):
        words, text = suffix_tree.split_words(pa.array(part))
        blocks.append(suffix_tree.Block.of([words], text, len(part), 1))
    counts = [next(block.counted(np.full(len(block.sizes), learn))) for block, learn in zip(blocks, (True, False))]
    for discount in (0.75, 1.0):
        known, answers = suffix_tree.learn_contexts(counts, np.full(suffix_tree.CLASSES, 1 / 9), discount, gain=0.0)
        assert sorted(known) == sorted([b"\n", *(n.encode() for n in names)])
        times, weights, together = (suffix_tree.from_planes(answers[1][name], kind)
                                    for name, kind in (("times", "<i4"), ("weights", "<f4"), ("together", "<i4")))
        tokens = blocks[1].tokens
        logs = suffix_tree.in_context(tokens, np.full(9, -math.log10(9)), times, weights, together, discount)
        chances = {(a, b): 10 ** x for a, b, x in zip(np.roll(tokens, 1), tokens, logs)}
        assert len(chances) == 81
        assert np.allclose([sum(chances[a, b] for b in range(9)) for a in range(9)], 1) and np.std(list(chances.values())) > 0.01


def test_tree_probabilities_sum_to_one(spark):
    vocabulary = spark.createDataFrame([(w.encode(), 5) for w in WORDS] + [(b"\n", 3)], "word binary, times long")
    tree = suffix_tree.grow_tree(vocabulary, gain=0.5)
    # a word of one byte more, for every byte, against the word's beginning: chances after any context sum to one
    for context in (b" th", b" re", b" q"):
        chances = 0.0
        for symbol in range(256):
            code, logs = int.from_bytes(context, "big"), 0.0
            for depth in range(len(context), 0, -1):
                code &= (1 << 8 * depth) - 1
                kept, at = suffix_tree.holds(tree.contexts[depth], np.array([code], np.uint64))
                if kept[0]:
                    seen, pair = suffix_tree.holds(tree.pairs[depth], np.array([code << 8 | symbol], np.uint64))
                    if seen[0]:
                        logs += tree.logs[depth][pair[0]]
                        break
                    logs += tree.backoff[depth][at[0]]
            else:
                logs += tree.logs[0][symbol]
            chances += 10 ** logs
        assert abs(chances - 1) < 1e-9
    assert tree.score([b"the"])[0] > tree.score([b"teh"])[0]


def test_toxic_words_are_learned_and_excused(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 40) + (" you grolf" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), exceptions=["grolf tree"])
    new = [(1, "the red gr0lf of the tree"), (2, "the red fish and the tree"), (3, "a grolf tree and fish"), (4, None), (5, "GRОLF and fish")]
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 and scores[5] > 0.5 and max(scores[2], scores[3], scores[4]) < 0.3


def test_quality_on_held_out_texts(spark):
    rng = random.Random(10)
    junk = lambda: rng.choice([lambda: prose(rng, 60).upper().replace(" ", "!! "), lambda: "buy now " * 40, lambda: prose(rng, 50).replace(" ", "%% | ")])()
    make = lambda n, share: [(i, junk() if rng.random() < share else prose(rng, rng.randint(30, 90)) + ".") for i in range(n)]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.fit_quality(table(make(400, 0)), table(make(600, 0.3)))
    good, bad = (quality.score_quality(table(make(100, share)), model).select("quality_score").collect() for share in (0, 1))
    assert 0.5 < model.prior < 0.9
    assert np.mean([r[0] >= 0.3 for r in good]) > 0.95 and np.mean([r[0] >= 0.3 for r in bad]) < 0.1


def test_url_rules_and_templates(spark):
    rules = [urls.UrlRule("com", "/", "allow"), urls.UrlRule("shop.com", "/en/", "block"), urls.UrlRule("net", "/es/", "block")]
    rows = [(1, "http://A.SHOP.com/en/1?x"), (2, "https://myshop.com/en/1"), (3, "http://a.net/es/9#/"), (4, None), (5, "no address"), (5, "no address")]
    rows += [(100 + i, f"http://a.net/es/{i}") for i in range(50)] + [(200 + i, f"http://b.org/es/{i}") for i in range(50)]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string").withColumn("verdict", F.lit(1)), rules).collect()
    judged = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(rows)
    assert judged[1] == ("a.shop.com", "/en/1", "shop.com/en/", "block") and judged[2] == ("myshop.com", "/en/1", "com/", "allow")
    assert judged[3] == ("a.net", "/es/9", "net/es/", "block") and judged[4][:3] == ("", "", None) == judged[5][:3]
    assert judged[201] == ("b.org", "/es/1", None, "block")


def test_empty_tables(spark, odd_docs):
    none, items = odd_docs.where("false"), spark.createDataFrame([(1, "made up item")], "item_id long, text string")
    model = toxicity.fit_toxicity(none.withColumn("toxic", F.lit(1)))
    results = [simhash.near_duplicates(none), repeats.remove_repeats(none), pii.mask_pii(none), decontamination.drop_leaks(none, items),
               packing.best_fit_pack(packing.token_pieces(none, TOKENIZER)), toxicity.score_toxicity(none, model),
               quality.score_quality(none, quality.fit_quality(none, none)), suffix_tree.score_texts(none.withColumn("learn", F.lit(True)), "learn")]
    assert [r.count() for r in results] == [0] * len(results)


def test_the_closest_stretch_counts():
    finder = decontamination.ItemFinder([(1, "the quick brown fox jumps over the lazy dog today")], 0.08)
    text = "the quikc brown fox jumps over the lazy dog today and " * 2 + "the quick brown fox jumps over the lazy dog today"
    assert finder.find(text) == [{"item_id": 1, "start": 108, "end": 157, "distance": 0}]
    assert finder.find(text[:107]) == [{"item_id": 1, "start": 0, "end": 49, "distance": 2}]


def test_dropping_documents_leaves_columns_of_any_name_alone(spark):
    docs = spark.createDataFrame([(1, "a made up item here", 3, "own"), (2, "fish", 4, None)], "doc_id long, text string, leaks int, _leaks string")
    items = spark.createDataFrame([(1, "made up item")], "item_id long, text string")
    kept = decontamination.drop_leaks(docs, items)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(2, "fish", 4, None)]


def test_long_texts_take_time_in_proportion():
    lexicon = toxicity.Lexicon({" grolf ": 3.0}, ["grolf tree"])
    start = time.process_time()
    spans = pii.find_spans("dot" + " " * 200_000 + "x" + " " * 200_000 + "[at] x")
    found = lexicon.evidence("grolf tree fish grolf fish " * 60_000)
    assert time.process_time() - start < 5
    assert not spans and found[3] == pytest.approx(math.log1p(60_000))


def test_toxicity_without_labels(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    scores = toxicity.score_toxicity(spark.createDataFrame([(1, "any text")], "doc_id long, text string"), model).collect()
    assert scores[0].toxicity < 0.01
