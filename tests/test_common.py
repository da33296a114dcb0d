"""Shared helpers: block-spread running aggregates and id allocation."""

import random

from pyspark.sql import functions as F

from retail_spark.operators.common import dedupe_by, max_value, running_by_blocks


def test_running_by_blocks_equals_plain_running_aggregates(spark):
    rng = random.Random(3)
    rows, seen = [], set()
    for _ in range(400):
        part, order = rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 300)
        if (part, order) in seen:
            continue
        seen.add((part, order))
        rows.append((part, order, rng.randint(0, 5), rng.random() < 0.2))
    df = spark.createDataFrame(rows, "part int, ord int, v int, flag boolean")
    got = running_by_blocks(df, "part", "ord", {"s": ("sum", F.col("v")),
                                                  "m": ("max", F.when(F.col("flag"), F.col("ord")))},
                            block_width=7)
    got_incl = running_by_blocks(df, "part", "ord", {"m": ("max", F.when(F.col("flag"), F.col("ord")))},
                                 block_width=7, inclusive=True)
    for part in {r[0] for r in rows}:
        mine = sorted(r for r in rows if r[0] == part)
        want_s, want_m, want_mi, total, top = {}, {}, {}, 0, None
        for _, order, v, flag in mine:
            want_s[order], want_m[order] = total, top
            total += v
            if flag:
                top = order if top is None else max(top, order)
            want_mi[order] = top
        assert {r.ord: (r.s, r.m) for r in got.where(F.col("part") == part).collect()} == \
            {o: (want_s[o], want_m[o]) for o in want_s}
        assert {r.ord: r.m for r in got_incl.where(F.col("part") == part).collect()} == want_mi


def test_max_value_and_dedupe(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (5, "b")], "k bigint, v string")
    assert max_value(df, "k") == 5
    assert max_value(df.where("k > 9"), "k", default=0) == 0
    assert sorted(tuple(r) for r in dedupe_by(df, "k").collect()) == [(1, "a"), (5, "b")]
