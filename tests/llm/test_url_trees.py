"""Path templates and their purity equal a plain recursion over each host's paths."""

import random
from collections import Counter
from math import sqrt

import pytest

from retail_spark.llm import urls


def grow(paths, template, above, many, spread, closed=False):
    """{path: (template, counts of the branches passed)}; paths: {(segments left, shape): (pages, good, bad)}."""
    further = {p: v for p, v in paths.items() if p[0]}
    kinds = Counter()
    for (rest, _), (pages, _, _) in further.items():
        kinds[rest[0]] += pages
    shared = len(kinds) == 1 and len(further) == len(paths)
    if not closed and (len(paths) < many or not shared):
        above = [*above, tuple(sum(v[i] for v in paths.values()) for i in (1, 2))]
    closed = closed or len(paths) < many
    found = {p: (template, above) for p in paths if not p[0]}
    wild = len(kinds) >= many and len(kinds) > spread * sum(kinds.values())
    groups = {}
    for (rest, shape), v in further.items():
        groups.setdefault("*" if wild else rest[0], {})[rest[1:], shape] = v
    for segment, group in groups.items():
        found |= grow(group, f"{template}/{segment}", above, many, spread, closed)
    return found


def purity(share, chain, weight=5.0, alike=1.96):
    for good, bad in chain:
        n = good + bad
        if n and abs(good / n - share) >= alike * sqrt(share * (1 - share) / n):
            share = (good + weight * share) / (n + weight)
    return share


@pytest.mark.parametrize("seed", [1, 2])
def test_trees_equal_recursion(spark, seed):
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choices("ghijk", k=n))
    shapes = {}
    for host in ["a.org", "b.org", ""]:
        for _ in range(120):
            shape = rng.choice(["", "/", "/x//", f"/user/{word(6)}/posts", f"/user/{word(6)}/about/{word(1)}", f"/deep/er/and/deeper/{word(1)}/{word(7)}/end", f"/{word(1)}/{word(1)}"])
            shapes[host, shape] = (rng.randint(1, 2), rng.choice([0, 0, 5]), rng.choice([0, 0, 5]) if host == "a.org" else 0)
    rows = [(host, shape, *counts) for (host, shape), counts in shapes.items()]
    tree = urls.path_templates(spark.createDataFrame(rows, "host string, shape string, pages long, good long, bad long"), many=5)
    got = {(r.host, r.shape): (r.template, r.purity) for r in urls.template_purity(tree).collect()}
    good, bad = sum(r[3] for r in rows), sum(r[4] for r in rows)
    assert set(got) == set(shapes)
    for host in ["a.org", "b.org", ""]:
        own = {(tuple(shape.split("/")[1:]), shape): counts for (h, shape), counts in shapes.items() if h == host}
        want = grow(own, "", [], 5, 0.5)
        leaves = {}
        for (_, shape), (template, _) in want.items():
            old = leaves.get(template, (0, 0))
            leaves[template] = (old[0] + shapes[host, shape][1], old[1] + shapes[host, shape][2])
        for (_, shape), (template, chain) in want.items():
            assert got[host, shape] == (template, pytest.approx(purity((good + 2.5) / (good + bad + 5), [*chain, leaves[template]])))
    assert len({p for _, p in got.values()}) > 5 and any("*" in t for t, _ in got.values())


def test_one_template_judged_differently_on_two_hosts(spark):
    # Made-up hosts: the same news pages lie beside allowed pages on one and beside blocked pages on the other.
    rules = [urls.UrlRule("good.org", "/shop/", "allow"), urls.UrlRule("bad.org", "/shop/", "block")]
    pages = [(i, f"https://{host}/{part}/{i}") for host in ["good.org", "bad.org"] for part in ["shop", "news"] for i in range(30)]
    found = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).where("rule is null").collect()
    assert {(r.host, r.template, r.verdict) for r in found} == {("good.org", "/news/*", "allow"), ("bad.org", "/news/*", "block")}


def test_very_deep_paths_and_no_pages(spark):
    pages = [(i, "http://x.org" + "/a" * 20_000 + f"/{'g' * i}") for i in range(30)]
    found = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), []).collect()
    assert len(found) == 30 and {r.template for r in found} == {"/a" * 20_000 + "/*"}
    assert urls.filter_urls(spark.createDataFrame([], "page_id long, url string"), []).count() == 0
