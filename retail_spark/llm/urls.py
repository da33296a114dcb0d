"""Filtering web pages by their address: host rules, then learned path templates.

Everything is expressed with built-in functions.  Pages are counted once per
host and path shape; each host's template tree is grown on those counts, and a
page finds its template by its host and shape.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.session import job_folder
from retail_spark.sources.sinks import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a url that is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def path_shape(path: Column) -> Column:
    """The path with everything that is clearly a value made a wildcard: long hexadecimal runs and numbers."""
    return F.regexp_replace(F.regexp_replace(path, "(?i)[0-9a-f]{8}[0-9a-f-]{4,}", "*"), "[0-9]+", "*")


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: F.concat(F.lit("/"), s)), "")


def _grow(state: DataFrame, many: int, spread: float) -> DataFrame:
    """One step down every open branch of ``state``; rows that reach their template are marked ``done``."""
    ahead = F.get("rest", F.lit(0))
    by_segment = (state.groupBy("host", "template", ahead.alias("_next"))
                  .agg(F.sum("pages").alias("_pages"), F.count(F.lit(1)).alias("_shapes"), F.sum("good").alias("_good"),
                       F.sum("bad").alias("_bad"), F.min("rest").alias("_first"), F.max("rest").alias("_last")))
    branch = by_segment.groupBy("host", "template").agg(
        F.count("_next").alias("_kinds"), F.sum(F.when(F.col("_next").isNotNull(), F.col("_pages"))).alias("_pages"),
        F.sum("_shapes").alias("_shapes"), F.struct(F.sum("_good").alias("good"), F.sum("_bad").alias("bad")).alias("_counts"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    # Segments that the first and last path of a branch share from the start are shared by all its paths.
    differs = F.array_position(F.zip_with("_first", "_last", lambda a, b: a.eqNullSafe(b)), False)
    branch = branch.select(
        "host", "template", "_counts", (F.col("_shapes") < many).alias("_small"),
        F.when(differs > 0, differs - 1).otherwise(F.size("_first")).cast("int").alias("_shared"),
        ((F.col("_kinds") >= many) & (F.col("_kinds") > spread * F.col("_pages"))).alias("_wild"))
    ends = F.col("_small") | (F.size("rest") == 0)
    taken = F.when(ends, F.size("rest")).otherwise(F.greatest("_shared", F.lit(1)))
    step = F.when(~ends & F.col("_wild"), F.lit("/*")).otherwise(_joined(F.slice("rest", F.lit(1), taken)))
    only_shared = ~ends & (F.col("_shared") > 0)
    return (state.join(branch, ["host", "template"])
            .select("host", "shape", "pages", "good", "bad", F.concat("template", step).alias("template"),
                    F.slice("rest", taken + 1, F.size("rest")).alias("rest"),
                    F.when(only_shared, F.col("above")).otherwise(F.array_append("above", F.col("_counts"))).alias("above"), ends.alias("done")))


def path_templates(shapes: DataFrame, many: int = 20, spread: float = 0.5) -> DataFrame:
    """Add ``template`` and ``above`` to ``shapes(host, shape, pages, good, bad)``, one row per host and shape.

    Every host has a tree of its own, grown from the host downwards.  A
    segment becomes a wildcard where its branch has at least ``many``
    different segments there and over ``spread`` times as many as pages, that
    is, where most of them hardly repeat; what lies below a wildcard is one
    branch.  A branch with fewer than ``many`` shapes can hold no further
    wildcard, so its paths keep the rest as it is, however deep.  Each step is
    written, and only branches that are still open take the next one.
    ``above`` holds the counts ``good`` and ``bad`` of the branches passed, the
    host first.
    """
    folder = job_folder(shapes.sparkSession, "path-tree")
    state = materialize(shapes.select(
        "host", "shape", "pages", "good", "bad", F.lit("").alias("template"), F.slice(F.split("shape", "/"), 2, 1 << 30).alias("rest"),
        F.expr("cast(array() as array<struct<good:bigint,bad:bigint>>)").alias("above"), F.lit(False).alias("done")), f"{folder}/step-0")
    for step in itertools.count(1):
        is_open = state.where("not done")
        if is_open.isEmpty():
            break
        state = materialize(_grow(is_open, many, spread), f"{folder}/step-{step}")
    return (shapes.sparkSession.read.schema(state.schema).parquet(f"{folder}/step-*").where("done")
            .select("host", "shape", "pages", "good", "bad", "template", "above"))


def template_purity(tree: DataFrame, weight: float = 5.0, alike: float = 1.96) -> DataFrame:
    """``host, shape, template, purity``: the smoothed share of good pages of every path's template.

    Starting from the share over all hosts, purity is carried down the host's
    own tree: to the host, the branches below and the template.  A branch whose
    share differs from the purity above it by less than ``alike`` standard
    errors, or that has no labelled page, is merged with what lies above and
    keeps that purity; any other takes its own share, smoothed by ``weight``
    imagined pages of the purity above.
    """
    total = tree.agg(((F.coalesce(F.sum("good"), F.lit(0)) + weight * 0.5) / (F.coalesce(F.sum(F.col("good") + F.col("bad")), F.lit(0)) + weight)).alias("_all"))
    own = tree.groupBy("host", "template").agg(F.struct(F.sum("good").alias("good"), F.sum("bad").alias("bad")).alias("_own"))

    def down(above: Column, counts: Column) -> Column:
        pages = (counts["good"] + counts["bad"]).cast("double")
        error = F.sqrt(above * (1 - above) / F.greatest(pages, F.lit(1.0)))
        merged = (pages == 0) | (F.abs(counts["good"] / F.greatest(pages, F.lit(1.0)) - above) < alike * error)
        return F.when(merged, above).otherwise((counts["good"] + weight * above) / (pages + weight))

    everywhere = float(total.first()["_all"])
    return (tree.join(own, ["host", "template"])
            .select("host", "shape", "template", F.aggregate(F.array_append("above", F.col("_own")), F.lit(everywhere), down).alias("purity")))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], least_purity: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` by its ``url``.

    Adds ``host``, ``path``, ``rule``, ``template``, ``purity`` and
    ``verdict`` (``allow`` or ``block``).  The longest rule that fits a page
    decides.  Pages without a rule are judged by their path template: it is
    rejected when its smoothed purity is under ``least_purity``.  The pages
    that rules decide are the labelled examples.  A page without an address
    has the empty template.  Repeated rows are judged alike; other columns are
    kept, and columns named like the new ones are replaced.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name, r.verdict))
    decided = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(ordered):
        decided = F.when(rule.fits(), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(decided)
    judged = (with_address(pages).withColumn("_rule", decided).withColumn("_shape", path_shape(F.col("path"))))
    counts = (judged.groupBy("host", F.col("_shape").alias("shape"))
              .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("_rule.verdict") == "allow").alias("good"),
                   F.count_if(F.col("_rule.verdict") == "block").alias("bad")))
    known = template_purity(path_templates(counts)).withColumnRenamed("shape", "_shape")
    learned = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return (judged.drop("template", "purity").join(known, ["host", "_shape"])
            .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", learned)})
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "template", "purity", "verdict")],
                    "host", "path", "rule", "template", "purity", "verdict"))
