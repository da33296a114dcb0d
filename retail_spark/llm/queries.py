"""The text operators applied to whole tables, one function for each.

Every function takes a session and a folder with the tables ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, and returns
identifiers, counts and digests instead of texts, so that two runs are easy to
compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm import decontamination, nearest, packing, pii, quality, repeats, runs, simhash, suffix_tree, token_files, toxicity, urls, whitening
from retail_spark.llm.common import fold
from retail_spark.session import job_folder

TOKENIZER = "word_bpe_49k.json"
URL_RULES = [
    urls.UrlRule("com", "/", "allow"),
    urls.UrlRule("example.com", "/en/", "block"),
    urls.UrlRule("www.example.com", "/en/", "allow"),
    urls.UrlRule("net", "/es/", "block"),
    urls.UrlRule("net", "/fr/", "block"),
]
#: From this score on a text counts as toxic, or as good.
THRESHOLD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items and the closest distance."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, table(spark, folder, "benchmark")).where(F.size("leaks") > 0)
    return found.select("doc_id", F.transform("leaks", lambda x: x["item_id"]).alias("item_ids"),
                        F.array_min(F.transform("leaks", lambda x: x["distance"])).alias("least_distance"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    The tokenizer is looked for in ``tokenizer_folder``, by default the one
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer)
    return (packing.best_fit_pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document.

    The counts and the digest cover plainly written identifiers, ``spans``
    covers the disguised ones too.
    """
    found = pii.find_pii(table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("pii_spans", lambda s: s["plain"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in pii.KINDS],
                        F.sha2(written(plain).cast("binary"), 256).alias("base_sha256"), written(F.col("pii_spans")).alias("spans"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address, and the rule that gave it if one did."""
    return (urls.filter_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "template", "purity"))


def labelled(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Documents with a label; a document labelled more than once has its smallest label."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.min(label).alias(label)).where(F.col(label).isNotNull())
    return table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def judged(scored: DataFrame, score: str, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the labels of fold 2 of 4."""
    held_out = fold("doc_id", 4) == 2
    model = toxicity.fit_toxicity(labelled(spark, folder, "toxic").where(~held_out))
    return judged(toxicity.score_toxicity(table(spark, folder, "documents").select("doc_id", "text"), model), "toxicity", held_out)


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Learned from documents labelled as good, but for fold 0 of 5, and from those without a label."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels").select("doc_id")
    good = labelled(spark, folder, "quality").where((F.col("quality") == 1) & (fold("doc_id", 5) != 0))
    return quality.fit_quality(good, docs.join(labels, "doc_id", "left_anti"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judged(quality.score_quality(docs, quality_model(spark, folder)), "quality_score", fold("doc_id", 5) == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    cut = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every vector whose id 50 divides."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model that has not seen fold 1 of 5."""
    held_out = fold("doc_id", 5) == 1
    scored = suffix_tree.score_texts(table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn")), "learn")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents").select("doc_id", "text"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def stored_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where every document's ids lie in the compressed token files, with their checksum, as read back from the files.

    The tokenizer is found as for :func:`packed_sequences`.
    """
    target = job_folder(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), target, os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return (token_files.read_tokens(spark, target)
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first eight whitened coordinates, one row each, with figures of the model behind them."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, "embedding", components=8)
    white = whitening.whiten(vectors, "embedding", model)
    explained = F.array(*map(F.lit, model.explained))
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
                    F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, with digests of all its runs and of the text without their repeats."""
    found = runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(F.array_join(lines, "").cast("binary"), 256)
                         .alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
