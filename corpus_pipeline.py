"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before kept and returns documents with the same
columns; the last one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retail_spark.llm import decontamination, packing, pii, quality, simhash
from retail_spark.llm.common import free_name, written
from retail_spark.llm.queries import THRESHOLD, TOKENIZER, quality_model, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = free_name(docs, "quality_score")
    return quality.score_quality(docs, quality_model(spark, folder), score).where(f"{score} >= {THRESHOLD}").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates: three-word shingles, three bits."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask_pii(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack: each piece with its token ids, sequence and place."""
    return packing.best_fit_pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; each result is written and read back."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
