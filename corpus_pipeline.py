"""From raw documents to training shards: five stages, each written before the next one starts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seqweave.llm import decontamination, mixing, quality, simhash, token_shards
from seqweave.llm.storage import shared_path, stored


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier learned from ``labels`` rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs)
    return docs.join(stored(groups.where("doc_id != component_id").select("doc_id"), "near_copies"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, for a more even mix; none is dropped."""
    return docs.join(mixing.mix_sources(docs, max_repeats=2.0).select("doc_id"), "doc_id").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token sequences in training order and return where each one lies."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_shards.write_shards(docs, shared_path(spark, "shards"), ranks)


STAGES = [
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the index of the written sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
