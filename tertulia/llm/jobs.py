"""Corpus jobs: each takes (spark, tables_dir), where tables_dir holds ``documents.parquet`` and the like.

Every job runs over its whole table with production settings. Tokenizer files
are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.llm import audit, darts, encoding, mixing, outliers, packing, patience, ppm, segments, substrings, voronoi, whitening
from tertulia.llm.common import fold

TOXIC_FROM = 0.3


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return encoding.encoding_digests(documents(spark, tables_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def pack_cost_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens and nearly equal attention cost."""
    return packing.pack_balanced(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def pack_token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed by best fit into rows of token ids with segment lengths and positions."""
    return packing.pack_matrices(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's log10 probability, learned from nine tenths of the documents; the rest is held out."""
    docs = documents(spark, tables_dir)
    scored = mixing.score_texts(docs, "crc32(coalesce(cast(doc_id as string), '')) % 10 != 0")
    return scored.withColumn("held_out", fold("doc_id", 10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = voronoi.integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return voronoi.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = documents(spark, tables_dir)
    found = ppm.identify(docs, ppm.learn(docs.where(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return darts.near_duplicates(documents(spark, tables_dir))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is kept."""
    return outliers.quality_verdicts(documents(spark, tables_dir))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labels of three quarters of the documents."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = segments.learn(docs, labels.where(fold("doc_id", 4) != 2))
    return segments.score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence notice."""
    return patience.scan_licences(documents(spark, tables_dir))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, how many repeat an earlier document, and a digest of the others."""
    return substrings.without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight leading components; a deviation too large for a long is null."""
    found = whitening.whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each order of five text filters removes at each step, per source."""
    return audit.filter_interactions(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
