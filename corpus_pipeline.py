"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what its predecessor kept, as Parquet in the cluster's
shared folder, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tertulia.llm import darts, packing, ppm, segments
from tertulia.llm.common import keep
from tertulia.llm.jobs import TOXIC_FROM, documents, tokenizer_file

UNSURE_BELOW = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less toxic than the threshold, learned from the labels of these documents."""
    model = segments.learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return segments.drop_toxic(docs, model, TOXIC_FROM)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the corpus names; text without letters or between languages goes."""
    return ppm.drop_unsure(docs, ppm.learn(docs), UNSURE_BELOW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the least id."""
    return darts.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in sequences of at most 2048 tokens and nearly equal attention cost."""
    return packing.pack_balanced(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
