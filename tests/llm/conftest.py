import os

import pytest

from pyspark.sql import functions as F


@pytest.fixture()
def odd_docs(spark):
    """Made-up documents: null, empty and very long texts, repeated rows, and columns with clashing names."""
    long = " ".join(f"word{i % 997}" for i in range(60_000))
    rows = [(1, None, "en"), (2, "", "en"), (3, "  \n\t ", None), (4, long, "en"), (5, "one two three four five six", "en"),
            (5, "one two three four five six", "en"), (6, "été naïf 🙂 'll  x", "fr"), (None, "lost id", "fr"), (8, "x" * 50_000, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.withColumn("source", F.lit("s")).withColumn("score", F.lit(1.5)).withColumn("node", F.lit("n")).withColumn("row", F.lit(0))


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
