import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tertulia.llm import substrings


def plain(rows, window=50):
    """What must be left of each text, window by window."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for p in range(len(words) - window + 1):
            key = tuple(words[p : p + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for p in range(len(words) - window + 1):
            if i is not None and first[tuple(words[p : p + window])] < i:
                gone.update(range(p, p + window))
        out.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def made_up():
    """Invented texts that share passages, are edited copies, or repeat one word."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}é" for i in range(400)]
    text = lambda n: list(rng.choice(vocabulary, n))
    passage, original = text(120), text(400)
    rows = [(1, original), (2, original), (3, text(60) + passage + text(30)), (4, text(10) + passage), (5, passage[:49]), (6, passage[:50]),
            (7, passage[60:] + passage), (8, ["same"] * 90), (9, ["same"] * 300), (10, ["a", "b"] * 70), (11, ["b", "a"] * 60), (11, passage)]
    for i in range(20, 45):
        copy = list(original)
        for p in rng.integers(0, 400, i % 5):
            copy[p] = "edited"
        rows.append((i, copy))
    rows = [(i, " ".join(w) if i % 2 else "\n" + "\t ".join(w) + "\x0b") for i, w in rows]
    return [*rows, (50, None), (51, ""), (52, " \n "), (None, " ".join(passage)), (53, "z" * 9000), (30, " ".join(original)), (20, rows[-1][1])]


@pytest.mark.parametrize("group_words", [200_000, 300])
def test_equals_a_search_for_every_window(spark, made_up, group_words):
    docs = spark.createDataFrame(made_up, "doc_id long, text string").repartition(5).selectExpr("*", "1 AS start", "'x' AS prefix", "2L AS page")
    found = substrings.without_repeats(docs, group_words).collect()
    assert sorted(map(tuple, found), key=str) == plain(made_up)


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    found = substrings.without_repeats(docs).collect()
    assert sorted(map(tuple, found), key=str) == plain(list(map(tuple, docs.collect())))
    assert sum(r.n_removed for r in found) > 0
    assert substrings.without_repeats(docs.limit(0)).isEmpty() and substrings.without_repeats(docs.where(F.length("text") < 50)).count()


def test_words_of_neighbouring_texts_stay_apart():
    texts = pa.array(["a b", None, "c", "", "a", " b a"])
    hashes, counts = substrings.word_hashes(texts)
    a, b, c = hashes[:3].tolist()
    assert counts.tolist() == [2, 0, 1, 0, 1, 2] and hashes.tolist() == [a, b, c, a, b, a] and len({a, b, c}) == 3
    assert substrings.word_hashes(texts[2:])[0].tolist() == [c, a, b, a]
