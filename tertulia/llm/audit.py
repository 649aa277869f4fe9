"""How five text filters interact: what each order of them removes, and each filter's fair share.

A text is read once and becomes five verdicts. Per part of the corpus, the
rows of each of the 32 combinations of verdicts are counted; all else
follows from these counts. What a coalition of filters removes together is
the worth of a game. Its potential (Hart and Mas-Colell) is computed
recursively from the smaller coalitions', and a filter's Shapley value is the
potential of all filters minus that without it. The steps of an order are
differences between the worths of coalitions that grow by one filter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.llm.common import in_batches, keep

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
COALITIONS = 1 << len(FILTERS)
LEAST_WORDS = 200
_NOT_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)
_SYMBOL = re.compile(r"[#$%&*|]")


def verdicts(text: str | None) -> int:
    """The filters A to D that a text fails, one bit each; a null text counts as empty.

    A: fewer than 200 words. B: fewer than half of the words are distinct.
    C: over 2 % of the characters are capitals A-Z. D: holds one of ``#$%&*|``.
    Words are divided by ASCII white space.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * len(raw.translate(None, _NOT_CAPITAL)) > 2 * len(text)) << 2
        | (_SYMBOL.search(text) is not None) << 3
    )


def judged(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source, null: empty), the verdicts A to D as bits, and the text's digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for whole in batches:
            for i in range(0, whole.num_rows, 2000):
                batch = whole.slice(i, 2000)
                texts = batch.column(2).to_pylist()
                yield {
                    "doc_id": batch.column(0), "part": batch.column(1), "failed": list(map(verdicts, texts)),
                    "digest": [hashlib.sha256((t or "").encode("utf-8", "surrogatepass")).digest()[:16] for t in texts],
                }

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")), "text")
    return in_batches(rows, run, "doc_id long, part string, failed int, digest binary")


def combination_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed (the filters a text fails, one bit each) and counts of such rows: n, good, toxic.

    Filter E fails a text that a row with a smaller doc_id also has. Only a
    digest's least id is looked up, by digest and id together, so that a text
    which many rows share is spread over all tasks. A null id comes after all
    others. Of several labels for one id the largest counts; other values
    than 1, and rows without a label, count as neither good nor toxic.
    """
    rows = keep(judged(docs), "filter-verdicts")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("least")).withColumn("first", F.lit(True))
    marks = labels.where("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    same = (rows["digest"] == first["digest"]) & rows["doc_id"].eqNullSafe(first["least"])
    return (
        rows.join(first, same, "left").join(marks, F.col("doc_id") == F.col("labelled"), "left")
        .groupBy("part", F.when(F.col("first"), F.col("failed")).otherwise(F.col("failed") + COPY).alias("failed"))
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )


def worths(counts: np.ndarray) -> np.ndarray:
    """For each coalition, the rows that fail at least one of its filters, from the rows of each combination of verdicts."""
    every = np.arange(COALITIONS)
    return np.array([counts[(every & s) != 0].sum() for s in every], dtype=np.int64)


def potentials(worth: np.ndarray) -> list[int]:
    """Each coalition's potential, times the number of orders so that it stays whole.

    The potential of a coalition is its worth plus the potentials of the
    coalitions with one filter less, divided by its size.
    """
    scale = factorial(len(FILTERS))
    out = [0] * COALITIONS
    for s in range(1, COALITIONS):
        inside = [1 << i for i in range(len(FILTERS)) if s >> i & 1]
        out[s] = (scale * int(worth[s]) + sum(out[s ^ i] for i in inside)) // len(inside)
    return out


def shapley(worth: np.ndarray) -> list[int]:
    """Each filter's removals summed over all orders: the potential of all filters minus that without it."""
    potential = potentials(worth)
    return [potential[-1] - potential[COALITIONS - 1 ^ 1 << i] for i in range(len(FILTERS))]


ORDERS = list(permutations(range(len(FILTERS))))
_FILTER = np.array(ORDERS).ravel()
_AFTER = np.array([[sum(1 << i for i in order[: k + 1]) for k in range(len(order))] for order in ORDERS]).ravel()
_BEFORE = _AFTER ^ 1 << _FILTER
STEPS = pa.table({
    "filter_order": ["".join(FILTERS[i] for i in order) for order in ORDERS for _ in order],
    "step": pa.array([k + 1 for order in ORDERS for k in range(len(order))], type=pa.int32()),
})


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, with the counts of what that step removes.

    kept and removed: rows after and by this step. redundant: rows that fail
    its filter but went earlier. unique_fails: rows that fail no other filter.
    good_lost, toxic_lost: labelled rows among the removed. shapley: what the
    filter removes, summed over all orders. Repeated rows count as often as
    they occur; an empty table gives no rows.
    """
    cells = combination_counts(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # at most 32 a part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for part, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.zeros((3, COALITIONS), dtype=np.int64)
                for c in found:
                    counts[:, c["failed"]] = c["n"], c["good"], c["toxic"]
                worth, good, toxic = map(worths, counts)
                removed = worth[_AFTER] - worth[_BEFORE]
                yield {
                    "part": [part] * len(_FILTER), "filter_order": STEPS["filter_order"].combine_chunks(),
                    "step": STEPS["step"].combine_chunks(), "kept": counts[0].sum() - worth[_AFTER], "removed": removed,
                    "redundant": worth[1 << _FILTER] - removed,
                    "unique_fails": worth[-1] - worth[COALITIONS - 1 ^ 1 << _FILTER],
                    "good_lost": good[_AFTER] - good[_BEFORE], "toxic_lost": toxic[_AFTER] - toxic[_BEFORE],
                    "shapley": np.array(shapley(worth), dtype=np.int64)[_FILTER],
                }

    return in_batches(cells, run, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                  "unique_fails long, good_lost long, toxic_lost long, shapley long")
