"""Toxic passages by maximum-scoring segments of token log-odds.

A token's score is the logarithm of how much more likely it is in toxic text
than in other text, under Dirichlet priors that hold the background
frequencies, unless chance could explain it, and lowered by a constant drift,
so that clean text sums to less and less. One pass over a
text finds all its maximal segments. Extreme-value statistics give how many
segments of such a score clean text of the same length would show by chance,
and labelled documents turn this surprise into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.llm.common import broadcast, filter_texts, in_batches, keep, labelled_sample

MOST_LABELLED = 20_000
MOST_TOKENS = 100_000
PRIOR_TOKENS = 5_000.0
DRIFT = 0.5
#: A token scores by chance once in exp(3) models.
CAUTION = 3.0
COMMONER = 2.0
CACHED_WORDS = 500_000
STEMS = range(3, 9)
_TOKEN = re.compile(r"[^\W_]+")


def tokens(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    return _TOKEN.findall(text.lower()) if text else []


def forms(token: str) -> list[str]:
    """The token and its beginnings of 3 to 8 letters, so that inflected and compound forms share evidence."""
    return [token, *(f"{token[:n]}*" for n in STEMS if len(token) > n)]


def log_odds(toxic: np.ndarray, other: np.ndarray, all_toxic: float, all_other: float, compared: float) -> np.ndarray:
    """Log-odds of tokens counted in two sets, with a Dirichlet prior of the joint frequencies.

    A token whose counts chance could explain gets 0. Counts as uneven as
    its own have a probability below exp(-evidence) (Chernoff's bound), so
    that among the ``compared`` tokens hardly one gets a score by chance,
    while a word of a few toxic documents and no other keeps its score.
    ``COMMONER`` is taken off the distance from 0: toxic text also differs in
    language and topic, which makes harmless words a few times as frequent.
    """
    both, share = toxic + other, all_toxic / max(all_toxic + all_other, 1.0)
    prior = PRIOR_TOKENS * both / max(all_toxic + all_other, 1.0)
    odds = np.log((toxic + prior) / (all_toxic + PRIOR_TOKENS)) - np.log((other + prior) / (all_other + PRIOR_TOKENS))
    evidence = sum(n * np.log(np.maximum(n, 1) / np.maximum(both * p, 1e-9)) for n, p in ((toxic, share), (other, 1 - share)))
    return np.where(evidence > math.log(max(compared, 1.0)) + CAUTION, np.sign(odds) * np.maximum(np.abs(odds) - COMMONER, 0), 0.0)


def maximal_segments(scores: Iterator[tuple[int, float]], size: int, drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text in one pass: (first token, one past the last, score).

    ``scores`` has the places whose score isn't 0 before the drift, in order;
    each of the ``size`` places also costs ``drift``. Every candidate keeps
    the running sum before and after it. A new one joins the nearest earlier
    candidate that began lower, if that one also ended lower, with all
    between them. Each keeps a link to that candidate, so that a search skips
    what lies between, and the whole pass takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, link
    total = 0.0
    for place, score in scores:
        before = total - drift * place
        total += score
        after = total - drift * (place + 1)
        if after <= before:
            continue
        first, j = place, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((first, place + 1, before, after, j))
                break
            first, _, before, _, link = found[j]
            del found[j:]
            j = link
    return [(a, b, after - before) for a, b, before, after, _ in found if b <= size]


def decay_rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1: how fast chance segments thin out with their score."""
    if not (scores > 0).any() or (scores * shares).sum() >= 0:
        return 1.0
    low, high = 0.0, 1.0
    mean = lambda rate: float((shares * np.exp(np.minimum(rate * scores, 700))).sum())
    while mean(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return max(high, 1e-3)


class WordScores(dict):
    """A token's score: that of its most telling form; remembers at most ``CACHED_WORDS`` tokens."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, token: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[token] = found = max((self.odds.get(f, 0.0) for f in forms(token)), key=abs)
        return found

    def __reduce__(self):
        return WordScores, (self.odds,)


@dataclass
class ToxicityModel:
    """Scores of tokens, the extreme-value rate, and the fit from surprise to probability."""

    scores: WordScores
    rate: float
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, words: list[str], once: bool = False) -> list[tuple[int, int, float]]:
        """Significant passages: first word, one past the last, and surprise (minus log of the expected count).

        With ``once`` only a word's first occurrence scores.
        """
        if once:
            first = dict(zip(reversed(words), range(len(words) - 1, -1, -1)))
            hits = sorted((i, s) for i, s in zip(first.values(), map(self.scores.__getitem__, first)) if s)
        else:
            hits = [(i, s) for i, s in enumerate(map(self.scores.__getitem__, words)) if s]
        chance = math.log(max(len(words), 1))
        surprises = ((a, b, self.rate * s - chance) for a, b, s in maximal_segments(hits, len(words), DRIFT))
        return [x for x in surprises if x[2] > 0]

    def surprise(self, words: list[str]) -> float:
        """The text's evidence: its passages' surprises together, on a logarithmic scale; a repeated word is no new evidence."""
        return math.log1p(sum(x[2] for x in self.passages(words, once=True)))

    def score(self, words: list[str]) -> float:
        """Probability that a reader marks the text as toxic."""
        return 1 / (1 + math.exp(-min(max(self.slope * self.surprise(words) + self.offset, -30), 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic fit, by Newton steps with a slight ridge."""
    w = np.zeros(2)
    design = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (y - p) - 0.1 * w
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w = w + np.linalg.solve(curve, gradient)
    return max(float(w[0]), 0.0), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on documents with a toxic label of 0 or 1, at most ``most`` of each.

    Documents with the same text count once. At most ``MOST_TOKENS`` tokens
    keep a score, those furthest from 0. Without labelled documents every
    text scores one half.
    """
    sample = keep(labelled_sample(docs.select("doc_id", "text"), labels, "toxic", most), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(set(tokens(text)))
        words = list(seen[0] | seen[1])
        yield {"token": words, "toxic": [seen[1][w] for w in words], "other": [seen[0][w] for w in words]}

    once = sample.where(F.col("text").isNotNull()).groupBy(F.sha2("text", 256).alias("key")).agg(
        F.first("text").alias("text"), F.max("label").alias("label")
    )
    by_token = in_batches(once.select("text", "label"), count, "token string, toxic long, other long").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    counts = keep(by_token, "token-counts")
    # a beginning counts each different token once, so that one frequent insult doesn't taint its neighbours
    stem = F.explode(F.transform(F.sequence(F.lit(STEMS[0]), F.lit(STEMS[-1])), lambda n: F.when(
        F.length("token") > n, F.concat(F.substring("token", F.lit(1), n), F.lit("*")))))
    stems = counts.select(stem.alias("token"), F.least("toxic", F.lit(1)).alias("toxic"), F.least("other", F.lit(1)).alias("other"))
    counts = counts.unionByName(
        stems.where("token is not null").groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    totals = counts.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
    all_toxic, all_other = float(totals[0] or 0), float(totals[1] or 0)
    # a token needs several documents to stand out from its error, so the long tail stays on the executors
    rows = counts.where(F.col("toxic") + F.col("other") >= 4).orderBy(
        F.desc(F.abs(F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5) * ((all_other + 1) / (all_toxic + 1))))
               * F.sqrt(F.col("toxic") + F.col("other"))), "token"
    ).limit(MOST_TOKENS).toPandas()
    toxic, other = rows["toxic"].to_numpy(dtype=float), rows["other"].to_numpy(dtype=float)
    odds = log_odds(toxic, other, all_toxic, all_other, totals[2])
    model = ToxicityModel(WordScores({w: float(o) for w, o in zip(rows["token"], odds) if o}), 1.0)
    shares = other / max(all_other, 1.0)
    model.rate = decay_rate(
        np.append(odds, 0.0) - DRIFT, np.append(shares, max(1 - shares.sum(), 0.0))
    )
    measured = _apply(sample, model, lambda m, words: m.surprise(words), ["label"]).toPandas()
    if len(measured):
        model.slope, model.offset = fit_logistic(measured["score"].to_numpy(), measured["label"].to_numpy(dtype=float))
    return model


def _apply(docs: DataFrame, model: ToxicityModel, measure, more: list[str]) -> DataFrame:
    shared = broadcast(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = shared.value
        for whole in batches:
            for i in range(0, whole.num_rows, 2000):
                batch = whole.slice(i, 2000)
                out = {"doc_id": batch.column(0), "score": [measure(own, tokens(t)) for t in batch.column(1).to_pylist()]}
                yield out | {c: batch.column(2 + k) for k, c in enumerate(more)}

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", *[docs[c].cast("int").alias(c) for c in more])
    return in_batches(rows, run, ", ".join(["doc_id long", "score double", *[f"{c} int" for c in more]]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; null and empty texts score as text without any passage."""
    return _apply(docs, model, lambda m, words: m.score(words), [])


def drop_toxic(docs: DataFrame, model: ToxicityModel, score_from: float) -> DataFrame:
    """The documents that score less than ``score_from``, with all columns."""
    shared = broadcast(docs.sparkSession, model)
    return filter_texts(docs, lambda texts: [shared.value.score(tokens(t)) < score_from for t in texts])


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per significant passage: doc_id, first_word, end_word, surprise. Clean texts have no row."""
    shared = broadcast(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = [
                (i, *p) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for p in shared.value.passages(tokens(t))
            ]
            if rows:
                yield dict(zip(("doc_id", "first_word", "end_word", "surprise"), map(list, zip(*rows))))

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return in_batches(rows, run, "doc_id long, first_word int, end_word int, surprise double")
