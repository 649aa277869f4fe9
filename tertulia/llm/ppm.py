"""Language identification by prediction by partial matching over bytes.

For each language a tree of byte contexts, up to three bytes long, holds how
often each byte followed. A byte never seen after the longest context escapes
to the next shorter one at the price that the tree's statistics set. The sum
of exact code lengths under these frozen trees tells the language that
compresses a text best.

Contexts begin anew at each word, so a word always costs the same and each
task works its distinct words out once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.llm.common import broadcast, filter_texts, in_batches

ORDER = 3
MOST_NODES = 600_000
CACHED_WORDS = 500_000
_LETTERS = re.compile(r"[^\W\d_]+")


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word and its closing space with up to three bytes before it: keys, and the word of each.

    Words begin after a space, so the first byte's context is that space. A
    key has the bytes in its low 32 bits, the predicted one lowest.
    """
    sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
    own = np.repeat(np.arange(len(words)), sizes)
    flat = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8).astype(np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = flat.copy()
    for back in range(1, ORDER + 1):
        before = np.concatenate([np.full(back, 32), flat[:-back]])[: len(flat)]
        keys |= np.where(place >= back, before, 32) << (8 * back)
    return keys, own


class PartialMatching:
    """Frozen context trees of several languages, as tables of code lengths in bits."""

    def __init__(self, languages: list[str], rows: list[tuple[int, int, int, int]]):
        """rows: (order, key, language's place, count) of each byte in its context."""
        self.languages = languages
        n = len(languages)
        data = np.array(rows, dtype=np.int64).reshape(-1, 4)
        self.keys, self.bits, self.contexts, self.escapes = [], [], [], []
        below = None
        for order in range(ORDER + 1):
            of = data[data[:, 0] == order]
            keys, at = np.unique(of[:, 1], return_inverse=True)
            counts = np.zeros((len(keys), n))
            np.add.at(counts, (at, of[:, 2]), of[:, 3])
            contexts, parent = np.unique(keys >> 8, return_inverse=True)
            total, distinct = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, parent, counts)
            np.add.at(distinct, parent, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
                seen = -np.log2(counts / (total + distinct)[parent])
            shorter = np.full((len(keys), n), 8.0) if below is None else below(keys & ((1 << 8 * order) - 1), order - 1)
            self.keys.append(keys)
            self.contexts.append(contexts)
            self.escapes.append(escape.astype(np.float32))
            self.bits.append(np.where(counts > 0, seen, escape[parent] + shorter).astype(np.float32))
            below = self.lengths

    def lengths(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Code length of the last byte of each key in each language, from contexts of ``order`` bytes down."""
        out = np.zeros((len(keys), len(self.languages)), dtype=np.float32)
        left = np.arange(len(keys))
        while order >= 0 and len(left):
            now = keys[left] & ((1 << 8 * (order + 1)) - 1)
            at, found = _find(self.keys[order], now)
            out[left[found]] += self.bits[order][at[found]]
            left, now = left[~found], now[~found]
            at, found = _find(self.contexts[order], now >> 8)
            out[left[found]] += self.escapes[order][at[found]]
            order -= 1
        out[left] += 8.0
        return out

    def word_lengths(self, words: list[bytes]) -> np.ndarray:
        """Bits of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for i in range(0, len(words), 50_000):
            keys, own = grams(words[i : i + 50_000])
            different, at = np.unique(keys, return_inverse=True)
            bits = self.lengths(different)[at]
            firsts = np.flatnonzero(np.diff(own, prepend=-1))
            out[i : i + 50_000] = np.add.reduceat(bits, firsts, axis=0, dtype=np.float64)
        return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _words(text: str | None) -> list[str]:
    return _LETTERS.findall(text.lower()) if text else []


def learn(docs: DataFrame, most_nodes: int = MOST_NODES) -> PartialMatching:
    """Count every language's contexts over all texts that have a ``lang``.

    The trees keep the ``most_nodes`` most frequent nodes; counts are
    complete, and a rarer context is one that escapes. Null texts and null
    languages teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        nodes: dict[str, Counter] = {}
        seen: dict[str, Counter] = {}

        def spread(lang: str) -> None:
            words = seen.pop(lang)
            keys, own = grams([w.encode() for w in words])
            times = np.fromiter(words.values(), dtype=np.int64)[own]
            for order in range(ORDER + 1):
                part, at = np.unique(keys & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
                found = np.bincount(at, weights=times).astype(np.int64)
                nodes.setdefault(lang, Counter()).update(dict(zip(((order << 32) + part).tolist(), found.tolist())))

        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = seen.setdefault(lang, Counter())
                words.update(_words(text))
                if len(words) > CACHED_WORDS:
                    spread(lang)
        for lang in list(seen):
            if seen[lang]:
                spread(lang)
        for lang, found in nodes.items():
            yield {"lang": [lang] * len(found), "node": list(found), "n": list(found.values())}

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counted = in_batches(known, count, "lang string, node long, n long").groupBy("lang", "node").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "node", "lang").limit(most_nodes).toPandas()
    languages = sorted(rows["lang"].unique())
    node = rows["node"].to_numpy()
    place = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int64) if len(rows) else node
    return PartialMatching(languages, np.stack([node >> 32, node & 0xFFFFFFFF, place, rows["n"].to_numpy()], axis=1))


class Judge:
    """Finds texts' languages; remembers the costs of at most ``CACHED_WORDS`` words and those of one more batch."""

    def __init__(self, model: PartialMatching):
        self.model = model
        self.places: dict[str, int] = {}
        self.costs = np.zeros((0, len(model.languages)))

    def __call__(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        found = [_words(t) for t in texts]
        if len(self.places) > CACHED_WORDS:
            self.places, self.costs = {}, self.costs[:0]
        new = list(set().union(*found).difference(self.places))
        if new:
            first = len(self.places)
            self.places.update(zip(new, range(first, first + len(new))))
            while len(self.costs) < first + len(new):  # room grows by doubling
                self.costs = np.concatenate([self.costs, np.zeros((max(len(self.costs), 1024), self.costs.shape[1]))])
            self.costs[first : first + len(new)] = self.model.word_lengths([w.encode() for w in new])
        langs, scores = [], []
        for words in found:
            # signs such as ½ or ² count as word characters but are no letters
            if not self.model.languages or not any(any(map(str.isalpha, w)) for w in words):
                langs.append("und")
                scores.append(0.0)
                continue
            bits = self.costs[list(map(self.places.__getitem__, words))].sum(axis=0)
            best = int(bits.argmin())
            langs.append(self.model.languages[best])
            scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
        return langs, scores


def drop_unsure(docs: DataFrame, model: PartialMatching, score_from: float) -> DataFrame:
    """The documents whose language is found with a score of ``score_from`` or more, with all columns."""
    trees = broadcast(docs.sparkSession, model)
    judges: list[Judge] = []

    def test(texts: list[str | None]) -> list[bool]:
        if not judges:
            judges.append(Judge(trees.value))
        langs, scores = judges[0](texts)
        return [lang != "und" and score >= score_from for lang, score in zip(langs, scores)]

    return filter_texts(docs, test)


def identify(docs: DataFrame, model: PartialMatching) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score.

    The score is the language's share of probability under the trees, with
    equal chances beforehand. A null text, one without a letter, or a model
    without languages gives ``und`` and score 0. Equal code lengths go to the
    language first in order. Repeated rows are judged each.
    """
    trees = broadcast(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        judge = Judge(trees.value)
        for whole in batches:
            for i in range(0, whole.num_rows, 2000):
                batch = whole.slice(i, 2000)
                langs, scores = judge(batch.column(1).to_pylist())
                yield {"doc_id": batch.column(0), "lang_pred": langs, "score": scores}

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return in_batches(rows, run, "doc_id long, lang_pred string, score double")
