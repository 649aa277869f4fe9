"""Removal of passages that an earlier document holds, by suffix trees over parts of the corpus.

A window is 50 consecutive words of a document. The suffix tree of all texts
would show every repeated window as an inner node at least 50 words deep, but
it fits no machine. So suffixes are divided by a prefix into groups of
bounded size, and each group's tree is built on its own:

* The prefix is the least, by hash, of the ten-word runs among a suffix's
  first 50 words. Equal windows have the same one, and neighbouring suffixes
  mostly share it, so that they travel as one piece of text.
* Prefixes of a single document have no deep node, and equal pieces need only
  one leaf, that of the least doc_id; all others are repeats as a whole. Only
  the rest is brought together, as many prefixes as fit in memory at a time.
* A prefix with more text than that is lengthened to the whole window, whose
  least doc_id one aggregate finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.llm.common import in_batches, keep

WINDOW = 50
PREFIX = 10
GROUP_WORDS = 200_000
BYTES_TOGETHER = 1 << 21
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASES = {base: pow(base, -1, 2**64) for base in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)}
_BYTES, _WORDS = _BASES
_known: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number, modulo 2^64."""
    if len(_known.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _known[base] = np.cumprod(steps, dtype=np.uint64)
    return _known[base][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of several texts, and each text's number of words.

    Words are divided by ASCII white space; a null text has none.
    """
    texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = bounds[bounds < len(data)]
    begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    values = (data.astype(np.uint64) + np.uint64(1)) * inside * _powers(_BYTES, len(data))
    return _mix(np.add.reduceat(values, starts) * _powers(_BASES[_BYTES], len(data))[starts]), counts


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about 2 MB of text each, or a single longer text."""
    sizes = np.cumsum(batch.column(text).fill_null("").to_pandas().str.len().to_numpy(dtype=np.int64)) if batch.num_rows else []
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(int(np.searchsorted(sizes, before + BYTES_TOGETHER, side="right")), at + 1)
        yield batch.slice(at, end - at)
        at = end


def windows_digests(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of the words from each start up to its end."""
    sums = np.append(np.uint64(0), np.cumsum(words * _powers(_WORDS, len(words)), dtype=np.uint64))
    return _mix((sums[ends] - sums[starts]) * _powers(_BASES[_WORDS], len(words) + 1)[starts])


def pieces(docs: DataFrame) -> DataFrame:
    """Runs of windows that share their prefix: doc_id, page, start and length in words, prefix, digest.

    ``page`` names the text, apart from others with the same doc_id. Rows without an id and
    texts shorter than a window have no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for whole in batches:
            for batch in slices(whole, 2):
                words, counts = word_hashes(batch.column(2))
                if len(words) < WINDOW:
                    continue
                runs = words[: len(words) - PREFIX + 1]
                for j in range(1, PREFIX):
                    runs = runs * np.uint64(_WORDS) + words[j : len(words) - PREFIX + 1 + j]
                least, wide = _mix(runs), 1
                while 2 * wide <= WINDOW - PREFIX + 1:
                    least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
                rest = WINDOW - PREFIX + 1 - wide
                least = np.minimum(least[: len(least) - rest], least[rest:])
                ends = np.cumsum(counts)
                at = np.flatnonzero(np.arange(len(least)) + WINDOW <= np.repeat(ends, counts)[: len(least)])
                if not len(at):
                    continue
                key = least[at]
                first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (np.diff(at) != 1)))
                start, end = at[first], at[np.append(first[1:], len(at)) - 1] + WINDOW
                text = np.searchsorted(ends, start, side="right")
                yield {
                    "doc_id": batch.column(0).take(pa.array(text)), "page": batch.column(1).take(pa.array(text)),
                    "start": (start - (ends - counts)[text]).astype(np.int32), "length": (end - start).astype(np.int32),
                    "prefix": key[first].view(np.int64), "digest": windows_digests(words, start, end).view(np.int64),
                }

    return in_batches(docs.where("doc_id IS NOT NULL"), run, "doc_id long, page long, start int, length int, prefix long, digest long")


def deep_nodes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes under inner nodes at least a window deep: their places, sorted, and each one's node.

    ``words`` holds several pieces, ``ends`` where the piece of each word
    ends. Suffixes are sorted by their first 1, 2, 4 and so on words up to a
    window; neighbours that are still equal then hang below one node.
    """
    rank, deep = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while deep < WINDOW:
        more = min(deep, WINDOW - deep)
        following = np.append(rank[more:] + 1, np.zeros(more, dtype=np.int64))
        rank = np.unique(rank * (len(words) + 1) + following, return_inverse=True)[1].astype(np.int64)
        deep += more
    whole = np.flatnonzero(np.arange(len(words)) + WINDOW <= ends)
    order = whole[np.argsort(rank[whole], kind="stable")]
    return order, rank[order]


def repeats_in_group(leaves: pa.Table) -> pa.Table:
    """Where a group's pieces repeat a window of a document with a smaller id: doc_id, page, start, length."""
    packed = leaves["words"].to_pylist()
    sizes = np.array([len(w) // 8 for w in packed])
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(sizes)), sizes)
    order, node = deep_nodes(np.frombuffer(b"".join(packed), dtype=np.uint64), ends[piece])
    own = leaves["doc_id"].to_numpy()[piece[order]]
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    least = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(own))))
    at = np.sort(order[least < own])
    begins = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (piece[at[1:]] != piece[at[:-1]]))) if len(at) else at
    start, last = at[begins], at[np.append(begins[1:], len(at)) - 1] if len(at) else at
    where = piece[start]
    return pa.table({
        "doc_id": leaves["doc_id"].to_numpy()[where], "page": leaves["page"].to_numpy()[where],
        "start": (leaves["start"].to_numpy()[where] + start - (ends - sizes)[where]).astype(np.int32),
        "length": (last - start + WINDOW).astype(np.int32),
    })


def _cut(texts: DataFrame, wanted: DataFrame, windows: bool) -> DataFrame:
    """The word hashes of the wanted pieces, or a digest for each of their windows."""
    lists = wanted.groupBy("page").agg(F.collect_list(F.struct("start", "length", "bin")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for whole in batches:
            for batch in slices(whole, 2):
                words, counts = word_hashes(batch.column(2))
                begins = np.cumsum(counts) - counts
                own = batch.column(3)
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                start, length, bins = (own.flatten().field(i).to_numpy() for i in range(3))
                if windows:
                    every = np.repeat(np.arange(len(start)), length - WINDOW + 1)
                    steps = np.arange(len(every)) - np.searchsorted(every, every)
                    text, start = text[every], start[every] + steps
                    at = start + begins[text]
                    out = {"window": windows_digests(words, at, at + WINDOW).view(np.int64)}
                else:
                    at = start + begins[text]
                    out = {"bin": bins, "words": [words[a : a + n].tobytes() for a, n in zip(at.tolist(), length.tolist())]}
                rows = pa.array(text)
                yield out | {"doc_id": batch.column(0).take(rows), "page": batch.column(1).take(rows), "start": start.astype(np.int32)}

    schema = "doc_id long, page long, start int, " + ("window long" if windows else "bin long, words binary")
    return in_batches(texts.join(lists, "page").select("doc_id", "page", "text", "wanted"), run, schema)


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, page, text. All joins with texts are by ``page`` alone, so that Spark deals the texts out once for all of them."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("page"), "text")


def _repeats(texts: DataFrame, group_words: int) -> DataFrame:
    every = keep(pieces(texts), "pieces")
    shared = every.groupBy("prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("prefix")
    several = keep(every.join(shared, "prefix", "left_semi"), "shared-pieces")
    # the least document of a piece is looked up by piece and document, so that a piece of many documents is spread over all tasks
    least = keep(several.groupBy("prefix", "digest").agg(F.min("doc_id").alias("doc_id"), F.max("length").alias("words")), "least-documents")
    marked = keep(several.join(least.select("prefix", "digest", "doc_id", F.lit(True).alias("first")), ["prefix", "digest", "doc_id"], "left")
                  .select("doc_id", "page", "start", "length", "prefix", "first"), "marked-pieces")
    branching = keep(least.groupBy("prefix").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.sum("words").alias("words")).where("a < b").select("prefix", "words"), "prefixes")
    total = branching.where(F.col("words") <= group_words).agg(F.sum("words")).first()[0] or 0
    bins = -(-total // group_words) or 1
    leaves = keep(marked.where("first").join(branching, "prefix").select(
        "page", "start", "length", "words", F.pmod("prefix", F.lit(bins).cast("long")).alias("bin")), "leaves")
    in_memory = _cut(texts, leaves.where(F.col("words") <= group_words), windows=False)
    found = marked.where("first IS NULL").select("doc_id", "page", "start", "length").unionByName(
        in_memory.groupBy("bin").applyInArrow(repeats_in_group, "doc_id long, page long, start int, length int"))
    if branching.where(F.col("words") > group_words).isEmpty():
        return found
    lengthened = _cut(texts, leaves.where(F.col("words") > group_words), windows=True)
    first = lengthened.groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    return found.unionByName(lengthened.join(first, ["window", "doc_id"], "left_anti").select(
        "doc_id", "page", "start", F.lit(WINDOW).alias("length")))


def repeated_passages(docs: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Runs of words covered by windows that also start in a document with a smaller doc_id: doc_id, start, length.

    Runs of one document may overlap. Null ids neither repeat others nor are repeated.
    """
    return _repeats(_texts(docs), group_words).drop("page")


def without_repeats(docs: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Every document without the words that repeat an earlier one: doc_id, n_words, n_removed, kept.

    A word goes if some window of 50 words that covers it also starts in a
    document with a smaller doc_id, whatever is removed there. ``kept`` has
    the others, joined by single spaces. Null texts have no words, and texts
    of fewer than 50 words or without an id lose none. Repeated rows are
    judged alike; other columns are ignored; an empty table gives no rows.
    """
    texts = _texts(docs)
    runs = _repeats(texts, group_words).groupBy("page").agg(F.collect_list(F.struct("start", "length")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for whole in batches:
            for batch in slices(whole, 1):
                kept, sizes, removed = [], [], []
                for text, runs in zip(batch.column(1), batch.column(2)):
                    words = text.as_py().encode("utf-8", "surrogatepass").split() if text.is_valid else []
                    sizes.append(len(words))
                    if runs.is_valid:
                        start, length = (runs.values.field(i).to_numpy() for i in range(2))
                        change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
                    removed.append(sizes[-1] - len(words))
                    kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
                yield {"doc_id": batch.column(0), "n_words": sizes, "n_removed": removed, "kept": kept}

    joined = texts.join(runs, "page", "left").select("doc_id", "text", "runs")
    return in_batches(joined, run, "doc_id long, n_words long, n_removed long, kept string")
