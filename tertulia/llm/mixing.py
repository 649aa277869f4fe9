"""Scoring texts in bits by logistic mixing of hashed-context bit predictors.

A text is its words and an end, spelled bit by bit. Several predictors each
look up, by a hash of their context, how often a 1 followed: after the last
byte, the last two, three and five, and after the whole word so far. Weights
chosen by how well the longest context is known combine them in the logistic
domain; a last table refines the outcome by what really happened after such
predictions.

Contexts stay within a word. So a word costs the same wherever it stands, and
the costs are worked out once per distinct word of the corpus: the vocabulary
with its counts is itself a distributed table. Words that begin alike stand
together there, and a beginning that they share is spelled once for all.

Across words, one more bit is predicted: whether the word follows that
followed most after the last two words, first in the corpus (a hashed table),
else earlier in the same text. Only words for which it doesn't are spelled. So
copies and common passages cost little. What such a bit costs is learned from
how often it held in all texts to learn from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log2, log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.llm.common import broadcast, in_batches, keep

END = b"\n"
BLOCK = 1 << 14
PREDICTORS = 5
GATES = 12
STEPS = 33
LONGEST_RUN = 16
MOST_FOLLOWERS = 1 << 23
FOLLOWER_BLOCKS = 128
FOLLOWER_CELLS = 64
GUESS_CELLS = FOLLOWER_CELLS + 2 * (LONGEST_RUN + 1)
COMMON_WORDS = 200_000
CACHED_WORDS = 400_000
BATCH_BYTES = 10_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case."""
    return text.encode().lower().split() if text else []


def slots_for(distinct: int) -> int:
    """Slots of each predictor's table: a power of two that grows with the root of the vocabulary."""
    return 1 << max(15, round(log2(max(distinct, 1)) / 2 + 10))


@dataclass
class Spelling:
    """Words spelled bit by bit, a beginning that several of them share only once.

    ``places`` holds each bit's place in the table of each predictor;
    ``starts`` names the beginning that each byte of the words ends, eight
    bits for each, and ``own`` the word of that byte.
    """

    places: np.ndarray
    bits: np.ndarray
    starts: np.ndarray
    own: np.ndarray

    def often(self, times: np.ndarray) -> np.ndarray:
        """How often each bit occurs if the words occur so many ``times``."""
        return np.repeat(np.bincount(self.starts, weights=times[self.own], minlength=len(self.bits) // 8), 8)

    def sums(self, costs: np.ndarray, words: int) -> np.ndarray:
        """The sum of its bits' costs for each word."""
        return np.bincount(self.own, weights=costs.reshape(-1, 8).sum(axis=1)[self.starts], minlength=words)


def spell(words: list[bytes], slots: int) -> Spelling:
    """Spell each word and the space or end that closes it, for tables of ``slots``."""
    sizes = np.array([len(w) + (w != END) for w in words], dtype=np.int64)
    own = np.repeat(np.arange(len(words)), sizes)
    flat = np.frombuffer(b"".join(w if w == END else w + b" " for w in words), dtype=np.uint8).astype(np.uint64)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(flat)) - first
    # the hash of the word so far: a polynomial in place, from running sums
    powers = np.multiply.accumulate(np.full(int(sizes.max(initial=0)) + 1, _ODD))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((flat + np.uint64(1)) * powers[place], dtype=np.uint64)])
    _, new, starts = np.unique(sums[1:] - sums[first], return_index=True, return_inverse=True)
    contexts = [(sums[:-1] - sums[first])[new]]
    place, byte, recent = place[new], flat[new], np.zeros(len(new), dtype=np.uint64)
    for back in range(1, 6):
        before = flat[np.maximum(new - back, 0)] + np.uint64(1)
        recent = recent | np.where(place >= back, before, np.uint64(0)) << np.uint64(9 * (back - 1))
        if back != 4:
            contexts.append(recent * np.uint64(0xD6E8FEB86659FD93) + np.uint64(back))
    hashed = np.stack(contexts, axis=1)
    shifts = np.arange(7, -1, -1, dtype=np.uint64)
    bits = (byte[:, None] >> shifts) & np.uint64(1)
    nodes = (byte[:, None] | np.uint64(256)) >> (shifts + np.uint64(1))  # the byte's bits before this one, after a 1
    mixed = (hashed[:, None, :] + nodes[:, :, None] * np.uint64(0xA0761D6478BD642F)) * _ODD
    places = ((mixed >> np.uint64(32)) & np.uint64(slots - 1)).view(np.int64)  # slots is a power of two
    return Spelling(places.reshape(-1, PREDICTORS), bits.reshape(-1).astype(np.float32), starts, own)


def chunks(words: list[bytes]) -> Iterator[slice]:
    """Runs of words of a bounded number of bytes together; one long word may be a run."""
    start, size = 0, 0
    for i, w in enumerate(words):
        if size + len(w) > BATCH_BYTES and i > start:
            yield slice(start, i)
            start, size = i, 0
        size += len(w) + 1
    if start < len(words):
        yield slice(start, len(words))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


@dataclass
class Mixer:
    """Frozen counts of all predictors, the weights of each gate, and the refining table."""

    zeros: np.ndarray
    ones: np.ndarray
    weights: np.ndarray
    refined: np.ndarray
    opinions: np.ndarray | None = None
    gates: np.ndarray | None = None

    def inputs(self, slots: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's opinion in the logistic domain, and the gate, as if these bits weren't counted."""
        own = np.arange(PREDICTORS)
        zeros = np.maximum(self.zeros[own, slots] - (1 - bits)[:, None], 0)
        ones = np.maximum(self.ones[own, slots] - bits[:, None], 0)
        known = np.log2(1 + zeros[:, 0] + ones[:, 0])
        return np.log((ones + 0.02) / (zeros + 0.02)), np.minimum(known, GATES - 1).astype(np.int64)

    def costs(self, words: list[bytes]) -> np.ndarray:
        """Bits of each word, its closing space included."""
        if self.opinions is None:
            self.opinions = np.log((self.ones + 0.02) / (self.zeros + 0.02)).reshape(-1)
            self.gates = np.minimum(np.log2(1 + self.zeros[0] + self.ones[0]), GATES - 1).astype(np.int8)
        size = self.ones.shape[1]
        out, offsets = np.zeros(len(words)), np.arange(PREDICTORS) * size
        for part in chunks(words):
            spelled = spell(words[part], size)
            gate = self.gates[spelled.places[:, 0]].astype(np.int64)
            x = self.opinions[spelled.places + offsets]
            p = self.predict(np.einsum("ij,ij->i", x, self.weights[gate]), gate)
            out[part] = spelled.sums(-np.log2(np.where(spelled.bits > 0, p, 1 - p)), part.stop - part.start)
        return out

    def predict(self, mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Probability of a 1: the mean of the mixed one and what followed such predictions before."""
        step = np.clip(np.round(mixed * 2) + STEPS // 2, 0, STEPS - 1).astype(np.int64)
        return np.clip((_squash(mixed) + self.refined[gate, step]) / 2, 1e-6, 1 - 1e-6)


class Hashes(dict):
    """64-bit hashes of words; remembers at most ``CACHED_WORDS``."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def followers(self, words: list[bytes]) -> np.ndarray:
        """For each word from the third on: slot (23 bits) and check (8) of the two before it, and its own hash (32)."""
        if len(words) < 3:
            return np.zeros(0, dtype=np.uint64)
        own = np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
        context = (own[:-2] * np.uint64(0xA0761D6478BD642F) ^ own[1:-1]) * _ODD
        return ((context >> np.uint64(33)) << np.uint64(32)) | (own[2:] >> np.uint64(32))


def add_equal(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of their counts (by default, how often they occur)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    if counts is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def most_frequent(keys: np.ndarray, counts: np.ndarray, shift: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Of different keys, the one with the highest count for each slot (its bits from ``shift`` on), in order of slots."""
    slots = keys >> shift
    order = np.lexsort((keys, -counts, slots))
    keys, counts, slots = keys[order], counts[order], slots[order]
    best = np.concatenate([[True], slots[1:] != slots[:-1]]) if len(keys) else np.zeros(0, dtype=bool)
    return keys[best], counts[best]


def pack(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte: first the lowest of each, at last the highest, which compress well if most are small."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()


def unpack(packed: memoryview | bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


@dataclass
class Followers:
    """The word that followed most after each pair of words."""

    words: np.ndarray
    checks: np.ndarray
    counts: np.ndarray

    def foretold(self, keys: np.ndarray, learned: bool) -> tuple[np.ndarray, np.ndarray]:
        """For each key: the class of the guess (-1 without one), and whether it was right.

        The own occurrence of a text that was ``learned`` doesn't count.
        """
        slots = (keys >> np.uint64(64 - len(self.words).bit_length())).astype(np.int64)
        right = self.words[slots] == (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        seen = self.counts[slots].astype(np.int64) - (right & learned)
        guess = (self.checks[slots] == ((keys >> np.uint64(32)) & np.uint64(255)).astype(np.uint8)) & (seen > 0)
        right &= guess
        held = np.concatenate([[0], right[:-1]]) + 2 * np.concatenate([[0, 0], right[:-2]])[: len(right)] if len(right) else 0
        return np.where(guess, np.minimum(seen, 7) * 4 + held, -1), right


def learn_followers(docs: DataFrame, learn_from: str, tokens: int) -> Followers:
    """Count what follows each pair of words in all rows to learn from.

    The table has a slot for every token, up to ``MOST_FOLLOWERS``; pairs that
    share one leave it to the most frequent, once all are counted.
    """
    bits = min(max(14, tokens.bit_length()), MOST_FOLLOWERS.bit_length() - 1)
    size, shift = 1 << bits, np.uint64(63 - bits)
    blocks = max(FOLLOWER_BLOCKS, 1 << (tokens >> 20).bit_length())  # about a million pairs in each
    edges = np.arange(1, blocks, dtype=np.uint64) << np.uint64(64 - blocks.bit_length())

    def blocks_of(waiting: list[np.ndarray]) -> dict:
        keys, counts = add_equal(np.concatenate(waiting))
        ends = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        cut = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        return {"block": [i for i, _ in cut], "keys": [pack(np.diff(keys[c], prepend=np.uint64(0))) for _, c in cut],
                "counts": [pack(counts[c].astype(np.uint32)) for _, c in cut]}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hashes, waiting, met = Hashes(), [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                waiting.append(hashes.followers(words_of(text)))
                met += len(waiting[-1])
                if met > 4_000_000:
                    yield blocks_of(waiting)
                    waiting, met = [], 0
        if met:
            yield blocks_of(waiting)

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = most_frequent(*add_equal(
            np.concatenate([np.cumsum(unpack(x.as_buffer(), np.uint64), dtype=np.uint64) for x in table["keys"]]),
            np.concatenate([unpack(x.as_buffer(), np.uint32) for x in table["counts"]]).astype(np.int64)), shift)
        out = {"block": [table["block"][0].as_py()], "keys": [keys.tobytes()], "counts": [np.minimum(counts, 255).astype(np.uint8).tobytes()]}
        return pa.table(out, schema=table.schema)

    schema = "block int, keys binary, counts binary"
    rows = in_batches(docs.where(learn_from).where("text is not null").select("text"), count, schema)
    table = Followers(np.zeros(size, np.uint32), np.zeros(size, np.uint8), np.zeros(size, np.uint8))
    for row in rows.groupBy("block").applyInArrow(merge, schema).toLocalIterator():  # at most MOST_FOLLOWERS in all
        keys = np.frombuffer(row["keys"], dtype=np.uint64)
        slots = (keys >> shift).astype(np.int64)
        table.words[slots] = keys & np.uint64(0xFFFFFFFF)
        table.checks[slots] = (keys >> np.uint64(32)) & np.uint64(255)
        table.counts[slots] = np.frombuffer(row["counts"], dtype=np.uint8)
    return table


def vocabulary(docs: DataFrame, learn_from: str) -> DataFrame:
    """How often each word occurs in the rows to learn from, for the words of all rows.

    Words that begin alike stand together, but such groups in no particular
    order: weights learned from words in alphabetical order would suit the last.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        seen, other = Counter(), set()

        def out() -> dict:
            words = list(seen) + [w for w in other if w not in seen]
            return {"word": words, "n": [seen[w] for w in words]}

        for batch in batches:
            for text, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                if learn:
                    seen.update(words)
                    seen[END] += 1
                else:
                    other.update(words)
                if len(seen) + len(other) > CACHED_WORDS:
                    yield out()
                    seen.clear()
                    other.clear()
        yield out()

    rows = in_batches(docs.select("text", F.expr(learn_from).alias("learn")), count, "word binary, n long")
    return keep(rows.groupBy("word").agg(F.sum("n").alias("n")).sortWithinPartitions(
        F.xxhash64(F.substring("word", 1, 4)), "word"), "vocabulary")


def unpredicted(words: list[bytes], told: list[bool] | None = None) -> tuple[list[bytes], np.ndarray]:
    """The words that neither the corpus (``told``, from the third on) nor the text's own repetitions foretell; and, by held length, how often they broke or held."""
    met = np.zeros((LONGEST_RUN + 1, 2), dtype=np.int64)
    broken, held = [0] * (LONGEST_RUN + 1), [0] * (LONGEST_RUN + 1)
    last: dict[tuple[bytes, bytes], bytes] = {}
    left, run = words[:2], 0
    known, add = last.get, left.append
    for context, w, given in zip(zip(words, words[1:]), words[2:], told or repeat(False)):
        if given:
            last[context] = w
            continue
        guess = known(context)
        if guess is None:
            add(w)
            run = 0
        elif guess == w:
            held[run] += 1
            run += run < LONGEST_RUN
            continue
        else:
            broken[run] += 1
            add(w)
            run = 0
        last[context] = w
    met[:, 0], met[:, 1] = broken, held
    return left, met


def train(words: DataFrame, size: int) -> Mixer:
    """Count every predictor's contexts over all words, then learn weights and refinement.

    The tables have ``size`` slots for each predictor and count the whole corpus.
    The weights, too, are fitted to every word as often as it occurs: each part
    of the vocabulary learns online, leaving the word at hand out of the
    counts, and the parts' weights are averaged by the bits they saw.
    """
    known = words.where("n > 0")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tables = np.zeros(PREDICTORS * size * 2, dtype=np.float32)
        offsets = np.arange(PREDICTORS) * size
        for batch in batches:
            spelled, times = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for part in chunks(spelled):
                found = spell(spelled[part], size)
                places = (found.places + offsets) * 2 + found.bits[:, None].astype(np.int64)
                np.add.at(tables, places.reshape(-1), np.repeat(found.often(times[part]).astype(np.float32), PREDICTORS))
        for i, block in enumerate(tables.reshape(-1, BLOCK)):
            yield {"block": [i], "counts": [pack(block)]}

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, dtype=np.float64)
        for counts in table["counts"]:
            total += unpack(counts.as_buffer(), np.float32)
        return pa.table({"block": [table["block"][0].as_py()], "counts": [total.astype(np.float32).tobytes()]}, schema=table.schema)

    schema = "block int, counts binary"
    blocks = in_batches(known, count, schema).groupBy("block").applyInArrow(add, schema)
    both = np.zeros((PREDICTORS * size * 2 // BLOCK, BLOCK), dtype=np.float32)
    for row in blocks.toLocalIterator():  # as many as the table has blocks
        both[row["block"]] = np.frombuffer(row["counts"], dtype=np.float32)
    zeros, ones = both.reshape(PREDICTORS, size, 2).transpose(2, 0, 1).copy()
    start = Mixer(zeros, ones,
                  np.full((GATES, PREDICTORS), 0.3, dtype=np.float32), np.zeros((GATES, STEPS), dtype=np.float32))
    shared = broadcast(words.sparkSession, start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own_mixer, weights = shared.value, shared.value.weights.astype(np.float64)
        hits, seen = np.zeros((GATES, STEPS)), np.zeros((GATES, STEPS))
        curve = np.tile(np.eye(PREDICTORS) * 50, (GATES, 1, 1))
        for batch in batches:
            spelled, times = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for part in chunks(spelled):
                found = spell(spelled[part], size)
                bits, often = found.bits, found.often(times[part])
                x, gate = own_mixer.inputs(found.places, bits)
                mixed = np.einsum("ij,ij->i", x, weights[gate])
                p = _squash(mixed)
                error, sure = often * (bits - p), often * p * (1 - p)
                for k in np.unique(gate):  # an online Newton step for the weights of each gate met
                    at = gate == k
                    curve[k] += (x[at] * sure[at, None]).T @ x[at]
                    weights[k] += np.linalg.solve(curve[k], x[at].T @ error[at])
                step = np.clip(np.round(mixed * 2) + STEPS // 2, 0, STEPS - 1).astype(np.int64)
                at = gate * STEPS + step
                hits += np.bincount(at, weights=bits * often, minlength=GATES * STEPS).reshape(GATES, STEPS)
                seen += np.bincount(at, weights=often, minlength=GATES * STEPS).reshape(GATES, STEPS)
        total = float(seen.sum())
        if total:
            yield {"name": np.arange(GATES * (PREDICTORS + 2 * STEPS)), "share": np.full(GATES * (PREDICTORS + 2 * STEPS), total),
                   "value": np.concatenate([weights.reshape(-1), hits.reshape(-1), seen.reshape(-1)])}

    parts = in_batches(known, learn, "name int, share double, value double").groupBy("name").agg(
        (F.sum(F.col("share") * F.col("value")) / F.sum("share")).alias("mean"), F.sum("value").alias("sum"))
    learned = {r["name"]: r for r in parts.collect()}  # one for each weight and cell
    shared.destroy()
    if learned:
        n = GATES * PREDICTORS
        start.weights = np.array([learned[i]["mean"] for i in range(n)], dtype=np.float32).reshape(GATES, PREDICTORS)
        hits, seen = (np.array([learned[n + k * GATES * STEPS + i]["sum"] for i in range(GATES * STEPS)]) for k in (0, 1))
        even = np.tile(_squash((np.arange(STEPS) - STEPS // 2) / 2), GATES)
        start.refined = ((hits + 2 * even) / (seen + 2)).reshape(GATES, STEPS).astype(np.float32)
    return start


def guess_counts(column: pa.Array) -> np.ndarray:
    """For each text: how often each kind of guess failed or held, those from the corpus first, then the text's own."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(len(column), GUESS_CELLS)


def guess_prices(texts: DataFrame) -> np.ndarray:
    """Bits that it costs to say that a guess of each kind failed or held, from the ``guesses`` of all texts given."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            met = guess_counts(batch.column(0)).sum(axis=0)
            yield {"cell": np.arange(len(met)), "n": met}

    met = np.zeros(GUESS_CELLS)
    for row in in_batches(texts.select("guesses"), add, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        met[row["cell"]] = row["n"]
    met = met.reshape(-1, 2) + 0.5
    return -np.log2(met / met.sum(axis=1, keepdims=True)).reshape(-1)


def score_texts(docs: DataFrame, learn_from: str) -> DataFrame:
    """Log10 probability of every whole text, beside that of independent words.

    ``learn_from`` is an SQL condition on the rows to learn from. Rows: doc_id;
    n_tokens (words and the end); n_known (those met in learning); train_tokens;
    base_score, the sum of log10((c + 0.1) / (N + 0.1 (V + 1))) over tokens;
    score, the mixed predictors'; bits_per_byte. A null text is an empty one:
    only its end. Rows that share an id are scored each.
    """
    counts = vocabulary(docs, learn_from)
    total, distinct = counts.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    total, distinct = int(total or 0), int(distinct or 0)
    model = train(counts, slots_for(distinct))
    mixer = broadcast(docs.sparkSession, model)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"word": batch.column(0), "n": batch.column(1), "bits": mixer.value.costs(batch.column(0).to_pylist())}

    priced = keep(in_batches(counts, price, "word binary, n long, bits double").withColumn("key", F.xxhash64("word")), "priced-words")
    common = priced.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word", "n", "bits").toArrow()
    known = dict(zip(common["word"].to_pylist(), zip(common["n"].to_pylist(), common["bits"].to_pylist())))
    end = known.get(END) or (0, float(model.costs([END])[0]))
    mixer.destroy()
    floor = log10(total + 0.1 * (distinct + 1))
    shared = broadcast(docs.sparkSession, (known, learn_followers(docs, learn_from, total)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """One row per text with its common words, and one for each of its rare ones."""
        (table, followers), hashes = shared.value, Hashes()
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                rows: list[tuple] = []
                for row, doc_id, text, learned in zip(*(c.to_pylist() for c in batch.columns)):
                    words = words_of(text)
                    kind, right = followers.foretold(hashes.followers(words), bool(learned))
                    left, met = unpredicted(words, right.tolist())
                    n_known, base, bits = int(end[0] > 0), log10(end[0] + 0.1), end[1]
                    guesses = np.concatenate([np.bincount((2 * kind + right)[kind >= 0], minlength=FOLLOWER_CELLS), met.reshape(-1)])
                    rare: dict[bytes, list[int]] = {}
                    for w, n in Counter(words).items():
                        if (found := table.get(w)) is None:
                            rare[w] = [n, 0]
                        else:
                            n_known += n * (found[0] > 0)
                            base += n * log10(found[0] + 0.1)
                    for w, n in Counter(left).items():
                        if (found := table.get(w)) is None:
                            rare[w][1] = n
                        else:
                            bits += n * found[1]
                    rows.append((row, doc_id, len((text or "").encode()), None, 0, 0, len(words) + 1, n_known, base, bits, bool(learned), guesses.tobytes()))
                    rows += [(row, None, 0, w, n, spelled, 0, 0, 0.0, 0.0, None, None) for w, (n, spelled) in rare.items()]
                yield dict(zip(("row", "doc_id", "size", "word", "times", "spelled", "n_tokens", "n_known", "base", "bits", "learned", "guesses"), map(list, zip(*rows))))

    parts = in_batches(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text", F.expr(learn_from).alias("learned")), add_up,
        "row long, doc_id long, size long, word binary, times int, spelled int, n_tokens long, n_known long, base double, bits double, learned boolean, guesses binary",
    ).withColumn("key", F.xxhash64("word")).drop("word")
    parts = keep(parts, "text-parts")
    shared.destroy()
    texts = parts.where("times = 0")
    prices = guess_prices(texts.where("learned"))

    def add_guesses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {c: batch.column(c) for c in sums_of} | {"bits": batch.column("bits").to_numpy() + guess_counts(batch.column("guesses")) @ prices}

    rare = parts.where("times > 0").join(priced.select("key", "n", F.col("bits").alias("each")), "key").select(
        "row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).cast("long").alias("n_known"),
        (F.col("times") * F.log10(F.col("n") + 0.1)).alias("base"), (F.col("spelled") * F.col("each")).alias("bits"))
    sums_of = ["row", "doc_id", "size", "n_tokens", "n_known", "base"]
    sums = in_batches(texts.select(*sums_of, "bits", "guesses"), add_guesses,
                      "row long, doc_id long, size long, n_tokens long, n_known long, base double, bits double").unionByName(rare).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("size", "n_tokens", "n_known", "base", "bits")])
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * floor).alias("base_score"), (-F.col("bits") / log2(10)).alias("score"),
        (F.col("bits") / F.greatest("size", F.lit(1))).alias("bits_per_byte"))
