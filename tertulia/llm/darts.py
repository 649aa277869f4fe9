"""Near duplicates by DartMinHash signatures and banded joins.

A text is a weighted set of word shingles. Darts are thrown by hash at the
region that each element spans (its weight by time), as many as fill all
coordinates of a signature whatever the set's size; each coordinate keeps its
earliest dart. Two sets agree in a coordinate with the probability of their
weighted Jaccard similarity.

Texts that agree in a whole band of coordinates meet in a bucket. Bands are
wide, so that texts well below the threshold seldom meet, and share
coordinates, so that signatures stay short. Each text is paired with one
leader of the bucket first, the one that meets most others, which is the
likeliest to be what they were copied from; every likely pair's similarity
is worked out exactly from the shingles, and what is linked shares a class.
Buckets that still hold several classes go on with new and more leaders, until
no two members of different classes are left uncompared. Most members share a
class early, so that few pairs of a large group are ever compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tertulia.llm.common import broadcast, in_batches, keep

WORDS = 5
SIMILARITY = 0.8
COORDINATES = 96
BAND_ROWS = 6
#: The coordinates of each band, chosen once at random: 40 bands find 99.9 % of the pairs at the threshold, half of those at 0.5.
BANDS = [np.random.default_rng(i).permutation(COORDINATES)[:BAND_ROWS].tolist() for i in range(40)]
FIRST_BLOCK, LARGEST_BLOCK = 16, 512
CHUNK = 512
CACHED_WORDS = 500_000
MAP_BITS = 1 << 25
#: Agreeing coordinates of a likely pair: six standard errors below the threshold; the exact test follows.
LEAST_AGREEING = int(COORDINATES * SIMILARITY - 6 * (COORDINATES * SIMILARITY * (1 - SIMILARITY)) ** 0.5)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a finalizer of shifts and products)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(WORDS, len(hashes))
    out = np.full(len(hashes) - size + 1, np.uint64(size))
    for i in range(size):
        out = _mix(out * _ODD + hashes[i : len(hashes) - size + 1 + i])
    return out


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, sets: int) -> np.ndarray:
    """Signatures of many weighted sets at once, as a matrix of 32-bit dart names.

    ``elements`` are 64-bit hashes, each once per set, with whole weights of 1
    or more. The darts of an element's unit of weight come at hashed times, one
    per unit of time on average. A set of total weight w is watched for so long that
    k (ln k + 2) darts are expected; one left with an empty coordinate is
    watched twice as long. Sets without elements have zeros.
    """
    out = np.zeros((sets, COORDINATES), dtype=np.uint32)
    unit = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
    slots = _mix(np.repeat(elements, weights) + unit.astype(np.uint64) * _ODD)
    owners = np.repeat(owners, weights)
    total = np.bincount(owners, minlength=sets)
    until = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(total, 1)
    open_sets = total > 0
    while open_sets.any():
        here = open_sets[owners]
        slot, owner = slots[here], owners[here]
        time, darts = np.zeros(len(slot)), []
        turn = np.uint64(0)
        while len(slot):
            turn += np.uint64(1)
            thrown = _mix(slot + turn * np.uint64(0xD1342543DE82EF95))
            time = time - np.log(((thrown >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
            hit = time < until[owner]
            slot, owner, time, thrown = slot[hit], owner[hit], time[hit], thrown[hit]
            darts.append((time, owner, _mix(thrown ^ _ODD)))
        time, owner, name = (np.concatenate(x) for x in zip(*darts))
        last_first = np.argsort(-time, kind="stable")  # the earliest is written last and stays
        owner, name = owner[last_first], name[last_first]
        place = (name >> np.uint64(32)) % np.uint64(COORDINATES)
        out[owner, place] = (name & np.uint64(0xFFFFFFFF)) | np.uint64(1)
        open_sets &= (out == 0).any(axis=1)
        until = until * 2
    return out


class WordHashes(dict):
    """64-bit hashes of words; remembers at most ``CACHED_WORDS``."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        return found

    def of(self, text: str | None) -> np.ndarray:
        words = text.lower().split() if text else []
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def sign(docs: DataFrame, key: str, counted: bool = False) -> DataFrame:
    """key, doc_id, digest of the word sequence (null without words) and signature of every text.

    Each different shingle weighs one, which makes the similarity that of
    sets; with ``counted`` it weighs as often as it occurs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        known = WordHashes()
        for whole in batches:
            for i in range(0, whole.num_rows, 250):
                batch = whole.slice(i, 250)
                hashes = [known.of(t) for t in batch.column(1).to_pylist()]
                sets = [np.unique(shingles(h), return_counts=True) for h in hashes]
                sizes = [len(e) for e, _ in sets]
                weights = np.concatenate([n if counted else np.ones_like(n) for _, n in sets])
                found = signatures(np.concatenate([e for e, _ in sets]), weights, np.repeat(np.arange(len(sets)), sizes), len(sets))
                more = {"doc_id": batch.column(2)}
                yield more | {key: batch.column(0), "signature": [s.tobytes() for s in found], "digest": [
                    hashlib.blake2b(h.tobytes(), digest_size=16).digest() if len(h) else None for h in hashes]}

    return in_batches(docs.select(key, "text", "doc_id"), run, f"{key} long, doc_id long, digest binary, signature binary")


def shingle_sets(docs: DataFrame, key: str) -> DataFrame:
    """key and the sorted 64-bit hashes of each text's different shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        known = WordHashes()
        for whole in batches:
            for i in range(0, whole.num_rows, 250):
                batch = whole.slice(i, 250)
                yield {key: batch.column(0), "shingles": [np.unique(shingles(known.of(t))).tobytes() for t in batch.column(1).to_pylist()]}

    return in_batches(docs.select(key, "text"), run, f"{key} long, shingles binary")


def agreeing(a: bytes, b: bytes) -> int:
    """Coordinates in which two signatures agree."""
    return int((np.frombuffer(a, dtype=np.uint32) == np.frombuffer(b, dtype=np.uint32)).sum())


def jaccard(a: bytes, b: bytes) -> float:
    """Similarity of two sorted sets of 64-bit hashes."""
    x, y = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return 0.0
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(len(x) + len(y) - both, 1)


def _pairs_that(pairs: DataFrame, table: DataFrame, value: str, test) -> DataFrame:
    """Pairs (a, b) of which ``test`` holds for both sides' ``value``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            good = [test(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3))]
            left = batch.filter(pa.array(good, type=pa.bool_()))
            yield {"a": left.column(0), "b": left.column(1)}

    one = pairs.join(table.select(F.col("node").alias("a"), F.col(value).alias("x")), "a")
    both = one.join(table.select(F.col("node").alias("b"), F.col(value).alias("y")), "b")
    return in_batches(both.select("a", "b", "x", "y"), run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """node and its component, the least node that it is linked with, for all nodes that have a link.

    Every node takes the least label around it, then its label's label, until
    nothing changes: chains shorten by half or more each time.
    """
    both = keep(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component"))
    labels = keep(labels, "components")
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(around, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        now = keep(nearer.join(jump, "component", "left").select(
            "node", F.least("component", "beyond").alias("component"), "old"), "components")
        labels = now.select("node", "component")
        if now.where("component != old").isEmpty():
            return labels


def _merge_classes(linked: DataFrame, links: DataFrame) -> DataFrame:
    """node and component after further links: only the classes at their ends are searched for what belongs together."""
    ends = keep(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")), "link-ends")
    between = links.join(ends.select(F.col("node").alias("a"), F.col("component").alias("x")), "a").join(
        ends.select(F.col("node").alias("b"), F.col("component").alias("y")), "b").where("x != y").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    merged = components(between).select(F.col("node").alias("component"), F.col("component").alias("now"))
    every = linked.unionByName(ends.join(linked, "node", "left_anti"))
    return keep(every.join(merged, "component", "left").select("node", F.coalesce("now", "component").alias("component")), "classes-so-far")


def _band(i: int) -> Column:
    return F.xxhash64(F.lit(i), *[F.substring("signature", 4 * c + 1, 4) for c in BANDS[i]])


def _possibly_in(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Docs whose ``row`` may be among ``rows``: a bitmap of fixed size spares most others the shuffle."""
    bit = F.pmod("row", F.lit(MAP_BITS))
    words = rows.groupBy((bit / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(row, {MAP_BITS}) % 64 as int))")).alias("bits")).toArrow()
    marks = np.zeros(MAP_BITS // 64, dtype=np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = broadcast(docs.sparkSession, marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy() % MAP_BITS
            yield batch.filter(pa.array((shared.value[place // 64] >> (place % 64)) & 1 == 1))

    return docs.select("row", "doc_id", "text").mapInArrow(run, "row long, doc_id long, text string")


def _similar(rows: DataFrame, likely: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts' similarity reaches the threshold."""
    return _pairs_that(likely, _sets_of(rows, likely.select(F.explode(F.array("a", "b")).alias("row"))), "shingles", lambda x, y: jaccard(x, y) >= SIMILARITY)


def _sets_of(rows: DataFrame, some: DataFrame) -> DataFrame:
    """node and shingles of the rows whose ``row`` is among ``some``."""
    needed = keep(some.distinct(), "texts-to-compare")
    texts = _possibly_in(rows, needed).join(needed, "row", "left_semi").dropDuplicates(["row"])
    return keep(shingle_sets(texts, "row").withColumnRenamed("row", "node"), "shingles")


def _undecided(members: DataFrame, linked: DataFrame) -> DataFrame:
    """bucket, node, crowd, component and n, the bucket's size, for members of buckets that hold several classes."""
    now = members.select("bucket", "node", "crowd").join(linked, "node", "left").select(
        "bucket", "node", "crowd", F.coalesce("component", "node").alias("component"))
    several = now.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low != high").select("bucket", "n")
    return keep(now.join(several, "bucket"), "undecided")


def _next_leaders(members: DataFrame, block: int) -> DataFrame:
    """About ``block`` members of each bucket, all of a smaller one.

    The member with the largest crowd, those it meets over all its buckets, is
    among them: it is the likeliest to be what the others were copied from.
    """
    slot = F.when(F.col("n") <= block, F.col("node")).otherwise(F.pmod(F.xxhash64("node"), F.lit(block)))
    first = F.max(F.struct("crowd", "node", "component")).alias("first")
    return keep(members.groupBy("bucket", "n", slot.alias("slot")).agg(first).select(
        "bucket", "first.*", "n"), "leaders")


def _links_with(leaders: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar pairs (a, b) that link the classes of leaders and members of their buckets.

    A large bucket's members are dealt over chunks, each of which gets all
    leaders. Within a chunk classes merge at once, so that it gives fewer
    pairs than it has texts.
    """

    def run(chunk: pa.Table) -> pa.Table:
        crowd, node, component = (chunk[c].to_numpy() for c in ("crowd", "node", "component"))
        component, sets = component.copy(), chunk["shingles"].to_pylist()
        signed = np.frombuffer(b"".join(chunk["signature"].to_pylist()), dtype=np.uint32).reshape(-1, COORDINATES)
        links = []
        for i in np.argsort(-crowd, kind="stable")[: np.count_nonzero(crowd)]:
            apart = np.flatnonzero(component != component[i])
            for j in apart[(signed[apart] == signed[i]).sum(axis=1) >= LEAST_AGREEING]:
                if component[j] != component[i] and jaccard(sets[i], sets[j]) >= SIMILARITY:
                    links.append(sorted((int(node[i]), int(node[j]))))
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    dealt = members.join(leaders.select("bucket", "node"), ["bucket", "node"], "left_anti").select(
        "bucket", F.pmod(F.xxhash64("node"), chunks).cast("int").alias("chunk"), "node", "component", F.lit(0).cast("long").alias("crowd"))
    sent = leaders.select("bucket", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"), "node", "component", "crowd")
    return keep(dealt.unionByName(sent).join(texts, "node").groupBy("bucket", "chunk").applyInArrow(run, "a long, b long"), "similar-pairs")


def _row() -> Column:
    """A row's key, from id and text: the same in every scan, however the files are split."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _classes(docs: DataFrame) -> DataFrame:
    """row, doc_id and class, the key of one row of the class, for every row."""
    rows = docs.select(_row().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = keep(sign(rows, "row"), "signatures")
    # one node for each different word sequence; copies need no further comparison
    alike = keep(signed.groupBy(F.coalesce("digest", F.col("row").cast("string").cast("binary")).alias("digest")).agg(
        F.min("row").alias("node")), "different-texts")
    nodes = signed.where("digest is not null").join(alike.select(F.col("node").alias("row")), "row", "left_semi").select(
        F.col("row").alias("node"), "signature").dropDuplicates(["node"])
    nodes = keep(nodes, "text-signatures")
    bands = nodes.select("node", F.explode(F.array(*[_band(i) for i in range(len(BANDS))])).alias("bucket"))
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = keep(bands.join(sizes, "bucket"), "shared-buckets")
    crowds = shared.groupBy("node").agg(F.sum("n").alias("crowd"))
    shared = keep(shared.select("bucket", "node").join(crowds, "node"), "crowds")
    # one leader a bucket: members of a large group mostly share it, and what it doesn't link is compared below
    leaders = shared.groupBy("bucket").agg(F.max(F.struct("crowd", "node"))["node"].alias("leader"))
    met = keep(shared.join(leaders, "bucket").where("node != leader"), "led-buckets")
    pairs = keep(met.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct(), "candidate-pairs")
    likely = keep(_pairs_that(pairs, nodes, "signature", lambda x, y: agreeing(x, y) >= LEAST_AGREEING), "likely-pairs")
    linked = components(_similar(rows, likely))
    left, block = _undecided(met, linked), FIRST_BLOCK
    if not left.isEmpty():
        texts = keep(_sets_of(rows, left.select(F.col("node").alias("row"))).join(nodes, "node"), "undecided-texts")
    while not left.isEmpty():
        leaders = _next_leaders(left, block)
        links = _links_with(leaders, left, texts)
        if not links.isEmpty():
            linked = _merge_classes(linked, links)
        left = _undecided(left.join(leaders, ["bucket", "node"], "left_anti"), linked)
        block = min(8 * block, LARGEST_BLOCK)
    classes = alike.join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("class"))
    return keep(signed.select("row", "doc_id", F.coalesce("digest", F.col("row").cast("string").cast("binary")).alias("digest")).join(
        classes, "digest").select("row", "doc_id", "class"), "classes")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id and class_id of every document: one row each.

    Documents share a class if a chain of texts links them, each with a
    Jaccard similarity of ``SIMILARITY`` or more to the next, over runs of five lower-case
    words (a shorter text is one run). class_id is the class's least doc_id.
    A text without a word, or null, is like no other. Repeated rows share a
    class. A class in which only null ids occur has a null class_id.
    """
    members = _classes(docs)
    return members.join(members.groupBy("class").agg(F.min("doc_id").alias("class_id")), "class").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near copies, with all columns; which one, its hash decides."""
    key = "_row"
    while key in docs.columns:
        key = f"_{key}"
    chosen = _classes(docs).select(F.col("class").alias(key)).distinct()
    return docs.withColumn(key, _row()).join(chosen, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
