"""Packing documents into training sequences of a fixed number of tokens.

Both packers read a partition's documents in turn, gather a few million
tokens, pack these, and go on: no text is shuffled, memory doesn't grow with
the partition, and a lost task repeats only its own partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tertulia.llm.common import broadcast, in_batches
from tertulia.llm.encoding import encoder, load_tokenizer

GROUP_TOKENS = 2_000_000
QUADRATIC = 1 / 4096  # attention's cost of a token per earlier token, against 1 for all else


def attention_cost(length: np.ndarray) -> np.ndarray:
    """Cost of a document in a sequence: linear in its tokens, plus quadratic for attention among them."""
    return length + QUADRATIC * np.square(length, dtype=np.float64)


def balanced_pieces(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to sequences: (document, start, length, sequence, offset) of each piece.

    Room is made for exactly all tokens: full sequences, then ones of falling
    powers of two for the rest, so nothing is padded. Documents go in order
    of falling cost, each whole to the cheapest sequence with room for it;
    those longer than a sequence fill whole ones first. What fits nowhere
    whole is cut to fill the gaps, largest first.
    """
    total = int(lengths.sum())
    rest = total % capacity
    room = np.array([capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1])
    used, cost = np.zeros_like(room), np.zeros(len(room))
    pieces, waiting = [], []

    def put(doc: int, start: int, length: int, seq: int) -> None:
        pieces.append((doc, start, length, seq, int(used[seq])))
        used[seq] += length
        room[seq] -= length
        cost[seq] += attention_cost(np.int64(length))

    starts = np.zeros(len(lengths), dtype=np.int64)
    full = 0
    for doc in np.flatnonzero(lengths >= capacity):
        while lengths[doc] - starts[doc] >= capacity:
            put(int(doc), int(starts[doc]), capacity, full)
            starts[doc] += capacity
            full += 1
    left = lengths - starts
    for doc in np.argsort(-attention_cost(left), kind="stable"):
        if not left[doc]:
            break
        fits = np.where(room >= left[doc], cost, np.inf)
        seq = int(fits.argmin()) if len(fits) else 0
        if np.isfinite(fits[seq]):
            put(int(doc), int(starts[doc]), int(left[doc]), seq)
        else:
            waiting.append(int(doc))
    gaps = iter(np.argsort(-room, kind="stable"))
    seq = int(next(gaps, 0))
    for doc in waiting:
        while left[doc]:
            if not room[seq]:
                seq = int(next(gaps))
            take = int(min(left[doc], room[seq]))
            put(doc, int(starts[doc]), take, seq)
            starts[doc] += take
            left[doc] -= take
    return pieces


class BestFit:
    """Open sequences by free room, in a segment tree over the amounts of room.

    A node tells whether any sequence below it is open, so the tightest
    sequence with room for a piece is found in the logarithm of the capacity.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, seq: int, room: int) -> None:
        self.at[room].append(seq)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least room of at least ``length``, with its room."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing more below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return self.at[room].pop(), room

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1


def best_fit_pieces(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing: (document, start, length, sequence, offset) of each piece.

    Documents longer than a sequence are first cut into whole sequences and a
    rest; each piece then goes, longest first, where it leaves the least room.
    """
    cut = [
        (min(capacity, int(n) - s), doc, s) for doc, n in enumerate(lengths) for s in range(0, int(n), capacity)
    ]
    cut.sort(key=lambda x: (-x[0], x[1], x[2]))
    tree, pieces, sequences = BestFit(capacity), [], 0
    for length, doc, start in cut:
        found = tree.take(length)
        if found is None:
            found = (sequences, capacity)
            sequences += 1
        seq, room = found
        pieces.append((doc, start, length, seq, capacity - room))
        if room > length:
            tree.add(seq, room - length)
    return pieces


def _pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, schema: str,
    pack: Callable[[list, list[bytes], int], tuple[dict, int]],
) -> DataFrame:
    spec = broadcast(docs.sparkSession, load_tokenizer(tokenizer_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own, seq = encoder(spec.value, by_rank=True), TaskContext.get().partitionId() << 32
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                doc_ids += part.column(0).to_pylist()
                ids += (new := [x + end for x in own.encode(part.column(1).to_pylist())])
                size += sum(map(len, new)) // 4
                if size >= GROUP_TOKENS:
                    out, n = pack(doc_ids, ids, seq)
                    yield out
                    seq, doc_ids, ids, size = seq + n, [], [], 0
        if ids:
            yield pack(doc_ids, ids, seq)[0]

    return in_batches(docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text"), work, schema)


def pack_balanced(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of nearly equal attention cost; one row per piece.

    A document is its text's ids and ``end_id``; a null or empty text is that
    id alone. Rows: doc_id, start (ids of the document before the piece),
    length, ids_crc32 (of the piece's little-endian 32-bit ids), doc_tokens,
    sequence_id and offset there. Repeated rows and null ids are documents of
    their own; other columns are ignored; no rows give no sequences.
    """

    def pack(doc_ids: list, ids: list[bytes], first: int) -> tuple[dict, int]:
        pieces = balanced_pieces(np.array([len(x) // 4 for x in ids], dtype=np.int64), capacity)
        doc, start, length, seq, offset = zip(*pieces)
        return {
            "doc_id": [doc_ids[d] for d in doc], "start": start, "length": length,
            "ids_crc32": [zlib.crc32(memoryview(ids[d])[4 * s : 4 * (s + n)]) for d, s, n in zip(doc, start, length)],
            "doc_tokens": [len(ids[d]) // 4 for d in doc], "sequence_id": [first + s for s in seq], "offset": offset,
        }, max(seq) + 1

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return _pack(docs, tokenizer_path, end_id, schema, pack)


def pack_matrices(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 50256) -> DataFrame:
    """Pack all documents by best-fit-decreasing into rows of token ids; one row per sequence.

    Rows: sequence_id; ids, the row of the id matrix as ``capacity``
    little-endian unsigned 16-bit numbers (the vocabulary must fit), padded
    with ``end_id``; n_tokens without padding; segment_ends, the cumulative
    lengths from 0, by which attention keeps to its document; positions
    (unsigned 16-bit), which begin again at 0 with each piece; doc_ids and
    starts of the pieces. Joining a document's pieces by start gives its ids
    back. Null or empty texts are ``end_id`` alone.
    """

    def pack(doc_ids: list, ids: list[bytes], first: int) -> tuple[dict, int]:
        rows: dict[int, list] = {}
        narrow = [np.frombuffer(x, dtype="<u4").astype("<u2") for x in ids]
        for doc, start, length, seq, offset in best_fit_pieces(np.array([len(x) for x in narrow]), capacity):
            rows.setdefault(seq, []).append((offset, doc, start, length))
        matrix = np.full((len(rows), capacity), end_id, dtype="<u2")
        places = np.zeros((len(rows), capacity), dtype="<u2")
        out: dict[str, list] = {c: [] for c in ("sequence_id", "n_tokens", "segment_ends", "doc_ids", "starts")}
        for seq, pieces in sorted(rows.items()):
            for offset, doc, start, length in pieces:
                matrix[seq, offset : offset + length] = narrow[doc][start : start + length]
                places[seq, offset : offset + length] = np.arange(length)
            ends = [0, *np.cumsum([p[3] for p in pieces]).tolist()]
            for name, value in zip(out, (first + seq, ends[-1], ends, [doc_ids[p[1]] for p in pieces], [p[2] for p in pieces])):
                out[name].append(value)
        return out | {"ids": [x.tobytes() for x in matrix], "positions": [x.tobytes() for x in places]}, len(rows)

    schema = "sequence_id long, ids binary, n_tokens long, segment_ends array<int>, positions binary, doc_ids array<long>, starts array<long>"
    return _pack(docs, tokenizer_path, end_id, schema, pack)
