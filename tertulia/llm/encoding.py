"""Byte-level BPE over whole documents with the ``tokenizers`` library, and the way back to bytes.

A byte-level vocabulary writes each byte as one printable character. Ranks
(token bytes with their merge order) are turned into that alphabet, with every
split of a token into two known tokens as a merge of the token's rank, so the
library merges in the same order as a rank-based encoder.

A space followed by a non-space always begins a new piece of the split
pattern. Texts are cut there, and each worker remembers the ids of the
chunks it has seen: natural text repeats its words, so most are looked up.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from tertulia.llm.common import broadcast, in_batches

CACHED_CHUNKS = 600_000
LONGEST_CACHED = 48
_PIECE_START = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")
_encoders: dict[tuple[str, bool], ChunkEncoder] = {}

#: The split pattern of byte-level tokenizers.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def tokenizer_from_ranks(path: str) -> str:
    """JSON of a tokenizer equal to the ranks in a ``.tiktoken`` file (base64 token and rank on each line)."""
    lines = (x.split() for x in Path(path).read_bytes().splitlines() if x.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    letters = byte_alphabet()
    spelled = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:i]], spelled[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def load_tokenizer(path: str) -> str:
    """JSON of the tokenizer in a ``.json`` or ``.tiktoken`` file."""
    return tokenizer_from_ranks(path) if path.endswith(".tiktoken") else Path(path).read_text()


class ChunkEncoder:
    """Encodes texts to ids, and ids back to bytes; remembers at most ``CACHED_CHUNKS`` chunks.

    With ``by_rank``, chunks not met before go through a rank-based encoder of
    the same vocabulary, which is some times faster. It gives the same ids
    where merges are numbered in their order; other tokenizers do without it.
    """

    def __init__(self, spec: str, by_rank: bool = False):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of: list[bytes] = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            in_alphabet = all(c in byte_of for c in token)
            self.bytes_of[i] = bytes(byte_of[c] for c in token) if in_alphabet else token.encode()
        self.ranked = _rank_encoder(json.loads(spec), self.bytes_of) if by_rank else None

    def _ids(self, chunks: list[str]) -> list[bytes]:
        if self.ranked:
            return [array("I", self.ranked.encode_ordinary(c)).tobytes() for c in chunks]
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text is empty."""
        parts = []
        for text in texts:
            chunks = (_PIECE_START.split(text) if _OTHER_SPACE.search(text) else text.split(" ")) if text else []
            if chunks:
                chunks[0] = f"\0{chunks[0]}"  # marks the one chunk that no space precedes
            parts.append(chunks)
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        new = list({c for chunks in parts for c in chunks if c not in self.known and c[:1] != "\0"})
        first = [chunks[0] for chunks in parts if chunks]
        raw = [f" {c}" for c in new] + [c[1:] for c in first]
        ids = self._ids(raw)
        long = {}
        for chunk, found in zip(new, ids):
            (self.known if len(chunk) <= LONGEST_CACHED else long)[chunk] = found
        heads = iter(ids[len(new):])
        look = self.known.__getitem__ if not long else lambda c: self.known.get(c) or long[c]
        return [next(heads) + b"".join(map(look, chunks[1:])) if chunks else b"" for chunks in parts]

    def decode(self, ids: bytes) -> bytes:
        """The exact bytes behind the ids; a character split over tokens is whole again once they are joined."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))

    def offsets(self, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First and one-past-last character of each id; ids that share a split character both cover it."""
        tokens = list(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))
        ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
        raw = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        begun = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters begun before each byte
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
        inside = (raw[starts] & 0xC0) == 0x80 if len(ends) else np.zeros(0, dtype=bool)
        return begun[starts] - inside, begun[ends]


def _rank_encoder(spec: dict, bytes_of: list[bytes]) -> tiktoken.Encoding | None:
    """The same vocabulary as ranks, if the tokenizer splits by ``PIECES`` and numbers its merges in order."""
    vocabulary, merges = spec["model"]["vocab"], spec["model"].get("merges") or []
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    before = spec.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
    if not plain or spec.get("normalizer") or any(a > b for a, b in zip(made, made[1:])):
        return None
    special = {t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes_of[i]: i for i in vocabulary.values() if i not in special}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def encoder(spec: str, by_rank: bool = False) -> ChunkEncoder:
    """This worker's encoder for a tokenizer; it outlives the task, so later tasks find its chunks."""
    key = hashlib.sha256(spec.encode()).hexdigest(), by_rank
    if key not in _encoders:
        _encoders[key] = ChunkEncoder(spec, by_rank)
    return _encoders[key]


def encode_documents(docs: DataFrame, tokenizer_path: str, offsets: bool = False) -> DataFrame:
    """Ids, their bytes' digest and (if asked) character offsets of every whole text.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit), decoded
    (the bytes that the ids stand for) and, with ``offsets``, starts and ends.
    A null or empty text has no ids. Repeated rows are encoded each; columns
    other than doc_id and text are ignored.
    """
    spec = broadcast(docs.sparkSession, load_tokenizer(tokenizer_path))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = encoder(spec.value)
        for batch in _small(batches):
            ids = own.encode(batch.column(1).to_pylist())
            out = {"doc_id": batch.column(0), "n_tokens": [len(x) // 4 for x in ids], "ids": ids,
                   "decoded": [own.decode(x) for x in ids]}
            if offsets:
                spans = [own.offsets(x) for x in ids]
                out |= {"starts": [s for s, _ in spans], "ends": [e for _, e in spans]}
            yield out

    more = ", starts array<long>, ends array<long>" if offsets else ""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return in_batches(rows, work, f"doc_id long, n_tokens long, ids binary, decoded binary{more}")


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of its ids and of the text they decode to.

    Two encodings of a corpus can be compared by these without moving the ids.
    """
    return encode_documents(docs, tokenizer_path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def _small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a few very long texts don't fill a worker's memory."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
