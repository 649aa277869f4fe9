import base64
import hashlib
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tertulia.llm import encoding, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def by_ranks(folder):
    lines = open(f"{folder}/byte_bpe_multi_50k.tiktoken", "rb")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_a_rank_based_encoder_and_decode_to_the_text(tokenizers_dir):
    own = encoding.ChunkEncoder(encoding.load_tokenizer(f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken"))
    other = by_ranks(tokenizers_dir)

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" \n\t\r\x0b\x1c\x85 　'sld.aé中🙂1"), st.characters(exclude_categories=["Cs"])), max_size=60))
    def check(text):
        ids = own.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert own.decode(ids).decode() == text
        starts, ends = own.offsets(ids)
        assert all(a < b for a, b in zip(starts, ends)) and (not text or (starts[0] == 0 and ends[-1] == len(text)))

    check()


def test_digests_of_odd_documents(spark, odd_docs, tokenizers_dir):
    rows = encoding.encoding_digests(odd_docs, f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken").collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(rows) == 9
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)
    assert encoding.encoding_digests(odd_docs.limit(0), f"{tokenizers_dir}/byte_bpe_50k.json").isEmpty()


def test_balanced_packing_keeps_every_id_once_without_padding(odd_docs, tokenizers_dir):
    rows = packing.pack_balanced(odd_docs.coalesce(1), f"{tokenizers_dir}/byte_bpe_50k.json").collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 2048 or end & (end - 1) == 0
    whole = {}
    for r in rows:
        whole.setdefault((r.doc_id, r.doc_tokens), []).append(r.length)
    assert all(sum(n) % tokens == 0 for (_, tokens), n in whole.items())
    empty = next(r for r in rows if r.doc_id == 2)
    assert (empty.doc_tokens, empty.ids_crc32) == (1, zlib.crc32(np.array([1], "<u4").tobytes()))


def test_best_fit_finds_the_tightest_room():
    rng = np.random.default_rng(3)
    tree, rooms = packing.BestFit(64), {}
    for seq in range(500):
        room = int(rng.integers(1, 65))
        tree.add(seq, room)
        rooms[seq] = room
        want = int(rng.integers(1, 65))
        fits = [r for r in rooms.values() if r >= want]
        found = tree.take(want)
        assert (found is None) == (not fits)
        if found:
            assert found[1] == min(fits) == rooms.pop(found[0])


def test_matrices_give_documents_back(odd_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    own, parts = encoding.ChunkEncoder(encoding.load_tokenizer(path)), {}
    for r in packing.pack_matrices(odd_docs.where("doc_id != 5").coalesce(1), path).collect():
        ids, places = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == 2048 and r.segment_ends[-1] == r.n_tokens
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.segment_ends, r.segment_ends[1:]):
            parts.setdefault(doc, []).append((start, ids[a:b]))
            assert places[a:b].tolist() == list(range(b - a))
    for r in odd_docs.where("doc_id != 5").collect():
        ids = np.concatenate([x for _, x in sorted(parts[r.doc_id], key=lambda p: p[0])])
        assert ids[-1] == 50256 and own.decode(ids[:-1].astype("<u4").tobytes()).decode() == (r.text or "")


def test_rank_based_chunks_have_the_tokenizers_ids(spark, data_root, tokenizers_dir):
    spec = encoding.load_tokenizer(f"{tokenizers_dir}/byte_bpe_50k.json")
    fast, plain = encoding.ChunkEncoder(spec, by_rank=True), encoding.ChunkEncoder(spec)
    assert fast.ranked
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    texts += ["a<|endoftext|>b", " \n\n  x 's", "é\u0301 中文🙂"]
    whole = [e.ids for e in plain.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in fast.encode(texts)] == whole
