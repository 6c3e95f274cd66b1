"""Packing: nothing lost, nothing overlapping, few sequences; ids as the tokenizer gives them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelpulse.llm.packing import Layout, pack_documents
from reelpulse.llm.tokens import TextEncoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers(name):
    path = os.path.join(TOKENIZERS, name)
    plain = Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "Bc", "'s", "12", "!", "é", "\xa0", "語", "<|endoftext|>", "\x1c"]
    texts = [None, "", " ", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500))]
    with open(path, encoding="utf-8") as f:
        got = TextEncoder(f.read()).encode(pa.array(texts))
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(6))
def test_layout_places_every_document_once(seed):
    rng = random.Random(seed)
    counts = {n: rng.choice([1, 2, 50, 3000]) for n in rng.sample(range(1, 101), rng.randint(1, 90))}
    layout, used, ranks = Layout(dict(counts), 100), defaultdict(list), defaultdict(set)
    for length, first, documents, sequence, together, offset in layout.places:
        for k in range(documents):
            ranks[length].add(first + k)
            used[sequence + k // together].append((offset + k % together * length, length))
    assert {n: len(r) for n, r in ranks.items()} == counts
    assert all(max(ranks[n]) == c - 1 for n, c in counts.items())
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    # First-fit decreasing one by one, as a yardstick.
    rooms: list[int] = []
    for n in sorted((n for n, c in counts.items() for _ in range(min(c, 50))), reverse=True):
        k = next((k for k, r in enumerate(rooms) if r >= n), None)
        if k is None:
            rooms.append(100 - n)
        else:
            rooms[k] -= n
    small = Layout({n: min(c, 50) for n, c in counts.items()}, 100)
    assert small.sequences <= 1.02 * len(rooms) + 1


def test_pieces_of_odd_rows(odd_docs, no_docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    rows = pack_documents(odd_docs, path, capacity=128).collect()
    plain = Tokenizer.from_file(path)
    for doc in odd_docs.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.id == doc.doc_id})
        assert own[0][2] == (len(ids) % 128 or 128) and all(p[2] == 128 for p in own[1:])
        assert sum(p[2] for p in own) == len(ids)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == c for _, s, n, c in own)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack_documents(no_docs, path).count() == 0
