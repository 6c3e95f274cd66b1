"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from reelpulse.llm.simhash import BITS, close_fingerprints, connected_groups, near_duplicate_groups, one_per_group


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes: list[int], linked) -> dict[int, int]:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprints_and_groups_of_odd_rows(odd_docs, no_docs):
    got = near_duplicate_groups(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    roots = roots_of(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(got) == odd_docs.count()
    assert all((r.fingerprint & (1 << BITS) - 1, r.component_id) == (prints[r.id], roots[r.id]) for r in got)
    assert near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_all_close_fingerprints_are_joined(spark, distance):
    rng = random.Random(distance)
    values = {0}
    while len(values) < 60:  # chains of small changes around a few centres
        value = rng.choice(sorted(values)) if rng.random() < 0.8 else rng.getrandbits(BITS)
        for _ in range(rng.randint(1, 3)):
            value ^= 1 << rng.randrange(BITS)
        values.add(value)
    signed = [v - (1 << BITS) if v >> (BITS - 1) else v for v in values]
    links = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    got = {r.node: r.root for r in connected_groups(links).collect()}
    want = roots_of(signed, lambda a, b: ((a ^ b) & (1 << BITS) - 1).bit_count() <= distance)
    assert {v: got.get(v, v) for v in signed} == want


def test_a_long_chain_is_one_group(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected_groups(links).collect()} == {0}


def test_one_document_of_each_group_stays(odd_docs):
    kept = one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = {r.component_id for r in near_duplicate_groups(odd_docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_different_texts_stay_without_an_id_or_with_a_shared_one(spark):
    texts = ["the river runs past the old mill", "nine ships left the harbour at dawn", "her brother sells bread and cheese"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[1]), (7, texts[2]), (7, "snow fell on every roof in town"), (8, texts[2])]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[0], *rows[2:5]} and kept.count() == 4
