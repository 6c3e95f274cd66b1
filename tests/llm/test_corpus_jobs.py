"""What the corpus jobs return, against plain versions over a small folder of tables. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelpulse.llm import queries
from reelpulse.llm.pii import BASE_KINDS, base_spans

PLACES = ["river", "town", "garden", "harbour", "school", "forest", "market", "bridge", "station", "valley"]
DEEDS = ["walked", "waited", "painted", "listened", "worked", "rested", "talked", "counted", "played", "looked"]


def prose(rng: random.Random, sentences: int) -> str:
    one = lambda: f"the {rng.choice(PLACES)} {rng.randint(1, 999)} was where she {rng.choice(DEEDS)} for {rng.randint(2, 99)} days"
    return ". ".join(one() for _ in range(sentences))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with nulls, copies and a shared passage, their labels, and pages with equal payloads."""
    rng, root = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(rng, rng.randint(3, 9)) for _ in range(120)]
    shared = prose(rng, 3)
    texts += [None, "", " \n ", "short", texts[5], texts[5], f"{texts[7]} {shared}", f"{shared} {texts[8]}", "word " * 3000]
    texts += [f"{prose(rng, 4)} write to jo.lo@mail.example.com or +49 30 5550 188, from 10.0.0.7 and 10.0.0.8"]
    docs = [(k, "a" if k % 3 else None, "en", len(t or ""), t, "extra") for k, t in enumerate(texts)]
    columns = "doc_id long, source string, lang string, n_chars long, text string, word string"
    spark.createDataFrame(docs, columns).write.parquet(f"{root}/documents.parquet")
    labels = [(k, 1, 0) for k in range(0, 120, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    html = [None, "", "<p>é</p>", "<p>é</p>", "<b>x</b>", "", "<p>é</p>", "y" * 70_000]
    pages = [(k + 1, f"https://host{k}.example/", h) for k, h in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def documents(spark, root) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data_columns(spark, folder):
    texts, found = documents(spark, folder), 0
    for r in queries.personal_data(spark, folder).collect():
        base = sorted(base_spans(texts[r.doc_id]), key=lambda s: (BASE_KINDS.index(s[0]), s[1]))
        named = [":".join(map(str, s)) for s in base]
        assert [r[f"n_{k}"] for k in BASE_KINDS] == [sum(s[0] == k for s in base) for k in BASE_KINDS]
        assert r.base_sha256 == digest(",".join(named)) and set(named) <= set(r.spans.split(",")) | {""}
        found += len(base)
    assert found == 4


def test_near_duplicate_columns(spark, folder):
    rows = {r.doc_id: r for r in queries.near_duplicates(spark, folder).collect()}
    assert rows.keys() == documents(spark, folder).keys()
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows.values())
    assert [rows[k].component_id for k in (5, 124, 125)] == [5, 5, 5]
    assert [rows[k].component_id for k in (120, 121, 122)] == [120, 120, 120]


def test_repeated_passage_columns(spark, folder):
    texts, seen, expected = documents(spark, folder), set(), {}
    for doc, text in sorted(texts.items()):
        words, gone = text.split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[doc] = (len(words), len(gone), digest(kept))
    rows = queries.documents_without_repeats(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected


def test_archived_page_columns(spark, folder):
    first, expected = {}, {}
    for r in spark.read.parquet(f"{folder}/pages.parquet").orderBy("page_id").collect():
        body = (r.html or "").encode()
        name = base64.b32encode(hashlib.sha1(body).digest()).decode()
        known = first.setdefault(name, r.page_id)
        new = known == r.page_id
        expected[r.page_id] = (len(body), name, "response" if new else "revisit", None if new else known)
    rows = queries.archived_pages(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected


def test_packed_sequences_have_no_gaps(spark, folder):
    rows = queries.packed_documents(spark, folder).collect()
    assert {r.doc_id for r in rows} == documents(spark, folder).keys()
    places, parts = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        parts.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for spans in places.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 1024
    for pieces in parts.values():
        pieces.sort()
        assert [p[:2] for p in pieces] == [(k, sum(n for *_, n in pieces[:k])) for k in range(len(pieces))]
    assert len(places) <= math.ceil(sum(r.length for r in rows) / 1024) + 2


def test_the_pipeline_keeps_clean_text_once(spark, folder):
    texts = documents(spark, folder)
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed <= texts.keys() and not packed & {120, 121, 122, 123, 128}
    assert len(packed & {5, 124, 125}) == 1
    assert len(packed & set(range(120))) >= 114


def test_the_pipeline_takes_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
