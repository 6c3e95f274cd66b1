"""Repeated passages, neighbours, archives and the mix against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelpulse.llm import neighbours, substrings
from reelpulse.llm.common import new_folder
from reelpulse.llm.mixing import mix_documents, mixed_documents
from reelpulse.llm.warc import page_records, read_archives, write_archives


def plain_removal(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        words, gone = re.findall("[^\x20\x09-\x0d]+", text or ""), set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        out[key] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("window", [5, 20])
def test_repeated_passages(spark, odd_docs, no_docs, monkeypatch, window):
    monkeypatch.setattr(substrings, "GROUP_BYTES", 3000)  # many groups even for few documents
    monkeypatch.setattr(substrings, "BUCKET_WORDS", 300)
    rng = random.Random(window)
    word = lambda: "".join(rng.choices("abcdé", k=3))
    shared = [" ".join(word() for _ in range(n)) for n in (window - 1, window, window + 7, 60)]
    texts = [" ".join(rng.choice([word(), word(), rng.choice(shared)]) for _ in range(12)) for _ in range(120)]
    rows = list(enumerate(texts))
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(made, window).collect()}
    assert got == plain_removal(rows, window)
    once = odd_docs.dropDuplicates(["doc_id"])
    got = {r.id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(once, window).collect()}
    assert got == plain_removal([(r.doc_id, r.text) for r in once.collect()], window)
    assert substrings.remove_repeats(no_docs, window).count() == 0


def test_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_SIZE", 200)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(4)
    x = (3 * rng.standard_normal((12, 8)))[rng.integers(0, 12, 1500)] + rng.standard_normal((1500, 8))
    x[100:160] = x[0]  # copies
    rows = [(k, [float(v) for v in r]) for k, r in enumerate(x)]
    odd = [(9000, None), (9010, []), (9020, [0.0] * 8), (9030, [float("nan")] * 8), (9040, [1.0]), (9050, [None] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.id))
    assert sorted(got) == list(range(0, 1500, 10))
    hits = 0
    for q, found in got.items():
        gaps = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), gaps)) if i != q][:10]
        assert found == sorted(found) and len(found) == 10
        assert np.allclose([s for s, _ in found], gaps[[i for _, i in found]])
        hits += len({i for _, i in found} & set(best))
    assert hits >= 0.9 * 10 * len(got)
    # Vectors at the same distance: the smallest ids count.
    ring = spark.createDataFrame([(k, [float(k == j) for j in range(64)]) for k in range(64)], vectors.schema)
    tied = neighbours.nearest_neighbours(ring, F.col("vec_id") == 5).orderBy("rank").collect()
    assert [r.id for r in tied] == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]
    few = vectors.where("vec_id < 4 or vec_id >= 9000")
    assert neighbours.nearest_neighbours(few, F.col("vec_id") == 0).count() == 3
    assert neighbours.nearest_neighbours(vectors.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, compression):
    pages = [(5, "http://a.example/", "<p>é</p>"), (3, "http://b.example/x\r\ny", "<p>é</p>"), (7, None, None), (9, "", ""), (8, "u", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_folder(spark, "archives-test")
    if compression == "gzip":
        write_archives(page_records(table), folder)
    else:
        page_records(table).write.format("warc").option("compression", "none").mode("append").save(folder)
    got = {r.record_id: r for r in read_archives(spark, folder).collect()}
    urn = "<urn:page:{}>".format
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        urn(3): ("response", None, 9),
        urn(5): ("revisit", urn(3), 9),
        urn(7): ("response", None, 0),
        urn(9): ("revisit", urn(7), 0),
        urn(8): ("response", None, 12),
    }
    assert bytes(got[urn(3)].payload).decode() == "<p>é</p>" and got[urn(3)].target_uri == "http://b.example/x y"
    wanted = read_archives(spark, folder).where("record_type = 'response' and target_uri = 'u'")
    assert [r.record_id for r in wanted.collect()] == [urn(8)]
    twice = [(5, "http://c.example/", "<p>new</p>"), (5, "http://d.example/", "<p>new</p>!"), (3, "e", "<p>new</p>!")]
    write_archives(page_records(spark.createDataFrame(twice, table.schema)), folder)
    both = read_archives(spark, folder).collect()
    assert len(both) == 8 and {bytes(r.payload).decode() for r in both if r.record_type == "response"} >= {"<p>new</p>", "<p>new</p>!"}
    empty = new_folder(spark, "archives-test")
    write_archives(page_records(table.where("false")), empty)
    assert read_archives(spark, empty).count() == 0


def test_the_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(8)
    plain, kind, rude = ["river", "stone", "house", "light"], ["thanks", "please"], ["idiot", "stupid"]
    rows = [(k, " ".join(rng.choices(plain + (kind if k % 3 else rude), k=40))) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, "rude" if k % 3 == 0 else "good") for k in range(0, 600, 2)], "doc_id long, domain string")
    mix = mix_documents(docs, labels, {"good": 0.9, "rude": 0.1}).collect()
    total = sum(r.rate * r.tokens for r in mix)
    assert abs(sum(r.rate * r.tokens * r.posterior[1] for r in mix) / total - 0.1) < 0.005
    assert all(r.copies == 1 for r in mix if r.id % 3)
    assert 0.1 < sum(r.copies for r in mix if r.id % 3 == 0) / 200 < 0.35
    # A target for text that does not occur leaves the rest as it is.
    kept = mixed_documents(docs.where("doc_id % 3 > 0"), labels, {"good": 0.9, "rude": 0.1})
    assert kept.count() == 400 and kept.columns == docs.columns
    assert mixed_documents(docs, labels, {"good": 0.5, "rude": 0.5}, most=3.0).count() > 600
    nameless = docs.where("doc_id % 3 > 0").selectExpr("if(doc_id < 300, null, doc_id) doc_id", "text")
    assert mixed_documents(nameless, labels, {"good": 0.9, "rude": 0.1}).count() == 400
    assert mix_documents(odd_docs, labels, {"good": 0.9, "rude": 0.1}).count() == odd_docs.count()
    assert mix_documents(no_docs, labels, {"good": 0.9, "rude": 0.1}).count() == 0
    assert mix_documents(docs, labels.where("false"), {"good": 0.9, "rude": 0.1}).count() == 600
