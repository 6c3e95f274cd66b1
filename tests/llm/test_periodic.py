"""Runs of repeated words against a comparison at every distance."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelpulse.llm.periodic import caught_runs, collapse_runs
from reelpulse.llm.queries import repeated_runs


def plain_runs(words: list, min_length: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of three periods or more."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - at
            if stop > at and length >= max(min_length, 3 * period):
                found.setdefault((at, length), period)
            at = max(stop, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[int]:
    """A few different words, often with a passage repeated in the middle."""
    words = [rng.randrange(rng.choice([1, 2, 3, 5, 50])) for _ in range(rng.randint(1, 150))]
    if rng.random() < 0.7:
        at = rng.randrange(len(words))
        passage = words[at : at + rng.randint(1, 20)]
        words[at:at] = (passage * 20)[: rng.randint(10, 100)]
    return words


@pytest.mark.parametrize("min_length", [6, 24])
def test_all_runs_are_caught(min_length):
    rng = random.Random(min_length)
    for _ in range(1500):
        words = made_up_words(rng)
        got = caught_runs(np.array(words), len(words), min_length)
        assert list(map(tuple, got.tolist())) == plain_runs(words, min_length)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(7)
    texts = {k: [f"w{w}" for w in made_up_words(rng)] for k in range(300)}
    docs = spark.createDataFrame([(k, "  ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    for row in collapse_runs(docs).collect():
        words, runs = texts[row.id], plain_runs(texts[row.id])
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.n_words == len(words) and list(map(tuple, row.runs)) == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r for r in repeated_runs(odd_docs).collect()}
    assert repeated_runs(odd_docs).count() == odd_docs.count() and repeated_runs(no_docs).count() == 0
    assert all(got[k].n_runs == 0 and got[k].start is None for k in range(7))
    one_word = got[7]
    assert (one_word.n_runs, one_word.start, one_word.length, one_word.period, one_word.exponent_milli) == (1, 0, 20_000, 1, 20_000_000)


def test_the_most_often_repeated_run_comes_first(spark):
    text = " ".join(["a b c d e f g h"] * 4 + ["x y"] * 12 + ["p q"] * 12)
    row = repeated_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 32, 24, 2, 12_000)
