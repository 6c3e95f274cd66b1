"""Text probabilities against the same mixture computed word by word. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelpulse.llm.ngrams import LEFT_OUT, learned_weights, packed, score_texts, unpacked


def tokens_of(text: str | None) -> list[str | None]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lowered), None]


def counted(texts) -> tuple[Counter, Counter]:
    words, pairs = Counter(), Counter()
    for text in texts:
        tokens = tokens_of(text)
        words.update(tokens)
        pairs.update(zip([None, *tokens], tokens))
    return words, pairs


def estimates(words: Counter, pairs: Counter, before, word) -> list[float]:
    pair = pairs[before, word] / words[before] if words[before] else 0
    return [pair, words[word] / max(1, words.total()), 1 / (len(words) + 1)]


def plain_scores(rows: list[tuple]) -> dict[int, tuple[float, float]]:
    """Per id the base and the mixed score; rows are (id, text, learn, left out)."""
    words, pairs = counted(t for _, t, learn, out in rows if learn and not out)
    seen = defaultdict(list)
    for _, text, learn, out in rows:
        if learn and out:
            tokens = tokens_of(text)
            for before, word in zip([None, *tokens], tokens):
                seen[words[before].bit_length()].append(estimates(words, pairs, before, word))
    weights = {c: learned_weights(np.array(e), np.ones(len(e))) for c, e in seen.items()}
    words, pairs = counted(t for _, t, learn, _ in rows if learn)
    floor = words.total() + 0.5 * (len(words) + 1)
    found = {}
    for key, text, _, _ in rows:
        tokens = tokens_of(text)
        mixed = 0.0
        for before, word in zip([None, *tokens], tokens):
            trust = weights.get(words[before].bit_length(), [1 / 3] * 3)
            mixed += math.log10(sum(a * b for a, b in zip(trust, estimates(words, pairs, before, word))))
        found[key] = sum(math.log10((words[w] + 0.5) / floor) for w in tokens), mixed
    return found


def test_scores_equal_the_plain_mixture(spark):
    rng = random.Random(3)
    follow = {w: [f"W{rng.randrange(60)}" for _ in range(4)] for w in (f"W{k}" for k in range(60))}
    rows = [(0, None), (1, ""), (2, " \n"), (3, "never seen elsewhere"), (3, "never seen elsewhere")]
    for key in range(4, 400):
        text = ["W0"]
        while rng.random() < 0.97:
            text.append(rng.choice(follow[text[-1].upper()]) if rng.random() < 0.8 else f"w{rng.randrange(60)}")
        rows.append((key, " \t".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    learn = F.col("doc_id") % 5 != 1
    out = F.pmod(F.xxhash64("text"), F.lit(LEFT_OUT)) == 0
    want = plain_scores([tuple(r) for r in docs.select("doc_id", "text", learn, out).collect()])
    got = score_texts(docs, learn).collect()
    assert len(got) == len(rows)
    for row in got:
        base, mixed = want[row.id]
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isclose(row.score, mixed, rel_tol=0.01), (row, mixed)
    unseen = [r for r in got if r.id % 5 == 1 and r.n_tokens > 20]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_odd_rows(odd_docs, no_docs):
    got = score_texts(odd_docs, F.col("doc_id") > 2).collect()
    assert len(got) == odd_docs.count() and all(r.n_tokens == 1 for r in got if r.id < 3)
    nothing_learned = score_texts(odd_docs, F.lit(None).cast("boolean")).collect()
    assert all(r.train_tokens == r.n_known == r.base_score == 0 for r in nothing_learned)
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_weights_give_held_out_tokens_more_probability_than_any_others_near():
    rng = np.random.default_rng(5)
    estimates, tokens = rng.random((200, 3)) ** 4, rng.integers(1, 50, 200)
    fit = lambda w: (tokens * np.log(estimates @ w)).sum()
    weights = learned_weights(estimates, tokens, rounds=2000)
    for step in np.eye(3) * 0.05:
        other = weights + step
        assert fit(weights) > fit(other / other.sum())


def test_numbers_are_packed_whole():
    for top in (0, 1, 255, 256, 2**40, 2**64 - 1):
        numbers = np.array([0, top, top // 3], dtype=np.uint64)
        assert unpacked(packed(numbers)).tolist() == numbers.tolist()
    assert len(unpacked(packed(np.array([], dtype=np.uint64)))) == 0
