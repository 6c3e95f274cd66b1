"""Probability of texts under a word model of the corpus, mixed by deleted interpolation.

The probability of a word mixes three estimates: how often it followed the word
before it, how often it occurs at all, and an equal share for every word. How
far each is to be trusted depends on how often the word before was seen, so there
is a set of weights for each doubling of that count. They are learned by
expectation-maximisation on texts that are left out of the counts for that time;
copies of a text are left out together. The final counts hold all texts to learn
from.

Texts are dealt into groups of bounded size. A group asks for the counts of its
distinct words and pairs of words with one packed array per bucket of hashes,
which also carries its own occurrences; buckets add them up and answer each group
in the same order. So nothing is sent per occurrence, no table of words is held
in one place, and words and pairs are told apart by hashes of 64 bits.

Defined results for odd rows: a null, empty or blank text has the end as its only
token; repeated rows are scored and counted each; a table without texts to learn
from gives every token the same probability; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.substrings import word_hashes

GROUP_BYTES = 12 << 20
BUCKET_BYTES = 12 << 20
# One text to learn from in so many is left out while the weights are learned.
LEFT_OUT = 16
END = np.uint64(0x243F6A8885A308D3)
WORD, PAIR = 0, 1
# Estimates are told apart by the weights' learning in steps of a quarter of a doubling.
STEPS = 4

_REQUEST = "kind int, bucket long, grp long, keys binary, counts binary"
_ANSWER = "grp long, kind int, bucket long, counts binary, kept binary"
_CELL = "context int, pair int, word int, tokens long"
_MODEL = "n_tokens long, n_words long, weights binary"
_SCORE = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs, after a byte that tells how many."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    numbers = np.zeros(((len(data) - 1) // width, 8), dtype=np.uint8)
    numbers[:, :width] = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(-1, width)
    return numbers.view("<u8").reshape(-1)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table({name: pa.array(c, types[kind]) for (name, kind), c in zip(fields, columns)})


class _Texts:
    """The tokens of a group of texts, and its distinct words and pairs of words in order."""

    def __init__(self, table: pa.Table) -> None:
        hashes, n_words = word_hashes([(t or "").encode().lower() for t in table["text"].to_pylist()])
        self.first = np.concatenate([[0], np.cumsum(n_words + 1)])[:-1]
        self.lengths = n_words + 1
        tokens = np.full(int(self.lengths.sum()), END, dtype=np.uint64)
        is_word = np.ones(len(tokens), dtype=bool)
        is_word[self.first + n_words] = False
        tokens[is_word] = hashes
        # Before the first word stands the end of another text.
        before = np.concatenate([[END], tokens[:-1]])
        pairs = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + tokens
        pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        self.keys, self.at = {}, {}
        for kind, of in ((WORD, tokens), (PAIR, pairs ^ (pairs >> np.uint64(31)))):
            self.keys[kind], self.at[kind] = np.unique(of, return_inverse=True)
        end = np.searchsorted(self.keys[WORD], END)
        self.before = np.concatenate([[end], self.at[WORD][:-1]])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first)


def _answered(answers: pa.Table, column: str) -> dict[int, np.ndarray]:
    """The counts of a group's words and pairs, in the order of their keys."""
    rows = sorted(zip(*(answers[c].to_pylist() for c in ("kind", "bucket", column))))
    return {kind: np.concatenate([unpacked(c) for k, _, c in rows if k == kind]).astype(np.float64) for kind in (WORD, PAIR)}


def _ask(table: pa.Table, buckets: int) -> pa.Table:
    """A group's distinct words and pairs by bucket, with their occurrences in texts to learn from."""
    texts, group, rows = _Texts(table), table["grp"][0].as_py(), []
    learned = np.repeat(table["learn"].to_numpy(), texts.lengths)
    starts = np.arange(buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets)
    for kind, keys in texts.keys.items():
        counts = np.bincount(texts.at[kind][learned], minlength=len(keys))
        cuts = np.append(np.searchsorted(keys, starts), len(keys))
        for bucket in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[bucket], cuts[bucket + 1])
            gaps = np.diff(keys[own], prepend=starts[bucket])
            rows.append((kind, bucket, group, packed(gaps), packed(counts[own])))
    return _table(rows, _REQUEST)


def _add_up(table: pa.Table, left_out_from: int) -> pa.Table:
    """To each group the occurrences of its words or pairs in all groups, and to groups left out also those elsewhere."""
    keys = [np.cumsum(unpacked(k)) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpacked(c) for c in table["counts"].to_pylist()]).astype(np.int64)
    groups, sizes = table["grp"].to_numpy(), np.array([len(k) for k in keys])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    left_out = groups >= left_out_from
    kept = np.bincount(at, counts * np.repeat(~left_out, sizes), len(distinct)).astype(np.int64)
    total = np.bincount(at, counts, len(distinct)).astype(np.int64)
    kind, bucket = table["kind"][0].as_py(), table["bucket"][0].as_py()
    rows = [
        (group, kind, bucket, packed(total[own]), packed(kept[own]) if out else None)
        for group, out, own in zip(groups.tolist(), left_out.tolist(), np.split(at, np.cumsum(sizes)[:-1]))
    ]
    if kind == WORD:
        sums = [total.sum(), (total > 0).sum(), kept.sum(), (kept > 0).sum()]
        rows.append((-1, kind, bucket, packed(np.array(sums)), None))
    return _table(rows, _ANSWER)


def _context(counts: np.ndarray) -> np.ndarray:
    """Which weights apply after a word that was seen so often: one set per doubling."""
    return np.frexp(counts)[1]


def _observe(table: pa.Table, answers: pa.Table) -> pa.Table:
    """How the estimates from all other texts fare on texts left out, as tokens per cell.

    The answer without a group holds sums of the corpus; they come as cells of
    context -1.
    """
    if not table.num_rows:
        sums = [unpacked(c) for c, g in zip(answers["counts"].to_pylist(), answers["grp"].to_pylist()) if g == -1]
        return _table([(-1, k, 0, int(n)) for k, n in enumerate(np.sum(sums, axis=0))] if sums else [], _CELL)
    texts, counts = _Texts(table), _answered(answers, "kept")
    learned = np.repeat(table["learn"].to_numpy(), texts.lengths)
    before, word = counts[WORD][texts.before], counts[WORD][texts.at[WORD]]
    pair = counts[PAIR][texts.at[PAIR]]
    with np.errstate(divide="ignore", invalid="ignore"):
        steps = [np.where(x > 0, np.rint(STEPS * np.log2(x)), -(1 << 20)) for x in (pair / before, word)]
    cells, n = np.unique(np.stack([_context(before), *steps])[:, learned].astype(np.int64), axis=1, return_counts=True)
    return _table(list(zip(*cells.tolist(), n.tolist())), _CELL)


def learned_weights(estimates: np.ndarray, tokens: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The weights under which the estimates (a column each) give the tokens most probability.

    Each round deals every token to the estimates by their part in its
    probability. One token's worth spread over all keeps every weight above zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(rounds):
        parts = estimates * weights
        parts *= (tokens / parts.sum(axis=1))[:, None]
        weights = parts.sum(axis=0) + 1 / len(weights)
        weights /= weights.sum()
    return weights


def _fit(table: pa.Table) -> pa.Table:
    """The corpus sums and the weights (pair, word, equal share) of every context."""
    context, pair, word, tokens = (table[c].to_numpy() for c in ("context", "pair", "word", "tokens"))
    sums = np.zeros(4, dtype=np.int64)
    sums[pair[context == -1]] = tokens[context == -1]
    n_tokens, n_words, kept_tokens, kept_words = sums.tolist()
    share = lambda steps: np.where(steps > -(1 << 20), 2.0 ** (np.maximum(steps, -4000) / STEPS), 0)
    equal = np.full(len(pair), 1 / (kept_words + 1))
    estimates = np.stack([share(pair), share(word) / max(1, kept_tokens), equal], axis=1)
    weights = np.stack([learned_weights(estimates[context == c], tokens[context == c]) for c in range(65)])
    return _table([(n_tokens, n_words, weights.tobytes())], _MODEL)


def _score(table: pa.Table, answers: pa.Table) -> pa.Table:
    if not table.num_rows:
        return _table([], _SCORE)
    n_tokens, n_words = answers["n_tokens"][0].as_py(), answers["n_words"][0].as_py()
    weights = np.frombuffer(answers["weights"][0].as_py()).reshape(-1, 3)
    texts, counts = _Texts(table), _answered(answers, "counts")
    plain = np.log10((counts[WORD] + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
    before, word = counts[WORD][texts.before], texts.at[WORD]
    mixed = weights[_context(before)]
    chance = mixed[:, 0] * counts[PAIR][texts.at[PAIR]] / np.maximum(before, 1)
    chance += mixed[:, 1] * (counts[WORD] / max(1, n_tokens))[word] + mixed[:, 2] / (n_words + 1)
    return pa.table(
        {
            "id": table["id"],
            "n_tokens": pa.array(texts.lengths, pa.int64()),
            "n_known": pa.array(texts.per_text((counts[WORD] > 0)[word].astype(np.int64))),
            "train_tokens": pa.array(np.full(len(texts.first), n_tokens), pa.int64()),
            "base_score": pa.array(texts.per_text(plain[word])),
            "score": pa.array(texts.per_text(np.log10(chance))),
        }
    )


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, n_tokens, n_known, train_tokens, base_score and score, the log10 probability of its text.

    The model learns from the rows where ``learn`` holds. ``n_known`` counts
    tokens seen there and ``train_tokens`` all tokens there; ``base_score`` is the
    log10 probability by smoothed word counts alone.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("id"),
        F.col(text).cast("string").alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    left_out = F.col("learn") & (F.pmod(F.xxhash64("text"), F.lit(LEFT_OUT)) == 0)
    length = F.octet_length("text")
    # Copies of a text are left out together, so that part may be much larger than its usual share.
    sizes = rows.agg(F.sum(length), F.sum(F.when(left_out, length))).first()
    size, size_out = (n or 0 for n in sizes)
    groups, out, buckets = 1 + size // GROUP_BYTES, 1 + size_out // GROUP_BYTES, 1 + size // BUCKET_BYTES
    deal = lambda n: F.pmod(F.xxhash64("id", "text"), F.lit(n))
    group = F.when(left_out, groups + deal(out)).otherwise(deal(groups))
    dealt = rows.select(group.alias("grp"), "id", "text", "learn")

    def ask(table: pa.Table) -> pa.Table:
        return _ask(table, buckets)

    def add_up(table: pa.Table) -> pa.Table:
        return _add_up(table, groups)

    asked = dealt.groupBy("grp").applyInArrow(ask, _REQUEST)
    answers = asked.groupBy("kind", "bucket").applyInArrow(add_up, _ANSWER)
    observed = dealt.where(F.col("grp") >= groups).groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(_observe, _CELL)
    cells = observed.groupBy("context", "pair", "word").agg(F.sum("tokens").alias("tokens"))
    model = cells.groupBy().applyInArrow(_fit, _MODEL)
    return dealt.groupBy("grp").cogroup(answers.join(F.broadcast(model)).groupBy("grp")).applyInArrow(_score, _SCORE)
