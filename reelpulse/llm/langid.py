"""Language of a text by character language models.

For each language an interpolated Kneser-Ney model of the characters within
words is fitted. The models of all languages share sorted arrays of n-gram
hashes, so one search finds the probabilities under every language. A text gets
the language with the lowest cross-entropy per character. Each distinct word of
a batch is scored once.

Defined results for odd rows: a null text, or one without a letter, is "und"
with score 0; with no labelled text every row is "und"; repeated rows are
judged one by one; other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
MAX_TEXTS = 400  # labelled texts per language that the models are fitted to
WORDS_AT_ONCE = 1 << 16
_WORD = re.compile(r"[^\W\d_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str) -> list[str]:
    """The words of a text; numbers written with one sign, such as ½, are none."""
    return [w for w in _WORD.findall(text) if w.isascii() or any(map(str.isalpha, w))]


def _grams(words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Place of each character in its word (0 is the mark before it), and the hashes of the n-grams that end there."""
    codes = np.frombuffer("".join([f"\x02{w}\x03" for w in words]).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    starts = np.flatnonzero(codes == 2)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff([*starts, len(codes)]))
    hashes = [codes + np.uint64(1)]
    for _ in range(ORDER - 1):
        longer = hashes[0].copy()
        longer[1:] += hashes[-1][:-1] * _STEP
        hashes.append(longer)
    return place, hashes


@dataclass
class LanguageModels:
    """Sorted n-gram hashes per order, with log-probabilities and back-off weights per language."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    backoffs: list[np.ndarray]
    floor: float
    sharpness: float = 1.0
    highest: float = np.inf  # cross-entropy beyond which a text is in none of the languages

    @classmethod
    def fit(cls, counts: dict[str, dict[str, int]]) -> LanguageModels:
        """``counts``: per language its words and how often they occur."""
        languages = sorted(counts)
        tables = [cls._counted(counts[name]) for name in languages]
        keys, logs, backoffs = [], [], []
        letters = max(2, len(set().union(*(t[0][0] for t in tables))) if tables else 2)
        floor = -np.log(2.0 * letters)
        for m in range(ORDER):
            union = np.unique(np.concatenate([t[m][0] for t in tables])) if tables else np.empty(0, np.uint64)
            keys.append(union)
            logs.append(np.full((len(union), len(languages)), floor))
            backoffs.append(np.zeros((len(union), len(languages))))
        for k, table in enumerate(tables):
            for m, (own, number, context, suffix) in enumerate(table):
                contexts, of = np.unique(context, return_inverse=True)
                total, kinds = np.bincount(of, number), np.bincount(of)
                spare = DISCOUNT * kinds / total
                if m == 0:
                    at = np.searchsorted(keys[0], own)
                    logs[0][at, k] = np.log((number - DISCOUNT) / total[of] + spare[of] * np.exp(floor))
                    continue
                # What a language has not seen falls back to its shorter n-grams.
                at = np.searchsorted(keys[m - 1], contexts)
                backoffs[m - 1][at, k] = np.log(spare)
                lower = logs[m - 1][np.searchsorted(keys[m - 1], suffix), k]
                seen = np.log((number - DISCOUNT) / total[of] + spare[of] * np.exp(lower))
                logs[m][np.searchsorted(keys[m], own), k] = seen
            cls._fill(keys, logs, backoffs, tables, k)
        return cls(languages, keys, logs, backoffs, floor)

    @staticmethod
    def _fill(keys, logs, backoffs, tables, k) -> None:
        """Probabilities of the n-grams that only other languages have seen."""
        for m in range(1, ORDER):
            missing = np.ones(len(keys[m]), dtype=bool)
            missing[np.searchsorted(keys[m], tables[k][m][0])] = False
            for other in tables:
                own, _, context, suffix = other[m]
                at = np.searchsorted(keys[m], own)
                use = missing[at]
                lower = logs[m - 1][np.searchsorted(keys[m - 1], suffix[use]), k]
                logs[m][at[use], k] = lower + backoffs[m - 1][np.searchsorted(keys[m - 1], context[use]), k]
                missing[at] = False

    @staticmethod
    def _counted(words: dict[str, int]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per order the distinct n-grams, their counts, contexts and suffixes.

        Below the highest order an n-gram counts as often as there are
        different characters before it, but for those at the start of a word.
        """
        place, hashes = _grams(list(words))
        weight = np.repeat(np.fromiter(words.values(), float), [len(w) + 2 for w in words])
        out, before = [], np.roll
        for m in range(ORDER):
            # The mark before a word is context only; it is kept so that contexts are found.
            ends = place >= m
            own, first, of = np.unique(hashes[m][ends], return_index=True, return_inverse=True)
            number = np.bincount(of, weight[ends])
            at = np.flatnonzero(ends)[first]
            if m < ORDER - 1:
                longer = np.unique(hashes[m + 1][place >= m + 1], return_index=True)[1]
                longer = np.flatnonzero(place >= m + 1)[longer]
                follows = np.bincount(np.searchsorted(own, hashes[m][longer]), minlength=len(own))
                number = np.where(place[at] == m, number, np.maximum(follows, 1))
            context = before(hashes[m - 1], 1)[at] if m else np.zeros(len(at), np.uint64)
            suffix = hashes[m - 1][at] if m else np.zeros(len(at), np.uint64)
            out.append((own, number.astype(float), context, suffix))
        return out

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word the sum of its characters' log-probabilities under each language."""
        if not words:
            return np.zeros((0, len(self.languages)))
        place, hashes = _grams(words)
        previous = None
        for m in range(ORDER):
            at = np.minimum(np.searchsorted(self.keys[m], hashes[m]), len(self.keys[m]) - 1)
            found = self.keys[m][at] == hashes[m]
            if m == 0:
                total = np.where(found[:, None], self.logs[0][at], self.floor)
            else:
                found &= place >= m
                known = np.roll(previous[1], 1) & (place >= m)
                total[known & ~found] += self.backoffs[m - 1][np.roll(previous[0], 1)[known & ~found]]
                total[found] = self.logs[m][at[found]]
            previous = (at, found)
        total[place == 0] = 0
        return np.add.reduceat(total, np.flatnonzero(place == 0), axis=0)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text its cross-entropy per character under each language, and its number of characters."""
        split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")))
        coded = split.flatten().dictionary_encode()
        runs = [_words(w) for w in coded.dictionary.to_pylist()]
        owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        flat = [w for r in runs for w in r]
        scores = np.zeros((len(runs) + 1, len(self.languages) + 1))
        for at in range(0, len(flat), WORDS_AT_ONCE):
            some = flat[at : at + WORDS_AT_ONCE]
            found = np.column_stack([self.word_scores(some), [len(w) + 1 for w in some]])
            np.add.at(scores, owner[at : at + WORDS_AT_ONCE], found)
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        sums = np.zeros((len(texts), scores.shape[1]))
        codes = coded.indices.to_numpy()
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            sums[filled] = np.add.reduceat(scores[codes], offsets[filled], axis=0)
        return -sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]

    def calibrate(self, texts: pa.Array, languages: list[str], keep: float = 0.999) -> None:
        """Sets how sharply differences count, and the entropy that all but 1 - ``keep`` of known texts stay below."""
        entropy, size = self.entropies(texts)
        right = np.array([self.languages.index(x) for x in languages])
        usable = size > 0
        if not usable.any():
            return
        entropy, right = entropy[usable], right[usable]

        def loss(sharp: float) -> float:
            logits = -sharp * entropy
            top = logits.max(axis=1)
            return float(np.mean(top + np.log(np.exp(logits - top[:, None]).sum(axis=1)) - logits[np.arange(len(right)), right]))

        self.sharpness = min((2.0**k for k in range(7)), key=loss)
        self.highest = float(np.quantile(entropy[np.arange(len(right)), right], keep)) * 1.25

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float], list[bool]]:
        """Language, score and whether the text reads like that language at all."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
        entropy, size = self.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy.min(axis=1)
        score = 1 / np.exp(-self.sharpness * (entropy - least[:, None])).sum(axis=1)
        read = size > 0
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), read.tolist())]
        return names, np.where(read, score, 0.0).tolist(), (read & (least <= self.highest)).tolist()


def fit_models(labelled: DataFrame, max_texts: int = MAX_TEXTS, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Models fitted to about ``max_texts`` texts of each language, and calibrated on a tenth as many others.

    Texts are picked by a hash of their content. Words are counted by the
    tasks; the driver gets the counts of these texts alone.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h")
    )
    sizes = {r["lang"]: r["count"] for r in labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count().collect()}
    parts = 1 << 30
    limit = F.lit(0)
    for name, n in sizes.items():
        limit = F.when(F.col("lang") == name, F.lit(int(parts * min(1.0, 1.1 * max_texts / n)))).otherwise(limit)
    picked = known.where(F.pmod("h", F.lit(parts)) < limit)
    test = F.pmod(F.shiftright("h", 32), F.lit(11)) == 0

    def words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts: Counter[tuple[str, str]] = Counter()
            for name, body in zip(part.column(0).to_pylist(), pc.utf8_lower(part.column(1)).to_pylist()):
                counts.update([(name, w) for w in _words(body)])
            names, found = zip(*counts) if counts else ((), ())
            yield pa.record_batch(
                [pa.array(names, pa.string()), pa.array(found, pa.string()), pa.array(counts.values(), pa.int64())],
                names=["lang", "word", "n"],
            )

    counted = picked.where(~test).select("lang", "text").mapInArrow(words, "lang string, word string, n long")
    table: dict[str, dict[str, int]] = {}
    for row in counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).toLocalIterator():
        table.setdefault(row.lang, {})[row.word] = row.n
    models = LanguageModels.fit(table)
    held = [r for r in picked.where(test).select("lang", "text").collect() if r.lang in table]
    if held:
        models.calibrate(pa.array([r.text for r in held]), [r.lang for r in held])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, language, score between 0 and 1, and whether the language is accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the texts it was fitted to

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            names, scores, accepted = shared.value.predict(part.column(1))
            yield pa.record_batch(
                [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["id", "lang", "score", "accepted"],
            )

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(
        batches, "id long, lang string, score double, accepted boolean"
    )
