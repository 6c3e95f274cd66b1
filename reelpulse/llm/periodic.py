"""Passages that repeat themselves: runs of words with a period.

A run is a stretch of words in which words ``period`` apart are equal and that
no neighbouring word extends. Runs are caught as a text is read: whenever a
block of a power of two words is complete, a catcher compares it with the
suffixes of as many words that each of the following words ends. An equal suffix
``period`` words on makes a square; squares of one period that touch merge into
their run. A catcher watches distances from one to two block lengths, so every
run of at least three periods holds a block that catches it, and the blocks of
all sizes watch each word a number of times that grows with the logarithm of the
text's length only. Numpy advances all catchers of one size together.

Suffixes are compared by hashes; every run is checked by its words at the end.

Defined results for odd rows: a null, empty or blank text has no runs and an
empty collapsed text; repeated rows each have their own result; other columns of
the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashes of stretches are polynomials in BASE modulo this prime.
PRIME = (1 << 61) - 1
BASE = 0x0B7E151628AED2A7
# Texts are read together up to about this many words.
WORDS_AT_ONCE = 1 << 17

RUNS = "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _times(a: np.ndarray, b: int) -> np.ndarray:
    """a * b modulo the prime; the factors are split in halves so that no product overflows."""
    high, low = a >> np.uint64(31), a & np.uint64((1 << 31) - 1)
    b_high, b_low = np.uint64(b >> 31), np.uint64(b & (1 << 31) - 1)
    middle = low * b_high + high * b_low
    total = (
        np.uint64(2) * high * b_high
        + (middle >> np.uint64(30))
        + ((middle & np.uint64((1 << 30) - 1)) << np.uint64(31))
        + low * b_low
    )
    total = (total & np.uint64(PRIME)) + (total >> np.uint64(61))
    return np.where(total >= PRIME, total - np.uint64(PRIME), total)


class _Hashes:
    """Hashes of any stretches of a sequence of word numbers."""

    def __init__(self, words: np.ndarray) -> None:
        rolled = accumulate((words + 1).tolist(), lambda h, w: (h * BASE + w) % PRIME, initial=0)
        self.prefix = np.fromiter(rolled, dtype=np.uint64, count=len(words) + 1)

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice, size: int) -> np.ndarray:
        """Hashes of the stretches of ``size`` words from ``start`` to ``stop``."""
        less = _times(self.prefix[start], pow(BASE, size, PRIME))
        value = self.prefix[stop] + np.uint64(PRIME) - less
        return np.where(value >= PRIME, value - np.uint64(PRIME), value)

    def agreement(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words agree from each place ``a`` and each later place ``b`` on, or before them."""
        n, end = np.zeros(len(a), dtype=np.int64), len(self.prefix) - 1
        size = 1 << max(0, end.bit_length() - 1)
        while size:
            room = b + n + size <= end if forward else a - n - size >= 0
            some = np.flatnonzero(room)
            x, y = (a[some] + n[some], b[some] + n[some]) if forward else (a[some] - n[some] - size, b[some] - n[some] - size)
            n[some[self.of(x, x + size, size) == self.of(y, y + size, size)]] += size
            size >>= 1
        return n


def caught_runs(words: np.ndarray, longest: int, min_length: int = 24, min_periods: int = 3) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start and period.

    ``longest`` bounds the length of a run. ``min_periods`` must be 3 or more.
    """
    hashes, found, size = _Hashes(words), [np.empty((0, 3), dtype=np.int64)], 1
    while min_periods * size <= longest:
        suffix = hashes.of(slice(0, len(words) - size + 1), slice(size, None), size)
        blocks = np.full((-(-len(suffix) // size), size), PRIME, dtype=np.uint64)
        blocks.reshape(-1)[: len(suffix)] = suffix
        equal = blocks[1:] == blocks[:-1, :1]
        # Where the block before met its copy at the same distance, both lie in one run.
        equal[1:] &= ~equal[:-1].copy()
        block, offset = np.nonzero(equal)
        if len(block):
            at, period = block * size, offset + size
            start = at - hashes.agreement(at, at + period, forward=False)
            stop = at + period + hashes.agreement(at, at + period, forward=True)
            run = np.stack([start, stop - start, period], axis=1)
            found.append(run[run[:, 1] >= np.maximum(min_length, min_periods * period)])
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also has the multiples of its smallest period.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    right = [np.array_equal(words[s : s + n - p], words[s + p : s + n]) for s, n, p in runs.tolist()]
    runs = runs[np.array(right, dtype=bool)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _read_together(texts: list[list[bytes]], min_length: int, min_periods: int) -> list[tuple[list[dict], bytes]]:
    """The runs and the collapsed text of each text, given as lists of words."""
    number: dict[bytes, int] = {}
    counts = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(counts + 1)
    first = ends - counts - 1
    words = np.empty(int(ends[-1]), dtype=np.int64)
    for k, text in enumerate(texts):
        words[first[k] : ends[k] - 1] = [number.setdefault(w, len(number)) for w in text]
    # Each text ends with a word of its own: no run crosses it.
    words[ends - 1] = len(number) + np.arange(len(texts))
    runs = caught_runs(words, int(counts.max()), min_length, min_periods)
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeated) == 0
    cuts = np.searchsorted(runs[:, 0], np.append(first, len(words)))
    out = []
    for k, text in enumerate(texts):
        own = runs[cuts[k] : cuts[k + 1]]
        if len(own):
            text = [w for w, keep in zip(text, kept[first[k] : ends[k] - 1].tolist()) if keep]
        named = [{"start": s - int(first[k]), "length": n, "period": p} for s, n, p in own.tolist()]
        out.append((named, b" ".join(text)))
    return out


def collapse_runs(
    docs: DataFrame, min_length: int = 24, min_periods: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: id, n_words, its runs by start and period, and the text with one period left of each run.

    A run has at least ``min_length`` words and ``min_periods`` of its smallest
    period. The collapsed text holds the remaining words joined by one space.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            # Texts of similar length are read together: the longest decides how large blocks get.
            size = pc.fill_null(pc.binary_length(part.column(1)), 0)
            order = np.argsort(size.to_numpy(zero_copy_only=False), kind="stable").tolist()
            while order:
                ids, texts, n_words = [], [], 0
                while order and (not texts or n_words < WORDS_AT_ONCE):
                    at = order.pop(0)
                    ids.append(part.column(0)[at].as_py())
                    texts.append((part.column(1)[at].as_py() or "").encode().split())
                    n_words += len(texts[-1])
                runs, collapsed = zip(*_read_together(texts, min_length, min_periods))
                yield pa.record_batch(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array([len(t) for t in texts], pa.int64()),
                        pa.array(runs, pa.list_(_RUN)),
                        pa.array([c.decode() for c in collapsed], pa.string()),
                    ],
                    names=["id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(batches, RUNS)
