"""Removal of passages that an earlier document, or the same one, already holds.

A window is a run of words. Any window holds a whole block of half its size,
counted from the start of its document. So blocks that do not overlap are the
index, and every run of a block's size is looked up in it. Where a block occurs
elsewhere, the hit is extended: the windows around it are compared, and each but
the first of all equal ones marks its words. Neighbouring marks join to the
longest repeated passage.

Documents are dealt into groups of bounded size. Groups exchange packed arrays
of hashes, and one entry per distinct window, so a passage that very many
documents share costs one entry per group. Lookups use short hashes, which can
only add comparisons; windows are compared by hashes of 64 bits within a
bucket.

Defined results for odd rows: a null text has no words; a row
without an id comes before all others; documents shorter than
a window keep all words; of repeated rows with one id the first in order of
their text is the earlier; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 6 << 20
BUCKET_WORDS = 1 << 21
CHUNK_BYTES = 1 << 20
NO_ID = -(1 << 63)  # stands for a missing id, which comes before all others
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the differences of hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _chunk_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of some bytes, which start and end with a blank."""
    up, down = _powers(1 << int(len(data)).bit_length())
    blank = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])
    return _mixed((sums[ends - 1] - sums[starts - 1]) * down[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and the number of words of each text."""
    hashes, counts, at = [np.empty(0, np.uint64)], [], 0
    while at < len(texts):
        some, size = [], 0
        while at < len(texts) and (not some or size + len(texts[at]) < CHUNK_BYTES):
            some.append(texts[at])
            size += len(texts[at])
            at += 1
        hashes.append(_chunk_hashes(np.frombuffer(b" " + b" ".join(some) + b" ", dtype=np.uint8)))
        counts += [len(t.split()) for t in some]
    return np.concatenate(hashes), np.array(counts, dtype=np.int64)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, also of those that cross documents."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_WORD_BASE) + words[k : k + n]
    return _mixed(out)


class _Group:
    """The documents of a group in order, with the hashes of their words."""

    def __init__(self, table: pa.Table, window: int) -> None:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = table["id"].to_numpy()
        self.texts = [(t or "").encode() for t in table["text"].to_pylist()]
        self.words, self.counts = word_hashes(self.texts)
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.doc = np.repeat(np.arange(len(self.ids)), self.counts)
        self.window, self.block = window, (window + 1) // 2

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs within one document, and where they start."""
        hashes = _runs(self.words, size)
        at = np.flatnonzero(self.doc[: len(hashes)] == self.doc[size - 1 :][: len(hashes)])
        return hashes[at], at


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket in the upper half of a number and a short hash in the lower one."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | (hashes & np.uint64(0xFFFFFFFF))


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places of its entries in their order."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(bucket[part[0]]), part


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)], schema=schema)


def _numbers(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype=dtype) for b in column.to_pylist()]


_LOOKUPS = pa.schema([("bucket", pa.int64()), ("grp", pa.int64()), ("runs", pa.binary()), ("blocks", pa.binary())])
_WINDOWS = pa.schema(
    [("bucket", pa.int64()), ("grp", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary()), ("starts", pa.binary())]
)
_ANSWERS = pa.schema([("grp", pa.int64()), ("found", pa.binary())])
_KEPT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _repeated_blocks(table: pa.Table) -> pa.Table:
    """To each group, which of its runs are a block somewhere and also occur in another group."""
    runs = _numbers(table["runs"], np.uint32)
    blocks = np.unique(np.concatenate(_numbers(table["blocks"], np.uint32)))
    values, counts = np.unique(np.concatenate(runs), return_counts=True)
    twice = np.intersect1d(values[counts > 1], blocks, assume_unique=True)
    upper = np.uint64(table["bucket"][0].as_py()) << np.uint64(32)
    rows = []
    for group, own in zip(table["grp"].to_pylist(), runs):
        hit = np.intersect1d(own, twice, assume_unique=True)
        if len(hit):
            rows.append((group, (hit.astype(np.uint64) | upper).tobytes()))
    return _table(rows, _ANSWERS)


def _later_windows(table: pa.Table) -> pa.Table:
    """To each group, which of its windows start earlier in another group."""
    parts = _numbers(table["hashes"], np.uint64)
    hashes = np.concatenate(parts)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    ids, starts = (np.concatenate(_numbers(table[c], t)) for c, t in (("ids", np.int64), ("starts", np.uint32)))
    order = np.lexsort((starts, ids, hashes))
    later = order[1:][hashes[order][1:] == hashes[order][:-1]]
    groups = table["grp"].to_pylist()
    return _table([(groups[k], hashes[later[at]].tobytes()) for k, at in _by_bucket(owner[later])], _ANSWERS)


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, n_words, n_removed, and the kept words joined by one space."""
    known = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID))
    rows = docs.select(known.alias("id"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups, buckets = 1 + size // GROUP_BYTES, 1 + size // (6 * BUCKET_WORDS)
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(n_groups)).alias("grp"), "id", "text")

    def look_up(table: pa.Table) -> pa.Table:
        group = _Group(table, window)
        hashes, at = group.runs(group.block)
        keys = _keys(hashes, buckets)
        aligned = np.unique(keys[(at - group.first[group.doc[at]]) % group.block == 0])
        keys, number = np.unique(keys), table["grp"][0].as_py()
        bounds = np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)
        cuts, block_cuts = np.searchsorted(keys, bounds), np.searchsorted(aligned, bounds)
        short = lambda x: x.astype(np.uint32).tobytes()
        found = np.flatnonzero(np.diff(cuts)).tolist()
        return _table(
            [
                (b, number, short(keys[cuts[b] : cuts[b + 1]]), short(aligned[block_cuts[b] : block_cuts[b + 1]]))
                for b in found
            ],
            _LOOKUPS,
        )

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _table([], _WINDOWS)
        group = _Group(table, window)
        hashes, at = group.runs(group.block)
        hit = np.zeros(len(group.words) + 1, dtype=np.int64)
        hit[at[np.isin(_keys(hashes, buckets), np.concatenate(_numbers(answers["found"], np.uint64)))] + 1] = 1
        hits = np.cumsum(hit)
        hashes, at = group.runs(window)
        near = hits[at + window - group.block + 1] > hits[at]
        hashes, first = np.unique(hashes[near], return_index=True)
        order = np.argsort(first)
        hashes, at = hashes[order], at[near][first[order]]
        doc = group.doc[at]
        ids, starts = group.ids[doc], (at - group.first[doc]).astype(np.uint32)
        number = table["grp"][0].as_py()
        return _table(
            [
                (b, number, hashes[k].tobytes(), ids[k].tobytes(), starts[k].tobytes())
                for b, k in _by_bucket(_mixed(hashes + np.uint64(1)) % np.uint64(buckets))
            ],
            _WINDOWS,
        )

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], _KEPT)
        group = _Group(table, window)
        hashes, at = group.runs(window)
        repeated = np.ones(len(at), dtype=bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        if answers.num_rows:
            repeated |= np.isin(hashes, np.concatenate(_numbers(answers["found"], np.uint64)))
        edge = np.zeros(len(group.words) + 1, dtype=np.int64)
        np.add.at(edge, at[repeated], 1)
        np.add.at(edge, at[repeated] + window, -1)
        keep = np.cumsum(edge)[:-1] == 0
        out = []
        for k, (a, b) in enumerate(zip(group.first[:-1].tolist(), group.first[1:].tolist())):
            words, kept = group.texts[k].split(), keep[a:b]
            n_kept = int(kept.sum())
            if n_kept < len(words):
                words = [w for w, ok in zip(words, kept.tolist()) if ok]
            out.append((int(group.ids[k]), b - a, b - a - n_kept, b" ".join(words).decode()))
        return _table(out, _KEPT)

    lookups = dealt.groupBy("grp").applyInArrow(look_up, "bucket long, grp long, runs binary, blocks binary")
    answers = "grp long, found binary"
    blocks = lookups.groupBy("bucket").applyInArrow(_repeated_blocks, answers)
    windows = (
        dealt.groupBy("grp")
        .cogroup(blocks.groupBy("grp"))
        .applyInArrow(extend, "bucket long, grp long, hashes binary, ids binary, starts binary")
    )
    later = windows.groupBy("bucket").applyInArrow(_later_windows, answers)
    return (
        dealt.groupBy("grp")
        .cogroup(later.groupBy("grp"))
        .applyInArrow(clean, "id long, n_words long, n_removed long, kept string")
        .withColumn("id", F.nullif("id", F.lit(NO_ID)))
    )
