"""Packing documents into training sequences of a fixed number of tokens.

Where a document goes depends only on its length, and there are no more lengths
than a sequence has tokens. So the layout is planned on the counts of each
length: large lengths are rounded up within groups of equal size, sequences are
composed from the few rounded lengths, real lengths take the places of the
rounded ones, and small lengths are then put where they fit best. The plan is a
small table. Documents find their place in it by their rank among those of
their length, so no task ever sees more than its share of them.

Defined results for odd rows: a null text is an empty one, which is the end
token alone; a text longer than a sequence is cut into whole sequences, but for
its first piece; repeated rows are packed one by one; other columns of the
input are ignored.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.common import durable, shuffle_width
from reelpulse.llm.tokens import text_encoder

SMALL_PART = 8  # lengths up to an eighth of a sequence are small
GROUPS = 8192
TEXTS_AT_ONCE = 4000


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows (id, piece, start, length, ids_crc32) of every document's tokens and its end token."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for part in (p.slice(at, TEXTS_AT_ONCE) for p in parts for at in range(0, p.num_rows, TEXTS_AT_ONCE)):
            rows: list[tuple[int, int, int, int, int]] = []
            for key_value, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                data = memoryview(ids + end)
                n = len(data) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [
                    (key_value, k, a, b - a, zlib.crc32(data[4 * a : 4 * b]))
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(
        batches, "id long, piece int, start long, length long, ids_crc32 long"
    )


class Layout:
    """Sequences planned from the number of documents of each length.

    ``places`` holds rows (length, first rank, documents, first sequence,
    documents side by side, offset). Equal sequences are kept as one run.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = GROUPS) -> None:
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int, int, int]] = []
        self._ranks: dict[int, int] = defaultdict(int)
        self._free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
        large = {n: c for n, c in counts.items() if n > capacity // SMALL_PART}
        self._compose(self._rounded(large, groups))
        for length in sorted(set(counts) - set(large), reverse=True):
            self._fit(length, counts[length])

    @staticmethod
    def _rounded(large: dict[int, int], groups: int) -> dict[int, list[list[int]]]:
        """Groups of equal cardinality: the largest length of each, and its [length, documents] runs."""
        size = max(1, -(-sum(large.values()) // groups))
        out: dict[int, list[list[int]]] = {}
        current, room = None, 0
        for length in sorted(large, reverse=True):
            left = large[length]
            if current is None or not room or left >= size:  # a frequent length is a group of its own
                current, room = out.setdefault(length, []), size
            current.append([length, left])
            room = max(0, room - left)
        return out

    def _compose(self, groups: dict[int, list[list[int]]]) -> None:
        """Fills sequences as full as the rounded lengths left allow, the largest length first."""
        left = {size: sum(c for _, c in runs) for size, runs in groups.items()}
        while left:
            first = max(left)
            room, reached, steps = self.capacity - first, 1, []
            within = (1 << (room + 1)) - 1
            for size in sorted(left, reverse=True):
                for _ in range(min(left[size] - (size == first), room // size)):
                    grown = (reached | reached << size) & within
                    if grown == reached:
                        break
                    steps.append((size, reached))
                    reached = grown
            total, chosen = reached.bit_length() - 1, [first]
            for size, before in reversed(steps):
                if not before >> total & 1:
                    chosen.append(size)
                    total -= size
            times = min(left[s] // chosen.count(s) for s in set(chosen))
            for size in chosen:
                left[size] -= times
            left = {s: c for s, c in left.items() if c}
            self._substitute([groups[s] for s in chosen], times)

    def _substitute(self, slots: list[list[list[int]]], times: int) -> None:
        """Puts real lengths into ``times`` sequences with one document from each slot's group."""
        while times:
            share = defaultdict(int)
            for runs in slots:
                share[id(runs)] += 1
            same = max(1, min(times, *(runs[0][1] // share[id(runs)] for runs in slots)))
            at = 0
            for runs in slots:
                length = runs[0][0]
                self._place(length, same, self.sequences, 1, at)
                runs[0][1] -= same
                at += length
                if not runs[0][1]:
                    runs.pop(0)
            self._free[self.capacity - at].append((self.sequences, same))
            self.sequences += same
            times -= same

    def _place(self, length: int, documents: int, sequence: int, together: int, offset: int) -> None:
        self.places.append((length, self._ranks[length], documents, sequence, together, offset))
        self._ranks[length] += documents

    def _fit(self, length: int, documents: int) -> None:
        """Best fit: the sequences with the least room that is enough come first."""
        while documents:
            room = next((r for r in range(length, self.capacity) if self._free.get(r)), self.capacity)
            together = room // length
            if room == self.capacity and not self._free.get(room):
                self._free[room].append((self.sequences, -(-documents // together)))
                self.sequences += self._free[room][-1][1]
            first, n = self._free[room].pop()
            full = min(n, documents // together)
            if full:
                self._place(length, full * together, first, together, self.capacity - room)
                self._free[room - together * length].append((first, full))
            documents -= full * together
            if full < n and documents:
                self._place(length, documents, first + full, documents, self.capacity - room)
                self._free[room - documents * length].append((first + full, 1))
                documents, full = 0, full + 1
            if full < n:
                self._free[room].append((first + full, n - full))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` in it."""
    spark = docs.sparkSession
    pieces = durable(token_pieces(docs, tokenizer_file, capacity, end_id, key, text))
    # Ranks are counted within slices of a length, so that a frequent one is spread over tasks.
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("id", "piece"), F.lit(shuffle_width(spark))))
    counts = durable(sliced.groupBy("length", "slice").count())
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "slice").orderBy("id", "piece", "start", "ids_crc32")
    ranked = (
        sliced.withColumn("rank", F.row_number().over(order) - 1)
        .join(firsts, ["length", "slice"])
        .withColumn("rank", F.col("rank") + F.col("first"))
    )
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    layout = Layout(by_length, capacity)
    places = spark.createDataFrame(
        layout.places,
        "length long, first_rank long, documents long, first_sequence long, together long, first_offset long",
    )
    # The plan has a few rows per length and no more lengths than tokens in a sequence.
    step = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(places), "length")
        .where((step >= 0) & (step < F.col("documents")))
        .select(
            "id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(step / F.col("together"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + F.pmod(step, F.col("together")) * F.col("length")).cast("long").alias("offset"),
        )
    )
