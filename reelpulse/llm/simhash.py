"""Near-duplicate groups of documents by SimHash fingerprints.

Fingerprints within ``max_distance`` bits of each other are found by hashing
balls: each distinct fingerprint is sent to every value within half that
distance of it. Two fingerprints that are close enough meet at a value midway,
and one value can only receive the few fingerprints around it, so no bucket
grows with the data. Copies of a text share one fingerprint and take part once.

Defined results for odd rows: a null or blank text has fingerprint 0, which is
linked like any other; fewer words than a shingle form one shingle; repeated
rows share a fingerprint; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.common import durable, row_key, shuffle_width

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority of the bits of the hashes of a text's word shingles, as an unsigned number."""
    # Bytes are lower-cased and split on ASCII letters and blanks only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles[at : at + SHINGLES_AT_ONCE]])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, BITS // 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text", *more: str) -> DataFrame:
    """Rows (id, fingerprint) and ``more`` text columns; the fingerprint's 64 bits are held in a signed long."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column(1)], dtype=np.uint64)
            yield pa.record_batch(
                [part.column(0), pa.array(found.view(np.int64)), *part.columns[2:]], names=["id", "fingerprint", *more]
            )

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string"), *more).mapInArrow(
        batches, ", ".join(["id long, fingerprint long", *[f"{c} string" for c in more]])
    )


def _ball(fingerprint_column: Column, radius: int) -> Column:
    """Every value within ``radius`` bits, with the number of bits it differs by."""
    masks = []
    for distance in range(radius + 1):
        for bits in combinations(range(BITS), distance):
            mask = sum(1 << b for b in bits)
            masks.append((mask - (1 << BITS) if mask >> (BITS - 1) else mask, distance))
    table = F.lit([m for m, _ in masks])
    near = F.transform(table, lambda m: fingerprint_column.bitwiseXOR(m))
    if radius == 0:
        return F.array(F.struct(fingerprint_column.alias("meet"), F.lit(0).alias("distance")))
    return F.transform(
        near,
        lambda v: F.struct(v.alias("meet"), F.bit_count(v.bitwiseXOR(fingerprint_column)).alias("distance")),
    )


def close_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``max_distance`` bits.

    Everything that meets at a value is linked to one fingerprint close to it,
    which joins the same groups as all pairs would.
    """
    inner, outer = max_distance // 2, max_distance - max_distance // 2
    # Few and small rows become many: they are spread over all tasks first.
    spread = distinct.repartition(shuffle_width(distinct.sparkSession), "fingerprint")
    met = spread.select("fingerprint", F.explode(_ball(F.col("fingerprint"), outer)).alias("m")).select(
        "fingerprint", "m.meet", "m.distance"
    )
    # For an odd distance only one side of a pair is in the inner ball.
    centres = met.groupBy("meet").agg(
        F.min(F.when(F.col("distance") <= inner, F.col("fingerprint"))).alias("a"),
        F.collect_list("fingerprint").alias("near"),
    )
    return (
        centres.where((F.size("near") > 1) & F.col("a").isNotNull())
        .select("a", F.explode("near").alias("b"))
        .where(F.col("a") != F.col("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .distinct()
    )


def connected_groups(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the links (a, b); the root is the smallest node reachable.

    Each pass ties the larger neighbours of a node, then its smaller ones, to
    the smallest of them, until the links form stars. Minima are taken before
    the shuffle, so a node with very many links costs a row per task.
    """
    links = durable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = durable(
            small.union(lowest.select("a", F.col("least").alias("b"))).where("a != b").distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now


def _rooted(marked: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """Per distinct fingerprint the root of its group and the smallest ``first`` of its rows."""
    distinct = durable(marked.groupBy("fingerprint").agg(F.min(first).alias("first")))
    groups = connected_groups(close_fingerprints(distinct.select("fingerprint"), max_distance))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id, its fingerprint and the smallest id of its group."""
    marked = durable(fingerprints(docs, shingle_words, key, text))
    rooted = _rooted(marked, F.col("id"), max_distance)
    heads = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(heads, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("id", "fingerprint", "component_id")


def one_per_group(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest id stays.

    Rows without an id come after all others. Different texts that share an id,
    or have none, are documents of their own.
    """
    named = docs.withColumn("_row", row_key(key, text))
    marked = durable(fingerprints(named, shingle_words, key, text, "_row"))
    rooted = _rooted(marked, F.struct(F.col("id").isNull(), "id", "_row"), max_distance)
    heads = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first._row")
    return named.join(heads, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
