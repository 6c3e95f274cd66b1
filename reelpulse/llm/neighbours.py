"""Nearest neighbours of vectors through learned partitions.

A sample of the vectors is joined to a neighbour graph, the graph is cut into
balanced parts with few edges between them, and a small classifier learns which
part a vector belongs to. Every vector is filed under its most probable part,
and a query visits its most probable ones, where distances are exact.

Equal vectors are searched and filed once, with their smallest ids, which are
the only ones that can be among the nearest.

Defined results for odd rows: vectors that are null, empty, zero, of another
length than most, or that hold null or non-finite numbers take no part; ties go
to the smaller id; with fewer vectors than asked for, all are returned; an empty
table gives no row; other columns of the input are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.common import durable

SAMPLE = 6_000  # vectors that the parts and the classifier are learned from
PART_SIZE = 2_000  # vectors wanted in a part
LEAST_PER_PART = 60  # vectors of the sample in a part
BLOCK_ROWS = 20_000  # vectors of a part that one task compares at a time


def _neighbour_lists(x: np.ndarray, k: int = 12) -> np.ndarray:
    """The ``k`` nearest others of each vector of the sample."""
    sizes, out = (x * x).sum(axis=1), []
    for at in range(0, len(x), 1000):
        gaps = sizes[None, :] - 2 * x[at : at + 1000] @ x.T
        gaps[np.arange(len(gaps)), at + np.arange(len(gaps))] = np.inf
        out.append(np.argpartition(gaps, min(k, len(x) - 2), axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, levels: int) -> np.ndarray:
    """Cuts the neighbour graph of ``x`` in halves ``levels`` times; returns each vector's part."""
    near, part = _neighbour_lists(x), np.zeros(len(x), dtype=np.int64)
    rng = np.random.default_rng(0)
    for _ in range(levels):
        halves = np.zeros(len(x), dtype=np.int64)
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            place = np.full(len(x), -1)
            place[own] = np.arange(len(own))
            a, b = np.repeat(np.arange(len(own)), near.shape[1]), place[near[own]].ravel()
            a, b = np.concatenate([a[b >= 0], b[b >= 0]]), np.concatenate([b[b >= 0], a[b >= 0]])
            degree = np.bincount(a, minlength=len(own)) + 1.0
            # The slowest wave over the graph changes sign where few edges are cut.
            wave = x[own] @ rng.standard_normal(x.shape[1])
            for _ in range(60):
                wave = wave - (wave * degree).sum() / degree.sum()
                wave = 0.5 * wave + 0.5 * (wave + np.bincount(a, wave[b], len(own))) / degree
                wave /= np.abs(wave).max() + 1e-30
            side = np.zeros(len(own), dtype=np.int64)
            side[np.argsort(wave, kind="stable")[len(own) // 2 :]] = 1
            for _ in range(10):  # equal numbers change sides where that cuts fewer edges
                ones = np.bincount(a, side[b], len(own))
                gain = np.where(side == 1, degree - 1 - 2 * ones, 2 * ones - degree + 1)
                up, down = (np.flatnonzero(side == s)[np.argsort(-gain[side == s], kind="stable")] for s in (0, 1))
                n = min(len(up), len(down))
                n = int((gain[up[:n]] + gain[down[:n]] > 2).sum()) // 2
                if not n:
                    break
                side[up[:n]], side[down[:n]] = 1, 0
            halves[own] = side
        part = 2 * part + halves
    return part


@dataclass
class PartClassifier:
    """One hidden layer between a vector and the scores of the parts."""

    centre: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, part: np.ndarray, hidden: int = 128, rounds: int = 40) -> PartClassifier:
        rng, n_parts = np.random.default_rng(1), int(part.max()) + 1
        model = cls(
            np.vstack([x.mean(axis=0), x.std(axis=0) + 1e-12]),
            rng.standard_normal((x.shape[1] + 1, hidden)) / np.sqrt(x.shape[1]),
            np.zeros((hidden + 1, n_parts)),
        )
        state = {name: [np.zeros_like(getattr(model, name)) for _ in (0, 1)] for name in ("inner", "outer")}
        step = 0
        for _ in range(rounds if n_parts > 1 else 0):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                step += 1
                first, middle, scores = model._layers(x[rows])
                wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
                wrong /= wrong.sum(axis=1, keepdims=True)
                wrong[np.arange(len(rows)), part[rows]] -= 1
                back = (wrong @ model.outer[:-1].T) * (middle[:, :-1] > 0)
                for name, change in (("outer", middle.T @ wrong), ("inner", first.T @ back)):
                    change = change / len(rows) + 1e-4 * getattr(model, name)
                    mean, square = state[name]
                    mean += 0.1 * (change - mean)
                    square += 0.01 * (change**2 - square)
                    size = 0.003 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    getattr(model, name)[...] -= size * mean / (np.sqrt(square) + 1e-8)
        return model

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        one = np.ones((len(x), 1))
        first = np.hstack([(x - self.centre[0]) / self.centre[1], one])
        middle = np.hstack([np.maximum(first @ self.inner, 0), one])
        return first, middle, middle @ self.outer

    def probable(self, x: np.ndarray, parts: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        return np.argsort(-self._layers(x)[2], axis=1, kind="stable")[:, :parts]

    def visits_for(self, x: np.ndarray, recall: float, parts: int) -> int:
        """How many parts vectors like ``x`` have to visit to meet that share of their neighbours."""
        likely = self.probable(x, parts)
        place = np.argsort(likely, axis=1)
        needed = np.take_along_axis(place, likely[_neighbour_lists(x, 10), 0], axis=1)
        return 1 + int(np.quantile(needed, recall, method="higher"))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & sound & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.95,
    sample: int = SAMPLE,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Rows (query_id, rank, id, score): the ``k`` nearest others of each query by Euclidean distance.

    ``recall`` is the share of the true neighbours to aim for.
    """
    spark = vectors.sparkSession
    out = "query_id long, rank int, id long, score double"
    rows = vectors.where(_usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")
    )
    width = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], out)
    width = width["n"]
    rows = rows.where(F.size("v") == width)
    # One row per different vector: its k + 1 smallest ids are enough, as a query is not its own neighbour.
    order = Window.partitionBy("v").orderBy("id")
    few = rows.select("id", "v", F.row_number().over(order).alias("n")).where(F.col("n") <= k + 1)
    asked = rows.where("asks").groupBy("v").agg(F.lit(True).alias("asked"))
    distinct = durable(
        few.groupBy("v").agg(F.min("id").alias("first"), F.sort_array(F.collect_list("id")).alias("ids"))
        .join(asked, "v", "left")
        .select("first", "v", "ids", F.coalesce("asked", F.lit(False)).alias("asked"))
    )
    total = distinct.count()
    learned = distinct.select("v", F.xxhash64("first").alias("h")).orderBy("h").limit(sample).select("v").toArrow()
    x = _matrix(learned["v"], width)
    held, x = np.split(x, [len(x) // 6])
    wanted = min(total / PART_SIZE, len(x) / LEAST_PER_PART)
    levels = max(0, int(np.floor(np.log2(max(wanted, 1)))))
    part = balanced_parts(x, levels) if levels else np.zeros(len(x), dtype=np.int64)
    classifier = PartClassifier.fit(x, part)
    visits = classifier.visits_for(held, recall, 1 << levels) if levels else 1
    shared = spark.sparkContext.broadcast(classifier)  # its size depends on the sample alone

    def route(parts):
        for batch in parts:
            likely = shared.value.probable(_matrix(batch.column(1), width), 1 << levels).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(likely), pa.list_(pa.int32()))], names=[*batch.schema.names, "parts"]
            )

    routed = durable(distinct.mapInArrow(route, "first long, v array<double>, ids array<long>, asked boolean, parts array<int>"))
    filed = routed.select(F.get("parts", F.lit(0)).alias("part"), F.col("first").alias("entry"), F.col("v").alias("u"), "ids")
    # Where the usual parts hold fewer vectors than are wanted, a query goes on to the next ones.
    filled = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}
    held_by = F.lit([filled.get(p, 0) for p in range(1 << levels)])
    before = F.aggregate(F.slice("parts", 1, F.col("place")), F.lit(0).cast("long"), lambda n, p: n + F.get(held_by, p))
    visiting = (
        routed.where("asked")
        .select("first", "v", "parts", F.posexplode("parts").alias("place", "part"))
        .where((F.col("place") < visits) | (before <= k))
        .select("part", "first", "v")
    )
    # Large parts, and many queries of one part, are cut into blocks that are compared two by two.
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    cuts = durable(blocks(filed, "nr").join(blocks(visiting, "nq"), "part"))

    def dealt(df: DataFrame, by: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(by), F.col(own)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return df.join(cuts, "part").withColumn(own + "_at", block).withColumn(other + "_at", each).drop("nr", "nq")

    def compare(asking: pa.Table, there: pa.Table) -> pa.Table:
        schema = pa.schema([("first", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
        if not asking.num_rows or not there.num_rows:
            return schema.empty_table()
        a, b = _matrix(asking["v"], width), _matrix(there["u"], width)
        ids, sizes, found = there["ids"].to_pylist(), (b * b).sum(axis=1), []
        for at in range(0, len(a), 500):
            some = a[at : at + 500]
            rough = sizes[None, :] - 2 * some @ b.T
            last = min(k, len(b) - 1)
            # All that may be as close as the last one wanted, up to the error of the rough distance.
            bound = np.partition(rough, last, axis=1)[:, last] + 1e-12 * width * (sizes.max() + (some * some).sum(axis=1))
            query, place = np.nonzero(rough <= bound[:, None])
            exact = np.sqrt(((b[place] - some[query]) ** 2).sum(axis=1))
            cuts = np.searchsorted(query, np.arange(len(some) + 1)).tolist()
            for q, own in enumerate(map(slice, cuts, cuts[1:])):
                best = sorted((g, i) for g, p in zip(exact[own].tolist(), place[own].tolist()) for i in ids[p])[: k + 1]
                found += [(asking["first"][at + q].as_py(), i, g) for g, i in best]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    where = ["part", "nr_at", "nq_at"]
    found = (
        dealt(visiting, "first", "nq", "nr")
        .groupBy(*where)
        .cogroup(dealt(filed, "entry", "nr", "nq").groupBy(*where))
        .applyInArrow(compare, "first long, id long, score double")
    )
    closest = Window.partitionBy("first").orderBy("score", "id")
    answers = (
        found.withColumn("n", F.row_number().over(closest))
        .where(F.col("n") <= k + 1)
        .groupBy("first")
        .agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near"))
    )
    # Every query takes the answer of its vector, without itself.
    per_query = rows.where("asks").select("id", "v").join(distinct.where("asked").select("v", "first"), "v").join(answers, "first")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return per_query.select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "n")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("n.id").alias("id"), F.col("n.score").alias("score")
    )
