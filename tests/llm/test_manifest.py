"""The manifest against a tree that is built and walked in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from reelpulse.llm.manifest import dataset_manifest, folded_root, leaf_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some nodes, and of each node the siblings left and right of its ancestors."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, own in enumerate(at):
            run = own - own % 16
            proofs[k].append(("".join(nodes[run:own]), "".join(nodes[own + 1 : run + 16])))
        nodes = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        at = [own // 16 for own in at]
    return nodes[0], proofs


def test_every_size_of_group_has_the_plain_tree(spark):
    sizes = {None: 3, "a": 1, "b": 16, "c": 17, "Ü": 256, "d": 257, "e": 300, "f": 700} | {f"s{k}": 1 for k in range(12)}
    rows = [(1000 * k + n, source, f"text {n}" if n % 5 else None) for k, (source, size) in enumerate(sizes.items()) for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    found = dataset_manifest(docs, ["doc_id", "source", "text"])
    got = {r.id: (r.grp, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect()}
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {g: plain_tree([plain_leaf(r) for r in sorted(rows) if r[1] == g]) for g in groups}
    root, over = plain_tree([trees[g][0] for g in groups])
    for k, group in enumerate(groups):
        for row, proof in zip([r for r in sorted(rows) if r[1] == group], trees[group][1]):
            assert got[row[0]] == (group, plain_leaf(row), trees[group][0], root, proof + over[k])
    assert len(got) == len(rows)


def test_only_changed_rows_miss_the_root(spark, odd_docs, no_docs):
    changed = F.when(F.col("doc_id") == 4, F.lit("other")).otherwise(F.col("text"))
    copy = {"copy": leaf_digest([F.col("doc_id"), changed])}
    found = dataset_manifest(odd_docs, ["doc_id", "text"], group="word", more=copy)
    rows = found.select("id", (folded_root(F.col("copy"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert sorted(r.id for r in rows) == sorted(r.doc_id for r in odd_docs.collect())
    assert {r.id for r in rows if not r.same} == {4}
    assert dataset_manifest(no_docs, ["doc_id", "text"], group="word", more=copy).count() == 0


def test_values_of_neighbouring_columns_are_kept_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("", "c"), ("-", "c")], "x string, y string")
    assert rows.select(leaf_digest([F.col("x"), F.col("y")])).distinct().count() == 5
