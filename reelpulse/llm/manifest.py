"""A Merkle manifest of a table: one root digest, and for every row the proof that it belongs to it.

Each row is a leaf. The leaves of a group, in the order of their keys, are hashed
in runs of sixteen until one digest is left, and the groups' digests likewise
form the root. The digests of a level are kept as one string of hexadecimal text
per aligned block: a parent is the hash of a fixed-width piece of that string, and
what stands left and right of a node in its piece are its siblings. A block of 256
nodes thus climbs two levels in one row; the blocks' own digests are the nodes of
the next round. No task holds more than a block of a group, however large it is.

Defined results for odd rows: a null value differs from an empty one; a null group
and a null key come first; repeated rows are leaves of their own next to each
other; an empty table gives no rows; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.common import durable
from reelpulse.operators.positions import in_sorted_ranges, with_positions

WIDTH = 64  # characters of a digest
RUN = 16  # nodes under one parent
BLOCK = RUN * RUN


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows are written alike."""
    texts = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to; it differs from the manifest's root if the row was changed."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _parents(level: str) -> Column:
    """The level above: the hashes of a level's runs, in one string."""
    piece = f"substring({level}, 1 + {RUN * WIDTH} * k, {RUN * WIDTH})"
    runs = f"sequence(0, (length({level}) - 1) div {RUN * WIDTH})"
    return F.expr(f"array_join(transform({runs}, k -> sha2({piece}, 256)), '')")


def _siblings(level: str, node: str) -> str:
    """SQL for what stands left and right of a node in its run."""
    left = f"substring({level}, 1 + {WIDTH} * ({node} - {node} % {RUN}), {WIDTH} * ({node} % {RUN}))"
    right = f"substring({level}, 1 + {WIDTH} * ({node} + 1), {WIDTH} * ({RUN - 1} - {node} % {RUN}))"
    return f"named_struct('left', {left}, 'right', {right})"


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (grp, position, digest, more) in blocks with their levels and the digest each block comes to."""
    member = F.struct("position", "digest", "more")
    blocks = nodes.groupBy("grp", F.expr(f"(position - 1) div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    # A first block that is not full is the whole group; it climbs until one node is left.
    height = F.when(F.col("block") > 0, 2).when(F.size("members") == 1, 0).when(F.size("members") <= RUN, 1).otherwise(2)
    blocks = blocks.withColumn("height", height).withColumn("level0", F.array_join("members.digest", ""))
    blocks = blocks.withColumn("level1", F.when(F.col("height") > 0, _parents("level0")))
    top = F.when(F.col("height") == 2, F.sha2("level1", 256)).otherwise(F.coalesce("level1", "level0"))
    return durable(blocks.withColumn("top", top))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of all rounds, until each group has one block; its digest is the group's."""
    rounds = [_blocks(nodes)]
    while rounds[-1].agg(F.max("block")).first()[0]:
        up = rounds[-1].select("grp", (F.col("block") + 1).alias("position"), F.col("top").alias("digest"), F.lit(None).alias("more"))
        rounds.append(_blocks(up))
    return rounds


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes (grp, position, digest, more) of the first round with their siblings up to the root.

    ``above`` holds per group the siblings over its digest, and columns to keep.
    """
    keep = [c for c in above.columns if c not in ("grp", "proof")]
    above = above.withColumn("position", F.lit(1).cast("long"))
    for blocks in reversed(rounds):
        over = above.select(F.col("grp").alias("_grp"), F.col("position").alias("_position"), "proof", *keep)
        same = blocks["grp"].eqNullSafe(over["_grp"]) & (blocks["block"] + 1 == over["_position"])
        own = F.expr(
            f"concat(if(height > 0, array({_siblings('level0', 'node')}), array()), "
            f"if(height > 1, array({_siblings('level1', '(node div 16)')}), array()), proof)"
        )
        above = (
            blocks.join(over, same)
            .select("grp", "height", "level0", "level1", "proof", *keep, F.posexplode("members").alias("node", "m"))
            .select("grp", "m.position", "m.digest", "m.more", own.alias("proof"), *keep)
        )
    return above


def dataset_manifest(
    docs: DataFrame,
    columns: Sequence[str],
    group: str = "source",
    key: str = "doc_id",
    more: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per row: id, grp, leaf, subroot (its group's digest), root, and proof, its siblings up to the root.

    ``columns`` are those the digests cover. ``more`` names further values of the
    rows to carry along, such as the leaf of a received copy, to be checked with
    :func:`folded_root`.
    """
    more = dict(more or {})
    rows = docs.select(
        F.col(group).alias("grp"),
        F.col(key).alias("id"),
        leaf_digest([F.col(c) for c in columns]).alias("digest"),
        *[value.alias(f"more_{name}") for name, value in more.items()],
    )
    order = [F.col(c).asc_nulls_first() for c in ("grp", "id", "digest")]
    placed = with_positions(in_sorted_ranges(rows, order), by=["grp"])
    carried = F.struct("id", *[F.col(f"more_{name}").alias(name) for name in more])
    leaves = _climb(placed.select("grp", "position", "digest", carried.alias("more")))
    subroots = leaves[-1].select("grp", F.col("top").alias("digest"))
    ordered = with_positions(in_sorted_ranges(subroots, [F.col("grp").asc_nulls_first()]))
    groups = _climb(ordered.select(F.lit(0).alias("grp"), "position", "digest", F.col("grp").alias("more")))
    root = groups[-1].select("grp", F.col("top").alias("root"), F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("proof"))
    over = _descend(groups, root).select(F.col("more").alias("grp"), F.col("digest").alias("subroot"), "root", "proof")
    return _descend(leaves, over).select(
        "more.id", "grp", F.col("digest").alias("leaf"), "subroot", "root", "proof", *[f"more.{name}" for name in more]
    )
