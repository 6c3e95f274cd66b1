"""Join helpers that keep hot keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spread_nulls(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    spread_by: str,
    spread: int | None = None,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key``, with null-key rows spread out.

    A shuffle join hashes every null key to the same partition; in the entity
    tree a quarter of all rows (assets, episodes) have no parent, which would
    make one task read all of them. The join key is the pair (key, salt):
    rows with a null key get a salt from 1 to ``spread`` (by default eight
    times the session's shuffle partitions) taken from a hash of
    ``spread_by`` (deterministic, so a recomputed partition after a lost
    executor holds the same rows), all other rows salt 0. The pair is one
    struct on each side, so the optimizer cannot fold the right side's
    constant salt away and both sides hash on (key, salt). Null-key rows
    still match nothing, so the result equals the plain left join.
    """
    # Several salts for each partition: with one, hashing would leave a third of the partitions empty.
    spread = spread or 8 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread)) + 1).otherwise(
        F.lit(0)
    )
    keyed_left = left.withColumn("_join_key", F.struct(F.col(left_key).alias("k"), salt.alias("s")))
    zero = F.lit(0).cast("bigint")
    keyed_right = right.withColumn("_join_key", F.struct(F.col(right_key).alias("k"), zero.alias("s")))
    joined = keyed_left.join(keyed_right, keyed_left["_join_key"] == keyed_right["_join_key"], "left")
    return joined.drop(keyed_left["_join_key"]).drop(keyed_right["_join_key"])
