"""Filter menus from the stored index, and id ranges for parallel reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from studio import small_studio, task
from support import data_dir
from reelpulse.sources.ranges import range_conditions, read_ranges
from reelpulse.sources.tracker import Tracker


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def studio(spark):
    return small_studio(spark)


def test_ranges_hold_every_id_once_and_are_of_similar_size(spark):
    t = Tracker(spark, data_dir("sf0.01"))
    found = read_ranges(t).collect()
    for name in ("project", "task", "task_comment", "entity"):
        own = sorted((r for r in found if r.table_name == name), key=lambda r: r.range_no)
        total = t.table(name).count()
        most_repeated = t.table(name).groupBy("id").count().agg(F.max("count")).first()[0]
        assert [r.range_no for r in own] == list(range(1, len(own) + 1)) and len(own) <= 16
        assert own[0].from_id is None and own[-1].to_id is None
        assert all(a.to_id == b.from_id for a, b in zip(own, own[1:]))
        assert sum(r.rows for r in own) == total
        assert max(r.rows for r in own) <= 1.2 * total / 16 + 100 + most_repeated
        counts = [t.table(name).where(c).count() for c in range_conditions(own)]
        assert counts == [r.rows for r in own]


def test_ranges_of_repeated_ids_and_empty_tables(spark, studio):
    hot = studio.task.where("id = 100").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("n")
    found = read_ranges(studio.with_table("task", studio.task.union(hot)), 4).collect()
    assert sum(r.rows for r in found if r.table_name == "task") == 507
    assert [tuple(r) for r in found if r.table_name == "day_off"] == [("day_off", 1, None, None, 0)]
