"""Operators on small hand-made tables, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelpulse.operators.filters import due_window, facet_filter, facet_options, text_contains
from reelpulse.operators.joins import left_join_spread_nulls
from reelpulse.operators.relations import latest_per_group, latest_versions
from reelpulse.operators.rollup import daily_rollup
from reelpulse.operators.tables import append_rows, default_if_empty, page

AS_OF = dt.datetime(2025, 6, 1)
D = dt.timedelta(days=1)


def _facets(spark):
    rows = [("P1", "Animation"), ("P1", None), ("P1", "Lighting"), ("P2", "Animation"), ("P2", None)]
    return spark.createDataFrame(rows, "project string, department string")


def test_facet_null_is_a_choice(spark):
    got = facet_filter(_facets(spark), {"project": ["P1"], "department": ["Animation", None]}).collect()
    assert sorted((r.project, r.department or "") for r in got) == [("P1", ""), ("P1", "Animation")]


def test_facet_empty_or_all_values_is_identity(spark):
    df = _facets(spark)
    assert facet_filter(df, {"project": [], "department": None}).count() == 5
    assert facet_filter(df, {"department": ["Animation", "Lighting", None]}).count() == 5


def test_facet_options_include_null(spark):
    got = {(r.facet, r.value) for r in facet_options(_facets(spark), {"d": "department"}).collect()}
    assert got == {("d", "Animation"), ("d", "Lighting"), ("d", None)}


def test_due_windows_at_the_edges(spark):
    rows = [
        ("a", AS_OF, AS_OF),
        ("b", AS_OF + 14 * D, AS_OF),
        ("c", AS_OF + 14 * D + dt.timedelta(microseconds=1), AS_OF),
        ("d", AS_OF - dt.timedelta(microseconds=1), AS_OF - 20 * D),
        ("e", None, AS_OF - 14 * D),
        ("f", AS_OF - 14 * D, None),
        ("g", None, None),
    ]
    df = spark.createDataFrame(rows, "k string, task_due_date timestamp_ntz, task_start_date timestamp_ntz")

    def keys(window):
        return sorted(r.k for r in due_window(df, window, AS_OF).collect())

    assert keys("now") == ["a", "b"]
    assert keys("next_week") == ["a", "b", "d", "f"]
    assert keys("last_week") == ["a", "b", "c", "e", "f"]
    assert keys("reset") == ["a", "b", "c", "d", "e", "f", "g"]


def test_text_filter_ignores_case_and_keeps_spaces(spark):
    df = spark.createDataFrame([("prp_Lantern_v2",), ("prp_lantern ",), ("lamp",), (None,)], "asset_name string")
    assert sorted(r.asset_name for r in text_contains(df, "asset_name", "lantern").collect()) == [
        "prp_Lantern_v2",
        "prp_lantern ",
    ]


def test_daily_rollup(spark):
    t = dt.datetime(2025, 1, 2, 9)
    rows = [
        ("a", t, t + D, 1.0),
        ("a", t + dt.timedelta(hours=5), t + D, 2.0),
        (None, t, t, 5.0),
        ("b", None, t, 7.0),
        ("c", t, t, None),
    ]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz, x double")
    got = daily_rollup(df, ["k"], {"sd": "s", "ed": "e"}, {"x": "x"}, count_as="n").orderBy("k").collect()
    assert [tuple(r) for r in got] == [
        ("a", dt.date(2025, 1, 2), dt.date(2025, 1, 3), 2, 3.0),
        ("c", dt.date(2025, 1, 2), dt.date(2025, 1, 2), 1, 0.0),
    ]


def test_page_positions(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "id int, g int")
    got = page(df, [F.col("g").desc(), F.col("id").asc()], number=2, size=10).collect()
    assert [r.position for r in got] == list(range(11, 21))
    want = sorted(range(50), key=lambda i: (-(i % 3), i))[10:20]
    assert [r.id for r in got] == want


def test_default_if_empty(spark):
    default = spark.createDataFrame([("", 0)], "t string, n int")
    empty = spark.createDataFrame([], "t string, n int")
    full = spark.createDataFrame([("a", 1), ("b", 2)], "t string, n int")
    assert [tuple(r) for r in default_if_empty(empty, default).collect()] == [("", 0)]
    assert sorted(tuple(r) for r in default_if_empty(full, default).collect()) == [("a", 1), ("b", 2)]


def test_append_rows_by_name_with_missing_column(spark):
    df = spark.createDataFrame([("a", 1, "X")], "t string, n int, r string")
    extra = spark.createDataFrame([(2, "b")], "n int, t string")
    assert [tuple(r) for r in append_rows(df, extra).collect()] == [("a", 1, "X"), ("b", 2, None)]


def test_spread_nulls_join_equals_left_join(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 30), (4, None), (5, 99)], "id long, pid long")
    right = spark.createDataFrame([(10, "ten"), (30, "thirty")], "rid long, name string")
    got = left_join_spread_nulls(left, right, "pid", "rid", "id").select("id", "name").collect()
    plain = left.join(right, left.pid == right.rid, "left").select("id", "name").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, plain), key=str)


def test_latest_per_group_null_wins_and_ties_are_stable(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, 7, "a", t), (1, 7, "b", None), (2, 7, "c", t), (2, 7, "d", t), (3, 7, "e", t)]
    df = spark.createDataFrame(rows, "task_id long, person_id long, name string, updated_at timestamp_ntz")
    got = {r.task_id: r.name for r in latest_per_group(df, ["task_id", "person_id"]).collect()}
    assert got == {1: "b", 2: "d", 3: "e"}


def test_latest_versions_collapses_copies_and_edits(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "old", t), (1, "new", t + D), (1, "new", t + D), (2, "only", t)]
    df = spark.createDataFrame(rows, "id long, text string, updated_at timestamp_ntz")
    got = sorted(tuple(r) for r in latest_versions(df).collect())
    assert got == [(1, "new", t + D), (2, "only", t)]


def test_keyed_batch_table_compaction_keeps_the_content(spark, scratch_dir):
    from reelpulse.sources.batched import KeyedBatchTable

    t = dt.datetime(2025, 1, 1)
    table = KeyedBatchTable(
        spark, f"{scratch_dir}/kb", spark.createDataFrame([], "id long, v string, updated_at timestamp_ntz").schema,
        keys=["id"], order=[F.col("updated_at").desc()],
    )
    batches = [
        [(1, "a", t), (2, "b", t)],
        [(1, "a2", t + D), (3, "c", t)],
        [(2, "old", t - D), (4, "d", t)],
        [(3, "c2", t + D)],
    ]
    schema = "id long, v string, updated_at timestamp_ntz"
    for i, rows in enumerate(batches[:3]):
        table.write_batch(spark.createDataFrame(rows, schema), i)
    before = sorted(tuple(r) for r in table.read().collect())
    table.compact(2)
    assert sorted(tuple(r) for r in table.read().collect()) == before
    table.write_batch(spark.createDataFrame(batches[3], schema), 3)
    table.write_batch(spark.createDataFrame(batches[1], schema), 1)
    got = {r.id: r.v for r in table.read().collect()}
    assert got == {1: "a2", 2: "b", 3: "c2", 4: "d"}


def test_last_week_can_be_kept_unfiltered(spark):
    rows = [("a", AS_OF, AS_OF), ("b", None, None)]
    df = spark.createDataFrame(rows, "k string, task_due_date timestamp_ntz, task_start_date timestamp_ntz")
    assert due_window(df, "last_week", AS_OF, keep_last_week_unfiltered=True).count() == 2
    assert [r.k for r in due_window(df, "last_week", AS_OF).collect()] == ["a"]


def test_within_and_tracker_order(spark):
    from reelpulse.operators.filters import within
    from reelpulse.operators.tables import multi_sort

    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 1.0), (4, 9.0)], "id int, x double")
    assert sorted(r.id for r in df.where(within("x", 1, 5)).collect()) == [1, 3]
    assert [r.id for r in multi_sort(df, "x").collect()] == [3, 1, 4, 2]
    assert [r.id for r in multi_sort(df, ("x", "desc")).collect()] == [2, 4, 1, 3]
