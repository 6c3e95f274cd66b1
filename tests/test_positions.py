"""Positions and pages from counts of ranges against a plain sort."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelpulse.operators.positions import RANGE, in_sorted_ranges, page_of_ranges, with_positions


@pytest.fixture()
def numbers(spark):
    """Rows with repeated and missing values, in no order."""
    group = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 7)
    return spark.range(20_000).select((F.xxhash64("id") % 100).alias("value"), "id", group.alias("grp"))


def plainly_sorted(numbers):
    return sorted(numbers.collect(), key=lambda r: (r.grp is not None, r.grp or 0, -r.value, r.id))


def by_group():
    return [F.col("grp").asc_nulls_first(), F.col("value").desc(), F.col("id").asc()]


def test_positions_and_pages_equal_a_plain_sort(spark, numbers):
    want = plainly_sorted(numbers)
    ranged = in_sorted_ranges(numbers, by_group(), ranges=50)
    assert ranged.select(RANGE).distinct().count() > 8
    got = with_positions(ranged).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(k + 1, *r) for k, r in enumerate(want)]
    for number, size in [(1, 20), (700, 20), (3, 3000), (7, 3000), (1001, 20)]:
        page = page_of_ranges(ranged, number, size).orderBy("position").collect()
        assert [tuple(r) for r in page] == [tuple(r) for r in got[(number - 1) * size : number * size]]


def test_positions_start_anew_in_every_group(numbers):
    seen, want = {}, {}
    for row in plainly_sorted(numbers):
        seen[row.grp] = want[row.id] = seen.get(row.grp, 0) + 1
    placed = with_positions(in_sorted_ranges(numbers, by_group(), ranges=50), by=["grp"])
    assert {r.id: r.position for r in placed.collect()} == want


def test_a_far_page_reads_only_its_ranges(numbers):
    page = page_of_ranges(in_sorted_ranges(numbers, by_group(), ranges=50), 500, 20)
    scans = [line for line in page._jdf.queryExecution().toString().splitlines() if "FileScan" in line]
    assert len(scans) <= 2 and all(f"{RANGE}#" in s.split("PartitionFilters")[1].split("]")[0] for s in scans)


def test_an_empty_table_has_no_positions(numbers):
    ranged = in_sorted_ranges(numbers.where("id < 0"), by_group())
    assert with_positions(ranged).count() == 0 and page_of_ranges(ranged, 1, 20).count() == 0
