"""Plans kept in several CSV files."""

from __future__ import annotations

import datetime as dt

from reelpulse.plans.plan import NEW_ROW, import_plan, plan_files_timeline

HEADER = "Task,Start,Duration,Resource\n"


def write_files(folder, lines: list[str], files: int) -> str:
    folder.mkdir()
    size = -(-len(lines) // files) or 1
    for k in range(files):
        (folder / f"plan-{k:03d}.csv").write_text(HEADER + "".join(lines[k * size : (k + 1) * size]))
    return str(folder)


def test_order_is_kept_however_files_are_cut_and_read(spark, tmp_path):
    lines = [f"t{k % 50},2025-01-{1 + k % 28:02d},{k % 9},r\n" for k in range(3000)]
    want = [(k + 1, f"t{k % 50}", dt.date(2025, 1, 1 + k % 28), k % 9, "r", dt.date(2025, 1, 1 + k % 28) + dt.timedelta(k % 9)) for k in range(3000)]
    want.append((3001, *NEW_ROW, NEW_ROW[1]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # each file is read in parts
        for files in (1, 7):
            path = write_files(tmp_path / f"in{files}", lines, files)
            plan = import_plan(spark, path, str(tmp_path / f"kept{files}"))
            assert [tuple(r) for r in plan_files_timeline(plan).orderBy("position").collect()] == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_an_empty_plan_shows_the_new_row_once(spark, tmp_path):
    plan = import_plan(spark, write_files(tmp_path / "in", [], 2), str(tmp_path / "kept"))
    assert [tuple(r) for r in plan_files_timeline(plan).collect()] == [(1, *NEW_ROW, NEW_ROW[1])]
