"""The command-line runner lists the jobs and writes a job's rows."""

from __future__ import annotations

import os

from support import data_dir
from reelpulse import jobs
from reelpulse.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert len(available_jobs()) >= 60
    for name in ("shot_data", "asset_data", "artist_data", "task_comments", "comment_stream_upsert"):
        assert name in listed


def test_job_rows_are_written(spark, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    root = data_dir("sf0.001")
    assert main(["project_summary", root, out, "--format", "json"]) == 0
    written = sorted(r.id for r in spark.read.json(out).collect())
    assert written == sorted(r.id for r in jobs.project_summary(spark, root).collect())
