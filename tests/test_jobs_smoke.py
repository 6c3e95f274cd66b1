"""Every job runs on the smallest tables and keeps the same columns from one run to the next."""

from __future__ import annotations

import pytest

from support import data_dir
from reelpulse.__main__ import available_jobs

JOBS = sorted(available_jobs().items())


@pytest.mark.parametrize("name,job", JOBS, ids=[name for name, _ in JOBS])
def test_job_runs_with_a_stable_schema(spark, name, job):
    root = data_dir("sf0.001")
    first = job(spark, root)
    assert first.columns and first.count() >= 0
    assert job(spark, root).schema == first.schema
