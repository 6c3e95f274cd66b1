"""The timelines of all pages, redrawn for one user's reference time and choices."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.filters import Facets
from reelpulse.plans import artists, comments, shots
from reelpulse.sources.tracker import Tracker

TIMELINE_COLUMNS = [
    "timeline", "project", "episode", "department", "task_type", "task_status", "artist", "task_path",
    "Start", "Finish", "start_day", "end_day", "task_estimation", "task_duration", "retake_count",
]


def timelines_for_choices(t: Tracker, as_of: dt.datetime | None = None, facets: Facets = None) -> DataFrame:
    """Bars of the details, artist and comment timelines; columns that a timeline lacks are null.

    ``facets`` maps project, department, episode, task_type, task_status and
    artist to chosen values. Without ``as_of`` the artists' due window starts now.
    """
    drawn = {
        "details": shots.project_details_timeline(t, facets),
        "artists": artists.artist_planned_timeline(t, as_of or dt.datetime.now(), facets=facets),
        "comments": comments.task_comment_timeline(t, facets),
    }
    named = [rows.withColumn("timeline", F.lit(name)) for name, rows in drawn.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(*TIMELINE_COLUMNS)
