"""Every page's report on one small hand-made studio, with the expected rows worked out by hand."""

from __future__ import annotations

import pytest

from studio import day, small_studio
from reelpulse.plans import  comments, insights


@pytest.fixture(scope="module")
def studio(spark):
    return small_studio(spark)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


ANIMATION = (
    "Film", "FLM", 10, 50, "Animation", "ep01", 1, "Animation", 40, "anim", 2, "#a", "Work In Progress", "#w", "wip", 31,
    720.0, 3.0, 1, day(1), day(5), day(0), day(6), 72, 2,
    5.0, 1.5, "Started | LATE | Scheduled", "red", " 4 Mar 2025", " 8 Mar 2025", " 3 Mar 2025", " 9 Mar 2025",
)
LIGHTING = (
    "Film", "FLM", 10, 51, "Lighting", "ep01", 1, "Lighting", 42, "light", 3, "#l", "Todo", "#t", "todo", 30,
    None, None, 0, None, None, None, None, 48, 1, None, None, "No Info", "grey", "", "", "", "",
)
LAYOUT = (
    "Short", None, 11, None, None, "one", 6, "Layout", 43, "lay", 1, "#y", "Done", "#d", "done", 32,
    60.0, 0.5, 2, day(0), day(2), day(0), day(1), 10, 1,
    2.0, 0.12, "Not Started | Overdue | Scheduled", "red", " 3 Mar 2025", " 5 Mar 2025", " 3 Mar 2025", " 4 Mar 2025",
)


def test_comment_log(studio):
    same = ("Film", "Animation", "ep01", "sq01")
    kind = ("Animation", 2, "Work In Progress")
    assert rows(comments.task_comments(studio).orderBy("shot", "preview_file_id")) == [
        (*same, "sh010", *kind, day(0), day(4), "Artist: better", "{}", None, 7, "#a", "#w", 1, None),
        (*same, "sh010", *kind, day(0), day(4), "Artist: better", "{}", None, 8, "#a", "#w", 1, None),
        (*same, "sh020", *kind, day(2), day(6), None, "{}", None, None, "#a", "#w", None, None),
    ]


def test_frames_done(studio):
    assert rows(insights.shot_frame_progress(studio).orderBy("project_id")) == [
        (10, "Film", 1, "ep01", 2, 0, 72, 0), (11, "Short", 6, "one", 1, 1, 10, 10)]
