"""A small hand-made studio: two open projects and a closed one, made up for the tests."""

from __future__ import annotations

import datetime as dt

from support import tracker_of

MONDAY = dt.datetime(2025, 3, 3, 9, 0)


def day(n: int) -> dt.datetime:
    return MONDAY + dt.timedelta(days=n)


def task(i, project, entity, kind, status, minutes, length, retakes, start, due, real_start, end, assignees):
    dates = [None if n is None else day(n) for n in (start, due, real_start, end)]
    return (i, project, entity, kind, status, minutes, length, retakes, *dates, None, MONDAY, assignees)


def comment(i, task_id, text, previews, version=0):
    return (i, task_id, 1, 31, text, "{}", None, previews, MONDAY, day(version))


def small_studio(spark):
    """Five of its tasks are in the reports; the closed project's and the omitted one are not."""
    return tracker_of(spark, {
        "project_status": [(1, "Open"), (2, "Closed")],
        "project": [
            (10, "Film", "FLM", 1, dt.date(2024, 1, 1), None, 24),
            (11, "Short", None, 1, dt.date(2024, 1, 1), None, 24),
            (12, "Archive", "ARC", 2, dt.date(2024, 1, 1), None, 24),
        ],
        "department": [(50, "Animation", "#0"), (51, "Lighting", "#1")],
        "task_type": [
            (40, "Animation", "anim", 2, "#a", "Shot", 50),
            (41, "Modeling", "mod", 1, "#m", "Asset", None),
            (42, "Lighting", "light", 3, "#l", "Shot", 51),
            (43, "Layout", "lay", 1, "#y", "Shot", None),
        ],
        "task_status": [(30, "Todo", "todo", "#t", False), (31, "Work In Progress", "wip", "#w", False),
                        (32, "Done", "done", "#d", True), (33, "Omit", "omit", "#o", False)],
        "entity_type": [(20, "Shot"), (21, "Sequence"), (22, "Episode"), (23, "Prop")],
        "person": [(1, "Ann", "Lo", None, True), (2, "Bo", None, None, True)],
        "entity": [
            (i, name, parent, kind, project, frames, False, None, MONDAY)
            for i, name, parent, kind, project, frames in [
                (1, "ep01", None, 22, 10, None), (2, "sq01", 1, 21, 10, None),
                (3, "sh010", 2, 20, 10, 48), (4, "sh020", 2, 20, 10, 24), (5, "Lantern", None, 23, 10, None),
                (6, "one", None, 22, 11, None), (7, "sq", 6, 21, 11, None), (8, "sh", 7, 20, 11, 10),
            ]
        ],
        "task": [
            task(100, 10, 3, 40, 31, 480.0, 2.0, 1, 0, 4, 1, 3, [1, 2, 1]),
            task(101, 10, 4, 40, 31, 240.0, 1.0, 0, 2, 6, None, 5, [2]),
            task(102, 10, 3, 42, 30, None, None, 0, None, None, None, None, None),
            task(103, 11, 8, 43, 32, 60.0, 0.5, 2, 0, 1, 0, 2, [1]),
            task(104, 10, 5, 41, 31, 120.0, 1.0, 0, 0, 10, 0, 9, [1]),
            task(105, 12, 3, 40, 31, 9.0, 9.0, 9, 0, 1, 0, 1, [1]),
            task(106, 10, 3, 40, 33, 9.0, 9.0, 9, 0, 1, 0, 1, [1]),
        ],
        "working_file": [(1, 100, 1, "dated", 1, 1, day(1)), (2, 100, 1, "undated", 2, 1, None)],
        "output_file": [(1, 3, 1, 40, "old", 1, day(0)), (2, 3, 1, 40, "new", 2, day(1))],
        "task_comment": [
            comment(1, 100, "first try", [6]),
            comment(1, 100, "Artist: better", [7, 7, 8], version=1),
            comment(2, 101, None, None),
            comment(3, 102, "nobody is assigned", None),
            comment(4, 103, "no department", None),
        ],
    })
