"""Runnable jobs: each reads a tracker folder and returns one report as a DataFrame.

Every function takes ``(spark, root)`` where ``root`` is the folder holding
the tracker tables (``<table>.parquet``). Nothing is collected: the caller
chooses the sink (``write.parquet``, ``write.json``, ``show``, a noop
benchmark write).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import relations
from reelpulse.operators.filters import Facets
from reelpulse.plans import (
    artists,
    assets,
    comments,
    export,
    files,
    forecast,
    insights,
    menus,
    planning,
    projects,
    publish,
    quality,
    queues,
    reviews,
    shots,
    timelines,
    titles,
)
from reelpulse.session import checkpoint_dir
from reelpulse.sources.snapshot import commit_version, latest_snapshot, new_version, write_snapshot, write_version
from reelpulse.sources.ranges import read_ranges
from reelpulse.sources.tracker import Tracker, stream_path
from reelpulse.streaming import jobs as streaming


def project_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every project with its id, name and dates."""
    return projects.project_scan(Tracker(spark, root))


def project_summary(spark: SparkSession, root: str) -> DataFrame:
    """Progress of every open project."""
    return projects.project_summary(Tracker(spark, root))


def project_summary_all(spark: SparkSession, root: str) -> DataFrame:
    """Progress of all projects, with status name and timeline dates."""
    return projects.project_summary_all(Tracker(spark, root))


def project_percent_done(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded share of done tasks for every project."""
    return projects.project_percent_done(Tracker(spark, root))


def one_project_summary(spark: SparkSession, root: str) -> DataFrame:
    """Drill-down summary of the projects named like the project with the most tasks."""
    t = Tracker(spark, root)
    return projects.one_project_summary(t, projects.busiest_project_name(t))


def project_task_counts(spark: SparkSession, root: str) -> DataFrame:
    """Task count of every project, zero included."""
    return projects.project_task_counts(Tracker(spark, root))


def project_count_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Timeline bars of the most common project name, with task counts."""
    t = Tracker(spark, root)
    return projects.project_count_timeline(t, projects.most_common_project_name(t))


def project_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Timeline bars of the open projects."""
    return projects.project_timeline(Tracker(spark, root))


def project_timeline_all(spark: SparkSession, root: str) -> DataFrame:
    """Timeline bars of all projects."""
    return projects.project_timeline_all(Tracker(spark, root))


def project_done_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Timeline bars of all projects by unrounded share done."""
    return projects.project_done_timeline(Tracker(spark, root))


# Reference time of jobs that are given none.
AS_OF = dt.datetime(2025, 6, 1)


def work_folder(spark: SparkSession, root: str, job: str) -> str:
    """Durable output folder of one job over one tracker folder, under the shared checkpoint folder."""
    tag = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/reelpulse/{job}/{tag}"


def task_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the shared task table partitioned by project and return its named columns.

    The written table is the full task star that the shot, asset, artist and
    comment reports start from (``Tracker(..., shared_tasks=...)``).
    """
    folder = work_folder(spark, root, "task_fact")
    version = new_version(spark, folder)
    star = relations.write_shared_tasks(Tracker(spark, root), f"{folder}/{version}")
    commit_version(spark, folder, version)
    return star.select(*relations.TASK_FACT_COLUMNS)


def shot_data(spark: SparkSession, root: str) -> DataFrame:
    """Shot workload report."""
    return shots.shot_data(Tracker(spark, root))


def shot_details(spark: SparkSession, root: str) -> DataFrame:
    """Shot detail report."""
    return shots.shot_details(Tracker(spark, root))


def project_details(spark: SparkSession, root: str) -> DataFrame:
    """Project details report (shot groups, unsorted)."""
    return shots.project_details(Tracker(spark, root))


def due_now(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Shot groups due within two weeks of the reference time."""
    return shots.due_now(Tracker(spark, root), as_of)


def due_last_week(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Shot groups due two weeks or more ago, or started since."""
    return shots.due_last_week(Tracker(spark, root), as_of)


def due_reset(spark: SparkSession, root: str) -> DataFrame:
    """All shot groups (the reset window)."""
    return shots.due_reset(Tracker(spark, root))


def facet_filtered_shots(spark: SparkSession, root: str) -> DataFrame:
    """Shot groups of the busiest project in Animation or without department."""
    return shots.facet_filtered_shots(Tracker(spark, root), departments=["Animation", None], task_statuses=[])


def facet_options(spark: SparkSession, root: str) -> DataFrame:
    """Facet choices of the shot report."""
    return shots.shot_facet_options(Tracker(spark, root))


def episode_options_for_project(spark: SparkSession, root: str) -> DataFrame:
    """Episodes left after choosing the project with most tasks and Animation (or no department)."""
    t = Tracker(spark, root)
    return shots.episode_options_for_project(t, projects.busiest_project_name(t), ["Animation", None])


def grid_number_filter(spark: SparkSession, root: str) -> DataFrame:
    """Shot groups with at least 3 tasks, a retake and frames."""
    return shots.grid_number_filter(Tracker(spark, root))


def shot_page(spark: SparkSession, root: str) -> DataFrame:
    """Third page of 20 shot-detail rows, by task count."""
    return shots.shot_page(Tracker(spark, root), number=3, size=20)


def project_details_timeline(spark: SparkSession, root: str, facets: Facets = None) -> DataFrame:
    """Daily rollup of the project details report."""
    return shots.project_details_timeline(Tracker(spark, root), facets)


def shot_details_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup of the shot details report for Animation and Lighting."""
    return shots.shot_details_timeline(Tracker(spark, root), ["Animation", "Lighting"])


def asset_data(spark: SparkSession, root: str) -> DataFrame:
    """Asset workload report."""
    return assets.asset_data(Tracker(spark, root))


def due_next_week(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Asset groups due by two weeks after the reference time."""
    return assets.due_next_week(Tracker(spark, root), as_of)


def grid_text_filter(spark: SparkSession, root: str) -> DataFrame:
    """Asset groups whose name contains 'lantern', any case."""
    return assets.grid_text_filter(Tracker(spark, root), "lantern")


def artist_data(spark: SparkSession, root: str) -> DataFrame:
    """Artist workload report."""
    return artists.artist_data(Tracker(spark, root))


def artist_full_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every person."""
    return artists.artist_full_names(Tracker(spark, root))


def task_paths(spark: SparkSession, root: str) -> DataFrame:
    """Episode and task path of every task."""
    return artists.task_paths(Tracker(spark, root))


def artist_time_extent(spark: SparkSession, root: str) -> DataFrame:
    """Time range of the artist chart."""
    return artists.artist_time_extent(Tracker(spark, root))


def artist_planned_timeline(
    spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, facets: Facets = None
) -> DataFrame:
    """Planned-date rollup of artists' tasks due within two weeks of the reference time."""
    return artists.artist_planned_timeline(Tracker(spark, root), as_of, facets=facets)


def artist_actual_timeline(spark: SparkSession, root: str, facets: Facets = None) -> DataFrame:
    """Actual-date bars of artists' tasks with the overall range."""
    return artists.artist_actual_timeline(Tracker(spark, root), facets)


def artist_options_for_project(spark: SparkSession, root: str) -> DataFrame:
    """Artists left after choosing the project with most tasks and the Modeling department."""
    t = Tracker(spark, root)
    return artists.artist_options_for_project(t, projects.busiest_project_name(t), ["Modeling"])


def latest_working_file(spark: SparkSession, root: str) -> DataFrame:
    """Newest work file per task and person."""
    return relations.latest_working_file(Tracker(spark, root))


def latest_output_file(spark: SparkSession, root: str) -> DataFrame:
    """Newest output per entity, person and task type."""
    return relations.latest_output_file(Tracker(spark, root))


def task_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comment log of shot tasks in open projects."""
    return comments.task_comments(Tracker(spark, root))


def task_comment_timeline(spark: SparkSession, root: str, facets: Facets = None) -> DataFrame:
    """Daily rollup of the comment log."""
    return comments.task_comment_timeline(Tracker(spark, root), facets)


def artist_tag_positions(spark: SparkSession, root: str) -> DataFrame:
    """Artist tag position in every comment."""
    return comments.artist_tag_positions(Tracker(spark, root))


def comment_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Review activity per project and day."""
    return comments.comment_activity_daily(Tracker(spark, root))


def top_commenters(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active comment authors."""
    return comments.top_commenters(Tracker(spark, root))


def approx_comment_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of comment length per task type."""
    return comments.approx_comment_length_quantiles(Tracker(spark, root))


def task_schedule_status(spark: SparkSession, root: str) -> DataFrame:
    """Schedule state of every task."""
    return insights.task_schedule_status(Tracker(spark, root))


def project_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Open project tasks per schedule state."""
    return insights.project_status_breakdown(Tracker(spark, root))


def artist_workload(spark: SparkSession, root: str) -> DataFrame:
    """Open tasks, estimated days and red tasks per artist."""
    return insights.artist_workload(Tracker(spark, root))


def department_due_load(spark: SparkSession, root: str) -> DataFrame:
    """Tasks and estimated days due per department and day."""
    return insights.department_due_load(Tracker(spark, root))


def late_task_list(spark: SparkSession, root: str) -> DataFrame:
    """Red-flagged open tasks with their artists."""
    return insights.late_task_list(Tracker(spark, root))


def retake_top_shots(spark: SparkSession, root: str) -> DataFrame:
    """The twenty shots with most retakes."""
    return insights.retake_top_shots(Tracker(spark, root))


def stale_tasks(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Work-in-progress tasks whose files have not moved for thirty days before the reference time."""
    return insights.stale_tasks(Tracker(spark, root), as_of)


def project_department_progress(spark: SparkSession, root: str) -> DataFrame:
    """Completion percent of open projects per department."""
    return insights.project_department_progress(Tracker(spark, root))


def approx_distinct_assignees(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct assigned people per project."""
    return insights.approx_distinct_assignees(Tracker(spark, root))


def task_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Broken task references; the flagged task rows are written to a quarantine table."""
    t = Tracker(spark, root)
    problems = write_version(quality.task_reference_problems(t), work_folder(spark, root, "task_problems"))
    write_version(quality.flagged_tasks(t, problems), work_folder(spark, root, "task_quarantine"))
    return problems


def comment_orphan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Latest versions of comments on missing tasks, written to and read back from a quarantine table."""
    path = work_folder(spark, root, "comment_quarantine")
    return write_version(quality.orphan_comments(Tracker(spark, root)), path)


def entity_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth, dangling and cycle flags of every entity."""
    checkpoint_dir(spark)
    return quality.entity_ancestry(Tracker(spark, root))


def tracker_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate and snapshot all tracker tables; rows read and kept per table."""
    return write_snapshot(spark, root, work_folder(spark, root, "snapshot"))


def comment_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the comment extract into the persistent comment table and return the table."""
    table = comments.comment_table(spark, work_folder(spark, root, "comment_table"))
    comments.upsert_extract(table, Tracker(spark, root).task_comment)
    return table.read()


def report_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the five main reports as JSON records per project; records written per report and project."""
    # The joins that four of the reports share are done once, in a folder of this run.
    run = f"{work_folder(spark, root, 'export_tasks')}/{uuid.uuid4().hex}"
    star = relations.write_shared_tasks(Tracker(spark, root), run, by_project=False)
    t = Tracker(spark, root, shared_tasks=star)
    reports = {
        "project_summary": projects.project_summary(t),
        "shot_data": shots.shot_groups(t),
        "asset_data": assets.asset_groups(t),
        "artist_data": artists.artist_report(t),
        "task_comments": comments.task_comments(t),
    }
    return export.export_reports(reports, work_folder(spark, root, "export"))


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def comment_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the comment extract into the comment table (all available input), return the table."""
    base = streaming.state_folder(spark, stream_path(root, "task_comment"), work_folder(spark, root, "comment_stream"))
    _run_to_end(
        streaming.comment_upsert_stream(
            spark, stream_path(root, "task_comment"), f"{base}/table", f"{base}/checkpoint", available_now=True
        )
    )
    return comments.comment_table(spark, f"{base}/table").read()


def comment_stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream comments into daily per-type counts (all available input), return the counts."""
    base = streaming.state_folder(spark, stream_path(root, "task_comment"), work_folder(spark, root, "comment_daily_stream"))
    _run_to_end(
        streaming.daily_comment_counts_stream(
            spark, stream_path(root, "task_comment"), Tracker(spark, root), f"{base}/table", f"{base}/checkpoint",
            available_now=True,
        )
    )
    return streaming.daily_comment_counts(spark, f"{base}/table")


def task_stream_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the task extract into task counts per project and status, return the counts."""
    base = streaming.state_folder(spark, stream_path(root, "task"), work_folder(spark, root, "task_status_stream"))
    _run_to_end(
        streaming.task_status_counts_stream(
            spark, stream_path(root, "task"), Tracker(spark, root), f"{base}/table", f"{base}/checkpoint",
            available_now=True,
        )
    )
    return streaming.status_counts_table(spark, f"{base}/table").read()


def project_schedule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tasks and estimated days per open project and schedule colour."""
    return insights.project_schedule_summary(Tracker(spark, root))


def artist_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Estimated days per artist and day, each task spread from start to due."""
    return insights.artist_daily_load(Tracker(spark, root))


def shot_frame_progress(spark: SparkSession, root: str) -> DataFrame:
    """Shots and frames done per open project and episode."""
    return insights.shot_frame_progress(Tracker(spark, root))


def retake_rate_by_task_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of tasks sent back and mean retakes per open project and task type."""
    return insights.retake_rate_by_task_type(Tracker(spark, root))


def timelines_for_choices(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, facets: Facets = None
) -> DataFrame:
    """Every page's timeline for one reference time (by default now) and one set of choices."""
    return timelines.timelines_for_choices(Tracker(spark, root), as_of, facets)


def department_capacity_gap(spark: SparkSession, root: str) -> DataFrame:
    """Estimated days due against days that the assigned artists can work, per department and week."""
    return planning.department_capacity_gap(Tracker(spark, root))


def project_burndown(spark: SparkSession, root: str) -> DataFrame:
    """Estimated days left per open project and week, by plan and in fact."""
    return planning.project_burndown(Tracker(spark, root))


def startable_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Waiting tasks that can start now."""
    return planning.startable_tasks(Tracker(spark, root))


def earliest_finish_forecast(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Earliest possible finish of every unfinished shot and asset."""
    return planning.earliest_finish_forecast(Tracker(spark, root), as_of)


def preview_review_state(spark: SparkSession, root: str) -> DataFrame:
    """Review state of every preview; links to missing previews are written to a quarantine table."""
    t = Tracker(spark, root)
    shown = write_version(reviews.shown_previews(t), work_folder(spark, root, "shown_previews"))
    write_version(reviews.missing_previews(t, shown), work_folder(spark, root, "preview_quarantine"))
    return reviews.preview_review_state(t, shown)


def status_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Time that tasks of each type stay in each status; every stay is written to a history table."""
    t = Tracker(spark, root)
    history = write_version(reviews.status_history(t), work_folder(spark, root, "status_history"))
    return reviews.status_bottlenecks(t, history)


def nightly_publish(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """All reports and timelines built from one state of the tracker and published together."""
    folder, snapshot = work_folder(spark, root, "published"), work_folder(spark, root, "publish_snapshot")
    # An extract that is replaced during the run must not mix two states.
    write_snapshot(spark, root, snapshot)
    return publish.publish_reports(Tracker(spark, latest_snapshot(spark, snapshot)), folder, as_of, ["Animation", "Lighting"])


def task_duration_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted duration of unfinished tasks; the learned model and its error are written to tables."""
    tasks = forecast.forecast_tasks(Tracker(spark, root))
    model = write_version(forecast.learn_durations(tasks), work_folder(spark, root, "duration_model"))
    predicted = write_version(forecast.predict_durations(tasks, model), work_folder(spark, root, "duration_forecast"))
    write_version(forecast.forecast_error(predicted), work_folder(spark, root, "duration_error"))
    return predicted


def page_filter_index(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored index of all pages' filter menus up to date and return it."""
    return menus.index_rows(menus.refresh_menu_index(Tracker(spark, root), work_folder(spark, root, "menu_index")))


def parallel_read_ranges(spark: SparkSession, root: str, ranges: int = 16) -> DataFrame:
    """Id ranges of similar size of every table, for reading the live database in parallel."""
    return read_ranges(Tracker(spark, root), ranges)


def titled_report_export(spark: SparkSession, root: str) -> DataFrame:
    """Every report page as spreadsheet files with the titles of its grid; files and rows per report."""
    # The joins that the pages share are done once, in a folder of this run.
    run = f"{work_folder(spark, root, 'sheets')}/{uuid.uuid4().hex}"
    star = relations.write_shared_tasks(Tracker(spark, root), f"{run}/_tasks")
    return titles.export_sheets(Tracker(spark, root, shared_tasks=star), run)


def work_file_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Space that each project gains from archiving superseded work files; the files are listed in a table."""
    t = Tracker(spark, root)
    states = write_version(files.file_states(t), work_folder(spark, root, "work_file_states"))
    write_version(states.where("superseded").select("id"), work_folder(spark, root, "files_to_archive"))
    return files.space_gained(t, states)


def status_flow_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Tasks of each open project per status at the end of every week."""
    return reviews.status_flow_weekly(Tracker(spark, root))


def artist_queue_forecast(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """When every open task will be finished, given all other work of its artists."""
    return queues.artist_queue_forecast(Tracker(spark, root), as_of)


def project_finish_odds(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Weeks that each open project still needs, at even odds and on the safe side."""
    return queues.project_finish_odds(Tracker(spark, root), as_of)
