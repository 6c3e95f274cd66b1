"""How long unfinished tasks will really take, learned from finished ones.

The model has one row per task type, and one without a type for all tasks
together: ``pace``, the usual real duration for each estimated minute, and
``usual``, the usual duration of a task without an estimate. Both are medians
from bounded sketches, so learning costs one aggregation whatever the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.relations import OMIT_STATUS
from reelpulse.sources.tracker import Tracker

HELD_OUT_SHARE = 5  # every fifth finished task measures the error and teaches nothing


def _estimate() -> Column:
    """A usable estimate in minutes, else null."""
    return F.when((F.col("estimation") > 0) & ~F.isnan("estimation"), F.col("estimation"))


def forecast_tasks(t: Tracker) -> DataFrame:
    """Finished tasks with a duration, and tasks still to finish, with the columns the model may use."""
    status = t.task_status.select(F.col("id").alias("task_status_id"), "is_done", F.col("name").alias("task_status"))
    rows = t.task.join(status, "task_status_id")
    known = F.col("duration").isNotNull() & ~F.isnan("duration")
    wanted = F.when(F.col("is_done"), known).otherwise(F.col("task_status") != OMIT_STATUS)
    return rows.where(wanted).select(
        F.col("id").alias("task_id"), "task_type_id", _estimate().alias("estimate"), "is_done",
        F.when(F.col("is_done"), F.col("duration")).alias("duration"),
        (F.col("is_done") & (F.pmod("id", F.lit(HELD_OUT_SHARE)) == 0)).alias("held_out"),
    )


def learn_durations(tasks: DataFrame) -> DataFrame:
    """The model (task_type_id, pace, usual) from finished tasks that are not held out."""
    return (
        tasks.where(F.col("is_done") & ~F.col("held_out"))
        .rollup("task_type_id")
        .agg(
            F.percentile_approx(F.col("duration") / F.col("estimate"), 0.5).alias("pace"),
            F.percentile_approx("duration", 0.5).alias("usual"),
        )
    )


def predict_durations(tasks: DataFrame, model: DataFrame) -> DataFrame:
    """Held-out and unfinished tasks with their predicted duration.

    A type without finished tasks takes the figures of all types; without any
    finished task the estimate stands as it is.
    """
    overall = model.where(F.col("task_type_id").isNull()).agg(F.max("pace").alias("any_pace"), F.max("usual").alias("any_usual"))
    types = model.where(F.col("task_type_id").isNotNull())
    known = tasks.where(F.col("held_out") | ~F.col("is_done")).join(types, "task_type_id", "left").join(F.broadcast(overall))
    likely = F.coalesce(
        F.col("estimate") * F.coalesce("pace", "any_pace", F.lit(1.0)), "usual", "any_usual", F.lit(0.0)
    )
    return known.select(
        "task_id", "held_out", F.when(F.col("held_out"), F.col("duration")).alias("actual_duration"),
        F.greatest(likely, F.lit(0.0)).alias("predicted_duration"),
    )


def forecast_error(predicted: DataFrame) -> DataFrame:
    """One row: held-out tasks and the mean absolute error of their predictions."""
    gap = F.abs(F.col("predicted_duration") - F.col("actual_duration"))
    return predicted.where("held_out").agg(F.count(F.lit(1)).alias("tasks"), F.avg(gap).alias("mean_error"))
