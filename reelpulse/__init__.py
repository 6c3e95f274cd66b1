"""Production-tracker analytics on Spark.

Reports, timelines, data checks and streaming jobs over the tables of an
animation studio's production tracker (projects, entities, tasks, people,
files and review comments), written as Spark DataFrame plans.
"""

from reelpulse.sources.tracker import Tracker

__all__ = ["Tracker"]
