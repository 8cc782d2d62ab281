"""Names of the runnable jobs, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from covisit.plans import (
    approx_jobs,
    delivery_jobs,
    history_jobs,
    publish_jobs,
    recommendation_jobs,
    row_count_jobs,
    serving_jobs,
    similarity_jobs,
    snapshot_jobs,
    topic_jobs,
    view_stats_jobs,
)
from covisit.streaming import replays

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every public ``(spark, data_dir) -> DataFrame`` job, by function name."""
    modules = [similarity_jobs, view_stats_jobs, row_count_jobs, history_jobs, topic_jobs,
               publish_jobs, serving_jobs, snapshot_jobs, approx_jobs,
               recommendation_jobs, delivery_jobs, replays]
    jobs: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
