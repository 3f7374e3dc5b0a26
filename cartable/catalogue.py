"""All jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartable.analysis import jobs as analysis
from cartable.audits import jobs as audits
from cartable.models import jobs as models
from cartable.plans import jobs as plans
from cartable.streaming import activity, bronze, mart, matching, schools, silver
from cartable.updates import jobs as updates


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Every public function that a `jobs` module defines is a job."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_parameters(job: Callable) -> dict[str, bool | int | float]:
    """The keyword-only parameters that tune a job, with their defaults."""
    return inspect.getfullargspec(job).kwonlydefaults or {}


# Batch jobs take a session and the folder of the raw tables.
JOBS = discover_jobs(plans, updates, audits, analysis, models)

# Feed jobs take a lakehouse and the index feed as a stream; `pairs` takes the enrolment feed too.
FEED_JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "bronze": bronze.land_messages,
    "silver": silver.clean_against_bronze,
    "mart": mart.follow_ips_by_academie,
    "schools": schools.follow_schools,
    "activity": activity.follow_activity,
    "pairs": matching.match_feeds,
}
