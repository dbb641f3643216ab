"""Look up query plans and their SQL equivalents by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "audits",
    "players",
    "genres",
    "groups",
    "distribution",
    "spenders",
    "apps",
    "models",
    "overlap",
    "friends",
    "crawls",
    "streams",
)


def get_topic_plans(topic: str) -> dict[str, Plan]:
    """Return the public functions defined in a topic's module, in definition order."""
    module = import_module(f"{__package__}.{topic}")
    return {
        name: plan
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan for topic in TOPICS for name, plan in get_topic_plans(topic).items()
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query, or None if it has no SQL equivalent."""
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)
